"""Packing of tokenised documents, on texts made up for these tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from gavel.llm.jobs import packing_plan
from gavel.llm.packing import fill_sequences, pack_documents, place, read_vocabulary

TEXTS = [None, "", "one", "two words", "  <|endoftext|> é\n\n ", "long " * 3000, " " * 1_200_000 + "end", "a" + "\n" * 1_100_001]


@pytest.fixture(scope="module")
def packed(spark):
    rows = [(n, text, "x", 1) for n, text in enumerate(TEXTS)] + [(None, "no id", "x", 1)] + [(3, "two words", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    return pack_documents(docs.repartition(3), read_vocabulary(), capacity=64).cache()


def test_pieces_hold_the_ids_of_whole_texts(packed):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    pieces = {}
    for r in sorted(packed.where("doc_id <> 3").collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        before = pieces.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(before), len(ids)) and (r.piece == 0 or r.length == 64)
        before += ids
    assert pieces == {
        n: [*coder.encode(text or "", add_special_tokens=False).ids, 2] for n, text in enumerate(TEXTS) if n != 3
    }
    assert packed.where("doc_id = 3").count() == 3 and packed.where("doc_id is null").count() == 1


def test_sequences_have_no_gap_and_no_overflow(packed):
    held = {}
    for r in packed.collect():
        held.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    for parts in held.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert {r.sequence_id: bytes(r.ids) for r in fill_sequences(packed).collect()} == {
        k: b"".join(ids for _, _, ids in sorted(parts)) for k, parts in held.items()
    }


def test_placing_keeps_the_sum_of_squares_small():
    lengths = np.array([6, 6, 4, 5, 5, 3, 1, 10])
    sequence, offset = place(lengths, 10)
    counts, held = {}, {}
    for length, number, at in zip(lengths, sequence, offset):
        options = {}
        for free in {10 - used for used in held.values() if 10 - used >= length}:
            after = dict(counts)
            after[free] -= 1
            after[free - length] = after.get(free - length, 0) + 1
            options[free] = sum(n * n for left, n in after.items() if left)
        used = held.get(number, 0)
        assert at == used and (options.get(10 - used) == min(options.values()) if options else used == 0)
        held[number] = used + length
        counts[10 - used] = max(0, counts.get(10 - used, 0) - 1)
        counts[10 - held[number]] = counts.get(10 - held[number], 0) + 1


def test_few_sequences_are_used(spark):
    rows = packing_plan(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").collect()
    least = max(-(-sum(r.length for r in rows) // 1024), sum(r.length > 512 for r in rows))
    assert len({r.sequence_id for r in rows}) <= 1.01 * least


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, read_vocabulary()).collect() == []
