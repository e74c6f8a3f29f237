"""Pack tokenised documents into training sequences of equal length.

Documents longer than a sequence are cut; the rest stay whole. Pieces are dealt to
groups of bounded size by a hash, and each group is packed on its own: a piece goes to
the open sequence that makes the sum of squares of the counts of open sequences per
free length smallest. That keeps free lengths varied, so that later pieces find a fit.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: How a text is split before its parts are looked up in the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK_RUN = re.compile(f"(?<![{_BLANK}])[{_BLANK}]{{10000,}}")
PIECE = "piece int, start long, length long, ids binary"
_NEVER = np.iinfo(np.int64).max


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Token ids of a byte-level vocabulary file; by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


class Coder:
    """Turns whole texts into token ids."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self._parts, self._whole = (
            tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=vocabulary, special_tokens={})
            for split in (SPLIT, r"(?s).+")
        )

    def ids(self, text: str) -> list[int]:
        """The ids of ``text``.

        The splitter fails on a million blanks in a row. It parts all of them, but for
        the last one before a word, from the rest, so long runs are coded by themselves.
        """
        ids, at = [], 0
        if len(text) > 100_000:
            for run in _BLANK_RUN.finditer(text):
                end = run.end() - (run.end() < len(text))
                ids += self._parts.encode_ordinary(text[at : run.start()])
                ids += self._whole.encode_ordinary(text[run.start() : end])
                at = end
        return ids + self._parts.encode_ordinary(text[at:])


def place(lengths: np.ndarray, capacity: int, eager: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset of every piece, placed in the given order.

    A new sequence is opened when no open one has room or, if ``eager``, also when
    that gives the smaller sum of squares.
    """
    free = [[] for _ in range(capacity + 1)]  # open sequences by free length
    counts = np.zeros(capacity + 1, np.int64)
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at, length in enumerate(lengths.tolist()):
        here = counts[length:capacity]
        room, gain = capacity, counts[capacity - length] if eager else _NEVER - 1
        if len(here):
            change = np.where(here > 0, counts[: capacity - length] - here, _NEVER)
            best = int(change.argmin())
            if change[best] <= gain:
                room = best + length
        if room == capacity:
            number, opened = opened, opened + 1
        else:
            number = free[room].pop()
            counts[room] -= 1
        left = room - length
        if left:
            free[left].append(number)
            counts[left] += 1
        sequence[at], offset[at] = number, capacity - room
    return sequence, offset


def _pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack longest first and, eagerly, in the order given; keep what needs fewer sequences."""
    order = np.argsort(-lengths, kind="stable")
    placed = place(lengths[order], capacity)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    sorted_first = tuple(part[back] for part in placed)
    if placed[0].max() + 1 <= 1.002 * least + 1:
        return sorted_first
    return min(sorted_first, place(lengths, capacity, eager=True), key=lambda p: p[0].max())


def pack_documents(
    docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = 1024, end: int = 2, group_bytes: int = 24 << 20
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id and offset.

    A document is the token ids of its ``text`` and the id ``end``. One longer than
    ``capacity`` is cut from its end into pieces of that length, so only its first
    piece may be shorter. ``ids`` holds a piece's ids as little-endian 32-bit numbers,
    ``start`` the number of ids of its document before it. Pieces of a sequence follow
    each other from offset 0 without gaps.

    Null and empty texts are the id ``end`` alone. Repeated rows are packed each on its
    own. Rows without a doc_id are packed too. Groups hold about ``group_bytes`` of ids.
    """
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    groups = 1 + ((size[0] or 0) + 64 * size[1]) // group_bytes

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*coder.ids(text or ""), end], "<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc, piece, a, b - a, ids[a:b].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mark", "doc_id", "piece"], ignore_index=True)
        number, offset = _pack(rows["length"].to_numpy(np.int64), capacity)
        rows["sequence_id"], rows["offset"] = (key[0] << 32) + number, offset
        return rows.drop(columns=["mark", "part"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    pieces = texts.mapInPandas(cut, f"doc_id {kind}, {PIECE}").withColumn("mark", F.xxhash64("doc_id", "piece", "ids"))
    return pieces.withColumn("part", F.pmod("mark", F.lit(groups))).groupBy("part").applyInPandas(
        pack, f"doc_id {kind}, {PIECE}, sequence_id long, offset long"
    )


def fill_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) with the joined ids of each sequence's pieces, in their order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
