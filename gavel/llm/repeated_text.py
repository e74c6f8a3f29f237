"""Remove passages that already stand in an earlier document.

Documents are packed into blocks. Each block gets a suffix array, the arrays are
dealt to shards by anchor, and every shard adds them to its levels and looks up what
stands in an earlier document. A first pass settles whole runs of equal text around
an anchor. Where an anchor has several surroundings, a second pass compares the
single windows, of the first document with each surrounding only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from gavel.llm.suffix_levels import MATCH, SuffixLevels, anchor
from gavel.sources.store import new_folder

_BLOCK = "block long, ids binary, sizes binary, body binary"
_ARRAYS = "shard long, block long, keys binary, docs binary"
_ANSWERS = "block long, kind string, keys binary"


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then the second and so on: packs better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _pack(block_bytes: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def row() -> pd.DataFrame:
            held.sort(key=lambda d: d[0])
            return pd.DataFrame({
                "block": [uuid.uuid4().int >> 65],
                "ids": [np.array([i for i, _ in held], np.int64).tobytes()],
                "sizes": [np.array([len(t) for _, t in held], np.int64).tobytes()],
                "body": [zstandard.compress(b"".join(t for _, t in held), 3)],
            })

        held, size = [], 0
        for b in batches:
            for doc, text in zip(b["doc_id"], b["text"]):
                held.append((doc, (text or "").encode("utf-8", "replace")))
                size += len(held[-1][1])
                if size >= block_bytes:
                    yield row()
                    held, size = [], 0
        if held:
            yield row()

    return pack


def _unpack(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sizes = np.frombuffer(block.ids, np.int64), np.frombuffer(block.sizes, np.int64)
    body = zstandard.decompress(block.body, max_output_size=max(1, int(sizes.sum())))
    return np.frombuffer(body, np.uint8), ids, sizes


def _deal(block: int, keys: np.ndarray, docs: np.ndarray, shard: np.ndarray) -> pd.DataFrame:
    """One row per shard with its sorted keys; of equal keys the first stays."""
    keys, first = np.unique(keys, return_index=True)
    docs, shard = docs[first], shard[first]
    order = np.argsort(shard, kind="stable")
    at = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0]) if len(order) else order
    parts = np.split(order, at[1:]) if len(order) else []
    return pd.DataFrame({
        "shard": [int(shard[p[0]]) for p in parts], "block": [block] * len(parts),
        "keys": [_planes(keys[p]) for p in parts], "docs": [_planes(docs[p]) for p in parts],
    })


def _look_up(runs: bool):
    """Add all arrays of a shard to its levels, then tell each block what stands earlier."""

    def look_up(arrays: pd.DataFrame) -> pd.DataFrame:
        levels, out = SuffixLevels(), []
        batches = [
            (a.block, _values(a.keys, np.uint64), _values(a.docs, np.int64)) for a in arrays.itertuples()
        ]
        for _, keys, docs in batches:
            levels.add(keys, docs)
        for block, keys, docs in batches:
            shared = levels.shared_anchors(keys) if runs else np.zeros(len(keys), bool)
            earlier = levels.smallest(keys) < docs
            for kind, chosen in (("run" if runs else "window", earlier), ("shared", shared & ~earlier)):
                if chosen.any():
                    out.append((block, kind, _planes(keys[chosen])))
        return pd.DataFrame(out, columns=["block", "kind", "keys"])

    return look_up


def _is_in(keys: np.ndarray, answers: pd.DataFrame, kind: str) -> np.ndarray:
    found = [_values(k, np.uint64) for k in answers["keys"][answers["kind"] == kind]]
    return np.isin(keys, np.concatenate(found)) if found else np.zeros(len(keys), bool)


def _later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which keys also stand in a smaller document of the same block; docs ascend."""
    _, first, back = np.unique(keys, return_index=True, return_inverse=True)
    return docs[first][back] < docs


def _settle(found, ids: np.ndarray, answers: pd.DataFrame):
    """Per run: whether all its windows are repeated; and the open windows with their runs."""
    docs = ids[found.text]
    repeated = _is_in(found.key, answers, "run") | _later(found.key, docs)
    still_open = np.flatnonzero(_is_in(found.key, answers, "shared") & ~repeated)
    window, run = found.windows(still_open)
    return repeated, window, docs[run]


def repeated_passages(docs: DataFrame, block_bytes: int = 2 << 20, shard_bytes: int = 16 << 20) -> DataFrame:
    """What is left of each document without passages of earlier ones.

    A byte goes if it lies in a 50-byte string that also starts in a document with a
    smaller doc_id, judged on the texts as given. Returns doc_id, n_bytes, n_removed,
    ``removed`` (array of start and stop, in bytes) and ``kept`` (binary).

    Null texts count as empty, and texts under 50 bytes stay whole. Rows without a
    doc_id give no result; rows sharing one do not affect each other. Memory grows
    with ``block_bytes`` or the longest text, and with ``shard_bytes``.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "blocks")
    named = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    named.mapInPandas(_pack(block_bytes), _BLOCK).write.option("compression", "none").parquet(path)
    blocks = spark.read.parquet(path)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-total // shard_bytes) or 1

    def arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for block in b.itertuples():
                body, ids, sizes = _unpack(block)
                found = anchor(body, sizes)
                yield _deal(block.block, found.key, ids[found.text], found.spread % shards)

    def open_windows(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        (row,) = block.itertuples()
        body, ids, sizes = _unpack(row)
        found = anchor(body, sizes)
        _, window, owner = _settle(found, ids, answers)
        keys = found.match[window]
        return _deal(row.block, keys, owner, (keys >> np.uint64(8)).astype(np.int64) % shards)

    def cut(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        (row,) = block.itertuples()
        body, ids, sizes = _unpack(row)
        found = anchor(body, sizes)
        repeated, window, owner = _settle(found, ids, answers)
        keys = found.match[window]
        gone = window[_is_in(keys, answers, "window") | _later(keys, owner)]
        starts = np.concatenate([found.windows(np.flatnonzero(repeated))[0], gone])
        edges = np.zeros(len(body) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + MATCH, -1)
        removed, out, at = edges.cumsum()[:-1] > 0, [], 0
        for doc, size in zip(ids, sizes):
            mask = removed[at : at + size]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
            spans = [{"start": int(a), "stop": int(b)} for a, b in turns.reshape(-1, 2)]
            out.append((doc, size, int(mask.sum()), spans, body[at : at + size][~mask].tobytes()))
            at += size
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    def kept_answers(dealt: DataFrame, runs: bool) -> DataFrame:
        path = new_folder(spark, "answers")
        dealt.groupBy("shard").applyInPandas(_look_up(runs), _ANSWERS).write.parquet(path)
        return spark.read.parquet(path)

    first = kept_answers(blocks.mapInPandas(arrays, _ARRAYS), runs=True)
    with_blocks = lambda answers: blocks.groupBy("block").cogroup(answers.groupBy("block"))
    second = kept_answers(with_blocks(first).applyInPandas(open_windows, _ARRAYS), runs=False)
    return with_blocks(first.unionByName(second)).applyInPandas(
        cut,
        "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,stop:long>>, kept binary",
    )
