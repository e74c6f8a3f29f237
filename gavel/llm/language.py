"""Identify languages with a small bidirectional recurrent network over bytes.

Two gated recurrent layers read the UTF-8 bytes of a text, one from each side. At
every byte their states give a probability per language, and the mean over all
bytes of the text is the document's result. The network is trained here by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Bytes per piece. Pieces of all texts run side by side through the network.
PIECE = 64
_BLOCK = 2048


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: between -1 and 1, and much cheaper than tanh."""
    scale = np.abs(x)
    scale += 1
    x /= scale
    return x


@dataclass
class _Layer:
    """One gated recurrent layer. The first axis of both tables is keep, reset, new."""

    bytes_in: np.ndarray
    state_in: np.ndarray

    def run(self, steps: np.ndarray, keep: bool = False):
        """States after each of the (time, row) bytes, and what training needs."""
        h = self.state_in.shape[-1]
        state = np.zeros((steps.shape[1], h), np.float32)
        states, kept = np.empty((*steps.shape, h), np.float32), []
        for t, now in enumerate(steps.astype(np.intp)):
            x, back = self.bytes_in.take(now, axis=1), state @ self.state_in
            gates = x[:2]
            gates += back[:2]
            _squash(gates)
            gates *= 0.5
            gates += 0.5
            new = gates[1] * back[2]
            new += x[2]
            _squash(new)
            if keep:
                kept.append((state, gates, back[2], new))
            state = np.subtract(state, new, out=states[t])
            state *= gates[0]
            state += new
        return states, kept

    def gradients(self, steps: np.ndarray, kept: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight tables, given those of the states."""
        h = self.state_in.shape[-1]
        to_bytes = np.empty((len(steps), 3, steps.shape[1], h), np.float32)
        to_state, carry = np.zeros_like(self.state_in), 0
        for t in range(len(steps) - 1, -1, -1):
            state, gates, back, new = kept[t]
            d = wanted[t] + carry
            d_new = d * (1 - gates[0]) * (1 - np.abs(new)) ** 2
            d_gates = np.stack([d * (state - new), d_new * back])
            d_gates *= (1 - np.abs(2 * gates - 1)) ** 2 / 2
            to_bytes[t, :2], to_bytes[t, 2] = d_gates, d_new
            d_back = np.concatenate([d_gates, (d_new * gates[1])[None]])
            to_state += state.T @ d_back
            carry = d * gates[0] + (d_back @ self.state_in.transpose(0, 2, 1)).sum(0)
        flat = steps.ravel()
        per_byte = [
            [np.bincount(flat, to_bytes[:, g, :, k].ravel(), 256) for k in range(h)] for g in range(3)
        ]
        return [np.array(per_byte).transpose(0, 2, 1).astype(np.float32), to_state]


@dataclass
class ByteTagger:
    """The trained network; ``languages`` names its outputs."""

    languages: list[str]
    forward: _Layer
    backward: _Layer
    out: np.ndarray
    bias: np.ndarray = field(repr=False)

    @classmethod
    def untrained(cls, languages: list[str], hidden: int = 8, seed: int = 5) -> "ByteTagger":
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        layers = [_Layer(make(3, 256, hidden), make(3, hidden, hidden)) for _ in range(2)]
        return cls(languages, *layers, make(2 * hidden, len(languages)), make(len(languages)) * 0)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out + self.bias
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def label_bytes(self, pieces: np.ndarray) -> np.ndarray:
        """(time, row, language) probabilities for (time, row) bytes."""
        ahead, _ = self.forward.run(pieces)
        behind, _ = self.backward.run(pieces[::-1])
        return self._probabilities(np.concatenate([ahead, behind[::-1]], axis=2))

    def train(self, pieces: np.ndarray, target: np.ndarray, steps: int = 500, seed: int = 6) -> None:
        """Fit by Adam on (row, PIECE) bytes with one language number per row."""
        rng, tables = np.random.default_rng(seed), [
            self.forward.bytes_in, self.forward.state_in,
            self.backward.bytes_in, self.backward.state_in, self.out, self.bias,
        ]
        mean, square = [np.zeros_like(w) for w in tables], [np.zeros_like(w) for w in tables]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(pieces), 256)
            now = np.ascontiguousarray(pieces[pick].T)
            ahead, kept_a = self.forward.run(now, keep=True)
            behind, kept_b = self.backward.run(now[::-1], keep=True)
            states = np.concatenate([ahead, behind[::-1]], axis=2)
            error = self._probabilities(states)
            error[:, np.arange(len(pick)), target[pick]] -= 1
            error *= (now != 0)[:, :, None] / max(1, np.count_nonzero(now))
            back = error @ self.out.T
            h = self.forward.state_in.shape[-1]
            grads = [
                *self.forward.gradients(now, kept_a, back[:, :, :h]),
                *self.backward.gradients(now[::-1], kept_b, back[::-1, :, h:]),
                np.tensordot(states, error, ([0, 1], [0, 1])), error.sum((0, 1)),
            ]
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(tables, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[str]) -> np.ndarray:
        """(text, language) probabilities, each the mean over all bytes of the whole text."""
        raw = [t.encode("utf-8", "replace") for t in texts]
        counts = np.array([-(-len(r) // PIECE) for r in raw])
        joined = b"".join(r.ljust(n * PIECE, b"\0") for r, n in zip(raw, counts))
        pieces = np.frombuffer(joined, np.uint8).reshape(-1, PIECE)
        sums = np.zeros((len(pieces) + 1, len(self.languages)))
        for at in range(0, len(pieces), _BLOCK):
            now = np.ascontiguousarray(pieces[at : at + _BLOCK].T)
            labels = self.label_bytes(now) * (now != 0)[:, :, None]
            sums[at + 1 : at + 1 + now.shape[1]] = labels.sum(0)
        totals = np.cumsum(sums, axis=0)
        ends = np.cumsum(counts)
        found = totals[ends] - totals[ends - counts]
        return found / np.maximum(found.sum(1, keepdims=True), 1e-9)


def train_tagger(
    labelled: DataFrame, per_language: int = 400, slice_chars: int = 1000, seed: int = 11
) -> ByteTagger | None:
    """Train on at most ``per_language`` (50 or more) documents of each language.

    ``labelled`` needs doc_id, text and lang. One random slice of up to
    ``slice_chars`` characters of each chosen document reaches the driver. Rows
    without language or letter are left out; None if nothing remains.
    """
    text = F.col("text")
    usable = labelled.where(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    # Each of 50 hash groups gives its part, so that no language meets in one task.
    group = Window.partitionBy("lang", F.pmod(draw, F.lit(50))).orderBy(draw, "doc_id")
    chosen = (
        usable.select("doc_id", "lang")
        .withColumn("n", F.row_number().over(group))
        .where(F.col("n") <= max(1, per_language // 50))
        .select("doc_id")
        .distinct()
    )
    start = F.pmod(draw, F.greatest(F.char_length(text) - slice_chars, F.lit(0)) + 1) + 1
    rows = (
        usable.join(F.broadcast(chosen), "doc_id")
        .select("lang", "doc_id", F.substr(text, start.cast("int"), F.lit(slice_chars)).alias("part"))
        .toPandas()
        .sort_values(["lang", "doc_id", "part"])
    )
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    pieces, target = [], []
    for lang, group in rows.groupby("lang"):
        raw = b"".join(p.encode("utf-8", "replace").ljust(PIECE, b"\0") for p in group["part"])
        pieces.append(np.frombuffer(raw[: len(raw) // PIECE * PIECE], np.uint8).reshape(-1, PIECE))
        target.append(np.full(len(pieces[-1]), languages.index(lang)))
    # Every language counts alike, however many bytes its sample has.
    most = max(map(len, pieces))
    even = [np.resize(np.arange(len(p)), most) for p in pieces]
    tagger = ByteTagger.untrained(languages)
    tagger.train(
        np.concatenate([p[e] for p, e in zip(pieces, even)]),
        np.concatenate([t[e] for t, e in zip(target, even)]),
    )
    return tagger


def detect_language(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` from the whole ``text``.

    Texts that are null or hold no letter get ``und`` with score 0, as does every
    text if there is no trained network. Existing columns of these names are replaced.
    """
    text = F.col("text")
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if tagger is None:
        found: Column = unknown
    else:
        @F.pandas_udf("lang string, score double")
        def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                p = tagger.predict(texts.fillna("").tolist())
                names = np.array(tagger.languages, dtype=object)[p.argmax(1)]
                yield pd.DataFrame({"lang": names, "score": np.clip(p.max(1), 0, 1)})

        found = F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), tag(text)).otherwise(unknown)
    return (
        docs.withColumn("lang_score", found)
        .withColumn("lang_pred", F.col("lang_score")["lang"])
        .withColumn("lang_score", F.col("lang_score")["score"])
    )
