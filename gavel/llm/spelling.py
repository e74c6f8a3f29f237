"""Group spelling variants of the words of a corpus.

Words that differ by one letter are found without comparing all pairs. Every word of
the vocabulary sets a few bits in a Bloom filter, one filter per word length. Each word
then generates all its edits, and only those that the filters know are joined with the
vocabulary, which removes the false ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gavel.llm.shingles import mix
from gavel.sources.store import new_folder

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
#: Letters are A-Z in lower case, a-z and U+00C0 to U+00FF, one byte each in Latin-1.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """All words in order as Latin-1 bytes, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, least_letters: int = 1, most_held: int = 100_000) -> DataFrame:
    """(word, n) over the ``text`` column; a task adds up ``most_held`` different words at a time."""

    def counted(held: Counter) -> pd.DataFrame:
        kept = {w.decode("latin-1"): n for w, n in held.items() if len(w) >= least_letters}
        return pd.DataFrame(list(kept.items()), columns=["word", "n"], dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words(text))
                if len(held) > most_held:
                    yield counted(held)
                    held = Counter()
        yield counted(held)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what is made of them stays small too."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def _by_length(batch: pd.DataFrame) -> Iterator[tuple[int, pd.Index, np.ndarray]]:
    """Rows of equal word length, with their letters as one array."""
    for length, rows in batch.groupby(batch["word"].str.len()):
        letters = np.frombuffer("".join(rows["word"]).encode("latin-1"), np.uint8)
        yield int(length), rows.index, letters.reshape(len(rows), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(length, _BASE)))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Five bits of a 64-bit block, chosen by the low half of a hash."""
    bits = np.zeros_like(hashes)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return bits


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of edited words: (letters more or fewer, row of the word, hash), place by place.

    One letter is left out or becomes a later one of the alphabet. That reaches every
    pair of neighbours from one of its two words.
    """
    rows, length = letters.shape
    power = _powers(length)
    terms = letters * power[:length]
    before, total = np.zeros(rows, np.uint64), terms.sum(1, dtype=np.uint64)
    for at in range(length):
        after = total - before - terms[:, at]
        yield -1, np.arange(rows), mix(before + after * _BACK)
        row, new = np.nonzero(alphabet > letters[:, at, None])
        yield 0, row, mix(total[row] + (alphabet[new] - letters[row, at]) * power[at])
        before = before + terms[:, at]


def near_words(vocabulary: DataFrame, words_per_block: int = 4, most_blocks: int = 1 << 21) -> DataFrame:
    """(a, b) for words that differ by one inserted, deleted or replaced letter, in both orders.

    ``vocabulary`` has distinct words in column ``word``. All filters together hold about
    ``most_blocks`` blocks of 64 bits at most. With more words than those have room for,
    they let more false edits pass, which the join removes.
    """
    spark = vocabulary.sparkSession

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows, letters in _by_length(batch):
                hashes = mix((letters * _powers(length)[:length]).sum(1, dtype=np.uint64))
                yield pd.DataFrame({
                    "word": batch["word"][rows], "size": length, "key": hashes.view(np.int64), "bits": _bits(hashes).view(np.int64)
                })

    path = new_folder(spark, "hashed-words")
    vocabulary.select("word").mapInPandas(hashed, "word string, size int, key long, bits long").write.parquet(path)
    known = spark.read.parquet(path)
    letter = F.explode(F.array_distinct(F.split("word", "")))
    alphabet = np.array(sorted(ord(r[0]) for r in known.select(letter).distinct().collect() if r[0]), np.uint64)
    n_words = known.count()
    scale = min(1.0, most_blocks * words_per_block / max(1, n_words)) / words_per_block
    sizes = known.groupBy("size").agg(F.ceil(F.count("*") * scale).cast("long").alias("blocks"))
    block = F.pmod(F.shiftrightunsigned("key", 32), F.col("blocks"))
    filled = known.join(F.broadcast(sizes), "size").groupBy("size", "blocks", block.alias("block")).agg(F.bit_or("bits").alias("bits"))
    filters = {int(size): _filter(rows) for size, rows in filled.toArrow().to_pandas().groupby("size")}

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for length, rows, letters in _by_length(batch):
                keys = batch["key"][rows].to_numpy()
                for change, row, hashes in _edits(letters, alphabet):
                    blocks = filters.get(length + change)
                    if blocks is not None:
                        bits = _bits(hashes)
                        hit = blocks[(hashes >> np.uint64(32)) % np.uint64(len(blocks))] & bits == bits
                        found.append(np.stack([keys[row[hit]], hashes[hit].view(np.int64)]))
            yield pd.DataFrame(np.concatenate(found, 1).T, columns=["key_a", "key_b"])

    maybe = known.select("word", "key").repartition(1 + n_words // 20_000, "key").mapInPandas(probe, "key_a long, key_b long").distinct()
    first, second = (known.select(F.col("key").alias(f"key_{c}"), F.col("word").alias(c)) for c in "ab")
    pairs = maybe.join(second, "key_b").join(first, "key_a").where(F.levenshtein("a", "b", 1) == 1).select("a", "b")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _filter(rows: pd.DataFrame) -> np.ndarray:
    blocks = np.zeros(rows["blocks"].iloc[0], np.uint64)
    blocks[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return blocks


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in ``text``, A-Z in
    lower case, that have ``least_letters`` letters and stand ``least_count`` times in
    the corpus. ``n`` counts them, ``n_near`` the words one letter away. ``form`` is the
    commonest of those, the first in code-point order among equals, if it is ``ratio``
    times as common as the word; ``form_n`` is its count. ``root`` is the last word that
    forms lead to, the word itself without any.

    Null and empty texts have no words; repeated rows count each time.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common as its variant")
    spark, path = docs.sparkSession, new_folder(docs.sparkSession, "vocabulary")
    count_words(docs, least_letters).where(F.col("n") >= least_count).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    best = F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form")))
    of_word = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    path = new_folder(spark, "forms")
    vocabulary.join(of_word, "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ).write.parquet(path)
    forms = spark.read.parquet(path)
    steps = math.log(max(1, forms.agg(F.max("form_n")).first()[0] or 1), ratio)
    roots = _last_forms(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), steps)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(links: DataFrame, steps: float) -> DataFrame:
    """The end of every chain of forms; each round doubles how far a link reaches.

    Counts grow by a fixed ratio along a chain, so ``steps`` bounds its length.
    """
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):
        path = new_folder(links.sparkSession, "roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(path)
        links = links.sparkSession.read.parquet(path)
    return links
