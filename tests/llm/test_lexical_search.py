"""Ranked search against a plain loop over all documents and queries."""

import math
import os
import random
import re
from collections import Counter

import pytest

from gavel.llm.jobs import benchmark_search
from gavel.llm.lexical_search import rank_documents
from gavel.sources.tables import read_table

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked_by_hand(docs, queries, top=10):
    held = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in docs]
    sizes = {k: c.total() for k, (_, c) in enumerate(held)}
    n_docs, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    df = Counter(term for _, c in held for term in c)
    out = []
    for item, text in set(queries):
        found = []
        for k, (doc, c) in enumerate(held):
            m = 25 + 75 * sizes[k] * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in WORD.findall((text or "").translate(LOWER)) if t in c
            )
            if score:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_whole_tables_match_a_plain_loop(spark, tables):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text").collect()
    assert rows(benchmark_search(spark, data_dir)) == ranked_by_hand(map(tuple, docs), map(tuple, items))


def test_odd_rows_ties_and_blocks_of_queries(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(30)] + ["É", "é", "Ünit", "ünit", "x_y", "a\xa0b"]
    docs = [(n, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for n in range(3000)]
    docs += [(4000 + n, "W1 w2, w2!") for n in range(50)] + [(7, None), (8, ""), (9, "w3 " * 50_000)] * 2
    queries = [(1, "w1 W2 w2"), (1, "w1 W2 w2"), (2, None), (3, ""), (4, "absent"), (None, "É w3"), (5, " ".join(words) * 9)]
    given = spark.createDataFrame([(*r, 1, "s") for r in docs] + [(None, "w1", 1, "s")], "doc_id long, text string, n long, terms string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = ranked_by_hand(docs, [q for q in queries if q[0]]) + ranked_by_hand(docs, [(0, "É w3")])
    for block_bytes in (4 << 20, 600):
        got = rank_documents(given.repartition(2), asked, block_bytes=block_bytes).fillna(0, ["item_id"])
        assert rows(got) == sorted(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert rank_documents(none, some).collect() == [] and rank_documents(some, none).collect() == []
