"""Classes and links of near copies against a comparison of all texts, made up for these tests."""

import random

from gavel.llm.near_duplicates import _mostly_wanted, keep_one_per_class, near_duplicate_classes


def shingles(text, words=5):
    run = (text or "").split()
    width = min(words, len(run))
    return frozenset(tuple(run[k : k + width]) for k in range(len(run) - width + 1)) if width else None


def classes_by_hand(docs, similarity=0.8):
    sets = {i: shingles(t) for i, t in docs}
    different = set(sets.values()) - {None}
    near = {
        s: {o for o in different if o != s and len(s & o) >= similarity * len(s | o)} for s in different
    }
    out = {}
    for doc, own in sets.items():
        seen, todo = {own}, [own]
        while todo:
            fresh = near.get(todo.pop(), set()) - seen
            seen |= fresh
            todo += fresh
        out[doc] = (min(i for i, s in sets.items() if s in seen) if own else doc, len(near.get(own, ())))
    return out


def crowd(rng, texts, changes, shared=160, own=0):
    """Texts that share boilerplate; each has some changed words and, if wanted, words of its own."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(shared)]
    for _ in range(texts):
        words = list(base)
        for _ in range(rng.randint(1, changes)):
            words[rng.randrange(shared)] = f"c{rng.randrange(10**6)}"
        yield " ".join(words + [f"o{rng.randrange(10**6)}" for _ in range(own)])


def test_no_link_is_lost_in_crowds(spark):
    rng = random.Random(11)
    texts = [*crowd(rng, 400, 1), *crowd(rng, 700, 5), *crowd(rng, 300, 1, own=60)]
    texts += [texts[3], texts[900], "short text", "short text", None, None, "", " ".join(["same"] * 20_000)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    given = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, id long, block string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(given).collect()}
    expected = classes_by_hand(docs)
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in expected.items()}
    assert got == expected and got[0][1] > 300


def test_rows_are_judged_by_their_own_text(spark):
    rng = random.Random(12)
    one, two, three = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (None, one + " more"), (None, three), (None, three), (4, two + " x"), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "m", 1) for i, t in rows], "doc_id long, text string, mark string, row int")
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, one), (2, two), (None, three), (5, None), (6, "")], key=str
    )


def test_texts_outside_of_crowds_are_left_where_they_are(spark):
    texts = spark.range(4000).selectExpr("id AS doc_id", "id * 7 AS mark", "'some text' AS text")
    wanted = texts.where("doc_id % 10 = 3").select("doc_id", "mark")
    kept = _mostly_wanted(texts, wanted)
    found = {r.doc_id for r in kept.collect()}
    assert kept.columns == texts.columns and set(range(3, 4000, 10)) <= found and len(found) < 600
    assert _mostly_wanted(texts, wanted.limit(0)).isEmpty()
