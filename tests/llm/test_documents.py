"""Document operators on small texts made up for these tests, against plain loops."""

import random
from collections import Counter

import pytest

from gavel.llm.decontaminate import drop_contaminated, find_benchmark_copies
from gavel.llm.mixing import mix_sources, queue_documents, source_targets
from gavel.llm.near_duplicates import keep_one_per_class, near_duplicate_classes, shortest_prefix
from gavel.llm.repeated_text import repeated_passages
from gavel.llm.sharding import interleave_shards

SCHEMA = "doc_id long, text string, source string, Mix string, shard string, `key` string, id long"


def random_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "m", "x", "k", 1) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    long, shared = random_text(1, 4000), random_text(2, 30)
    near = random_text(3, 200).split()
    changed = [*near[:100], "changed", *near[101:]]
    rows = [(1, None, "a"), (2, "", None), (3, " \n\t", "a"), (4, "é word", "b"), (5, long, "hot")]
    rows += [(6, long, "hot"), (7, " ".join(near), "hot"), (8, " ".join(changed), "a")]
    rows += [(n, f"{random_text(n, 40)} {shared} {random_text(-n, 20)}", "hot") for n in range(10, 40)]
    return rows + [(50, "same row", "b"), (50, "same row", "b")]


def removed_by_hand(rows):
    first, out = {}, {}
    for doc, text in sorted((i, (t or "").encode()) for i, t, _ in rows):
        gone = set()
        for at in range(len(text) - 49):
            if first.setdefault(text[at : at + 50], doc) < doc:
                gone.update(range(at, at + 50))
        out[doc] = (len(text), len(gone), bytes(b for n, b in enumerate(text) if n not in gone))
    return out


@pytest.mark.parametrize("block, shard", [(2 << 20, 16 << 20), (3000, 7000)])
def test_repeated_passages_match_a_scan_of_all_strings(spark, odd_rows, block, shard):
    got = repeated_passages(documents(spark, odd_rows).repartition(3), block, shard).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == removed_by_hand(odd_rows)
    assert len(got) == len(odd_rows)
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_removed for r in got)


def test_near_duplicates_are_found_and_others_left_alone(spark, odd_rows):
    docs = documents(spark, odd_rows)
    classes = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert classes[6].class_id == 5 and classes[8].class_id == 7 and classes[8].n_links == 1
    assert all(r.class_id == i for i, r in classes.items() if i not in (6, 8))
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _, _ in odd_rows} - {6, 8})


def test_a_crowded_group_of_near_copies_is_one_class(spark):
    base = random_text(9, 150).split()
    rows = [(n, " ".join([*base[:n], f"w{n}", *base[n + 1 :]]), "s") for n in range(100)]
    classes = near_duplicate_classes(documents(spark, rows)).collect()
    assert {r.class_id for r in classes} == {0} and min(r.n_links for r in classes) >= 1


def test_near_copies_are_found_among_texts_that_share_boilerplate(spark):
    """Any two texts share three quarters of their shingles, but only two of a pair are near copies."""
    common, rows = random_text(11, 216), []
    for pair in range(150):
        own = random_text(1000 + pair, 38).split()
        changed = ["other" if n in (4, 12, 20, 28) else w for n, w in enumerate(own)]
        rows += [(2 * pair, f"{common} {' '.join(own)}", "s"), (2 * pair + 1, f"{common} {' '.join(changed)}", "s")]
    classes = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(documents(spark, rows)).collect()}
    assert classes == {n: (n - n % 2, 1) for n in range(300)}


def test_prefixes_shorten_until_the_recall_is_reached():
    assert shortest_prefix(0.99, 0.9) == 8
    assert shortest_prefix(0.8, 0.995) == 5
    assert shortest_prefix(0.1, 0.999) == 1


def test_changed_numbers_names_and_units_are_still_a_leak(spark):
    question = "Yesterday Anna walked {a} km to the old market and bought {b} red apples for her brother {c} before the rain"
    items = [(1, question.format(a=3, b=12, c="Tom")), (2, None), (3, "too short"), (1, question.format(a=3, b=12, c="Tom"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    copy = question.format(a=7, b=30, c="Bob").replace("Anna", "Maria").replace("km", "miles")
    twice = "She gave {} pens and {} pens to the tall girl who sat near the open window all day"
    more = spark.createDataFrame([(4, twice.format(5, 5))], "item_id long, text string")
    rows = [(1, f"Intro words. {copy} and more.", "a"), (2, random_text(5, 300), "a"), (3, None, None), (None, "x", "a"),
            (4, twice.format(8, 8), "a"), (5, twice.format(8, 9), "a"), (6, question.format(a=3, b=12, c="Tom"), "a")]
    docs = documents(spark, rows)
    found = find_benchmark_copies(docs, benchmark.unionByName(more)).collect()
    # document 5 fills the numbers with two values, but repeats 13 words in a row after them
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (4, 4), (5, 4), (6, 1)}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3, None, 4, 5}


def test_values_that_contradict_each_other_are_no_leak(spark):
    """No 13 words in a row are equal here, so that the values alone decide. The question is made up."""
    question = "Near the open window the tall girl gave {} pens and {} pens to her friend before the rain"
    benchmark = spark.createDataFrame([(1, question.format(5, 5))], "item_id long, text string")
    docs = documents(spark, [(1, question.format(8, 8), "a"), (2, question.format(8, 9), "a")])
    assert [r.doc_id for r in find_benchmark_copies(docs, benchmark).collect()] == [1]


def test_one_odd_value_does_not_hide_the_rest_of_a_copy(spark):
    """No 13 words in a row are equal, but all values agree up to the last name. The question is made up.

    Its first two words stand only in runs of mostly placeholders, so they do not count.
    """
    question = ("On day {} the baker Anna sold {} loaves to the people of the small town and kept {} loaves "
                "for the poor while her uncle counted {} coins behind the shop with {}")
    benchmark = spark.createDataFrame([(1, question.format(2, 30, 4, 50, "Anna"))], "item_id long, text string")
    texts = [question.format(3, 40, 5, 60, "Anna"), question.format(3, 40, 5, 60, "Maria")]
    found = find_benchmark_copies(documents(spark, [(n, t, "a") for n, t in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.words) for r in found} == {(0, 32), (1, 31)}


def test_a_question_copied_in_another_letter_case_is_a_leak(spark):
    """The questions are made up for this test."""
    question = "Die große Katze von Anna De Vries sprang am Montag über 3 alte Zäune und lief nach Hause"
    benchmark = spark.createDataFrame([(1, question), (2, random_text(6, 9))], "item_id long, text string")
    texts = [question.upper(), f"und {question.lower()} dann", random_text(6, 9).upper(), " ".join(question.upper().split()[:12])]
    found = find_benchmark_copies(documents(spark, [(n, t, "a") for n, t in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.words) for r in found} == {(0, 1, 18), (1, 1, 18), (2, 2, 9)}


def test_targets_share_what_small_sources_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got["a"] == 20 and got[None] == 0
    assert got["b"] == pytest.approx((3015 - 20) / 3) and got["c"] == pytest.approx(2 * got["b"])


def test_each_source_gets_its_words(spark):
    rows = [(n, random_text(n, 10 + n % 30), "abc"[min(2, n % 5)]) for n in range(600)] + [(-1, None, None), (-2, "", "a")]
    docs = documents(spark, rows)
    plan = queue_documents(docs, name="place").select("doc_id", "source", "place.*").collect()
    taken = Counter()
    for r in plan:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    for r in plan:
        assert r.target - 40 <= taken[r.source] <= r.target
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_every_shard_has_the_mixture(spark):
    rows = [(n, "t", "hot" if n % 3 else f"s{n % 4}") for n in range(1000)] + [(1, "t", None), (1, "t", None)]
    docs = documents(spark, rows)
    got = interleave_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    for s, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    hot = Counter(r.shard for r in got if r.source == "hot")
    assert max(hot.values()) - min(hot.values()) <= 2
    few = interleave_shards(documents(spark, rows[:3]), 7).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeated_passages(none), near_duplicate_classes(none), keep_one_per_class(none), mix_sources(none),
        find_benchmark_copies(none, benchmark), drop_contaminated(none, benchmark), interleave_shards(none),
    ):
        assert result.count() == 0
