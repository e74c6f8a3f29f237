"""Spelling groups against a plain comparison of all words, on texts made up for these tests."""

import random
import re
from collections import Counter

from gavel.llm.spelling import count_words, group_spellings, near_words

LOWER = {c: c + 32 for c in range(65, 91)}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped_by_hand(texts, least_letters=6, least_count=5, ratio=5):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: k for w, k in runs.items() if len(w) >= least_letters and k >= least_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def made_up_texts(rng):
    bases = ["".join(rng.choices("abcdeé×", k=rng.randint(5, 9))) for _ in range(60)]
    texts = []
    for base in bases:
        word, count = base, 2000
        while count >= 3:
            texts += [f"{word} {word.upper()}, {word}-"] * (count // 3)
            at, count = rng.randrange(len(word)), count // rng.choice([4, 6, 9])
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abcß") + word[at:], word[:at] + "b" + word[at + 1 :]])
    return [*texts, None, "", "x" * 40_000, *["y" * 3000, "y" * 2999] * 5, *["жabcdef ж"] * 5]


def test_groups_match_a_comparison_of_all_words(spark):
    texts = made_up_texts(random.Random(3))
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n long, word string").repartition(4)
    got = [tuple(r) for r in group_spellings(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == grouped_by_hand(texts)
    assert sum(form is not None and form != root for _, form, root, *_ in got) > 5


def test_full_filters_lose_nothing(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcd", k=rng.randint(4, 6))) for _ in range(900)})
    vocabulary = spark.createDataFrame([(w,) for w in words], "word string")
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    for most_blocks in (1 << 21, 8):
        assert {tuple(r) for r in near_words(vocabulary, most_blocks=most_blocks).collect()} == expected


def test_counts_do_not_depend_on_what_a_task_holds(spark):
    docs = spark.createDataFrame([("one two",), ("Two three two",)] * 20, "text string").coalesce(1)
    for most_held in (1, 100_000):
        got = {r.word: r.n for r in count_words(docs, most_held=most_held).collect()}
        assert got == {"one": 20, "two": 60, "three": 20}


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
