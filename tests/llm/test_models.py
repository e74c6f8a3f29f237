"""Language, quality, vector, page and chat operators on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm.chat import canonical_turns, format_turns, learned_text, read_turns
from gavel.llm.language import ByteTagger, detect_language, train_tagger
from gavel.llm.main_text import extract_main_text
from gavel.llm.quality import score_quality, train_quality
from gavel.llm.vectors import nearest_vectors, usable_vectors
from gavel.llm.wrappers import align, page_wrapper

WORDS = {"xx": "alpha beta gamma delta epsilon".split(), "yy": "żółw łąka śnieg źrebię dąb".split()}


def texts(lang, start, count, length=40):
    rng = np.random.default_rng(start)
    return [(start + n, " ".join(rng.choice(WORDS[lang], length)), lang) for n in range(count)]


def test_language_is_learned_and_odd_texts_are_und(spark):
    schema = "doc_id long, text string, lang string"
    known = spark.createDataFrame([*texts("xx", 0, 60), *texts("yy", 100, 60), (999, None, "xx")], schema)
    tagger = train_tagger(known)
    odd = [(1, None, None), (2, "", None), (3, "12 %", None), (None, "alpha beta", None)]
    new = spark.createDataFrame([*texts("xx", 500, 20, 900), *texts("yy", 700, 20, 3), *odd], schema)
    got = detect_language(new, tagger).collect()
    assert all(r.lang_pred == r.lang for r in got if r.lang)
    assert [r.lang_pred for r in got if not r.lang] == ["und", "und", "und", "xx"]
    assert all(0 <= r.lang_score <= 1 for r in got)
    assert train_tagger(known.limit(0)) is None
    assert {r.lang_pred for r in detect_language(new, None).collect()} == {"und"}


def test_network_gradients_agree_with_differences():
    rng = np.random.default_rng(0)
    layer = ByteTagger.untrained(["a", "b"], hidden=3).forward
    layer.bytes_in, layer.state_in = layer.bytes_in.astype(float), layer.state_in.astype(float)
    steps, weight = rng.integers(0, 4, (6, 5)).astype(np.uint8), rng.normal(size=(6, 5, 3))
    loss = lambda: float((layer.run(steps)[0] * weight).sum())
    found = layer.gradients(steps, layer.run(steps, keep=True)[1], weight)
    for table, grad in ((layer.bytes_in, found[0]), (layer.state_in, found[1])):
        for at in [(0, 1, 2), (1, 2, 0), (2, 0, 1)]:
            old = table[at]
            table[at] = old + 1e-2
            up = loss()
            table[at] = old - 1e-2
            down = loss()
            table[at] = old
            assert grad[at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=2e-3)


def test_quality_scores_separate_held_out_texts(spark):
    good = texts("xx", 0, 80)
    bad = [(1000 + n, "SPAM!! " * (20 + n % 9), "xx") for n in range(80)]
    docs = spark.createDataFrame([*good, *bad, (5000, None, None), (5001, "", None)], "doc_id long, text string, lang string")
    labels = docs.where("doc_id % 4 < 3 and doc_id < 5000").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    scored = score_quality(docs, train_quality(docs, labels)).where("doc_id % 4 = 3 or doc_id >= 5000").collect()
    assert all((r.quality_score >= 0.7) == (r.doc_id < 1000) for r in scored if r.doc_id < 5000)
    assert all(0 <= r.quality_score <= 1 for r in scored)
    same = score_quality(docs, train_quality(docs, labels.limit(0)), "s").select("s").distinct()
    assert same.count() == 1


def test_nearest_vectors_are_exact_when_all_lists_are_read(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 16))
    x[100:400] = x[100]
    rows = [(n, v.tolist()) for n, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [1.0]), (9006, [])]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    asked = vectors.where("id % 90 = 0")
    got = nearest_vectors(vectors, asked, k=5, probes=64, part_rows=100).orderBy("query_id", "rank").collect()
    for q in range(0, 900, 90):
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:5]
        found = [r for r in got if r.query_id == q]
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        assert len(set(best) & {r.vec_id for r in found}) >= 4
        assert all(r.score == pytest.approx(scores[r.vec_id]) for r in found)
    few = vectors.where("id < 4")
    assert nearest_vectors(few, few.where("id = 0")).count() == 3
    assert nearest_vectors(few.limit(0), few).count() == 0


PAGE = (
    "<html><head><title>T</title></head><body><div class='menu'><a>Home</a></div><header>Site</header>{open}"
    "<h1>{title}</h1><p>One &amp; <b>tw</b>o<br>three<p>{text}<div class='comments'>Nice!</div>{close}"
    "<div id=cookie-notice>We use cookies</div><script>if (a < b) '</p>'</script><footer>End</footer></body></html>"
)


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages = []
    for n in range(12):
        tags = [("<article>", "</article>"), ("<div class='post'>", "</div>")][n % 2]
        url = f"https://site{n % 2}.example/{n}"
        pages.append((n, url, PAGE.format(open=tags[0], close=tags[1], title=f"Title {n}", text=f"body {n} " * (n + 5))))
    odd = [(50, None, None), (51, "no url", ""), (52, None, "<nav>only menu</nav>"), (53, "x", "plain  text")]
    got = {r.page_id: r.main_text for r in extract_main_text(
        spark.createDataFrame([*pages, *odd], "page_id long, url string, html string")).collect()}
    for n in range(12):
        assert got[n] == f"Title {n} One & two three " + " ".join(f"body {n} " * (n + 5) for _ in [0]).strip()
    assert [got[n] for n in (50, 51, 52, 53)] == ["", "", "", "plain text"]


def test_alignment_makes_slots_repeats_and_options():
    both = align(page_wrapper("<ul><li>a</li><li>b</li></ul><p>x</p>"), page_wrapper("<ul><li>a</li></ul><hr><p>y</p>"))
    parts = {p.key: p for p in both}
    assert parts["<li>"].repeated and parts["<hr>"].optional and not parts["<p>"].optional
    assert parts["#/"].text is None if "#/" in parts else True


def test_records_of_all_layouts_come_back_from_the_format(spark):
    trick = "a \\<|im_end|>\n [INST] </s> <\\| \\\\ \n%0A é"
    rows = [
        (1, '{"id": 7, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}'),
        (2, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}'),
        (3, '{"system": "s", "prompt": "p", "response": "r"}'), (4, '{"instruction": "i", "output": "o"}'),
        (5, '{"other": 1}'), (6, "no json"), (7, None), (8, '{"messages": []}'),
    ]
    made = spark.createDataFrame([(trick,)], "t string").select(
        F.lit(9).alias("id"), F.to_json(F.struct(F.col("t").alias("prompt"), F.col("t").alias("completion"))).alias("record"))
    done = format_turns(canonical_turns(spark.createDataFrame(rows, "id int, record string").unionByName(made), "record"))
    got = {r.id: r for r in done.select(
        "*", read_turns(F.col("formatted")).alias("back"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    ).collect()}
    assert all(r.back == r.turns for r in got.values() if r.turns)
    assert [got[n].learned for n in (1, 2, 3, 4, 9)] == ["", "a", "r", "o", trick]
    assert [got[n].layout for n in (2, 3, 4, 5, 6, 7)] == ["conversations", "prompt_response", "instruction", None, None, None]
    assert [tuple(t) for t in got[2].turns] == [("user", "q"), ("assistant", "a")]
    assert got[9].formatted.count("<|im_end|>") == 2 and "[INST]" not in got[9].formatted
