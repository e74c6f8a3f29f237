"""The corpus pipeline from documents to shards, with rows made up for this test."""

import random
from collections import Counter

import corpus_pipeline
from gavel.sources.store import new_folder
from gavel.sources.tables import read_table
from tests.conftest import data_root


def test_every_stage_takes_effect(spark):
    given = read_table(spark, f"{data_root()}/odd", "documents")
    item = read_table(spark, f"{data_root()}/odd", "benchmark").first()["text"]
    rng = random.Random(2)
    words = [w for (t,) in given.where("lang = 'en'").select("text").limit(50).collect() for w in (t or "").split()]
    text = lambda n: " ".join(rng.choices(words, k=n))
    near, leaked, unique, free = text(200), f"{text(30)} {item} {text(30)}", text(120), text(90)
    rows = [(-1, near), (-2, near + " more"), (None, leaked), (None, free), (-3, unique), (-3, leaked), (-4, "12 34 !"), (-5, None)]
    made = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = given.unionByName(made.select(*[made[f.name].cast(f.dataType) for f in given.schema]))
    docs = docs.selectExpr("*", "'kept' lang_pred", "1 mark", "text shard_text")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, path = docs, new_folder(spark, f"test-{name}")
        stage(spark, docs, f"{data_root()}/odd").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == before.columns + (["shard", "slot"] if name == "shards" else [])
        kept[name] = Counter((r.doc_id, r.text) for r in docs.where("source = 'made up'").collect())
        assert docs.where("lang_pred = 'kept' and mark = 1 and shard_text <=> text").count() == docs.count()
    assert kept["language"] == Counter(r for r in rows if r[0] not in (-4, -5))
    assert set(kept["near_duplicates"]) == {(-2, near + " more"), (-3, unique), (-3, leaked), (None, free)}
    assert set(kept["decontamination"]) == {(-2, near + " more"), (-3, unique), (None, free)}

    places = {}
    for r in docs.select("doc_id", "text", "shard").collect():
        places.setdefault((r.doc_id, r.text), []).append(r.shard)
    twice = [p for p in places.values() if len(p) > 1]
    assert len(twice) > 50 and sum(len(set(p)) < len(p) for p in twice) < 0.25 * len(twice)
