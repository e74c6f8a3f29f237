"""Balanced ordered operators equal the plain single-window answers, hot keys included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.operators.sequence import (
    busy_keys, later_minimum, latest_before, neighbour_in_sequence, number_rows, range_of, running_sum, totals_at,
)


def _rows(spark, n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 60)  # key 1 is hot
        rows.append((key, i * 7 + rnd.randint(0, 3), rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "k long, o long, v long").dropDuplicates(["k", "o"])
    # A redelivered copy of a few rows.
    return df, df.unionByName(df.limit(25))


def test_previous_and_next_match_lag_and_lead(spark):
    df, with_copies = _rows(spark)
    w = Window.partitionBy("k").orderBy("o")
    expected = df.select("k", "o", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    prev = neighbour_in_sequence(with_copies, ["k"], "o", ["v"], "prev", rows_per_bucket=50)
    nxt = neighbour_in_sequence(with_copies, ["k"], "o", ["v"], "next", direction="next", rows_per_bucket=50)
    got = prev.select("k", "o", F.col("prev.v").alias("p")).join(
        nxt.select("k", "o", F.col("next.v").alias("n")), ["k", "o"]
    )
    assert got.count() == df.count()
    assert got.exceptAll(expected).count() == 0


def test_running_sum_and_numbering_match_windows(spark):
    df, _ = _rows(spark)
    w = Window.partitionBy("k").orderBy("o")
    expected = df.select("k", "o", F.sum("v").over(w).alias("s"), F.row_number().over(w).cast("long").alias("r"))
    summed = running_sum(df, ["k"], "o", "v", "s", rows_per_bucket=50)
    numbered = number_rows(df, [("o", True)], partition_by=["k"], alias="r")
    got = summed.select("k", "o", "s").join(numbered.select("k", "o", "r"), ["k", "o"])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    desc = number_rows(df, [("v", False), ("o", True)], alias="r")
    plain = df.select("k", "o", F.row_number().over(Window.orderBy(F.col("v").desc(), "o")).cast("long").alias("r"))
    assert desc.select("k", "o", "r").exceptAll(plain).count() == 0


def test_later_minimum_reads_each_row_once(spark):
    """A frame that ends at the last row is read anew for every row."""
    df = spark.createDataFrame([(1, n, (n * 7) % 10) for n in range(10)], "k long, seq long, v long")
    found = later_minimum(df, ["k"], "seq", "v", "low")
    later = {n: min(((m * 7) % 10 for m in range(n + 1, 10)), default=None) for n in range(10)}
    assert {r.seq: r.low for r in found.collect()} == later
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()


def shuffles_of_rows(df):
    """Shuffles on the way of the rows themselves, without those of tables joined to them."""
    plan, found = df._jdf.queryExecution().executedPlan().initialPlan(), 0
    while not plan.children().isEmpty():
        found += plan.nodeName() == "Exchange"
        plan = plan.children().head()
    return found


def test_ranges_of_busy_keys_are_shared_and_change_no_result(spark):
    df, _ = _rows(spark)
    assert 1 in busy_keys(df, "k", 0.3) and len(busy_keys(df, "k", 0.3)) <= 4
    cut = df.withColumn("part", range_of("o", F.lit(900), "k", [1]))
    assert cut.where("k = 1").select("part").distinct().count() > 10
    assert cut.where("k <> 1 and part is not null").isEmpty()
    got = later_minimum(cut, ["k"], "o", "v", "low", part="part")
    got = latest_before(got.withColumn("even", F.expr("if(v % 2 = 0, v, null)")), ["k"], "o", ["even"], part="part")
    w = Window.partitionBy("k").orderBy("o")
    expected = df.select(
        "k", "o", F.min("v").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("low"),
        F.last(F.expr("if(v % 2 = 0, v, null)"), True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before_even"),
    )
    assert got.select(*expected.columns).exceptAll(expected).isEmpty()
    assert got.count() == df.count()
    assert shuffles_of_rows(got) - shuffles_of_rows(cut) == 1


def test_totals_leave_out_rows_of_the_same_place(spark):
    rows = [("a", -5, 2), ("a", 1, 10), ("a", 1, 20), ("a", 900, 0), ("b", 1, 7), ("b", 3, -7), ("b", 4, 0)]
    df = spark.createDataFrame([*rows, (None, 2, 1)], "k string, at long, v long")
    got = totals_at(df, "k", "at", ["v"], F.lit(2)).where("k is not null")
    expected = [(k, at, v, sum(w for j, b, w in rows if j == k and b < at)) for k, at, v in rows]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert shuffles_of_rows(got) == 1
