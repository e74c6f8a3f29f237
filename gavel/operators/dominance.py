"""Exact 2-D dominance counts: for each row p, how many rows q have
``x_q > x_p`` and ``y_q < y_p``.

This is what "how many later actions arrived before this one" asks. Pairing
every row with its candidates would be quadratic, so the plane is cut into
a grid of ``x`` ranges times ``y`` ranges:

    D(p) = rows q in p's x range
         + rows q in p's y range, but in a later x range
         + rows q in later x ranges and earlier y ranges

The first two are counted inside their range by a vectorised merge-sort count, the
last one comes from running sums over the cells of the grid. Rows pass by the tasks of the
x ranges and then by those of the y ranges, adding up their count on the way. Both columns are replaced by the
rows' places in their order first, with equal ``y`` put in order of ``x``: places
have no gaps and no ties, so every range holds the same number of rows, however
the values cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.sequence import number_rows


def _smaller_before(rank: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each position i, the sum of ``weight[j]`` over j < i with rank[j] < rank[i].

    Bottom-up merge levels: at run size s, every element of a right run
    gains the weight of the elements of its left run with a smaller rank,
    found for all runs at once with one sorted-key ``searchsorted``.
    """
    m = len(rank)
    out = np.zeros(m, dtype=np.int64)
    if m < 2:
        return out
    pos = np.arange(m, dtype=np.int64)
    span = np.int64(m + 1)
    s = 1
    while s < m:
        pair = pos // (2 * s)
        is_left = (pos % (2 * s)) < s
        lk = pair[is_left] * span + rank[is_left]
        lw = weight[is_left]
        order = np.argsort(lk, kind="stable")
        lk = lk[order]
        cum = np.concatenate(([0], np.cumsum(lw[order])))
        rp = pair[~is_left]
        hi = np.searchsorted(lk, rp * span + rank[~is_left], side="left")
        lo = np.searchsorted(lk, rp * span, side="left")
        out[~is_left] += cum[hi] - cum[lo]
        s *= 2
    return out


def dominance_counts(x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None) -> np.ndarray:
    """Sum of w over rows q with x_q > x_p and y_q < y_p, for every row p."""
    m = len(x)
    if w is None:
        w = np.ones(m, dtype=np.int64)
    if m == 0:
        return np.zeros(0, dtype=np.int64)
    # Visit rows by x descending; equal x by y descending, so rows sharing an
    # x never count each other (their y is never smaller than a later one's).
    order = np.lexsort((-y, -x))
    y_rank = np.unique(y, return_inverse=True)[1].astype(np.int64)
    counts = _smaller_before(y_rank[order], np.asarray(w, dtype=np.int64)[order])
    out = np.empty(m, dtype=np.int64)
    out[order] = counts
    return out


def overtake_counts(
    df: DataFrame,
    x: str,
    y: str,
    row: str,
    alias: str,
    rows_per_group: int = 250_000,
    weight: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """``row, within, alias``: for each row, the number of rows with larger ``x`` and smaller ``y``.

    With ``weight``, an integer column, the sum of their weights. ``within`` names columns
    without nulls that such rows must share. ``x`` and ``y`` are long columns, ``x``
    without repeated values within a group; ``row`` is any column that the caller knows
    rows by. One call of numpy counts a range of at most ``rows_per_group`` rows.
    """
    names = [row, *within]
    kept = [f"_c{i}" for i in range(len(names))]
    groups = kept[1:]
    weights = [] if weight is None else [F.col(weight).cast("long").alias("_w")]
    pts = df.select(*[F.col(c).alias(k) for k, c in zip(kept, names)], F.col(x).alias("_vx"), F.col(y).alias("_vy"), *weights)
    # Places run on from group to group, so the ranges of a group are cut from those of all rows.
    by_group = [(g, True) for g in groups]
    pts = number_rows(pts, [*by_group, ("_vx", True)], alias="_x").drop("_vx")
    pts = number_rows(pts, [*by_group, ("_vy", True), ("_x", True)], alias="_y").drop("_vy")

    def range_at(place: str) -> Column:
        return F.floor(F.col(place) / rows_per_group)

    def in_x_range(rows: pa.Table) -> pa.Table:
        return rows.append_column("_n", pa.array(counts(rows, rows["_x"].to_numpy())))

    def in_y_range(rows: pa.Table, cells: pa.Table) -> pa.Table:
        cells, x_range = cells.sort_by("_a"), rows["_x"].to_numpy() // rows_per_group
        outside = cells["_outside"].to_numpy()[np.searchsorted(cells["_a"].to_numpy(), x_range)]
        total = rows["_n"].to_numpy() + counts(rows, x_range) + outside
        return rows.select(kept).append_column("_n", pa.array(total))

    def counts(rows: pa.Table, x: np.ndarray) -> np.ndarray:
        return dominance_counts(x, rows["_y"].to_numpy(), rows["_w"].to_numpy() if weight else None)

    met = pts.groupBy(*groups, range_at("_x")).applyInArrow(in_x_range, pts.select("*").schema.add("_n", "long"))
    ranges = pts.withColumns({"_a": range_at("_x"), "_b": range_at("_y")})
    cells = _outside(ranges, groups, F.col("_w") if weight else F.lit(1))
    total = met.groupBy(*groups, range_at("_y")).cogroup(cells.groupBy(*groups, "_b")).applyInArrow(
        in_y_range, pts.select(*kept).schema.add("_n", "long")
    )
    return total.select(*[F.col(k).alias(c) for k, c in zip(kept, names)], F.col("_n").alias(alias))


def _outside(pts: DataFrame, groups: list[str], weight: Column) -> DataFrame:
    """For each cell of the grid, the weight in ranges of larger x and smaller y.

    Each x range is added up along y and each y range along x, in tasks of their own. The
    grid has fewer cells than there are rows as long as a range holds more rows than there
    are ranges.
    """
    sums = pts.groupBy(*groups, "_a", "_b").agg(F.sum(weight).cast("long").alias("_n"))
    ends = [end(c).alias(f"{name}{c}") for c in ("_a", "_b") for name, end in (("first", F.min), ("last", F.max))]
    grid = pts.groupBy(*groups).agg(*ends).where(F.col("first_a").isNotNull())
    cells = grid.withColumn("_a", F.explode(F.sequence("first_a", "last_a"))).select(
        *groups, "_a", F.explode(F.sequence("first_b", "last_b")).alias("_b")
    )
    right = Window.partitionBy(*groups, "_b").orderBy(F.desc("_a")).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy(*groups, "_a").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return (
        cells.join(sums, [*groups, "_a", "_b"], "left")
        .withColumn("_right", F.sum("_n").over(right))
        .select(*groups, "_a", "_b", F.coalesce(F.sum("_right").over(below), F.lit(0)).alias("_outside"))
    )
