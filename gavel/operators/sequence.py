"""Ordered operations per key that stay balanced when one key is huge.

``lag``/``lead``/running sums over ``Window.partitionBy(key)`` send every row
of a key to one task; with one player or team holding a large share of the
log that task becomes the whole job. These operators cut each key's rows into
ranges of the order column (buckets), work inside each (key, bucket) group,
and carry values across buckets through a per-(key, bucket) summary table
that has at most ``buckets`` rows per key.

The bucket width comes from the order column's minimum, maximum and row count,
evaluated lazily as a scalar subquery inside the same plan; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.store import work_dir

_B = "_bucket"


def order_stats(
    df: DataFrame, order: str, rows_per_bucket: int | None = None
) -> Column:
    """Lazy bucket width for an order column, as one scalar subquery.

    The width makes about sqrt(n) buckets (or n / ``rows_per_bucket``) over
    the column's range. Computing it on the raw table column (a one-column
    scan) lets several operators of one job share it.
    """
    n = F.count(F.lit(1)).cast("double")
    nb = F.ceil(F.sqrt(n)) if rows_per_bucket is None else F.ceil(n / F.lit(float(rows_per_bucket)))
    nb = F.least(F.greatest(nb, F.lit(1)), F.lit(1 << 20)).cast("decimal(20,0)")
    # Decimal arithmetic: the span of a long column (a hash, say) overflows a long.
    span = F.max(order).cast("decimal(20,0)") - F.min(order).cast("decimal(20,0)")
    width = F.coalesce(F.floor(span / nb), F.lit(0)) + F.lit(1)
    return df.agg(width.cast("decimal(20,0)").alias("width")).scalar()


def _bucket_expr(
    df: DataFrame,
    order: str,
    rows_per_bucket: int | None,
    stats: Column | None = None,
) -> Column:
    """Bucket of ``order`` (a long column) such that buckets follow the order.

    With ``rows_per_bucket`` None the number of buckets is about the square
    root of the row count, which balances the size of a (key, bucket) group
    against the number of buckets one key can span. ``stats`` (from
    ``order_stats``) may come from a cheaper source covering the same values.
    """
    width = stats if stats is not None else order_stats(df, order, rows_per_bucket)
    return F.floor(F.col(order).cast("decimal(20,0)") / width).cast("long")


def busy_keys(df: DataFrame, key: str, share: float = 0.001) -> list:
    """The values of ``key`` that hold more than ``share`` of the rows, and maybe others.

    There are at most ``1 / share`` of them, however many rows and keys there are.
    """
    return df.stat.freqItems([key], share).first()[0]


def range_of(order: str, width: Column, key: str, busy: Sequence) -> Column:
    """Number of the range of ``order`` that a row of a busy key lies in; null for other keys.

    The other keys stay whole: nothing has to be carried from range to range for them.
    """
    return F.when(F.col(key).isin(list(busy)), F.floor(F.col(order).cast("decimal(20,0)") / width).cast("long"))


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``on`` where null keys match null keys, keeping one copy of them."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns]
    )
    cond = None
    for c in on:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def drop_copies(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep one row per (keys, order); rows sharing them must be identical."""
    return df.dropDuplicates([*keys, order])


def neighbour_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    alias: str,
    direction: str = "previous",
    rows_per_bucket: int | None = None,
    stats: Column | None = None,
) -> DataFrame:
    """Add ``alias``: a struct of ``order`` and ``values`` from the row with the
    same keys and the closest smaller (``previous``) or larger (``next``) order.

    Null when there is none. Rows sharing keys and order are copies: one is
    kept, inside the same window that finds the neighbours, so removing them
    costs no extra shuffle. Keys must not be null: the carry across buckets
    is a plain equi-join, which reuses the window's partitioning.
    """
    keys = list(keys)
    fields = [order, *values]
    payload = F.struct(*[F.col(c) for c in fields])
    x = df.withColumn(_B, _bucket_expr(df, order, rows_per_bucket, stats))
    w = Window.partitionBy(*keys, _B).orderBy(order)
    first = F.coalesce(F.lag(order).over(w) != F.col(order), F.lit(True))
    unique = x.withColumn("_first", first).where(F.col("_first")).drop("_first")
    across = Window.partitionBy(*keys).orderBy(_B)
    if direction == "previous":
        inner = F.lag(payload).over(w)
        edge_flag = F.lead(order).over(w).isNull()
        carry = F.lag("_edge").over(across)
    elif direction == "next":
        inner = F.lead(payload).over(w)
        edge_flag = F.lag(order).over(w).isNull()
        carry = F.lead("_edge").over(across)
    else:
        raise ValueError("direction must be 'previous' or 'next'")
    # The last (or first) row of each (key, bucket) comes out of the same
    # window pass; the carry window sees one row per bucket of a key.
    marked = unique.withColumns({"_inner": inner, "_edge_row": edge_flag})
    edges = marked.where(F.col("_edge_row")).select(*keys, _B, payload.alias("_edge"))
    carried = edges.select(*keys, _B, carry.alias("_carry"))
    return (
        marked.join(carried, [*keys, _B], "left")
        .withColumn(alias, F.coalesce(F.col("_inner"), F.col("_carry")))
        .drop("_inner", "_carry", "_edge_row", _B)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    alias: str,
    rows_per_bucket: int | None = None,
    stats: Column | None = None,
) -> DataFrame:
    """Add ``alias``: sum of ``value`` over rows with the same keys and an
    order up to and including this row's. Rows must be unique per (keys, order)
    and keys must not be null.
    """
    keys = list(keys)
    x = df.withColumn(_B, _bucket_expr(df, order, rows_per_bucket, stats))
    w = (
        Window.partitionBy(*keys, _B)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = x.groupBy(*keys, _B).agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(
        Window.partitionBy(*keys)
        .orderBy(_B)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = totals.select(*keys, _B, F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        x.withColumn("_within", F.sum(value).over(w))
        .join(carried, [*keys, _B], "left")
        .withColumn(alias, F.col("_before") + F.col("_within"))
        .drop("_before", "_within", _B)
    )


def totals_at(df: DataFrame, key: str, at: str, values: Sequence[str], stats: Column | None = None) -> DataFrame:
    """Add ``before_<value>``: the sum of ``value`` over all rows with the same key and a
    smaller ``at``. Rows may share a place; they do not count for each other. Neither ``at``
    nor a value may be null. Rows without a key get sums of no meaning.
    """
    x = df.withColumn(_B, _bucket_expr(df, at, None, stats))
    inside = Window.partitionBy(key, _B).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = x.groupBy(key, _B).agg(*[F.sum(v).alias(v) for v in values]).select(
        key, _B, *[F.sum(v).over(earlier).alias(f"_carry_{v}") for v in values]
    )
    within = x.withColumns({f"_in_{v}": F.sum(v).over(inside) for v in values})
    none = F.lit(0).cast("long")
    return within.join(carried, [key, _B], "left").select(
        *df.columns, *[(F.coalesce(f"_in_{v}", none) + F.coalesce(f"_carry_{v}", none)).alias(f"before_{v}") for v in values]
    )


def latest_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    stats: Column | None = None,
    part: str | None = None,
) -> DataFrame:
    """Add ``before_<value>``: the latest non-null value of the rows with the same
    keys and a smaller order; null if there is none. Rows must be unique per
    (keys, order) and keys must not be null. ``part`` names a column made by
    ``range_of``; calls that share it need one shuffle together.
    """
    keys = list(keys)
    x = df if part else df.withColumn(_B, _bucket_expr(df, order, None, stats))
    part = part or _B
    inside = Window.partitionBy(*keys, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    last = x.where(F.col(part).isNotNull()).groupBy(*keys, part).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
    )
    carried = last.select(
        *keys, part, *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carry_{v}") for v in values]
    )
    within = x.withColumns({f"_in_{v}": F.last(v, ignorenulls=True).over(inside) for v in values})
    found = within.join(carried, [*keys, part], "left").withColumns(
        {f"before_{v}": F.coalesce(f"_in_{v}", f"_carry_{v}") for v in values}
    )
    return found.select(*df.columns, *[f"before_{v}" for v in values])


def later_minimum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    alias: str,
    stats: Column | None = None,
    part: str | None = None,
) -> DataFrame:
    """Add ``alias``: the smallest ``value`` of the rows with the same keys and a
    larger order; null if there is none. Copies of a row do no harm. Keys must
    not be null. ``part`` is that of ``latest_before``.
    """
    keys = list(keys)
    x = df if part else df.withColumn(_B, _bucket_expr(df, order, None, stats))
    part = part or _B
    # Both windows run from the last row back: a frame that ends at the last row is read
    # anew for every row, so its work would grow with the square of a bucket.
    after = Window.partitionBy(*keys, part).orderBy(F.desc(order)).rangeBetween(Window.unboundedPreceding, -1)
    lows = x.where(F.col(part).isNotNull()).groupBy(*keys, part).agg(F.min(value).alias("_low"))
    later = Window.partitionBy(*keys).orderBy(F.desc(part)).rowsBetween(Window.unboundedPreceding, -1)
    carried = lows.select(*keys, part, F.min("_low").over(later).alias("_carry"))
    return (
        x.withColumn("_inner", F.min(value).over(after))
        .join(carried, [*keys, part], "left")
        .withColumn(alias, F.least("_inner", "_carry"))
        .drop("_inner", "_carry", _B)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    partition_by: Sequence[str] = (),
    alias: str = "row_no",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add a gapless ``row_number()`` (from 1) in ``order`` within ``partition_by``.

    ``order`` is a list of (column, ascending) pairs; with ``tiebreak`` (ascending
    columns) the order must be total. Rows are sorted once across all tasks, which
    Spark cuts by row count, and the sorted rows are checkpointed. A row's number is
    its place in its task plus the rows of the tasks before, counted from the first
    row of its partition. So neither far-off values nor a large partition meet in one task.
    """
    work_dir(df.sparkSession)
    partition_by = list(partition_by)
    pairs = [*[(c, True) for c in partition_by], *order, *[(c, True) for c in tiebreak]]
    sort = [F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last() for c, up in pairs]
    placed = df.orderBy(*sort).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    task, inside = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(task.alias("_task"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per task, so sending it to all machines costs less than shuffling the rows again.
    numbered = placed.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn(
        alias, F.col("_offset") + inside + 1
    )
    if partition_by:
        first = numbered.groupBy(*partition_by).agg(F.min(alias).alias("_first"))
        numbered = join_null_safe(numbered, first, partition_by, "inner").withColumn(
            alias, F.col(alias) - F.col("_first") + 1
        )
    return numbered.select(*df.columns, alias)
