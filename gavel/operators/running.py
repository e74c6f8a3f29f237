"""Running totals over groups of any size, without one task per group.

A window over a whole group puts that group in one task. Here every group is
cut into ranges of its order; a small table of range totals gives each range
its starting value, and the window runs inside a range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Ranges per group for orders that are spread evenly, such as hashes.
RANGES = 4096


def hash_range(key: Column) -> Column:
    """Range number 0..4095 of a 64-bit hash, ascending with the signed hash."""
    return F.shiftright(key, 52) + F.lit(RANGES // 2)


def running_total(
    df: DataFrame, group: str, part: str, order: list[Column], amount: Column, name: str
) -> DataFrame:
    """Add ``name``, the inclusive running sum of ``amount``, and ``name_total``.

    ``part`` numbers the ranges of a group: every row of a smaller range comes
    before every row of a larger one. Neither ``group`` nor ``part`` may be
    null. Rows that are equal in ``order`` share no defined order, so pass
    columns that tell rows apart where it matters.
    """
    value = F.coalesce(amount.cast("long"), F.lit(0))
    before = Window.partitionBy(group).orderBy(part)
    starts = (
        df.groupBy(group, part)
        .agg(F.sum(value).alias(f"{name}_sum"))
        .select(
            group,
            part,
            (F.sum(f"{name}_sum").over(before) - F.col(f"{name}_sum")).alias(f"{name}_start"),
            F.sum(f"{name}_sum").over(Window.partitionBy(group)).alias(f"{name}_total"),
        )
    )
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        df.join(starts, [group, part])
        .withColumn(name, F.col(f"{name}_start") + F.sum(value).over(inside))
        .drop(f"{name}_start")
    )
