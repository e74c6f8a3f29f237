"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F


def free_names(taken: Iterable[str], *wanted: str) -> list[str]:
    """Names for working columns that no column of the input carries.

    Spark resolves names without regard to case, so neither does this.
    """
    used = {c.lower() for c in taken}
    out = []
    for name in wanted:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        out.append(name)
    return out


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a join key that is never null; null stays apart from every text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
