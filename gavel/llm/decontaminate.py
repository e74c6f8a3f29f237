"""Find benchmark questions in documents, even with other numbers, names and units.

Every word is put into template form: numbers, capitalised words and units become
typed placeholders. Runs of template words are hashed and joined between benchmark
and documents. A stretch counts only if its placeholders were filled consistently: what
stands for one value of the question must be one value in the document.

Runs of the words themselves, in any letter case, are joined as well. A long enough run
of equal words is a copy whatever the words around it are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from gavel.llm.columns import free_names

#: Units of measure and money that a re-worded question may swap.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degrees"
).split()
NUMBER, NAME, UNIT = "#", "@", "%"


def words_of(text: Column) -> Column:
    """Numbers and words of a text in order; null gives none."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"\p{N}+(?:[.,]\p{N}+)*|[\p{L}\p{M}]+"), F.lit(0)
    )


def template_of(words: Column) -> Column:
    """The words with placeholders for numbers, names (capitalised words) and units."""
    return F.transform(
        words,
        lambda w: F.when(w < ":", F.lit(NUMBER))
        .when(w.isin(UNITS), F.lit(UNIT))
        .when(w != F.lower(w), F.lit(NAME))
        .otherwise(w),
    )


def without_case(words: Column) -> Column:
    """The words in lower case, with 'ss' for 'ß', whose capital form is 'SS'."""
    return F.transform(words, lambda w: F.replace(F.lower(w), F.lit("ß"), F.lit("ss")))


def _windows(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with ``words`` replaced by one row per run of ``width`` words and form.

    ``literal`` tells the words themselves from their template; ``at`` counts from 0.
    """
    forms = F.array(
        F.struct(F.lit(False).alias("literal"), template_of(F.col("words")).alias("form")),
        F.struct(F.lit(True).alias("literal"), without_case(F.col("words")).alias("form")),
    )
    form, others = F.col("form"), [c for c in rows.columns if c != "words"]
    starts = F.when(F.size(form) >= width, F.sequence(F.lit(1), F.size(form) - width + 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(form, i, width)))
    return rows.select(*others, F.inline(forms)).select(
        *others, "literal", "form", F.posexplode(hashes).alias("at", "hash")
    )


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _most_consistent(item: Column, doc: Column, found_at: Column, width: int) -> Column:
    """The most words that matching runs cover in a stretch without a contradiction.

    ``item`` and ``doc`` are aligned words, ``found_at`` the places in them where ``width``
    words have equal templates. Two places contradict each other if they hold one value
    in the item and two in the document; a stretch never has both. Null without runs.
    """
    pairs = F.zip_with(item, doc, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    slots = F.filter(
        F.transform(pairs, lambda p, at: F.struct(at.alias("at"), p["a"].alias("a"), p["b"].alias("b"))),
        lambda s: _is_slot(template_of(F.array(s["a"]))[0]),
    )

    def contradictions(slots: Column) -> Column:
        def first_after(s: Column) -> Column:
            odd = F.filter(slots, lambda t: (t["at"] > s["at"]) & (t["a"] == s["a"]) & (t["b"] != s["b"]))
            return F.struct(s["at"].alias("one"), F.array_min(F.transform(odd, lambda t: t["at"])).alias("other"))

        return F.filter(F.transform(slots, first_after), lambda c: c["other"].isNotNull())

    def longest(odd: Column) -> Column:
        def covered(before: Column) -> Column:
            stop = F.array_min(F.transform(F.filter(odd, lambda c: c["one"] > before), lambda c: c["other"]))
            inside = lambda at: (at > before) & (stop.isNull() | (at + width <= stop))
            n = F.size(F.filter(found_at, inside))
            return F.when(n > 0, n + width - 1)

        return F.array_max(F.transform(F.concat(F.array(F.lit(-1)), F.transform(odd, lambda c: c["one"])), covered))

    return _with(_with(slots, contradictions), longest)


def _longest_equal_run(item: Column, doc: Column) -> Column:
    """The most words in a row that are equal in aligned words, in any letter case."""
    none = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, same: Column) -> Column:
        run = F.when(same, state["run"] + 1).otherwise(0)
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    same = F.zip_with(without_case(item), without_case(doc), lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.aggregate(same, none, step, lambda state: state["best"])


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, width: int = 8, min_words: int = 13
) -> DataFrame:
    """One row per document and benchmark item it contains: doc_id, item_id, words.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. ``words`` counts
    the item's words found in runs of ``width`` or more, or in one run of equal words if
    that is more. An item counts from ``min_words`` on, or from all its words if it has
    fewer. Re-worded runs of mostly placeholders are no evidence and are left out, as are
    items of fewer than ``width`` words. Null texts contain nothing. Rows that share
    doc_id and text give one result.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    fixed = F.expr(f"size(filter(slice(form, at + 1, {width}), w -> w not in ('{NUMBER}', '{NAME}', '{UNIT}')))")
    wanted = (
        _windows(items, width)
        .where(F.col("literal") | (fixed > width // 2))
        .select("item_id", "literal", F.col("at").alias("item_at"), "hash")
    )
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    changed_at = F.when(~F.col("literal"), F.col("item_at"))
    runs = (
        _windows(keyed.select("key", words_of(F.col("text")).alias("words")), width)
        .select("key", "literal", F.col("at").alias("doc_at"), "hash")
        .join(wanted, ["literal", "hash"])
        .groupBy("key", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(
            F.min("item_at").alias("first"),
            F.max("item_at").alias("last"),
            F.min(changed_at).alias("first_changed"),
            F.max(changed_at).alias("last_changed"),
            F.collect_set(changed_at).alias("changed_at"),
        )
        .join(items.withColumnRenamed("words", "item_words"), "item_id")
    )

    def aligned(first: str, last: str) -> tuple[Column, Column]:
        length = F.col(last) - F.col(first) + width
        return (
            F.slice("item_words", F.col(first) + 1, length),
            F.slice("doc_words", F.col(first) + F.col("shift") + 1, length),
        )

    found_at = F.transform("changed_at", lambda at: at - F.col("first_changed"))
    changed = _most_consistent(*aligned("first_changed", "last_changed"), found_at, width)
    return (
        keyed.join(runs, "key")
        .withColumn("doc_words", words_of(F.col("text")))
        .select(
            "doc_id", "item_id", F.size("item_words").alias("item_size"),
            F.greatest(changed, _longest_equal_run(*aligned("first", "last"))).alias("words"),
        )
        .where(F.col("words") >= F.least(F.lit(min_words), F.col("item_size")))
        .groupBy("doc_id", "item_id")
        .agg(F.max("words").cast("long").alias("words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept.

    Settings are those of :func:`find_benchmark_copies`. Each row is judged by its own
    text, also where rows share a doc_id or have none.
    """
    row = F.xxhash64("doc_id", "text")
    found = find_benchmark_copies(docs.select(row.alias("doc_id"), "text"), benchmark, **settings)
    (name,) = free_names(docs.columns, "leaked_row")
    leaked = found.select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, row).join(leaked, name, "left_anti").select(*docs.columns)
