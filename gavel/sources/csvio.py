"""CSV import of sign-up forms and CSV exports of listings.

Text is kept exactly: Spark's CSV reader and writer are told not to trim
white space, and quotes are escaped by doubling, the way spreadsheet tools
and pandas expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gavel.schemas import REGISTRATIONS_SCHEMA

# Header labels of the sign-up form export, in file order, and their columns.
SIGNUP_HEADERS = [
    ("Name", "name"),
    ("Flat No", "flat_no"),
    ("Age", "age"),
    ("Phone Number", "phone"),
    ("Preferred Playing Position", "position"),
    ("Skill", "skill"),
    ("Batting Skill Level", "batting_level"),
    ("Bowler Skill Level", "bowling_level"),
    ("Bowler Type", "bowler_type"),
    ("Wicket Keeper", "wicket_keeper"),
]

# Header labels of the ranked players export, in file order.
PLAYERS_LIST_HEADERS = [
    ("Name", "name"),
    ("Flat No", "flat_no"),
    ("Skill", "skill"),
    ("Preferred Playing Position", "position"),
    ("Batting Skill Level", "batting_level"),
    ("Bowler Skill Level", "bowling_level"),
    ("Bowler Type", "bowler_type"),
    ("Wicket Keeper", "wicket_keeper"),
    ("points", "points"),
    ("owner", "owner"),
    ("auction_price", "auction_price"),
]

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "NA",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def missing_to_null(c: Column) -> Column:
    """'NA' and '' become null; every other string is kept byte for byte."""
    return F.when(c.isin("NA", ""), F.lit(None).cast("string")).otherwise(c)


def normalize_registrations(raw: DataFrame) -> DataFrame:
    """Raw sign-up rows under the fixed schema with 'NA' and '' mapped to null."""
    out = []
    for field in REGISTRATIONS_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = missing_to_null(c)
        out.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*out)


def read_signup_csv(spark: SparkSession, path: str, with_player_id: bool = True) -> DataFrame:
    """Read a headed sign-up CSV with the fixed types and no type inference.

    With ``with_player_id`` the file has the columns of the registrations table.
    Otherwise it carries the form's labels, in any order, and ids are the 1-based
    row position in file order; a large file is then read by many tasks.
    """
    if with_player_id:
        reader = spark.read.options(**_READ_OPTIONS).option("enforceSchema", "false")
        return normalize_registrations(reader.schema(REGISTRATIONS_SCHEMA).csv(path))
    from gavel.operators.sequence import number_rows

    labels = spark.read.options(**_READ_OPTIONS).csv(path).columns
    fields = ", ".join(f"_{i} string" for i in range(len(labels)))
    options = {name: value for name, value in _READ_OPTIONS.items() if name != "header"}
    rows = (
        read_csv_records(spark, path)
        .where((F.col("record") > 1) & (F.col("text") != ""))
        .select("file", "record", F.from_csv("text", fields, options).alias("row"))
        .select(
            "file", "record", *[F.col(f"row._{labels.index(label)}").alias(column) for label, column in SIGNUP_HEADERS]
        )
    )
    return normalize_registrations(number_rows(rows, [("file", True), ("record", True)], alias="player_id"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, record, text``: the records of CSV files, also those that hold line breaks.

    The lines are read in pieces by many tasks. A line begins a record if the quotes
    before it in its file are even in number, which running totals over the pieces tell.
    ``record`` counts from 1 in each file, the header included. A field that holds a
    quote, a comma or a line break must stand in quotes, with quotes in it doubled.
    """
    from gavel.operators.running import running_total

    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line"),
    )
    order = [F.col("line")]
    counted = running_total(lines, "file", "piece", order, quotes, "quotes")
    begins = ((F.col("quotes") - quotes) % 2 == 0).cast("long")
    numbered = running_total(counted.select(*lines.columns, begins.alias("begins")), "file", "piece", order, F.col("begins"), "record")
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    text = F.concat_ws("\n", F.transform(parts, lambda part: part["value"]))
    return numbered.groupBy("file", "record").agg(F.regexp_replace(text, r"\r\z", "").alias("text"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_single_csv(
    df: DataFrame,
    path: str,
    headers: Sequence[tuple[str, str]],
    order: Sequence[Column],
) -> str:
    """Write ``df`` as one headed CSV file at ``path`` with rows in ``order``.

    Rows are range-partitioned and sorted in parallel into ordered part
    files (no header). The header and the parts are then copied, in order,
    into the one requested file; this last step is a sequential byte copy
    on the JVM, the price of asking for a single file.
    """
    spark = df.sparkSession
    parts_dir = path + ".parts"
    cols = [F.col(c).alias(label) for label, c in headers]
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*cols)
        .write.options(**_WRITE_OPTIONS)
        .option("header", "false")
        .csv(parts_dir)
    )
    header = ",".join(_quote(label) for label, _ in headers) + "\n"
    jvm, out_path, fs = _fs(spark, path)
    _, parts_path, _ = _fs(spark, parts_dir)
    names = sorted(
        s.getPath().getName()
        for s in fs.listStatus(parts_path)
        if s.getPath().getName().startswith("part-")
    )
    stream = fs.create(out_path, False)
    try:
        stream.write(bytearray(header.encode("utf-8")))
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            src = fs.open(jvm.org.apache.hadoop.fs.Path(parts_path, name))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, stream, conf, False)
            finally:
                src.close()
    finally:
        stream.close()
    return path


def _quote(text: str) -> str:
    if any(ch in text for ch in ',"\n\r') or text != text.strip():
        return '"' + text.replace('"', '""') + '"'
    return text


def read_export_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by ``write_single_csv`` back, text unchanged."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )
