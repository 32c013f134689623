"""Uploaded balance-sheet CSV files, landed with an explicit schema.

Uploads are kept one row per physical line (``file_name``, ``line_no``,
``line``).  Parsing is done with Spark string expressions, line by line, so a
file of any size is split across tasks and no inference pass is needed:

* line 1 of each file is the header; a leading byte-order mark and a trailing
  carriage return are ignored on every line;
* blank lines and lines starting with ``#`` are skipped;
* fields split at commas outside double quotes, enclosing quotes removed,
  surrounding white space removed;
* a line with exactly 8 fields lands as one typed row, other lines are
  rejected with their file and line number.

``read_balance_sheet_csv`` reads real CSV files with the same explicit schema
through Spark's CSV reader.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import WHITE_SPACE
from ledgerlens.rules import AMOUNTS

# Header line expected at the top of every uploaded file.
HEADER = (
    "bank_id,metric_date,tier1_capital,risk_weighted_assets,liquid_assets,"
    "cash_outflows_30d,non_performing_loans,total_loans"
)
FIELD_COUNT = 8

# Explicit schema of a balance-sheet CSV file: identifiers stay text so that
# leading zeros survive; amounts are doubles.
CSV_SCHEMA = T.StructType(
    [T.StructField("bank_id", T.StringType()), T.StructField("metric_date", T.DateType())]
    + [T.StructField(a, T.DoubleType()) for a in AMOUNTS]
)

LANDED_COLUMNS = ("file_name", "line_no", "bank_id", "metric_date", *AMOUNTS)

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# An amount: optional sign, digits, optional decimal part.
_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def _unquote(field: Column) -> Column:
    """Trim, drop enclosing double quotes (un-doubling inner ones), trim again."""
    t = _strip(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    return _strip(F.when(quoted, inner).otherwise(t))


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row and then referenced by name.

    A one-element lateral view keeps the optimizer from copying an expensive
    expression (regex split, lambda over fields) into every expression that
    reads it, and from pushing filters on it below the point where it is
    computed.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its cleaned text, kind and split fields.

    ``kind`` is ``header`` (line 1), ``skipped`` (blank or comment) or
    ``data``.
    """
    df = _once(lines, _text=clean_line(F.col("line")))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when((_strip(F.col("_text")) == "") | F.col("_text").startswith("#"), F.lit("skipped"))
        .otherwise(F.lit("data"))
    )
    df = _once(df, kind=kind)
    fields = F.transform(F.split(F.col("_text"), _SPLIT, -1), _unquote)
    return _once(df, _fields=F.when(F.col("kind") == "data", fields))


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the split line; NULL when the line is shorter."""
    return F.get(F.col("_fields"), i)


def _typed(df: DataFrame) -> DataFrame:
    bank = F.when(_field(0) != "", _field(0))
    date_text = _field(1)
    date = F.when(date_text.rlike(_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    amounts = {a: F.when(_field(2 + i).rlike(_AMOUNT), _field(2 + i).try_cast("double")) for i, a in enumerate(AMOUNTS)}
    return _once(df, bank_id=bank, metric_date=date, **amounts)


def land_lines(lines: DataFrame) -> DataFrame:
    """Typed rows, one per data line with exactly 8 fields; unparseable values are NULL."""
    data = classify_lines(lines).where((F.col("kind") == "data") & (F.size("_fields") == FIELD_COUNT))
    return _typed(data).select(*LANDED_COLUMNS)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def line_reasons(df: DataFrame) -> Column:
    """Sorted reasons a data line cannot land cleanly (empty when it can)."""
    amounts = [_field(2 + i) for i in range(len(AMOUNTS))]
    checks = [
        ("bad_amount", _any([(a != "") & ~a.rlike(_AMOUNT) for a in amounts])),
        ("bad_date", F.col("metric_date").isNull()),
        ("empty_amount", _any([a == "" for a in amounts])),
        ("empty_bank_id", _field(0) == ""),
    ]
    per_field = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return F.when(F.size("_fields") != FIELD_COUNT, F.array(F.lit("field_count"))).otherwise(per_field)


def _reasoned(lines: DataFrame) -> DataFrame:
    data = classify_lines(lines).where(F.col("kind") == "data")
    return _typed(data).withColumn("reasons", line_reasons(data))


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be landed cleanly, with the sorted reasons."""
    return _reasoned(lines).where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a wrong field count: they give no landed row."""
    data = classify_lines(lines).where((F.col("kind") == "data") & (F.size("_fields") != FIELD_COUNT))
    return data.select("file_name", "line_no", "line", F.size("_fields").alias("fields"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: encoding marks, header check and line counts by outcome."""
    df = _reasoned_all(lines)
    is_data = F.col("kind") == "data"
    landed = is_data & (F.size("_fields") == FIELD_COUNT)
    first = F.col("line_no") == 1
    per_file = df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or(first & F.col("line").startswith("\ufeff")).alias("has_bom"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.bool_or(first & (F.col("_text") == F.lit(HEADER))).alias("header_ok"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
        F.count_if(landed).alias("landed"),
        F.count_if(is_data & ~landed).alias("rejected"),
        F.count_if(landed & (F.size("reasons") == 0)).alias("clean"),
    )
    repeats = (
        df.where(is_data)
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_n") - 1).alias("repeated"))
    )
    return per_file.join(repeats, "file_name", "left").select(
        "file_name", "lines",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "crlf",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        "skipped", "landed", "rejected", "clean",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
    )


def _reasoned_all(lines: DataFrame) -> DataFrame:
    df = classify_lines(lines)
    typed = _typed(df)
    return typed.withColumn(
        "reasons", F.when(F.col("kind") == "data", line_reasons(typed)).otherwise(F.array().cast("array<string>"))
    )


def located_lines(text: DataFrame, folder: str) -> DataFrame:
    """Lines of text files below ``folder`` with their file's path below it and the split they were read from."""
    root = re.escape(urlparse(folder.rstrip("/")).path + "/")
    # Paths come percent-encoded, with a plus sign standing for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return text.select(F.regexp_replace(path, f"^.*?{root}", "").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Lines with their number in the file, for rows in reading order with columns file_name, split and line.

    A line's place in its split follows from the reading order; the line
    counts of the file's earlier splits are added where there are any. Files
    named in the ``file_name`` column of ``without`` are left out. Tables with
    a row per file are joined by shuffling, since their size follows the input.
    """
    in_split = Window.partitionBy("file_name", "split").orderBy("_at")
    placed = lines.withColumn("_at", F.monotonically_increasing_id()).select(
        "file_name", "split", "line", F.row_number().over(in_split).alias("_place"))
    if without is not None:
        placed = placed.join(without.hint("merge"), "file_name", "left_anti")
    placed = placed.checkpoint()
    sizes = placed.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file_name", "split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = placed.where(F.col("split") == 0).withColumn("_before", F.lit(0)).unionByName(
        placed.where(F.col("split") > 0).join(before.hint("merge"), ["file_name", "split"]))
    return numbered.select("file_name", (F.col("_before") + F.col("_place")).cast("int").alias("line_no"), "line")


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of all files below ``folder``; ``file_name`` is the path below it.

    Large files are read in splits by several tasks, and every line, blank
    ones included, has its number, so that line 1 is the header whatever it holds.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return numbered_lines(located_lines(text, folder))


def read_balance_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read balance-sheet CSV files with a header and the explicit schema (no inference)."""
    return spark.read.csv(path, header=True, schema=CSV_SCHEMA, mode="PERMISSIVE", dateFormat="yyyy-MM-dd")
