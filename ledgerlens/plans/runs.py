"""Runs that store their results: ingest, metric tables, comparison, loads.

Every path and connection setting is a parameter.  Outputs are replaced,
never appended, so a rerun after a failure at any step leaves the same
outputs without duplicates.  Results used by several sinks are written once
as Parquet and read back, which both avoids recomputation and cuts lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import month_start
from ledgerlens.operators import metrics, report, sheets, store
from ledgerlens.rules import KEY
from ledgerlens.sources import financials, jdbc, sheet_csv
from ledgerlens.sources.sinks import replace_partitions, write_bucketed, write_parquet


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def ingest_balance_sheets(lines: DataFrame, landed_path: str, rejected_path: str) -> DataFrame:
    """Land uploaded CSV lines as typed Parquet; lines with a wrong field count go to ``rejected_path``."""
    write_parquet(sheet_csv.land_lines(lines), landed_path)
    write_parquet(sheet_csv.rejected_lines(lines), rejected_path)
    return _spark(lines).read.parquet(landed_path)


def ingest_csv_files(spark: SparkSession, src: str, dst: str, *, infer: bool = False) -> DataFrame:
    """Land balance-sheet CSV files (with a header) as Parquet, replacing ``dst``.

    By default the explicit schema is used, so identifiers keep their
    leading zeros and no inference pass reads the files; ``infer=True``
    restores type inference.
    """
    if infer:
        df = spark.read.csv(src, header=True, inferSchema=True)
    else:
        df = sheet_csv.read_balance_sheet_csv(spark, src)
    write_parquet(df, dst)
    return spark.read.parquet(dst)


def ingest_csv_folder(spark: SparkSession, folder: str, dst: str) -> DataFrame:
    """Land all uploaded CSV files below ``folder`` as one typed table, replacing ``dst``.

    The rules are those of :func:`ingest_balance_sheets`; ``file_name`` is the
    path below ``folder``. Large files are read in splits by several tasks.
    """
    landed = sheet_csv.land_lines(sheet_csv.read_upload_lines(spark, folder)).drop("line_no")
    write_parquet(landed, dst)
    return spark.read.parquet(dst)


def metrics_run(lines: DataFrame, out: str) -> DataFrame:
    """Short monthly run: land the uploads, then write the three graded ratio tables.

    Writes ``balance_sheets``, ``rejected_lines``, ``car_metrics``,
    ``lcr_metrics`` and ``npl_metrics`` under ``out``.  The returned rows hold
    all three grades per landed line; since (file_name, line_no) is unique they
    come from one projection of the landed table rather than a join.
    """
    landed = ingest_balance_sheets(lines, f"{out}/balance_sheets", f"{out}/rejected_lines")
    write_parquet(metrics.capital_adequacy(landed), f"{out}/car_metrics")
    write_parquet(metrics.liquidity_coverage(landed), f"{out}/lcr_metrics")
    write_parquet(metrics.loan_quality(landed), f"{out}/npl_metrics")
    graded = metrics.loan_quality(metrics.liquidity_coverage(metrics.capital_adequacy(landed)))
    return graded.select(
        "file_name", "line_no", "bank_id", "metric_date",
        "car", "benchmark_car", "car_status",
        "lcr", "benchmark_lcr", "lcr_status",
        "npl_ratio", "benchmark_npl", "npl_status",
    )


def write_latest_sheets(raw: DataFrame, path: str) -> DataFrame:
    """Write the current view of balance sheets (with version counts), replacing the earlier copy."""
    write_parquet(sheets.latest_sheets(raw, with_versions=True), path)
    return _spark(raw).read.parquet(path)


def validate_and_split(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean submissions and quarantined ones (with issues); return the quarantine."""
    checked = sheets.validate_sheets(raw)
    write_parquet(checked.where(F.size("issues") == 0).drop("issues"), clean_path)
    write_parquet(checked.where(F.size("issues") > 0), quarantine_path)
    return _spark(raw).read.parquet(quarantine_path).select(
        "submission_id", "bank_id", "metric_date", "submitted_at", "issues"
    )


def write_joinable_metrics(latest: DataFrame, out: str, buckets: int) -> list[DataFrame]:
    """Store the three metric tables of the current sheets so that they join by key without a shuffle.

    The sheets are ranked and dealt into buckets once; the metric tables
    (``car_metrics``, ``lcr_metrics`` and ``npl_metrics`` below ``out``) are
    computed bucket by bucket from that copy.
    """
    current = write_bucketed(latest, f"{out}/balance_sheets", list(KEY), buckets)
    return [write_bucketed(graded.select(*KEY, *added), f"{out}/{name}", list(KEY), buckets) for name, graded, added in (
        ("car_metrics", metrics.capital_adequacy(current), ("car", "benchmark_car", "car_status")),
        ("lcr_metrics", metrics.liquidity_coverage(current), ("lcr", "benchmark_lcr", "lcr_status")),
        ("npl_metrics", metrics.loan_quality(current), ("npl_ratio", "benchmark_npl", "npl_status")))]


def write_comparison(comparison: DataFrame, path: str) -> DataFrame:
    """Write the comparison as Parquet, replacing the earlier copy, and read it back."""
    write_parquet(comparison, path)
    return _spark(comparison).read.parquet(path)


# Database column types: bank_id as VARCHAR so that string filters push down.
DEFAULT_COLUMN_TYPES = "bank_id VARCHAR(64)"


def publish_comparison(
    comparison: DataFrame,
    parquet_path: str,
    url: str,
    properties: dict[str, str],
    table: str = "benchmark_comparison",
    column_types: str = DEFAULT_COLUMN_TYPES,
    read_types: str | None = None,
) -> DataFrame:
    """Write the comparison to Parquet and to a database table; return the database copy.

    The comparison is computed once: the Parquet copy feeds the database
    write.  The database copy names ``npl_ratio`` as ``npl``; its readers find
    the old table until the new one is complete.
    """
    stored = write_comparison(comparison, parquet_path)
    jdbc.replace_table(stored.withColumnRenamed("npl_ratio", "npl"), url, table, properties, column_types=column_types)
    return jdbc.read_table(_spark(comparison), url, table, properties, partition_column="metric_date",
                           custom_schema=read_types)


def write_chart_series(comparison: DataFrame, rows_path: str) -> DataFrame:
    """Store the comparison and return the chart series made from the stored rows.

    The height of each chart depends on all rows; it is observed while they
    are written, so the comparison is computed once.
    """
    largest = Observation()
    write_parquet(comparison.observe(largest, *report.largest_ratios(comparison)), rows_path)
    return report.metric_series(_spark(comparison).read.parquet(rows_path), largest.get)


def regulatory_report_run(
    comparison: DataFrame,
    out: str,
    url: str,
    properties: dict[str, str],
    as_of: dt.datetime,
    *,
    query: str = 'SELECT * FROM benchmark_comparison ORDER BY "bank_id"',
    partition_column: str | None = "metric_date",
    rows_per_range: int = 1_000_000,
    column_types: str = DEFAULT_COLUMN_TYPES,
    read_types: str | None = None,
) -> DataFrame:
    """Publish the comparison, query it back from the database and write every table of the report.

    The database is asked in ranges of ``partition_column``, so that several
    tasks fetch the answer: its rows, stored with their percentages as
    ``report_rows`` under ``out``, feed the executive summary (dated
    ``as_of``), the bank scorecard, the chart series and the requirements
    table, each written beside them. Returns the stored rows by bank.
    """
    spark = _spark(comparison)
    publish_comparison(comparison, f"{out}/benchmark_comparison", url, properties,
                       column_types=column_types, read_types=read_types)
    answer = jdbc.read_query(spark, url, query, properties, partition_column=partition_column,
                             rows_per_range=rows_per_range, custom_schema=read_types)
    series = write_chart_series(report.with_percentages(answer), f"{out}/report_rows")
    rows = spark.read.parquet(f"{out}/report_rows")
    write_parquet(report.compliance_summary(rows, as_of), f"{out}/compliance_summary")
    write_parquet(report.bank_scorecard(rows), f"{out}/bank_scorecard")
    write_parquet(series, f"{out}/metric_series")
    write_parquet(report.requirements_table(rows), f"{out}/requirements_table")
    return rows.orderBy("bank_id")


def regulatory_metrics_rows(comparison: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Comparison rows cut to the dashboard table's columns and stamped with the load time.

    Pass ``loaded_at`` for repeatable loads; without it the query's local
    time is used, as a column default would.
    """
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    return comparison.select(
        "bank_id", "metric_date", "car", "lcr", F.col("npl_ratio").alias("npl"),
        "benchmark_car", "benchmark_lcr", "benchmark_npl",
        stamp.alias("created_at"),
    )


def load_regulatory_metrics(
    comparison: DataFrame,
    loaded_at: dt.datetime,
    url: str,
    properties: dict[str, str],
    table: str = "regulatory_metrics",
    column_types: str = DEFAULT_COLUMN_TYPES,
    read_types: str | None = None,
) -> DataFrame:
    """Replace the database table ``regulatory_metrics`` and read it back."""
    jdbc.replace_table(regulatory_metrics_rows(comparison, loaded_at), url, table, properties,
                       column_types=column_types)
    return jdbc.read_table(_spark(comparison), url, table, properties, partition_column="metric_date",
                           custom_schema=read_types)


def write_comparison_by_month(comparison: DataFrame, path: str) -> DataFrame:
    """Store the comparison partitioned by month; only the months present are replaced."""
    replace_partitions(comparison.withColumn("month", month_start("metric_date")), path, ["month"])
    return _spark(comparison).read.parquet(path)


def reprocess_month(raw: DataFrame, month: dt.date, path: str) -> DataFrame:
    """Recompute one month's comparison from all submissions and replace only that partition.

    Partition pruning on the raw submissions keeps the recomputation to the
    chosen month's keys; other month partitions are not touched.
    """
    first = F.lit(month)
    in_month = raw.where((F.col("metric_date") >= first) & (F.col("metric_date") < F.add_months(first, 1)))
    rows = metrics.benchmark_comparison(sheets.latest_sheets(in_month))
    write_comparison_by_month(rows, path)
    return (
        _spark(raw).read.parquet(path)
        .where(F.col("month") == first)
        .select(*metrics.COMPARISON_COLUMNS)
    )


class Steps:
    """Remembers, in a folder of records, which steps of a run are done and what they were made from.

    A step is skipped if its record names the same inputs; a step whose inputs
    have no files, and so no lasting identity, is always run.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: list[DataFrame], *settings: object) -> None:
        files = [sorted(frame.inputFiles()) for frame in inputs]
        self._spark, self._folder = spark, folder
        self._made_from = hashlib.sha256(repr((files, settings)).encode()).hexdigest() if all(files) else None

    def run(self, name: str, work: Callable[[], object]) -> bool:
        """Do ``work`` and record it, unless the record shows that it is done; tells whether it was run."""
        path = f"{self._folder}/{name}"
        if self._made_from is not None and self._recorded(path) == self._made_from:
            return False
        work()
        self._spark.range(1).select(F.lit(self._made_from or "").alias("made_from")).coalesce(1).write.mode("overwrite").json(path)
        return True

    def _recorded(self, path: str) -> str | None:
        try:
            record = self._spark.read.schema("made_from string").json(path).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return record and record["made_from"]


def monthly_regulatory_run(
    raw: DataFrame,
    payloads: DataFrame,
    out: str,
    url: str,
    properties: dict[str, str],
    loaded_at: dt.datetime,
    column_types: str = DEFAULT_COLUMN_TYPES,
    read_types: str | None = None,
    units: str = "consistent",
) -> DataFrame:
    """The full monthly run; returns the loaded ``regulatory_metrics`` table.

    ``units`` chooses how ratios reach the comparison: ``consistent`` passes
    unrounded fractions, ``as_written`` the rounded percentages of the metric
    tables (which the fraction benchmarks then misjudge).

    Steps, each replacing its output: flattened financials as CSV, the three
    metric tables, the comparison as Parquet and in the database, then the
    dashboard table.  A rerun over the same input files after a stop skips the
    steps that were finished and ends with the same outputs; the database
    tables, which others may change, are written by every run.
    """
    spark = _spark(raw)
    from_payloads = Steps(spark, f"{out}/_steps", [payloads])
    from_payloads.run("financials", lambda: financials.write_financials_csv(
        financials.flatten_financials(payloads), f"{out}/fdic_benchmark"))
    steps = Steps(spark, f"{out}/_steps", [raw], units)
    steps.run("balance_sheets", lambda: write_parquet(sheets.latest_sheets(raw), f"{out}/balance_sheets"))
    current = spark.read.parquet(f"{out}/balance_sheets")
    for table, graded in (("car_metrics", metrics.capital_adequacy), ("lcr_metrics", metrics.liquidity_coverage), ("npl_metrics", metrics.loan_quality)):
        steps.run(table, lambda: write_parquet(graded(current), f"{out}/{table}"))
    published = publish_comparison(metrics.benchmark_comparison(current, units), f"{out}/benchmark_comparison",
                                   url, properties, column_types=column_types, read_types=read_types)
    comparison = published.withColumnRenamed("npl", "npl_ratio")
    return load_regulatory_metrics(comparison, loaded_at, url, properties,
                                   column_types=column_types, read_types=read_types)


# A stored table keeps this many versions; the next one takes the place of the oldest.
KEPT_VERSIONS = 4


def _latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest number in the commit log, which holds one record per kept version."""
    try:
        log = spark.read.schema("version long").option("ignoreMissingFiles", True).json(f"{root}/_commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.agg(F.max("version")).first()[0]


def _place(root: str, version: int) -> str:
    return f"{root}/v={version % KEPT_VERSIONS}"


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of a table written by :func:`write_versioned`."""
    latest = _latest_version(spark, root)
    return None if latest is None else spark.read.parquet(_place(root, latest))


def write_versioned(df: DataFrame, root: str) -> DataFrame:
    """Write a new version and commit it after the data is complete.

    Readers follow the commit log, so they see the old or the new contents,
    never a partial write; a version left uncommitted by a crash is simply
    rewritten by the next attempt.  The table takes the space of
    ``KEPT_VERSIONS`` versions however often it is written, and who reads one
    of the versions before the latest can go on until its place is taken.
    """
    spark = _spark(df)
    latest = _latest_version(spark, root)
    version = 0 if latest is None else latest + 1
    write_parquet(df, _place(root, version))
    record = spark.range(1).select(F.lit(version).alias("version")).coalesce(1)
    record.write.mode("overwrite").json(f"{root}/_commits/of={version % KEPT_VERSIONS}")
    return spark.read.parquet(_place(root, version))


def upsert_store(raw: DataFrame, stored: DataFrame, loaded_at: dt.datetime, root: str) -> DataFrame:
    """Merge this run's ratios into the stored table and commit it as a new version."""
    spark = _spark(raw)
    current = read_versioned(spark, root)
    base = current if current is not None else stored
    fresh = store.new_rows(sheets.latest_sheets(raw), loaded_at)
    return write_versioned(store.upsert(base, fresh), root)
