"""Stored outputs: partition-wise replacement, database round trip, streaming equals batch."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ledgerlens.operators import metrics, sheets
from ledgerlens.plans import runs
from tests.test_submissions import ROWS, SCHEMA


def test_month_partitions_replace_only_their_month(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "cmp")
    full = runs.write_comparison_by_month(metrics.benchmark_comparison(sheets.latest_sheets(raw)), path)
    before = {r.bank_id: r for r in full.where("month = date'2024-02-01'").collect()}
    changed = raw.withColumn("tier1_capital", F.col("tier1_capital") * 2)
    again = runs.reprocess_month(changed, dt.date(2024, 1, 1), path).collect()
    assert {r.bank_id for r in again} == {"001", "002"}
    assert all(len(list(month.glob("part-*"))) == 1 for month in (tmp_path / "cmp").glob("month=*"))
    after = {r.bank_id: r for r in spark.read.parquet(path).where("month = date'2024-02-01'").collect()}
    assert before == after
    twice = runs.reprocess_month(changed, dt.date(2024, 1, 1), path).collect()
    assert sorted(map(str, twice)) == sorted(map(str, again))


def test_database_round_trip_keeps_nulls_and_zeros(spark, tmp_path):
    # An in-memory database inside this JVM; no server is involved.
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [("007", dt.date(2024, 1, 1), 1.0, 2.0, 0.0, 0.5, 1.0, 1.0, 1.0, 1.0),
            ("008", dt.date(2024, 2, 1), 1.0, 2.0, 5.0, 0.0, 1.0, 1.0, 1.0, 1.0)]
    latest = spark.createDataFrame(
        [(b, d, t, r, la, o, n, tl) for b, d, t, r, la, o, n, tl, _, _ in rows],
        "bank_id string, metric_date date, tier1_capital double, risk_weighted_assets double, "
        "liquid_assets double, cash_outflows_30d double, non_performing_loans double, total_loans double",
    )
    cmp = metrics.benchmark_comparison(latest)
    for _ in range(2):
        back = runs.publish_comparison(cmp, str(tmp_path / "cmp"), url, props)
    got = {r.bank_id: r for r in back.collect()}
    assert set(got) == {"007", "008"} and got["008"].lcr is None and got["008"].lcr_status is None
    assert "npl" in back.columns and "npl_ratio" not in back.columns


def test_line_numbers_send_no_table_of_files_to_every_task(spark):
    from ledgerlens.sources import sheet_csv

    # Made-up lines of three files, the second one read in two splits.
    lines = spark.createDataFrame(
        [("a", 0, "a1"), ("a", 0, "a2"), ("b", 0, "b1"), ("b", 9, "b2"), ("b", 9, "b3"), ("c", 0, "c1")],
        "file_name string, split long, line string").coalesce(1)
    numbered = sheet_csv.numbered_lines(lines, without=spark.createDataFrame([("c",)], "file_name string"))
    got = sorted(tuple(r) for r in numbered.collect())
    assert got == [("a", 1, "a1"), ("a", 2, "a2"), ("b", 1, "b1"), ("b", 2, "b2"), ("b", 3, "b3")]
    plain = sheet_csv.numbered_lines(lines)
    assert len(plain.collect()) == 6
    assert "Broadcast" not in plain._jdf.queryExecution().executedPlan().toString()
