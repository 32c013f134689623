"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import datetime as dt

from ledgerlens import jobs
from ledgerlens.operators import industry, metrics


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_latest_sheet_reduces_map_side_and_prunes_columns(spark, data_dir, capsys):
    text = plan(metrics.benchmark_comparison(jobs._latest(spark, f"{data_dir}/sf0.01")), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.count("Exchange hashpartitioning") == 1
    read_schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "source_file" not in read_schema
    assert "PushedFilters: [IsNotNull(metric_date)]" in text


def test_monthly_view_ranks_once(spark, data_dir, capsys):
    text = plan(jobs._monthly(spark, f"{data_dir}/sf0.01"), capsys)
    assert text.count("Exchange hashpartitioning") == 1 and "Partial" in text


def test_stored_metric_tables_join_without_an_exchange(spark, data_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.metrics_join(spark, f"{data_dir}/sf0.01")
        text = plan(joined, capsys)
        rows = joined.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("SortMergeJoin") == 2 and "Exchange" not in text
    assert rows == jobs._latest(spark, f"{data_dir}/sf0.01").count()


def test_asof_jobs_use_no_pairwise_joins(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.01"
    for job in (jobs.industry_benchmarks, jobs.state_npl_gap, jobs.fdic_quarter_coverage):
        text = plan(job(spark, folder), capsys)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_report_tables_stay_in_the_jvm(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.01"
    for job in (jobs.bank_scorecard, jobs.metric_series, jobs.sheet_line_quarantine, jobs.financials_flatten):
        text = plan(job(spark, folder), capsys)
        assert "Python" not in text and "ArrowEval" not in text


def test_asof_lookup_does_not_move_the_sheets(spark, data_dir, capsys):
    text = plan(jobs.industry_benchmarks(spark, f"{data_dir}/sf0.01"), capsys)
    # The only exchange of rows ranks submissions by bank and period; nothing is dealt out by date alone.
    assert text.count("Exchange hashpartitioning") == text.count("Exchange hashpartitioning(bank_id") == 1
    assert "Join" not in text


def test_asof_join_takes_the_latest_earlier_row(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(0, 400, 7)]
    right = [(s, d, i) for s in ("a", "b") for i, d in enumerate(days[:57 if s == "a" else 1])]
    left = [(s, dt.date(2019, 12, 25) + dt.timedelta(n)) for s in ("a", "b", "c", None) for n in range(0, 440, 3)] + [("a", None), ("a", dt.date(2099, 1, 1))]
    got = industry.asof_join(spark.createDataFrame(left, "state string, day date"),
                             spark.createDataFrame(right, "state string, quarter date, n int"), "day", "quarter", ["state"])
    want = []
    for state, day in left:
        known = [(q, n) for s, q, n in right if s == state and day is not None and q <= day]
        want.append((state, day, *max(known, default=(None, None))))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    nothing = industry.asof_join(spark.createDataFrame(left, "state string, day date"),
                                 spark.createDataFrame([], "quarter date, n int"), "day", "quarter")
    assert nothing.where("n is not null").count() == 0 and nothing.count() == len(left)
