"""Approximate queries stay within their stated error; samples and models meet their laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions.text import month_start, strip_blanks
from ledgerlens.operators import analytics, models, sheets


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_reporters_within_five_percent(spark, folder):
    raw = spark.read.parquet(f"{folder}/balance_sheets.parquet")
    exact = {
        r.month: (r.banks, r.rows)
        for r in raw.where(F.col("bank_id").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy(month_start("metric_date").alias("month"))
        .agg(F.count_distinct(strip_blanks("bank_id")).alias("banks"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = jobs.approx_distinct_reporters(spark, folder).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        banks, rows = exact[r.month]
        assert r.rows == rows and abs(r.banks_estimate - banks) <= 0.05 * banks


def test_peer_quantiles_and_delay_percentiles_within_rank_error(spark, folder):
    monthly = analytics.with_register(jobs._monthly(spark, folder), jobs._banks(spark, folder))
    values = {}
    for r in sheets.with_fractions(monthly).where(F.col("car").isNotNull()).collect():
        values.setdefault((r.peer_group, r.month), []).append(r.car)
    got = jobs.approx_peer_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.peer_group, r.month)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p05, 0.05) and _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)
    raw = spark.read.parquet(f"{folder}/balance_sheets.parquet")
    delays = {}
    for r in sheets.submission_delays(raw).where(F.col("bank_id").isNotNull()).collect():
        delays.setdefault(r.bank_id, []).append(r.delay_days)
    for r in jobs.submission_delay_percentiles(spark, folder).collect():
        vals = delays[r.bank_id]
        assert r.n == len(vals) and _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_audit_sample_laws(spark, folder):
    monthly = jobs._monthly(spark, folder)
    banks = jobs._banks(spark, folder)
    population = analytics.with_register(monthly, banks).where(F.year("month") == 2024)
    sizes = {r.peer_group: r["count"] for r in population.groupBy("peer_group").count().collect()}
    keys = {(r.bank_id, r.month) for r in population.select("bank_id", "month").collect()}
    first = analytics.audit_sample(monthly, banks, seed=3).collect()
    again = analytics.audit_sample(monthly, banks, seed=3).collect()
    other = analytics.audit_sample(monthly, banks, seed=4).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    counts = {}
    for r in first:
        assert (r.bank_id, r.month) in keys
        counts[r.peer_group] = counts.get(r.peer_group, 0) + 1
    assert counts == {g: min(20, n) for g, n in sizes.items() if n}
    assert len({(r.bank_id, r.month) for r in first}) == len(first)
    if any(n > 20 for n in sizes.values()):
        assert sorted(map(str, first)) != sorted(map(str, other))


def test_forecast_auc_on_held_out_months(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    monthly = jobs._monthly(spark, folder)
    scored = models.breach_forecast(monthly)
    labels = models.forecast_features(monthly).select("bank_id", "month", "label")
    held_out = scored.join(labels, ["bank_id", "month"]).where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held_out)
    assert auc >= 0.85
    bounds = scored.agg(F.min("probability"), F.max("probability"), F.min("month"), F.max("month")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    assert str(bounds[2]) >= "2023-01-01" and str(bounds[3]) <= "2024-11-01"


def test_forecast_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.max("id").alias("most")).collect()
    assert seen.get == {"most": 2}
    # Made-up banks: the first three stay below the capital minimum, the others above it.
    capital = F.when(F.col("bank") < 3, 5.0).otherwise(12.0) + F.col("n") % 3
    monthly = spark.range(6).withColumnRenamed("id", "bank").crossJoin(spark.range(30).withColumnRenamed("id", "n")).select(
        F.concat(F.lit("b"), "bank").alias("bank_id"), F.expr("add_months(DATE'2021-01-01', int(n))").alias("month"),
        capital.alias("tier1_capital"), F.lit(100.0).alias("risk_weighted_assets"), F.lit(9.0).alias("liquid_assets"),
        F.lit(8.0).alias("cash_outflows_30d"), F.lit(1.0).alias("non_performing_loans"), F.lit(50.0).alias("total_loans"))
    scored = models.breach_forecast(monthly).collect()
    assert len(scored) == 6 * 6
    assert all((r.probability > 0.5) == (r.bank_id < "b3") and 0 <= r.probability <= 1 for r in scored)


def test_group_consolidation_matches_sums(spark, folder):
    parents = {r.bank_id: r.ultimate_parent_id for r in jobs.ultimate_parents(spark, folder).collect()}
    sums = {}
    for r in jobs._monthly(spark, folder).collect():
        g = parents.get(r.bank_id)
        if g is None:
            continue
        acc = sums.setdefault((g, r.month), [0, [None] * 6])
        acc[0] += 1
        for i, a in enumerate(("tier1_capital", "risk_weighted_assets", "liquid_assets", "cash_outflows_30d",
                               "non_performing_loans", "total_loans")):
            v = r[a]
            if v is not None and not math.isnan(v):
                acc[1][i] = v if acc[1][i] is None else acc[1][i] + v
    got = {(r.group_id, r.month): r for r in jobs.group_consolidated_ratios(spark, folder).collect()}
    assert set(got) == set(sums)
    for key, (members, totals) in sums.items():
        r = got[key]
        assert r.members == members
        t1, rwa = totals[0], totals[1]
        want = None if t1 is None or not rwa else t1 / rwa
        assert (r.car is None and want is None) or abs(r.car - want) <= 1e-12 * max(1.0, abs(want))
