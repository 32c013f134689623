"""Ratio tables, comparison and report data on the four sample banks and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ledgerlens.operators import metrics

D = dt.date(2024, 1, 1)
SCHEMA = ("bank_id string, metric_date date, tier1_capital double, risk_weighted_assets double, "
          "liquid_assets double, cash_outflows_30d double, non_performing_loans double, total_loans double")
# The four sample banks of the original project's balance sheet file.
SAMPLE = [
    ("BankA", D, 800000.0, 5000000.0, 1200000.0, 900000.0, 150000.0, 3000000.0),
    ("BankB", D, 600000.0, 4000000.0, 800000.0, 1100000.0, 300000.0, 2500000.0),
    ("BankC", D, 900000.0, 6000000.0, 1500000.0, 1000000.0, 100000.0, 4000000.0),
    ("BankD", D, 400000.0, 3000000.0, 500000.0, 900000.0, 400000.0, 2000000.0),
]


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE, SCHEMA)


def by_bank(df):
    return {r["bank_id"]: r for r in df.collect()}


def test_metric_tables(sample):
    rows = by_bank(metrics.loan_quality(metrics.liquidity_coverage(metrics.capital_adequacy(sample))))
    expect = {
        "BankA": (16.0, "PASS", 133.33, "PASS", 5.0, "FAIL"),
        "BankB": (15.0, "PASS", 72.73, "FAIL", 12.0, "FAIL"),
        "BankC": (15.0, "PASS", 150.0, "PASS", 2.5, "FAIL"),
        "BankD": (13.33, "FAIL", 55.56, "FAIL", 20.0, "FAIL"),
    }
    for bank, (car, cs, lcr, ls, npl, ns) in expect.items():
        r = rows[bank]
        assert (r.car, r.car_status, r.lcr, r.lcr_status, r.npl_ratio, r.npl_status) == (car, cs, lcr, ls, npl, ns)
        assert (r.benchmark_car, r.benchmark_lcr, r.benchmark_npl) == (14.0, 120.0, 1.5)


def test_formulas_as_fractions(sample):
    r = by_bank(metrics.benchmark_comparison(sample))["BankA"]
    assert abs(r.car - 0.16) < 1e-3 and abs(r.lcr - 1.3333) < 1e-3 and abs(r.npl_ratio - 0.05) < 1e-3
    assert abs(r.npl_ratio - 0.015 - 0.035) < 1e-3


@pytest.mark.parametrize(
    "units,expect",
    [
        ("consistent", {"BankA": (0.02, 0.133333, 0.035, "true", "true"),
                        "BankB": (0.01, -0.472727, 0.105, "true", "false"),
                        "BankC": (0.01, 0.3, 0.01, "true", "true"),
                        "BankD": (-0.006667, -0.644444, 0.185, "true", "false")}),
        ("as_written", {"BankA": (15.86, 132.13, 4.985, "true", "true"),
                        "BankB": (14.86, 71.53, 11.985, "true", "true"),
                        "BankC": (14.86, 148.8, 2.485, "true", "true"),
                        "BankD": (13.19, 54.36, 19.985, "true", "true")}),
    ],
)
def test_comparison_units(sample, units, expect):
    rows = by_bank(metrics.benchmark_comparison(sample, units))
    for bank, (cd, ld, nd, cs, ls) in expect.items():
        r = rows[bank]
        assert abs(r.car_delta - cd) < 1e-6 and abs(r.lcr_delta - ld) < 1e-6 and abs(r.npl_delta - nd) < 1e-6
        assert (r.car_status, r.lcr_status) == (cs, ls)


def test_edge_cases(spark):
    # Made-up edge rows: boundaries, rounding before grading, zero and NaN operands.
    rows = [
        ("c1", 14000.0, 100000.0, 14.0, "PASS"),
        ("c2", 13996.0, 100000.0, 14.0, "PASS"),
        ("c3", 13994.0, 100000.0, 13.99, "FAIL"),
        ("c4", -5000.0, 100000.0, -5.0, "FAIL"),
        ("c5", float("nan"), 100000.0, float("nan"), "PASS"),
        ("c6", 500.0, 0.0, None, "FAIL"),
    ]
    df = spark.createDataFrame([(b, D, n, d, 1.0, 1.0, 1.0, 1.0) for b, n, d, _, _ in rows], SCHEMA)
    got = by_bank(metrics.capital_adequacy(df))
    for b, _, _, car, status in rows:
        v = got[b].car
        assert (v is None and car is None) or (isinstance(car, float) and math.isnan(car) and math.isnan(v)) or v == car
        assert got[b].car_status == status
    npl = spark.createDataFrame(
        [(b, D, 1.0, 1.0, 1.0, 1.0, n, d) for b, n, d in
         [("n1", 1504.0, 100000.0), ("n2", 1506.0, 100000.0), ("n3", 125.0, 100000.0), ("n4", 0.0, 0.0),
          ("n5", None, 100000.0)]],
        SCHEMA,
    )
    got = by_bank(metrics.loan_quality(npl))
    assert (got["n1"].npl_ratio, got["n1"].npl_status) == (1.5, "PASS")
    assert (got["n2"].npl_ratio, got["n2"].npl_status) == (1.51, "FAIL")
    assert (got["n3"].npl_ratio, got["n3"].npl_status) == (0.13, "PASS")
    assert (got["n4"].npl_ratio, got["n4"].npl_status) == (None, "FAIL")
    assert (got["n5"].npl_ratio, got["n5"].npl_status) == (None, "FAIL")


def test_join_equals_single_projection_and_multiplies_repeats(spark, sample):
    joined = metrics.join_metrics(metrics.capital_adequacy(sample), metrics.liquidity_coverage(sample),
                                  metrics.loan_quality(sample))
    single = metrics.ratio_table(sample, "as_written")
    assert sorted(joined.collect()) == sorted(single.collect())
    twice = sample.unionByName(sample.where("bank_id = 'BankA'"))
    rows = metrics.join_metrics(metrics.capital_adequacy(twice), metrics.liquidity_coverage(twice),
                                metrics.loan_quality(twice))
    assert rows.where("bank_id = 'BankA'").count() == 8


def test_ratios_add_no_exchange_or_python(sample, capsys):
    metrics.benchmark_comparison(sample).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
