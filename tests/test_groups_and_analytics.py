"""Ownership resolution, monthly analytics and stored-table maintenance on made-up rows."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from ledgerlens.operators import analytics, register, store

BANKS = ("bank_id string, cert long, bank_name string, city string, state string, peer_group string, "
         "charter_class string, parent_bank_id string, total_assets long, opened_on date, closed_on date, "
         "updated_at timestamp_ntz")


def banks(spark, rows):
    full = [(b, None, n, "c", s, g, "N", p, 1, dt.date(2000, 1, 1), c, dt.datetime(2024, 1, 1))
            for b, n, s, g, p, c in rows]
    return spark.createDataFrame(full, BANKS)


def test_ultimate_parents_with_chain_and_cycle(spark):
    # Made-up register: a chain A <- B <- C, a two-bank cycle X <-> Y, Z leading
    # into the cycle, and an unregistered parent.
    reg = banks(spark, [
        ("A", "a", "NY", "national", None, None), ("B", "b", "NY", "national", "A", None),
        ("C", "c", "NY", "national", "B", None), ("X", "x", "CA", "community", "Y", None),
        ("Y", "y", "CA", "community", "X", None), ("Z", "z", "CA", "community", "X", None),
        ("W", "w", None, "trust", "NOT-A-BANK", None),
    ])
    got = {r.bank_id: (r.ultimate_parent_id, r.depth, r.in_cycle) for r in register.ultimate_parents(reg).collect()}
    assert got == {"A": ("A", 0, False), "B": ("A", 1, False), "C": ("A", 2, False),
                   "X": (None, None, True), "Y": (None, None, True), "Z": (None, None, True),
                   "W": ("W", 0, False)}


def test_duplicate_names(spark):
    # Made-up names differing only in case, spacing and Unicode form.
    reg = banks(spark, [
        ("1", "First  Bank ", "NY", "national", None, None), ("2", "FIRST BANK", "NY", "national", None, None),
        ("3", "Ｆirst Bank", "NY", "national", None, None), ("4", "Crédito Bank", "NY", "national", None, None),
        ("5", "Credito Bank", "NY", "national", None, None),
    ])
    rows = register.duplicate_bank_names(reg).collect()
    assert len(rows) == 1 and rows[0].name_key == "first bank" and rows[0].bank_ids == ["1", "2", "3"]


MONTHLY = "bank_id string, month date, metric_date date, tier1_capital double, risk_weighted_assets double"


def monthly(spark, rows):
    full = [(b, m, m, t, r, 1.0, 1.0, 0.0, 1.0) for b, m, t, r in rows]
    return spark.createDataFrame(
        full, MONTHLY + ", liquid_assets double, cash_outflows_30d double, non_performing_loans double, total_loans double"
    )


def month(i):
    return dt.date(2020 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def test_breach_streaks_and_transitions(spark):
    # CAR per month for one bank: breach in months 1-2, a gap at 3, breach 4-6, NULL at 7, breach 8.
    cars = {1: 5.0, 2: 6.0, 4: 7.0, 5: 7.0, 6: 7.0, 7: None, 8: 7.0, 9: 9.0}
    rows = [("b", month(i), c, None if c is None else 100.0) for i, c in cars.items()]
    m = monthly(spark, rows)
    s = {r.metric: r for r in analytics.breach_streaks(m).collect()}
    assert (s["CAR"].longest, s["CAR"].streak_start, s["CAR"].streak_end) == (3, month(4), month(6))
    t = [(r.month, r.direction) for r in analytics.breach_transitions(m).where("metric = 'CAR'").collect()]
    assert sorted(t) == [(month(9), "out_of_breach")]


def test_outliers_match_brute_force(spark):
    cars = [8.0, 9.0, 10.0, 10.5, 11.0, 12.0, 60.0, 10.2]
    rows = [(f"b{i}", month(1), c, 100.0) for i, c in enumerate(cars)]
    got = {r.bank_id: r.score for r in analytics.ratio_outliers(monthly(spark, rows)).collect()}
    vals = [c / 100 for c in cars]
    med = statistics.median(vals)
    mad = statistics.median([abs(v - med) for v in vals])
    want = {f"b{i}": abs(v - med) / mad for i, v in enumerate(vals) if abs(v - med) / mad > 5}
    assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_sensitivity_and_top_k(spark):
    rows = [(f"b{i:02d}", month(1), float(i), 100.0) for i in range(1, 25)]
    m = monthly(spark, rows)
    sens = analytics.benchmark_sensitivity(m).orderBy("floor_pct").collect()
    assert len(sens) == 21 and all(a.passing >= b.passing for a, b in zip(sens, sens[1:]))
    assert sens[0].floor_pct == 6.0 and sens[0].passing == 19 and sens[0].total == 24
    top = analytics.top_weakest_banks(m).orderBy("position").collect()
    assert [r.bank_id for r in top] == [f"b{i:02d}" for i in range(1, 11)]


def test_store_repair_dedupe_and_upsert(spark):
    cols = ("bank_id string, metric_date date, car double, lcr double, npl double, benchmark_car double, "
            "benchmark_lcr double, benchmark_npl double, created_at timestamp_ntz")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    d = dt.date(2023, 12, 1)
    stored = spark.createDataFrame([
        ("a", d, 15.86, 120.0, 2.0, 14.0, 120.0, 1.5, t1),
        ("a", d, 0.16, 1.2, 0.02, 0.14, 1.2, 0.015, t2),
        ("a", d, float("nan"), 1.2, 0.02, 0.14, 1.2, 0.015, t2),
        ("b", d, None, None, None, 0.14, 1.2, 0.015, t1),
    ], cols)
    repaired = store.unit_repair(stored).collect()
    assert all(r.benchmark_car == 0.14 for r in repaired) and sum(r.repaired for r in repaired) == 1
    kept = {r.bank_id: r for r in store.dedupe(stored).collect()}
    assert kept["a"].created_at == t2 and kept["a"].car != kept["a"].car  # NaN ranks highest
    fresh = spark.createDataFrame([("a", d, 0.2, 1.3, 0.01, 0.14, 1.2, 0.015, t2)], cols)
    once = store.upsert(stored, fresh)
    twice = store.upsert(once, fresh)
    assert once.count() == 2 and sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.where(F.col("bank_id") == "a").first().car == 0.2
