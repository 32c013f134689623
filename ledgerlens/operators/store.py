"""Maintenance of the stored ``regulatory_metrics`` table.

The stored table has no key constraint: bank periods can repeat with other
values and load times, and some rows were loaded as percentages.  These
operators repair, reduce, compare and merge it with freshly computed ratios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import safe_ratio
from ledgerlens.functions.rows import first_per_key
from ledgerlens.rules import CAR, KEY, LCR, NPL, RATIOS

STORE_COLUMNS = (
    "bank_id", "metric_date", "car", "lcr", "npl",
    "benchmark_car", "benchmark_lcr", "benchmark_npl", "created_at",
)
_RATIO_COLUMNS = ("car", "lcr", "npl", "benchmark_car", "benchmark_lcr", "benchmark_npl")


def unit_repair(stored: DataFrame) -> DataFrame:
    """Divide rows loaded as percentages (``benchmark_car`` = 14.0) by 100; flag them."""
    flagged = stored.withColumn(
        "repaired", F.coalesce(F.col("benchmark_car") == F.lit(CAR.benchmark_pct), F.lit(False))
    )
    fixed = {c: F.when(F.col("repaired"), F.col(c) / F.lit(100.0)).otherwise(F.col(c)) for c in _RATIO_COLUMNS}
    return flagged.withColumns(fixed).select(*STORE_COLUMNS, "repaired")


def dedupe(stored: DataFrame) -> DataFrame:
    """One row per stored key: the latest ``created_at``, then the greatest car, lcr, npl.

    NULL ranks lowest and NaN highest (Spark's ordering of doubles), and the
    remaining columns break any leftover tie, so the result does not depend on
    input order.  The ranking filter keeps one row per key in each map task
    before the shuffle.
    """
    order = [F.desc_nulls_last(c) for c in
             ("created_at", "car", "lcr", "npl", "benchmark_car", "benchmark_lcr", "benchmark_npl")]
    return first_per_key(stored, list(KEY), order).select(*STORE_COLUMNS)


def new_rows(latest: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Store rows for this run: unrounded fractions (NaN kept), fixed benchmarks, load time."""
    return latest.select(
        *KEY,
        *[safe_ratio(r.numerator, r.denominator).alias(r.fraction_column) for r in RATIOS],
        F.lit(CAR.benchmark_fraction).alias("benchmark_car"),
        F.lit(LCR.benchmark_fraction).alias("benchmark_lcr"),
        F.lit(NPL.benchmark_fraction).alias("benchmark_npl"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("created_at"),
    )


def upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored table after merging ``fresh``: stored rows of other keys, plus every fresh row.

    Stored rows of a recomputed key are all replaced by its single fresh row;
    merging the same input twice gives the same table.
    """
    kept = stored.join(fresh.select(*KEY), list(KEY), "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(fresh.select(*STORE_COLUMNS))


def _differs(old: F.Column, new: F.Column, tolerance: float) -> F.Column:
    both_nan = F.isnan(old) & F.isnan(new)
    one_null = old.isNull() != new.isNull()
    one_nan = F.coalesce(F.isnan(old) != F.isnan(new), F.lit(False))
    scale = F.greatest(F.abs(old), F.abs(new))
    relative = F.when(scale == 0, F.lit(0.0)).otherwise(F.abs(old - new) / scale)
    numbers = old.isNotNull() & new.isNotNull() & ~F.isnan(old) & ~F.isnan(new)
    return ~F.coalesce(both_nan, F.lit(False)) & (one_null | one_nan | (numbers & (relative > tolerance)))


def diff(fresh: DataFrame, stored: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Classify each bank period as new, missing, changed or same.

    ``fresh`` holds the comparison (``npl_ratio``); ``stored`` the raw stored
    table, which is unit-repaired and reduced to its latest rows first.
    """
    old = dedupe(unit_repair(stored).drop("repaired")).select(
        *KEY, F.col("car").alias("old_car"), F.col("lcr").alias("old_lcr"), F.col("npl").alias("old_npl"),
        F.lit(True).alias("_old"),
    )
    new = fresh.select(
        *KEY, F.col("car").alias("new_car"), F.col("lcr").alias("new_lcr"), F.col("npl_ratio").alias("new_npl"),
        F.lit(True).alias("_new"),
    )
    both = old.join(new, list(KEY), "full_outer")
    changed = (
        _differs(F.col("old_car"), F.col("new_car"), tolerance)
        | _differs(F.col("old_lcr"), F.col("new_lcr"), tolerance)
        | _differs(F.col("old_npl"), F.col("new_npl"), tolerance)
    )
    status = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("missing"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        *KEY, status.alias("status"),
        "old_car", "new_car", "old_lcr", "new_lcr", "old_npl", "new_npl",
    )


# --- equivalent SQL (DuckDB) --------------------------------------------------

METRICS_STORE_UNIT_REPAIR_SQL = """
SELECT bank_id, metric_date,
       CASE WHEN r THEN car / 100 ELSE car END AS car,
       CASE WHEN r THEN lcr / 100 ELSE lcr END AS lcr,
       CASE WHEN r THEN npl / 100 ELSE npl END AS npl,
       CASE WHEN r THEN benchmark_car / 100 ELSE benchmark_car END AS benchmark_car,
       CASE WHEN r THEN benchmark_lcr / 100 ELSE benchmark_lcr END AS benchmark_lcr,
       CASE WHEN r THEN benchmark_npl / 100 ELSE benchmark_npl END AS benchmark_npl,
       created_at, r AS repaired
FROM (SELECT *, coalesce(benchmark_car = 14.0, false) AS r FROM metrics_store) s
"""

METRICS_STORE_DEDUPE_SQL = """
SELECT bank_id, metric_date, car, lcr, npl, benchmark_car, benchmark_lcr, benchmark_npl, created_at
FROM metrics_store
QUALIFY row_number() OVER (PARTITION BY bank_id, metric_date
                           ORDER BY created_at DESC, car DESC NULLS LAST, lcr DESC NULLS LAST,
                                    npl DESC NULLS LAST, benchmark_car DESC, benchmark_lcr DESC,
                                    benchmark_npl DESC) = 1
"""
