"""Ratio tables, the metrics join and the benchmark comparison.

The three single-ratio jobs (capital adequacy, liquidity coverage, loan
quality) append a rounded percentage, its benchmark and a PASS/FAIL grade to
every input row.  The comparison works on fractions and adds benchmarks,
signed gaps and regulatory-minimum flags.  All ratios of a row are computed in
one projection, so the default path needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import (
    fraction,
    grade_percent,
    meets_minimum,
    percent_rounded,
)
from ledgerlens.operators.sheets import LATEST_SHEETS_SQL
from ledgerlens.rules import CAR, KEY, LCR, NPL, RATIOS, Ratio

UNITS = ("consistent", "as_written")


def _graded(df: DataFrame, ratio: Ratio, benchmark_pct: float | None = None) -> DataFrame:
    bench = ratio.benchmark_pct if benchmark_pct is None else benchmark_pct
    rule = Ratio(**{**ratio.__dict__, "benchmark_pct": bench})
    value = percent_rounded(ratio)
    return df.withColumns(
        {
            ratio.percent_column: value,
            f"benchmark_{ratio.fraction_column}": F.lit(float(bench)),
            f"{ratio.fraction_column}_status": grade_percent(F.col(ratio.percent_column), rule),
        }
    )


def capital_adequacy(df: DataFrame, benchmark_pct: float = CAR.benchmark_pct) -> DataFrame:
    """Input rows plus ``car`` (%), ``benchmark_car`` and ``car_status``."""
    return _graded(df, CAR, benchmark_pct)


def liquidity_coverage(df: DataFrame, benchmark_pct: float = LCR.benchmark_pct) -> DataFrame:
    """Input rows plus ``lcr`` (%), ``benchmark_lcr`` and ``lcr_status``."""
    return _graded(df, LCR, benchmark_pct)


def loan_quality(df: DataFrame, benchmark_pct: float = NPL.benchmark_pct) -> DataFrame:
    """Input rows plus ``npl_ratio`` (%), ``benchmark_npl`` and ``npl_status`` (a ceiling)."""
    return _graded(df, NPL, benchmark_pct)


def graded_ratios(latest: DataFrame) -> DataFrame:
    """All three graded percentages of each row in one projection.

    Adds regulatory-minimum booleans: NULL counts as not met, NaN as above
    every number.
    """
    df = loan_quality(liquidity_coverage(capital_adequacy(latest)))
    min_ok = {
        f"{r.fraction_column}_min_ok": F.coalesce(
            meets_minimum(F.col(r.percent_column), r, percent=True), F.lit(False)
        )
        for r in RATIOS
    }
    return df.withColumns(min_ok).select(
        *KEY,
        "car", "car_status", "car_min_ok",
        "lcr", "lcr_status", "lcr_min_ok",
        "npl_ratio", "npl_status", "npl_min_ok",
        "benchmark_car", "benchmark_lcr", "benchmark_npl",
    )


def join_metrics(car: DataFrame, lcr: DataFrame, npl: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Inner-join three metric tables on the key, keeping only the ratios.

    Keys missing from one table or NULL are dropped and repeated keys
    multiply, as in any inner join.  When the three inputs come from one
    aggregated table, Spark reuses its shuffle and the joins need no further
    exchange.
    """
    k = list(key)
    return (
        car.select(*k, "car")
        .join(lcr.select(*k, "lcr"), k, "inner")
        .join(npl.select(*k, "npl_ratio"), k, "inner")
    )


def ratio_table(latest: DataFrame, units: str = "consistent") -> DataFrame:
    """Key plus ``car``, ``lcr``, ``npl_ratio`` in one projection.

    ``consistent`` gives unrounded fractions; ``as_written`` gives the rounded
    percentages of the single-ratio tables.
    """
    if units not in UNITS:
        raise ValueError(f"units must be one of {UNITS}")
    make = fraction if units == "consistent" else percent_rounded
    return latest.select(*KEY, *[make(r).alias(r.percent_column) for r in RATIOS])


def compare_to_benchmarks(
    ratios: DataFrame,
    benchmarks: dict[str, float] | None = None,
) -> DataFrame:
    """Benchmarks, signed gaps and minimum flags for a ratio table.

    Expects fractions.  ``car_status`` and ``lcr_status`` are the text
    ``true``/``false`` of ``car >= 0.08`` and ``lcr >= 1.0``; NULL stays NULL.
    """
    bench = {"car": CAR.benchmark_fraction, "lcr": LCR.benchmark_fraction, "npl": NPL.benchmark_fraction}
    bench.update(benchmarks or {})
    return ratios.withColumns(
        {
            "benchmark_car": F.lit(bench["car"]),
            "benchmark_lcr": F.lit(bench["lcr"]),
            "benchmark_npl": F.lit(bench["npl"]),
        }
    ).withColumns(
        {
            "car_delta": F.col("car") - F.col("benchmark_car"),
            "lcr_delta": F.col("lcr") - F.col("benchmark_lcr"),
            "npl_delta": F.col("npl_ratio") - F.col("benchmark_npl"),
            "car_status": meets_minimum(F.col("car"), CAR).cast("string"),
            "lcr_status": meets_minimum(F.col("lcr"), LCR).cast("string"),
        }
    )


COMPARISON_COLUMNS = (
    "bank_id", "metric_date", "car", "lcr", "npl_ratio",
    "benchmark_car", "benchmark_lcr", "benchmark_npl",
    "car_delta", "lcr_delta", "npl_delta", "car_status", "lcr_status",
)


def benchmark_comparison(latest: DataFrame, units: str = "consistent") -> DataFrame:
    """The comparison table from current balance sheets (13 columns)."""
    return compare_to_benchmarks(ratio_table(latest, units)).select(*COMPARISON_COLUMNS)


def _shortfall(need: F.Column, operands: list[str]) -> F.Column:
    bad = F.lit(False)
    for c in operands:
        bad = bad | F.col(c).isNull() | F.isnan(c)
    return F.when(bad, F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), need))


def capital_shortfall(latest: DataFrame) -> DataFrame:
    """Tier 1 capital missing to reach the 8% minimum and the 14% benchmark."""
    t1, rwa = F.col("tier1_capital"), F.col("risk_weighted_assets")
    ops = ["tier1_capital", "risk_weighted_assets"]
    return latest.select(
        *KEY, t1, rwa,
        _shortfall(F.lit(CAR.limit_fraction) * rwa - t1, ops).alias("shortfall_min"),
        _shortfall(F.lit(CAR.benchmark_fraction) * rwa - t1, ops).alias("shortfall_benchmark"),
    )


def liquidity_gap(latest: DataFrame) -> DataFrame:
    """Liquid assets missing to reach 100% and 120% coverage of 30-day outflows."""
    la, out = F.col("liquid_assets"), F.col("cash_outflows_30d")
    ops = ["liquid_assets", "cash_outflows_30d"]
    return latest.select(
        *KEY, la, out,
        _shortfall(F.lit(LCR.limit_fraction) * out - la, ops).alias("gap_min"),
        _shortfall(F.lit(LCR.benchmark_fraction) * out - la, ops).alias("gap_benchmark"),
    )


def npl_excess(latest: DataFrame) -> DataFrame:
    """Non-performing loans above the 5% guideline and the 1.5% benchmark."""
    npl, loans = F.col("non_performing_loans"), F.col("total_loans")
    ops = ["non_performing_loans", "total_loans"]
    return latest.select(
        *KEY, npl, loans,
        _shortfall(npl - F.lit(NPL.limit_fraction) * loans, ops).alias("excess_guideline"),
        _shortfall(npl - F.lit(NPL.benchmark_fraction) * loans, ops).alias("excess_benchmark"),
    )


# --- equivalent SQL (DuckDB) -----------------------------------------------------
# The statements below restate what the operators compute, over tables
# registered as views under their own names.  Tests compare both results.

def _pct_sql(num: str, den: str) -> str:
    """Half-up rounding of a percentage judged on its shortest decimal text."""
    x = f"({num} / NULLIF({den}, 0) * 100.0)"
    return (f"CASE WHEN isnan({x}) THEN {x} "
            f"ELSE round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE END")


CAPITAL_ADEQUACY_SQL = f"""
SELECT *, {_pct_sql('tier1_capital', 'risk_weighted_assets')} AS car, 14.0::DOUBLE AS benchmark_car,
       CASE WHEN {_pct_sql('tier1_capital', 'risk_weighted_assets')} >= 14 THEN 'PASS' ELSE 'FAIL' END
         AS car_status
FROM balance_sheets
"""

LIQUIDITY_COVERAGE_SQL = f"""
SELECT *, {_pct_sql('liquid_assets', 'cash_outflows_30d')} AS lcr, 120.0::DOUBLE AS benchmark_lcr,
       CASE WHEN {_pct_sql('liquid_assets', 'cash_outflows_30d')} >= 120 THEN 'PASS' ELSE 'FAIL' END
         AS lcr_status
FROM balance_sheets
"""

LOAN_QUALITY_SQL = f"""
SELECT *, {_pct_sql('non_performing_loans', 'total_loans')} AS npl_ratio, 1.5::DOUBLE AS benchmark_npl,
       CASE WHEN {_pct_sql('non_performing_loans', 'total_loans')} <= 1.5 THEN 'PASS' ELSE 'FAIL' END
         AS npl_status
FROM balance_sheets
"""

BENCHMARK_COMPARISON_SQL = f"""
WITH latest AS ({LATEST_SHEETS_SQL}),
r AS (
  SELECT bank_id, metric_date,
         tier1_capital / NULLIF(risk_weighted_assets, 0) AS car,
         liquid_assets / NULLIF(cash_outflows_30d, 0) AS lcr,
         non_performing_loans / NULLIF(total_loans, 0) AS npl_ratio
  FROM latest)
SELECT bank_id, metric_date, car, lcr, npl_ratio,
       0.14::DOUBLE AS benchmark_car, 1.2::DOUBLE AS benchmark_lcr, 0.015::DOUBLE AS benchmark_npl,
       car - 0.14::DOUBLE AS car_delta, lcr - 1.2::DOUBLE AS lcr_delta, npl_ratio - 0.015::DOUBLE AS npl_delta,
       CAST(car >= 0.08 AS VARCHAR) AS car_status,
       CAST(lcr >= 1.0 AS VARCHAR) AS lcr_status
FROM r
"""

CAPITAL_SHORTFALL_SQL = f"""
WITH latest AS ({LATEST_SHEETS_SQL})
SELECT bank_id, metric_date, tier1_capital, risk_weighted_assets,
       CASE WHEN tier1_capital IS NULL OR risk_weighted_assets IS NULL
              OR isnan(tier1_capital) OR isnan(risk_weighted_assets) THEN NULL
            ELSE greatest(0.0, 0.08 * risk_weighted_assets - tier1_capital) END AS shortfall_min,
       CASE WHEN tier1_capital IS NULL OR risk_weighted_assets IS NULL
              OR isnan(tier1_capital) OR isnan(risk_weighted_assets) THEN NULL
            ELSE greatest(0.0, 0.14 * risk_weighted_assets - tier1_capital) END AS shortfall_benchmark
FROM latest
"""

GRADED_RATIOS_SQL = f"""
WITH latest AS ({LATEST_SHEETS_SQL}),
p AS (
  SELECT bank_id, metric_date,
         {_pct_sql('tier1_capital', 'risk_weighted_assets')} AS car,
         {_pct_sql('liquid_assets', 'cash_outflows_30d')} AS lcr,
         {_pct_sql('non_performing_loans', 'total_loans')} AS npl_ratio
  FROM latest)
SELECT bank_id, metric_date,
       car, CASE WHEN car >= 14 THEN 'PASS' ELSE 'FAIL' END AS car_status, coalesce(car >= 8, false) AS car_min_ok,
       lcr, CASE WHEN lcr >= 120 THEN 'PASS' ELSE 'FAIL' END AS lcr_status, coalesce(lcr >= 100, false) AS lcr_min_ok,
       npl_ratio, CASE WHEN npl_ratio <= 1.5 THEN 'PASS' ELSE 'FAIL' END AS npl_status,
       coalesce(npl_ratio < 5, false) AS npl_min_ok,
       14.0::DOUBLE AS benchmark_car, 120.0::DOUBLE AS benchmark_lcr, 1.5::DOUBLE AS benchmark_npl
FROM p
"""

METRICS_JOIN_SQL = f"""
SELECT bank_id, metric_date, car, lcr, npl_ratio FROM ({GRADED_RATIOS_SQL}) g
"""

BENCHMARK_COMPARISON_AS_WRITTEN_SQL = f"""
SELECT bank_id, metric_date, car, lcr, npl_ratio,
       0.14::DOUBLE AS benchmark_car, 1.2::DOUBLE AS benchmark_lcr, 0.015::DOUBLE AS benchmark_npl,
       car - 0.14::DOUBLE AS car_delta, lcr - 1.2::DOUBLE AS lcr_delta, npl_ratio - 0.015::DOUBLE AS npl_delta,
       CAST(car >= 0.08 AS VARCHAR) AS car_status, CAST(lcr >= 1.0 AS VARCHAR) AS lcr_status
FROM ({GRADED_RATIOS_SQL}) g
"""

LIQUIDITY_GAP_SQL = f"""
WITH latest AS ({LATEST_SHEETS_SQL})
SELECT bank_id, metric_date, liquid_assets, cash_outflows_30d,
       CASE WHEN liquid_assets IS NULL OR cash_outflows_30d IS NULL
              OR isnan(liquid_assets) OR isnan(cash_outflows_30d) THEN NULL
            ELSE greatest(0.0, 1.0 * cash_outflows_30d - liquid_assets) END AS gap_min,
       CASE WHEN liquid_assets IS NULL OR cash_outflows_30d IS NULL
              OR isnan(liquid_assets) OR isnan(cash_outflows_30d) THEN NULL
            ELSE greatest(0.0, 1.2 * cash_outflows_30d - liquid_assets) END AS gap_benchmark
FROM latest
"""

NPL_EXCESS_SQL = f"""
WITH latest AS ({LATEST_SHEETS_SQL})
SELECT bank_id, metric_date, non_performing_loans, total_loans,
       CASE WHEN non_performing_loans IS NULL OR total_loans IS NULL
              OR isnan(non_performing_loans) OR isnan(total_loans) THEN NULL
            ELSE greatest(0.0, non_performing_loans - 0.05 * total_loans) END AS excess_guideline,
       CASE WHEN non_performing_loans IS NULL OR total_loans IS NULL
              OR isnan(non_performing_loans) OR isnan(total_loans) THEN NULL
            ELSE greatest(0.0, non_performing_loans - 0.015 * total_loans) END AS excess_benchmark
FROM latest
"""
