"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``balance_sheets``, ``sheet_lines``, ``banks``, ``fdic_payloads``,
``metrics_store``) and returns a DataFrame.  Jobs that must store results
write them under a fresh folder inside ``spark.checkpoint.dir`` and return the
stored copy read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import analytics, industry, metrics, models, register, report, sheets, store
from ledgerlens.plans import runs
from ledgerlens.rules import AMOUNTS, KEY
from ledgerlens.session import run_dir, shared_dir
from ledgerlens.sources import financials, full_width, sheet_csv
from ledgerlens.sources.tables import read_table

# Default run time of the report jobs; pass another to the operators directly.
REPORT_AS_OF = dt.datetime(2025, 1, 1, 9, 0, 0)


def _sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "balance_sheets")


def _amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets with the key, ordering columns and amounts only.

    Projecting before the ranking keeps unused columns (such as the
    landing path) out of the Parquet scan.
    """
    return _sheets(spark, folder).select(*KEY, "submission_id", "submitted_at", *AMOUNTS)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.latest_sheets(_amounts(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.monthly_view(_amounts(spark, folder))


def _comparison(spark: SparkSession, folder: str, units: str = "consistent") -> DataFrame:
    return metrics.benchmark_comparison(_latest(spark, folder), units)


def _replaced(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` over the table's earlier copy in the shared folder and read it back.

    Rows are written to a new version first, so results of earlier calls stay readable.
    """
    return runs.write_versioned(df, f"{shared_dir(spark)}/ledgerlens/tables/{table}")


# --- ratio tables -----------------------------------------------------------

def capital_adequacy(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as ``car_metrics``, replacing the earlier copy."""
    return _replaced(spark, metrics.capital_adequacy(_sheets(spark, folder)), "car_metrics")


def liquidity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as ``lcr_metrics``, replacing the earlier copy."""
    return _replaced(spark, metrics.liquidity_coverage(_sheets(spark, folder)), "lcr_metrics")


def loan_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as ``npl_metrics``, replacing the earlier copy."""
    return _replaced(spark, metrics.loan_quality(_sheets(spark, folder)), "npl_metrics")


def graded_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.graded_ratios(_latest(spark, folder))


def metrics_join(spark: SparkSession, folder: str) -> DataFrame:
    """The three metric tables are stored in buckets by key first, as separate jobs would leave them, and join bucket by bucket."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return metrics.join_metrics(*runs.write_joinable_metrics(_latest(spark, folder), run_dir(spark, "metrics_join"), buckets))


def benchmark_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as ``benchmark_comparison``, replacing the earlier copy."""
    return _replaced(spark, _comparison(spark, folder), "benchmark_comparison")


def benchmark_comparison_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return _comparison(spark, folder, "as_written")


def capital_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.capital_shortfall(_latest(spark, folder))


def liquidity_gap(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.liquidity_gap(_latest(spark, folder))


def npl_excess(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.npl_excess(_latest(spark, folder))


# --- report data --------------------------------------------------------------

def report_percentages(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_percentages(_comparison(spark, folder))


def bank_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return report.bank_scorecard(_comparison(spark, folder))


def compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report.compliance_summary(_comparison(spark, folder), REPORT_AS_OF)


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    return runs.write_chart_series(_comparison(spark, folder), run_dir(spark, "metric_series"))


def requirements_table(spark: SparkSession, folder: str) -> DataFrame:
    return report.requirements_table(_comparison(spark, folder))


def comparison_preview(spark: SparkSession, folder: str) -> DataFrame:
    return report.comparison_preview(_comparison(spark, folder))


# --- submission history and quality -----------------------------------------------

def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.redelivery_report(_sheets(spark, folder))


def restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.restatement_history(_sheets(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.duplicate_key_report(_sheets(spark, folder))


def balance_sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "balance_sheet_validation")
    return runs.validate_and_split(_sheets(spark, folder), f"{out}/clean", f"{out}/quarantine")


def latest_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return runs.write_latest_sheets(_sheets(spark, folder), run_dir(spark, "latest_balance_sheets"))


def late_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.late_submissions(_sheets(spark, folder))


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.data_quality_scorecard(_sheets(spark, folder))


def approx_distinct_reporters(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.approx_distinct_reporters(_sheets(spark, folder))


def submission_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.submission_delay_percentiles(_sheets(spark, folder))


# --- saved financials ------------------------------------------------------------

def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fdic_payloads")


def financials_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return financials.flatten_financials(_payloads(spark, folder))


def financials_full_width(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as ``financials_full_width`` with a column per field found, replacing the earlier copy; returns its filled cells."""
    with full_width.exact_names(spark):
        wide = full_width.write_full_width(_payloads(spark, folder), f"{shared_dir(spark)}/ledgerlens/tables/financials_full_width")
        return _replaced(spark, full_width.filled_cells(wide), "financials_cells")


def fdic_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "fdic_payload_quarantine")
    financials.payload_quarantine(_payloads(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("body")


def fdic_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    return financials.latest_records(_payloads(spark, folder)).select(*financials.LATEST_COLUMNS)


def fdic_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return financials.field_profile(_payloads(spark, folder))


# --- monthly analytics -------------------------------------------------------------

def _banks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "banks")


def monthly_compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_compliance_summary(_monthly(spark, folder))


def ratio_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratio_trends(_latest(spark, folder))


def breach_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.breach_streaks(_monthly(spark, folder))


def breach_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.breach_transitions(_monthly(spark, folder))


def breach_recovery_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.breach_recovery_curve(_monthly(spark, folder))


def capital_stress_grid(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.capital_stress_grid(_monthly(spark, folder))


def peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peer_percentiles(_monthly(spark, folder), _banks(spark, folder))


def top_weakest_banks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_weakest_banks(_monthly(spark, folder))


def ratio_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratio_histogram(_monthly(spark, folder))


def ratio_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratio_volatility(_monthly(spark, folder))


def forward_filled_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.forward_filled_calendar(_monthly(spark, folder))


def benchmark_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.benchmark_sensitivity(_monthly(spark, folder))


def state_peer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_peer_rollup(_monthly(spark, folder), _banks(spark, folder))


def ratio_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratio_outliers(_monthly(spark, folder))


def peer_median_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peer_median_comparison(_monthly(spark, folder), _banks(spark, folder))


def approx_peer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_peer_quantiles(_monthly(spark, folder), _banks(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.audit_sample(_monthly(spark, folder), _banks(spark, folder))


# --- bank register -------------------------------------------------------------------

def ultimate_parents(spark: SparkSession, folder: str) -> DataFrame:
    return register.ultimate_parents(_banks(spark, folder))


def group_consolidated_ratios(spark: SparkSession, folder: str) -> DataFrame:
    parents = register.ultimate_parents(_banks(spark, folder))
    return register.group_consolidated_ratios(_monthly(spark, folder), parents)


def duplicate_bank_names(spark: SparkSession, folder: str) -> DataFrame:
    return register.duplicate_bank_names(_banks(spark, folder))


def missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    return register.missing_reports(_banks(spark, folder), _sheets(spark, folder))


def reporting_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return register.reporting_coverage_by_state(_banks(spark, folder), _sheets(spark, folder))


def register_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return register.register_consistency(_latest(spark, folder), _banks(spark, folder))


# --- uploaded CSV files ------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_lines")


def ingest_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "ingest_balance_sheets")
    return runs.ingest_balance_sheets(_lines(spark, folder), f"{out}/balance_sheets", f"{out}/rejected_lines")


def sheet_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_csv.line_quarantine(_lines(spark, folder))


def sheet_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_csv.file_audit(_lines(spark, folder))


def metrics_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.metrics_run(_lines(spark, folder), run_dir(spark, "metrics_run"))


# --- stored comparison and regulatory_metrics ----------------------------------------------

# Load time stamped on rows by the store jobs; pass another to the operators directly.
LOADED_AT = dt.datetime(2025, 1, 31, 6, 0, 0)
# Month recomputed by the reprocessing job.
REPROCESS_MONTH = dt.date(2024, 6, 1)


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metrics_store")


def partitioned_comparison_write(spark: SparkSession, folder: str) -> DataFrame:
    return runs.write_comparison_by_month(_comparison(spark, folder), run_dir(spark, "partitioned_comparison"))


def period_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "period_reprocess")
    raw = _sheets(spark, folder)
    runs.write_comparison_by_month(metrics.benchmark_comparison(sheets.latest_sheets(raw)), path)
    return runs.reprocess_month(raw, REPROCESS_MONTH, path)


def metrics_store_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return store.dedupe(_store(spark, folder))


def metrics_store_unit_repair(spark: SparkSession, folder: str) -> DataFrame:
    return store.unit_repair(_store(spark, folder))


def metrics_store_diff(spark: SparkSession, folder: str) -> DataFrame:
    return store.diff(_comparison(spark, folder), _store(spark, folder))


def metrics_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "metrics_store_upsert")
    return runs.upsert_store(_sheets(spark, folder), _store(spark, folder), LOADED_AT, root)


# --- industry figures -----------------------------------------------------------------------

def financials_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "financials_csv_export")
    financials.write_financials_csv(financials.flatten_financials(_payloads(spark, folder)), path)
    return financials.read_financials_csv(spark, path)


def industry_quarterly_averages(spark: SparkSession, folder: str) -> DataFrame:
    return industry.industry_quarterly_averages(_payloads(spark, folder))


def industry_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    # The quarterly table is small and read twice by the as-of join: parse the responses once.
    payloads = _payloads(spark, folder)
    averages = industry.industry_quarterly_averages(payloads).checkpoint()
    return industry.industry_benchmarks(_latest(spark, folder), payloads, averages)


def state_npl_gap(spark: SparkSession, folder: str) -> DataFrame:
    payloads = _payloads(spark, folder)
    state_avg = industry.state_quarterly_npl(payloads).checkpoint()
    return industry.state_npl_gap(_monthly(spark, folder), _banks(spark, folder), payloads, state_avg)


def fdic_quarter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return industry.quarter_coverage(_payloads(spark, folder), _banks(spark, folder))


# --- models --------------------------------------------------------------------------------

def breach_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.breach_forecast(_monthly(spark, folder))


def bank_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.bank_profile_clusters(_monthly(spark, folder))


# --- equivalent SQL (DuckDB) of the packaged jobs with fixed parameters ---------

PARTITIONED_COMPARISON_WRITE_SQL = f"""
SELECT *, CAST(date_trunc('month', metric_date) AS DATE) AS month FROM ({metrics.BENCHMARK_COMPARISON_SQL}) c
"""

PERIOD_REPROCESS_SQL = f"""
SELECT * FROM ({metrics.BENCHMARK_COMPARISON_SQL}) c
WHERE metric_date >= DATE '{REPROCESS_MONTH}' AND metric_date < DATE '{REPROCESS_MONTH}' + INTERVAL 1 MONTH
"""

_REPAIRED_LATEST_STORE_SQL = f"""
SELECT * FROM ({store.METRICS_STORE_UNIT_REPAIR_SQL}) r
QUALIFY row_number() OVER (PARTITION BY bank_id, metric_date
                           ORDER BY created_at DESC, car DESC NULLS LAST, lcr DESC NULLS LAST,
                                    npl DESC NULLS LAST, benchmark_car DESC, benchmark_lcr DESC,
                                    benchmark_npl DESC) = 1
"""


def _differs_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN false WHEN {a} IS NULL OR {b} IS NULL THEN true "
            f"WHEN isnan({a}) AND isnan({b}) THEN false WHEN isnan({a}) OR isnan({b}) THEN true "
            f"WHEN greatest(abs({a}), abs({b})) = 0 THEN false "
            f"ELSE abs({a} - {b}) / greatest(abs({a}), abs({b})) > 1e-9 END")


METRICS_STORE_DIFF_SQL = f"""
WITH o AS ({_REPAIRED_LATEST_STORE_SQL}),
n AS ({metrics.BENCHMARK_COMPARISON_SQL})
SELECT bank_id, metric_date,
       CASE WHEN o.bank_id IS NULL THEN 'new' WHEN n.bank_id IS NULL THEN 'missing'
            WHEN {_differs_sql('o.car', 'n.car')} OR {_differs_sql('o.lcr', 'n.lcr')}
              OR {_differs_sql('o.npl', 'n.npl_ratio')} THEN 'changed' ELSE 'same' END AS status,
       o.car AS old_car, n.car AS new_car, o.lcr AS old_lcr, n.lcr AS new_lcr,
       o.npl AS old_npl, n.npl_ratio AS new_npl
FROM (SELECT *, bank_id AS k1, metric_date AS k2 FROM o) o
FULL OUTER JOIN (SELECT *, bank_id AS k1, metric_date AS k2 FROM n) n USING (bank_id, metric_date)
"""

METRICS_STORE_UPSERT_SQL = f"""
WITH latest AS ({sheets.LATEST_SHEETS_SQL}),
fresh AS (
  SELECT bank_id, metric_date,
         tier1_capital / NULLIF(risk_weighted_assets, 0) AS car,
         liquid_assets / NULLIF(cash_outflows_30d, 0) AS lcr,
         non_performing_loans / NULLIF(total_loans, 0) AS npl,
         0.14::DOUBLE AS benchmark_car, 1.2::DOUBLE AS benchmark_lcr, 0.015::DOUBLE AS benchmark_npl,
         TIMESTAMP '{LOADED_AT}' AS created_at
  FROM latest)
SELECT s.* FROM metrics_store s ANTI JOIN fresh f USING (bank_id, metric_date)
UNION ALL
SELECT * FROM fresh
"""

COMPLIANCE_SUMMARY_SQL = f"""
WITH c AS ({metrics.BENCHMARK_COMPARISON_SQL}),
n AS (SELECT count(*) AS total,
             count_if(coalesce(NOT isnan(car) AND car >= 0.08, false)) AS passing_car,
             count_if(coalesce(NOT isnan(lcr) AND lcr >= 1.0, false)) AS passing_lcr
      FROM c)
SELECT total, passing_car, passing_lcr,
       strftime(TIMESTAMP '{REPORT_AS_OF}', '%B %Y') AS reporting_period,
       strftime(TIMESTAMP '{REPORT_AS_OF}', '%Y%m') AS file_stamp,
       strftime(TIMESTAMP '{REPORT_AS_OF}', '%Y-%m-%d %H:%M') AS generated_at,
       passing_car || '/' || total || ' banks meet the minimum 8% Capital Adequacy Ratio requirement.'
         AS car_sentence,
       passing_lcr || '/' || total || ' banks meet the minimum 100% Liquidity Coverage Ratio requirement.'
         AS lcr_sentence
FROM n
"""
