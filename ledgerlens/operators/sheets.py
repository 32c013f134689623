"""Operators over raw balance-sheet submissions.

Submissions arrive with exact re-deliveries (same ``submission_id``), later
revisions of a bank period and padded or missing identifiers.  These
operators pick the current version of each bank period and report on the
submission history.  Every "latest row per key" is a ranking filter that
Spark applies map-side before the shuffle (partial window group limit), and
every count is a partial aggregate: a hot key (one bank resubmitting the same
period many times) is reduced in each map task instead of landing whole on
one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import nan_as_null, safe_ratio
from ledgerlens.functions.rows import first_per_key
from ledgerlens.functions.text import month_start, strip_blanks
from ledgerlens.rules import AMOUNTS, DENOMINATORS, KEY, RATIOS


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def clean_keys(sheets: DataFrame) -> DataFrame:
    """Trim ``bank_id`` and drop rows whose bank or period is missing."""
    return sheets.withColumn("bank_id", strip_blanks("bank_id")).where(
        F.col("bank_id").isNotNull() & F.col("metric_date").isNotNull()
    )


def latest_sheets(sheets: DataFrame, *, with_versions: bool = False) -> DataFrame:
    """Current balance sheet per (trimmed bank_id, metric_date).

    The row with the latest ``submitted_at`` wins; ties go to the larger
    ``submission_id``.  Copies of one submission are identical, so they never
    change the choice.  With ``with_versions`` a ``versions`` column counts
    the distinct submissions of the key.
    """
    rest = [c for c in sheets.columns if c not in KEY]
    keyed = clean_keys(sheets)
    latest = first_per_key(keyed, list(KEY), [F.desc("submitted_at"), F.desc("submission_id")])
    latest = latest.select(*KEY, *rest)
    if not with_versions:
        return latest
    versions = keyed.groupBy(*KEY).agg(F.count_distinct("submission_id").alias("versions"))
    return latest.join(versions, list(KEY))


def monthly_view(sheets: DataFrame) -> DataFrame:
    """One sheet per bank and calendar month: the current sheet with the greatest date.

    Adds ``month``, the first day of the period's month.  Banks that report
    daily contribute their last report of each month.  The month's greatest
    date and that date's latest submission are chosen in one ranking.
    """
    rest = [c for c in sheets.columns if c not in KEY]
    dated = clean_keys(sheets).withColumn("month", month_start("metric_date"))
    order = [F.desc("metric_date"), F.desc("submitted_at"), F.desc("submission_id")]
    return first_per_key(dated, ["bank_id", "month"], order).select("bank_id", "month", "metric_date", *rest)


def with_fractions(df: DataFrame, *, nan_to_null: bool = True, npl_name: str = "npl") -> DataFrame:
    """Add unrounded ratios ``car``, ``lcr`` and ``npl`` as fractions.

    NULL on a NULL operand or zero divisor; NaN becomes NULL unless
    ``nan_to_null`` is False.
    """
    cols = {}
    for r in RATIOS:
        value = safe_ratio(r.numerator, r.denominator)
        name = npl_name if r.metric == "NPL" else r.fraction_column
        cols[name] = nan_as_null(value) if nan_to_null else value
    return df.withColumns(cols)


def distinct_submissions(sheets: DataFrame) -> DataFrame:
    """One row per ``submission_id``; copies are identical, so any copy serves."""
    return first_per_key(sheets, ["submission_id"], [F.col("submitted_at")])


def redelivery_report(sheets: DataFrame) -> DataFrame:
    """Submissions delivered more than once, with the copy count.

    Copies are counted by ID first, so only repeated submissions are compared.
    ``identical`` compares the smallest and largest full row of the
    submission: they are equal exactly when every copy is the same (NULL
    equals NULL and NaN equals NaN in Spark's ordering).
    """
    rest = [c for c in sheets.columns if c != "submission_id"]
    row = F.struct(*rest)
    repeated = sheets.groupBy("submission_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    grouped = sheets.join(repeated, "submission_id").groupBy("submission_id", "copies").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return grouped.select(
        "submission_id",
        F.col("_hi.bank_id").alias("bank_id"),
        F.col("_hi.metric_date").alias("metric_date"),
        "copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def restatement_history(sheets: DataFrame) -> DataFrame:
    """Bank periods submitted more than once and which amounts changed.

    Versions are distinct submissions ordered by ``submitted_at`` then
    ``submission_id``; the first and last versions are compared column by
    column (NULL equals NULL, NaN equals NaN).
    """
    version = F.struct("submitted_at", "submission_id", *AMOUNTS)
    grouped = (
        clean_keys(sheets)
        .groupBy(*KEY, "submission_id")
        .agg(F.max(version).alias("_v"))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("versions"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
        .where(F.col("versions") >= 2)
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"_first.{a}").eqNullSafe(F.col(f"_last.{a}")), F.lit(a))
                for a in AMOUNTS
            ]
        )
    )
    return grouped.select(
        *KEY,
        "versions",
        F.col("_first.submitted_at").alias("first_submitted_at"),
        F.col("_last.submitted_at").alias("last_submitted_at"),
        changed.alias("changed_columns"),
    )


def duplicate_key_report(sheets: DataFrame) -> DataFrame:
    """Keys held by more than one raw row and the blow-up of a three-way join.

    Keys are compared exactly as stored, blanks included.
    """
    per_submission = (
        sheets.where(F.col("bank_id").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy(*KEY, "submission_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rows = F.col("rows")
    return (
        per_submission.groupBy(*KEY)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("submissions"))
        .where(rows > 1)
        .select(*KEY, "rows", "submissions", (rows * rows * rows).alias("join_rows"))
    )


# Problem codes of balance_sheet_validation, in sorted order.
ISSUE_CODES = (
    "future_period",
    "nan_amount",
    "negative_amount",
    "null_amount",
    "null_bank_id",
    "null_metric_date",
    "padded_bank_id",
    "zero_denominator",
)


def sheet_issues(df: DataFrame) -> Column:
    """Sorted array of the problem codes that apply to a submission."""
    checks = {
        "future_period": F.col("metric_date") > F.to_date("submitted_at"),
        "nan_amount": _any([F.isnan(a) for a in AMOUNTS]),
        "negative_amount": _any([F.col(a) < 0 for a in AMOUNTS]),
        "null_amount": _any([F.col(a).isNull() for a in AMOUNTS]),
        "null_bank_id": F.col("bank_id").isNull(),
        "null_metric_date": F.col("metric_date").isNull(),
        "padded_bank_id": F.col("bank_id") != strip_blanks("bank_id"),
        "zero_denominator": _any([F.col(d) == 0 for d in DENOMINATORS]),
    }
    return F.array_compact(
        F.array(*[F.when(F.coalesce(checks[c], F.lit(False)), F.lit(c)) for c in ISSUE_CODES])
    )


def validate_sheets(sheets: DataFrame) -> DataFrame:
    """Every distinct submission with an ``issues`` array (empty when clean)."""
    return distinct_submissions(sheets).withColumn("issues", sheet_issues(sheets))


def balance_sheet_validation(sheets: DataFrame) -> DataFrame:
    """Failing submissions with the sorted list of problems found."""
    return (
        validate_sheets(sheets)
        .where(F.size("issues") > 0)
        .select("submission_id", "bank_id", "metric_date", "submitted_at", "issues")
    )


def submission_delays(sheets: DataFrame) -> DataFrame:
    """Distinct submissions with a period, trimmed bank and ``delay_days``."""
    return (
        distinct_submissions(sheets.select("submission_id", "bank_id", "metric_date", "submitted_at"))
        .where(F.col("metric_date").isNotNull())
        .withColumn("bank_id", strip_blanks("bank_id"))
        .withColumn("delay_days", F.datediff(F.to_date("submitted_at"), F.col("metric_date")))
    )


def late_submissions(sheets: DataFrame, late_days: int = 45) -> DataFrame:
    """Submissions that arrived more than ``late_days`` after their period.

    ``is_revision`` marks submissions preceded by an earlier submission of the
    same bank period.  The first submission per key is found with a grouped
    aggregate and joined back, so a hot key is combined map-side and the join
    can be split by adaptive skew handling.
    """
    subs = submission_delays(sheets)
    firsts = (
        subs.where(F.col("bank_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.min(F.struct("submitted_at", "submission_id")).alias("_first"))
        .select(*KEY, F.col("_first.submission_id").alias("_first_id"))
    )
    late = subs.where(F.col("delay_days") > F.lit(late_days))
    return late.join(firsts, list(KEY), "left").select(
        "submission_id",
        "bank_id",
        "metric_date",
        "submitted_at",
        "delay_days",
        (F.col("_first_id").isNotNull() & (F.col("_first_id") != F.col("submission_id"))).alias(
            "is_revision"
        ),
    )


def data_quality_scorecard(sheets: DataFrame) -> DataFrame:
    """Per bank, volumes and defects of its raw submissions."""
    per_submission = (
        sheets.where(F.col("bank_id").isNotNull())
        .withColumn("bank_id", strip_blanks("bank_id"))
        .groupBy("bank_id", "submission_id", "metric_date")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(_any([F.col(a).isNull() for a in AMOUNTS])).alias("_null"),
            F.count_if(F.coalesce(_any([F.col(d) == 0 for d in DENOMINATORS]), F.lit(False))).alias("_zero"),
            F.count_if(_any([F.isnan(a) for a in AMOUNTS])).alias("_nan"),
        )
    )
    return (
        per_submission.groupBy("bank_id")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count_distinct("submission_id").alias("submissions"),
            F.count_distinct("metric_date").alias("periods"),
            F.count_distinct(F.when(F.col("metric_date").isNotNull(), F.col("submission_id"))).alias("_dated"),
            F.sum("_null").alias("null_amount_rows"),
            F.sum("_zero").alias("zero_divisor_rows"),
            F.sum("_nan").alias("nan_rows"),
        )
        .select(
            "bank_id",
            "rows",
            "submissions",
            "periods",
            (F.col("rows") - F.col("submissions")).alias("redelivered"),
            (F.col("_dated") - F.col("periods")).alias("revisions"),
            "null_amount_rows",
            "zero_divisor_rows",
            "nan_rows",
        )
    )


def approx_distinct_reporters(sheets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, a HyperLogLog estimate of reporting banks and the exact row count."""
    return (
        sheets.where(F.col("bank_id").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy(month_start("metric_date").alias("month"))
        .agg(
            F.approx_count_distinct(strip_blanks("bank_id"), rsd).alias("banks_estimate"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def submission_delay_percentiles(sheets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bank, approximate median and 90th percentile of reporting delays.

    ``percentile_approx`` keeps a bounded sketch per group, so a bank with a
    huge number of submissions never gathers its delays in one place.  With
    the default accuracy the rank error is at most n / 10000.
    """
    p = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return (
        submission_delays(sheets)
        .where(F.col("bank_id").isNotNull())
        .groupBy("bank_id")
        .agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
        .select("bank_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


# --- equivalent SQL (DuckDB) -----------------------------------------------------
# Statements restating these operators over tables registered as views under
# their own names; tests compare both results.

_TRIMMED = "trim(bank_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

LATEST_SHEETS_SQL = f"""
SELECT * REPLACE ({_TRIMMED} AS bank_id)
FROM balance_sheets
WHERE {_TRIMMED} IS NOT NULL AND metric_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_TRIMMED}, metric_date
                           ORDER BY submitted_at DESC, submission_id DESC) = 1
"""

# One sheet per bank and month with NaN-free fractions car, lcr, npl.
MONTHLY_VIEW_SQL = f"""
SELECT bank_id, month, metric_date,
       CASE WHEN isnan(c) THEN NULL ELSE c END AS car,
       CASE WHEN isnan(l) THEN NULL ELSE l END AS lcr,
       CASE WHEN isnan(n) THEN NULL ELSE n END AS npl,
       tier1_capital, risk_weighted_assets, liquid_assets, cash_outflows_30d, non_performing_loans, total_loans
FROM (
  SELECT *, CAST(date_trunc('month', metric_date) AS DATE) AS month,
         tier1_capital / NULLIF(risk_weighted_assets, 0) AS c,
         liquid_assets / NULLIF(cash_outflows_30d, 0) AS l,
         non_performing_loans / NULLIF(total_loans, 0) AS n
  FROM ({LATEST_SHEETS_SQL}) latest
  QUALIFY row_number() OVER (PARTITION BY bank_id, date_trunc('month', metric_date) ORDER BY metric_date DESC) = 1
) v
"""

LATEST_BALANCE_SHEETS_SQL = f"""
SELECT l.bank_id, l.metric_date, l.submission_id, l.tier1_capital, l.risk_weighted_assets, l.liquid_assets,
       l.cash_outflows_30d, l.non_performing_loans, l.total_loans, l.submitted_at, l.source_file,
       v.versions
FROM ({LATEST_SHEETS_SQL}) l
JOIN (SELECT {_TRIMMED} AS bank_id, metric_date, count(DISTINCT submission_id) AS versions
      FROM balance_sheets WHERE {_TRIMMED} IS NOT NULL AND metric_date IS NOT NULL GROUP BY 1, 2) v
  USING (bank_id, metric_date)
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT bank_id, metric_date, count(*) AS rows, count(DISTINCT submission_id) AS submissions,
       count(*) * count(*) * count(*) AS join_rows
FROM balance_sheets
WHERE bank_id IS NOT NULL AND metric_date IS NOT NULL
GROUP BY bank_id, metric_date
HAVING count(*) > 1
"""

REDELIVERY_REPORT_SQL = """
SELECT submission_id, any_value(bank_id) AS bank_id, any_value(metric_date) AS metric_date,
       count(*) AS copies,
       count(DISTINCT (bank_id, metric_date, tier1_capital, risk_weighted_assets, liquid_assets,
                       cash_outflows_30d, non_performing_loans, total_loans, submitted_at, source_file)) = 1
         AS identical
FROM balance_sheets
GROUP BY submission_id
HAVING count(*) > 1
"""

DATA_QUALITY_SCORECARD_SQL = f"""
SELECT {_TRIMMED} AS bank_id,
       count(*) AS rows,
       count(DISTINCT submission_id) AS submissions,
       count(DISTINCT metric_date) AS periods,
       count(*) - count(DISTINCT submission_id) AS redelivered,
       count(DISTINCT CASE WHEN metric_date IS NOT NULL THEN submission_id END) - count(DISTINCT metric_date)
         AS revisions,
       count_if(tier1_capital IS NULL OR risk_weighted_assets IS NULL OR liquid_assets IS NULL
                OR cash_outflows_30d IS NULL OR non_performing_loans IS NULL OR total_loans IS NULL)
         AS null_amount_rows,
       count_if(risk_weighted_assets = 0 OR cash_outflows_30d = 0 OR total_loans = 0) AS zero_divisor_rows,
       count_if(isnan(tier1_capital) OR isnan(risk_weighted_assets) OR isnan(liquid_assets)
                OR isnan(cash_outflows_30d) OR isnan(non_performing_loans) OR isnan(total_loans)) AS nan_rows
FROM balance_sheets
WHERE bank_id IS NOT NULL
GROUP BY 1
"""

LATE_SUBMISSIONS_SQL = f"""
WITH subs AS (
  SELECT DISTINCT submission_id, {_TRIMMED} AS bank_id, metric_date, submitted_at
  FROM balance_sheets WHERE metric_date IS NOT NULL),
ranked AS (
  SELECT *, date_diff('day', metric_date, CAST(submitted_at AS DATE)) AS delay_days,
         bank_id IS NOT NULL AND row_number() OVER (PARTITION BY bank_id, metric_date
                                                    ORDER BY submitted_at, submission_id) > 1 AS is_revision
  FROM subs)
SELECT submission_id, bank_id, metric_date, submitted_at, CAST(delay_days AS INTEGER) AS delay_days, is_revision
FROM ranked WHERE delay_days > 45
"""

_AMOUNT_COLUMNS = ("tier1_capital", "risk_weighted_assets", "liquid_assets", "cash_outflows_30d",
                   "non_performing_loans", "total_loans")

RESTATEMENT_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT submission_id, {_TRIMMED} AS bank_id, metric_date, submitted_at,
         {", ".join(_AMOUNT_COLUMNS)}
  FROM balance_sheets WHERE {_TRIMMED} IS NOT NULL AND metric_date IS NOT NULL),
k AS (
  SELECT bank_id, metric_date, count(*) AS versions,
         arg_min(struct_pack({", ".join(_AMOUNT_COLUMNS)}, submitted_at), (submitted_at, submission_id)) AS f,
         arg_max(struct_pack({", ".join(_AMOUNT_COLUMNS)}, submitted_at), (submitted_at, submission_id)) AS l
  FROM v GROUP BY bank_id, metric_date HAVING count(*) >= 2)
SELECT bank_id, metric_date, versions, f.submitted_at AS first_submitted_at, l.submitted_at AS last_submitted_at,
       list_filter([{", ".join(f"CASE WHEN f.{a} IS DISTINCT FROM l.{a} THEN '{a}' END" for a in _AMOUNT_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM k
"""

BALANCE_SHEET_VALIDATION_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM balance_sheets),
c AS (
  SELECT submission_id, bank_id, metric_date, submitted_at, list_filter([
    CASE WHEN metric_date > CAST(submitted_at AS DATE) THEN 'future_period' END,
    CASE WHEN {" OR ".join(f"isnan({a})" for a in _AMOUNT_COLUMNS)} THEN 'nan_amount' END,
    CASE WHEN {" OR ".join(f"{a} < 0" for a in _AMOUNT_COLUMNS)} THEN 'negative_amount' END,
    CASE WHEN {" OR ".join(f"{a} IS NULL" for a in _AMOUNT_COLUMNS)} THEN 'null_amount' END,
    CASE WHEN bank_id IS NULL THEN 'null_bank_id' END,
    CASE WHEN metric_date IS NULL THEN 'null_metric_date' END,
    CASE WHEN bank_id <> {_TRIMMED} THEN 'padded_bank_id' END,
    CASE WHEN risk_weighted_assets = 0 OR cash_outflows_30d = 0 OR total_loans = 0 THEN 'zero_denominator' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM s)
SELECT * FROM c WHERE len(issues) > 0
"""
