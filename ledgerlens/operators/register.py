"""Operators over the bank register: ownership groups, names, reporting gaps."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ratios import nan_as_null, safe_ratio
from ledgerlens.functions.text import month_start, strip_blanks
from ledgerlens.operators.sheets import LATEST_SHEETS_SQL, MONTHLY_VIEW_SQL
from ledgerlens.rules import AMOUNTS, RATIOS


def ultimate_parents(banks: DataFrame) -> DataFrame:
    """Resolve each bank's ownership chain to its ultimate parent.

    Pointer jumping: every round replaces each bank's pointer by its
    pointer's pointer and adds their distances, so a chain of length L is
    resolved in about log2(L) rounds of one distributed join each.  Chains
    that never reach a bank without a registered parent lie on or lead into a
    cycle.  Each round is checkpointed to the shared checkpoint folder so that
    lineage stays short and lost executors only redo one round.

    Rounds stop early: after round i every bank within 2**i links of its root
    is resolved, and distances along a chain are contiguous, so a round that
    resolves no new bank shows that every bank still pending is cycle-bound.
    """
    registered = banks.select("bank_id").distinct()
    links = (
        banks.select("bank_id", "parent_bank_id")
        .join(registered.withColumnRenamed("bank_id", "parent_bank_id").withColumn("_known", F.lit(True)),
              "parent_bank_id", "left")
        .select("bank_id", F.when(F.col("_known"), F.col("parent_bank_id")).alias("_next"))
    )
    state = links.select(
        "bank_id",
        F.coalesce("_next", "bank_id").alias("ptr"),
        F.when(F.col("_next").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("_next").isNull().alias("is_root"),
    ).checkpoint()
    roots = state.where("is_root").select(F.col("bank_id").alias("ptr"), F.lit(True).alias("_resolved"))
    n = state.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    pending = state.join(roots, "ptr", "left_anti").count()
    for _ in range(rounds):
        if pending == 0:
            break
        target = state.select(
            F.col("bank_id").alias("ptr"), F.col("ptr").alias("_ptr2"), F.col("dist").alias("_dist2")
        )
        state = (
            state.join(target, "ptr", "left")
            .select(
                "bank_id",
                F.coalesce("_ptr2", "ptr").alias("ptr"),
                (F.col("dist") + F.coalesce("_dist2", F.lit(0))).alias("dist"),
                "is_root",
            )
            .checkpoint()
        )
        still = state.join(roots, "ptr", "left_anti").count()
        if still == pending:
            break
        pending = still
    resolved = state.join(roots, "ptr", "left")
    ok = F.coalesce(F.col("_resolved"), F.lit(False))
    return resolved.select(
        "bank_id",
        F.when(ok, F.col("ptr")).alias("ultimate_parent_id"),
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
        (~ok).alias("in_cycle"),
    )


def group_consolidated_ratios(monthly: DataFrame, parents: DataFrame) -> DataFrame:
    """Monthly ratios of each banking group on the summed amounts of its members.

    ``parents`` is the output of :func:`ultimate_parents`; banks in a cycle
    belong to no group.  NaN amounts are left out of the sums.
    """
    members = parents.where(F.col("ultimate_parent_id").isNotNull()).select(
        "bank_id", F.col("ultimate_parent_id").alias("group_id")
    )
    df = monthly.join(members, "bank_id", "inner")
    sums = df.groupBy("group_id", "month").agg(
        F.count(F.lit(1)).alias("members"), *[F.sum(nan_as_null(a)).alias(a) for a in AMOUNTS]
    )
    return sums.select(
        "group_id", "month", "members", *AMOUNTS,
        *[safe_ratio(r.numerator, r.denominator).alias(r.fraction_column) for r in RATIOS],
    )


def _name_key(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, surrounding white space removed, inner runs collapsed."""
    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    )


name_key = F.pandas_udf(_name_key, T.StringType())


def duplicate_bank_names(banks: DataFrame) -> DataFrame:
    """Registered banks sharing a legal name once case, spacing and Unicode forms are ignored.

    Spark has no Unicode normalisation function, so the name key is computed
    by a vectorised (Arrow-batched) pandas UDF; grouping stays in Spark.
    """
    keyed = banks.select("bank_id", name_key("bank_name").alias("name_key"))
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("banks"), F.array_sort(F.collect_list("bank_id")).alias("bank_ids"))
        .where(F.col("banks") >= 2)
    )


FIRST_MONTH, LAST_MONTH = dt.date(2015, 1, 1), dt.date(2024, 12, 1)


def _expected_months(banks: DataFrame, first_month: dt.date, last_month: dt.date, *columns: str) -> DataFrame:
    """One row per registered bank and month it was open, with further register ``columns``."""
    start = F.greatest(F.lit(first_month), month_start("opened_on"))
    end = F.least(F.lit(last_month), F.coalesce(month_start("closed_on"), F.lit(last_month)))
    return (
        banks.select("bank_id", *columns, start.alias("_s"), end.alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .select("bank_id", *columns, F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )


def _reported_months(sheets: DataFrame) -> DataFrame:
    """Bank months with at least one balance sheet."""
    return (
        sheets.where(F.col("bank_id").isNotNull() & F.col("metric_date").isNotNull())
        .select(strip_blanks("bank_id").alias("bank_id"), month_start("metric_date").alias("month"))
        .distinct()
    )


def missing_reports(
    banks: DataFrame, sheets: DataFrame, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Months in which a registered bank was open but sent no balance sheet."""
    expected = _expected_months(banks, first_month, last_month)
    return expected.join(_reported_months(sheets), ["bank_id", "month"], "left_anti")


def reporting_coverage_by_state(
    banks: DataFrame, sheets: DataFrame, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Per state and month, how many open registered banks there were and which share of them reported.

    Banks without a state form a group of their own.
    """
    expected = _expected_months(banks, first_month, last_month, "state")
    reported = _reported_months(sheets).withColumn("_sent", F.lit(True))
    return (
        expected.join(reported, ["bank_id", "month"], "left")
        .groupBy("state", "month")
        .agg(F.count(F.lit(1)).alias("open_banks"), F.count("_sent").alias("reporting_banks"))
        .withColumn("share", F.col("reporting_banks") / F.col("open_banks"))
    )


def register_consistency(latest: DataFrame, banks: DataFrame) -> DataFrame:
    """Current sheets from unregistered banks or from periods the bank was not open."""
    reg = banks.select("bank_id", "opened_on", "closed_on", F.lit(True).alias("_known"))
    df = latest.select("bank_id", "metric_date").join(reg, "bank_id", "left")
    issues = F.when(F.col("_known").isNull(), F.array(F.lit("unregistered"))).otherwise(
        F.array_compact(
            F.array(
                F.when(F.last_day("metric_date") < F.col("opened_on"), F.lit("before_opening")),
                F.when(F.col("closed_on").isNotNull() & (F.col("metric_date") > F.col("closed_on")),
                       F.lit("after_closing")),
            )
        )
    )
    return df.select("bank_id", "metric_date", F.explode(issues).alias("issue"))


# --- equivalent SQL (DuckDB) --------------------------------------------------

MISSING_REPORTS_SQL = """
WITH expected AS (
  SELECT bank_id, CAST(unnest(generate_series(
           greatest(DATE '2015-01-01', CAST(date_trunc('month', opened_on) AS DATE)),
           least(DATE '2024-12-01', coalesce(CAST(date_trunc('month', closed_on) AS DATE), DATE '2024-12-01')),
           INTERVAL 1 MONTH)) AS DATE) AS month
  FROM banks),
reported AS (
  SELECT DISTINCT trim(bank_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS bank_id,
         CAST(date_trunc('month', metric_date) AS DATE) AS month
  FROM balance_sheets WHERE bank_id IS NOT NULL AND metric_date IS NOT NULL)
SELECT e.bank_id, e.month FROM expected e ANTI JOIN reported r USING (bank_id, month)
"""

REGISTER_CONSISTENCY_SQL = f"""
WITH l AS ({LATEST_SHEETS_SQL}),
j AS (SELECT l.bank_id, l.metric_date, b.bank_id AS known, b.opened_on, b.closed_on
      FROM l LEFT JOIN banks b USING (bank_id))
SELECT bank_id, metric_date, 'unregistered' AS issue FROM j WHERE known IS NULL
UNION ALL
SELECT bank_id, metric_date, 'before_opening' FROM j WHERE known IS NOT NULL AND last_day(metric_date) < opened_on
UNION ALL
SELECT bank_id, metric_date, 'after_closing' FROM j
WHERE known IS NOT NULL AND closed_on IS NOT NULL AND metric_date > closed_on
"""

ULTIMATE_PARENTS_SQL = """
WITH RECURSIVE link AS (
  SELECT b.bank_id, CASE WHEN p.bank_id IS NOT NULL THEN b.parent_bank_id END AS nxt
  FROM banks b LEFT JOIN banks p ON b.parent_bank_id = p.bank_id),
walk(start, cur, depth, path, cyc) AS (
  SELECT bank_id, bank_id, 0, [bank_id], false FROM link
  UNION ALL
  SELECT w.start, l.nxt, w.depth + 1, list_append(w.path, l.nxt), list_contains(w.path, l.nxt)
  FROM walk w JOIN link l ON l.bank_id = w.cur
  WHERE l.nxt IS NOT NULL AND NOT w.cyc)
SELECT start AS bank_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, depth) END AS ultimate_parent_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(depth) AS INTEGER) END AS depth,
       bool_or(cyc) AS in_cycle
FROM walk GROUP BY start
"""

GROUP_CONSOLIDATED_RATIOS_SQL = f"""
WITH g AS (SELECT bank_id, ultimate_parent_id AS group_id FROM ({ULTIMATE_PARENTS_SQL}) u
           WHERE ultimate_parent_id IS NOT NULL),
s AS (
  SELECT g.group_id, v.month, count(*) AS members,
         {", ".join(f"sum(CASE WHEN isnan({a}) THEN NULL ELSE {a} END) AS {a}" for a in AMOUNTS)}
  FROM ({MONTHLY_VIEW_SQL}) v JOIN g USING (bank_id)
  GROUP BY g.group_id, v.month)
SELECT group_id, month, members, {", ".join(AMOUNTS)},
       tier1_capital / NULLIF(risk_weighted_assets, 0) AS car,
       liquid_assets / NULLIF(cash_outflows_30d, 0) AS lcr,
       non_performing_loans / NULLIF(total_loans, 0) AS npl
FROM s
"""

REPORTING_COVERAGE_BY_STATE_SQL = """
WITH b AS (
  SELECT bank_id, state, greatest(DATE '2015-01-01', CAST(date_trunc('month', opened_on) AS DATE)) AS s,
         least(DATE '2024-12-01', coalesce(CAST(date_trunc('month', closed_on) AS DATE), DATE '2024-12-01')) AS e
  FROM banks),
e AS (SELECT bank_id, state, CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS month FROM b WHERE s <= e),
r AS (SELECT DISTINCT trim(bank_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS bank_id,
             CAST(date_trunc('month', metric_date) AS DATE) AS month
      FROM balance_sheets WHERE bank_id IS NOT NULL AND metric_date IS NOT NULL)
SELECT e.state, e.month, count(*) AS open_banks, count(r.month) AS reporting_banks, count(r.month) / count(*) AS share
FROM e LEFT JOIN r ON r.bank_id = e.bank_id AND r.month = e.month GROUP BY e.state, e.month
"""
