"""Industry figures from saved financials and their use as benchmarks.

Quarterly industry averages are joined to bank periods "as of" a date: each
bank period takes the latest quarter on or before it.  Spark has no as-of
join, so :func:`asof_join` gathers the (small) quarterly table into one sorted
array per key and looks each bank period up in it by halving.  The bank
periods stay where they are: they are neither shuffled nor paired with quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import nan_as_null, safe_ratio
from ledgerlens.rules import CAR, LCR, NPL
from ledgerlens.operators.metrics import BENCHMARK_COMPARISON_SQL
from ledgerlens.operators.sheets import MONTHLY_VIEW_SQL
from ledgerlens.sources.financials import FDIC_LATEST_RECORDS_SQL, latest_records


def quarter_date(repdte: str | Column = "data_repdte") -> Column:
    c = F.col(repdte) if isinstance(repdte, str) else repdte
    return F.try_to_date(c, "yyyyMMdd")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_date: str,
    right_date: str,
    keys: list[str] | None = None,
) -> DataFrame:
    """Attach to each left row the right row with the latest ``right_date`` <= ``left_date``.

    ``right`` must hold at most one row per (keys, right_date), and the keys
    must be low-cardinality codes (a state, or none): its rows, bounded by the
    calendar for each key, are sent to every task.  Left rows with no earlier
    right row get NULLs.  Right columns other than the keys keep their names;
    ``right_date`` is kept too.
    """
    keys = keys or []
    values = [c for c in right.columns if c not in keys]
    entries = F.array_sort(F.collect_list(F.struct(F.col(right_date).alias("at"), F.struct(*values).alias("row"))))
    halving = F.sequence(F.floor(F.log2(F.size("entries"))), F.lit(0), F.lit(-1))
    table = right.where(F.col(right_date).isNotNull()).groupBy(*keys).agg(entries.alias("entries")).select(*keys, F.struct(
        F.col("entries.at").alias("dates"), F.col("entries.row").alias("rows"),
        F.transform(halving, lambda k: F.pow(F.lit(2), k).cast("int")).alias("steps")).alias("_table"))
    looked_up = left.join(F.broadcast(table), keys, "left") if keys else left.withColumn("_table", table.scalar())
    # How many dates are not later: take each step, from the largest, that stays within them.
    earlier = F.aggregate("_table.steps", F.lit(0), lambda n, step: F.when(
        F.get("_table.dates", n + step - 1) <= F.col(left_date), n + step).otherwise(n))
    found = looked_up.select(*left.columns, F.get("_table.rows", earlier - 1).alias("_found"))
    return found.select(*left.columns, *[F.col("_found").getField(c).alias(c) for c in values])


def industry_quarterly_averages(payloads: DataFrame) -> DataFrame:
    """Per quarter: institutions, total assets, average and asset-weighted NPL, average CAR."""
    rec = latest_records(payloads).withColumn("quarter", quarter_date())
    npl = F.col("data_nclnlsr") / F.lit(100.0)
    both = F.col("data_nclnlsr").isNotNull() & F.col("data_asset").isNotNull()
    car = F.col("data_idt1rwajr")
    agg = rec.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.sum("data_asset").alias("total_assets"),
        F.avg(npl).alias("avg_npl"),
        F.sum(F.when(both, npl * F.col("data_asset"))).alias("_wsum"),
        F.sum(F.when(both, F.col("data_asset"))).alias("_w"),
        F.avg(F.when(car != 0, car / F.lit(100.0))).alias("avg_car"),
    )
    return agg.select(
        "quarter", "institutions", "total_assets", "avg_npl",
        F.when(F.col("_w") != 0, F.col("_wsum") / F.col("_w")).alias("weighted_npl"),
        "avg_car",
    )


def industry_benchmarks(latest: DataFrame, payloads: DataFrame, averages: DataFrame | None = None) -> DataFrame:
    """Comparison rows whose CAR and NPL benchmarks are the industry averages as of each period.

    Falls back to the constant benchmarks when no earlier quarter exists or
    its average is NULL; ``benchmark_source`` tells which was used.  Pass
    ``averages`` (the output of :func:`industry_quarterly_averages`, for
    instance checkpointed) to parse the saved responses only once.
    """
    averages = averages if averages is not None else industry_quarterly_averages(payloads)
    averages = averages.where(F.col("quarter").isNotNull()).select(
        "quarter", F.col("avg_car").alias("industry_car"), F.col("avg_npl").alias("industry_npl")
    )
    ratios = latest.select(
        "bank_id", "metric_date",
        safe_ratio(CAR.numerator, CAR.denominator).alias("car"),
        safe_ratio(LCR.numerator, LCR.denominator).alias("lcr"),
        safe_ratio(NPL.numerator, NPL.denominator).alias("npl_ratio"),
    )
    df = asof_join(ratios, averages, "metric_date", "quarter")
    used = F.col("industry_car").isNotNull() | F.col("industry_npl").isNotNull()
    df = df.withColumns(
        {
            "benchmark_car": F.coalesce("industry_car", F.lit(CAR.benchmark_fraction)),
            "benchmark_lcr": F.lit(LCR.benchmark_fraction),
            "benchmark_npl": F.coalesce("industry_npl", F.lit(NPL.benchmark_fraction)),
        }
    )
    return df.select(
        "bank_id", "metric_date", "car", "lcr", "npl_ratio",
        "benchmark_car", "benchmark_lcr", "benchmark_npl",
        (F.col("car") - F.col("benchmark_car")).alias("car_delta"),
        (F.col("lcr") - F.col("benchmark_lcr")).alias("lcr_delta"),
        (F.col("npl_ratio") - F.col("benchmark_npl")).alias("npl_delta"),
        F.when(used, F.lit("industry")).otherwise(F.lit("constant")).alias("benchmark_source"),
    )


def state_quarterly_npl(payloads: DataFrame) -> DataFrame:
    """Per state and quarter date, the mean non-current loan ratio (as a fraction) of current records."""
    rec = latest_records(payloads).withColumn("quarter", quarter_date())
    return (
        rec.where(F.col("data_stalp").isNotNull() & F.col("quarter").isNotNull())
        .groupBy(F.col("data_stalp").alias("state"), "quarter")
        .agg(F.avg(F.col("data_nclnlsr") / F.lit(100.0)).alias("state_npl"))
    )


def state_npl_gap(
    monthly: DataFrame, banks: DataFrame, payloads: DataFrame, state_avg: DataFrame | None = None
) -> DataFrame:
    """Each bank month's NPL against its state's average from the latest earlier quarter.

    Pass ``state_avg`` (the output of :func:`state_quarterly_npl`) to parse
    the saved responses only once.
    """
    state_avg = state_avg if state_avg is not None else state_quarterly_npl(payloads)
    rows = monthly.join(banks.select("bank_id", "state"), "bank_id", "inner").select(
        "bank_id", "month", "state", nan_as_null(safe_ratio(NPL.numerator, NPL.denominator)).alias("npl")
    )
    df = asof_join(rows, state_avg, "month", "quarter", keys=["state"])
    return df.select(
        "bank_id", "month", "state", "npl", "state_npl", "quarter",
        (F.col("npl") - F.col("state_npl")).alias("gap"),
    )


def quarter_coverage(payloads: DataFrame, banks: DataFrame) -> DataFrame:
    """Per quarter: institutions seen, registered banks, those covered, and unknown institutions.

    The number of registered banks at a date comes from a running sum of
    opening (+1) and closing (-1) events over the calendar, not from pairing
    every bank with every quarter.  The responses are parsed once, into the
    pairs of quarter and institution.
    """
    rec = (latest_records(payloads).select(quarter_date().alias("quarter"), F.col("data_cert").alias("cert"))
           .where(F.col("quarter").isNotNull()).distinct().checkpoint())
    seen = rec.where(F.col("cert").isNotNull())
    reg = banks.where(F.col("cert").isNotNull()).select("cert", "opened_on", "closed_on")
    quarters = rec.select("quarter").distinct()

    events = reg.select(F.col("opened_on").alias("day"), F.lit(1).alias("delta")).unionByName(
        reg.where(F.col("closed_on").isNotNull()).select(F.date_add("closed_on", 1).alias("day"), F.lit(-1).alias("delta"))
    ).groupBy("day").agg(F.sum("delta").alias("delta"))
    running = events.withColumn(
        "registered", F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    ).select("day", "registered")
    registered = asof_join(quarters, running, "quarter", "day").select(
        "quarter", F.coalesce(F.col("registered"), F.lit(0)).cast("bigint").alias("registered")
    )

    known_certs = reg.select("cert").distinct().withColumn("_known", F.lit(True))
    flagged = seen.join(known_certs, "cert", "left")
    per_quarter = flagged.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.count_if(F.col("_known").isNull()).alias("unknown"),
    )
    covered = (
        seen.join(reg, "cert", "inner")
        .where((F.col("opened_on") <= F.col("quarter"))
               & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.col("quarter"))))
        .groupBy("quarter")
        .agg(F.count(F.lit(1)).alias("covered"))
    )
    return (
        quarters.join(per_quarter, "quarter", "left")
        .join(registered, "quarter", "left")
        .join(covered, "quarter", "left")
        .select(
            "quarter",
            F.coalesce("institutions", F.lit(0)).cast("bigint").alias("institutions"),
            F.coalesce("registered", F.lit(0)).cast("bigint").alias("registered"),
            F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
            F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        )
    )


# --- equivalent SQL (DuckDB) --------------------------------------------------

INDUSTRY_QUARTERLY_AVERAGES_SQL = f"""
WITH r AS (SELECT *, TRY_CAST(strptime(data_repdte, '%Y%m%d') AS DATE) AS quarter
           FROM ({FDIC_LATEST_RECORDS_SQL}) l)
SELECT quarter, count(*) AS institutions, sum(data_asset) AS total_assets,
       avg(data_nclnlsr / 100) AS avg_npl,
       sum(CASE WHEN data_nclnlsr IS NOT NULL AND data_asset IS NOT NULL THEN data_nclnlsr / 100 * data_asset END)
         / NULLIF(sum(CASE WHEN data_nclnlsr IS NOT NULL AND data_asset IS NOT NULL THEN data_asset END), 0)
         AS weighted_npl,
       avg(CASE WHEN data_idt1rwajr <> 0 THEN data_idt1rwajr / 100 END) AS avg_car
FROM r GROUP BY quarter
"""

FDIC_QUARTER_COVERAGE_SQL = f"""
WITH r AS (SELECT TRY_CAST(strptime(data_repdte, '%Y%m%d') AS DATE) AS quarter, data_cert AS cert
           FROM ({FDIC_LATEST_RECORDS_SQL}) l),
q AS (SELECT DISTINCT quarter FROM r WHERE quarter IS NOT NULL),
seen AS (SELECT DISTINCT quarter, cert FROM r WHERE quarter IS NOT NULL AND cert IS NOT NULL),
reg AS (SELECT cert, opened_on, closed_on FROM banks WHERE cert IS NOT NULL)
SELECT q.quarter,
       (SELECT count(*) FROM seen s WHERE s.quarter = q.quarter) AS institutions,
       (SELECT count(*) FROM reg b WHERE b.opened_on <= q.quarter
          AND (b.closed_on IS NULL OR b.closed_on >= q.quarter)) AS registered,
       (SELECT count(*) FROM reg b JOIN seen s ON s.cert = b.cert AND s.quarter = q.quarter
          WHERE b.opened_on <= q.quarter AND (b.closed_on IS NULL OR b.closed_on >= q.quarter)) AS covered,
       (SELECT count(*) FROM seen s WHERE s.quarter = q.quarter
          AND s.cert NOT IN (SELECT cert FROM reg)) AS unknown
FROM q
"""

INDUSTRY_BENCHMARKS_SQL = f"""
WITH c AS ({BENCHMARK_COMPARISON_SQL}),
a AS (SELECT quarter, avg_car AS industry_car, avg_npl AS industry_npl
      FROM ({INDUSTRY_QUARTERLY_AVERAGES_SQL}) x WHERE quarter IS NOT NULL),
j AS (SELECT c.*, a.industry_car, a.industry_npl FROM c ASOF LEFT JOIN a ON c.metric_date >= a.quarter)
SELECT bank_id, metric_date, car, lcr, npl_ratio,
       coalesce(industry_car, 0.14) AS benchmark_car, 1.2::DOUBLE AS benchmark_lcr,
       coalesce(industry_npl, 0.015) AS benchmark_npl,
       car - coalesce(industry_car, 0.14) AS car_delta, lcr - 1.2 AS lcr_delta,
       npl_ratio - coalesce(industry_npl, 0.015) AS npl_delta,
       CASE WHEN industry_car IS NOT NULL OR industry_npl IS NOT NULL THEN 'industry' ELSE 'constant' END
         AS benchmark_source
FROM j
"""

STATE_NPL_GAP_SQL = f"""
WITH l AS ({FDIC_LATEST_RECORDS_SQL}),
s AS (SELECT data_stalp AS state, TRY_CAST(strptime(data_repdte, '%Y%m%d') AS DATE) AS quarter,
             avg(data_nclnlsr / 100) AS state_npl
      FROM l WHERE data_stalp IS NOT NULL AND TRY_CAST(strptime(data_repdte, '%Y%m%d') AS DATE) IS NOT NULL
      GROUP BY 1, 2),
m AS (SELECT v.bank_id, v.month, b.state, v.npl FROM ({MONTHLY_VIEW_SQL}) v JOIN banks b USING (bank_id))
SELECT m.bank_id, m.month, m.state, m.npl, s.state_npl, s.quarter, m.npl - s.state_npl AS gap
FROM m ASOF LEFT JOIN s ON m.state = s.state AND m.month >= s.quarter
"""
