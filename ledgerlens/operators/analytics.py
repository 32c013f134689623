"""Analytics over the monthly view: compliance counts, trends, streaks, peers.

The monthly view holds one current sheet per bank and month, so every
per-bank window below works on at most one row per calendar month (or per
reporting day for ``ratio_trends``): group sizes are bounded by the calendar,
not by the data volume.  Peer and month groups are aggregated with partial
(map-side) aggregation; per-group top-k uses a ranking filter that Spark
applies before the shuffle (window group limit).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import in_breach, meets_minimum
from ledgerlens.rules import CAR, LCR, NPL, RATIOS
from ledgerlens.operators.sheets import LATEST_SHEETS_SQL, MONTHLY_VIEW_SQL, with_fractions

_FRACTION = {"CAR": "car", "LCR": "lcr", "NPL": "npl"}


def _met(column: str, ratio) -> Column:
    return F.coalesce(meets_minimum(F.col(column), ratio), F.lit(False))


def monthly_compliance_summary(monthly: DataFrame) -> DataFrame:
    """Per month: reporting banks and how many met each regulatory minimum."""
    df = with_fractions(monthly)
    car, lcr, npl = _met("car", CAR), _met("lcr", LCR), _met("npl", NPL)
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("banks"),
        F.count_if(car).alias("passing_car"),
        F.count_if(lcr).alias("passing_lcr"),
        F.count_if(npl).alias("passing_npl"),
        F.count_if(car & lcr & npl).alias("all_three"),
    )


def ratio_trends(latest: DataFrame) -> DataFrame:
    """Change from the bank's previous report and three-report moving averages."""
    df = with_fractions(latest)
    by_bank = Window.partitionBy("bank_id").orderBy("metric_date")
    last3 = by_bank.rowsBetween(-2, Window.currentRow)
    cols = []
    for x in ("car", "lcr", "npl"):
        cols += [
            F.col(x),
            (F.col(x) - F.lag(x).over(by_bank)).alias(f"{x}_change"),
            F.avg(x).over(last3).alias(f"{x}_avg3"),
        ]
    return df.select("bank_id", "metric_date", *cols)


def _long(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per input row and metric: ``metric`` and ``value``."""
    entries = [
        F.struct(F.lit(r.metric).alias("metric"), F.col(_FRACTION[r.metric]).alias("value")) for r in RATIOS
    ]
    return df.select(*columns, F.inline(F.array(*entries)))


def _breach(metric: Column, value: Column) -> Column:
    return (
        F.when(metric == "CAR", in_breach(value, CAR))
        .when(metric == "LCR", in_breach(value, LCR))
        .otherwise(in_breach(value, NPL))
    )


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def breach_streaks(monthly: DataFrame) -> DataFrame:
    """Longest run of consecutive months in breach per bank and metric.

    Gaps and islands: among breach months, month number minus row number is
    constant within a run of calendar-consecutive months.  A missing month or
    a NULL ratio is not a breach month, so it ends the run.
    """
    long = _long(with_fractions(monthly), ("bank_id", "month"))
    breaches = long.where(F.coalesce(_breach(F.col("metric"), F.col("value")), F.lit(False)))
    order = Window.partitionBy("bank_id", "metric").orderBy("month")
    runs = (
        breaches.withColumn("_island", _month_number("month") - F.row_number().over(order))
        .groupBy("bank_id", "metric", "_island")
        .agg(
            F.count(F.lit(1)).cast("int").alias("longest"),
            F.min("month").alias("streak_start"),
            F.max("month").alias("streak_end"),
        )
    )
    earliest_first = F.datediff(F.lit(dt.date(1970, 1, 1)), F.col("streak_start"))
    best = runs.groupBy("bank_id", "metric").agg(
        F.max_by(F.struct("longest", "streak_start", "streak_end"), F.struct("longest", earliest_first)).alias("_b")
    )
    return best.select("bank_id", "metric", "_b.longest", "_b.streak_start", "_b.streak_end")


def breach_recovery_curve(monthly: DataFrame) -> DataFrame:
    """Estimated share of breach spells still running after each number of months, per metric.

    A spell is a run of calendar-consecutive months in breach. It ends in
    recovery if the bank's next calendar month has a ratio; otherwise its end
    is unknown, and the spell counts only as long as it was seen (the
    Kaplan-Meier estimate). Spells are counted by metric and length first, so
    the running figures cover at most one row per metric and month of the calendar.
    """
    order = Window.partitionBy("bank_id", "metric").orderBy("month")
    long = _long(with_fractions(monthly), ("bank_id", "month")).withColumn(
        "_recovers",
        F.coalesce((F.lead("month").over(order) == F.add_months("month", 1)) & F.lead("value").over(order).isNotNull(),
                   F.lit(False)),
    )
    breaches = long.where(F.coalesce(_breach(F.col("metric"), F.col("value")), F.lit(False)))
    spells = (
        breaches.withColumn("_island", _month_number("month") - F.row_number().over(order))
        .groupBy("bank_id", "metric", "_island")
        .agg(F.count(F.lit(1)).cast("int").alias("months"), F.max_by("_recovers", "month").alias("_recovers"))
    )
    ends = spells.groupBy("metric", "months").agg(
        F.count_if("_recovers").alias("recovered"), F.count_if(~F.col("_recovers")).alias("unknown")
    )
    # Lengths at which no spell ended still get a row.
    shorter = Window.partitionBy("metric").orderBy("months")
    filled = ends.withColumn("_from", F.coalesce(F.lag("months").over(shorter), F.lit(0)) + 1).select(
        "metric", F.explode(F.sequence("_from", "months")).alias("n"), "months", "recovered", "unknown"
    )
    here = F.col("n") == F.col("months")
    counts = filled.select(
        "metric", F.col("n").alias("months"),
        F.when(here, F.col("recovered")).otherwise(F.lit(0)).cast("bigint").alias("recovered"),
        F.when(here, F.col("unknown")).otherwise(F.lit(0)).cast("bigint").alias("unknown"),
    )
    at_risk = F.sum(F.col("recovered") + F.col("unknown")).over(shorter.rowsBetween(0, Window.unboundedFollowing))
    return counts.withColumn("at_risk", at_risk).select(
        "metric", "months", "at_risk", "recovered", "unknown",
        F.product(1 - F.col("recovered") / F.col("at_risk")).over(
            shorter.rowsBetween(Window.unboundedPreceding, 0)).alias("still_in_breach"),
    )


# Percentages by which the stress grid raises risk-weighted assets and cuts capital.
SHOCKS = (0, 10, 20, 30)


def capital_stress_grid(monthly: DataFrame, shocks: tuple[int, ...] = SHOCKS) -> DataFrame:
    """Capital ratios after uniform shocks, and how many banks would end below the minimum.

    Every bank month gets one row per pair of shocks. The banks below the
    minimum are counted for all pairs in one aggregate with a row per calendar
    month, which is small enough to broadcast at any data size.
    """
    known = with_fractions(monthly).where(F.col("car").isNotNull())
    grid = [(rise, cut) for rise in shocks for cut in shocks]

    def stressed(rise: int, cut: int) -> Column:
        return F.try_divide(F.col("tier1_capital") * (100 - cut), F.col("risk_weighted_assets") * (100 + rise))

    below = known.groupBy("month").agg(
        *[F.count_if(stressed(r, c) < CAR.limit_fraction).alias(f"_below_{r}_{c}") for r, c in grid]
    )
    rows = [
        F.struct(F.lit(r).alias("rwa_rise_pct"), F.lit(c).alias("capital_cut_pct"), stressed(r, c).alias("stressed_car"),
                 F.col(f"_below_{r}_{c}").alias("banks_below"))
        for r, c in grid
    ]
    return known.join(F.broadcast(below), "month").select("bank_id", "month", F.inline(F.array(*rows)))


def breach_transitions(monthly: DataFrame) -> DataFrame:
    """Months where a bank moved into or out of breach versus its previous reported month."""
    long = _long(with_fractions(monthly), ("bank_id", "month"))
    order = Window.partitionBy("bank_id", "metric").orderBy("month")
    state = _breach(F.col("metric"), F.col("value"))
    df = long.withColumn("_state", state).withColumns(
        {"_prev": F.lag("_state").over(order), "previous_month": F.lag("month").over(order)}
    )
    return df.where(
        F.col("_state").isNotNull() & F.col("_prev").isNotNull() & (F.col("_state") != F.col("_prev"))
    ).select(
        "bank_id",
        "metric",
        "month",
        "previous_month",
        F.when(F.col("_state"), F.lit("into_breach")).otherwise(F.lit("out_of_breach")).alias("direction"),
    )


def with_register(monthly: DataFrame, banks: DataFrame, columns: tuple[str, ...] = ("peer_group",)) -> DataFrame:
    """Monthly view joined to the bank register; unregistered banks drop out.

    The register grows with the number of banks, so the join strategy is left
    to adaptive execution, which broadcasts it only when its measured size is
    small.
    """
    return monthly.join(banks.select("bank_id", *columns), "bank_id", "inner")


def peer_percentiles(monthly: DataFrame, banks: DataFrame) -> DataFrame:
    """Rank of each bank's capital ratio within its peer group and month."""
    df = with_fractions(with_register(monthly, banks)).where(F.col("car").isNotNull())
    group = Window.partitionBy("peer_group", "month")
    ordered = group.orderBy("car")
    return df.select(
        "bank_id",
        "month",
        "peer_group",
        "car",
        F.rank().over(ordered).alias("rank"),
        F.count(F.lit(1)).over(group).alias("group_size"),
        F.percent_rank().over(ordered).alias("percent_rank"),
    )


def top_weakest_banks(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` banks with the lowest capital ratio in each month (ties by bank_id)."""
    df = with_fractions(monthly).where(F.col("car").isNotNull())
    order = Window.partitionBy("month").orderBy("car", "bank_id")
    return (
        df.select("month", F.row_number().over(order).alias("position"), "bank_id", "car")
        .where(F.col("position") <= k)
    )


def ratio_histogram(monthly: DataFrame) -> DataFrame:
    """Counts of bank months per metric in one-percentage-point buckets."""
    long = _long(with_fractions(monthly), ()).where(F.col("value").isNotNull())
    return long.groupBy("metric", F.floor(F.col("value") * 100).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


def ratio_volatility(monthly: DataFrame) -> DataFrame:
    """Per bank: months reported, mean and sample standard deviation of each ratio."""
    df = with_fractions(monthly)
    aggs = [F.count(F.lit(1)).alias("months")]
    for x in ("car", "lcr", "npl"):
        aggs += [F.avg(x).alias(f"{x}_mean"), F.stddev_samp(x).alias(f"{x}_sd")]
    return df.groupBy("bank_id").agg(*aggs)


def forward_filled_calendar(monthly: DataFrame, last_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """A complete monthly calendar per bank carrying the latest known ratios.

    The calendar of each bank runs from its first reported month to
    ``last_month``; each month takes the whole monthly-view row of the latest
    month at or before it.  Every known month fills the gap up to the next one.
    """
    end = F.lit(last_month)
    following = F.lead("month").over(Window.partitionBy("bank_id").orderBy("month"))
    until = F.least(F.add_months(following, -1), end)  # a missing next month is skipped
    known = with_fractions(monthly).withColumn("_until", until).where(F.col("month") <= end)
    return known.withColumnRenamed("month", "source_month").select(
        "bank_id",
        F.explode(F.sequence("source_month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "car",
        "lcr",
        "npl",
        "source_month",
    ).withColumn("filled", F.col("source_month") != F.col("month"))


def benchmark_sensitivity(monthly: DataFrame, floors: tuple[float, ...] | None = None) -> DataFrame:
    """Bank months passing the capital benchmark under a grid of floors.

    All floors are counted in one aggregate pass over the data and then turned
    into one row per floor.
    """
    grid = floors or tuple(6.0 + 0.5 * i for i in range(21))
    car = with_fractions(monthly).where(F.col("car").isNotNull()).select((F.col("car") * 100).alias("p"))
    counts = car.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("p") >= F.lit(f)).alias(f"f{i}") for i, f in enumerate(grid)],
    )
    rows = [F.struct(F.lit(f).alias("floor_pct"), F.col(f"f{i}").alias("passing")) for i, f in enumerate(grid)]
    return counts.select("total", F.inline(F.array(*rows))).select(
        "floor_pct",
        "passing",
        "total",
        F.when(F.col("total") > 0, F.col("passing") / F.col("total")).alias("share"),
    )


def state_peer_rollup(monthly: DataFrame, banks: DataFrame) -> DataFrame:
    """Monthly capital figures by state and peer group with state and month subtotals."""
    df = with_fractions(with_register(monthly, banks, ("state", "peer_group")))
    rolled = df.rollup("month", "state", "peer_group").agg(
        F.count(F.lit(1)).alias("banks"),
        F.avg("car").alias("avg_car"),
        F.count_if(F.col("car") < F.lit(CAR.limit_fraction)).alias("car_breaches"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_peer"))
        .when(F.col("_gid") == 1, F.lit("state"))
        .otherwise(F.lit("all"))
    )
    return rolled.where(F.col("_gid").isin(0, 1, 3)).select(
        "month", level.alias("level"), "state", "peer_group", "banks", "avg_car", "car_breaches"
    )


def ratio_outliers(monthly: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Bank months whose capital ratio lies more than ``threshold`` MADs from the month's median.

    Medians are exact (Spark's ``median``); a month group holds at most one
    value per bank.
    """
    df = with_fractions(monthly).where(F.col("car").isNotNull()).select("bank_id", "month", "car")
    medians = df.groupBy("month").agg(F.median("car").alias("median"))
    dev = df.join(medians, "month").withColumn("_dev", F.abs(F.col("car") - F.col("median")))
    mads = dev.groupBy("month").agg(F.median("_dev").alias("mad"))
    scored = dev.join(mads, "month").where(F.col("mad") > 0).withColumn("score", F.col("_dev") / F.col("mad"))
    return scored.where(F.col("score") > threshold).select("bank_id", "month", "car", "median", "mad", "score")


def peer_median_comparison(monthly: DataFrame, banks: DataFrame) -> DataFrame:
    """Each bank month against the exact median of its peer group in the same month."""
    df = with_fractions(with_register(monthly, banks)).select("bank_id", "month", "peer_group", "car", "lcr", "npl")
    medians = df.groupBy("peer_group", "month").agg(
        F.median("car").alias("peer_car"), F.median("lcr").alias("peer_lcr"), F.median("npl").alias("peer_npl")
    )
    joined = df.join(medians, ["peer_group", "month"])
    cols = []
    for x in ("car", "lcr", "npl"):
        cols += [F.col(x), F.col(f"peer_{x}"), (F.col(x) - F.col(f"peer_{x}")).alias(f"{x}_gap")]
    return joined.select("bank_id", "month", "peer_group", *cols)


def approx_peer_quantiles(monthly: DataFrame, banks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th capital-ratio percentiles per peer group and month."""
    df = with_fractions(with_register(monthly, banks)).where(F.col("car").isNotNull())
    q = F.percentile_approx("car", [0.05, 0.5, 0.95], accuracy)
    return (
        df.groupBy("peer_group", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("peer_group", "month", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p95"))
    )


def audit_sample(monthly: DataFrame, banks: DataFrame, year: int = 2024, k: int = 20, seed: int = 7) -> DataFrame:
    """Stratified random sample of bank months per peer group, without replacement.

    Each row gets a pseudo-random key from a seeded hash of its identity; the
    ``k`` smallest keys per peer group form the sample, so the draw is
    repeatable for a seed and every row is equally likely.
    """
    df = with_fractions(with_register(monthly, banks)).where(F.year("month") == year)
    key = F.xxhash64(F.lit(seed), "bank_id", "month")
    order = Window.partitionBy("peer_group").orderBy(key, "bank_id", "month")
    return (
        df.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= k)
        .select("bank_id", "month", "peer_group", "car")
    )


# --- equivalent SQL (DuckDB) -----------------------------------------------------

CAPITAL_STRESS_GRID_SQL = f"""
WITH s AS (
  SELECT bank_id, month, r.r AS rwa_rise_pct, c.c AS capital_cut_pct,
         (tier1_capital * (100 - c.c)) / (risk_weighted_assets * (100 + r.r)) AS stressed_car
  FROM ({MONTHLY_VIEW_SQL}) v, (VALUES (0), (10), (20), (30)) r(r), (VALUES (0), (10), (20), (30)) c(c)
  WHERE car IS NOT NULL)
SELECT *, count_if(stressed_car < 0.08) OVER (PARTITION BY month, rwa_rise_pct, capital_cut_pct) AS banks_below
FROM s
"""

BREACH_RECOVERY_CURVE_SQL = f"""
WITH v AS ({MONTHLY_VIEW_SQL}),
l AS (SELECT bank_id, month, 'CAR' AS metric, car AS value, car < 0.08 AS breach FROM v
      UNION ALL SELECT bank_id, month, 'LCR', lcr, lcr < 1.0 FROM v
      UNION ALL SELECT bank_id, month, 'NPL', npl, npl >= 0.05 FROM v),
b AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY bank_id, metric ORDER BY month) AS island
      FROM l WHERE breach),
s AS (SELECT bank_id, metric, CAST(count(*) AS INTEGER) AS months, max(month) AS last_month
      FROM b GROUP BY bank_id, metric, island),
e AS (SELECT s.metric, s.months, n.value IS NOT NULL AS recovers
      FROM s LEFT JOIN l n ON n.bank_id = s.bank_id AND n.metric = s.metric AND n.month = s.last_month + INTERVAL 1 MONTH),
g AS (SELECT metric, CAST(unnest(range(1, max(months) + 1)) AS INTEGER) AS months FROM e GROUP BY metric),
c AS (SELECT g.metric, g.months,
             (SELECT count(*) FROM e WHERE e.metric = g.metric AND e.months >= g.months) AS at_risk,
             (SELECT count(*) FROM e WHERE e.metric = g.metric AND e.months = g.months AND recovers) AS recovered,
             (SELECT count(*) FROM e WHERE e.metric = g.metric AND e.months = g.months AND NOT recovers) AS unknown
      FROM g)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY metric ORDER BY months) AS still_in_breach FROM c
"""

MONTHLY_COMPLIANCE_SUMMARY_SQL = f"""
SELECT month, count(*) AS banks,
       count_if(coalesce(car >= 0.08, false)) AS passing_car,
       count_if(coalesce(lcr >= 1.0, false)) AS passing_lcr,
       count_if(coalesce(npl < 0.05, false)) AS passing_npl,
       count_if(coalesce(car >= 0.08, false) AND coalesce(lcr >= 1.0, false) AND coalesce(npl < 0.05, false))
         AS all_three
FROM ({MONTHLY_VIEW_SQL}) v GROUP BY month
"""

RATIO_TRENDS_SQL = f"""
WITH f AS (
  SELECT bank_id, metric_date,
         CASE WHEN isnan(c) THEN NULL ELSE c END AS car,
         CASE WHEN isnan(l) THEN NULL ELSE l END AS lcr,
         CASE WHEN isnan(n) THEN NULL ELSE n END AS npl
  FROM (SELECT *, tier1_capital / NULLIF(risk_weighted_assets, 0) AS c,
               liquid_assets / NULLIF(cash_outflows_30d, 0) AS l,
               non_performing_loans / NULLIF(total_loans, 0) AS n
        FROM ({LATEST_SHEETS_SQL}) latest) x)
SELECT bank_id, metric_date,
       car, car - lag(car) OVER w AS car_change, avg(car) OVER w3 AS car_avg3,
       lcr, lcr - lag(lcr) OVER w AS lcr_change, avg(lcr) OVER w3 AS lcr_avg3,
       npl, npl - lag(npl) OVER w AS npl_change, avg(npl) OVER w3 AS npl_avg3
FROM f
WINDOW w AS (PARTITION BY bank_id ORDER BY metric_date),
       w3 AS (PARTITION BY bank_id ORDER BY metric_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

_LONG_SQL = f"""
SELECT bank_id, month, 'CAR' AS metric, car AS value FROM ({MONTHLY_VIEW_SQL}) a
UNION ALL SELECT bank_id, month, 'LCR', lcr FROM ({MONTHLY_VIEW_SQL}) b
UNION ALL SELECT bank_id, month, 'NPL', npl FROM ({MONTHLY_VIEW_SQL}) c
"""

BREACH_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT bank_id, month, metric,
         CASE metric WHEN 'NPL' THEN value >= 0.05 WHEN 'LCR' THEN value < 1.0 ELSE value < 0.08 END AS state
  FROM ({_LONG_SQL}) l),
p AS (
  SELECT *, lag(state) OVER (PARTITION BY bank_id, metric ORDER BY month) AS prev,
         lag(month) OVER (PARTITION BY bank_id, metric ORDER BY month) AS previous_month
  FROM s)
SELECT bank_id, metric, month, previous_month,
       CASE WHEN state THEN 'into_breach' ELSE 'out_of_breach' END AS direction
FROM p WHERE state IS NOT NULL AND prev IS NOT NULL AND state <> prev
"""

BREACH_STREAKS_SQL = f"""
WITH b AS (
  SELECT bank_id, month, metric FROM ({_LONG_SQL}) l
  WHERE CASE metric WHEN 'NPL' THEN value >= 0.05 WHEN 'LCR' THEN value < 1.0 ELSE value < 0.08 END),
g AS (
  SELECT *, (year(month) * 12 + month(month))
            - row_number() OVER (PARTITION BY bank_id, metric ORDER BY month) AS island
  FROM b),
runs AS (
  SELECT bank_id, metric, CAST(count(*) AS INTEGER) AS longest, min(month) AS streak_start,
         max(month) AS streak_end
  FROM g GROUP BY bank_id, metric, island)
SELECT bank_id, metric, longest, streak_start, streak_end FROM runs
QUALIFY row_number() OVER (PARTITION BY bank_id, metric ORDER BY longest DESC, streak_start) = 1
"""

PEER_PERCENTILES_SQL = f"""
SELECT v.bank_id, v.month, b.peer_group, v.car,
       CAST(rank() OVER w AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY b.peer_group, v.month) AS group_size,
       percent_rank() OVER w AS percent_rank
FROM ({MONTHLY_VIEW_SQL}) v JOIN banks b USING (bank_id)
WHERE v.car IS NOT NULL
WINDOW w AS (PARTITION BY b.peer_group, v.month ORDER BY v.car)
"""

TOP_WEAKEST_BANKS_SQL = f"""
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY car, bank_id) AS INTEGER) AS position,
       bank_id, car
FROM ({MONTHLY_VIEW_SQL}) v WHERE car IS NOT NULL
QUALIFY position <= 10
"""

RATIO_HISTOGRAM_SQL = f"""
SELECT metric, CAST(floor(value * 100) AS BIGINT) AS bucket, count(*) AS count
FROM ({_LONG_SQL}) l WHERE value IS NOT NULL GROUP BY 1, 2
"""

RATIO_VOLATILITY_SQL = f"""
SELECT bank_id, count(*) AS months,
       avg(car) AS car_mean, stddev_samp(car) AS car_sd,
       avg(lcr) AS lcr_mean, stddev_samp(lcr) AS lcr_sd,
       avg(npl) AS npl_mean, stddev_samp(npl) AS npl_sd
FROM ({MONTHLY_VIEW_SQL}) v GROUP BY bank_id
"""

BENCHMARK_SENSITIVITY_SQL = f"""
WITH floors AS (SELECT 6.0 + 0.5 * i AS floor_pct FROM range(21) t(i)),
v AS (SELECT car * 100 AS p FROM ({MONTHLY_VIEW_SQL}) m WHERE car IS NOT NULL)
SELECT floor_pct::DOUBLE AS floor_pct,
       (SELECT count(*) FROM v WHERE p >= floor_pct) AS passing,
       (SELECT count(*) FROM v) AS total,
       CASE WHEN (SELECT count(*) FROM v) > 0
            THEN (SELECT count(*) FROM v WHERE p >= floor_pct) / (SELECT count(*) FROM v) END AS share
FROM floors
"""

STATE_PEER_ROLLUP_SQL = f"""
WITH j AS (SELECT v.month, b.state, b.peer_group, v.car FROM ({MONTHLY_VIEW_SQL}) v JOIN banks b USING (bank_id))
SELECT month, 'state_peer' AS level, state, peer_group, count(*) AS banks, avg(car) AS avg_car,
       count_if(coalesce(car < 0.08, false)) AS car_breaches FROM j GROUP BY month, state, peer_group
UNION ALL
SELECT month, 'state', state, NULL, count(*), avg(car), count_if(coalesce(car < 0.08, false)) FROM j GROUP BY month, state
UNION ALL
SELECT month, 'all', NULL, NULL, count(*), avg(car), count_if(coalesce(car < 0.08, false)) FROM j GROUP BY month
"""

RATIO_OUTLIERS_SQL = f"""
WITH v AS (SELECT bank_id, month, car FROM ({MONTHLY_VIEW_SQL}) m WHERE car IS NOT NULL),
med AS (SELECT month, median(car) AS median FROM v GROUP BY month),
d AS (SELECT v.*, med.median, abs(v.car - med.median) AS dev FROM v JOIN med USING (month)),
mad AS (SELECT month, median(dev) AS mad FROM d GROUP BY month)
SELECT bank_id, month, car, median, mad, dev / mad AS score
FROM d JOIN mad USING (month) WHERE mad > 0 AND dev / mad > 5
"""

PEER_MEDIAN_COMPARISON_SQL = f"""
WITH j AS (SELECT v.bank_id, v.month, b.peer_group, v.car, v.lcr, v.npl
           FROM ({MONTHLY_VIEW_SQL}) v JOIN banks b USING (bank_id)),
m AS (SELECT peer_group, month, median(car) AS peer_car, median(lcr) AS peer_lcr, median(npl) AS peer_npl
      FROM j GROUP BY peer_group, month)
SELECT bank_id, month, peer_group, car, peer_car, car - peer_car AS car_gap,
       lcr, peer_lcr, lcr - peer_lcr AS lcr_gap, npl, peer_npl, npl - peer_npl AS npl_gap
FROM j JOIN m USING (peer_group, month)
"""

FORWARD_FILLED_CALENDAR_SQL = f"""
WITH v AS (SELECT bank_id, month, car, lcr, npl FROM ({MONTHLY_VIEW_SQL}) m),
cal AS (
  SELECT bank_id, CAST(unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM v GROUP BY bank_id HAVING min(month) <= DATE '2024-12-01'),
src AS (
  SELECT cal.bank_id, cal.month,
         (SELECT max(v.month) FROM v WHERE v.bank_id = cal.bank_id AND v.month <= cal.month) AS source_month
  FROM cal)
SELECT src.bank_id, src.month, v.car, v.lcr, v.npl, src.source_month, src.source_month <> src.month AS filled
FROM src JOIN v ON v.bank_id = src.bank_id AND v.month = src.source_month
"""
