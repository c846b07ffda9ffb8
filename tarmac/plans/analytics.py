"""Reports over current rows, where carriers and airports are identified by code.

Every report is a grouped aggregation over the current rows (partial
aggregation on the map side, one shuffle on the grouping key), optionally
followed by a window over groups whose size the calendar bounds (the months of a
year, the years of an airport). Per-year rankings of airports, whose groups grow
with the data, use ``rank_within`` instead of a window.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import (
    all_not_null,
    percent_change,
    ratio,
    round2,
    strict_argmax_label,
    sum_or_zero,
)
from tarmac.operators.ranking import rank_within
from tarmac.plans.current import month_start
from tarmac.plans.reports import CAUSE_LABELS
from tarmac.plans.star_sql import with_current, with_staged
from tarmac.schemas import CAUSE_DELAYS, CAUSE_NAMES

def flights_and_delayed() -> F.Column:
    """Rows where both arriving and delayed flights are known."""
    return all_not_null(["arr_flights", "arr_del15"])


def _sum_if(col: str, cond) -> F.Column:
    return F.sum(F.when(cond, F.col(col)))


def month_index(year: str = "year", month: str = "month") -> F.Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    return F.col(year) * 12 + F.col(month) - 1


def month_from_index(idx: F.Column) -> F.Column:
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def carrier_on_time_rate(current: DataFrame) -> DataFrame:
    """Per carrier and year: reports, flights, delayed flights and the on-time share."""
    g = current.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        _sum_if("arr_flights", flights_and_delayed()).alias("flights"),
        _sum_if("arr_del15", flights_and_delayed()).alias("delayed"),
    )
    return g.withColumn("on_time_rate", 1.0 - ratio("delayed", "flights"))


CARRIER_ON_TIME_RATE_SQL = with_current("""
SELECT carrier, year, count(*) AS reports,
       sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS flights,
       sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS delayed,
       1 - (sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL))
         / nullif(sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL), 0) AS on_time_rate
FROM cur GROUP BY carrier, year
""")


def airport_on_time_ranking(current: DataFrame, min_flights: float = 1000) -> DataFrame:
    """Airports ranked by delay rate within each year, among airports with enough flights.

    Equal rates share a rank. The ranking is distributed: a year's airports are
    spread over many tasks rather than sorted in one.
    """
    g = (
        current.groupBy("airport", "year")
        .agg(
            _sum_if("arr_flights", flights_and_delayed()).alias("flights"),
            _sum_if("arr_del15", flights_and_delayed()).alias("delayed"),
        )
        .where(F.col("flights") >= min_flights)
        .withColumn("delay_rate", ratio("delayed", "flights"))
    )
    ranked = rank_within(g, ["year"], [F.col("delay_rate").asc()], ["delay_rate"])
    return ranked.select("year", "airport", "flights", "delay_rate", "rank")


AIRPORT_ON_TIME_RANKING_SQL = with_current("""
SELECT year, airport, flights, delay_rate,
       CAST(rank() OVER (PARTITION BY year ORDER BY delay_rate) AS INT) AS rank
FROM (
  SELECT airport, year,
         sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS flights,
         sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL)
           / nullif(sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL), 0) AS delay_rate
  FROM cur GROUP BY airport, year
) WHERE flights >= 1000
""")


def carrier_monthly_performance(current: DataFrame) -> DataFrame:
    """Per carrier and month: airports, flights, delays, cancellations, diversions, minutes and rates."""
    g = current.groupBy("carrier", "year", "month").agg(
        F.countDistinct("airport").alias("airports"),
        sum_or_zero("arr_flights").alias("flights"),
        sum_or_zero("arr_del15").alias("delayed"),
        sum_or_zero("arr_cancelled").alias("cancelled"),
        sum_or_zero("arr_diverted").alias("diverted"),
        sum_or_zero("arr_delay").alias("delay_minutes"),
    )
    return g.withColumns(
        {
            "delay_rate": ratio("delayed", "flights"),
            "cancel_rate": ratio("cancelled", "flights"),
            "minutes_per_delayed": ratio("delay_minutes", "delayed"),
        }
    )


CARRIER_MONTHLY_PERFORMANCE_SQL = with_current("""
SELECT carrier, year, month, airports, flights, delayed, cancelled, diverted, delay_minutes,
       delayed / nullif(flights, 0) AS delay_rate, cancelled / nullif(flights, 0) AS cancel_rate,
       delay_minutes / nullif(delayed, 0) AS minutes_per_delayed
FROM (
  SELECT carrier, year, month, count(DISTINCT airport) AS airports,
         coalesce(sum(arr_flights), 0) AS flights, coalesce(sum(arr_del15), 0) AS delayed,
         coalesce(sum(arr_cancelled), 0) AS cancelled, coalesce(sum(arr_diverted), 0) AS diverted,
         coalesce(sum(arr_delay), 0) AS delay_minutes
  FROM cur GROUP BY carrier, year, month
)
""")


def delay_minutes_per_flight(current: DataFrame) -> DataFrame:
    """Per airport and year: average arrival delay minutes per arriving flight."""
    both = all_not_null(["arr_flights", "arr_delay"])
    g = current.groupBy("airport", "year").agg(
        _sum_if("arr_flights", both).alias("flights"), _sum_if("arr_delay", both).alias("delay_minutes")
    )
    return g.withColumn("minutes_per_flight", ratio("delay_minutes", "flights"))


DELAY_MINUTES_PER_FLIGHT_SQL = with_current("""
SELECT airport, year, flights, delay_minutes, delay_minutes / nullif(flights, 0) AS minutes_per_flight
FROM (
  SELECT airport, year,
         sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_delay IS NOT NULL) AS flights,
         sum(arr_delay) FILTER (WHERE arr_flights IS NOT NULL AND arr_delay IS NOT NULL) AS delay_minutes
  FROM cur GROUP BY airport, year
)
""")


def _unpivot_causes(df: DataFrame, ids: list[str], value: str = "minutes") -> DataFrame:
    """One row per cause from the five cause columns."""
    pairs = ", ".join(f"'{name}', `{col}`" for name, col in zip(CAUSE_NAMES, CAUSE_DELAYS))
    return df.select(*ids, F.expr(f"stack({len(CAUSE_NAMES)}, {pairs}) AS (cause, {value})"))


def cause_share_by_year(current: DataFrame) -> DataFrame:
    """Per year and cause: delay minutes and their share of the year's five-cause total."""
    sums = current.groupBy("year").agg(*[F.sum(c).alias(c) for c in CAUSE_DELAYS])
    total = reduce(add, [F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSE_DELAYS])
    long = _unpivot_causes(sums.withColumn("__total", total), ["year", "__total"])
    return long.select("year", "cause", "minutes", ratio("minutes", "__total").alias("share"))


CAUSE_SHARE_BY_YEAR_SQL = with_current("""
WITH s AS (
  SELECT year, sum(carrier_delay) c, sum(weather_delay) w, sum(nas_delay) n,
         sum(security_delay) s, sum(late_aircraft_delay) l FROM cur GROUP BY year
), t AS (
  SELECT *, coalesce(c, 0) + coalesce(w, 0) + coalesce(n, 0) + coalesce(s, 0) + coalesce(l, 0) AS total FROM s
)
SELECT year, 'carrier' AS cause, c AS minutes, c / nullif(total, 0) AS share FROM t
UNION ALL SELECT year, 'weather', w, w / nullif(total, 0) FROM t
UNION ALL SELECT year, 'nas', n, n / nullif(total, 0) FROM t
UNION ALL SELECT year, 'security', s, s / nullif(total, 0) FROM t
UNION ALL SELECT year, 'late aircraft', l, l / nullif(total, 0) FROM t
""")


def cause_share_by_airport(current: DataFrame) -> DataFrame:
    """Per airport over the whole period: total cause minutes and the five cause shares."""
    sums = current.groupBy("airport").agg(*[sum_or_zero(c).alias(c) for c in CAUSE_DELAYS])
    total = reduce(add, [F.col(c) for c in CAUSE_DELAYS])
    out = sums.withColumn("total_minutes", total)
    return out.select(
        "airport",
        "total_minutes",
        *[ratio(c, "total_minutes").alias(c.replace("_delay", "_share")) for c in CAUSE_DELAYS],
    )


CAUSE_SHARE_BY_AIRPORT_SQL = with_current("""
SELECT airport, total AS total_minutes,
       c / nullif(total, 0) AS carrier_share, w / nullif(total, 0) AS weather_share,
       n / nullif(total, 0) AS nas_share, s / nullif(total, 0) AS security_share,
       l / nullif(total, 0) AS late_aircraft_share
FROM (
  SELECT airport, c, w, n, s, l, c + w + n + s + l AS total FROM (
    SELECT airport, coalesce(sum(carrier_delay), 0) c, coalesce(sum(weather_delay), 0) w,
           coalesce(sum(nas_delay), 0) n, coalesce(sum(security_delay), 0) s,
           coalesce(sum(late_aircraft_delay), 0) l
    FROM cur GROUP BY airport
  )
)
""")


def dominant_cause_by_airport_year(current: DataFrame) -> DataFrame:
    """Per airport and year, the cause with strictly the most delay minutes (NULL on a tie)."""
    sums = current.groupBy("airport", "year").agg(*[sum_or_zero(c).alias(c) for c in CAUSE_DELAYS])
    rule = strict_argmax_label(list(zip(CAUSE_LABELS, CAUSE_DELAYS)))
    return sums.select("airport", "year", rule.alias("dominant_cause"))


DOMINANT_CAUSE_BY_AIRPORT_YEAR_SQL = with_current(f"""
WITH minutes AS (
  UNPIVOT (SELECT airport, year, {", ".join(f"coalesce({c}, 0) AS {c}" for c in CAUSE_DELAYS)} FROM cur)
  ON {", ".join(CAUSE_DELAYS)} INTO NAME cause VALUE amount
), ranked AS (
  SELECT airport, year, cause, rank() OVER (PARTITION BY airport, year ORDER BY sum(amount) DESC) AS place
  FROM minutes GROUP BY airport, year, cause
)
SELECT airport, year, CASE WHEN count(*) = 1 THEN replace(any_value(cause), '_', ' ') END AS dominant_cause
FROM ranked WHERE place = 1 GROUP BY airport, year
""")


def _delay_yoy(current: DataFrame, by: str) -> DataFrame:
    yearly = current.groupBy(by, "year").agg(sum_or_zero("arr_delay").alias("total_delay"))
    prev = F.lag("total_delay").over(Window.partitionBy(by).orderBy("year"))
    return yearly.withColumn("pct_change", round2(percent_change("total_delay", prev)))


def airport_delay_yoy_all(current: DataFrame) -> DataFrame:
    """Every airport code's year-over-year percent change in total delay minutes.

    Each year is compared with the airport's latest earlier year present.
    """
    return _delay_yoy(current, "airport")


def carrier_delay_yoy(current: DataFrame) -> DataFrame:
    """Every carrier code's year-over-year percent change in total delay minutes."""
    return _delay_yoy(current, "carrier")


def _delay_yoy_sql(by: str) -> str:
    return with_current(f"""
SELECT {by}, year, total_delay,
       round(CAST(CAST(CASE WHEN prev <> 0 THEN (total_delay - prev) / prev * 100 END AS VARCHAR)
                  AS DECIMAL(38, 18)), 2)::DOUBLE AS pct_change
FROM (
  SELECT {by}, year, total_delay, lag(total_delay) OVER (PARTITION BY {by} ORDER BY year) AS prev
  FROM (SELECT {by}, year, coalesce(sum(arr_delay), 0) AS total_delay FROM cur GROUP BY {by}, year)
)
""")


AIRPORT_DELAY_YOY_ALL_SQL = _delay_yoy_sql("airport")
CARRIER_DELAY_YOY_SQL = _delay_yoy_sql("carrier")


def monthly_seasonality(current: DataFrame) -> DataFrame:
    """Per calendar month across all years: flights, delays, cancellations and rates."""
    ok = all_not_null(["arr_flights", "arr_del15", "arr_cancelled"])
    g = current.groupBy("month").agg(
        F.countDistinct(F.when(ok, F.col("year"))).alias("years"),
        _sum_if("arr_flights", ok).alias("flights"),
        _sum_if("arr_del15", ok).alias("delayed"),
        _sum_if("arr_cancelled", ok).alias("cancelled"),
    )
    return g.withColumns({"delay_rate": ratio("delayed", "flights"), "cancel_rate": ratio("cancelled", "flights")})


MONTHLY_SEASONALITY_SQL = with_current("""
SELECT month, years, flights, delayed, cancelled,
       delayed / nullif(flights, 0) AS delay_rate, cancelled / nullif(flights, 0) AS cancel_rate
FROM (
  SELECT month, count(DISTINCT year) FILTER (WHERE ok) AS years,
         sum(arr_flights) FILTER (WHERE ok) AS flights, sum(arr_del15) FILTER (WHERE ok) AS delayed,
         sum(arr_cancelled) FILTER (WHERE ok) AS cancelled
  FROM (SELECT *, arr_flights IS NOT NULL AND arr_del15 IS NOT NULL AND arr_cancelled IS NOT NULL AS ok FROM cur)
  GROUP BY month
)
""")


def rolling_12_month_delay_rate(current: DataFrame) -> DataFrame:
    """Per airport and month with rows: the trailing twelve calendar months' delay rate.

    The window is a range of month indexes, so missing months add nothing and
    are not replaced by earlier ones. An airport's months are bounded by the
    calendar, so its window partition stays small.
    """
    monthly = current.groupBy("airport", "year", "month").agg(
        F.coalesce(_sum_if("arr_flights", flights_and_delayed()), F.lit(0.0)).alias("flights"),
        F.coalesce(_sum_if("arr_del15", flights_and_delayed()), F.lit(0.0)).alias("delayed"),
    )
    w = Window.partitionBy("airport").orderBy(month_index()).rangeBetween(-11, 0)
    return monthly.select(
        "airport",
        "year",
        "month",
        F.count(F.lit(1)).over(w).cast("int").alias("months_12m"),
        F.sum("flights").over(w).alias("flights_12m"),
        F.sum("delayed").over(w).alias("delayed_12m"),
    ).withColumn("rate_12m", ratio("delayed_12m", "flights_12m"))


ROLLING_12_MONTH_DELAY_RATE_SQL = with_current("""
SELECT airport, year, month, CAST(months_12m AS INT) AS months_12m, flights_12m, delayed_12m,
       delayed_12m / nullif(flights_12m, 0) AS rate_12m
FROM (
  SELECT airport, year, month,
         count(*) OVER w AS months_12m, sum(flights) OVER w AS flights_12m, sum(delayed) OVER w AS delayed_12m
  FROM (
    SELECT airport, year, month, year * 12 + month - 1 AS mi,
           coalesce(sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL), 0) AS flights,
           coalesce(sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL), 0) AS delayed
    FROM cur GROUP BY airport, year, month
  )
  WINDOW w AS (PARTITION BY airport ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
""")


def carrier_market_share(current: DataFrame) -> DataFrame:
    """Each carrier's share of arriving flights at each airport per year, ranked."""
    g = current.groupBy("airport", "year", "carrier").agg(sum_or_zero("arr_flights").alias("flights"))
    ay = Window.partitionBy("airport", "year")
    return g.select(
        "airport",
        "year",
        "carrier",
        "flights",
        ratio("flights", F.sum("flights").over(ay)).alias("share"),
        F.row_number().over(ay.orderBy(F.col("flights").desc(), F.col("carrier").asc())).cast("int").alias("rank"),
    )


CARRIER_MARKET_SHARE_SQL = with_current("""
SELECT airport, year, carrier, flights,
       flights / nullif(sum(flights) OVER (PARTITION BY airport, year), 0) AS share,
       CAST(row_number() OVER (PARTITION BY airport, year ORDER BY flights DESC, carrier) AS INT) AS rank
FROM (SELECT airport, year, carrier, coalesce(sum(arr_flights), 0) AS flights FROM cur GROUP BY ALL)
""")


def airport_carrier_count(current: DataFrame) -> DataFrame:
    """Per airport and year: distinct carriers, distinct months and reports.

    An airport's year is gathered first and has few carriers and months, so sets of them stay small.
    Counting distinct values of two columns would shuffle every report three times.
    """
    return current.repartition("airport", "year").groupBy("airport", "year").agg(
        F.size(F.collect_set("carrier")).cast("long").alias("carriers"),
        F.size(F.collect_set("month")).cast("long").alias("months"),
        F.count(F.lit(1)).alias("reports"),
    )


AIRPORT_CARRIER_COUNT_SQL = with_current("""
SELECT airport, year, count(DISTINCT carrier) AS carriers, count(DISTINCT month) AS months, count(*) AS reports
FROM cur GROUP BY airport, year
""")


def state_delay_summary(staged: DataFrame) -> DataFrame:
    """Per state (as unpacked from labels) and year: airports, flights, delays and minutes."""
    g = staged.groupBy("state", "year").agg(
        F.countDistinct("airport").alias("airports"),
        sum_or_zero("arr_flights").alias("flights"),
        sum_or_zero("arr_del15").alias("delayed"),
        sum_or_zero("arr_delay").alias("delay_minutes"),
    )
    return g.withColumn("delay_rate", ratio("delayed", "flights"))


STATE_DELAY_SUMMARY_SQL = with_staged("""
SELECT state, year, airports, flights, delayed, delay_minutes, delayed / nullif(flights, 0) AS delay_rate
FROM (
  SELECT state, year, count(DISTINCT airport) AS airports, coalesce(sum(arr_flights), 0) AS flights,
         coalesce(sum(arr_del15), 0) AS delayed, coalesce(sum(arr_delay), 0) AS delay_minutes
  FROM staged GROUP BY state, year
)
""")


def delay_rollup_carrier_year(current: DataFrame) -> DataFrame:
    """Flights and delay minutes by carrier and year with carrier, year and grand subtotals.

    The grand total is there even without reports: a total of no rows joins the few subtotals.
    """
    g = current.cube("carrier", "year").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("reports"),
        F.sum("arr_flights").alias("flights"),
        F.sum("arr_delay").alias("delay_minutes"),
    )
    level = (
        F.when(F.col("__gid") == 0, "carrier_year")
        .when(F.col("__gid") == 1, "carrier")
        .when(F.col("__gid") == 2, "year")
        .otherwise("total")
    )
    levels = g.select(level.alias("level"), "carrier", "year", "reports", "flights", "delay_minutes")
    nothing = current.sparkSession.range(1).select(
        F.lit("total").alias("level"), *[F.lit(None).cast(levels.schema[c].dataType).alias(c) for c in levels.columns[1:]]
    )
    return (
        levels.unionByName(nothing.withColumn("reports", F.lit(0).cast("long")))
        .groupBy("level", "carrier", "year")
        .agg(*[F.sum(c).alias(c) for c in ["reports", "flights", "delay_minutes"]])
    )


DELAY_ROLLUP_CARRIER_YEAR_SQL = with_current("""
SELECT CASE grouping(carrier, year) WHEN 0 THEN 'carrier_year' WHEN 1 THEN 'carrier'
            WHEN 2 THEN 'year' ELSE 'total' END AS level,
       carrier, year, count(*) AS reports, sum(arr_flights) AS flights, sum(arr_delay) AS delay_minutes
FROM cur GROUP BY CUBE (carrier, year)
""")


def monthly_national_series(current: DataFrame) -> DataFrame:
    """National monthly flights and delays with year-to-date running totals.

    The running window covers the at most twelve months of one year.
    """
    g = current.groupBy("year", "month").agg(
        _sum_if("arr_flights", flights_and_delayed()).alias("flights"),
        _sum_if("arr_del15", flights_and_delayed()).alias("delayed"),
    )
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        g.withColumn("delay_rate", ratio("delayed", "flights"))
        .withColumn("ytd_flights", F.sum("flights").over(ytd))
        .withColumn("ytd_delayed", F.sum("delayed").over(ytd))
        .withColumn("ytd_rate", ratio("ytd_delayed", "ytd_flights"))
    )


MONTHLY_NATIONAL_SERIES_SQL = with_current("""
SELECT year, month, flights, delayed, delayed / nullif(flights, 0) AS delay_rate,
       ytd_flights, ytd_delayed, ytd_delayed / nullif(ytd_flights, 0) AS ytd_rate
FROM (
  SELECT *, sum(flights) OVER w AS ytd_flights, sum(delayed) OVER w AS ytd_delayed
  FROM (
    SELECT year, month,
           sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS flights,
           sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS delayed
    FROM cur GROUP BY year, month
  )
  WINDOW w AS (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
""")


def ytd_delay_vs_prior_year(current: DataFrame) -> DataFrame:
    """Year-to-date delay minutes against the same months of the prior year.

    The monthly series is bounded by the calendar, so the join of each month
    with the prior year's months up to it stays small.
    """
    monthly = current.groupBy("year", "month").agg(sum_or_zero("arr_delay").alias("m"))
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cur = monthly.withColumn("ytd_minutes", F.sum("m").over(ytd))
    prior = monthly.select(F.col("year").alias("py"), F.col("month").alias("pm"), F.col("m").alias("pmin"))
    prior_years = monthly.select(F.col("year").alias("ry")).distinct()
    joined = cur.join(prior, (prior["py"] == cur["year"] - 1) & (prior["pm"] <= cur["month"]), "left")
    summed = joined.groupBy("year", "month", "ytd_minutes").agg(F.coalesce(F.sum("pmin"), F.lit(0.0)).alias("p"))
    with_prior = summed.join(F.broadcast(prior_years), prior_years["ry"] == summed["year"] - 1, "left").withColumn(
        "prior_ytd_minutes", F.when(F.col("ry").isNotNull(), F.col("p"))
    )
    return with_prior.select(
        "year",
        "month",
        "ytd_minutes",
        "prior_ytd_minutes",
        percent_change("ytd_minutes", "prior_ytd_minutes").alias("pct_change"),
    )


YTD_DELAY_VS_PRIOR_YEAR_SQL = with_current("""
WITH m AS (SELECT year, month, coalesce(sum(arr_delay), 0) AS m FROM cur GROUP BY year, month),
y AS (SELECT year, month, sum(m) OVER (PARTITION BY year ORDER BY month) AS ytd_minutes FROM m),
p AS (
  SELECT y.year, y.month, y.ytd_minutes,
         CASE WHEN y.year - 1 IN (SELECT year FROM m)
              THEN coalesce((SELECT sum(q.m) FROM m q WHERE q.year = y.year - 1 AND q.month <= y.month), 0)
         END AS prior_ytd_minutes
  FROM y
)
SELECT year, month, ytd_minutes, prior_ytd_minutes,
       (ytd_minutes - prior_ytd_minutes) / nullif(prior_ytd_minutes, 0) * 100 AS pct_change
FROM p
""")


def hub_concentration(current: DataFrame) -> DataFrame:
    """Per year: airports, total flights, the four largest airports' share, and the HHI."""
    per_airport = current.groupBy("year", "airport").agg(sum_or_zero("arr_flights").alias("f"))
    ranked = per_airport.withColumn(
        "__r", F.row_number().over(Window.partitionBy("year").orderBy(F.col("f").desc()))
    )
    top4 = ranked.where(F.col("__r") <= 4).groupBy("year").agg(F.sum("f").alias("top4"))
    totals = per_airport.groupBy("year").agg(
        F.count(F.lit(1)).alias("airports"),
        F.sum("f").alias("total_flights"),
        F.sum(F.col("f") * F.col("f")).alias("__sq"),
    )
    return totals.join(top4, "year").select(
        "year",
        "airports",
        "total_flights",
        ratio("top4", "total_flights").alias("top4_share"),
        F.when(F.col("total_flights") != 0, F.col("__sq") / (F.col("total_flights") * F.col("total_flights"))).alias(
            "hhi"
        ),
    )


HUB_CONCENTRATION_SQL = with_current("""
WITH a AS (SELECT year, airport, coalesce(sum(arr_flights), 0) AS f FROM cur GROUP BY year, airport),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY f DESC) AS rn FROM a)
SELECT year, count(*) AS airports, sum(f) AS total_flights,
       sum(f) FILTER (WHERE rn <= 4) / nullif(sum(f), 0) AS top4_share,
       CASE WHEN sum(f) <> 0 THEN sum(f * f) / (sum(f) * sum(f)) END AS hhi
FROM r GROUP BY year
""")


def busiest_airport_each_month(current: DataFrame) -> DataFrame:
    """Per month, the airport code with the most arriving flights and its share of the month."""
    per_airport = current.groupBy("year", "month", "airport").agg(sum_or_zero("arr_flights").alias("flights"))
    best = per_airport.groupBy("year", "month").agg(
        F.min(F.struct((-F.col("flights")).alias("nf"), F.col("airport"))).alias("b"),
        F.sum("flights").alias("__total"),
    )
    return best.select(
        "year",
        "month",
        F.col("b.airport").alias("airport"),
        (-F.col("b.nf")).alias("flights"),
        ratio(-F.col("b.nf"), "__total").alias("share"),
    )


BUSIEST_AIRPORT_EACH_MONTH_SQL = with_current("""
SELECT year, month, airport, flights, flights / nullif(total, 0) AS share FROM (
  SELECT year, month, airport, flights, sum(flights) OVER (PARTITION BY year, month) AS total,
         row_number() OVER (PARTITION BY year, month ORDER BY flights DESC, airport) AS rn
  FROM (SELECT year, month, airport, coalesce(sum(arr_flights), 0) AS flights FROM cur GROUP BY ALL)
) WHERE rn = 1
""")


def delay_cause_trend(current: DataFrame, min_years: int = 3) -> DataFrame:
    """Per airport and cause: the least-squares slope of the cause's share of delay minutes on year."""
    sums = current.groupBy("airport", "year").agg(*[sum_or_zero(c).alias(c) for c in CAUSE_DELAYS])
    total = reduce(add, [F.col(c) for c in CAUSE_DELAYS])
    kept = sums.withColumn("__total", total).where(F.col("__total") > 0)
    shares = kept.select("airport", "year", *[(F.col(c) / F.col("__total")).alias(c) for c in CAUSE_DELAYS])
    long = _unpivot_causes(shares, ["airport", "year"], value="share")
    fit = long.groupBy("airport", "cause").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        (F.covar_pop(F.col("year").cast("double"), "share") / F.var_pop(F.col("year").cast("double"))).alias("slope"),
    )
    return fit.where(F.col("years") >= min_years)


DELAY_CAUSE_TREND_SQL = with_current("""
WITH s AS (
  SELECT airport, year, coalesce(sum(carrier_delay), 0) c, coalesce(sum(weather_delay), 0) w,
         coalesce(sum(nas_delay), 0) n, coalesce(sum(security_delay), 0) s,
         coalesce(sum(late_aircraft_delay), 0) l
  FROM cur GROUP BY airport, year
), k AS (SELECT *, c + w + n + s + l AS t FROM s WHERE c + w + n + s + l > 0),
long AS (
  SELECT airport, year, 'carrier' AS cause, c / t AS share FROM k
  UNION ALL SELECT airport, year, 'weather', w / t FROM k
  UNION ALL SELECT airport, year, 'nas', n / t FROM k
  UNION ALL SELECT airport, year, 'security', s / t FROM k
  UNION ALL SELECT airport, year, 'late aircraft', l / t FROM k
)
SELECT airport, cause, CAST(count(*) AS INT) AS years, regr_slope(share, year) AS slope
FROM long GROUP BY airport, cause HAVING count(*) >= 3
""")


def carrier_rank_changes(current: DataFrame) -> DataFrame:
    """Carrier codes ranked by on-time rate each year, with the change from the prior year's rank.

    The carriers of a year form a small set that does not grow with the data,
    so a per-year window ranks them.
    """
    g = (
        current.groupBy("carrier", "year")
        .agg(
            _sum_if("arr_flights", flights_and_delayed()).alias("flights"),
            _sum_if("arr_del15", flights_and_delayed()).alias("delayed"),
        )
        .where(F.col("flights") != 0)
        .withColumn("on_time_rate", 1.0 - F.col("delayed") / F.col("flights"))
    )
    ranked = g.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("on_time_rate").desc())).cast("int")
    ).select("carrier", "year", "on_time_rate", "rank")
    prev = ranked.select("carrier", (F.col("year") + 1).alias("year"), F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["carrier", "year"], "left").select(
        "carrier",
        "year",
        "on_time_rate",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


CARRIER_RANK_CHANGES_SQL = with_current("""
WITH g AS (
  SELECT carrier, year,
         1 - sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL)
           / sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS on_time_rate
  FROM cur GROUP BY carrier, year
  HAVING sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) <> 0
), r AS (
  SELECT carrier, year, on_time_rate, CAST(rank() OVER (PARTITION BY year ORDER BY on_time_rate DESC) AS INT) AS rank FROM g
)
SELECT r.carrier, r.year, r.on_time_rate, r.rank, p.rank AS prev_rank, CAST(p.rank - r.rank AS INT) AS rank_change
FROM r LEFT JOIN r p ON p.carrier = r.carrier AND p.year = r.year - 1
""")


def service_gaps(current: DataFrame) -> DataFrame:
    """Runs of missing months between a carrier's first and last month at an airport."""
    months = current.select("carrier", "airport", month_index().alias("mi")).distinct()
    prev = F.lag("mi").over(Window.partitionBy("carrier", "airport").orderBy("mi"))
    gaps = months.withColumn("__prev", prev).where(F.col("mi") - F.col("__prev") > 1)
    return gaps.select(
        "carrier",
        "airport",
        month_from_index(F.col("__prev") + 1).alias("gap_start"),
        (F.col("mi") - F.col("__prev") - 1).cast("int").alias("gap_months"),
    )


SERVICE_GAPS_SQL = with_current("""
SELECT carrier, airport,
       make_date(CAST(floor((prev + 1) / 12) AS INT), CAST((prev + 1) % 12 + 1 AS INT), 1) AS gap_start,
       CAST(mi - prev - 1 AS INT) AS gap_months
FROM (
  SELECT carrier, airport, mi, lag(mi) OVER (PARTITION BY carrier, airport ORDER BY mi) AS prev
  FROM (SELECT DISTINCT carrier, airport, year * 12 + month - 1 AS mi FROM cur)
) WHERE mi - prev > 1
""")


def carrier_entry_exit(current: DataFrame) -> DataFrame:
    """Per carrier code: first and last month, active months, and its largest monthly airport network."""
    monthly = current.groupBy("carrier", "year", "month").agg(F.countDistinct("airport").alias("n"))
    m = month_start()
    return monthly.groupBy("carrier").agg(
        F.min(m).alias("first_month"),
        F.max(m).alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.max("n").alias("peak_airports"),
        F.min(F.struct((-F.col("n")).alias("nn"), m.alias("d"))).getField("d").alias("peak_month"),
    )


CARRIER_ENTRY_EXIT_SQL = with_current("""
SELECT carrier, min(d) AS first_month, max(d) AS last_month, count(*) AS active_months,
       max(n) AS peak_airports, arg_min(d, (-n, d)) AS peak_month
FROM (SELECT carrier, make_date(year, month, 1) AS d, count(DISTINCT airport) AS n FROM cur GROUP BY carrier, year, month)
GROUP BY carrier
""")


def delay_anomaly_months(current: DataFrame, z_min: float = 3.0, min_months: int = 12) -> DataFrame:
    """Airport-months whose delay rate lies at least ``z_min`` deviations from the airport's mean.

    An airport's months are bounded by the calendar, so its statistics come
    from a window partitioned by airport.
    """
    monthly = (
        current.groupBy("airport", "year", "month")
        .agg(
            _sum_if("arr_flights", flights_and_delayed()).alias("flights"),
            _sum_if("arr_del15", flights_and_delayed()).alias("delayed"),
        )
        .where(F.col("flights").isNotNull() & (F.col("flights") != 0))
        .withColumn("delay_rate", F.col("delayed") / F.col("flights"))
    )
    w = Window.partitionBy("airport")
    stats = monthly.select(
        "airport",
        "year",
        "month",
        "delay_rate",
        F.count(F.lit(1)).over(w).alias("__n"),
        F.avg("delay_rate").over(w).alias("__mean"),
        F.stddev_pop("delay_rate").over(w).alias("__sd"),
    )
    z = (F.col("delay_rate") - F.col("__mean")) / F.col("__sd")
    return (
        stats.where((F.col("__n") >= min_months) & (F.col("__sd") > 0))
        .withColumn("z", z)
        .where(F.abs(F.col("z")) >= z_min)
        .select("airport", "year", "month", "delay_rate", "z")
    )


DELAY_ANOMALY_MONTHS_SQL = with_current("""
SELECT airport, year, month, delay_rate, z FROM (
  SELECT *, (delay_rate - avg(delay_rate) OVER w) / stddev_pop(delay_rate) OVER w AS z,
         count(*) OVER w AS n, stddev_pop(delay_rate) OVER w AS sd
  FROM (
    SELECT airport, year, month,
           sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL)
             / sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS delay_rate,
           sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS flights
    FROM cur GROUP BY airport, year, month
  ) WHERE flights IS NOT NULL AND flights <> 0
  WINDOW w AS (PARTITION BY airport)
) WHERE n >= 12 AND sd > 0 AND abs(z) >= 3
""")


def largest_delay_reports(current: DataFrame, k: int = 5) -> DataFrame:
    """The k current reports with the most total delay minutes (a top-k report)."""
    order = [F.col("arr_delay").desc(), *[F.col(c).asc() for c in ("year", "month", "carrier", "airport")]]
    top = current.where(F.col("arr_delay").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        "year",
        "month",
        "carrier",
        "airport",
        "carrier_name",
        "airport_name",
        "arr_flights",
        "arr_delay",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


LARGEST_DELAY_REPORTS_SQL = with_current("""
SELECT year, month, carrier, airport, carrier_name, airport_name, arr_flights, arr_delay,
       CAST(row_number() OVER (ORDER BY arr_delay DESC, year, month, carrier, airport) AS INT) AS rank
FROM cur WHERE arr_delay IS NOT NULL
ORDER BY arr_delay DESC, year, month, carrier, airport LIMIT 5
""")


def month_completeness(current: DataFrame) -> DataFrame:
    """Per data month: carrier-airport pairs reported, continuing, new and dropped since the prior month."""
    pairs = current.select("carrier", "airport", month_index().alias("mi")).distinct()
    now = pairs.withColumn("__now", F.lit(True))
    before = pairs.select("carrier", "airport", (F.col("mi") + 1).alias("mi")).withColumn("__before", F.lit(True))
    both = now.join(before, ["carrier", "airport", "mi"], "full")
    n, b = F.col("__now").isNotNull(), F.col("__before").isNotNull()
    counts = both.groupBy("mi").agg(
        F.count(F.when(n, 1)).alias("pairs"),
        F.count(F.when(n & b, 1)).alias("continuing"),
        F.count(F.when(n & ~b, 1)).alias("new_pairs"),
        F.count(F.when(~n & b, 1)).alias("dropped"),
    )
    return counts.where(F.col("pairs") > 0).select(
        F.floor(F.col("mi") / 12).cast("int").alias("year"),
        (F.col("mi") % 12 + 1).cast("int").alias("month"),
        "pairs",
        "continuing",
        "new_pairs",
        "dropped",
    )


MONTH_COMPLETENESS_SQL = with_current("""
WITH p AS (SELECT DISTINCT carrier, airport, year * 12 + month - 1 AS mi FROM cur),
b AS (SELECT carrier, airport, mi + 1 AS mi FROM p),
j AS (
  SELECT coalesce(p.mi, b.mi) AS mi, p.carrier IS NOT NULL AS n, b.carrier IS NOT NULL AS bb
  FROM p FULL JOIN b ON p.carrier = b.carrier AND p.airport = b.airport AND p.mi = b.mi
)
SELECT CAST(floor(mi / 12) AS INT) AS year, CAST(mi % 12 + 1 AS INT) AS month,
       count(*) FILTER (WHERE n) AS pairs, count(*) FILTER (WHERE n AND bb) AS continuing,
       count(*) FILTER (WHERE n AND NOT bb) AS new_pairs, count(*) FILTER (WHERE NOT n AND bb) AS dropped
FROM j GROUP BY mi HAVING count(*) FILTER (WHERE n) > 0
""")

