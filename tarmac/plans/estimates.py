"""Approximate and sampled reports.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable aggregation buffers: each task summarises its rows and
only the small sketches cross the shuffle, so the cost stays flat however large
a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.measures import all_not_null, ratio, sum_or_zero
from tarmac.plans.analytics import _unpivot_causes
from tarmac.plans.star_sql import with_current
from tarmac.schemas import CAUSE_DELAYS, REPORT_KEY


def approx_distinct_airports(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct airport codes per carrier and year (HyperLogLog++, relative error ``rsd``)."""
    return current.groupBy("carrier", "year").agg(
        F.approx_count_distinct("airport", rsd).cast("long").alias("airports_est")
    )


APPROX_DISTINCT_AIRPORTS_SQL = with_current("""
SELECT carrier, year, count(DISTINCT airport) AS airports_est FROM cur GROUP BY carrier, year
""")


def approx_delay_rate_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: the median, 90th and 99th percentile of airport-month delay rates.

    Each estimate is a rate of the year whose rank lies within ``n / accuracy``
    of the exact rank.
    """
    ok = all_not_null(["arr_flights", "arr_del15"])
    monthly = (
        current.groupBy("airport", "year", "month")
        .agg(F.sum(F.when(ok, F.col("arr_flights"))).alias("f"), F.sum(F.when(ok, F.col("arr_del15"))).alias("d"))
        .where(F.col("f").isNotNull() & (F.col("f") != 0))
        .withColumn("rate", F.col("d") / F.col("f"))
    )
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    return monthly.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


APPROX_DELAY_RATE_QUANTILES_SQL = with_current("""
WITH m AS (
  SELECT airport, year, month,
         sum(arr_del15) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL)
           / sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS rate,
         sum(arr_flights) FILTER (WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) AS f
  FROM cur GROUP BY airport, year, month
)
SELECT year, count(*) AS n, quantile_disc(rate, 0.5) AS p50, quantile_disc(rate, 0.9) AS p90,
       quantile_disc(rate, 0.99) AS p99
FROM m WHERE f IS NOT NULL AND f <> 0 GROUP BY year
""")


def approx_top_airports(current: DataFrame, phi: float = 0.01) -> DataFrame:
    """Per year, the airports carrying at least ``phi`` of all arriving flights.

    Airport totals come from a partially aggregated sum, so the listed counts are
    exact (well inside the allowed error of 0.001 of the year's total).
    """
    per_airport = current.groupBy("year", "airport").agg(sum_or_zero("arr_flights").alias("flights_est"))
    # One row per year: bounded by the calendar, safe to broadcast.
    year_totals = per_airport.groupBy("year").agg(F.sum("flights_est").alias("__total"))
    return (
        per_airport.join(F.broadcast(year_totals), "year")
        .where(F.col("flights_est") >= phi * F.col("__total"))
        .select("year", "airport", "flights_est")
    )


APPROX_TOP_AIRPORTS_SQL = with_current("""
WITH a AS (SELECT year, airport, coalesce(sum(arr_flights), 0) AS flights_est FROM cur GROUP BY year, airport)
SELECT year, airport, flights_est FROM (SELECT *, sum(flights_est) OVER (PARTITION BY year) AS t FROM a)
WHERE flights_est >= 0.01 * t
""")


def sample_reports(reports: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """All raw rows of a random ``fraction`` of the report keys, chosen by a hash of the key.

    Every version of a chosen report is kept, so the sample can be merged like the whole,
    and the same seed always chooses the same reports.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *REPORT_KEY), F.lit(1_000_000))
    return reports.where(draw < int(fraction * 1_000_000))


def sampled_cause_shares(sample: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Each year's delay-cause shares estimated from current rows of a ``fraction`` of all reports.

    Returns per year and cause the sampled reports, the minutes scaled up by
    ``1 / fraction`` and the estimated share.
    """
    sums = sample.groupBy("year").agg(
        F.count(F.lit(1)).alias("sampled_reports"), *[sum_or_zero(c).alias(c) for c in CAUSE_DELAYS]
    )
    total = sum((F.col(c) for c in CAUSE_DELAYS), F.lit(0.0))
    long = _unpivot_causes(sums.withColumn("__total", total), ["year", "sampled_reports", "__total"])
    return long.select(
        "year",
        "cause",
        "sampled_reports",
        (F.col("minutes") / fraction).alias("minutes_est"),
        ratio("minutes", "__total").alias("share_est"),
    )
