"""Carriers compared with others under the same conditions, and what drives the national delay rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import ratio
from tarmac.plans.analytics import flights_and_delayed
from tarmac.plans.star_sql import with_current


def carrier_peer_comparison(current: DataFrame) -> DataFrame:
    """Per carrier and year: delayed flights against those expected at its rivals' rates.

    A report's rivals are the other carriers at its airport in the same month. Their sums leave the
    carrier itself out instead of subtracting it, so they are exact. Reports whose rivals had no flights don't count.
    """
    # An airport has one report per carrier and month.
    month = Window.partitionBy("year", "month", "airport").orderBy("carrier")
    sides = [month.rowsBetween(Window.unboundedPreceding, -1), month.rowsBetween(1, Window.unboundedFollowing)]
    rivals = {
        name: sum((F.coalesce(F.sum(column).over(side), F.lit(0.0)) for side in sides), F.lit(0.0))
        for name, column in (("rival_flights", "arr_flights"), ("rival_delayed", "arr_del15"))
    }
    rated = current.where(flights_and_delayed()).withColumns(rivals).where("rival_flights <> 0")
    totals = rated.groupBy("carrier", "year").agg(
        F.sum("arr_flights").alias("flights"),
        F.sum("arr_del15").alias("delayed"),
        F.sum(F.col("arr_flights") * (F.col("rival_delayed") / F.col("rival_flights"))).alias("expected_delayed"),
    )
    return totals.withColumn("delay_ratio", ratio("delayed", "expected_delayed"))


CARRIER_PEER_COMPARISON_SQL = with_current("""
SELECT a.carrier, a.year, sum(a.arr_flights) AS flights, sum(a.arr_del15) AS delayed,
       sum(a.arr_flights * r.d / r.f) AS expected_delayed, sum(a.arr_del15) / nullif(sum(a.arr_flights * r.d / r.f), 0) AS delay_ratio
FROM (FROM cur WHERE arr_flights IS NOT NULL AND arr_del15 IS NOT NULL) a,
     LATERAL (SELECT sum(b.arr_flights) AS f, sum(b.arr_del15) AS d FROM cur b
              WHERE b.airport = a.airport AND b.year = a.year AND b.month = a.month AND b.carrier <> a.carrier
                AND b.arr_flights IS NOT NULL AND b.arr_del15 IS NOT NULL) r
WHERE r.f <> 0 GROUP BY a.carrier, a.year
""")


def delay_change_drivers(current: DataFrame) -> DataFrame:
    """How much every carrier at every airport moved the national delay rate from the year before.

    ``performance_effect`` is due to its own rate, ``mix_effect`` to its share of all flights. The effects of a year
    add up to the change of the national rate. A year counts if the year before has flights too.
    """
    pairs = (
        current.where(flights_and_delayed())
        .groupBy("year", "carrier", "airport")
        .agg(F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed"))
        .where("flights > 0")
    )
    # One row per year, by the calendar.
    years = pairs.groupBy("year").agg(F.sum("flights").alias("all_flights"), F.sum("delayed").alias("all_delayed"))
    years = years.select("year", "all_flights", (F.col("all_delayed") / F.col("all_flights")).alias("national"))
    both = years.join(years.select((F.col("year") + 1).alias("year"), F.col("all_flights").alias("all_before"), F.col("national").alias("national_before")), "year")
    now = pairs.withColumn("rate", F.col("delayed") / F.col("flights"))
    before = now.select((F.col("year") + 1).alias("year"), "carrier", "airport", F.col("flights").alias("prior_flights"), F.col("rate").alias("prior_rate"))
    joined = now.join(before, ["year", "carrier", "airport"], "full").join(both, "year")
    flights, prior = (F.coalesce(c, F.lit(0.0)) for c in ("flights", "prior_flights"))
    rate, prior_rate = F.coalesce("rate", "prior_rate"), F.coalesce("prior_rate", "rate")
    share, prior_share = flights / F.col("all_flights"), prior / F.col("all_before")
    return joined.select(
        "year", "carrier", "airport", flights.alias("flights"), prior.alias("prior_flights"),
        ((share + prior_share) / 2 * (rate - prior_rate)).alias("performance_effect"),
        ((share - prior_share) * ((rate + prior_rate) / 2 - (F.col("national") + F.col("national_before")) / 2)).alias("mix_effect"),
    )
