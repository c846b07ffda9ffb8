"""A star whose airport dimension has one version per name in force.

Matching reports by their airport's first attributes loses all reports after a rename. Here
every report belongs to the version in force in its month, whatever its own label says.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import label_city, label_name, label_parses, label_state
from tarmac.functions.measures import clean_count
from tarmac.operators.keys import grouped_sequence_ids, sequence_ids
from tarmac.plans.current import month_start
from tarmac.plans.star import carrier_dimension, date_dimension
from tarmac.plans.star_sql import with_current
from tarmac.schemas import FACT_COLUMNS, FACT_MEASURES

ATTRIBUTES = ["airport_name", "city", "state"]


@dataclass
class HistoryStar:
    carrier: DataFrame
    airport: DataFrame
    date: DataFrame
    flights: DataFrame
    quarantine: DataFrame


def airport_versions(current: DataFrame) -> DataFrame:
    """``id, airport, airport_name, city, state, valid_from, valid_to``: an airport's runs of months with the same attributes.

    The attributes of a month are those of most of its reports, without spaces around the label; labels that don't
    parse and months without any other don't count.
    """
    label = F.trim("airport_name")
    parsed = current.where(label_parses(label)).select(
        "airport", month_start().alias("at"), label_name(label).alias("airport_name"), label_city(label).alias("city"), label_state(label).alias("state")
    )
    votes = parsed.groupBy("airport", "at", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    months = votes.groupBy("airport", "at").agg(F.min(F.struct((-F.col("n")).alias("votes"), *ATTRIBUTES)).alias("a"))
    history = Window.partitionBy("airport").orderBy("at")
    changed = months.select("airport", "at", *[F.col("a")[c].alias(c) for c in ATTRIBUTES])
    before = F.lag(F.struct(*ATTRIBUTES)).over(history)
    starts = changed.withColumn("before", before).where(~F.struct(*ATTRIBUTES).eqNullSafe(F.col("before")))
    versions = starts.select("airport", *ATTRIBUTES, F.col("at").alias("valid_from"), F.lead("at").over(history).alias("valid_to"))
    return sequence_ids(versions, ["airport", "valid_from"]).select(F.col("id").cast("int").alias("id"), *versions.columns)


def history_star(current: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> HistoryStar:
    """The star over all current rows, with airport versions; reports of codes without a version are quarantined.

    ``materialize`` writes a table and reads it back; it is applied to every table of the star.
    """
    airports = materialize(airport_versions(current))
    # A code's first version also holds for the months before it.
    first = F.row_number().over(Window.partitionBy("airport").orderBy("valid_from")) == 1
    spans = airports.select(
        F.col("id").alias("airport_id"), F.col("airport").alias("code"), F.when(~first, F.col("valid_from")).alias("since"), F.col("valid_to").alias("until")
    )
    in_force = (F.col("since").isNull() | (month_start() >= F.col("since"))) & (F.col("until").isNull() | (month_start() < F.col("until")))
    # Versions follow each other without a gap, so reports without one are those of codes that have none.
    lost = current.join(spans, F.col("airport") == F.col("code"), "left_anti").withColumn("reason", F.lit("airport without a name"))
    rows = materialize(current.join(spans, (F.col("airport") == F.col("code")) & in_force).select(
        "year", "month", "carrier", "carrier_name", "airport_id", *[source for _, source in FACT_MEASURES]
    ))
    carriers, dates = materialize(carrier_dimension(rows)), materialize(date_dimension(rows))
    names = carriers.select(F.col("id").alias("carrier_id"), F.col("carrier").alias("c"), F.col("carrier_name").alias("n"))
    months = dates.select(F.col("id").alias("date_id"), F.col("year").alias("y"), F.col("month").alias("m"))
    keyed = rows.join(names, (F.col("carrier") == F.col("c")) & F.col("carrier_name").eqNullSafe(F.col("n"))).join(
        months, (F.col("year") == F.col("y")) & (F.col("month") == F.col("m"))
    )
    facts = keyed.select("date_id", "carrier_id", "airport_id", *[clean_count(source).alias(name) for name, source in FACT_MEASURES])
    groups = ["date_id", "carrier_id"]
    sizes = facts.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    numbered = grouped_sequence_ids(facts, groups, ["airport_id"], sizes).withColumn("id", F.col("id").cast("int"))
    return HistoryStar(carriers, airports, dates, materialize(numbered.select(*FACT_COLUMNS)), materialize(lost))


def version_totals(star: HistoryStar) -> DataFrame:
    """The airport versions with the number of reports and flights of each."""
    totals = star.flights.groupBy(F.col("airport_id").alias("id")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum(F.col("num_flights").cast("long")).alias("num_flights")
    )
    return star.airport.join(totals, "id", "left").na.fill(0, ["reports", "num_flights"])


# A version starts where a month's most frequent attributes differ from those of the month before.
AIRPORT_HISTORY_STAR_SQL = with_current("""
WITH p AS (
  SELECT airport, make_date(year, month, 1) AS mon, trim(airport_name, ' ') AS l FROM cur
), v AS (
  SELECT airport, mon, split_part(l, ': ', 2) AS airport_name, split_part(split_part(l, ': ', 1), ', ', 1) AS city,
         split_part(split_part(l, ': ', 1), ', ', 2) AS state
  FROM p WHERE strpos(l, ': ') > 0 AND strpos(split_part(l, ': ', 1), ', ') > 0
), m AS (
  SELECT airport, mon, airport_name, city, state FROM v GROUP BY airport, mon, airport_name, city, state
  QUALIFY row_number() OVER (PARTITION BY airport, mon ORDER BY count(*) DESC, airport_name, city, state) = 1
), s AS (
  SELECT * FROM m QUALIFY (airport_name, city, state) IS DISTINCT FROM lag((airport_name, city, state)) OVER (PARTITION BY airport ORDER BY mon)
), a AS (
  SELECT CAST(row_number() OVER (ORDER BY airport, mon) AS INT) AS id, airport, airport_name, city, state, mon AS valid_from,
         lead(mon) OVER (PARTITION BY airport ORDER BY mon) AS valid_to
  FROM s
)
SELECT a.*, count(c.airport) AS reports, coalesce(sum(CAST(trunc(CASE WHEN NOT isnan(c.arr_flights) THEN c.arr_flights END) AS BIGINT)), 0) AS num_flights
FROM a LEFT JOIN cur c ON c.airport = a.airport AND a.valid_from = coalesce(
  (SELECT max(b.valid_from) FROM a b WHERE b.airport = c.airport AND b.valid_from <= make_date(c.year, c.month, 1)),
  (SELECT min(b.valid_from) FROM a b WHERE b.airport = c.airport))
GROUP BY ALL
""")
