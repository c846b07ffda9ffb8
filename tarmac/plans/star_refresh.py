"""Keep a published star up to date with a stored current table, without building it anew.

``refresh_star`` finds the data months that changed in the current table since the last refresh and
rewrites the facts of these months only. Members get lasting ids: once given to a carrier name
or an airport, an id never changes, is never used again, and comes back with its member. A month's id is
yyyymm, and a fact's id is packed from the ids of its month, carrier code and airport.

An airport's attributes are those of its first report. Where a late or withdrawn report changes them, the
facts of all months of that airport are matched again, as a full build would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.measures import clean_count
from tarmac.operators.keys import sequence_ids, small_sequence_ids
from tarmac.plans.current import month_start
from tarmac.plans.deliveries import current_table
from tarmac.plans.publishing import PublishedStar
from tarmac.plans.star import matched_rows, stage_raw
from tarmac.schemas import FACT_COLUMNS, FACT_MEASURES
from tarmac.sources.periods import commit_periods, markers, periods_of, read_periods, write_periods
from tarmac.sources.publish import new_build_id, write_table

ATTRIBUTES = ["airport_name", "city", "state"]
FIRST = "struct<year: int, month: int, carrier: string, airport_name: string, city: string, state: string>"
AIRPORTS = f"airport STRING, id BIGINT, first {FIRST}"
CARRIERS = "carrier STRING, carrier_name STRING, id BIGINT"
NAMES_USED = "carrier STRING, carrier_name STRING"
FACTS = "id BIGINT, carrier_id INT, airport_id INT, " + ", ".join(f"{name} INT" for name, _ in FACT_MEASURES)


@dataclass
class Refresh:
    """What a refresh did: months whose facts it rewrote, and members that it met for the first time."""

    periods: list[int]
    new_carriers: int
    new_airports: int


def _registry(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The newest committed version of a table of members."""
    last = markers(spark, root).where(F.col("table_name") == table).agg(F.max("build")).first()[0]
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{root}/{table}/build={last}")


def _next_id(registry: DataFrame) -> int:
    return (registry.agg(F.max("id")).first()[0] or 0) + 1


def _first_reports(staged: DataFrame) -> DataFrame:
    return staged.groupBy("airport").agg(F.min(F.struct("year", "month", "carrier", *ATTRIBUTES)).alias("fresh"))


def _airports(known: DataFrame, staged: DataFrame, everything: DataFrame, changed: list[int]) -> DataFrame:
    """``airport, id, first, moved`` of all airports ever met; ``first`` is NULL where no report is left.

    ``staged`` holds the changed months. A first report in another month still stands unless an earlier one came.
    """
    place = lambda c: F.struct(*[F.col(c)[x] for x in ("year", "month", "carrier")])
    both = known.join(_first_reports(staged), "airport", "full")
    in_changed = (F.col("first.year") * 100 + F.col("first.month")).isin(changed)
    newer = F.col("first").isNull() | (place("fresh") <= place("first"))
    both = both.withColumns({
        "next": F.when(F.col("fresh").isNotNull() & newer, F.col("fresh")).when(~in_changed, F.col("first")),
        "lost": F.coalesce(in_changed & (F.col("fresh").isNull() | ~newer), F.lit(False)),
    })
    lost = both.where("lost").select("airport")
    if not lost.isEmpty():  # their first report went, so the next one is looked up in all months
        found = _first_reports(stage_raw(everything.join(lost, "airport", "left_semi")).rows)
        both = both.drop("fresh").join(found, "airport", "left").withColumn("next", F.when(F.col("lost"), F.col("fresh")).otherwise(F.col("next")))
    moved = [~F.col("first")[a].eqNullSafe(F.col("next")[a]) for a in ATTRIBUTES]
    return both.select("airport", "id", F.col("next").alias("first"), (moved[0] | moved[1] | moved[2]).alias("moved"))


def refresh_star(spark: SparkSession, reports_root: str, root: str) -> Refresh:
    """Bring the star under ``root`` up to date with the current table under ``reports_root``.

    Safe to run again after a stop: what was not committed is done anew. Nothing happens if no month changed.
    """
    build = new_build_id()
    done = markers(spark, root).agg(F.max("build")).first()[0] or ""
    changed = [r.period for r in markers(spark, reports_root).where((F.col("table_name") == "current") & (F.col("build") > done)).select("period").distinct().collect()]
    if not changed:
        return Refresh([], 0, 0)
    current = current_table(spark, reports_root)
    staged = stage_raw(current.where(F.col("period").isin(changed))).rows
    known, names = _registry(spark, root, "airports", AIRPORTS), _registry(spark, root, "carriers", CARRIERS)

    met = write_table(_airports(known, staged, current, changed), f"{root}/airports_met/build={build}")
    new = sequence_ids(met.where("id is null").drop("id", "moved"), ["airport"], start=_next_id(known))
    columns = ["airport", "id", "first"]
    airports = write_table(met.where("id is not null").select(*columns).unionByName(new.select(*columns)), f"{root}/airports/build={build}")
    used = staged.select("year", "month", "carrier", "carrier_name").distinct()
    write_periods(used, root, "names_used", build)
    # The few names of carriers fit one task.
    pairs = used.select("carrier", "carrier_name").distinct().exceptAll(names.select("carrier", "carrier_name"))
    carriers = write_table(
        names.unionByName(small_sequence_ids(pairs, ["carrier", "carrier_name"], start=_next_id(names))), f"{root}/carriers/build={build}"
    )

    # Airports known before under other attributes are matched again in all of their months.
    moved = met.where("moved and id is not null").select("airport")
    rewritten = sorted({*changed, *periods_of(current.join(moved, "airport", "left_semi"))}) if not moved.isEmpty() else sorted(changed)
    rows = stage_raw(current.where(F.col("period").isin(rewritten))).rows
    write_periods(_facts(rows, airports, carriers), root, "flights", build)
    commit_periods(spark, root, build, {"flights": rewritten, "names_used": changed, "airports": [0], "carriers": [0]})
    return Refresh(rewritten, carriers.count() - names.count(), airports.count() - known.count())


def _facts(staged: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    dims = airports.where("first is not null").select("id", "airport", *[F.col("first")[a].alias(a) for a in ATTRIBUTES])
    codes = carriers.groupBy(F.col("carrier").alias("code")).agg(F.min("id").alias("code_id"))
    named = carriers.join(codes, F.col("carrier") == F.col("code")).select(
        F.col("id").alias("carrier_id"), "code", "code_id", F.col("carrier_name").alias("name")
    )
    keyed = matched_rows(staged, dims).join(named, (F.col("carrier") == F.col("code")) & F.col("carrier_name").eqNullSafe(F.col("name")))
    # 20 bits for yyyymm, 16 for the carrier code, 27 for the airport: one report has one id for ever.
    month = (F.col("year") * 100 + F.col("month")).cast("long")
    packed = F.shiftleft(F.shiftleft(month, 16) + F.col("code_id"), 27) + F.col("airport_id")
    return keyed.select(
        "year", "month", packed.alias("id"), *[F.col(c).cast("int").alias(c) for c in ("carrier_id", "airport_id")],
        *[clean_count(source).alias(name) for name, source in FACT_MEASURES],
    )


def read_refreshed_star(spark: SparkSession, root: str) -> PublishedStar:
    """The star as of the last refresh: the members in use, and the facts, whose files are parted by ``date_id``."""
    used = read_periods(spark, root, "names_used", NAMES_USED).select("carrier", "carrier_name").distinct()
    names = _registry(spark, root, "carriers", CARRIERS)
    carrier = names.join(used.toDF("c", "n"), (F.col("carrier") == F.col("c")) & F.col("carrier_name").eqNullSafe(F.col("n")), "left_semi")
    airports = _registry(spark, root, "airports", AIRPORTS).where("first is not null")
    flights = read_periods(spark, root, "flights", FACTS).withColumnRenamed("period", "date_id").select(*FACT_COLUMNS)
    date = flights.select(F.col("date_id").alias("id")).distinct().select(
        "id", F.floor(F.col("id") / 100).cast("int").alias("year"), (F.col("id") % 100).alias("month")
    )
    return PublishedStar(
        carrier.select(F.col("id").cast("int").alias("id"), "carrier", "carrier_name"),
        airports.select(F.col("id").cast("int").alias("id"), "airport", *[F.col("first")[a].alias(a) for a in ATTRIBUTES]),
        date.select("id", month_start().alias("date"), "year", "month"),
        flights,
    )
