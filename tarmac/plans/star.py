"""The star schema: staging, the carrier, airport and date dimensions, the flights fact.

Dimension ids are dense 1..n in a fixed order and the fact's ids are 1..N in
date order; none of them is assigned by gathering the rows in one task. Spark chooses how dimensions join the fact by their size at run time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import label_city, label_name, label_parses, label_state
from tarmac.functions.measures import clean_count
from tarmac.operators.keys import grouped_sequence_ids, sequence_ids, small_sequence_ids
from tarmac.plans.current import month_start
from tarmac.schemas import FACT_COLUMNS, FACT_MEASURES, STAGED_COLUMNS

MATCH_ATTRIBUTES = "attributes"
MATCH_CODE = "code"

# All that the airport lookup and the months that survive it read of staged rows.
MATCHED_COLUMNS = ["year", "month", "carrier", "airport", "airport_name", "city", "state"]


@dataclass
class Staged:
    """Staged rows and the current rows quarantined because their label does not parse."""

    rows: DataFrame
    quarantine: DataFrame


def stage_raw(current: DataFrame) -> Staged:
    """Drop the cause-count columns and unpack each label into name, city and state.

    Rows whose label is NULL, lacks ``': '``, or lacks ``', '`` before it are
    quarantined with reason ``bad_label``.
    """
    ok = label_parses("airport_name")
    rows = (
        current.where(ok)
        .withColumns(
            {
                "city": label_city("airport_name"),
                "state": label_state("airport_name"),
                "airport_name": label_name("airport_name"),
            }
        )
        .select(*STAGED_COLUMNS)
    )
    quarantine = current.where(~ok | F.col("airport_name").isNull()).withColumn("reason", F.lit("bad_label"))
    return Staged(rows, quarantine)


def carrier_dimension(staged: DataFrame) -> DataFrame:
    """One row per distinct (carrier, carrier_name), numbered by code then name, NULL names last.

    Carrier codes and names form a small set that does not grow with the data,
    so the numbering runs in one task over the distinct pairs.
    """
    pairs = staged.select("carrier", "carrier_name").distinct()
    return small_sequence_ids(pairs, ["carrier", "carrier_name"]).select(
        F.col("id").cast("int").alias("id"), "carrier", "carrier_name"
    )


def airport_dimension(staged: DataFrame) -> DataFrame:
    """One row per airport code with the attributes of its first staged row.

    The first row has the smallest (year, month), then the smallest carrier code.
    Codes are numbered 1..n in ascending order.
    """
    first = staged.groupBy("airport").agg(
        F.min(F.struct("year", "month", "carrier", "airport_name", "city", "state")).alias("f")
    )
    dims = first.select("airport", "f.airport_name", "f.city", "f.state")
    return sequence_ids(dims, ["airport"]).select(
        F.col("id").cast("int").alias("id"), "airport", "airport_name", "city", "state"
    )


def _airport_join(staged: DataFrame, airports: DataFrame, match: str) -> DataFrame:
    dim = airports.select(
        F.col("id").alias("airport_id"),
        F.col("airport").alias("_a"),
        F.col("airport_name").alias("_an"),
        F.col("city").alias("_ac"),
        F.col("state").alias("_as"),
    )
    cond = staged["airport"] == dim["_a"]
    if match == MATCH_ATTRIBUTES:
        cond = (
            cond
            & (staged["airport_name"] == dim["_an"])
            & (staged["city"] == dim["_ac"])
            & (staged["state"] == dim["_as"])
        )
    elif match != MATCH_CODE:
        raise ValueError(f"match must be '{MATCH_ATTRIBUTES}' or '{MATCH_CODE}', not {match!r}")
    return staged.join(dim, cond, "inner").drop("_a", "_an", "_ac", "_as")


def matched_rows(staged: DataFrame, airports: DataFrame, match: str = MATCH_ATTRIBUTES) -> DataFrame:
    """The staged rows that survive the airport lookup."""
    return _airport_join(staged, airports, match)


def date_dimension(matched: DataFrame) -> DataFrame:
    """The distinct months of ``matched`` rows, numbered 1..m in time order.

    Pass the rows that survive the airport lookup, so a month whose rows were all
    lost takes no id. Months are bounded by the calendar, so the numbering runs
    in one task over the distinct months.
    """
    months = matched.select("year", "month").distinct()
    return small_sequence_ids(months, ["year", "month"]).select(
        F.col("id").cast("int").alias("id"),
        month_start().alias("date"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )


@dataclass
class Star:
    carrier: DataFrame
    airport: DataFrame
    date: DataFrame
    flights: DataFrame
    staged: DataFrame
    quarantine: DataFrame


def flights_fact(
    staged: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    dates: DataFrame | None = None,
    match: str = MATCH_ATTRIBUTES,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    numbered: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Resolve carrier, airport and month keys, number rows in date order, clean measures.

    ``match='attributes'`` keeps a row only when its airport code, name, city and
    state equal its code's dimension row; ``match='code'`` matches the code alone.
    Returns the fact and the date dimension built over the kept rows (or
    ``dates`` when given). With ``numbered=False`` the fact has no ``id``, which saves a
    shuffle of all rows. ``materialize`` is applied to the number of kept rows of each month and
    carrier, a small table from which the months and the first id of each group come.
    """
    carrier_dim = carriers.select(
        F.col("id").alias("carrier_id"), F.col("carrier").alias("_c"), F.col("carrier_name").alias("_cn")
    )
    keyed = _airport_join(staged, airports, match)
    keyed = keyed.join(
        carrier_dim,
        keyed["carrier"].eqNullSafe(carrier_dim["_c"]) & keyed["carrier_name"].eqNullSafe(carrier_dim["_cn"]),
        "inner",
    )
    sizes = keyed.groupBy("year", "month", "carrier_id").agg(F.count(F.lit(1)).alias("n"))
    if materialize is not None:
        sizes = materialize(sizes)
    if dates is None:
        dates = date_dimension(sizes)
    date_dim = dates.select(F.col("id").alias("date_id"), F.col("year").alias("_y"), F.col("month").alias("_m"))
    same_month = (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m"))
    cleaned = keyed.join(date_dim, same_month, "inner").select(
        "date_id",
        "carrier_id",
        "airport_id",
        *[clean_count(src).alias(name) for name, src in FACT_MEASURES],
    )
    if not numbered:
        return cleaned.select(*FACT_COLUMNS[1:]), dates
    fact = grouped_sequence_ids(cleaned, ["date_id", "carrier_id"], ["airport_id"], sizes.join(date_dim, same_month)).select(
        F.col("id").cast("int").alias("id"), *FACT_COLUMNS[1:]
    )
    return fact, dates


def lost_airport_rows(staged: DataFrame, airports: DataFrame) -> DataFrame:
    """Staged rows whose (airport_name, city, state) differ from their code's dimension row."""
    dim = airports.select(
        F.col("airport").alias("_a"),
        F.col("airport_name").alias("dim_airport_name"),
        F.col("city").alias("_ac"),
        F.col("state").alias("_as"),
    )
    joined = staged.join(dim, staged["airport"] == dim["_a"], "inner")
    differs = (
        ~staged["airport_name"].eqNullSafe(dim["dim_airport_name"])
        | ~staged["city"].eqNullSafe(dim["_ac"])
        | ~staged["state"].eqNullSafe(dim["_as"])
    )
    return joined.where(differs).select(
        "year", "month", "carrier", "airport", "airport_name", "city", "state", "dim_airport_name"
    )


def build_star(
    current: DataFrame,
    match: str = MATCH_ATTRIBUTES,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    numbered: bool = True,
    stored: bool = False,
) -> Star:
    """Stage the current rows and derive the three dimensions and the fact.

    ``materialize`` is applied to the staged rows and to each dimension before
    they are reused, so later steps read them instead of recomputing the whole
    lineage (pass a function that writes a table and reads it back). Where ``current`` is ``stored``
    already, staged rows are derived from it and not written once more. ``numbered`` is passed on to ``flights_fact``.
    """
    keep = materialize or (lambda df: df)
    staged = stage_raw(current)
    rows = staged.rows if stored else keep(staged.rows)
    carriers = keep(carrier_dimension(rows))
    airports = keep(airport_dimension(rows))
    fact, dates = flights_fact(rows, carriers, airports, match=match, materialize=keep, numbered=numbered)
    return Star(carriers, airports, dates, fact, rows, staged.quarantine)
