"""Networks of airports that carriers connect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carrier_airport_components(
    current: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """``airport, component, component_airports`` for every airport with a carrier in the years given.

    Airports that one carrier reports on are connected, directly or through further
    carriers. ``component`` is the smallest airport code of the network, and
    ``component_airports`` counts its airports. Rows without a carrier or airport code
    connect nothing.

    Every round passes the smallest code known from airports to their carriers and back,
    until none changes. Only minima are taken, so a carrier may serve any number of
    airports. ``materialize`` stores each round's result, which cuts its lineage.
    """
    rows = current.where("carrier is not null and airport is not null")
    if year_from is not None:
        rows = rows.where(F.col("year") >= year_from)
    if year_to is not None:
        rows = rows.where(F.col("year") <= year_to)
    served = materialize(rows.select("carrier", "airport").distinct())
    found = served.select("airport", F.col("airport").alias("component")).distinct()
    smallest = F.min("component").alias("component")
    changed = True
    while changed:
        carriers = served.join(found, "airport").groupBy("carrier").agg(smallest)
        new = materialize(served.join(carriers, "carrier").groupBy("airport").agg(smallest))
        last = found.withColumnRenamed("component", "last")
        changed = not new.join(last, "airport").where("component <> last").isEmpty()
        found = new
    sizes = found.groupBy("component").agg(F.count("*").alias("component_airports"))
    return found.join(sizes, "component").select("airport", "component", "component_airports")
