"""Tables on top of the star: key metrics for every choice of filters, and an account of what reaches the star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import label_city, label_name, label_parses, label_state
from tarmac.functions.measures import clean_count, percent_change, round2, strict_argmax_label
from tarmac.plans.reports import CAUSE_LABELS
from tarmac.plans.star import Star
from tarmac.plans.star_sql import with_star
from tarmac.schemas import CAUSE_DELAYS, FACT_MEASURES
from tarmac.sources.publish import build_dir, commit_build, new_build_id, write_table

FILTERS = ["year", "carrier", "state"]
TOTALS = ["num_flights", "num_delay", "num_cancelled", "num_diverted", "total_delay_time"]


def dashboard_metrics(star: Star) -> DataFrame:
    """Metrics for every combination of year, carrier code and state that has flights, NULL standing for 'all'.

    The fact is read once and summed per airport name, since the busiest name of a wider choice can't be told from
    those of narrower ones. These sums are then added up for all eight kinds of choices.
    """
    dims = [
        star.date.select(F.col("id").alias("date_id"), "year"),
        star.carrier.select(F.col("id").alias("carrier_id"), "carrier"),
        star.airport.select(F.col("id").alias("airport_id"), "state", "airport_name"),
    ]
    facts = star.flights
    for dim in dims:
        facts = facts.join(dim, dim.columns[0])
    sums = [*TOTALS, *CAUSE_DELAYS]
    named = facts.groupBy(*FILTERS, "airport_name").agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in sums])
    # The name stays in every set, so each choice gets one row per airport name.
    choices = [[*(f for i, f in enumerate(FILTERS) if kinds >> i & 1), "airport_name"] for kinds in range(8)]
    chosen = named.groupingSets(choices, *FILTERS, "airport_name").agg(
        F.grouping_id().alias("kind"), *[F.sum(c).alias(c) for c in sums]
    )
    busiest = F.min(F.struct((-F.col("num_flights")).alias("flights"), "airport_name"))["airport_name"]
    metrics = chosen.groupBy("kind", *FILTERS).agg(*[F.sum(c).alias(c) for c in sums], busiest.alias("busiest_airport"))
    # The years of one choice of carrier and state.
    years = Window.partitionBy("kind", "carrier", "state").orderBy("year")
    change = round2(percent_change("total_delay_time", F.lag("total_delay_time").over(years)))
    return metrics.select(
        *FILTERS, *TOTALS, "busiest_airport",
        strict_argmax_label(list(zip(CAUSE_LABELS, CAUSE_DELAYS))).alias("dominant_cause"),
        F.when(F.col("year").isNotNull(), change).alias("delay_pct_change"),
    )


def publish_dashboard(metrics: DataFrame, root: str) -> DataFrame:
    """Write the dashboard table under ``root``, where it replaces the earlier one as a whole."""
    spark, build = metrics.sparkSession, new_build_id()
    table = write_table(metrics, f"{build_dir(root, build)}/dashboard")
    commit_build(spark, root, build, {"dashboard": table.count()})
    return table


# One SELECT per kind of choice; each metric is computed from the facts of the choice.
_CHOICES = [[f for i, f in enumerate(FILTERS) if kinds >> i & 1] for kinds in range(8)]


def _choice_sql(chosen: list[str]) -> str:
    columns = ", ".join(f if f in chosen else f"NULL AS {f}" for f in FILTERS)
    same = " AND ".join(["true", *(f"n.{f} = o.{f}" for f in chosen)])
    group = f"GROUP BY {', '.join(chosen)}" if chosen else "HAVING count(*) > 0"
    return f"""
SELECT {columns}, {", ".join(f"sum({c}) AS {c}" for c in TOTALS)},
       (SELECT airport_name FROM facts n WHERE {same} GROUP BY airport_name ORDER BY sum(num_flights) DESC, airport_name LIMIT 1) AS busiest_airport,
       {", ".join(f"sum({c}) AS {c}" for c in CAUSE_DELAYS)}
FROM facts o {group}"""


DASHBOARD_METRICS_SQL = with_star(f"""
WITH facts AS (
  SELECT d.year, c.carrier, a.state, a.airport_name, f.* EXCLUDE (id) FROM flights f
  JOIN date d ON d.id = date_id JOIN carrier c ON c.id = carrier_id JOIN airport a ON a.id = airport_id
), m AS ({" UNION ALL ".join(map(_choice_sql, _CHOICES))}),
p AS (SELECT *, lag(total_delay_time) OVER (PARTITION BY carrier, state, year IS NULL ORDER BY year) AS prev,
             greatest({", ".join(CAUSE_DELAYS)}) AS most FROM m)
SELECT {", ".join([*FILTERS, *TOTALS])}, busiest_airport,
       CASE WHEN len(list_filter([{", ".join(CAUSE_DELAYS)}], lambda v: v = most)) = 1
            THEN list_extract({CAUSE_LABELS}, list_position([{", ".join(CAUSE_DELAYS)}], most)) END AS dominant_cause,
       CASE WHEN year IS NOT NULL AND prev <> 0
            THEN round(CAST(CAST((total_delay_time - prev) / CAST(prev AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE END AS delay_pct_change
FROM p
""")


def _whole(c: str) -> Column:
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))


def star_source_reconcile(current: DataFrame, star: Star) -> DataFrame:
    """Per year and measure: what was reported, what reached the star, and where the rest went.

    ``reported`` equals ``quarantined`` (labels that don't parse), ``unmatched`` (dropped by the airport lookup),
    ``truncated`` (fractions) and ``in_star`` together. Only ``in_star`` is read from the fact, so a flaw in the
    star shows as a difference. ``missing_values`` counts reports without the measure.
    """
    dim = star.airport.select(F.col("airport").alias("code"), *[F.col(c).alias(f"dim_{c}") for c in ("airport_name", "city", "state")])
    label = F.col("airport_name")
    matches = label_name(label).eqNullSafe(F.col("dim_airport_name")) & label_city(label).eqNullSafe(F.col("dim_city")) & label_state(label).eqNullSafe(F.col("dim_state"))
    fate = F.when(~label_parses(label) | label.isNull(), "quarantined").when(matches, "kept").otherwise("unmatched")
    rows = current.join(dim, F.col("airport") == F.col("code"), "left").withColumn("fate", fate)

    def summed(value: Column, of: str | None = None) -> Column:
        return F.coalesce(F.sum(value if of is None else F.when(F.col("fate") == of, value)), F.lit(0.0))

    per_year = rows.groupBy("year").agg(*[
        F.struct(
            F.lit(name).alias("measure"),
            summed(_whole(source)).alias("reported"),
            summed(_whole(source), "quarantined").alias("quarantined"),
            summed(_whole(source), "unmatched").alias("unmatched"),
            summed(F.when(F.col("fate") == "kept", _whole(source) - clean_count(source))).alias("truncated"),
            F.count(F.when(F.col(source).isNull() | F.isnan(source), 1)).alias("missing_values"),
        ).alias(name)
        for name, source in FACT_MEASURES
    ])
    names = [name for name, _ in FACT_MEASURES]
    stored = star.flights.join(star.date.select(F.col("id").alias("date_id"), F.col("year").alias("star_year")), "date_id").groupBy("star_year")
    stored = stored.agg(*[F.sum(F.col(n).cast("long")).alias(f"star_{n}") for n in names])
    pairs = F.array(*[F.struct(F.col(n).alias("m"), F.coalesce(F.col(f"star_{n}"), F.lit(0)).alias("in_star")) for n in names])
    both = per_year.join(stored, F.col("year") == F.col("star_year"), "left").select("year", F.explode(pairs).alias("p"))
    return both.select("year", "p.m.measure", "p.m.reported", "p.m.quarantined", "p.m.unmatched", "p.m.truncated", "p.in_star", "p.m.missing_values")


STAR_SOURCE_RECONCILE_SQL = with_star("\nUNION ALL\n".join(
    f"""SELECT c.year, '{name}' AS measure, coalesce(sum(v), 0) AS reported, coalesce(sum(v) FILTER (WHERE s.year IS NULL), 0) AS quarantined,
       coalesce(sum(v) FILTER (WHERE s.year IS NOT NULL AND k.year IS NULL), 0) AS unmatched,
       coalesce(sum(v - trunc(v)) FILTER (WHERE k.year IS NOT NULL), 0) AS truncated,
       coalesce((SELECT sum({name}) FROM flights JOIN date d ON d.id = date_id WHERE d.year = c.year), 0) AS in_star,
       count(*) - count(v) AS missing_values
FROM (SELECT *, CASE WHEN NOT isnan({source}) THEN {source} END AS v FROM cur) c
LEFT JOIN staged s USING (year, month, carrier, airport) LEFT JOIN kept k USING (year, month, carrier, airport) GROUP BY c.year"""
    for name, source in FACT_MEASURES
))
