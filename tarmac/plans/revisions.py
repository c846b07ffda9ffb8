"""How national monthly totals changed from one extract to the next.

Every delivery of a report is turned into what it changes: its figures less those of the version
that it replaces. The totals as of any extract are then a running sum of these changes, so no
past state is ever merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.measures import ratio
from tarmac.operators.latest import copy_order
from tarmac.plans.analytics import month_index
from tarmac.plans.current import VERSION, listed_reports
from tarmac.plans.ingest import publication_order
from tarmac.schemas import MEASURES, REPORT_KEY

FIGURES = {"flights": "arr_flights", "delayed": "arr_del15", "delay_minutes": "arr_delay"}


def monthly_total_revisions(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per data month and extract that delivers a row of it, with the month's totals once it was merged.

    NULLs count as nothing; while a current report holds NaN, so does the total. Figures are summed as decimals, so
    that what was added and taken away again leaves no trace.
    """
    # Parted by report once, for both the copies of an extract and the versions of a report.
    listed = listed_reports(reports, extracts).repartition(*REPORT_KEY)
    versions = listed.groupBy(*REPORT_KEY, *VERSION).agg(F.min(F.struct(*copy_order(MEASURES))).alias("m"))
    parts = {}
    for name, column in FIGURES.items():
        value = F.col("m")[column]
        parts[name] = F.when(F.isnan(value), 0).otherwise(F.coalesce(value, F.lit(0.0))).cast("decimal(28,8)")
        parts[f"{name}_nan"] = F.coalesce(F.isnan(value), F.lit(False)).cast("int")
    before = Window.partitionBy(*REPORT_KEY).orderBy(*VERSION)
    valued = versions.select(*REPORT_KEY, *VERSION, F.lit(1).alias("reports"), *[v.alias(k) for k, v in parts.items()])
    changes = valued.select(
        "year", "month", *VERSION, *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("reports", *parts)]
    )
    by_extract = changes.groupBy("year", "month", *VERSION).agg(*[F.sum(c).alias(c) for c in ("reports", *parts)])
    # One month's window holds a row per extract that touches it.
    order = Window.partitionBy("year", "month").orderBy(*VERSION)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: F.when(F.sum(f"{name}_nan").over(so_far) > 0, float("nan")).otherwise(F.sum(name).over(so_far).cast("double")) for name in FIGURES
    }
    return by_extract.select(
        "year", "month", "extract_id", "published_at", F.row_number().over(order).alias("revision"),
        F.sum("reports").over(so_far).alias("reports"), *[v.alias(k) for k, v in totals.items()],
    )


# The totals of every month merged anew as of each of its extracts.
MONTHLY_TOTAL_REVISIONS_SQL = f"""
WITH v AS (
  SELECT d.*, e.published_at FROM delay_reports d JOIN report_extracts e USING (extract_id)
  QUALIFY row_number() OVER (PARTITION BY {", ".join(REPORT_KEY)}, extract_id ORDER BY {", ".join(MEASURES)}) = 1
), x AS (SELECT DISTINCT year, month, extract_id, published_at FROM v),
standing AS (
  SELECT x.year, x.month, x.extract_id, x.published_at, v.arr_flights, v.arr_del15, v.arr_delay
  FROM x JOIN v ON v.year = x.year AND v.month = x.month AND (v.published_at, v.extract_id) <= (x.published_at, x.extract_id)
  QUALIFY row_number() OVER (PARTITION BY x.year, x.month, x.extract_id, v.carrier, v.airport
                             ORDER BY v.published_at DESC, v.extract_id DESC) = 1
)
SELECT year, month, extract_id, published_at,
       row_number() OVER (PARTITION BY year, month ORDER BY published_at, extract_id) AS revision, count(*) AS reports,
       coalesce(sum(arr_flights), 0) AS flights, coalesce(sum(arr_del15), 0) AS delayed, coalesce(sum(arr_delay), 0) AS delay_minutes
FROM standing GROUP BY year, month, extract_id, published_at
"""


def missing_at_first(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """``year, month, missing_<figure>``: last month's figures of the reports that a month lacked when it came out.

    ``reports`` and ``extracts`` carry the extract's place in publication order as ``seq``. A report counts as
    lacking if its carrier had one at the airport for the month before. Only extracts up to the month's first are used.
    """
    values = F.struct(*[F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).alias(name) for name, c in FIGURES.items()])
    at = month_index().alias("at")
    first = reports.join(extracts, "extract_id").groupBy(at, "carrier", "airport").agg(F.min(F.struct("seq", values.alias("v"))).alias("f"))
    known = first.select("at", "carrier", "airport", "f.seq", "f.v")
    out = known.groupBy("at").agg(F.min("seq").alias("out"))
    before = known.select((F.col("at") + 1).alias("at"), "carrier", "airport", F.col("seq").alias("seq_before"), "v")
    pairs = before.join(known.drop("v"), ["at", "carrier", "airport"], "left").join(out, "at")
    lacking = pairs.where("seq_before <= out and (seq is null or seq > out)")
    sums = lacking.groupBy("at").agg(F.count(F.lit(1)).cast("double").alias("missing_reports"), *[F.sum(f"v.{c}").alias(f"missing_{c}") for c in FIGURES])
    return sums.select(F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"), *sums.columns[1:])


def month_total_nowcast(reports: DataFrame, extracts: DataFrame, max_age: int = 48) -> DataFrame:
    """Each month's totals when it was first published, with estimates of what they will be in the end.

    A new month lacks the reports that come late. What these may hold is told by the same carriers and airports a
    month earlier, and how much of that arrives at every age, up to ``max_age`` extracts later, is learned from the months that
    had reached the age when the month came out. Nothing published later is used. Where there is nothing to learn
    from yet, the first totals are the estimates.
    """
    figures = ["reports", *FIGURES]
    base = [f"missing_{c}" for c in figures]
    order = publication_order(extracts).select("extract_id", "seq")
    months = Window.partitionBy("year", "month").orderBy("revision")
    known = monthly_total_revisions(reports, extracts).join(order, "extract_id")
    known = known.select("year", "month", "revision", "seq", *[F.nanvl(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in figures])
    changes = known.select(
        "year", "month", F.min("seq").over(months).alias("out"), "seq", *[(F.col(c) - F.coalesce(F.lag(c).over(months), F.lit(0.0))).alias(c) for c in figures]
    )
    first = changes.where("seq = out").select("year", "month", "out", *[F.col(c).alias(f"first_{c}") for c in figures])
    first = first.join(missing_at_first(reports, order), ["year", "month"], "left").na.fill(0.0, base)
    # One row per month and age, without changes where no extract touched the month: both are bounded by the calendar.
    grid = first.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(max_age))))
    later = changes.select("year", "month", (F.col("seq") - F.col("out")).cast("int").alias("age"), *figures)
    grid = grid.join(later, ["year", "month", "age"], "left").na.fill(0.0, figures)
    # Every month tells its change at an age once it is that old, and asks for those told so far when it comes out.
    nobody = [F.lit(None).cast("int").alias(c) for c in ("year", "month")]
    tells = grid.select("age", (F.col("out") + F.col("age")).alias("at"), *figures, *base, *nobody)
    asks = grid.select("age", F.col("out").alias("at"), *[F.lit(0.0).alias(c) for c in (*figures, *base)], "year", "month")
    so_far = Window.partitionBy("age").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    shares = tells.unionByName(asks).select("year", "month", *[ratio(F.sum(c).over(so_far), F.sum(f"missing_{c}").over(so_far)).alias(c) for c in figures])
    arrives = shares.where("year is not null").groupBy("year", "month").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in figures])
    return first.join(arrives, ["year", "month"]).select(
        "year", "month", F.col("first_reports").cast("long").alias("first_reports"), *[f"first_{c}" for c in FIGURES],
        *[F.greatest(F.col(f"first_{c}") + F.col(f"missing_{c}") * F.col(c), F.lit(0.0)).alias(f"est_{c}") for c in figures],
    )
