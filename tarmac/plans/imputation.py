"""Estimates of report measures from other reports, and current rows with their gaps filled.

No estimate uses a value of its own report, in any version, so an estimate can also be held
against what was reported.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.analytics import month_index
from tarmac.schemas import REPORT_KEY, STAGED_MEASURES


def _known(m: str) -> Column:
    """A measure where it holds a number, else NULL."""
    return F.when(~F.isnan(m), F.col(m))


def _median(rows: Column, m: str) -> Column:
    """The median of a measure over an array of reports; NULL without a value."""
    values = F.array_sort(F.filter(F.transform(rows, lambda r: r[m]), lambda v: v.isNotNull()))
    return F.transform(
        F.array(values), lambda v: F.when(F.size(v) > 0, (v[F.floor((F.size(v) - 1) / 2).cast("int")] + v[F.floor(F.size(v) / 2).cast("int")]) / 2)
    )[0]


def missing_measure_estimates(current: DataFrame) -> DataFrame:
    """``est_<measure>`` for the ten measures of the star, for every current row.

    The estimate is the median of the carrier's up to three reports before and after at the airport, and of those a
    year before and after. Without any, it is the median of neighbouring reports at the airport, by month and carrier.
    An airport with no other value takes the mean over the half of all airports that it doesn't belong to.
    """
    month = month_index().alias("at")
    half = F.pmod(F.crc32(F.col("airport").cast("binary")), F.lit(2)).alias("half")
    rows = current.select(*REPORT_KEY, month, half, *[_known(m).alias(m) for m in STAGED_MEASURES])
    # An airport's reports are bounded by carriers and months, so one parting serves both windows.
    rows = rows.repartition("airport").withColumn("r", F.struct(*STAGED_MEASURES))
    own = Window.partitionBy("carrier", "airport").orderBy("at")
    near = Window.partitionBy("airport").orderBy("at", "carrier")
    same_carrier = F.concat(
        *[F.collect_list("r").over(own.rowsBetween(a, b)) for a, b in ((-3, -1), (1, 3))],
        *[F.collect_list("r").over(own.rangeBetween(a, a)) for a in (-12, 12)],
    )
    # Reduced to medians before rows are sorted for the second window, which would carry all neighbours else.
    rows = rows.select(*REPORT_KEY, "half", "at", "r", same_carrier.alias("own"))
    rows = rows.select(*REPORT_KEY, "half", "at", "r", *[_median(F.col("own"), m).alias(f"own_{m}") for m in STAGED_MEASURES])
    found = rows.select(
        *REPORT_KEY,
        "half",
        *[f"own_{m}" for m in STAGED_MEASURES],
        F.concat(*[F.collect_list("r").over(near.rowsBetween(a, b)) for a, b in ((-6, -1), (1, 6))]).alias("near"),
    )
    means = current.select((1 - half).alias("half"), *[_known(m).alias(m) for m in STAGED_MEASURES]).groupBy("half")
    means = means.agg(*[F.round(F.avg(m), 2).alias(f"mean_{m}") for m in STAGED_MEASURES])
    estimates = [
        F.greatest(F.coalesce(F.col(f"own_{m}"), _median(F.col("near"), m), F.col(f"mean_{m}"), F.lit(0.0)), F.lit(0.0)).alias(f"est_{m}")
        for m in STAGED_MEASURES
    ]
    # Two rows: without the hint, a join by half would gather all reports in two tasks.
    return found.join(F.broadcast(means), "half", "left").select(*REPORT_KEY, *estimates)


def fill_missing_measures(current: DataFrame, estimates: DataFrame) -> DataFrame:
    """Current rows as delivered, with estimates where one of the ten measures is NULL or NaN.

    Complete rows need no estimate and stay out of the join.
    """
    complete = reduce(and_, [_known(m).isNotNull() for m in STAGED_MEASURES])
    filled = {m: F.coalesce(_known(m), F.col(f"est_{m}")) for m in STAGED_MEASURES}
    gaps = current.where(~complete).join(estimates, REPORT_KEY).withColumns(filled)
    return current.where(complete).unionByName(gaps.select(*current.columns))
