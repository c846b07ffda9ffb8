"""Laws of estimates, peer comparisons and change drivers over current rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac import tasks
from tarmac.plans import imputation, peers
from tarmac.schemas import REPORT_KEY, STAGED_MEASURES
from tests.conftest import data_dir


def test_estimates_beat_the_last_value(spark):
    rows = tasks.current_rows(spark, data_dir("sf0.01")).cache()
    found = imputation.missing_measure_estimates(rows).cache()
    assert found.count() == rows.count()
    bad = [F.coalesce(F.isnan(f"est_{m}") | (F.col(f"est_{m}") < 0), F.lit(True)) for m in STAGED_MEASURES]
    assert found.agg(*[F.count_if(b) for b in bad]).first() == (0,) * len(bad)
    earlier = Window.partitionBy("carrier", "airport").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.withColumns({f"last_{m}": F.last(m, ignorenulls=True).over(earlier) for m in STAGED_MEASURES}).join(found, REPORT_KEY)
    off = joined.agg(*[
        F.avg(F.when(F.col(f"last_{m}").isNotNull(), F.abs(F.col(m) - F.col(f"{kind}_{m}")))).alias(f"{kind}_{m}")
        for m in STAGED_MEASURES for kind in ("est", "last")
    ]).first()
    assert all(off[f"est_{m}"] <= off[f"last_{m}"] for m in STAGED_MEASURES)
    filled = imputation.fill_missing_measures(rows, found)
    assert filled.columns == rows.columns and filled.where(" or ".join(f"{m} is null" for m in STAGED_MEASURES)).count() == 0
    whole = rows.dropna(subset=STAGED_MEASURES)
    assert whole.exceptAll(filled).count() == 0


def test_a_report_never_estimates_itself(spark):
    rows = tasks.current_rows(spark, data_dir("sf0.001")).where("year >= 2022")
    some = F.crc32(F.concat_ws(" ", *REPORT_KEY).cast("binary")) % 997 == 0
    some_rows = rows.where(some).orderBy(*REPORT_KEY).limit(3).select(*REPORT_KEY).collect()
    before = imputation.missing_measure_estimates(rows).cache()
    for i, r in enumerate(some_rows):
        own = (F.col("year") == r.year) & (F.col("month") == r.month) & (F.col("carrier") == r.carrier) & (F.col("airport") == r.airport)
        changed = rows.withColumns({m: F.when(own, F.lit([None, 1e6, float("nan")][i]).cast("double")).otherwise(F.col(m)) for m in STAGED_MEASURES})
        assert imputation.missing_measure_estimates(changed).where(own).collect() == before.where(own).collect()


def test_equal_rates_give_a_ratio_of_one(spark):
    rows = tasks.current_rows(spark, data_dir("sf0.001")).withColumn("arr_del15", F.col("arr_flights") * (F.crc32(F.col("airport").cast("binary")) % 5) / 8)
    ratios = [r.delay_ratio for r in peers.carrier_peer_comparison(rows).collect()]
    assert len(ratios) > 50 and all(r is None or abs(r - 1) < 1e-9 for r in ratios)


def test_drivers_add_up_to_the_change(spark):
    rows = tasks.current_rows(spark, data_dir("sf0.001")).where("year <> 2010").cache()
    known = rows.where("arr_flights is not null and arr_del15 is not null").groupBy("year", "carrier", "airport")
    pairs = known.agg(F.sum("arr_flights").alias("f"), F.sum("arr_del15").alias("d")).where("f > 0")
    rate = {r.year: r.d / r.f for r in pairs.groupBy("year").agg(F.sum("f").alias("f"), F.sum("d").alias("d")).collect()}
    drivers = peers.delay_change_drivers(rows)
    change = {r.year: r.e for r in drivers.groupBy("year").agg(F.sum(F.col("performance_effect") + F.col("mix_effect")).alias("e")).collect()}
    assert set(change) == {y for y in rate if y - 1 in rate} and 2010 not in change and 2011 not in change
    assert all(abs(e - (rate[y] - rate[y - 1])) < 1e-12 for y, e in change.items())
