"""The stored current table, learned models and samples over current rows."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from tarmac import tasks
from tarmac.plans import analytics, current, estimates
from tarmac.schemas import MEASURES, RAW_SCHEMA
from tarmac.sources import tables
from tests.conftest import data_dir


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).count() == 0


def test_upsert_one_by_one_equals_all_at_once(spark, scratch_dir):
    reports, extracts = tables.delay_reports(spark, data_dir("sf0.001")), tables.report_extracts(spark, data_dir("sf0.001"))
    expected = current.current_reports(reports, extracts)
    root = f"{scratch_dir}/current-{uuid.uuid4().hex[:8]}"
    for part in (2, 0, 1, 1):  # out of order, and the last one twice
        stored = current.upsert_extracts(reports, extracts.where(F.col("extract_id") % 3 == part), root)
    assert same(stored, expected)


def made_up_rows(rnd: random.Random) -> list[tuple]:
    """Raw rows of few keys and extracts whose copies differ, in the measures above all."""
    values = [None, float("nan"), -1.0, 0.0, 2.5, 2.5]
    return [
        (2020, rnd.randint(1, 2), rnd.choice(["NA", "AA"]), rnd.choice([None, "b", "a "]), "ABC", rnd.choice([None, "x", "y"]),
         *[rnd.choice(values) for _ in MEASURES], rnd.randint(1, 4))
        for _ in range(300)
    ]


def test_current_rows_keep_the_smallest_copy_of_the_newest_version(spark):
    raw = made_up_rows(random.Random(4))
    day = {1: 5, 2: 9, 3: 9}  # extract 4 is not listed; 2 and 3 were published together
    listed = spark.createDataFrame(
        [(e, dt.datetime(2020, 3, d)) for e, d in day.items()], "extract_id long, published_at timestamp"
    )
    expected = {}
    for key in {(r[1], r[2]) for r in raw}:
        rows = [r for r in raw if (r[1], r[2]) == key and r[-1] in day]
        newest = [r for r in rows if r[-1] == max((day[x[-1]], x[-1]) for x in rows)[1]]
        order = lambda r: [(m is None, m != m, 0.0 if m is None or m != m else m) for m in r[6:-1]]
        names = [min((r[i] for r in newest if r[i] is not None), default=None) for i in (3, 5)]
        expected[key] = (*names, *min(newest, key=order)[6:])
    got = {(r.month, r.carrier): (r.carrier_name, r.airport_name, *[r[m] for m in MEASURES], r.extract_id)
           for r in current.current_reports(spark.createDataFrame(raw, RAW_SCHEMA), listed).collect()}
    assert str(got[(1, "NA")]) == str(expected[(1, "NA")])
    assert {k: str(v) for k, v in got.items()} == {k: str(v) for k, v in expected.items()}
    few = current.current_reports(spark.createDataFrame(raw, RAW_SCHEMA), listed).select("month", "carrier", "arr_del15")
    assert {(r.month, r.carrier): str(r.arr_del15) for r in few.collect()} == {k: str(v[3]) for k, v in expected.items()}


def test_rollup_of_no_reports_has_a_total(spark):
    rows = analytics.delay_rollup_carrier_year(tasks.current_rows(spark, data_dir("sf0.001")).where("false")).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, 0, None, None)]


def test_staged_and_quarantined_rows_are_all_current_rows(spark):
    rows = tasks.current_rows(spark, data_dir("sf0.001")).count()
    staged = tasks.stage_raw(spark, data_dir("sf0.001"))
    folder = staged.inputFiles()[0].rsplit("/", 2)[0]
    assert staged.count() + spark.read.parquet(f"{folder}/quarantine").count() == rows


def test_sampled_shares(spark):
    reports, extracts = tables.delay_reports(spark, data_dir("sf0.01")), tables.report_extracts(spark, data_dir("sf0.01"))
    sample = current.current_reports(estimates.sample_reports(reports, 0.3), extracts)
    whole = current.current_reports(reports, extracts)
    assert sample.exceptAll(whole).count() == 0
    assert abs(sample.count() / whole.count() - 0.3) < 0.02
    shares = estimates.sampled_cause_shares(sample, 0.3).groupBy("year").agg(F.sum("share_est").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in shares)
