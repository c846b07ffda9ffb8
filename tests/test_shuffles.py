"""What jobs over large report tables shuffle, sort and compute again."""

from __future__ import annotations

import os
import uuid

import pytest

from tarmac import tasks
from tarmac.operators.latest import latest_per_key, partitions_in_memory
from tarmac.plans import airport_history, imputation, publishing, quality, star
from tarmac.sources import tables
from tests.conftest import data_dir


def plan(df) -> str:
    """The physical plan, the last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_merged_after_the_shuffle(spark):
    steps = plan(latest_per_key(spark.createDataFrame([(1, 1, 1.0)], "k INT, t INT, v DOUBLE"), ["k"], ["t"]))
    assert steps.rindex("Aggregate") < steps.index("Exchange")


def test_large_inputs_are_merged_in_partitions_that_fit_memory(spark):
    assert partitions_in_memory(spark.range(1_000)) is None
    assert partitions_in_memory(spark.range(5_000_000)) == 21
    assert partitions_in_memory(spark.range(1_000_000_000)) == 200
    steps = plan(latest_per_key(spark.createDataFrame([(1, 1, 1.0)], "k INT, t INT, v DOUBLE"), ["k"], ["t"], partitions=21))
    # Partitions asked for by number are not merged again.
    assert steps.count("Exchange") == 1 and ", 21), REPARTITION_BY_NUM" in steps


def test_estimates_are_not_gathered_by_half(spark):
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        steps = plan(imputation.missing_measure_estimates(tasks.current_rows(spark, data_dir("sf0.001"), lead=0)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert steps.count("hashpartitioning(half") == 1  # of the two means alone


def test_star_build_merges_reports_once(spark, scratch_dir):
    root = f"{scratch_dir}/merged-once-{uuid.uuid4().hex[:8]}"
    current = tasks.current_rows(spark, data_dir("sf0.001"), lead=0)
    build, _ = publishing.publish_star(current, root)
    assert spark.read.parquet(f"{root}/builds/{build}/current").count() == current.count()


def test_facts_are_numbered_with_one_shuffle_by_month(spark):
    steps = plan(tasks.flights_fact(spark, data_dir("sf0.001")))
    assert steps.count("hashpartitioning(date_id") == 1 and "rangepartitioning" not in steps


def test_partitions_of_facts_are_not_merged(spark):
    steps = plan(tasks.flights_fact(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in steps[steps.index("hashpartitioning(date_id"):].split("\n")[0]


def test_stored_reports_are_not_written_again(spark):
    current, written = tasks.current_rows(spark, data_dir("sf0.001"), lead=0), []

    def keep(df):
        written.append(set(df.columns))
        return df

    star.build_star(current, materialize=keep, numbered=False, stored=True)
    assert not [columns for columns in written if "arr_flights" in columns]
    written.clear()
    airport_history.history_star(current, keep)
    # Only quarantined reports keep their labels beside their measures.
    assert len([columns for columns in written if {"arr_flights", "airport_name"} <= columns]) == 1


def test_carriers_are_counted_where_an_airports_year_is_gathered(spark):
    steps = plan(tasks.airport_carrier_count(spark, data_dir("sf0.001")))
    assert steps.rindex("ObjectHashAggregate") < steps.index("Exchange")


def test_clean_and_quarantined_rows_have_tables_of_their_own(spark, scratch_dir):
    path, folder = f"{scratch_dir}/checked-{uuid.uuid4().hex[:8]}", data_dir("sf0.001")
    reports = tables.delay_reports(spark, folder)
    clean, quarantined = quality.raw_quality_quarantine(reports, tables.report_extracts(spark, folder), path)
    assert sorted(os.listdir(path)) == ["clean", "quarantined"]
    assert clean.count() + quarantined.count() == reports.count()


def test_repeated_rows_are_counted_after_the_shuffle(spark):
    steps = plan(tasks.duplicate_report_rows(spark, data_dir("sf0.001")))
    assert steps.rindex("Aggregate") < steps.index("Exchange")


@pytest.mark.parametrize(
    "job", ["cancellation_rate_model", "delay_rate_forecast", "airport_profile_clusters", "anomalous_report_detector"]
)
def test_scores_come_from_stored_features(spark, job):
    scores = getattr(tasks, job)(spark, data_dir("sf0.001"))
    assert not [f for f in scores.inputFiles() if "delay_reports" in f]
