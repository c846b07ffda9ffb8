"""Generic operators and column expressions against brute-force versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac import tasks
from tarmac.functions.labels import label_city, label_name, label_parses, label_state
from tarmac.functions.measures import clean_count, percent_change, round2, strict_argmax_label
from tarmac.operators.keys import sequence_ids
from tarmac.operators.latest import latest_per_key
from tarmac.operators.ranking import rank_within
from tests.conftest import data_dir


def test_sequence_ids_gapless_and_ordered(spark):
    rnd = random.Random(3)
    data = [(rnd.randint(0, 50), rnd.choice(["a", "b", None, "c"]), i) for i in range(2000)]
    df = spark.createDataFrame(data, "k INT, s STRING, u INT").repartition(7)
    got = sequence_ids(df, ["k", "s", "u"], num_partitions=5).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, 2001))
    by_id = sorted(got, key=lambda r: r.id)
    key = [(r.k, r.s is None, r.s or "", r.u) for r in by_id]
    assert key == sorted(key)


def test_rank_within_matches_window_rank(spark):
    rnd = random.Random(5)
    data = [(rnd.choice([1, 2, 3, None]), rnd.choice([None, round(rnd.random(), 1)])) for _ in range(500)]
    df = spark.createDataFrame(data, "g INT, v DOUBLE").withColumn("row", F.monotonically_increasing_id())
    got = {(r.row, r.rank) for r in rank_within(df, ["g"], [F.col("v").asc()], ["v"]).collect()}
    assert len(got) == 500
    expected = {
        (r.row, r.rank)
        for r in df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy("v"))).collect()
    }
    assert got == expected


def test_latest_per_key_brute_force(spark):
    # (key, version time, version id, name, value); copies of one version share value.
    data = [
        (1, 10, 1, "b", 1.0), (1, 10, 1, "a", 1.0), (1, 20, 2, None, 2.0), (1, 20, 2, "z", 2.0),
        (2, 5, 9, None, None), (2, 5, 9, None, None),
        (3, 7, 3, "x", 3.0), (3, 7, 4, "y", 4.0),
    ]
    df = spark.createDataFrame(data, "k INT, t INT, e INT, name STRING, v DOUBLE")
    got = {tuple(r) for r in latest_per_key(df, ["k"], ["t", "e"], ["name"]).collect()}
    assert got == {(1, 20, 2, "z", 2.0), (2, 5, 9, None, None), (3, 7, 4, "y", 4.0)}


def test_reports_read_only_their_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # else column lists are cut short
    spark.catalog.clearCache()  # else rows that an earlier test cached are read in place of the table
    scan = tasks.carrier_on_time_rate(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = [line.split("ReadSchema: struct<")[1] for line in scan.splitlines() if "ReadSchema" in line and "arr_flights" in line]
    assert {c.split(":")[0] for c in read[0].rstrip(">").split(",")} == {
        "year", "month", "carrier", "airport", "arr_flights", "arr_del15", "extract_id",
    }


@pytest.mark.parametrize(
    "label,parses,city,state,name",
    [
        ("New York, NY: John F. Kennedy International", True, "New York", "NY", "John F. Kennedy International"),
        ("A, B: C: D", True, "A", "B", "C"),
        ("A, B, C: D", True, "A", "B", "D"),
        ("Nowhere Field", False, None, None, None),
        ("City: Name", False, None, None, None),
        ("City, ST Name", False, None, None, None),
        ("Ciudad Réal, TZ: Aéropuerto  ", True, "Ciudad Réal", "TZ", "Aéropuerto  "),
    ],
)
def test_label_parsing(spark, label, parses, city, state, name):
    df = spark.createDataFrame([(label,)], "l STRING")
    r = df.select(label_parses("l").alias("p"), label_city("l"), label_state("l"), label_name("l")).first()
    assert r[0] is parses
    if parses:
        assert (r[1], r[2], r[3]) == (city, state, name)
        if label.count(", ") == 1 and label.count(": ") == 1:
            assert f"{r[1]}, {r[2]}: {r[3]}" == label


def test_null_label_does_not_parse(spark):
    df = spark.createDataFrame([(None,)], "l STRING")
    assert df.select(F.coalesce(label_parses("l"), F.lit(False))).first()[0] is False


def test_clean_count(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (None,), (12.0,)], "v DOUBLE")
    assert [r[0] for r in df.select(clean_count("v")).collect()] == [2, -2, 0, 0, 12]
    with pytest.raises(Exception):
        spark.createDataFrame([(3e9,)], "v DOUBLE").select(clean_count("v")).collect()


def test_strict_argmax_label(spark):
    df = spark.createDataFrame([(3, 1, 2), (3, 3, 1), (0, 0, 0), (1, None, 0)], "a INT, b INT, c INT")
    rule = strict_argmax_label([("A", "a"), ("B", "b"), ("C", "c")])
    assert [r[0] for r in df.select(rule).collect()] == ["A", None, None, None]


def test_percent_change_and_round(spark):
    df = spark.createDataFrame([(150.0, 100.0), (5.0, 0.0), (1.0, None), (100.01005, 100.0)], "c DOUBLE, p DOUBLE")
    got = [r[0] for r in df.select(round2(percent_change("c", "p"))).collect()]
    assert got[:3] == [50.0, None, None]
    assert math.isclose(got[3], 0.01)


def test_no_python_udf_in_plans(spark, capsys):
    from tarmac.plans import analytics

    df = spark.createDataFrame(
        [(2020, 1, "AA", "A1", 10.0, 1.0)],
        "year INT, month INT, carrier STRING, airport STRING, arr_flights DOUBLE, arr_del15 DOUBLE",
    )
    analytics.carrier_on_time_rate(df).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
