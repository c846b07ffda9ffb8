"""Publishing, CSV export and warehouse load, the CSV extract reader and resumable ingest."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac import tasks
from tarmac.plans import ingest, publishing
from tarmac.schemas import RAW_COLUMNS
from tarmac.sources import tables
from tarmac.sources.extract_csv import read_extract_csv
from tests.conftest import data_dir


def fresh(scratch_dir: str, name: str) -> str:
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex[:8]}")


def test_publish_export_load_round_trip(spark, scratch_dir):
    root = fresh(scratch_dir, "star")
    current = tasks.current_rows(spark, data_dir("sf0.001"))
    _, counts = publishing.publish_star(current, root)
    counts = dict(counts.collect())
    star = publishing.read_star(spark, root)
    assert counts["flights"] == star.flights.count()
    staged = star.flights.count() + counts["lost_rows"]
    assert staged + counts["quarantine"] == current.count()
    for t in ["carrier", "airport", "date", "flights"]:
        ids = sorted(r.id for r in getattr(star, t).select("id").collect())
        assert ids == list(range(1, len(ids) + 1))
    csv_dir = os.path.join(root, "csv")
    exported = dict(publishing.export_staging_csv(star, csv_dir).collect())
    assert exported == {
        "flights.csv": counts["flights"], "carriers.csv": counts["carrier"],
        "airports.csv": counts["airport"], "date.csv": counts["date"],
    }
    assert dict(publishing.export_staging_csv(star, csv_dir).collect()) == exported  # again, in place of the first
    csv_dir = publishing.latest_export(spark, csv_dir)
    wh = os.path.join(root, "warehouse")
    db = "wh_" + uuid.uuid4().hex[:8]
    first = {r.table_name: r for r in publishing.load_warehouse(spark, csv_dir, db, wh, "run1").collect()}
    for t, r in first.items():
        assert r.total_rows == r.loaded_rows
    second = {r.table_name: r for r in publishing.load_warehouse(spark, csv_dir, db, wh, "run2").collect()}
    for t, r in second.items():
        assert r.total_rows == 2 * first[t].loaded_rows
    loaded = spark.table(f"`{db}`.`airport`").select("airport", "airport_name", "city", "state")
    too_wide = (
        (F.char_length("airport") > 10) | (F.char_length("airport_name") > 100)
        | (F.char_length("city") > 100) | (F.char_length("state") > 10)
    )
    assert first["airport"].rejected_rows == star.airport.where(too_wide).count()
    kept = star.airport.where(~too_wide).select("airport", "airport_name", "city", "state")
    assert sorted(loaded.distinct().collect()) == sorted(kept.collect())


def test_extract_csv_reader(spark, scratch_dir):
    folder = fresh(scratch_dir, "csv")
    os.makedirs(folder)
    header = ",".join(RAW_COLUMNS)
    # Rows made up for the test: code NA, a quoted label with a comma, numeric NULL tokens.
    good = [
        '2020,1,NA,"Northaven Air",ABC,"Town, ST: Field, ""Main""",10,NA,,NaN,null,0,0,1,0,5,1,1,1,1,1,7',
        "2020,2,B7,,XYZ,,1.5,0,0,0,0,0,0,0,0,0,0,0,0,0,0,7",
    ]
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header + "\n" + "\n".join(good) + "\n")
    rows = read_extract_csv(spark, folder).orderBy("month").collect()
    assert rows[0].carrier == "NA" and rows[0].airport_name == 'Town, ST: Field, "Main"'
    assert rows[0].arr_del15 is None and rows[0].carrier_ct is None and rows[0].weather_ct is None
    assert rows[1].carrier_name is None and rows[1].arr_flights == 1.5
    bad = fresh(scratch_dir, "csv")
    os.makedirs(bad)
    with open(os.path.join(bad, "b.csv"), "w") as f:
        f.write(header + "\n" + good[1].replace("1.5", "1.5x") + "\n")
    with pytest.raises(Exception, match="arr_flights"):
        read_extract_csv(spark, bad).collect()
    missing = fresh(scratch_dir, "csv")
    os.makedirs(missing)
    with open(os.path.join(missing, "c.csv"), "w") as f:
        f.write(header.replace("weather_ct,", "") + "\n")
    with pytest.raises(ValueError, match="c.csv.*weather_ct"):
        read_extract_csv(spark, missing)


def test_extract_files_are_read_by_their_own_headers(spark, scratch_dir):
    folder = fresh(scratch_dir, "csv")
    os.makedirs(f"{folder}/batch=a b")
    # Made-up rows: the same report under three headers.
    values = dict(zip(RAW_COLUMNS, ["2020", "1", "AA", "Air", "ABC", '"T, ST: N"', *map(str, range(15)), "7"]))
    headers = [RAW_COLUMNS, RAW_COLUMNS[::-1], ["note", *RAW_COLUMNS[3:], "note", *RAW_COLUMNS[:3], ""]]
    for i, header in enumerate(headers):
        with open(f"{folder}/batch=a b/{i}.csv", "w", encoding="utf-8-sig" if i == 1 else "utf-8") as f:
            f.write(",".join(header) + "\n" + ",".join(values.get(c, "x") for c in header) + "\n")
    rows = read_extract_csv(spark, folder)
    assert rows.columns == RAW_COLUMNS
    assert [tuple(r) for r in rows.collect()] == [(2020, 1, "AA", "Air", "ABC", "T, ST: N", *map(float, range(15)), 7)] * 3


def test_audit_counts_violations(spark):
    carrier = spark.createDataFrame([(1, "AA", "x" * 101), (1, "BB", None), (None, "C" * 11, "ok")], "id int, carrier string, carrier_name string")
    airport = spark.createDataFrame([(1, "A", "n", "c", "s" * 11)], "id int, airport string, airport_name string, city string, state string")
    found = {r.rule: r.violations for r in publishing.constraint_audit(carrier, airport).collect()}
    assert len(found) == 10
    assert {k: v for k, v in found.items() if v} == {
        "carrier.id null": 1, "carrier.id duplicate": 2, "carrier.carrier>10": 1, "carrier.carrier_name>100": 1, "airport.state>10": 1,
    }


def test_preview_takes_a_few_rows(spark):
    raw = tables.delay_reports(spark, data_dir("sf0.001"))
    rows = tasks.preview_rows(spark, data_dir("sf0.001"))
    assert 0 < rows.count() <= 5 and rows.columns == raw.columns and rows.exceptAll(raw).count() == 0


def test_ingest_resume_equals_one_run(spark, scratch_dir):
    sf = data_dir("sf0.001")
    reports, extracts = tables.delay_reports(spark, sf), tables.report_extracts(spark, sf)
    one = fresh(scratch_dir, "hist")
    ingest.ingest_extracts(reports, extracts, one, batch_size=100)
    two = fresh(scratch_dir, "hist")
    assert ingest.ingest_extracts(reports, extracts, two, batch_size=100, max_batches=1) == 1
    assert ingest.ingest_extracts(reports, extracts, two, batch_size=100) == 2
    assert ingest.ingest_extracts(reports, extracts, two, batch_size=100) == 0
    a = ingest.read_history(spark, one).select(*RAW_COLUMNS)
    b = ingest.read_history(spark, two).select(*RAW_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    listed = reports.join(extracts.select("extract_id"), "extract_id", "left_semi")
    assert b.count() == listed.count()
