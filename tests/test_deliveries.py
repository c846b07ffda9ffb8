"""Stored current rows under deliveries and withdrawals, and the star that follows them."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.plans import current, deliveries, star, star_refresh
from tarmac.schemas import FACT_MEASURES
from tarmac.sources import tables
from tests.conftest import data_dir
from tests.test_current_and_models import same


@pytest.fixture(scope="module")
def delivered(spark):
    """Raw rows of some airports and the list of extracts, as delivered."""
    reports = tables.delay_reports(spark, data_dir("sf0.001")).where("year >= 2020 and crc32(airport) % 3 = 0")
    return reports, tables.report_extracts(spark, data_dir("sf0.001"))


def named(tables_of_star) -> list:
    """The star with attributes in place of ids, and its three dimensions without ids."""
    s = tables_of_star
    measures = [name for name, _ in FACT_MEASURES]
    facts = s.flights.select("date_id", "carrier_id", "airport_id", *measures)
    for table, key in ((s.date, "date_id"), (s.carrier, "carrier_id"), (s.airport, "airport_id")):
        facts = facts.join(table.withColumnRenamed("id", key), key).drop(key)
    return [sorted(map(str, df.collect())) for df in (facts, s.carrier.drop("id"), s.airport.drop("id"), s.date.drop("id"))]


def test_withdrawal_laws(spark, scratch_dir, delivered):
    reports, extracts = delivered
    root = f"{scratch_dir}/deliveries-{uuid.uuid4().hex[:8]}"
    deliveries.deliver_extracts(reports, extracts.where("extract_id % 2 = 0"), root)
    deliveries.deliver_extracts(reports, extracts.where("extract_id % 2 = 1"), root)
    now = lambda: deliveries.current_table(spark, root).drop("period")
    first = current.current_reports(reports, extracts)
    assert same(now(), first)

    faulty = extracts.where("extract_id % 5 = 0")
    changed = deliveries.withdraw_extracts(spark, faulty, root)
    rest = current.current_reports(reports, extracts.join(faulty, "extract_id", "left_anti"))
    assert same(now(), rest)
    keys = ["year", "month", "carrier", "airport"]
    assert same(first.join(changed, keys, "left_anti"), rest.join(changed, keys, "left_anti"))
    assert {r.action for r in changed.select("action").distinct().collect()} == {"removed", "restored", "kept"}
    rows = sorted(map(str, changed.collect()))

    assert deliveries.withdraw_extracts(spark, faulty, root).count() == 0
    assert same(now(), rest)
    assert sorted(map(str, changed.collect())) == rows
    deliveries.deliver_extracts(reports, faulty, root)
    assert same(now(), first)


def test_refreshed_star_equals_a_full_build(spark, scratch_dir, delivered):
    reports, extracts = delivered
    folder = f"{scratch_dir}/refresh-{uuid.uuid4().hex[:8]}"
    source, root = f"{folder}/reports", f"{folder}/star"
    ids = {}

    def check() -> list[int]:
        done = star_refresh.refresh_star(spark, source, root)
        got = star_refresh.read_refreshed_star(spark, root)
        assert named(got) == named(star.build_star(deliveries.current_table(spark, source).drop("period")))
        for table, key in (("airport", ["airport"]), ("carrier", ["carrier", "carrier_name"])):
            for r in getattr(got, table).collect():
                assert ids.setdefault((table, *[r[k] for k in key]), r.id) == r.id
        facts = got.flights.agg(F.count("id"), F.countDistinct("id")).first()
        assert facts[0] == facts[1]
        return done.periods

    late = extracts.orderBy(F.desc("published_at")).limit(3)
    deliveries.deliver_extracts(reports, extracts.join(late, "extract_id", "left_anti"), source)
    every = check()
    deliveries.deliver_extracts(reports, late, source)
    assert 0 < len(check()) < len(every)
    assert star_refresh.refresh_star(spark, source, root).periods == []
    deliveries.withdraw_extracts(spark, extracts.where("extract_id % 4 = 0"), source)  # takes first reports of airports away
    check()
    deliveries.deliver_extracts(reports, extracts.where("extract_id % 4 = 0"), source)
    check()
