"""Networks of airports connected through carriers."""

from __future__ import annotations

from tarmac import tasks
from tarmac.plans.networks import carrier_airport_components
from tests.conftest import data_dir


def test_chains_of_carriers_connect_airports(spark):
    # Made-up codes: carriers 1 to 8 link a chain of nine airports from I down to A; carrier 9 stands apart.
    chain = [(2020, str(i), a) for i, pair in enumerate(zip("IHGFEDCB", "HGFEDCBA"), 1) for a in pair]
    rows = [*chain, (2020, "9", "X"), (2021, "9", "Y"), (2021, "1", "X"), (2020, None, "Z"), (2020, "9", None)]
    current = spark.createDataFrame(rows, "year int, carrier string, airport string")
    found = carrier_airport_components(current, lambda df: df.checkpoint(), year_to=2020).collect()
    assert {tuple(r) for r in found} == {*((a, "A", 9) for a in "ABCDEFGHI"), ("X", "X", 1)}
    found = carrier_airport_components(current, lambda df: df.checkpoint()).collect()
    assert {tuple(r) for r in found} == {(a, "A", 11) for a in "ABCDEFGHIXY"}
    assert carrier_airport_components(current.limit(0), lambda df: df.checkpoint()).isEmpty()


def test_every_airport_has_a_network(spark):
    found = tasks.carrier_airport_components(spark, data_dir("sf0.001"))
    assert found.count() == tasks.current_rows(spark, data_dir("sf0.001")).select("airport").distinct().count()
