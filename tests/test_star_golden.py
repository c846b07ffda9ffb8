"""The star and the three reference reports on nine hand-checked rows.

The rows are made up for the test: a renamed carrier, a fractional measure, two
airports sharing a name, all-missing measures, a renamed airport whose later
row is lost (an airport keeps the attributes of its earliest month), and a gap
year for the named airport.
"""

from __future__ import annotations

import datetime as dt

import pytest
from tarmac.plans import star as star_plan
from tarmac.plans.current import CURRENT_COLUMNS
from tarmac.schemas import MEASURES

JFK = "New York, NY: John F. Kennedy International"
# year, month, carrier, carrier_name, airport, label, 15 measures (None for missing)
ROWS = [
    (2022, 1, "AA", "Alder Air", "JFK", JFK, [100.0, 10, 4.5, 1.5, 2, 0, 2, 1, 0, 300, 150, 30, 60, 0, 60]),
    (2022, 1, "BB", "Birch Air", "AAA", "Avon, OH: Municipal", [70.9, 5, 5, 0, 0, 0, 0, 0, 0, 50, 50, 0, 0, 0, 0]),
    (2022, 2, "BB", "Birch Air", "BBB", "Bexley, TX: Municipal", [60.0, 4, 0, 4, 0, 0, 0, 0, 1, 40, 0, 40, 0, 0, 0]),
    (2022, 2, "AA", "Alder Air", "CCC", "Cole/Dale, WA: Cole Regional", [None] * 15),
    (2021, 6, "AA", "Alder Air", "JFK", JFK, [90.0, 8, 3, 0, 2, 0, 3, 0, 0, 200, 80, 0, 40, 0, 80]),
    (2021, 5, "AA", "Alder Air", "CCC", "Cole/Dale, WA: Cole Field", [20.0, 2, 0, 2, 0, 0, 0, 0, 0, 500, 0, 500, 0, 0, 0]),
    (2020, 3, "AA", "Alder Airways", "JFK", JFK, [40.0, 4, 1, 1, 1, 0, 1, 9, 0, 100, 10, 10, 70, 0, 10]),
    (2019, 7, "BB", "Birch Air", "AAA", "Avon, OH: Municipal", [30.0, 2, 1, 0, 0, 1, 0, 0, 0, 30, 5, 0, 0, 25, 0]),
    (2018, 12, "AA", "Alder Airways", "JFK", JFK, [80.0, 12, 2, 0, 2, 0, 8, 2, 1, 400, 50, 0, 50, 0, 300]),
]


@pytest.fixture(scope="module")
def star(spark):
    stamp = dt.datetime(2023, 1, 1)
    data = [
        (y, m, c, cn, a, lab, *[None if v is None else float(v) for v in ms], 1, stamp)
        for y, m, c, cn, a, lab, ms in ROWS
    ]
    schema = (
        "year INT, month INT, carrier STRING, carrier_name STRING, airport STRING, airport_name STRING, "
        + ", ".join(f"{m} DOUBLE" for m in MEASURES)
        + ", extract_id BIGINT, published_at TIMESTAMP"
    )
    current = spark.createDataFrame(data, schema).select(*CURRENT_COLUMNS)
    return star_plan.build_star(current)


def rows(df, cols=None):
    return [tuple(r) for r in df.select(*(cols or df.columns)).orderBy(*(cols or df.columns)[:1]).collect()]


def test_carrier(star):
    assert rows(star.carrier) == [(1, "AA", "Alder Air"), (2, "AA", "Alder Airways"), (3, "BB", "Birch Air")]


def test_airport(star):
    assert rows(star.airport) == [
        (1, "AAA", "Municipal", "Avon", "OH"),
        (2, "BBB", "Municipal", "Bexley", "TX"),
        (3, "CCC", "Cole Field", "Cole/Dale", "WA"),
        (4, "JFK", "John F. Kennedy International", "New York", "NY"),
    ]


def test_date(star):
    got = [(i, d.isoformat(), y, m) for i, d, y, m in rows(star.date)]
    assert got == [
        (1, "2018-12-01", 2018, 12), (2, "2019-07-01", 2019, 7), (3, "2020-03-01", 2020, 3),
        (4, "2021-05-01", 2021, 5), (5, "2021-06-01", 2021, 6), (6, "2022-01-01", 2022, 1),
        (7, "2022-02-01", 2022, 2),
    ]


def test_flights(star):
    assert rows(star.flights) == [
        (1, 1, 2, 4, 80, 12, 2, 1, 400, 50, 0, 50, 0, 300),
        (2, 2, 3, 1, 30, 2, 0, 0, 30, 5, 0, 0, 25, 0),
        (3, 3, 2, 4, 40, 4, 9, 0, 100, 10, 10, 70, 0, 10),
        (4, 4, 1, 3, 20, 2, 0, 0, 500, 0, 500, 0, 0, 0),
        (5, 5, 1, 4, 90, 8, 0, 0, 200, 80, 0, 40, 0, 80),
        (6, 6, 1, 4, 100, 10, 1, 0, 300, 150, 30, 60, 0, 60),
        (7, 6, 3, 1, 70, 5, 0, 0, 50, 50, 0, 0, 0, 0),
        (8, 7, 3, 2, 60, 4, 0, 1, 40, 0, 40, 0, 0, 0),
    ]


def test_lost_rows_and_code_match(spark, star):
    lost = star_plan.lost_airport_rows(star.staged, star.airport)
    assert [(r.year, r.month, r.airport, r.dim_airport_name) for r in lost.collect()] == [
        (2022, 2, "CCC", "Cole Field")
    ]
    assert star.flights.count() + lost.count() == star.staged.count()
    code = star_plan.flights_fact(star.staged, star.carrier, star.airport, match=star_plan.MATCH_CODE)
    fact, dates = code
    assert fact.count() == 9 and dates.count() == 7
    assert sorted(r.id for r in fact.collect()) == list(range(1, 10))
