"""Nowcasts of monthly totals, periods of steady rates, and the star with airport versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tarmac import tasks
from tarmac.plans import airport_history, periods, revisions
from tarmac.sources import tables
from tarmac.sources.publish import write_table
from tests.conftest import data_dir

FIGURES = ["reports", "flights", "delayed", "delay_minutes"]


def test_nowcast_is_closer_than_the_first_totals(spark):
    found = tasks.month_total_nowcast(spark, data_dir("sf0.01")).toPandas().set_index(["year", "month"])
    final = tasks.monthly_total_revisions(spark, data_dir("sf0.01")).toPandas().sort_values("revision").groupby(["year", "month"]).last()
    both = found.join(final)
    assert len(both) == len(final) and (found >= 0).all(axis=None)
    for c in FIGURES:
        assert (both[f"est_{c}"] - both[c]).abs().mean() <= 0.9 * (both[f"first_{c}"] - both[c]).abs().mean()


def test_nowcast_uses_nothing_published_later(spark):
    reports, extracts = tables.delay_reports(spark, data_dir("sf0.001")), tables.report_extracts(spark, data_dir("sf0.001"))
    early = extracts.where("published_at < '2012-01-01'")
    rows = lambda listed: {(r.year, r.month): tuple(r) for r in revisions.month_total_nowcast(reports, listed).collect()}
    some, every = rows(early), rows(extracts)
    assert len(some) > 90
    # Months that came out by then; others of these extracts may come out earlier with all of them.
    assert all(every[month] == found for month, found in some.items())


def plain_periods(rates: list[float], least: int, penalty: float) -> list[tuple[int, int]]:
    """The cheapest of all cuts, tried one by one."""
    n = len(rates)
    noise = sum((a - b) ** 2 for a, b in zip(rates, rates[1:])) / max(n - 1, 1) / 2
    best = (math.inf, 0, ())
    for k in range(max(1, n // least)):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            runs = list(zip(edges, edges[1:]))
            if k and min(b - a for a, b in runs) < least:
                continue
            cost = sum(sum((r - np.mean(rates[a:b])) ** 2 for r in rates[a:b]) for a, b in runs) + len(runs) * penalty * math.log(n) * noise
            best = min(best, (round(cost, 10), k, cuts))
    edges = [0, *best[2], n]
    return list(zip(edges, edges[1:]))


def test_periods_are_the_cheapest_cut():
    rng = random.Random(9)
    for n in [1, 2, 5, 6, 9, 12, 14]:
        for _ in range(12):
            level = [rng.choice([0.1, 0.2, 0.5])] * (n // 2) + [rng.choice([0.1, 0.3])] * (n - n // 2)
            rates = [round(v + rng.choice([0, 0, 0.01, 0.05]), 2) for v in level]
            assert periods.steady_periods(np.array(rates), 3, 1.0) == plain_periods(rates, 3, 1.0), rates


def test_periods_cover_all_months(spark):
    rows = tasks.current_rows(spark, data_dir("sf0.001"))
    found = periods.delay_rate_periods(rows)
    months = rows.where("arr_flights is not null and arr_del15 is not null").groupBy("airport", "year", "month").agg(F.sum("arr_flights").alias("f")).where("f > 0")
    assert found.agg(F.sum("months")).first()[0] == months.count()


def test_renamed_airports_lose_no_reports(spark, scratch_dir):
    rows = tasks.current_rows(spark, data_dir("sf0.001")).cache()
    numbers = itertools.count()
    star = airport_history.history_star(rows, lambda df: write_table(df, f"{scratch_dir}/airport_history/{next(numbers)}"))
    named = star.airport.select("airport").distinct()
    assert star.flights.count() == rows.join(named, "airport", "left_semi").count()
    assert star.quarantine.count() == rows.join(named, "airport", "left_anti").count()
    assert star.flights.join(star.airport, star.flights.airport_id == star.airport.id).count() == star.flights.count()
    assert star.airport.count() > named.count()
