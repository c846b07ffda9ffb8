"""Approximate and learned jobs checked against exact values and their baselines."""

from __future__ import annotations

import math

from tarmac import tasks
from tarmac.plans import estimates
from tests.conftest import data_dir, duck


def test_approx_distinct_within_error(spark):
    sf = data_dir("sf0.01")
    got = {(r.carrier, r.year): r.airports_est for r in tasks.approx_distinct_airports(spark, sf).collect()}
    exact = duck("sf0.01").execute(estimates.APPROX_DISTINCT_AIRPORTS_SQL).fetchall()
    assert set(got) == {(c, y) for c, y, _ in exact}
    for c, y, n in exact:
        assert abs(got[(c, y)] - n) <= 0.05 * n
