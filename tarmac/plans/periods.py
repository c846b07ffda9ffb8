"""Periods of steady delay rate in the history of each airport."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.analytics import flights_and_delayed
from tarmac.plans.current import month_start


def steady_periods(rates: np.ndarray, min_months: int, penalty: float) -> list[tuple[int, int]]:
    """The cheapest cut of ``rates`` into runs ``(start, end)`` of ``min_months`` or more, or one run if there are fewer.

    A cut costs the squared differences from each run's mean, and for every run ``penalty * ln(n) * noise``, where
    noise is half the mean squared difference of neighbouring rates. Of equal costs, fewer runs and then the earlier
    first cut win; costs that differ by rounding errors only count as equal.
    """
    n = len(rates)
    if n < 2 * min_months:
        return [(0, n)]
    each = penalty * np.log(n) * np.mean(np.diff(rates) ** 2) / 2
    centred = rates - rates.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    # Best cut of the months from each start on: its cost, number of runs, and end of the first run.
    cost, runs, first = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for start in range(n - min_months, -1, -1):
        ends = np.arange(start + min_months, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + each + cost[ends]
        equal = np.flatnonzero(total <= total.min() + 1e-12)
        best = equal[np.argmin(runs[ends[equal]])]
        cost[start], runs[start], first[start] = total[best], runs[ends[best]] + 1, ends[best]
    found, start = [], 0
    while start < n:
        found.append((start, int(first[start])))
        start = int(first[start])
    return found


def delay_rate_periods(current: DataFrame, min_months: int = 12, penalty: float = 3.0) -> DataFrame:
    """One row per airport and period: its first and last month, number of months and mean monthly delay rate.

    Months without flights are left out. An airport's months fit one task, as the calendar bounds them.
    """
    monthly = current.where(flights_and_delayed()).groupBy("airport", month_start().alias("month")).agg(
        F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("delayed")
    )
    rates = monthly.where("flights > 0").select("airport", "month", (F.col("delayed") / F.col("flights")).alias("rate"))

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        rate, month = months["rate"].to_numpy(), months["month"].to_numpy()
        return pd.DataFrame(
            [(months["airport"].iloc[0], month[a], month[b - 1], b - a, rate[a:b].mean()) for a, b in steady_periods(rate, min_months, penalty)],
            columns=["airport", "first_month", "last_month", "months", "mean_rate"],
        )

    return rates.groupBy("airport").applyInPandas(cut, "airport STRING, first_month DATE, last_month DATE, months INT, mean_rate DOUBLE")
