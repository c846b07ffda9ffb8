"""Ranking inside large groups without sending a group to one task.

A window partitioned by a few large groups (such as years) sorts each group in a
single task. ``rank_within`` numbers all rows globally with ``sequence_ids``
(range partitioning spreads every group over many tasks) and derives the rank
from the first position of the row's group and of its tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.keys import sequence_ids


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    tie_cols: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows of the same group ordered strictly before.

    ``order`` holds the sort expressions inside a group and ``tie_cols`` the
    columns whose equal values share a rank (the columns ``order`` sorts by).
    NULL is a value like any other, in groups and in ties.
    """
    pos = "__rank_pos"
    numbered = sequence_ids(df, [*[F.col(g).asc_nulls_last() for g in groups], *order], id_col=pos)

    def with_first(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        first = numbered.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min(pos).alias(name))
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        return rows.join(first, reduce(and_, same)).drop(*[f"__{k}" for k in keys])

    return (
        with_first(numbered, groups, "__group_start")
        .transform(with_first, [*groups, *tie_cols], "__tie_start")
        .withColumn(rank_col, (F.col("__tie_start") - F.col("__group_start") + 1).cast("int"))
        .drop(pos, "__group_start", "__tie_start")
    )
