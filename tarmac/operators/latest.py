"""Latest version per key, in one aggregation.

Rows of one key may arrive in several versions, and a version in several copies.
``latest_per_key`` keeps the newest version's values with a single ``groupBy`` over
``min(struct(...))`` aggregates: one shuffle on the key, no window and no join back.
Rows are shuffled as they are and aggregated after it. Most keys come once, so merging
before the shuffle would sort whole input splits, spill them, and save nothing.
Columns sit in a few aggregates by use, so Spark drops those, and the scans of their
columns, that nothing above asks for.

The aggregation sorts the rows of each partition. ``partitions_in_memory`` gives a number of
partitions that keeps these sorts in memory for large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Whole reports take some 300 bytes each while they are sorted.
SORTED_ROWS = 250_000
# With more partitions than this, Spark by default sorts the rows before the shuffle as well.
UNSORTED_PARTITIONS = 200


def partitions_in_memory(df: DataFrame) -> int | None:
    """How many partitions the rows of ``df`` need to be sorted in memory, or None where Spark's own choice will do.

    Spark merges small partitions by their compressed size, up to several times what a task can sort without
    spilling. ``df`` is counted, which is cheap for a stored table.
    """
    needed = df.count() // SORTED_ROWS + 1
    return min(needed, UNSORTED_PARTITIONS) if needed > df.sparkSession.sparkContext.defaultParallelism else None


def copy_order(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order copies column by column: numbers first, then NaN, NULL last."""
    return [f for c in columns for f in (F.col(c).isNull().alias(f"{c}__missing"), F.col(c).alias(c))]


def newest_first(df: DataFrame, newest: Sequence[str]) -> list[Column]:
    """Struct fields that put the largest values of the ``newest`` columns first."""
    fields = []
    for i, c in enumerate(newest):
        is_time = isinstance(df.schema[c].dataType, T.TimestampType)
        fields.append((-(F.unix_micros(c) if is_time else F.col(c))).alias(f"__rank{i}"))
    return fields


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: Sequence[str],
    smallest_text: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    lead: int = 0,
    shuffle_by: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per ``keys`` holding the newest version's values.

    ``newest`` orders versions (numbers or timestamps, larger is newer; later
    columns break ties). Columns in ``smallest_text`` take the smallest non-NULL
    value among the newest version's copies, NULL only when all are NULL. All other
    columns come together from one copy, the smallest when compared column by column
    in output order, with NaN after numbers and NULL last. ``columns`` gives the output
    columns and their order (default: the input's).

    The first ``lead`` of those compared columns get an aggregate of their own, for
    callers that use no others: the start of the smallest copy is the smallest start.

    Rows are shuffled by all ``keys``, or by the few in ``shuffle_by``, whose groups then stay together,
    into as many ``partitions`` as given or as Spark chooses.
    """
    order = list(columns) if columns is not None else df.columns
    copied = [c for c in order if c not in {*keys, *newest, *smallest_text}]
    rank = newest_first(df, newest)
    groups = [[t] for t in smallest_text] + ([copied[:lead]] if lead else []) + [copied]
    aggs, found = [F.max(F.struct(*newest)).alias("__version")], {c: F.col("__version")[c] for c in newest}
    for i, group in enumerate(groups):
        aggs.append(F.min(F.struct(*rank, *copy_order(group))).alias(f"__copy{i}"))
        found = {c: F.col(f"__copy{i}")[c] for c in group} | found
    dealt = df.repartition(*([partitions] if partitions else []), *(shuffle_by or keys))
    return dealt.groupBy(*keys).agg(*aggs).select(*[found[c].alias(c) if c in found else F.col(c) for c in order])
