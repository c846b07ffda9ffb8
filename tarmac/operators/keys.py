"""Gapless surrogate keys without funnelling rows through one task.

A window ``row_number()`` with no partition moves every row into a single
partition, and ``monotonically_increasing_id`` leaves gaps. ``sequence_ids``
range-partitions the rows on the ordering columns, numbers them inside each
partition, and adds the row count of all earlier partitions as an offset. The
only data gathered is one count per partition. The numbered partitions are
checkpointed to reliable storage, so a lost executor or a second read cannot
re-sample different range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_dir

_PID = "__seq_pid"
_MID = "__seq_mid"


def _order_column(c: str | Column) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def sequence_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order``.

    ``order`` holds column names (ascending, NULLs last) or sort expressions.
    Rows equal in every ordering column get consecutive ids in an open order, so
    give a total order where ids must be reproducible. Ids are BIGINT.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sort = [_order_column(c) for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled each time the exchange runs, so the tagged rows are
    # checkpointed once: the counts and the ids then read the same partitions.
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, safe to broadcast.
    offsets = (
        ranged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("__seq_n"))
        .withColumn(
            "__seq_off",
            F.coalesce(
                F.sum("__seq_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(_PID, "__seq_off")
    )
    # monotonically_increasing_id keeps the partition id in the upper 31 bits and
    # the row's position in the partition in the lower 33 bits.
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(id_col, F.col("__seq_off") + position + F.lit(start))
        .drop(_PID, _MID, "__seq_off")
    )


def grouped_sequence_ids(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], sizes: DataFrame, id_col: str = "id"
) -> DataFrame:
    """``sequence_ids`` for an order that starts with ``groups``, such as month and carrier, whose number is bounded.

    ``sizes`` has one row per group, with its number of rows as ``n``. A group starts after the rows of
    all groups before it, so rows are neither sampled for range bounds nor checkpointed: they are shuffled once, by
    the first of ``groups``. Values of ``groups`` must not be NULL.

    The number of partitions is given, so that Spark doesn't merge them into ones too large to sort in memory.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    earlier = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start"))
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*[_order_column(c) for c in order]))
    return (
        df.repartition(n, groups[0])
        .withColumn("__position", position)
        .join(F.broadcast(starts), [*groups])
        .withColumn(id_col, F.col("__start") + F.col("__position"))
        .drop("__start", "__position")
    )


def small_sequence_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
) -> DataFrame:
    """``sequence_ids`` for inputs with a proven small bound, such as calendar months.

    Numbers the rows with one unpartitioned window, which runs in a single task;
    use it only where the row count cannot grow with the data.
    """
    sort = [_order_column(c) for c in order]
    return df.withColumn(id_col, F.row_number().over(Window.orderBy(*sort)).cast("long") + F.lit(start - 1))
