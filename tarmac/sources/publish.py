"""Publishing tables as a whole: versioned builds with a commit marker.

A build writes every table into its own folder ``<root>/builds/<build_id>/`` and
only then writes a commit marker ``<root>/_commits/<build_id>``. Readers resolve
the latest committed build, so they never see tables of two different builds,
and a build that stops half-way is simply never committed. Nothing is deleted:
earlier builds stay readable until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_build_id() -> str:
    """Build ids sort in creation order."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def build_dir(root: str, build_id: str) -> str:
    return f"{root.rstrip('/')}/builds/{build_id}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back (lineage cut)."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def commit_build(spark: SparkSession, root: str, build_id: str, tables: dict[str, int]) -> None:
    """Write the commit marker of ``build_id`` listing its tables and row counts."""
    rows = [(build_id, name, int(n)) for name, n in tables.items()]
    marker = spark.createDataFrame(rows, "build_id STRING, table_name STRING, row_count BIGINT")
    marker.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/{build_id}")


def latest_build(spark: SparkSession, root: str) -> str:
    """The id of the newest committed build under ``root``."""
    commits = spark.read.schema("build_id STRING, table_name STRING, row_count BIGINT").json(
        f"{root.rstrip('/')}/_commits/*"
    )
    found = commits.agg(F.max("build_id")).first()[0]
    if found is None:
        raise FileNotFoundError(f"no committed build under {root}")
    return found


def has_build(spark: SparkSession, root: str) -> bool:
    """Whether any build has been committed under ``root``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_commits")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_published(spark: SparkSession, root: str, table: str, build_id: str | None = None) -> DataFrame:
    """Read ``table`` of the given build, or of the latest committed one."""
    bid = build_id or latest_build(spark, root)
    return spark.read.parquet(f"{build_dir(root, bid)}/{table}")
