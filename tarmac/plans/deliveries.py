"""A stored current table that keeps every delivered version, so that deliveries can be taken back.

``versions`` only grows: it holds all rows of delivered extracts. ``current`` is derived from it, month by
month, over the extracts that are not withdrawn. A delivery or withdrawal recomputes the data months that
its extracts report on, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.current import CURRENT_COLUMNS, listed_reports, newest_copies
from tarmac.schemas import RAW_SCHEMA, REPORT_KEY
from tarmac.sources.periods import commit_periods, markers, periods_of, read_periods, write_periods
from tarmac.sources.publish import new_build_id

CURRENT_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields), "published_at TIMESTAMP"])
WITHDRAWN_SCHEMA = "extract_id BIGINT, withdrawn BOOLEAN"


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored current rows, with their data month as ``period``."""
    return read_periods(spark, root, "current", CURRENT_SCHEMA)


def withdrawn_extracts(spark: SparkSession, root: str) -> DataFrame:
    """``extract_id`` of all extracts that are withdrawn now."""
    builds = markers(spark, root).where("table_name = 'withdrawals'").select("build")
    if builds.isEmpty():
        return spark.createDataFrame([], "extract_id BIGINT")
    log = spark.read.schema(f"{WITHDRAWN_SCHEMA}, build STRING").parquet(f"{root}/withdrawals").join(builds, "build", "left_semi")
    return log.groupBy("extract_id").agg(F.max_by("withdrawn", "build").alias("withdrawn")).where("withdrawn").select("extract_id")


def deliver_extracts(reports: DataFrame, extracts: DataFrame, root: str) -> list[int]:
    """Add the raw rows of ``extracts`` to the table under ``root``; returns the data months that it recomputed.

    Extracts may come in any order, together or one by one, and again: a second delivery changes
    nothing, and one after a withdrawal puts the extract back.
    """
    spark, build = reports.sparkSession, new_build_id()
    withdrawn = withdrawn_extracts(spark, root).join(extracts, "extract_id", "left_anti")
    before = read_periods(spark, root, "versions", CURRENT_SCHEMA, every_build=True)
    write_periods(listed_reports(reports, extracts).select(*CURRENT_COLUMNS), root, "versions", build)
    extracts.select("extract_id", F.lit(False).alias("withdrawn")).write.parquet(f"{root}/withdrawals/build={build}")
    new = spark.read.schema(f"{CURRENT_SCHEMA}, period INT").parquet(f"{root}/versions/build={build}")
    periods = periods_of(new)
    valid = before.where(F.col("period").isin(periods)).join(withdrawn, "extract_id", "left_anti")
    write_periods(newest_copies(valid.unionByName(new), lead=0, by_period=True), root, "current", build, gathered=True)
    commit_periods(spark, root, build, {"versions": periods, "current": periods, "withdrawals": [0]})
    return periods


def withdraw_extracts(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Take the extracts of ``extracts.extract_id`` back out of the table under ``root``, as if never delivered.

    Returns one row per report that one of them had delivered: the extract of its current version before and
    after, and whether it was 'removed', 'restored' to an earlier version or 'kept'. Extracts that are unknown or
    already withdrawn are ignored.
    """
    build = new_build_id()
    gone = withdrawn_extracts(spark, root)
    versions = read_periods(spark, root, "versions", CURRENT_SCHEMA, every_build=True).join(gone, "extract_id", "left_anti")
    # Written first, so that the decision rests on one reading of the list.
    extracts.select("extract_id", F.lit(True).alias("withdrawn")).distinct().write.parquet(f"{root}/withdrawals/build={build}")
    named = spark.read.schema(WITHDRAWN_SCHEMA).parquet(f"{root}/withdrawals/build={build}").select("extract_id")
    keys = versions.join(named, "extract_id", "left_semi").select(*REPORT_KEY).distinct()
    periods = periods_of(keys)
    before = current_table(spark, root).where(F.col("period").isin(periods)).select(*REPORT_KEY, F.col("extract_id").alias("old_extract_id"))
    valid = versions.where(F.col("period").isin(periods)).join(named, "extract_id", "left_anti")
    write_periods(newest_copies(valid, lead=0, by_period=True), root, "current", build, gathered=True)
    commit_periods(spark, root, build, {"current": periods, "withdrawals": [0]})
    after = current_table(spark, root).where(F.col("period").isin(periods)).select(*REPORT_KEY, F.col("extract_id").alias("new_extract_id"))
    action = (
        F.when(F.col("new_extract_id").isNull(), "removed")
        .when(F.col("new_extract_id") == F.col("old_extract_id"), "kept")
        .otherwise("restored")
    )
    # Both sides name the files that they read, so later updates don't change the answer.
    return keys.join(before, REPORT_KEY).join(after, REPORT_KEY, "left").withColumn("action", action)


def miscounted_extracts(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """``extract_id`` of listed extracts whose number of delivered rows isn't the one that their sender declared."""
    delivered = reports.groupBy("extract_id").agg(F.count(F.lit(1)).alias("delivered"))
    return (
        extracts.join(delivered, "extract_id", "left")
        .where(F.col("declared_rows") != F.coalesce("delivered", F.lit(0)))
        .select("extract_id")
    )


FAULTY_EXTRACT_WITHDRAWAL_SQL = """
WITH faulty AS (
  SELECT extract_id FROM report_extracts e LEFT JOIN (SELECT extract_id, count(*) AS n FROM delay_reports GROUP BY ALL) d USING (extract_id)
  WHERE declared_rows <> coalesce(n, 0)
), v AS (
  SELECT year, month, carrier, airport, extract_id, published_at, extract_id IN (FROM faulty) AS bad
  FROM delay_reports JOIN report_extracts USING (extract_id)
), k AS (
  SELECT year, month, carrier, airport, arg_max(extract_id, (published_at, extract_id)) AS old_extract_id,
         arg_max(extract_id, (published_at, extract_id)) FILTER (WHERE NOT bad) AS new_extract_id
  FROM v GROUP BY ALL HAVING bool_or(bad)
)
SELECT *, CASE WHEN new_extract_id IS NULL THEN 'removed' WHEN old_extract_id = new_extract_id THEN 'kept' ELSE 'restored' END AS action
FROM k
"""
