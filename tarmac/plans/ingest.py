"""Landing delivered extracts into a raw history table, exactly once and resumable.

One pass over the delivered rows lands those of all pending extracts, every column
and repeated rows kept, in a fresh attempt folder partitioned by extract id. Only
then are the extracts committed, in publication order, ``(published_at, extract_id)``:
each entry of the commit log names an extract, its attempt and its row count. The
history is the committed extracts only: what an attempt landed without a commit is
never read, and a rerun lands just the extracts the log does not hold, so the final
history equals that of one uninterrupted run. Nothing already written is rewritten
or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keys import sequence_ids

LOG_SCHEMA = "extract_id BIGINT, seq BIGINT, attempt STRING, landed_rows BIGINT"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def read_commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed extracts: extract id, publication sequence, attempt folder and landed rows."""
    path = _log_path(root)
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The raw history: rows of committed attempts only."""
    log = read_commit_log(spark, root).select("extract_id", "attempt")
    data = spark.read.option("basePath", f"{root.rstrip('/')}/data").parquet(f"{root.rstrip('/')}/data/attempt=*")
    return data.join(log, ["attempt", "extract_id"], "left_semi").drop("attempt")


def publication_order(extracts: DataFrame) -> DataFrame:
    """Extracts numbered 1..n in publication order, ties on time broken by id."""
    return sequence_ids(
        extracts.select("extract_id", "published_at", "declared_rows"),
        ["published_at", "extract_id"],
        id_col="seq",
    )


def ingest_extracts(
    reports: DataFrame,
    extracts: DataFrame,
    root: str,
    batch_size: int = 1000,
    max_batches: int | None = None,
) -> int:
    """Land every extract not yet committed under ``root``; return the number of commits.

    A commit covers up to ``batch_size`` consecutive extracts. ``max_batches`` stops after
    that many commits, as an interrupted run would.
    """
    spark, data = reports.sparkSession, f"{root.rstrip('/')}/data"
    committed = read_commit_log(spark, root).select("extract_id")
    pending = publication_order(extracts).join(committed, "extract_id", "left_anti").select("extract_id", "seq")
    pending = pending.checkpoint(eager=True)
    start, stop = pending.agg(F.min("seq"), F.max("seq")).first()
    if start is None:
        return 0
    attempt = uuid.uuid4().hex
    rows = reports.join(pending.select("extract_id"), "extract_id", "left_semi").withColumn("attempt", F.lit(attempt))
    # Rebalancing gathers the rows of an extract, and splits those of a very large one.
    rows.hint("rebalance", F.col("extract_id")).write.partitionBy("attempt", "extract_id").mode("append").parquet(data)
    counts = _landed_counts(spark, f"{data}/attempt={attempt}")
    entries = pending.join(counts, "extract_id", "left").select(
        "extract_id", "seq", F.lit(attempt).alias("attempt"), F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows")
    ).checkpoint(eager=True)
    commits = 0
    while start <= stop and (max_batches is None or commits < max_batches):
        batch = entries.where(F.col("seq").between(start, start + batch_size - 1))
        batch.coalesce(1).write.mode("errorifexists").parquet(f"{_log_path(root)}/{start:012d}-{attempt}")
        commits += 1
        start += batch_size
    return commits


def _landed_counts(spark: SparkSession, path: str) -> DataFrame:
    """``extract_id, landed_rows`` of an attempt; its folder is missing if no extract had rows."""
    written = spark.read.schema("extract_id BIGINT")
    try:
        return written.parquet(path).groupBy("extract_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "extract_id BIGINT, landed_rows BIGINT")


def ingest_report(extracts: DataFrame, root: str) -> DataFrame:
    """Per listed extract: rows landed, declared rows and the declared-count status."""
    spark = extracts.sparkSession
    log = read_commit_log(spark, root).select("extract_id", "landed_rows")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(landed == F.col("declared_rows"), "ok")
        .otherwise("count_mismatch")
    )
    return extracts.join(log, "extract_id", "left").select(
        "extract_id", "published_at", landed.alias("landed_rows"), "declared_rows", status.alias("status")
    )


EXTRACT_INGEST_RESUME_SQL = """
SELECT e.extract_id, e.published_at, coalesce(d.n, 0) AS landed_rows, e.declared_rows,
       CASE WHEN e.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(d.n, 0) = e.declared_rows THEN 'ok' ELSE 'count_mismatch' END AS status
FROM report_extracts e
LEFT JOIN (SELECT extract_id, count(*) AS n FROM delay_reports GROUP BY extract_id) d USING (extract_id)
"""
