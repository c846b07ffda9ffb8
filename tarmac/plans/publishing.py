"""Publishing the star, exporting staging CSV files and loading the warehouse.

``publish_star`` runs the whole star build on current rows and writes carrier,
airport, date and flights (plus the quarantined and lost rows) as one
versioned build; each table is written once and read back, so later steps read
files instead of recomputing the lineage. ``export_staging_csv`` writes the
loader's CSV files, and ``load_warehouse`` appends them into typed catalog
tables by column position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans import star as star_plan
from tarmac.schemas import EXPORT_FILES, EXPORT_HEADERS, RAW_COLUMNS, WAREHOUSE_TABLES
from tarmac.sources.publish import build_dir, commit_build, latest_build, new_build_id, read_published, write_table

STAR_TABLES = ["carrier", "airport", "date", "flights"]
BUILD_OUTPUTS = [*STAR_TABLES, "quarantine", "lost_rows"]


def require_columns(df: DataFrame, required: list[str], what: str = "raw reports") -> None:
    """Fail, naming the columns, when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lack required column(s): {', '.join(missing)}")


def publish_star(current: DataFrame, root: str, match: str = star_plan.MATCH_ATTRIBUTES) -> tuple[str, DataFrame]:
    """Build the star from current rows and publish it as one new build under ``root``.

    Returns the build id and one row per written output with its row count.
    """
    spark = current.sparkSession
    require_columns(current, RAW_COLUMNS)
    bid = new_build_id()
    out = build_dir(root, bid)
    # Staged and quarantined rows both come from the stored current rows, so these are merged once.
    staged = star_plan.stage_raw(write_table(current, f"{out}/current"))
    rows = staged.rows
    carriers = write_table(star_plan.carrier_dimension(rows), f"{out}/carrier")
    airports = write_table(star_plan.airport_dimension(rows), f"{out}/airport")
    fact, dates = star_plan.flights_fact(
        rows, carriers, airports, match=match, materialize=lambda d: write_table(d, f"{out}/month_sizes")
    )
    written = {
        "carrier": carriers,
        "airport": airports,
        "date": write_table(dates, f"{out}/date"),
        # Parted by month, so that reports on some months read only their files.
        "flights": write_table(fact, f"{out}/flights", partition_by=["date_id"]),
        "quarantine": write_table(staged.quarantine, f"{out}/quarantine"),
        "lost_rows": write_table(star_plan.lost_airport_rows(rows, airports), f"{out}/lost_rows"),
    }
    counts = {name: written[name].count() for name in BUILD_OUTPUTS}
    commit_build(spark, root, bid, counts)
    result = spark.createDataFrame(list(counts.items()), "table_name STRING, row_count BIGINT")
    return bid, result


@dataclass
class PublishedStar:
    carrier: DataFrame
    airport: DataFrame
    date: DataFrame
    flights: DataFrame


def read_star(spark: SparkSession, root: str, build_id: str | None = None) -> PublishedStar:
    """The four star tables of one build (default: the latest committed)."""
    bid = build_id or latest_build(spark, root)
    return PublishedStar(
        *[read_published(spark, root, t, bid).select(*[c for c, _ in WAREHOUSE_TABLES[t]]) for t in STAR_TABLES]
    )


# CSV export for the warehouse loader.

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_staging_csv(star: PublishedStar, out_dir: str) -> DataFrame:
    """Write the four star tables as headed CSV outputs named as the loader expects.

    Values holding a delimiter, quote or line break are quoted with doubled
    quotes, so every value reads back exactly. Each output is a folder of part
    files, each with one header line. Returns file_name and data_rows per file.

    Each export goes to a folder of its own below ``out_dir`` and is committed as a
    whole; ``latest_export`` gives the one that replaces all before it.
    """
    spark, export = star.carrier.sparkSession, new_build_id()
    counts = []
    for table in ["flights", "carrier", "airport", "date"]:
        df = getattr(star, table)
        renames = EXPORT_HEADERS.get(table, {})
        df = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
        path = f"{build_dir(out_dir, export)}/{EXPORT_FILES[table]}"
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
        counts.append((EXPORT_FILES[table], back.count()))
    commit_build(spark, out_dir, export, dict(counts))
    return spark.createDataFrame(counts, "file_name STRING, data_rows BIGINT")


def latest_export(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest complete export below ``out_dir``."""
    return build_dir(out_dir, latest_build(spark, out_dir))


# Warehouse load.


def _spark_type(sql_type: str) -> T.DataType:
    if sql_type.startswith("VARCHAR"):
        return T.StringType()
    return {"INT": T.IntegerType(), "DATE": T.DateType()}[sql_type]


def _width(sql_type: str) -> int | None:
    if sql_type.startswith("VARCHAR("):
        return int(sql_type[len("VARCHAR(") : -1])
    return None


def create_warehouse_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its four tables if absent, with the declared types and widths."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    for table, cols in WAREHOUSE_TABLES.items():
        body = ", ".join(f"`{c}` {t}" for c, t in cols)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({body}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )


def load_warehouse(spark: SparkSession, csv_dir: str, database: str, location: str, run_id: str) -> DataFrame:
    """Append the staging CSV files into the warehouse tables by column position.

    Each file's header line is skipped and fields bind by position, so header
    texts never matter. Rows with a text value wider than its declared width go
    to ``<location>/_rejects/<table>/<run_id>`` instead of the table. Returns
    loaded, rejected and total rows per table.
    """
    create_warehouse_tables(spark, database, location)
    out = []
    for table, cols in WAREHOUSE_TABLES.items():
        schema = T.StructType([T.StructField(c, _spark_type(t)) for c, t in cols])
        rows = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "true")
            .csv(f"{csv_dir.rstrip('/')}/{EXPORT_FILES[table]}")
        )
        limits = [(c, _width(t)) for c, t in cols if _width(t) is not None]
        too_wide = reduce(or_, [F.coalesce(F.char_length(c) > w, F.lit(False)) for c, w in limits], F.lit(False))
        flagged = rows.withColumn("__wide", too_wide)
        rejects_path = f"{location.rstrip('/')}/_rejects/{table}/{run_id}"
        write_table(flagged.where("__wide").drop("__wide"), rejects_path)
        good = flagged.where(~F.col("__wide")).drop("__wide")
        good.write.insertInto(f"`{database}`.`{table}`")
        loaded = good.count()
        rejected = spark.read.parquet(rejects_path).count()
        total = spark.table(f"`{database}`.`{table}`").count()
        out.append((table, loaded, rejected, total))
    return spark.createDataFrame(out, "table_name STRING, loaded_rows BIGINT, rejected_rows BIGINT, total_rows BIGINT")


# Audit of declared keys and widths.


def _stack(wide: DataFrame) -> DataFrame:
    """One (rule, violations) row per column of a one-row result."""
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in wide.columns)
    return wide.select(F.expr(f"stack({len(wide.columns)}, {pairs}) AS (rule, violations)"))


def constraint_audit(carrier: DataFrame, airport: DataFrame) -> DataFrame:
    """Count violations of the declared primary keys and text widths, one row per rule (all ten)."""

    def key_rules(df: DataFrame, table: str) -> DataFrame:
        per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        return _stack(
            per_id.agg(
                F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias(f"{table}.id null"),
                F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias(
                    f"{table}.id duplicate"
                ),
            )
        )

    def width_rules(df: DataFrame, table: str) -> DataFrame:
        return _stack(
            df.agg(
                *[
                    F.count(F.when(F.char_length(c) > _width(t), 1)).alias(f"{table}.{c}>{_width(t)}")
                    for c, t in WAREHOUSE_TABLES[table]
                    if _width(t) is not None
                ]
            )
        )

    parts = [key_rules(carrier, "carrier"), key_rules(airport, "airport"), width_rules(carrier, "carrier"),
             width_rules(airport, "airport")]
    return reduce(DataFrame.unionByName, parts)
