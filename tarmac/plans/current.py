"""Current rows: the latest delivered version of each monthly carrier-airport report.

A report (year, month, carrier, airport) can be delivered several times: late,
restated in a later extract, repeated inside one extract or re-sent unchanged.
The current version is the one in the extract published last (the higher
extract id wins on equal times). Rows of extracts missing from the extract list
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.latest import latest_per_key
from tarmac.schemas import MEASURES, RAW_COLUMNS, REPORT_KEY
from tarmac.sources.publish import build_dir, commit_build, has_build, new_build_id, read_published, write_table

CURRENT_COLUMNS = [*RAW_COLUMNS, "published_at"]

# Columns that order the versions of a report, the newest last.
VERSION = ["published_at", "extract_id"]


def listed_reports(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """Raw rows of listed extracts, with the extract's publication time."""
    return reports.join(extracts.select("extract_id", "published_at"), "extract_id")


def newest_copies(listed: DataFrame, lead: int = 2, by_period: bool = False, partitions: int | None = None) -> DataFrame:
    """One current row per report key from rows that carry their extract's ``published_at``.

    Where copies of the winning extract differ, carrier_name and airport_name each take the
    smallest non-NULL text (binary order), and the measures come together from the smallest copy,
    compared measure by measure with NaN after numbers and NULL last. Callers that use only
    the first ``lead`` measures read no others; pass 0 where all columns are used.

    With ``by_period``, rows have and keep their data month as ``period``, and each month's rows of a carrier end
    up together, so that they can be written by month without another shuffle. ``partitions`` is passed on to
    ``latest_per_key``.
    """
    month = ["period"] if by_period else []
    return latest_per_key(
        listed,
        keys=[*month, *REPORT_KEY],
        newest=VERSION,
        smallest_text=["carrier_name", "airport_name"],
        columns=[*CURRENT_COLUMNS, *month],
        lead=lead,
        shuffle_by=["period", "carrier"] if by_period else None,
        partitions=partitions,
    )


def current_reports(reports: DataFrame, extracts: DataFrame, lead: int = 2, partitions: int | None = None) -> DataFrame:
    """Merge all delivered extracts into one row per report key, as ``newest_copies`` does."""
    return newest_copies(listed_reports(reports, extracts), lead, partitions=partitions)


def upsert_extracts(reports: DataFrame, extracts: DataFrame, root: str) -> DataFrame:
    """Merge the raw rows of some extracts into the current table stored under ``root``.

    The merged table is published as a new build and returned. A row wins if its extract
    was published later than that of the stored row, so extracts may come in any order
    or all at once, and applying one again changes nothing.
    """
    spark, new = reports.sparkSession, newest_copies(listed_reports(reports, extracts), lead=0)
    if has_build(spark, root):
        stored = read_published(spark, root, "current")
        new = newest_copies(stored.unionByName(new), lead=0)
    build = new_build_id()
    table = write_table(new, f"{build_dir(root, build)}/current")
    commit_build(spark, root, build, {"current": table.count()})
    return table


def month_start(year: str = "year", month: str = "month"):
    """First day of the report's month."""
    return F.make_date(F.col(year), F.col(month), F.lit(1))


# DuckDB text of the current rows, shared by the reference SQL of many reports. DuckDB
# sorts NaN after numbers and NULL last.
CURRENT_REPORTS_SQL = f"""
SELECT year, month, carrier, min(carrier_name) OVER (PARTITION BY {", ".join(REPORT_KEY)}) AS carrier_name,
       airport, min(airport_name) OVER (PARTITION BY {", ".join(REPORT_KEY)}) AS airport_name,
       {", ".join(MEASURES)}, extract_id, published_at
FROM (
  SELECT d.*, e.published_at FROM delay_reports d JOIN report_extracts e USING (extract_id)
  QUALIFY rank() OVER (PARTITION BY {", ".join(REPORT_KEY)} ORDER BY published_at DESC, extract_id DESC) = 1
)
QUALIFY row_number() OVER (PARTITION BY {", ".join(REPORT_KEY)} ORDER BY {", ".join(MEASURES)}) = 1
"""
