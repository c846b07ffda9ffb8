"""Readers for the delivered tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder. Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters down to the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw monthly carrier-airport reports as delivered, repeats included."""
    return read_table(spark, tables_dir, "delay_reports")


def report_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered extract file, with its publication time."""
    return read_table(spark, tables_dir, "report_extracts")


def airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference list of airport labels and their validity periods."""
    return read_table(spark, tables_dir, "airport_lookup")


def carrier_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference list of carrier names and their years of validity."""
    return read_table(spark, tables_dir, "carrier_lookup")
