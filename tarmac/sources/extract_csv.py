"""Reading delivered extract files in CSV form into typed raw rows.

Every file of a delivery folder carries one header line, which is checked by name: a
missing required column fails the read, naming the column and a file that lacks it, while extra columns
are ignored and columns may come in any order. Files with the same header are read together.

Values are parsed strictly: in numeric columns the
empty field and the tokens ``NA``, ``NaN`` and ``null`` mean NULL, and any other
value that does not parse fails the read instead of silently becoming NULL.
Text columns keep those tokens as text, so the carrier code ``NA`` survives.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import RAW_SCHEMA

# Text of a numeric field that means a missing value.
NULL_TOKENS = ["", "NA", "NaN", "null"]

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",
    "encoding": "UTF-8",
}


def _strict_number(c: str, dtype: T.DataType) -> Column:
    raw = F.col(c)
    missing = raw.isNull() | raw.isin(*NULL_TOKENS)
    parsed = F.expr(f"try_cast(`{c}` AS {dtype.simpleString()})")
    bad = F.raise_error(F.concat(F.lit(f"unparseable value in column {c}: "), raw))
    return F.when(missing, F.lit(None).cast(dtype)).when(parsed.isNull(), bad.cast(dtype)).otherwise(parsed).alias(c)


def file_headers(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The distinct headers of all files below ``folder``, each with its files.

    A file's first line is the first row of the split that starts at its first byte. The driver gets one
    row per header, and the names of the files, which it needs to read them.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    first = (
        lines.where(F.col("_metadata.file_block_start") == 0)
        .select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"), "value")
        .groupBy("path")
        .agg(F.min_by("value", "place").alias("header"))
    )
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    return {tuple(next(csv.reader([r.header.removeprefix("\ufeff")]), [])): [unquote(p) for p in r.paths] for r in found}


def read_extract_csv(spark: SparkSession, folder: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read every CSV file below ``folder`` into rows of ``schema``, by the names in its own header.

    A folder without a line of text gives no rows.
    """
    parts = []
    for header, paths in sorted(file_headers(spark, folder).items()):
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"extract file {paths[0]} lacks required column(s): {', '.join(missing)}")
        # Names of ignored columns may be empty or repeat, so they are replaced.
        names = [c if c in schema.names and header.index(c) == i else f"ignored {i}" for i, c in enumerate(header)]
        as_text = T.StructType([T.StructField(c, T.StringType()) for c in names])
        text = spark.read.schema(as_text).options(**READ_OPTIONS).option("enforceSchema", "true").csv(paths)
        parts.append(text.select(*[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else _strict_number(f.name, f.dataType) for f in schema.fields
        ]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
