"""Small helpers that the corpus operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_run_dir

#: The white space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Halve Arrow batches until each has ``most`` bytes at most, or a single row."""
    for batch in batches:
        if batch.nbytes <= most or batch.num_rows < 2:
            yield batch
        else:
            half = batch.num_rows // 2
            yield from small_batches([batch.slice(0, half), batch.slice(half)], most)


def kept_in_worker(key: str, job: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps for its later tasks of the same job."""
    store = vars(sys.modules.setdefault("tarmac_worker_store", ModuleType("tarmac_worker_store")))
    if store.get(key, (None,))[0] != job:
        store[key] = job, make()
    return store[key][1]
