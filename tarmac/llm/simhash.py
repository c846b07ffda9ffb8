"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where over half of the text's shingle hashes have it.
Fingerprints that differ in few bits are linked, and linked documents form groups.

All pairs are found exactly, without comparing all. The bits are cut into one part more
than linked fingerprints may differ in, so these agree in one part at least. For each part
a vantage-point tree over a bounded sample of fingerprints cuts the space into regions of
about equal size. Each distinct fingerprint belongs to one region of each tree. Where too
many agree in a part, the tree goes on with all bits, and a fingerprint also visits every
region that its neighbourhood overlaps. Regions are searched apart, by trees of their own,
and give links to one member of each group found, not all pairs. Copies share a
fingerprint, so a group of copies of any size counts as one point.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.frames import free_name, small_batches, stored
from tarmac.llm.hamming import build_forest, local_groups, visit


def fingerprint(text: bytes, size: int) -> int:
    """The SimHash of UTF-8 text, as a signed 64-bit integer; 0 without words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(joined))
    last = max(1, len(starts) - size + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    h = xxhash.xxh64_intdigest
    hashes = np.fromiter((h(joined[a:b], 42) for a, b in spans), np.uint64, last)
    bits = np.zeros(64, np.int64)
    for low in range(0, last, 1 << 16):
        part = hashes[low : low + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` for every row; a null text has no words."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            prints = pa.array([fingerprint(t or b"", size) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def fingerprint_groups(points: DataFrame, max_distance: int, leaf_size: int, sample_size: int) -> DataFrame:
    """``fingerprint, root`` for the distinct fingerprints of ``points`` that have a neighbour."""
    count = points.count()
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_size).toPandas()
    sample = sample["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
    trees = build_forest(sample, max(16, math.ceil(leaf_size * len(sample) / max(count, 1))), max_distance)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for number, tree in enumerate(trees):
                home = np.zeros(len(own), np.int64)
                at, leaf = visit(tree, own.view(np.uint64), 0)
                home[at] = leaf
                at, leaf = visit(tree, own.view(np.uint64), max_distance)
                region = leaf * len(trees) + number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region), pa.array(own[at]), pa.array(home[at] == leaf)], ["region", "fingerprint", "home"]
                )

    def search(region: pa.Table) -> pa.Table:
        own = region["fingerprint"].to_numpy()
        first = local_groups(own.view(np.uint64), np.flatnonzero(region["home"].to_numpy()), max_distance)
        linked = first != np.arange(len(own))
        return pa.table({"a": own[linked], "b": own[first[linked]]})

    visits = points.select("fingerprint").mapInArrow(route, "region long, fingerprint long, home boolean")
    links = visits.groupBy("region").applyInArrow(search, "a long, b long")
    return connected_components(links, "a", "b").toDF("fingerprint", "root")


def near_duplicates(
    docs: DataFrame,
    size: int = 3,
    max_distance: int = 3,
    leaf_size: int = 4096,
    sample_size: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are linked;
    ``component_id`` is the smallest id reachable through links, a document's own
    included. Texts without words, null ones among them, share fingerprint 0. A null
    id never becomes a ``component_id`` unless all ids of the group are null. Repeated
    rows are returned as often as they come, an empty table gives an empty one, and
    other columns are ignored.

    The driver holds ``sample_size`` fingerprints at most, to place the regions; all
    fingerprints are searched.
    """
    prints = stored(fingerprints(docs, size, doc_id, text), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = fingerprint_groups(points, max_distance, leaf_size, sample_size)
    rooted = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """The row of the smallest id of every near-duplicate group, in the columns of ``docs``.

    Of rows that share that id, and of groups whose ids are all null, one stays.
    """
    row = free_name(docs, "row_number")
    # Rows get a number of their own, as ids may repeat or be null.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    key = F.struct(F.col(doc_id).isNull().alias("unknown"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(numbered.select(key.alias("doc_id"), F.col(text).alias("text")), **limits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").drop(row)
