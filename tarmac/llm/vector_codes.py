"""Compress vectors to short codes by product quantisation, in whole numbers throughout.

Vectors are cut into equal parts, and each part is replaced by the index of the nearest
entry of that part's codebook. A batch of vectors is turned into one dictionary of distinct
integers per dimension. The squared differences of these few integers to all entries are
tabulated once, so the distance of a part is a sum of rows gathered from the tables by
dictionary code. Codebooks are refined by averaging the parts nearest to each entry: every
task adds up its own, and only these sums are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import small_batches, stored

#: Components beyond this size as integers could overflow the sums of squares.
LARGEST = 1 << 26


@dataclass
class Compressed:
    """``vectors`` (all columns but the vector, with ``code`` and ``error``) and the codebooks.

    ``codebooks`` has the shape (parts, entries, dimensions of a part); it is None if no vector is left.
    """

    vectors: DataFrame
    codebooks: np.ndarray | None


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part of every vector, the first of equally near ones, and its squared distance."""
    parts, entries, width = books.shape
    codes, distances = np.empty((2, len(vectors), parts), np.int64)
    for part in range(parts):
        far = np.zeros((len(vectors), entries), np.int64)
        for i in range(width):
            found = pa.array(vectors[:, part * width + i]).dictionary_encode()
            table = np.square(found.dictionary.to_numpy()[:, None] - books[part, :, i])
            far += table[found.indices.to_numpy()]
        codes[:, part] = far.argmin(1)
        distances[:, part] = far[np.arange(len(far)), codes[:, part]]
    return codes, distances


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimensions)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per part and entry: the sum of every dimension, then the number of parts.
        sums = np.zeros((parts, width + 1, entries), np.int64)
        for batch in small_batches(batches, 2 << 20):
            own = matrix(batch.column(0), parts * width)
            codes, _ = nearest(own, books)
            for part in range(parts):
                for i in range(width):
                    # Doubles hold these sums exactly: a batch has some thousand vectors of bounded components.
                    sums[part, i] += np.bincount(codes[:, part], own[:, part * width + i], entries).astype(np.int64)
                sums[part, width] += np.bincount(codes[:, part], minlength=entries)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["place", "total"])

    added = vectors.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * (width + 1) * entries, np.int64)
    for row in added.collect():  # as many rows as the codebooks have components, and one more per entry
        sums[row.place] = row.total
    sums = sums.reshape(parts, width + 1, entries).transpose(0, 2, 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def compress_vectors(
    table: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: float = 256.0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> Compressed:
    """Learn ``parts`` codebooks of up to 256 ``entries`` from all vectors, and encode every vector.

    A component x becomes the integer floor(``scale`` * x). The codebooks start with the vectors
    of the smallest ``vec_id`` (nulls last, repeated ids by their vectors) and are refined ``rounds``
    times. ``code`` holds one byte per part, ``error`` the squared distance to the coded vector.

    Vectors that are null or hold a null, NaN or infinite component are left out. Repeated rows are
    coded as often as they come, an empty table gives an empty one, and other columns are passed on.
    Vectors of different lengths, a length that ``parts`` doesn't divide, or components beyond
    2**26 as integers are an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte per part allows 1 to 256 entries")
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * F.lit(scale)))
    broken = F.exists(F.col(vector).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    others = F.struct(*[F.col(c) for c in table.columns if c != vector])
    kept = stored(table.where(F.col(vector).isNotNull() & ~broken).select(others.alias("row"), whole.alias("vector")), "vectors")
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema["row"].dataType.fields) + ", code binary, error long"
    size = F.size("vector")
    shortest, longest, largest = kept.agg(
        F.min(size), F.max(size), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    if shortest is None:
        return Compressed(table.sparkSession.createDataFrame([], out), None)
    if shortest != longest or longest % parts:
        raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts} equal parts")
    if (largest or 0) > LARGEST:
        raise ValueError(f"a component is {largest} as an integer, more than {LARGEST}")
    first = kept.orderBy(F.col("row")[vec_id].asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, longest // parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refined(kept, books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2 << 20):
            codes, distances = nearest(matrix(batch.column("vector"), longest), books)
            code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [*row.flatten(), code, pa.array(distances.sum(1))], [*(f.name for f in row.type), "code", "error"]
            )

    return Compressed(kept.mapInArrow(encode, out), books)


def codebooks_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components in decimal, by part, entry and place within the part, joined by commas."""
    return hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()
