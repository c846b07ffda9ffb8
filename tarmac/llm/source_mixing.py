"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all characters to
its target. A document's count is a Poisson draw with that mean: a number in [0, 1),
taken from a hash of the seed and the document, is put through the inverse of the
distribution. The document is then repeated that often, and all copies are shuffled
globally by another hash. The same seed gives the same mixture on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import free_name, stored


def poisson_thresholds(rate: float) -> tuple[int, list[float]]:
    """The inverse Poisson distribution as ``(low, steps)``.

    The draw for u in [0, 1) is ``low`` plus the number of steps that are at most u.
    Counts further than 12 standard deviations from the mean are left out; their
    probability lies below the resolution of u.
    """
    spread = 12 * math.sqrt(rate) + 40
    low, high = max(0, math.floor(rate - spread)), math.ceil(rate + spread)
    total, steps = 0.0, []
    for k in range(low, high + 1 if rate else 1):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
        if total >= 1 - 2**-53:
            break
        steps.append(total)
    return low, steps


def uniform(*of: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0**-53)


def source_sizes(docs: DataFrame, source: str, text: str) -> DataFrame:
    """``source, characters`` of every source, measured once."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("characters"))
    return stored(sizes, "source_sizes")


def mix_tempered(docs: DataFrame, power: float = 0.5, source: str = "source", text: str = "text", **options) -> DataFrame:
    """``mix_sources`` with a weight for every source of ``docs``: its characters to a power.

    A power below 1 holds every large source down and lifts the small ones; 1 keeps all
    shares, 0 makes them equal.
    """
    sizes = source_sizes(docs, source, text)
    return repeat_and_shuffle(docs, sizes.withColumn("weight", F.pow("characters", F.lit(power))), source=source, text=text, **options)


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float], other: float = 0.0, source: str = "source", text: str = "text", **options
) -> DataFrame:
    """Repeat and shuffle ``docs`` so that sources have the target shares of all characters.

    ``weights`` are relative; ``other`` is the weight of all sources not named together, a null source
    among them; they keep their proportions to each other. ``options`` are those of ``repeat_and_shuffle``.
    """
    if not all(w >= 0 for w in [*weights.values(), other]) or not sum(weights.values()) + other > 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    sizes = source_sizes(docs, source, text)
    named = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, named double")
    known = sizes.join(named, "source", "left")
    rest = known.where("named is null").agg(F.sum("characters")).first()[0] or 1
    weight = F.coalesce("named", F.lit(float(other)) * F.col("characters") / rest)
    return repeat_and_shuffle(docs, known.select("source", "characters", weight.alias("weight")), source=source, text=text, **options)


def repeat_and_shuffle(
    docs: DataFrame,
    weighted: DataFrame,
    epochs: float = 1.0,
    seed: int = 0,
    copy: str = "copy",
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Draw each document's count from the rate of its source, and shuffle all copies.

    ``weighted`` has ``source, characters, weight`` for every source of ``docs``. ``epochs`` times the characters of
    ``docs`` is the expected size of the result. The result has the columns of ``docs`` and
    ``copy``, which numbers the copies of a document from 1 and replaces a column of
    that name. Sources without characters can carry no weight and are not drawn, and
    their weight goes to the rest. Equal rows get equal counts. An empty table gives
    an empty one.

    Rates are worked out and joined by source on Spark, so there may be any number of sources, and
    one of them may hold any share of the rows.
    """
    total, weights = weighted.where("characters > 0").agg(F.sum("characters"), F.sum("weight")).first()
    rate = F.when(F.col("characters") > 0, F.lit(epochs * (total or 0) / (weights or 1)) * F.col("weight") / F.col("characters"))

    def invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, steps = zip(*map(poisson_thresholds, batch.column("rate").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), pa.array(low, pa.int32()), pa.array(steps, pa.list_(pa.float64()))], ["of", "low", "steps"]
            )

    kind = weighted.schema["source"].dataType.simpleString()
    rates = weighted.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
    # Written first, so that Spark knows how small it is.
    draws = stored(rates.mapInArrow(invert, f"of {kind}, low int, steps array<double>"), "draws")
    at, inverse = free_name(docs, "draw"), free_name(docs, "inverse")
    draws = draws.select(F.struct("*").alias(inverse))
    identity = [F.lit(seed), F.col(doc_id), F.col(text)]
    drawn = docs.join(draws, F.col(source).eqNullSafe(F.col(inverse)["of"])).withColumn(at, uniform(*identity))
    count = F.col(inverse)["low"] + F.size(F.filter(F.col(inverse)["steps"], lambda s: s <= F.col(at)))
    copies = drawn.withColumn(copy, F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))).drop(inverse)
    shuffled = copies.withColumn(at, F.xxhash64(F.lit(seed + 1), *identity[1:], F.col(copy)))
    return shuffled.repartition(at).sortWithinPartitions(at).drop(at)
