"""Exact URL rules by a cascade of Bloom filters.

A Bloom filter of a list answers wrongly for a few keys outside it. Where all keys
that will ever be asked for are known, those can be listed too: the second filter
holds the wrong answers of the first, the third those of the second, and so on until
none is left. The first level that lacks a key then decides: after an odd number of
hits the key is listed, after an even number it is not. Here the keys asked for are
the host and path prefixes of all URLs of a corpus, so the answers are exact for it
and no URL is joined with the list.

The filters take a few bytes for each listed key. The rate of the first level is set
by the sizes of the list and of the corpus, so that its wrong answers are about as
many as the listed keys, however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import stored


@dataclass
class BloomFilter:
    """A set of 64-bit hashes with false positives at the given rate."""

    n_bits: int
    n_hashes: int
    seed: int
    bits: np.ndarray = field(repr=False)

    @classmethod
    def sized(cls, n_keys: int, rate: float, seed: int) -> BloomFilter:
        n_bits = max(64, math.ceil(-n_keys * math.log(rate) / math.log(2) ** 2))
        return cls(n_bits, max(1, round(-math.log2(rate))), seed, np.zeros(n_bits // 8 + 1, np.uint8))

    def places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        with np.errstate(over="ignore"):
            x = (hashes.astype(np.uint64) ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            step = (x >> np.uint64(32)) | np.uint64(1)
            for _ in range(self.n_hashes):
                yield (x >> np.uint64(16)) % np.uint64(self.n_bits)
                x = x + (step << np.uint64(20)) + step

    def add(self, hashes: np.ndarray) -> None:
        for at in self.places(hashes):
            np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in self.places(hashes):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


@dataclass
class Cascade:
    """Bloom filters by level; exact for the keys it was built over."""

    levels: list[BloomFilter]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        depth, alive = np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        for level in self.levels:
            alive &= level.has(hashes)
            depth += alive
        return depth % 2 == 1


def build_cascade(listed: np.ndarray, universe: DataFrame, key: str, most_bytes: int = 64 << 20) -> Cascade:
    """Levels that tell the ``listed`` hashes from all other values of ``universe[key]``.

    ``universe`` is read once, to find the wrong answers of the first level; those are
    about as many as the listed keys and come to the driver, where the other levels are
    made. A list whose filters would take more than ``most_bytes`` raises an error.
    """
    listed = np.unique(listed)
    if not len(listed):
        return Cascade([])
    size = universe.agg(F.approx_count_distinct(key)).first()[0]
    rate = min(0.5, len(listed) / max(size, 1))
    first = BloomFilter.sized(len(listed), rate, 0)
    if len(first.bits) > most_bytes:
        raise ValueError(f"{len(listed)} listed keys need a filter of {len(first.bits)} bytes; {most_bytes} are allowed")
    first.add(listed)

    def positives(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys in frames:
            values = keys[key].to_numpy()
            yield keys[first.has(values) & ~np.isin(values, listed)]

    wrong = universe.select(key).where(F.col(key).isNotNull()).mapInPandas(positives, f"{key} long").distinct()
    inside, outside = listed, np.array([r[0] for r in wrong.toLocalIterator()], np.int64)
    levels = [first]
    while len(outside):
        level = BloomFilter.sized(len(outside), 0.5, len(levels))
        level.add(outside)
        levels.append(level)
        inside, outside = outside, inside[level.has(inside)]
    return Cascade(levels)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, most_labels: int, most_parts: int) -> Column:
    """Every ``host suffix + path prefix`` that a rule could have, the longest first.

    Rules have ``most_labels`` host labels and ``most_parts`` slashes at most, so longer
    suffixes and prefixes can't be listed.
    """
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.sequence(F.least(F.size(labels), F.lit(most_labels)), F.lit(1), F.lit(-1)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    slashes = F.least(F.size(parts) - 1, F.lit(most_parts))
    paths = F.when(
        slashes > 0,
        F.transform(F.sequence(slashes, F.lit(1), F.lit(-1)), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` maps ``host/path/`` to a verdict. A rule fits its host and all subdomains
    if the path begins with the rule's; the rule with the longest host wins, then that
    with the longest path. Without one, ``rule`` is null and the verdict ``default``.
    Rows whose URL is null or has no ``://`` have an empty host and path and fit no
    rule. Repeated rows are judged alike, an empty table gives an empty one, and other
    columns are ignored.
    """
    if bad := [r for r in rules if not r.endswith("/") or r.startswith("/")]:
        raise ValueError(f"rules need a host and end in a slash: {bad}")
    spark = pages.sparkSession
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    most_labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    keyed = rows.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), most_labels, max((r.count("/") for r in rules), default=1)))
    keyed = stored(keyed.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k))), "url_keys")
    universe = keyed.select(F.explode("hashes").alias("hash"))
    names = spark.createDataFrame([(r, v) for r, v in rules.items()], "rule string, verdict string")
    listed = names.select(F.xxhash64("rule").alias("hash"), "verdict").toPandas()
    cascades = {
        verdict: build_cascade(own["hash"].to_numpy(), universe, "hash") for verdict, own in listed.groupby("verdict")
    }

    @F.pandas_udf("at int, verdict string")
    def longest(hashes: pd.Series) -> pd.DataFrame:
        sizes = hashes.map(len).to_numpy()
        flat = np.concatenate([*hashes, np.empty(0, np.int64)]).astype(np.int64)
        row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, verdicts = np.full(len(sizes), np.iinfo(np.int32).max), np.full(len(sizes), None, object)
        for verdict, cascade in cascades.items():
            hit = np.flatnonzero(cascade.has(flat))[::-1]  # the first hit of a row is written last
            own = np.full(len(sizes), np.iinfo(np.int32).max)
            own[row[hit]] = place[hit]
            verdicts[own < at] = verdict
            at = np.minimum(at, own)
        return pd.DataFrame({"at": pd.Series(at + 1).where(at < np.iinfo(np.int32).max, 0).astype("int32"), "verdict": verdicts})

    judged = keyed.withColumn("found", longest("hashes"))
    return judged.select(
        "page_id", "host", "path",
        F.when(F.col("found.at") > 0, F.get("keys", F.col("found.at") - 1)).alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
