"""Find passages of benchmark items in documents by edit distance.

The CGK embedding walks through a sequence of words and repeats or passes each word
by a random bit that depends on the word and the step. Two sequences that differ in few
edits fall back into step after each one, so their embeddings agree in most places:
edit distance becomes Hamming distance. Windows of a document that are as long as an
item are embedded like the item, and a few sampled places of both are compared. This is
repeated with new random bits until a passage with the most edits allowed is found with
the wanted probability. What agrees is verified by its exact edit distance.

Only windows that could pass that last check are embedded at all: an edit breaks two
word pairs at most, so a match must hold a known number of the item's own word pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import free_name, small_batches

HITS = "array<struct<item_id: {}, first_word: int, n_words: int, edits: int>>"


def word_lists(texts: pa.Array) -> pa.Array:
    """The words of each text, in lower case; none for null."""
    return pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))


def pair_slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """A slot of so many bits for each pair of neighbouring words."""
    x = codes[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + codes[1:].astype(np.uint64)
    return ((x * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)


def spread(low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``low[i], low[i] + 1, ...``, ``sizes[i]`` numbers for every i."""
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def sampled_walks(codes: np.ndarray, starts: np.ndarray, n: int, repetitions: int, places: int, seed: int = 0) -> np.ndarray:
    """Hashes of ``places`` sampled places of the embedding of every window of ``n`` words.

    One row for each repetition, which has its own random bits and places, and one
    column for each window.
    """
    rng = np.random.default_rng([seed, n])
    sampled = rng.permuted(np.tile(np.arange(2 * n), (repetitions, 1)), axis=1) < places
    mixes = rng.integers(1, 2**63, sampled.shape).astype(np.uint64) | np.uint64(1)
    at, key = np.zeros((repetitions, len(starts)), np.int64), np.zeros((repetitions, len(starts)), np.uint64)
    for step in range(2 * n):
        word = np.where(at < n, codes[starts + np.minimum(at, n - 1)], -2).view(np.uint64)
        rows = np.flatnonzero(sampled[:, step])
        key[rows] = (key[rows] ^ word[rows]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)
        at += (((word + np.uint64(3)) * mixes[:, step, None]) >> np.uint64(63)).view(np.int64)
    return key


def stride(n: int) -> int:
    """How far apart windows of ``n`` words may begin: the shift counts as a few more edits."""
    return 1 + n // 12


def best_match(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """The least edits that turn ``item`` into a run of ``region``, with the run's start and end."""
    width = len(region) + 1
    cost, begin, places = np.zeros(width, np.int64), np.arange(width), np.arange(width)
    for word in item:
        swap, drop = np.append(cost[0] + 1, cost[:-1] + (region != word)), cost + 1
        use = swap < drop
        use[0] = False
        new = np.where(use, swap, drop)
        start = np.where(use, np.append(begin[0], begin[:-1]), begin)
        # Insertions: the best cost to the left plus the distance from there.
        lead = np.minimum.accumulate(((new - places) << 32) + places)
        origin = lead & 0xFFFFFFFF
        cost, begin = (lead >> 32) + places, start[origin]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


@dataclass
class Items:
    """Benchmark items as word codes, with what is needed to find them in documents."""

    ids: list
    words: pa.Array
    codes: list[np.ndarray]
    max_edits: float
    recall: float = 0.99

    @classmethod
    def of(cls, ids: list, texts: list[str], max_edits: float, min_words: int, recall: float) -> Items:
        lists = word_lists(pa.array(texts, pa.string()))
        long = pc.greater_equal(pc.list_value_length(lists), min_words)
        lists, ids = lists.filter(long), [i for i, keep in zip(ids, long.to_pylist()) if keep]
        words = lists.flatten().unique()
        flat = pc.index_in(lists.flatten(), value_set=words).to_numpy(zero_copy_only=False).astype(np.int64)
        items = cls(ids, words, np.split(flat, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]) if ids else [], max_edits, recall=recall)
        items.prepare()
        return items

    def edits(self, n: int) -> int:
        return math.floor(self.max_edits * n + 1e-9)

    def prepare(self) -> None:
        self.lengths = np.array([len(c) for c in self.codes], np.int64)
        self.needed = np.array([len(c) - 1 - 2 * self.edits(len(c)) for c in self.codes], np.int64)
        self.bits = min(24, 5 + max(11, int(self.lengths.sum()).bit_length()))
        owners = np.repeat(np.arange(len(self.codes)), self.lengths - 1)
        slots = np.concatenate([np.empty(0, np.int64), *(pair_slots(c, self.bits) for c in self.codes)])
        pairs = np.unique(np.stack([slots, owners]), axis=1)
        self.owners, self.slots = pairs[1], np.searchsorted(pairs[0], np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.by_length = {int(n): np.flatnonzero(self.lengths == n) for n in np.unique(self.lengths)}
        self.walks = {n: self.needed_walks(n) for n in self.by_length}
        self.keys = {}
        for n, own in self.by_length.items():
            keys = sampled_walks(np.concatenate([self.codes[i] for i in own]), np.arange(len(own)) * n, n, *self.walks[n])
            order = np.argsort(keys, axis=1)
            self.keys[n] = np.take_along_axis(keys, order, axis=1), own[order]

    def needed_walks(self, n: int, copies: int = 100, trials: int = 128) -> tuple[int, int]:
        """How often to embed items of ``n`` words, and how many places to compare.

        That is as often as items with the most edits allowed need to meet their copies with
        the wanted probability, measured on copies with made-up random edits. Three places tell
        items apart best, but those of long items seldom all agree: fewer are compared then.
        """
        rng, both = np.random.default_rng([1, n]), []
        for i in range(copies):
            codes = copy = self.codes[self.by_length[n][i % len(self.by_length[n])]]
            for _ in range(self.edits(n)):
                at, kind = rng.integers(len(copy)), rng.integers(3)
                copy = np.delete(copy, at) if kind == 0 else np.insert(copy, at, -1) if kind == 1 else np.where(np.arange(len(copy)) == at, -1, copy)
            both += [codes, np.concatenate([np.full(stride(n) // 2, -1), copy, np.full(n, -1)])[:n]]
        flat, places = np.concatenate(both), 3
        while True:
            keys = sampled_walks(flat, np.arange(2 * copies) * n, n, trials, places, seed=1)
            met = (keys[:, ::2] == keys[:, 1::2]).sum(axis=0)
            # The chance that so many of the trials, drawn at random, hold none in which a copy was met.
            drawn = np.arange(trials)
            missed = np.cumprod(np.maximum(trials - met[:, None] - drawn, 0) / (trials - drawn), axis=1).mean(axis=0)
            if missed[trials // 2 - 1] <= 1 - self.recall:
                return int(np.argmax(missed <= 1 - self.recall)) + 1, places
            places, trials = (places - 1, trials) if places > 1 else (1, 2 * trials)

    def windows(self, flat: np.ndarray, bounds: np.ndarray) -> dict[int, np.ndarray]:
        """By length, the starts of windows that hold enough word pairs of an item so long.

        Of neighbouring starts one in ``stride`` is taken; a match has several.
        """
        known = (flat[:-1] >= 0) & (flat[1:] >= 0)
        edges = bounds[1:-1]
        known[edges[(edges > 0) & (edges < len(flat))] - 1] = False  # pairs across two texts
        places = np.flatnonzero(known)
        slot = pair_slots(flat, self.bits)[places]
        sizes = self.slots[slot + 1] - self.slots[slot]
        item, place = self.owners[spread(self.slots[slot], sizes)], np.repeat(places, sizes)
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        last = np.arange(len(item)) + self.needed[item] - 1
        fits = last < len(item)
        first, last = np.flatnonzero(fits), last[fits]
        n = self.lengths[item[first]]
        close = (item[first] == item[last]) & (place[last] - place[first] <= n - 2)
        low, high, n = place[last[close]] - n[close] + 2, place[first[close]], n[close]
        low, high = np.maximum(low, 0), np.minimum(high, len(flat) - n)
        found = {}
        for length in np.unique(n):
            own = (n == length) & (low <= high)
            starts = np.unique(spread(low[own], high[own] - low[own] + 1))
            found[int(length)] = starts[np.unique(starts // stride(length), return_index=True)[1]]
        return found

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The items found in each text, with place and edits of the best match of each."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        if not self.codes:
            return found
        lists = word_lists(texts)
        flat = pc.fill_null(pc.index_in(lists.flatten(), value_set=self.words), -1).to_numpy().astype(np.int64)
        if len(flat) < 2:
            return found
        # Unknown words around all texts, so that a window may be longer than what the batch holds.
        around = np.full(self.lengths.max(), -1)
        flat = np.concatenate([around, flat, around])
        bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py() + len(around)
        meets: dict[tuple[int, int], list[int]] = {}
        for n, starts in self.windows(flat, bounds).items():
            asking = sampled_walks(flat, starts, n, *self.walks[n])
            for keys, own, asked in zip(*self.keys[n], asking):
                low, high = np.searchsorted(keys, asked), np.searchsorted(keys, asked, "right")
                for at in np.flatnonzero(low < high):
                    middle = min(max(int(starts[at]) + n // 2, bounds[0]), bounds[-1] - 1)
                    doc = int(np.searchsorted(bounds, middle, "right")) - 1
                    for item in own[low[at] : high[at]]:
                        meets.setdefault((doc, int(item)), []).append(int(starts[at]))
        for (doc, item), starts in sorted(meets.items()):
            codes = self.codes[item]
            spare, best = self.edits(len(codes)), None
            for low, high in merged(sorted(set(starts)), len(codes)):
                begin, end = max(low - spare, bounds[doc]), min(high + len(codes) + spare, bounds[doc + 1])
                if np.isin(pair_slots(flat[begin:end], self.bits), pair_slots(codes, self.bits)).sum() < self.needed[item]:
                    continue  # the window was embedded for another item
                edits, first, last = best_match(codes, flat[begin:end])
                if edits <= spare and (best is None or edits < best["edits"]):
                    best = {"item_id": self.ids[item], "first_word": int(begin + first - bounds[doc]), "n_words": last - first, "edits": edits}
            if best:
                found[doc].append(best)
        return found


def merged(starts: list[int], n: int) -> list[tuple[int, int]]:
    """Runs of sorted starts that lie less than ``n`` apart, as (first, last)."""
    runs: list[tuple[int, int]] = []
    for s in starts:
        runs = [*runs[:-1], (runs[-1][0], s)] if runs and s - runs[-1][1] < n else [*runs, (s, s)]
    return runs


def benchmark_hits(
    items: DataFrame,
    text: Column,
    item_id: str = "item_id",
    item_text: str = "text",
    max_edits: float = 0.2,
    min_words: int = 5,
    recall: float = 0.99,
    block: int = 20_000,
) -> Column:
    """An array column with the benchmark items that ``text`` contains.

    An item is contained if some run of the text's words turns into it by edits of whole
    words, at most ``max_edits`` of its length. Letter case is ignored. Each struct has
    ``item_id``, ``first_word``, ``n_words`` and ``edits`` of the best run. Items that are
    null or have under ``min_words`` words tell nothing and are never found; of equal
    items each is reported. A null or empty text, and an empty benchmark, give no hits.

    Items are sent to the tasks in blocks of about ``block``, so each task holds one
    bounded block for each column expression; whole texts are searched for all blocks.
    """
    kind = items.schema[item_id].dataType.simpleString()
    rows = items.select(item_id, item_text).where(F.col(item_text).isNotNull())
    blocks = max(1, math.ceil(rows.count() / block))
    found = []
    for number in range(blocks):
        part = rows.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == number).collect()
        index = Items.of([r[0] for r in part], [r[1] for r in part], max_edits, min_words, recall)
        found.append(_finder(index, kind)(text))
    return F.concat(*found)


def _finder(index: Items, kind: str):
    @F.arrow_udf(HITS.format(kind))
    def find(texts: pa.Array) -> pa.Array:
        batches = small_batches([pa.RecordBatch.from_arrays([texts], ["text"])])
        fields = [("item_id", pa.from_numpy_dtype("int64") if kind in ("bigint", "long") else pa.int32() if kind == "int" else pa.string()),
                  ("first_word", pa.int32()), ("n_words", pa.int32()), ("edits", pa.int32())]
        return pa.array([hits for part in batches for hits in index.find(part.column(0))], pa.list_(pa.struct(fields)))

    return find


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, edits`` for each item found in each document."""
    hits = benchmark_hits(items, F.col(text), **limits)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(hits).alias("hit")).select("doc_id", "hit.*")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The documents that contain no item, in the columns of ``docs``."""
    name = free_name(docs, "hits")
    return docs.withColumn(name, benchmark_hits(items, F.col(text), **limits)).where(F.size(name) == 0).drop(name)
