"""Remove passages that occur earlier in the corpus.

A window is a run of ``window`` words. A word is removed if it lies in a window whose
words also start earlier: in a document of smaller id, or before in the same document.

Windows are brought together by their contents. Of the short word runs in a window, the
one with the smallest hash is its anchor; neighbouring windows mostly share one, and form
a segment. Equal windows have equal anchors, so only segments whose anchor occurs twice
or more can hold a repeat. These segments are dealt to shards by anchor. Of equal segments
the earliest alone is sent on, which turns a group of copies of any size into one. Where the
segments of one anchor would overfill a shard, as those around a very common phrase, they are
cut into single windows, which are dealt by their contents.

Each shard builds a compressed full-text index of its segments, in the order of the corpus,
and streams them through it by backward search. This gives their matching statistics: how
long a run of words up to each place also begins earlier. Where it reaches the length of a
window, that window is a repeat. What comes back is where windows occur first. All other
windows of the candidate segments are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.fm_index import FMIndex
from tarmac.llm.frames import small_batches, stored

_BASE = 0x9E3779B97F4A7C15
ANCHOR_WORDS = 4


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 up to n, modulo 2 to the 64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Words:
    """The words of a batch of texts, found and hashed all at once."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = ~((body == 32) | ((body >= 9) & (body <= 13)))
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[offsets[:-1][offsets[:-1] < len(body)]] = inside[offsets[:-1][offsets[:-1] < len(body)]]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        self.starts, self.ends, self.body = np.flatnonzero(opens), np.flatnonzero(closes) + 1, body
        self.bounds = np.searchsorted(self.starts, offsets)
        # A word's hash is a polynomial of its bytes: a difference of two running sums, moved to place 0.
        sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum((body + np.uint64(1)) * powers(_BASE, len(body))[:-1], out=sums[1:])
        back = powers(pow(_BASE, -1, 1 << 64), len(body))
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * back[self.starts])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words; the last n - 1 places stand for shorter runs."""
    out = np.zeros(len(words), np.uint64)
    for j in range(n):
        out[: len(words) - j] = out[: len(words) - j] * np.uint64(_BASE) + words[j:]
    return mixed(out)


def sliding(pick, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``n`` values from each place on, fewer at the end."""
    out, width = values.copy(), 1
    while width < n:
        step = min(width, n - width)
        out[:-step] = pick(out[:-step], out[step:])
        width += step
    return out


class Anchors:
    """The anchor of every window of the texts, 0 where no whole window begins."""

    def __init__(self, words: Words, window: int):
        self.span = window - ANCHOR_WORDS + 1
        self.text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        self.full = np.arange(len(self.text)) + window <= words.bounds[self.text + 1]
        self.runs = run_hashes(words.hashes, ANCHOR_WORDS)
        self.least = np.where(self.full, sliding(np.minimum, self.runs, self.span), np.uint64(0)) if self.full.any() else self.runs * np.uint64(0)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and anchor of every place that is the anchor of some window."""
        if not self.full.any():
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        most = sliding(np.maximum, self.least[::-1], self.span)[::-1]  # of the windows that hold a place
        at = np.flatnonzero((most == self.runs) & (most > 0))
        return self.text[at], self.runs[at]

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with one anchor: text, first word, number of windows, anchor."""
        new = self.full.copy()
        new[1:] &= (self.least[1:] != self.least[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(np.cumsum(self.full)[first] - 1, self.full.sum()))
        return self.text[first], first, count, self.least[first]


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """``document, anchor`` for every place that anchors a window."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, anchor = Anchors(Words(batch.column("text")), window).places()
            document = batch.column("document").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(document), pa.array(anchor.view(np.int64))], ["document", "anchor"])

    return docs.select("document", "text").mapInArrow(find, "document long, anchor long")


def candidates(words: Words, lists: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """The segments of a batch whose anchor is in the list of their document."""
    text, first, count, anchor = Anchors(words, window).segments()
    lists = lists.fill_null([])
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    # A document's number is mixed into its anchors, so one sorted list serves the whole batch.
    mark = np.unique(mixed(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + mixed(owner.astype(np.uint64))))
    asked = mixed(anchor + mixed(text.astype(np.uint64)))
    at = np.searchsorted(mark, asked)
    hit = np.zeros(len(asked), bool)
    hit[at < len(mark)] = mark[at[at < len(mark)]] == asked[at < len(mark)]
    return text[hit], first[hit], count[hit], anchor[hit]


def single_windows(segments: DataFrame, window: int) -> DataFrame:
    """The windows of the segments as segments of their own; of equal ones the earliest."""
    at = F.explode(F.sequence(F.lit(0), F.col("n_words") - window))
    cut = segments.withColumn("at", at).select(
        "anchor", F.substring("content", 4 * F.col("at") + 1, F.lit(4 * window)).alias("content"),
        F.struct("id", "document", (F.col("start") + F.col("at")).alias("start")).alias("first"),
    )
    return cut.groupBy("anchor", "content").agg(F.min("first").alias("first")).select("anchor", "content", "first.*")


def dealt_to_shards(segments: DataFrame, window: int, shard_words: int) -> DataFrame:
    """``segments`` with a number ``shard``, such that equal windows share one of about ``shard_words``."""
    sizes = segments.groupBy("anchor").agg(F.sum("n_words").alias("words"), F.sum(F.col("n_words") - window + 1).alias("windows"))
    large = F.col("words") > shard_words
    total, cut = sizes.agg(F.sum(F.when(large, F.col("windows") * window).otherwise(F.col("words"))), F.max(large)).first()
    n_shards = F.lit(int((total or 0) // shard_words) + 1)
    by_anchor = F.pmod(F.xxhash64("anchor"), n_shards).alias("shard")
    columns = ["anchor", "content", "id", "document", "start"]
    if not cut:
        return segments.select(*columns, by_anchor)
    overfull = sizes.where(large).select("anchor")
    windows = single_windows(segments.join(overfull, "anchor", "left_semi"), window)
    return segments.join(overfull, "anchor", "left_anti").select(*columns, by_anchor).union(
        windows.select(*columns, F.pmod(F.xxhash64("content"), n_shards))
    )


def match_lengths(words: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """For every window of the segments, the longest run up to its end that also begins earlier.

    Segment ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``. Lengths below ``window`` are 0,
    and those above twice that count as that. A run that occurs nowhere else rules out all windows
    that hold it, so the search goes on behind its first word.
    """
    n_words = np.diff(bounds)
    symbols = np.zeros(len(words) + len(n_words), np.int64)
    symbols[np.arange(len(words)) + np.repeat(np.arange(len(n_words)), n_words)] = np.unique(words, return_inverse=True)[1] + 1
    index = FMIndex(symbols, 2 * window)
    n_windows = n_words - window + 1
    before = np.cumsum(n_windows) - n_windows
    ends = np.arange(n_windows.sum()) + np.repeat(bounds[:-1] + np.arange(len(n_words)) - before, n_windows) + window
    lengths = np.zeros(len(ends), np.int64)
    # Long segments are searched from several windows at once.
    at = np.flatnonzero((np.arange(len(ends)) - np.repeat(before, n_windows)) % window == 0)
    stop = np.append(at[1:], len(ends))
    while len(at):
        found = index.match(ends[at], window)
        lengths[at] = np.where(found >= window, found, 0)
        at = at + np.maximum(window - found, 1)
        at, stop = at[at < stop], stop[at < stop]
    return lengths


def first_windows(shard: pa.Table, window: int) -> pa.Table:
    """Where windows of a shard's segments occur first, as runs of starts: ``document, start, count``."""
    shard = shard.sort_by([("id", "ascending"), ("document", "ascending"), ("start", "ascending")])
    contents = shard["content"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(contents.buffers()[1], np.int64)[contents.offset : contents.offset + len(contents) + 1]
    words = np.frombuffer(contents.buffers()[2], "<u4")[offsets[0] // 4 : offsets[-1] // 4]
    bounds = (offsets - offsets[0]) // 4
    n_windows = np.diff(bounds) - window + 1
    segment = np.repeat(np.arange(len(n_windows)), n_windows)
    inner = np.arange(len(segment)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    first = match_lengths(words, bounds, window) == 0
    begin = first.copy()
    begin[1:] &= ~first[:-1] | (segment[1:] != segment[:-1])
    at = np.flatnonzero(begin)
    count = np.diff(np.append(np.cumsum(first)[at] - 1, first.sum()))
    start = shard["start"].to_numpy()[segment[at]] + inner[at]
    return pa.table({"document": shard["document"].to_numpy()[segment[at]], "start": start.astype(np.int64), "count": count})


def covered(starts: np.ndarray, n: int, window: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of the marked ``starts``."""
    change = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    np.add.at(change, np.minimum(at + window, n), -1)
    return np.cumsum(change[:n]) > 0


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_words: int = 2_000_000, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text, kept_sha256`` for every row of ``docs``.

    Words are parted by ASCII white space and compared as they are. ``kept_text`` has the
    words that stay, joined by single spaces; the last column is its SHA-256 in lower-case
    hexadecimal. All windows are judged on the input. A null text has no words. A null id
    comes before all others, and of rows with equal ids that with the smaller hash of its
    text comes first; rows that agree in id and text count as one document. Other columns
    are ignored, and an empty table gives an empty one.

    ``shard_words`` is about how many words one index holds. Words are told apart by 32 bits
    of their hashes, each within a window of otherwise equal words.
    """
    identity = F.xxhash64(F.col(doc_id), F.col(text)).alias("document")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), identity)
    found = stored(anchors(rows, window), "anchors")
    # Stored, so that Spark sees the documents' side of the join by itself and can split a very common anchor.
    repeated = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors")
    lists = found.join(repeated, "anchor").groupBy("document").agg(F.collect_set("anchor").alias("anchors"))
    marked = stored(rows.join(lists, "document", "left"), "marked_documents")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            own, first, count, anchor = candidates(words, batch.column("anchors"), window)
            codes = words.hashes.astype("<u4").tobytes()
            contents = [codes[4 * a : 4 * b] for a, b in zip(first.tolist(), (first + count + window - 1).tolist())]
            ids = batch.column("doc_id").fill_null(int(np.iinfo(np.int64).min)).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(contents, pa.binary()), pa.array(ids[own]),
                 pa.array(batch.column("document").to_numpy()[own]), pa.array(first - words.bounds[own])],
                ["anchor", "content", "id", "document", "start"],
            )

    cuts = marked.where("anchors is not null").mapInArrow(cut, "anchor long, content binary, id long, document long, start long")
    earliest = cuts.groupBy("anchor", "content").agg(F.min(F.struct("id", "document", "start")).alias("first"))
    n_words = (F.length("content") / 4).cast("int").alias("n_words")
    segments = stored(earliest.select("anchor", "content", n_words, "first.*"), "segments")
    shards = dealt_to_shards(segments, window, shard_words)
    kept = shards.groupBy("shard").applyInArrow(lambda shard: first_windows(shard, window), "document long, start long, count long")
    firsts = kept.groupBy("document").agg(F.collect_list(F.struct("start", "count")).alias("firsts"))

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            own, first, count, _ = candidates(words, batch.column("anchors"), window)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + count, -1)
            lists = batch.column("firsts").fill_null([])
            runs, owner = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            begin = words.bounds[owner] + runs.field("start").to_numpy()
            np.add.at(change, begin, -1)
            np.add.at(change, begin + runs.field("count").to_numpy(), 1)
            removed = covered(np.cumsum(change[:-1]) > 0, len(words.starts), window)
            body, texts = words.body.tobytes(), []
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                stay = a + np.flatnonzero(~removed[a:b])
                texts.append(b" ".join([body[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            sums = np.concatenate([[0], np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(sums[words.bounds])),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    joined = marked.join(firsts, "document", "left").select("doc_id", "text", "anchors", "firsts")
    return joined.mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
