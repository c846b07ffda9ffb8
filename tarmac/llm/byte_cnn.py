"""Language identification by a convolutional network over bytes.

Bytes are embedded; filters two, three and four bytes wide slide over a window of fixed
length; each filter's largest response feeds a softmax over the languages. The network
is trained in numpy on a bounded sample of labelled windows. For prediction, embedding and
filters are multiplied out into tables for pairs of bytes, so a response is a sum of two
table rows. Whole texts are cut into windows, and the windows' probabilities averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import small_batches, stored

WIDTHS = (2, 3, 4)
UNKNOWN = "und"


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def pack_windows(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid end to end, cut into rows of ``length`` bytes, the last of each padded with zeros.

    Also returns each row's text and the bytes that it holds.
    """
    rows = np.maximum(1, -(-sizes // length))
    text = np.repeat(np.arange(len(sizes)), rows)
    row = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    held = np.clip(sizes[text] - row * length, 0, length)
    out = np.zeros((len(text), length), np.uint8)
    out[np.arange(length) < held[:, None]] = data
    return out, text, held


@dataclass
class ByteNetwork:
    """Parameters of the network and the languages that it tells apart."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], dim: int, per_width: int, rng: np.random.Generator) -> ByteNetwork:
        filters = [rng.normal(0, 0.3, (w, dim, per_width)).astype(np.float32) for w in WIDTHS]
        return cls(
            languages, rng.normal(0, 0.5, (256, dim)).astype(np.float32), filters,
            rng.normal(0, 0.1, (per_width * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, by parameter. Only the largest response of a filter counts."""
        n, length = windows.shape
        pooled, places = [], []
        for f in self.filters:
            tables = [self.embedding @ part for part in f]
            seen = sum(t[windows[:, j : length - len(f) + 1 + j]] for j, t in enumerate(tables))
            places.append(seen.argmax(axis=1))
            pooled.append(np.take_along_axis(seen, places[-1][:, None], axis=1)[:, 0])
        hidden = np.concatenate(pooled, axis=1)
        active = np.maximum(hidden, 0)
        error = softmax(active @ self.output + self.bias)
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ self.output.T) * (hidden > 0)
        d_embedding, d_filters, at = np.zeros_like(self.embedding), [], 0
        for f, place in zip(self.filters, places):
            own, d = back[:, at : at + f.shape[2]], np.zeros_like(f)
            for j in range(len(f)):
                byte = np.take_along_axis(windows, place + j, axis=1)
                d[j] = np.einsum("nfd,nf->df", self.embedding[byte], own)
                np.add.at(d_embedding, byte, own[..., None] * f[j].T)
            d_filters.append(d)
            at += f.shape[2]
        return [d_embedding, *d_filters, active.T @ error, error.sum(axis=0)]

    def prepare(self) -> None:
        """Multiply out the tables used by ``probabilities``."""
        two, three, four = ([self.embedding @ part for part in f] for f in self.filters)

        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:  # indexed by first + 256 * second byte
            return (a[None, :, :] + b[:, None, :]).reshape(1 << 16, -1)

        self.first = np.ascontiguousarray(np.concatenate([pair(*two), pair(*three[:2]), pair(*four[:2])], axis=1))
        self.third, self.second = three[2], pair(*four[2:])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each language (column) for each window (row)."""
        out, k = [], self.second.shape[1]
        for low in range(0, len(windows), 256):
            part = windows[low : low + 256].T  # byte by window: the pool then runs over whole rows
            pairs = part[:-1].astype(np.uint16) | (part[1:].astype(np.uint16) << 8)
            seen = self.first.take(pairs[:-2], axis=0)
            seen[..., k : 2 * k] += self.third.take(part[2:-1], axis=0)
            seen[..., 2 * k :] += self.second.take(pairs[2:], axis=0)
            out.append(softmax(np.maximum(seen.max(axis=0), 0) @ self.output + self.bias))
        return np.concatenate(out) if out else np.empty((0, len(self.languages)), np.float32)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, batch: int = 64, dim: int = 8, per_width: int = 8, seed: int = 3) -> ByteNetwork:
    """Fit a network by Adam; the same data and seed give the same network."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.new(languages, dim, per_width, rng)
    mean = [np.zeros_like(p) for p in net.parameters()]
    square, step = [np.zeros_like(p) for p in net.parameters()], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for low in range(0, len(order), batch):
            own, step = order[low : low + batch], step + 1
            for p, g, m, s in zip(net.parameters(), net.gradients(windows[own], labels[own]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_windows(docs: DataFrame, lang: str, text: str, length: int, per_language: int, seed: int) -> DataFrame:
    """``lang, part``: one piece from a random place of each of up to ``per_language`` texts of each language.

    The texts of the smallest hashes are taken. Hashes above a bound are dropped where they are read, as a language's
    number of texts tells about how many lie below, so the task that ranks a language gets about
    eight times ``per_language`` texts, however large the table is.
    """
    mix = F.xxhash64(F.lit(seed), F.col(text))
    start = 1 + F.pmod(mix, F.greatest(F.length(text) - length, F.lit(1)))
    parts = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.substring(F.col(text), start.cast("int"), F.lit(length)).alias("part"), mix.alias("mix")
    )
    counts = stored(docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")), "language_counts")
    share = (F.col("mix") / 2.0**63 + 1) / 2
    near = parts.join(counts, "lang").where(share <= 8 * per_language / F.col("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("mix", "part"))
    return near.withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "part")


def identify_languages(
    docs: DataFrame,
    learn_from: Column | None = None,
    length: int = 256,
    per_language: int = 1000,
    seed: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    The network learns from the rows with a non-null ``lang`` that meet ``learn_from``:
    one window of ``length`` characters from up to ``per_language`` texts of each
    language, chosen by a hash of the text. ``score`` is the mean probability of the
    predicted language over all windows of the whole text, weighted by their bytes. Null
    texts and texts without a letter get ``und`` and score 0, and so does every text where
    there is nothing to learn from. Equal texts get equal predictions.
    """
    known = docs if learn_from is None else docs.where(learn_from)
    sample = labelled_windows(known, lang, text, length, per_language, seed).toPandas().sort_values(["lang", "part"])
    languages = sorted(sample["lang"].unique())
    net = None
    if languages:
        raw = [p.encode()[:length] for p in sample["part"]]
        windows, _, _ = pack_windows(np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw]), length)
        net = train(windows, np.searchsorted(languages, sample["lang"]), languages, seed=seed)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if net:
            net.prepare()
        for batch in small_batches(batches, 2 << 20):
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            if net:
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                rows, owner, held = pack_windows(data, np.diff(offsets), length)
                weight = np.maximum(held, 1).astype(np.float64)
                total = np.zeros((len(texts), len(languages)))
                np.add.at(total, owner, net.probabilities(rows) * weight[:, None])
                total /= np.bincount(owner, weight)[:, None]
                best = total.argmax(axis=1)
                letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                names = np.where(letters, np.array(languages, object)[best], UNKNOWN)
                scores = np.where(letters, total[np.arange(len(best)), best], 0.0)
            else:
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
