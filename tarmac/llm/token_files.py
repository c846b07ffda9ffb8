"""Documents as flat files of token ids.

A folder of token files holds, for every partition of the input:

* ``NAME.tokens``: the ids of its documents one after another, little-endian
  unsigned integers of 16 bits, or of 32 where the vocabulary needs them;
* ``NAME.offsets``: where each document begins in that file, and the end of the
  last, as unsigned 64-bit integers that count ids;
* ``NAME.documents``: the document ids as signed 64-bit integers. The smallest such
  integer stands for a null.

The Parquet table ``shards`` names the files in order. Its ``base`` is the number of
ids in all earlier files, a prefix sum over the partitions, so that document i of a
file begins at ``base + offsets[i]`` in the whole corpus. All files can be memory-mapped.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.frames import kept_in_worker, small_batches

NO_ID = np.iinfo(np.int64).min
SHARD = "part int, name string, documents long, tokens long, width int"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder's URI or path, and the path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


class WordEncoder:
    """Encodes texts by encoding each distinct word once.

    This equals encoding the whole text for tokenizers that drop white space and
    never join what it parts. Words met before are kept from batch to batch, up to
    ``most_words``; then the store starts afresh.
    """

    def __init__(self, tokenizer: str, most_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.most_words = Tokenizer.from_str(tokenizer), most_words
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Words of plain letters can skip normalising and splitting where these leave letters as they are.
        letters, self.model = "abcdefghijklmnopqrstuvwxyz", self.tokenizer.model
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = (normalizer is None or normalizer.normalize_str(letters) == letters) and (
            splitter is not None and [piece for piece, _ in splitter.pre_tokenize_str(letters)] == [letters]
        )
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, self.dtype), np.zeros(1, np.int64)

    def learn(self, new: pa.Array) -> None:
        words = new.to_numpy(zero_copy_only=False).tolist()
        plain = pc.match_substring_regex(new, "^[a-z]+$").to_numpy(zero_copy_only=False) & self.plain
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        ids = [[t.id for t in self.model.tokenize(w)] if p else next(others).ids for w, p in zip(words, plain)]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) + self.ends[-1]
        flat = np.fromiter((i for x in ids for i in x), self.dtype, int(ends[-1] - self.ends[-1]) if len(ends) else 0)
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.ends = np.concatenate([self.ids, flat]), np.concatenate([self.ends, ends])

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the words stand in the store; new ones are encoded and added."""
        at = pc.index_in(words, value_set=self.words)
        new = pc.is_null(at).to_numpy(zero_copy_only=False)
        if not new.any():
            return at.to_numpy().astype(np.int64)
        if len(self.words) + new.sum() > self.most_words:
            self.clear()
            new[:] = True
        at = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        at[new] = len(self.words) + np.arange(new.sum())
        self.learn(words.filter(pa.array(new)))
        return at

    def encode(self, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``end_id``, and the length of each."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.ascii_split_whitespace(texts)
        found = parts.flatten().dictionary_encode()
        word = self.places(found.dictionary)[found.indices.to_numpy()]
        starts, sizes = self.ends[word], self.ends[word + 1] - self.ends[word]
        before = np.concatenate([[0], np.cumsum(sizes)])
        edges = before[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        closing = int(end_id is not None)
        lengths = np.diff(edges) + closing
        # Place k of the output takes id k + shift, where the shift is that of its word.
        ids = self.ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)]
        return np.insert(ids, edges[1:], end_id) if closing else ids, lengths


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    sort_by_id: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode ``docs`` into token files in ``folder``, and return their table of shards.

    ``tokenizer_file`` is a JSON file of the tokenizers library, read on the driver;
    its tokenizer must drop white space (see ``WordEncoder``). Documents come in
    ascending order of ``doc_id``, nulls first and equal ids by text, or with
    ``sort_by_id=False`` in the order in which ``docs`` is read. A null text counts
    as empty: it has ``end_id`` alone. An empty table gives an empty table of shards.
    Other columns are ignored.

    Each try of a task writes files of its own name, and only those of the tries that
    succeeded are listed, so lost executors leave no half-written shard behind.
    ``folder`` must be one that all executors reach.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    if sort_by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = small_batches(x for x in batches if x.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = kept_in_worker("encoder", folder, lambda: WordEncoder(source.value))
        files, root = file_system(folder)
        files.create_dir(root)
        part, at, documents = TaskContext.get().partitionId(), 0, 0
        name = f"{part:06d}-{uuid.uuid4().hex}"
        with (
            files.open_output_stream(f"{root}/{name}.tokens") as tokens,
            files.open_output_stream(f"{root}/{name}.offsets") as offsets,
            files.open_output_stream(f"{root}/{name}.documents") as ids,
        ):
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in (x for some in ([first], batches) for x in some):
                flat, lengths = encoder.encode(batch.column("text"), end_id)
                tokens.write(flat.tobytes())
                offsets.write((at + np.cumsum(lengths)).astype("<u8").tobytes())
                ids.write(pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy().astype("<i8").tobytes())
                at, documents = at + len(flat), documents + batch.num_rows
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "documents": documents, "tokens": at, "width": encoder.dtype.itemsize}],
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]),
        )

    written = sorted(rows.mapInArrow(write, SHARD).collect())  # one row for each partition
    bases = accumulate((r.tokens for r in written), initial=0)
    shards = spark.createDataFrame([(*r, b) for r, b in zip(written, bases)], f"{SHARD}, base long")
    shards.coalesce(1).write.parquet(f"{folder}/shards")
    return spark.read.schema(shards.schema).parquet(f"{folder}/shards")


def mapped(files: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file of integers: memory-mapped where the file system is local, else read."""
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if files.get_file_info(path).size else np.empty(0, dtype)
    with files.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def map_documents(spark: SparkSession, folder: str, value: Callable[[np.ndarray], object], kind: pa.DataType, kind_sql: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, value`` for every document.

    ``start`` counts the ids of all documents before it. ``value`` is computed from the
    document's ids, for example ``np.ndarray.tolist`` to return them.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("value", kind)])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{shard['name']}"
            tokens = mapped(files, f"{path}.tokens", f"<u{shard['width']}")
            offsets, ids = mapped(files, f"{path}.offsets", "<u8").astype(np.int64), mapped(files, f"{path}.documents", "<i8")
            for low in range(0, len(ids), 1024):
                own, edges = np.asarray(ids[low : low + 1024]), offsets[low : low + 1025]
                values = [value(tokens[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(edges[:-1] + shard["base"]), pa.array(np.diff(edges)), pa.array(values, kind)],
                    schema=schema,
                )

    spread = shards.repartition(max(1, shards.count()), "part")
    return spread.mapInArrow(read, f"doc_id long, start long, n_tokens long, value {kind_sql}")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as 32-bit integers."""
    return map_documents(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64(), "long")


def token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens`` and each document's ids as an array."""
    return map_documents(spark, folder, np.ndarray.tolist, pa.list_(pa.int64()), "array<long>")
