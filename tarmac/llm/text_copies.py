"""Find documents with equal texts by inserting the texts themselves into compressed radix tries.

A node of a trie stands for the bytes that all texts below it share, and a text ends at one
node however often it is inserted. That terminal node keeps the smallest (or largest)
identifier and the number of copies.

1. Every task inserts the texts it reads into a trie of its own, which is emptied whenever it
   is full. Documents leave with the number of their terminal node, and each node with its
   text once, so a text that a third of all documents share is sent once per task.
2. These texts are dealt out by length and content hash. Each task merges them in one trie.
   If that grows too large, its heaviest subtree moves to a scratch file together with all later
   texts under the same prefix, and is finished on its own afterwards.
3. Documents meet their owner by the number of their node. No number is frequent, since no
   node spans two tasks of the first step.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import free_name, small_batches, stored

#: Bytes that a node takes besides its label, roughly.
NODE = 400


def common_bytes(a: bytes, b: bytes) -> int:
    """How many leading bytes ``a`` and ``b`` share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half - 1
    return low


class Node:
    """``label`` leads here from the parent; ``value`` is set where a text ends."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, children: dict[int, Node], value: object = None):
        self.label, self.children, self.value = label, children, value


class Trie:
    """A compressed radix trie from byte strings to values that ``make`` creates."""

    def __init__(self, make: Callable[[], object]):
        self.make, self.root, self.size = make, Node(b"", {}), 0

    def value(self, text: bytes) -> object:
        """The value of ``text``, created if the text is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:], {})
                self.size += NODE + len(child.label)
            elif not text.startswith(child.label, at):
                shared = common_bytes(child.label, text[at : at + len(child.label)])
                upper = node.children[text[at]] = Node(child.label[:shared], {child.label[shared]: child})
                child.label, child = child.label[shared:], upper
                self.size += NODE
            node, at = child, at + len(child.label)
        if node.value is None:
            node.value = self.make()
        return node.value

    def cut_heaviest(self) -> tuple[bytes, list[tuple[bytes, object]]] | None:
        """Take out the largest subtree below the first fork: its prefix and its texts. None without a fork."""
        node, prefix = self.root, b""
        while len(node.children) == 1:
            (node,) = node.children.values()
            prefix += node.label
        if not node.children:
            return None
        weight = {first: sum(NODE + len(n.label) for _, n in walk(child, b"")) for first, child in node.children.items()}
        child = node.children.pop(max(weight, key=weight.get))
        self.size -= weight[child.label[0]]
        return prefix + child.label, [(t, n.value) for t, n in walk(child, prefix) if n.value is not None]


def walk(node: Node, before: bytes) -> Iterator[tuple[bytes, Node]]:
    """All nodes of a subtree with their full byte strings."""
    waiting = [(before, node)]
    while waiting:
        before, node = waiting.pop()
        text = before + node.label
        yield text, node
        waiting += [(text, child) for child in node.children.values()]


def merged(texts: Iterable[tuple[bytes, list]], most_bytes: int) -> Iterator[list]:
    """For every distinct text, the list of all items that came with it.

    Beyond ``most_bytes`` subtrees go to scratch files, which vanish when they are closed.
    """
    trie, spilled = Trie(list), {}
    for text, items in texts:
        prefix = next((p for p in spilled if text.startswith(p)), None)
        if prefix is not None:
            pickle.dump((text, items), spilled[prefix])
            continue
        trie.value(text).extend(items)
        while trie.size > most_bytes and (cut := trie.cut_heaviest()):
            prefix, rows = cut
            inside = [p for p in spilled if p.startswith(prefix)]
            spilled[prefix] = file = tempfile.TemporaryFile()
            for row in rows:
                pickle.dump(row, file)
            for p in inside:  # files of longer prefixes join the new one
                for row in read_rows(old := spilled.pop(p)):
                    pickle.dump(row, file)
                old.close()
    yield from (node.value for _, node in walk(trie.root, b"") if node.value is not None)
    del trie
    for file in spilled.values():
        with file:
            yield from merged(read_rows(file), most_bytes)


def read_rows(file) -> Iterator[tuple[bytes, list]]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def rank(value: object, largest: bool) -> tuple:
    """Orders identifiers so that the smallest (or largest) comes first or last, nulls never before others."""
    if isinstance(value, dict):
        return tuple(rank(v, largest) for v in value.values())
    return ((value is not None) == largest, value)


def mark_copies(
    docs: DataFrame,
    keep: str = "smallest",
    most_bytes: int = 128 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All columns of ``docs`` but the text, with ``keep_id``, ``group_size`` and ``kept``.

    Documents of byte-identical texts form a group. The document of the ``keep`` ("smallest" or
    "largest") ``doc_id`` stays: its id is ``keep_id`` for the whole group. A null text counts as empty. A
    null id stays only where all ids of the group are null; rows that repeat the kept id
    are all ``kept``. An empty table gives an empty one. Columns of ``docs`` that have the names of
    new ones are replaced. A trie holds about ``most_bytes``, or a single text if that is longer.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    largest = keep == "largest"
    best = max if largest else min
    others = [c for c in docs.columns if c not in {text, "keep_id", "group_size", "kept"}]
    rows = docs.select(
        F.struct(*others).alias("row"), F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )
    id_kind = rows.schema["id"].dataType.simpleString()
    row_kind = rows.schema["row"].dataType.simpleString()

    def first(a: object, b: object) -> object:
        return best(a, b, key=lambda v: rank(v, largest))

    def insert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        trie, kinds = Trie(list), None

        def texts() -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0
            for t, node in walk(trie.root, b""):
                if node.value:
                    waiting.append((t, *node.value))
                    size += len(t)
                if waiting and size > 4 << 20:
                    yield batch_of(waiting)
                    waiting, size = [], 0
            if waiting:
                yield batch_of(waiting)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            t, numbers, owners, copies = zip(*found)
            none = pa.nulls(len(t), kinds[0])
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), none, pa.array(owners, kinds[1]), pa.array(copies, pa.int64()), pa.array(t, pa.binary())], names
            )

        names = ["node", "row", "id", "copies", "text"]
        for batch in small_batches(batches):
            kinds = [batch.schema.field("row").type, batch.schema.field("id").type]
            nodes = []
            for i, t in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                value = trie.value(t)
                if value:
                    value[1:] = first(value[1], i), value[2] + 1
                else:
                    value[:] = number, i, 1
                    number += 1
                nodes.append(value[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), batch.column("row"), batch.column("id"), pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), pa.binary())], names
            )
            if trie.size > most_bytes:
                yield from texts()
                trie = Trie(list)
        yield from texts()

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.null()

        def found() -> Iterator[tuple[bytes, list]]:
            nonlocal kind
            for batch in small_batches(batches):
                kind = batch.schema.field("id").type
                for t, *item in zip(*(batch.column(c).to_pylist() for c in ("text", "node", "id", "copies"))):
                    yield t, [item]

        def batch_of(waiting: list[tuple]) -> pa.RecordBatch:
            nodes, owners, sizes = zip(*waiting)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(owners, kind), pa.array(sizes, pa.int64())], ["node", "keep_id", "group_size"])

        waiting = []
        for items in merged(found(), most_bytes):
            owner, size = best((i for _, i, _ in items), key=lambda v: rank(v, largest)), sum(n for *_, n in items)
            for node, *_ in items:
                waiting.append((node, owner, size))
                if len(waiting) == 10_000:
                    yield batch_of(waiting)
                    waiting = []
        if waiting:
            yield batch_of(waiting)

    nodes = stored(rows.mapInArrow(insert, f"node long, row {row_kind}, id {id_kind}, copies long, text binary"), "text_nodes")
    texts = nodes.where("copies is not null").select("node", "id", "copies", "text")
    owners = texts.repartition(F.octet_length("text"), F.xxhash64("text")).mapInArrow(merge, f"node long, keep_id {id_kind}, group_size long")
    return (
        nodes.where("copies is null").select("node", "row", "id")
        .join(owners, "node")
        .select("row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
    )


def drop_copies(docs: DataFrame, keep: str = "smallest", doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with one row of every distinct text, chosen as ``mark_copies`` does; of repeated ids one row stays."""
    row = free_name(docs, "row_number")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    key = F.struct(F.col(doc_id).alias("id"), F.col(row).alias("row"))
    marked = mark_copies(numbered.select(key.alias("doc_id"), F.col(text).alias("text")), keep, **limits)
    return numbered.join(marked.where("kept").select(F.col("doc_id.row").alias(row)), row, "left_semi").drop(row)
