"""The tree of shared conversation beginnings, from sorted conversations.

Sorted conversations that start with the same turns stand next to each other, so every prefix
is an interval of the sorted order: the stretch around any of its members in which
neighbours share at least that many turns. A table of the shared lengths of neighbours,
with the minimum of every run of 1, 2, 4, ... of them, answers whether a run stays
long enough, and each prefix finds its first and last member by two binary searches of its own.
All counts over the tree below a prefix are then differences of running sums.

The sorted conversations are spread over tasks by ranges, which may cut through a prefix of any
size. Tasks know how many turns their edges share with their neighbours. What they find
out about a prefix that crosses an edge is added up afterwards; there are at most as many of
these per task as the longest conversation has turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import small_batches, stored
from tarmac.session import shared_dir

TURN = 16  # bytes that stand for a conversation up to one of its turns
NODE = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, crosses boolean, parent_crosses boolean, piece long, ends array<long>"
)


@dataclass
class Trie:
    """``nodes``: one row per prefix. ``ends``: the conversations that end there, ascending over its pieces."""

    nodes: DataFrame
    ends: DataFrame


def gather_turns(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id, turns`` with one row per conversation; a turn is a digest of role and text, and the text's bytes.

    Turns come in ascending order, nulls first; equal ones by role, then by the text's first 100 characters,
    then by digest. A null role or text is empty. Rows without a conversation id are left out. Texts are not shuffled.
    """
    who, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    whole = F.concat(F.octet_length(who).cast("string"), F.lit(" "), who, said)
    one = F.struct(
        F.col(turn).alias("turn"),
        who.alias("role"),
        F.left(said, F.lit(100)).alias("start"),
        F.unhex(F.left(F.sha2(whole, 256), F.lit(2 * TURN))).alias("digest"),
        F.octet_length(said).cast("long").alias("size"),
    )
    gathered = rows.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def chain_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings of each conversation: equal ones mean that all turns so far are equal."""
    for batch in small_batches(batches):
        paths = []
        for turns in batch.column("turns").to_pylist():
            path, last = [], b""
            for t in turns or []:
                last = hashlib.sha256(last + t["digest"]).digest()[:TURN]
                path.append(last)
            paths.append(path)
        sizes = [[t["size"] for t in turns or []] for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "sizes"]
        )


def shared_turns(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class RunMinimum:
    """Minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << len(self.levels) - 1) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The minimum of each run ``low .. high``, ends included."""
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][low[own]], self.levels[k][high[own] - (1 << int(k)) + 1])
        return out

    def extents(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last row around ``row`` whose neighbours in between all share ``depth`` turns or more."""
        left, right, last = row.copy(), row.copy(), len(self.levels[0]) - 1
        for k in range(len(self.levels) - 1, -1, -1):
            step, level = 1 << k, self.levels[k]
            to = left - step
            left = np.where((to >= 0) & (level[np.clip(to + 1, 0, len(level) - 1)] >= depth), to, left)
            to = right + step
            right = np.where((to <= last) & (level[np.clip(right + 1, 0, len(level) - 1)] >= depth), to, right)
        return left, right


def sums_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[high + 1] - total[low]


def prefix_nodes(convs: pa.Table, before: int, after: int, piece: int) -> pa.RecordBatch:
    """All prefixes of one task's sorted conversations.

    ``before`` and ``after`` count the turns shared with the conversation before the first and after
    the last one, -1 if there is none.
    """
    ids = convs["conv_id"].to_numpy()
    paths, sizes = convs["path"].combine_chunks(), convs["sizes"].combine_chunks()
    n, start = len(ids), paths.offsets.to_numpy().astype(np.int64)
    start, length = start[:-1] - start[0], np.diff(start)
    names = [b"", *paths.flatten().to_pylist()]
    digests = np.frombuffer(b"".join(names), np.int64).reshape(-1, TURN // 8)
    size = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64))])

    def bytes_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return size[start[row] + depth] - size[start[row]]

    # Turns that each row shares with the row before it.
    shared = np.zeros(n, np.int64)
    shared[0], row = before, np.arange(1, n)
    while len(row):
        at = shared[row]
        row, at = (x[(at < length[row]) & (at < length[row - 1])] for x in (row, at))
        row = row[(digests[start[row] + at] == digests[start[row - 1] + at]).all(1)]
        shared[row] += 1
    minimum = RunMinimum(shared)

    # A row starts the prefixes that it doesn't share with the row before; the first row stands for all of its own.
    new_from = np.where(np.arange(n) == 0, 0, shared + 1)
    count = length - new_from + 1
    row = np.repeat(np.arange(n), count)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + new_from[row]
    low, high = minimum.extents(row, depth)
    members = high - low + 1
    starts_here = shared[row] < depth

    # All members' bytes from this turn on, less those of each prefix once.
    every = np.arange(n)
    whole, first_seen = bytes_to(every, length), bytes_to(every, length) - bytes_to(every, np.maximum(shared, 0))
    earlier = bytes_to(row, np.maximum(depth - 1, 0))
    known = np.where(starts_here, earlier - bytes_to(row, np.maximum(shared[row], 0)), 0)
    saved = sums_between(whole, low, high) - members * earlier - (sums_between(first_seen, low, high) - np.maximum(known, 0))
    # A leaf counts at its last member, which the next conversation doesn't continue.
    leaves = sums_between((np.append(shared[1:], after) < length).astype(np.int64), low, high)

    # The parent is found from the same row, one turn earlier.
    key, width = row * (length.max() + 2) + depth, length.max() + 2
    inner = depth > 0
    parent_low, _ = minimum.extents(row[inner], depth[inner] - 1)
    parent = np.full(len(row), -1)
    parent[inner] = np.searchsorted(key, parent_low * width + depth[inner] - 1)
    children = np.bincount(parent[inner & starts_here], minlength=len(row))
    smallest = RunMinimum(ids).between(low, high)
    crosses = ((low == 0) & (depth <= before)) | ((high == n - 1) & (depth <= after))

    name = np.where(depth > 0, start[row] + depth, 0)
    ends = [[] for _ in row]
    closing = length[row] == depth
    for i in np.flatnonzero(closing & (low == row)):
        stop = row[i] + 1
        while stop < n and length[stop] == depth[i] and shared[stop] == depth[i]:
            stop += 1
        ends[i] = np.sort(ids[row[i] : stop])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([names[i] for i in name], pa.binary()),
            pa.array([None if p < 0 else names[name[p]] for p in parent], pa.binary()),
            *(pa.array(x) for x in (depth, smallest)),
            pa.array(smallest[parent], mask=parent < 0),
            *(pa.array(x) for x in (members, children, leaves, saved, crosses, (parent >= 0) & crosses[parent])),
            pa.array(np.full(len(row), piece)),
            pa.array(ends, pa.list_(pa.int64())),
        ],
        [c.split()[0] for c in NODE.split(", ")],
    )


def conversation_trie(convs: DataFrame, turns_per_task: int = 2_000_000) -> Trie:
    """The prefixes that the conversations of ``convs`` (``conv_id, turns`` as ``gather_turns`` gives) start with.

    ``nodes`` has for every prefix, the root of no turns included: ``node`` and ``parent`` (digests), ``depth``
    in turns, ``conv_id`` (the smallest member) and that of its parent, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` below it (itself if it is one), and ``saved_tokens``: the bytes of text below it that members
    repeat. ``ends`` has ``node, piece, conv_ids`` for the conversations that end at a node, in ascending order.

    Conversations without turns, null arrays among them, belong to the root. A repeated ``conv_id`` counts as often
    as it comes, one that is null is left out. No conversations give no nodes. A task holds about ``turns_per_task`` turns,
    and the driver the first and last conversation of each, as digests.
    """
    spark = convs.sparkSession
    shared_dir(spark)
    rows = convs.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = stored(rows.mapInArrow(chain_prefixes, "conv_id long, path array<binary>, sizes array<long>"), "conversations")
    turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // turns_per_task))
    # The checkpoint keeps the tasks' ranges: drawn anew, they could differ.
    ranged = paths.repartitionByRange(tasks, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1)
        if first is not None:
            part = pa.array([TaskContext.get().partitionId()])
            yield pa.RecordBatch.from_arrays([part, first.column("path"), last.column("path")], ["part", "first", "last"])

    found = sorted(ranged.mapInArrow(edges, "part long, first array<binary>, last array<binary>").collect())
    joints = [-1, *(shared_turns(a.last, b.first) for a, b in zip(found, found[1:])), -1]
    around = {r.part: (joints[i], joints[i + 1]) for i, r in enumerate(found)}

    def nodes_of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            part = TaskContext.get().partitionId()
            yield from small_batches([prefix_nodes(pa.Table.from_batches(own), *around[part], part)])

    pieces = stored(ranged.mapInArrow(nodes_of_task, NODE), "prefixes")
    totals = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *totals]
    crossing = stored(
        pieces.where("crosses").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in totals)),
        "crossing_prefixes",
    )
    whole = pieces.where("not crosses").select(*columns, "parent_crosses").unionByName(
        crossing.select("*", F.lit(None).cast("long").alias("parent_conv_id"), F.lit(True).alias("parent_crosses"))
    )
    # Only prefixes below a crossing one still need their parent's smallest member.
    parents = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("__smallest"))
    below = whole.where("parent_crosses").join(parents, "parent", "left").withColumn("parent_conv_id", F.col("__smallest"))
    nodes = whole.where("not parent_crosses").select(*columns).unionByName(below.select(*columns))
    return Trie(nodes, pieces.where(F.size("ends") > 0).select("node", "piece", F.col("ends").alias("conv_ids")))


def ends_digests(trie: Trie) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the decimal ids of the conversations that end at a node, joined by commas.

    A node's pieces are hashed one after the other as they are read, so they are never held together.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
                if own != node:
                    if state is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.encode())
            yield rows_of(done)
        if state is not None:
            yield rows_of([(node, state.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"]
        )

    texts = trie.ends.select("node", "piece", F.array_join("conv_ids", ",").alias("text"))
    return texts.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_report(convs: DataFrame) -> DataFrame:
    """The nodes of ``conversation_trie`` with ``ends_sha256``, which tells apart who ends there (empty text: nobody)."""
    trie = conversation_trie(convs)
    return trie.nodes.join(ends_digests(trie), "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    )
