"""Exact copies, vector codes and conversation prefixes against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm import conversation_trie, text_copies, vector_codes
from tests.llm.corpus import frame, rows


@pytest.mark.parametrize(("keep", "most_bytes"), [("smallest", 1 << 20), ("largest", 3000)])
def test_copies_have_one_owner(spark, keep, most_bytes):
    data = [*rows(), *((1000 + i, "copy", None, None, 4, None, None) for i in range(300)), *((2000 + i, "copy " * i, None, None, 0, None, None) for i in range(30))]
    random.Random(3).shuffle(data)
    groups = defaultdict(list)
    for r in data:
        groups[r[1] or ""].append(r[0])
    best = min if keep == "smallest" else max
    expected = []
    for ids in groups.values():
        owner = best((i for i in ids if i is not None), default=None)
        expected += [(i, owner, len(ids), i == owner) for i in ids]
    docs = frame(spark, data).repartition(7)
    got = text_copies.mark_copies(docs, keep, most_bytes)
    assert got.columns == [c for c in docs.columns if c != "text"] + ["keep_id", "group_size", "kept"]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.kept)) for r in got.collect())
    left = text_copies.drop_copies(docs, keep, most_bytes=most_bytes).collect()
    assert sorted(r.text or "" for r in left) == sorted(groups)
    assert {(r.text or "", r.doc_id) for r in left} == {(t, best((i for i in ids if i is not None), default=None)) for t, ids in groups.items()}
    assert text_copies.mark_copies(docs.where("false")).count() == 0


def test_subtrees_move_to_scratch_files():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(5000)]
    expected = defaultdict(list)
    for i, t in enumerate(texts):
        expected[t].append(i)
    got = list(text_copies.merged(((t, [i]) for i, t in enumerate(texts)), 20 * text_copies.NODE))
    assert sorted(map(sorted, got)) == sorted(expected.values())


def compress(vectors: list[tuple], parts: int, entries: int, rounds: int):
    """Plain version: vectors are (id, components), without broken ones."""
    width = len(vectors[0][1]) // parts
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = {i: [assign(p, part)[1] for p, part in enumerate(v)] for i, v in cut.items()}
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if chosen[i][p] == k]
                books[p][k] = [sum(x) // len(own) for x in zip(*own)] if own else books[p][k]
    final = {i: [assign(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in final.items()}, books


def test_vector_codes(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 0.3) for _ in range(12)]) for i in rng.sample(range(1000), 150)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(60)]
    broken = [(3000, None), (3001, [None] + [0.0] * 11), (3002, [math.nan] * 12), (3003, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in vectors + broken], "vec_id long, embedding array<double>, error int, row string")
    got = vector_codes.compress_vectors(table.drop("error").repartition(5), parts=4, entries=9)
    expected, books = compress(vectors, 4, 9, 2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in got.vectors.collect()} == expected
    assert got.codebooks.tolist() == books
    assert got.vectors.columns == ["vec_id", "row", "code", "error"]
    assert vector_codes.codebooks_digest(np.array([[[1, -2]]])) == hashlib.sha256(b"1,-2").hexdigest()
    empty = vector_codes.compress_vectors(table.where("vec_id >= 3000"))
    assert empty.vectors.count() == 0 and empty.codebooks is None
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(table, parts=5)


def trie_of(convs: list[tuple[int, list[tuple[str, str]]]]) -> set[tuple]:
    """Plain version: every prefix with its members."""
    members, text = defaultdict(list), {}
    for c, turns in convs:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns)))
    saved = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    children, leaves, below = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        children[p[:-1]] += bool(p)
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            below[p[:d]] += saved[p]
    out = []
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, n in m if n == len(p)))
        parent = min(c for c, _ in members[p[:-1]]) if p else None
        out.append((min(m)[0], len(p), parent, len(m), children[p], leaves[p], below[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


@pytest.mark.parametrize("hot", [False, True])
def test_conversation_prefixes(spark, hot):
    # Made-up chat turns.
    rng = random.Random(7)
    said = [(role, text) for role in ("user", "assistant") for text in ("", "hé", "what now")]
    convs = [(i, [rng.choice(said) for _ in range(rng.randint(1, 6))]) for i in range(200)]
    convs += [(300 + i, convs[0][1] if hot else [said[i % 3]] * i) for i in range(60)]
    turns = [(c, t if t else None, role, text or None) for c, all_turns in convs for t, (role, text) in enumerate(all_turns)]
    turns.append((None, 0, "user", "of no conversation"))
    rng.shuffle(turns)
    gathered = conversation_trie.gather_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    none = spark.createDataFrame([(c, None) for c, t in convs if not t] + [(900, [])], "conv_id long, turns array<struct<digest: binary, size: long>>")
    got = conversation_trie.prefix_report(gathered.union(none))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(str(tuple(r)) for r in got.select(*columns).collect()) == trie_of([*convs, (900, [])])


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([(2, None), (1, [])], "conv_id long, turns array<struct<digest: binary, size: long>>")
    (root,) = conversation_trie.prefix_report(none).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (1, 0, 2, 0, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert conversation_trie.prefix_report(none.where("false")).count() == 0
