"""Line cleaning, line templates, passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tarmac.llm import hamming, line_cleaning, line_templates, passage_dedup, simhash
from tests.llm.corpus import frame, prose, rows, split


def test_line_cleaning_counts(spark):
    docs = frame(spark)
    name = line_cleaning.verdict_column(docs)
    got = [(r["text"], r[name]) for r in line_cleaning.judge_lines(docs).collect()]
    assert len(got) == len(rows())
    for text, found in got:
        words, seen, repeated_lines = split(text), set(), 0
        for line in (text or "").split("\n"):
            if split(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered |= set(range(i, i + 8))
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert found["n_dup_lines"] == repeated_lines
        assert found["n_repeat_words"] == len(covered)
        assert found["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (found["kept"] and found["base_failed"])


def test_failing_lines_go_and_lossy_documents_too(spark):
    good = prose(random.Random(2), 60).replace("\n", "")
    menu = "home | news | sport | about"
    data = [(1, f"{good}\n{menu}\n{good[::-1]}", None, None, 7, None, None), (2, f"{prose(random.Random(3), 22)}\n" + "\n".join(f"{menu} | {i} | {i * i}" for i in range(30)), None, None, 7, None, None)]
    kept = line_cleaning.clean_documents(frame(spark, data)).collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in kept] == [(1, f"{good}\n{good[::-1]}", 2 * len(good) + 1)]
    assert line_cleaning.clean_documents(frame(spark, [])).count() == 0


def test_lines_of_one_template_go(spark):
    rng = random.Random(4)
    own = [prose(rng, 12).replace("\n", "") for _ in range(12)]
    # Made-up page furniture: a counter, and a line with one free word.
    data = [(i, f"page {i} of 12\n{own[i]}\nthis page was last changed by {own[i].split()[0]} on a monday", None, None, 0, None, None) for i in range(12)]
    out = line_templates.drop_recurring_lines(frame(spark, [*data, (99, None, None, None, 0, None, None)]), min_documents=5).collect()
    assert {r.doc_id: (r.text, r.n_dropped_lines) for r in out} == {**{i: (own[i], 2) for i in range(12)}, 99: (None, 0)}
    assert line_templates.drop_recurring_lines(frame(spark, [])).count() == 0
    assert line_templates.drop_recurring_lines(frame(spark)).count() == len(rows())


# The lines are made up for the test; {0} and {1} are their free words.
@pytest.mark.parametrize("template", [
    "this page was last changed by {0} {1} on a monday",
    "this page was {0} last changed again by {1} on a monday",
    "number 12 was posted here by {0} on a monday",
])
def test_open_places_may_be_anywhere(spark, template):
    rng = random.Random(12)
    own = [prose(rng, 12).replace("\n", "") for _ in range(12)]
    data = [(i, f"{own[i]}\n{template.format(f'first{chr(97 + i)}', f'last{chr(97 + i)}')}", None, None, 0, None, None) for i in range(12)]
    out = line_templates.drop_recurring_lines(frame(spark, data)).collect()
    assert {r.doc_id: (r.text, r.n_dropped_lines) for r in out} == {i: (own[i], 1) for i in range(12)}


def test_prose_of_one_shape_stays(spark):
    # Made-up sentences that begin alike. "posted by" and a name look the same, so they stay as well.
    ends = "hello nothing yes no goodbye maybe please thanks never always soon later".split()
    shapes = ["She said {}", "I do not {}", "posted by {}", "posted here by {} {}", "It was the {} of all times and of all places"]
    data = [(i, "\n".join(s.format(w, ends[i - 1]) for s in shapes) + "\nAll rights reserved", None, None, 0, None, None) for i, w in enumerate(ends)]
    data += [(100 + i, f"It was the {w} of {ends[i - 1]} times but {ends[i - 2]} of it {ends[i - 3]}", None, None, 0, None, None) for i, w in enumerate(ends)]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(frame(spark, data)).collect()}
    for i, text, *_ in data:
        lines = text.split("\n")
        # The long sentence with a single free word is a template by any measure of its words.
        assert out[i].text.split("\n") == (lines[:4] if i < 100 else lines)


def test_template_beside_a_more_common_one(spark):
    # Made-up lines: "monday" is a fixed word of the common template and a free one of the other.
    days = ["monday"] * 4 + ["easter", "sunday", "friday", "demand", "time", "request", "purpose", "paper"]
    lines = ["this page was last seen in berlin on monday"] * 30 + [f"this page was closed by the team on {d}" for d in days]
    data = [(i, line, None, None, 0, None, None) for i, line in enumerate([*lines, "this page was never meant to be read aloud"])]
    out = line_templates.drop_recurring_lines(frame(spark, data)).collect()
    assert {r.doc_id for r in out if not r.n_dropped_lines} == {42}


def passages(data, window):
    seen, out = set(), {}
    for doc_id, text in data:
        words = split(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[doc_id] = (len(words), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


# Shards of 60 words are overfilled by most anchors.
@pytest.mark.parametrize("window, shard_words", [(8, 5_000), (20, 5_000), (20, 60)])
def test_repeated_passages(spark, window, shard_words):
    data = list({r[0]: r for r in rows() if r[0] is not None}.values())
    out = passage_dedup.remove_repeated_passages(frame(spark, data), window, shard_words)
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == passages([r[:2] for r in data], window)


def test_common_phrase_in_varied_surroundings(spark):
    rng = random.Random(6)
    phrase = prose(rng, 22).replace("\n", " ")
    data = [(i, f"{prose(rng, 30)} {phrase} {prose(rng, 30)}", None, None, 0, None, None) for i in range(60)]
    out = passage_dedup.remove_repeated_passages(frame(spark, data), shard_words=500)
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == passages([r[:2] for r in data], 20)


def test_match_lengths():
    """The longest run up to each window's end that begins earlier, against all pairs of runs."""
    rng = random.Random(5)
    for _ in range(200):
        window, kinds = rng.choice([1, 2, 3, 5]), rng.choice([1, 2, 3, 9])
        parts = [[rng.randrange(kinds) for _ in range(rng.randint(window, 20))] for _ in range(rng.randint(1, 6))]
        runs = {}
        for i, part in enumerate(parts):
            for start in range(len(part)):
                for end in range(start + 1, len(part) + 1):
                    runs.setdefault(tuple(part[start:end]), (i, start))
        expected = [
            max((n for n in range(window, min(2 * window, end) + 1) if runs[tuple(part[end - n : end])] < (i, end - n)), default=0)
            for i, part in enumerate(parts) for end in range(window, len(part) + 1)
        ]
        bounds = np.cumsum([0] + [len(part) for part in parts])
        assert passage_dedup.match_lengths(np.array(sum(parts, []), np.uint32), bounds, window).tolist() == expected


def test_repeated_passages_of_odd_rows(spark):
    assert passage_dedup.remove_repeated_passages(frame(spark)).count() == len(rows())
    assert passage_dedup.remove_repeated_passages(frame(spark, [])).count() == 0


def slow_fingerprint(text):
    words = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    data = [r for r in rows() if r[0] is not None]
    out = simhash.near_duplicates(frame(spark, data), leaf_size=16).collect()
    prints = {r[0]: slow_fingerprint(r[1]) for r in data}
    assert {r.doc_id: r.fingerprint % 2**64 for r in out} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert sorted((r.doc_id, r.component_id) for r in out) == sorted((r[0], group[r[0]]) for r in data)


def test_one_of_each_group_stays(spark):
    kept = simhash.keep_one_of_each(frame(spark))
    assert kept.columns == frame(spark, []).columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 5 in ids and 46 not in ids and 47 not in ids
    assert simhash.keep_one_of_each(frame(spark, [])).count() == 0


def test_vantage_trees_lose_no_link():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 1500).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, (2, 1500)).astype(np.uint64)
    points = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1]]))
    close = np.bitwise_count(points[:, None] ^ points) <= 3
    first = hamming.local_groups(points, np.arange(len(points)), 3, leaf_size=64)
    expected = np.arange(len(points))
    while True:
        new = np.where(close, expected, len(points)).min(axis=1)
        if (new == expected).all():
            break
        expected = new
    assert (first == expected).all()
    tree, _ = hamming.build_tree(points[:500], 50)
    home = dict(zip(*hamming.visit(tree, points, 0)))
    visits = set(zip(*hamming.visit(tree, points, 3)))
    assert all((a, home[b]) in visits for a, b in zip(*np.nonzero(close)))


def test_trees_over_parts_lose_no_link():
    rng = np.random.default_rng(8)
    # Many points around one centre, which agree in most parts, among scattered ones.
    flips = np.uint64(1) << rng.integers(0, 64, (5, 1500)).astype(np.uint64)
    around = np.uint64(12345) ^ np.bitwise_xor.reduce(flips)
    points = np.unique(np.concatenate([around, rng.integers(0, 2**63, 1500).astype(np.uint64)]))
    pairs = set(zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3)))
    met = set()
    for tree in hamming.build_forest(points[::3], 4, 3):
        home = dict(zip(*hamming.visit(tree, points, 0)))
        assert len(home) == len(points)
        visits = set(zip(*hamming.visit(tree, points, 3)))
        met |= {(a, b) for a, b in pairs if (a, home[b]) in visits}
    assert len(pairs) > len(points) and met == pairs
