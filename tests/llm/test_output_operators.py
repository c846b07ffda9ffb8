"""Decontamination, URL rules, mixing and token files against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import decontamination, filter_cascade, queries, source_mixing, token_files
from tests.llm.corpus import frame, prose, rows, split


def word_edits(item, text):
    """Least edits of ``item`` against any run of ``text``."""
    row = [0] * (len(text) + 1)
    for i, w in enumerate(item, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (w != t)))
        row = new
    return min(row)


def test_benchmark_passages(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(12, 50))) for i in range(30)]
    data = []
    for i in range(120):
        passage = split(items[i % 30][1])
        for _ in range(i // 30 * len(passage) // 16):  # none, then up to about a fifth of the words
            passage[rng.randrange(len(passage))] = "changed"
        body = prose(rng, 60)
        data.append((i, f"{body} {' '.join(passage).upper()} {prose(rng, 60)}" if i % 2 else body, None, None, 0, None, None))
    bench = spark.createDataFrame([*items, (900, None), (901, ""), (902, "two words"), (None, items[3][1])], "item_id long, text string")
    found = decontamination.contaminated(frame(spark, data), bench).collect()
    expected = {}
    for doc, text, *_ in data:
        for item, passage in items:
            edits = word_edits(split(passage.lower()), split(text.lower()))
            if edits <= 0.2 * len(split(passage)):
                expected[doc, item] = edits
    got = {(r.doc_id, r.item_id): r.edits for r in found if r.item_id is not None}
    assert set(got) <= set(expected) and len(got) >= 0.95 * len(expected)
    assert all(got[k] == expected[k] for k in got)
    assert {k for k, e in expected.items() if e == 0} <= set(got)
    assert {r.doc_id for r in found if r.item_id is None} == {d for d, i in got if i == 3}
    clean = decontamination.drop_contaminated(frame(spark, data), bench)
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in data} - {d for d, _ in got}


@pytest.mark.parametrize("n", [20, 100, 200])
def test_long_items_are_found_as_surely(n):
    rng = random.Random(13)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(n)) for _ in range(150)]
    short = [" ".join(f"s{rng.randrange(3000)}" for _ in range(12)) for _ in range(20)]
    index = decontamination.Items.of(list(range(170)), short + texts, 0.2, 5, 0.99)
    copies = []
    for text in texts:
        words = text.split()
        for _ in range(n // 5):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice([[], ["new"]])
        copies.append(" ".join(["before"] * n + words + ["after"] * n))
    found = index.find(pa.array(copies))
    assert sum(any(h["item_id"] == 20 + i for h in hits) for i, hits in enumerate(found)) >= 146


@pytest.mark.parametrize("gone", [slice(0, 1), slice(7, 8), slice(19, 20), slice(0, 4), slice(16, 20)])
def test_item_without_some_words_is_found_alone(gone):
    words = [f"w{i}" for i in range(20)]
    index = decontamination.Items.of([1], [" ".join(words)], 0.2, 5, 0.99)
    n_gone = len(words[gone])
    del words[gone]
    assert index.find(pa.array([" ".join(words)])) == [[{"item_id": 1, "first_word": 0, "n_words": 20 - n_gone, "edits": n_gone}]]


def test_benchmark_of_odd_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(frame(spark), none).count() == len(rows())
    own = spark.createDataFrame([(1, rows()[0][1])], "item_id long, text string")
    assert {0, 46, 47} <= {r.doc_id for r in decontamination.contaminated(frame(spark), own).collect()}
    assert decontamination.contaminated(frame(spark, []), own).count() == 0


RULES = {"com/": "allow", "a.com/x/": "block", "w.a.com/x/": "allow", "net/y/": "block"}


def test_url_rules(spark):
    rng = random.Random(9)
    urls = [f"http{rng.choice(['', 's'])}://{'.'.join(rng.choices(['a', 'w', 'B', 'com'], k=rng.randint(0, 3)))}.{rng.choice(['com', 'NET', 'org'])}{rng.choice(['', '/', '/x', '/x/', '/y/1', '/x/y/?q=/z/', '#/x/'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "http://com/x", "http://com//x/", urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r[1:]) for r in filter_cascade.judge_urls(pages, RULES).collect()}
    for i, url in enumerate(urls):
        m = re.match(r"[^/?#]*", url.split("://", 1)[1]) if url and "://" in url else None
        host = m[0].lower() if m else ""
        path = re.match(r"[^?#]*", url.split("://", 1)[1][m.end() :])[0] if m else ""
        fits = [r for r in RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fits, key=len, default=None)
        assert got[i] == (host, path, best, RULES.get(best, "allow")), url
    assert filter_cascade.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("xxhash64(id) as key")
    keys = np.array([r.key for r in universe.collect()])
    cascade = filter_cascade.build_cascade(keys[:700], universe, "key")
    assert len(cascade.levels) > 1 and (cascade.has(keys) == (np.arange(20_000) < 700)).all()


def test_poisson_draws():
    rng = np.random.default_rng(10)
    for rate in (0.0, 0.3, 2.5, 60.0, 2000.0):
        low, steps = source_mixing.poisson_thresholds(rate)
        draws = low + np.searchsorted(steps, rng.random(20_000), side="right") if rate else np.full(9, low)
        assert abs(draws.mean() - rate) <= 5 * (rate / 20_000) ** 0.5
        assert rate == 0 or abs(draws.var() / rate - 1) < 0.06


def test_mixture_reaches_weights(spark):
    rng = random.Random(11)
    data = [(i, prose(rng, 30), None, "big" if i % 10 else "small", 0, None, None) for i in range(4000)]
    mixed = source_mixing.mix_sources(frame(spark, data), {"big": 1, "small": 1}, copy="words").collect()
    sizes = Counter()
    for r in mixed:
        sizes[r.source] += len(r.text)
    assert 0.45 < sizes["small"] / sum(sizes.values()) < 0.55
    assert abs(sum(sizes.values()) / sum(len(r[1]) for r in data) - 1) < 0.1
    assert Counter((r.doc_id, r.words) for r in mixed).most_common(1)[0][1] == 1
    order = [r.doc_id for r in mixed]
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.1


@pytest.mark.parametrize("largest", ["src0", "src7", None])
def test_any_large_source_is_held_down(spark, scratch_dir, largest):
    rng = random.Random(14)
    names = [n for n in ["src0", "src3", "src7", None] if n != largest]
    data = [(i, prose(rng, 30), None, names[i % 3] if i % 9 < 3 and i % 4 == 0 else largest, 0, None, None) for i in range(6000)]
    folder = f"{scratch_dir}/mixture_{largest}"
    frame(spark, data).write.parquet(f"{folder}/documents.parquet")
    before, after = Counter(), Counter()
    for r in data:
        before[r[3]] += len(r[1])
    for r in queries.mixed_documents(spark, folder).collect():
        after[r.source] += len(r.text)
    roots = {s: n**0.5 for s, n in before.items()}
    assert all(abs(after[s] / sum(after.values()) - root / sum(roots.values())) < 0.04 for s, root in roots.items())


def test_mixture_of_many_sources(spark):
    data = [(i, "a few words", None, f"site {i % 3000}" if i % 2 else "big", 0, None, None) for i in range(9000)]
    mixed = source_mixing.mix_tempered(frame(spark, data), power=0.0, epochs=2.0)
    times = Counter(r.source for r in mixed.select("source").collect())
    assert abs(sum(times.values()) / 18_000 - 1) < 0.05
    assert times["big"] < 60 and len(times) > 1400  # 1,501 sources of 12 copies each, on average


def test_unnamed_sources_share_a_weight(spark):
    data = [(i, "a few words", None, ["a", "b", None, "b"][i % 4], 0, None, None) for i in range(8000)]
    times = Counter(r.source for r in source_mixing.mix_sources(frame(spark, data), {"a": 1}, other=1).select("source").collect())
    assert all(abs(times[s] / n - 1) < 0.1 for s, n in {"a": 4000, "b": 2667, None: 1333}.items())


def test_mixture_of_odd_rows(spark):
    assert source_mixing.mix_tempered(frame(spark, [])).count() == 0
    assert source_mixing.mix_tempered(frame(spark, [(1, None, None, "big", 0, None, None)])).count() == 0
    assert source_mixing.mix_sources(frame(spark, []), {"big": 1}).count() == 0
    assert {r.source for r in source_mixing.mix_sources(frame(spark), {"big": 1}, epochs=3.0).collect()} == {"big"}
    with pytest.raises(ValueError):
        source_mixing.mix_sources(frame(spark), {"big": 0})


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    data = [r for r in rows() if r[0] is not None] + [(500, "A<|endoftext|>b  it's\x0b3.5 ΣΑΣ é", None, None, 0, None, None), (501, None, None, None, 0, None, None)]
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(frame(spark, data), folder, path, end_id=1)
    lists = sorted(token_files.token_lists(spark, folder).collect(), key=lambda r: r.start)
    sums = {r.start: r.value for r in token_files.token_checksums(spark, folder).collect()}
    at = 0
    for (doc_id, text, *_), got in zip(sorted(data, key=lambda r: r[0]), lists, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got.doc_id, got.start, got.n_tokens, got.value) == (doc_id, at, len(ids), ids)
        assert sums[at] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_token_files_of_odd_rows(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(frame(spark), f"{scratch_dir}/odd", path, sort_by_id=False)
    back = token_files.token_checksums(spark, f"{scratch_dir}/odd").collect()
    assert Counter(r.doc_id for r in back) == Counter(r[0] for r in rows())
    token_files.write_token_files(frame(spark, []), f"{scratch_dir}/none", path)
    assert token_files.token_checksums(spark, f"{scratch_dir}/none").count() == 0
