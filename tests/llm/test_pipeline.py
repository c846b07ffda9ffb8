"""The whole pipeline and its stages over a small corpus with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMA, frame, prose, rows


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    """A corpus with copies, near copies and a benchmark item, and a small benchmark."""
    rng = random.Random(15)
    own = [prose(rng, 150) for _ in range(60)]
    item = prose(rng, 30)
    texts = {i: t for i, t in enumerate(own)}
    texts |= {100: own[0], 101: own[0], 102: own[1] + " tail", 103: f"{own[2]} {item} {own[3]}", 104: "too short"}
    data = [*((i, t, "xx", "big" if i % 3 else "small", len(t), "clash", None) for i, t in texts.items())]
    data += [(200 + i if r[0] is not None else None, *r[1:]) for i, r in enumerate(rows())]
    path = f"{scratch_dir}/pipeline_corpus"
    frame(spark, data).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = [set(r.doc_id for r in docs.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert sorted(docs.columns) == sorted(c.split()[0] for c in SCHEMA.split(", "))
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    _, clean, distinct, safe, mixed = ids
    assert set(range(60)) <= clean and 104 not in clean
    assert set(range(60)) <= distinct and not {100, 101} & distinct
    assert set(range(60)) <= safe and 103 not in safe
    assert len(mixed & set(range(60))) > 20 and mixed <= safe


def test_run_writes_every_document_of_the_mixture(spark, folder):
    out = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    assert len(out) > 30 and out[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(out, out[1:]))


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.count() == 0
