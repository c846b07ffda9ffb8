"""Quality rules and language identification: held-out accuracy on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tarmac.llm import byte_cnn, rule_ensemble
from tests.llm.corpus import frame, prose, rows


def test_quality_rules_hold_out(spark):
    rng = random.Random(6)
    # Made-up junk: every word carries symbols.
    data = [(i, prose(rng, 80) if i % 3 else prose(rng, 80).replace(" ", "$$ #"), None, None, 0, None, None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5000, 0), (7, None)], "doc_id long, quality int")
    docs = frame(spark, [*data, *((r[0] and r[0] + 1000, *r[1:]) for r in rows())])
    scores = rule_ensemble.score_quality(docs, labels, learn_from=F.col("doc_id") % 5 != 0).collect()
    assert len(scores) == 300 + len(rows()) and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)


def test_quality_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in rule_ensemble.score_quality(frame(spark), labels).collect()} == {0.5}


def test_tree_paths():
    text = "Tree\n  If (feature 0 <= 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n   Else (feature 1 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n"
    a, b = ("a", False, 1.5), ("b", False, 2.0)
    assert rule_ensemble.tree_paths(text, ["a", "b"]) == [(a,), (a, b), (a, ("b", True, 2.0)), (("a", True, 1.5),)]


def test_languages_hold_out(spark):
    rng = random.Random(7)
    kinds = {"aa": "the and ing of", "bb": "ció que los ña", "cc": "ung sch der ich"}
    data = [(i, prose(rng, rng.randint(20, 300), kinds[k]), k, None, 0, None, None) for i, k in enumerate(rng.choices(list(kinds), k=240))]
    odd = [(1000, None, "aa", None, 0, None, None), (1001, "12 $ 5", None, None, 0, None, None), (1002, "", "bb", None, 0, None, None)]
    out = {r.doc_id: r for r in byte_cnn.identify_languages(frame(spark, data + odd), learn_from=F.col("doc_id") % 4 != 0).collect()}
    held = [r for r in data if r[0] % 4 == 0]
    assert sum(out[r[0]].lang_pred == r[2] for r in held) >= 0.95 * len(held)
    assert {(out[i].lang_pred, out[i].score) for i in (1000, 1001, 1002)} == {("und", 0.0)}


def test_languages_without_labels(spark):
    data = [(*r[:2], None, *r[3:]) for r in rows()]
    assert {r.lang_pred for r in byte_cnn.identify_languages(frame(spark, data)).collect()} == {"und"}
    assert byte_cnn.identify_languages(frame(spark, [])).count() == 0
