"""Document quality by a sparse ensemble of rules.

Shallow trees are grown over statistics of labelled texts. Every path from a root to a
node is a rule: a conjunction of comparisons. A logistic regression with an L1 penalty
weighs the rules and drops most of them. What is left is compiled into one Spark
expression over the statistics, so scoring runs no Python.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import SPACE, let, stored, words

#: A condition: name of a statistic, whether it must be above the bound, and the bound.
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name, all doubles; a null text counts as empty."""
    body = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(body), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)) / chars

    tokens = let(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    lines = let(F.split(body, "\n"), lambda x: F.size(F.array_distinct(x)) / F.size(x))
    return {
        "log_chars": F.log1p(F.length(body).cast("double")),
        "tokens": tokens,
        "space_share": share(SPACE),
        "symbol_share": share("[#*$%&<>@^~=_{}\\[\\]\\\\]"),
        "bar_share": share(r"\|"),
        "shout_share": share("[!?]"),
        "digit_share": share("[0-9]"),
        "upper_share": share(r"\p{Lu}"),
        "stop_share": share(r"[.,;:]"),
        "distinct_lines": lines,
    }


def statistics_table(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and one column for each statistic, for every row."""
    table = docs.select(F.col(doc_id).alias("doc_id"), *(c.alias(n) for n, c in text_statistics(F.col(text)).items()))
    distinct = F.col("tokens.distinct") / F.greatest(F.col("tokens.n"), F.lit(1))
    return table.withColumns({"log_words": F.log1p(F.col("tokens.n").cast("double")), "distinct_words": distinct}).drop("tokens")


def tree_paths(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The conditions on the way to every node of a tree, from Spark's description of it."""
    found, path = [], []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(m[2])], m[3] == ">", float(m[4])))]
            found.append(tuple(c for _, c in path))
    return found


def holds(rule: tuple[Condition, ...]) -> Column:
    """A rule as a boolean column over the table of statistics."""
    return reduce(Column.__and__, ((F.col(n) > bound if above else F.col(n) <= bound) for n, above, bound in rule))


@dataclass
class RuleEnsemble:
    """Weights of rules and a constant, on the scale of log odds."""

    constant: float
    weights: Mapping[tuple[Condition, ...], float]

    def score(self) -> Column:
        """The probability of label 1, over the table of statistics."""
        terms = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.constant))))


def fit_rules(
    examples: DataFrame, label: str, most_examples: int = 20_000, trees: int = 24, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleEnsemble:
    """Learn from the statistics and 0/1 labels of ``examples``.

    At most about ``most_examples`` rows are used, chosen by a hash of their ids, so that
    the time to learn does not grow with the corpus. Without examples every score is
    0.5, and with a single label the scores are constant and lean to that label.
    """
    names = [c for c in examples.columns if c not in ("doc_id", label)]
    counts = examples.groupBy(label).count().collect()
    total = sum(r["count"] for r in counts)
    if len(counts) < 2:
        return RuleEnsemble(0.0 if not counts else 5.0 if counts[0][label] else -5.0, {})
    chosen = examples.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(1, most_examples / total)))
    rows = stored(chosen.select(F.col(label).cast("double").alias("label"), *names).coalesce(6), "quality_examples")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(
        rows.select("label", array_to_vector(F.array(*names)).alias("features"))
    )
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_paths(tree.toDebugString, names)))
    if not rules:
        return RuleEnsemble(0.0, {})
    applied = rows.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(applied)
    return RuleEnsemble(lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", learn_from: Column | None = None, doc_id: str = "doc_id", text: str = "text", **limits
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability that its label is 1.

    ``labels`` has ``doc_id`` and 0/1 labels for some documents; ``learn_from``, a
    condition on a column ``doc_id``, narrows down which of them are learned from.
    Scores depend on the text alone, so equal texts get equal scores. Null and empty
    texts are scored as empty. Null labels and ids are not learned from.
    """
    table = stored(statistics_table(docs, doc_id, text), "text_statistics")
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("quality_label")).where("quality_label in (0, 1)")
    if learn_from is not None:
        known = known.where(learn_from)
    model = fit_rules(table.join(known, "doc_id"), "quality_label", **limits)
    return table.select("doc_id", model.score().alias("score"))
