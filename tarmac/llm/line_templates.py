"""Drop lines whose template recurs across documents.

Lines that a program or a page template fills in differ only in a few fields. A parse
tree of fixed depth finds their templates, as for log lines: a line goes to a branch by
its number of words and its leading words, with words that hold digits as wildcards.
Which other places are open is told by the data. In a branch, the fixed words of a
template are in all of its lines, and the words of a field only in some. So the words
of a line are ranked by how many lines of the branch have them in that place, and each
rank gives a template that holds the words down to it and leaves the others open.

A template holds at least three quarters of the words of its lines, and six of them or all.
Those found in enough documents recur, and with them every line of the branch that shares as
many of its words with one. Lines of up to six words thus only match whole, but for numbers:
"posted by" and a name can't be told from "she said" and a word. A word that is common
only through the lines found can hide another template among the rest, so the branch is
ranked again by the lines that are left, until no more are found.

Branches with too few lines are left out before any word is counted. Everything is a
built-in expression, join or window over the words of one line, so no group of lines
ever has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import free_name, let, stored, words


def masked_words(line: Column) -> Column:
    """The words of a line, with a wildcard for those that hold digits."""
    return F.transform(words(line), lambda w: F.when(w.rlike("[0-9]"), F.lit("<*>")).otherwise(w))


def branch_of(line: Column, depth: int) -> Column:
    """A hash of a line's number of words and leading words, of which short lines have fewer; null without words."""

    def hashed(tokens: Column) -> Column:
        n = F.size(tokens)
        leading = F.least(F.lit(depth), F.greatest(F.lit(1), F.shiftright(n, 1)))
        return F.when(n > 0, F.xxhash64(n, F.slice(tokens, 1, leading)))

    return let(masked_words(line), hashed)


def fixed_words(slots: Column) -> Column:
    """How many words of a line must be fixed for it to follow a template: three quarters, and six or all."""
    return F.greatest(F.ceil(F.size(slots) * 3 / 4).cast("int"), F.least(F.size(slots), F.lit(6)))


def recurring_templates(lines: DataFrame, forms: DataFrame, min_documents: int) -> DataFrame:
    """``root, held`` for each template in ``min_documents`` documents or more: its branch and its slots.

    Words are ranked by the lines of ``forms`` that are still ``open``; all lines count for a template.
    """
    open_lines = F.when(F.col("open"), F.col("n_lines")).otherwise(0)
    placed = forms.select("branch", "form", "n_lines", open_lines.alias("n_open"), fixed_words(F.col("slots")).alias("least"), F.explode("slots").alias("slot"))
    common = placed.groupBy("slot").agg(F.sum("n_lines").alias("lines"), F.sum("n_open").alias("rank")).where(F.col("lines") >= min_documents)
    down_to = Window.partitionBy("form").orderBy(F.desc("rank"))
    ranked = placed.select("branch", "form", "least", "slot").join(common.select("slot", "rank"), "slot").select(
        "*", F.expr("bit_xor(slot)").over(down_to).alias("template"), F.count("*").over(down_to).alias("n_held")
    )
    ranked = stored(ranked.drop("rank"), "ranked_words")
    ranks = ranked.where(F.col("n_held") >= F.col("least")).select("form", "template", "n_held").distinct()
    holding = lines.select("document", "form").join(ranks.select("form", "template"), "form").select("document", "template").distinct()
    frequent = holding.groupBy("template").count().where(F.col("count") >= min_documents).select("template")
    # What shares enough words with a template also does with one that holds more, so the fullest of each form will do.
    fullest = ranks.join(frequent, "template").groupBy("form").agg(F.max_by("template", "n_held").alias("template"), F.max("n_held").alias("size"))
    example = fullest.groupBy("template").agg(F.min("form").alias("form"), F.max("size").alias("size"))
    held = ranked.select("branch", "form", "slot", "n_held").join(example, "form").where(F.col("n_held") <= F.col("size"))
    return held.groupBy(F.col("branch").alias("root"), "template").agg(F.collect_list("slot").alias("held")).drop("template")


def recurring_forms(lines: DataFrame, min_documents: int) -> DataFrame:
    """The ``form`` of every line to drop.

    ``lines`` has ``document, branch, form, slots``: a slot is the hash of a word with its
    place and branch, and lines of equal slots have one form.
    """
    forms = stored(lines.groupBy("branch", "form", "slots").agg(F.count("*").alias("n_lines")), "forms").withColumn("open", F.lit(True))
    alike = (F.col("branch") == F.col("root")) & (F.size(F.array_intersect("slots", "held")) >= fixed_words(F.col("slots")))
    found = forms.select("form").limit(0)
    while not forms.isEmpty():
        # One template alike is enough: a semi join stops there, however many a branch has.
        new = forms.where("open").join(recurring_templates(lines, forms, min_documents), alike, "left_semi")
        new = stored(new.select("branch", "form"), "recurring_forms")
        found = found.union(new.select("form"))
        # Only where some lines went and others stayed can the ranks change.
        rest = forms.join(new.select("branch").distinct(), "branch").join(new.select("form", F.lit(True).alias("gone")), "form", "left")
        rest = stored(rest.withColumn("open", F.col("open") & F.col("gone").isNull()).drop("gone"), "forms")
        forms = rest.join(rest.where("open").select("branch").distinct(), "branch")
    return found


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 10,
    depth: int = 3,
    dropped: str = "n_dropped_lines",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the lines whose template occurs in ``min_documents`` documents or more.

    ``depth`` leading words always count, but no more than half of a short line.
    The column ``dropped`` counts the lines removed and replaces one of that name. Lines
    without words stay. A null text stays null. Rows that agree in id and text count as
    one document and lose the same lines; an empty table gives an empty one.
    """
    key, found = free_name(docs, "document_key"), free_name(docs, "recurring")
    keyed = docs.withColumn(key, F.xxhash64(F.col(doc_id), F.col(text)))
    split = F.split(F.col(text), "\n")
    each = keyed.select(F.col(key).alias("document"), F.explode(F.array_distinct(split)).alias("line"))
    lines = stored(each.withColumn("branch", branch_of(F.col("line"), depth)).where("branch is not null"), "lines")
    # Stored, so that Spark sees the lines' side of the join by itself and can split a branch that is very common.
    busy = stored(lines.groupBy("branch").count().where(F.col("count") >= min_documents).select("branch"), "busy_branches")
    slots = F.transform(masked_words(F.col("line")), lambda w, i: F.xxhash64("branch", i, w))
    near = lines.join(busy, "branch").select("document", "branch", F.xxhash64("line").alias("line"), slots.alias("slots"))
    near = stored(near.withColumn("form", F.xxhash64("slots")), "lines_of_busy_branches")
    by_document = near.join(recurring_forms(near, min_documents), "form").groupBy("document").agg(F.collect_set("line").alias(found))
    marked = keyed.join(by_document.withColumnRenamed("document", key), key, "left")
    kept = F.filter(split, lambda line: ~F.array_contains(F.col(found), F.xxhash64(line)))
    clean = marked.withColumn(found, F.when(F.col(found).isNotNull(), kept))
    return clean.withColumn(dropped, F.coalesce(F.size(split) - F.size(found), F.lit(0))).withColumn(
        text, F.when(F.col(found).isNull(), F.col(text)).otherwise(F.array_join(found, "\n"))
    ).drop(key, found)
