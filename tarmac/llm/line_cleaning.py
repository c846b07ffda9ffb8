"""Line-first cleaning: judge each line, remove the failures, then judge what is left.

A line fails if it breaks one of three rules:

* punctuation: a third of its words or more carry symbols or doubled marks;
* navigation: it is cut into pieces by bars, arrows or bullets;
* boilerplate: it holds a phrase of cookie notices, sign-up prompts or placeholder text.

A document is rejected if it is too short, repeats itself, or loses more than the
allowed share of its characters with the failing lines. Everything is a built-in
column expression over single rows, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import SPACE, free_name, let, words

#: Characters that prose hardly uses.
SYMBOLS = "[#*$%&|<>]"
#: Words that hold a symbol, or two or more exclamation or question marks in a row.
NOISY_WORD = r"[^\x20\x09-\x0D]*(?:[#*$%&<>]|[!?]{2})[^\x20\x09-\x0D]*"
#: Signs that part the entries of menus, breadcrumbs and link lists.
SEPARATOR = r"[\x20\x09](?:\||»|›|•|·|>|→)[\x20\x09]"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    r"(?i)(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    r"|lorem ipsum|subscribe to our|sign up for our|click here to|skip to (?:main )?content|share this (?:page|article))"
)


def line_passes(line: Column) -> Column:
    """True for a line that keeps all three rules; lines without words pass."""
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    noisy = 3 * F.regexp_count(line, F.lit(NOISY_WORD)) >= n_words
    menu = F.regexp_count(line, F.lit(SEPARATOR)) >= 2
    return (n_words == 0) | ~(noisy | menu | line.rlike(BOILERPLATE))


def repeated_words(tokens: Column, window: int = 8) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more.

    Windows are compared by a 64-bit hash. Only texts in which two hashes agree pay
    for the search of their places: a sort of the windows, never a pairing of them.
    """
    n = F.size(tokens)
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = F.when(
        n >= window,
        let(hashes, lambda h: F.transform(F.sequence(F.lit(1), n - window + 1), lambda i: F.xxhash64(F.slice(h, i, window)))),
    )

    def places(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
        )
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    count = let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), let(places(found), covered)),
    )
    return F.coalesce(count, F.lit(0).cast("bigint"))


def judge_lines(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_loss: float = 0.5,
) -> DataFrame:
    """Add one struct column, named by ``verdict_column(docs)``, to every row of ``docs``.

    Its fields: ``text`` (the text without failing lines), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``.
    A null or empty text has no words, so it is rejected, and its cleaned text is
    null or empty as before. Rows are judged alone: repeated rows get equal verdicts,
    an empty table stays empty, and other columns are passed on whatever their names.
    """
    name = verdict_column(docs)
    body, tokens, lines = F.coalesce(F.col(text), F.lit("")), f"{name}_words", f"{name}_lines"
    split = docs.withColumns({tokens: words(F.col(text)), lines: F.split(body, "\n")})
    n_words = F.size(tokens).cast("bigint")
    counted = split.withColumn(
        name,
        F.struct(
            F.array_join(F.filter(lines, line_passes), "\n").alias("text"),
            n_words.alias("n_words"),
            F.length(F.regexp_replace(body, SPACE, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            let(
                F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                lambda full: F.size(full) - F.size(F.array_distinct(full)),
            ).cast("bigint").alias("n_dup_lines"),
            repeated_words(F.col(tokens)).alias("n_repeat_words"),
        ),
    )
    found = F.col(name)
    failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeated_percent * found["n_words"])
    left = F.length(found["text"]) >= (1 - max_loss) * F.length(body)
    return counted.withColumn(
        name,
        found.withField("text", F.when(F.col(text).isNotNull(), found["text"]))
        .withField("base_failed", failed)
        .withField("kept", ~failed & left),
    ).drop(tokens, lines)


def verdict_column(docs: DataFrame) -> str:
    """The name of the column that ``judge_lines`` adds to ``docs``."""
    return free_name(docs, "line_verdict")


def clean_documents(docs: DataFrame, text: str = "text", length: str | None = "n_chars", **limits) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``.

    ``length`` names a column of character counts to bring up to date, if there is one.
    """
    name = verdict_column(docs)
    # One row or none from each document: a filter above would compute the verdict twice.
    passed = judge_lines(docs, text, **limits).withColumn(
        name, F.explode(F.filter(F.array(name), lambda verdict: verdict["kept"]))
    )
    new = {text: F.col(name)["text"]}
    if length in docs.columns:
        new[length] = F.length(F.col(name)["text"]).cast(docs.schema[length].dataType)
    return passed.withColumns(new).select(docs.columns)
