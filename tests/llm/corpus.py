"""A small made-up corpus with the odd rows that every operator has to take."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, document string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def split(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def prose(rng: random.Random, n: int, syllables: str = "ka lo mi ter an des vor ul") -> str:
    """Invented words; a line break now and then."""
    parts = syllables.split()
    made = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") + ("\n" if i % 27 == 26 else "") for i, w in enumerate(made))


def rows(seed: int = 1, n: int = 40) -> list[tuple]:
    """Documents with nulls, an empty, a blank and a very long text, copies, near copies and a repeated row."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(25, 120)) for _ in range(n)]
    shared = prose(rng, 60)
    texts += [None, "", " \n\t ", "one", "Ünï çödé", prose(rng, 20_000), texts[0], texts[0], texts[1] + " tail", shared + " " + texts[2], texts[3] + " " + shared]
    texts += ["la la la " * 40, "<br>|x| $5 " * 30]
    made = [(i, t, rng.choice(["xx", "yy", None]), rng.choice(["big", "big", "small", None]), len(t or ""), "clash", None) for i, t in enumerate(texts)]
    return [*made, made[5], (None, prose(rng, 30), None, None, 0, None, None), (None, None, None, None, None, None, None)]


def frame(spark, data: list[tuple] | None = None):
    """The rows as a DataFrame, with two columns whose names clash with common ones."""
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
