"""Measure expressions: cleaning, safe ratios, percent change, dominant cause."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_count(c: str | Column) -> Column:
    """NULL or NaN becomes 0, then the value truncates toward zero to INT.

    A value outside the INT range raises an error instead of wrapping.
    """
    filled = F.coalesce(F.nanvl(_col(c), F.lit(0.0)), F.lit(0.0))
    return F.when(
        (filled <= F.lit(float(INT_MIN) - 1.0)) | (filled >= F.lit(float(INT_MAX) + 1.0)),
        F.raise_error(F.concat(F.lit("measure out of INT range: "), filled.cast("string"))),
    ).otherwise(filled.cast("int"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as DOUBLE, NULL when the denominator is 0 or NULL."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping NULLs, 0.0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def all_not_null(cols: Sequence[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in cols])


def round2(c: str | Column) -> Column:
    """Round half away from zero to two decimals of the shortest decimal form."""
    return F.round(_col(c), 2)


def percent_change(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev * 100`` as DOUBLE, NULL when ``prev`` is 0 or NULL."""
    p = _col(prev).cast("double")
    return F.when(p != 0, (_col(cur).cast("double") - p) / p * 100.0)


def strict_argmax_label(labelled: Sequence[tuple[str, str | Column]]) -> Column:
    """The label of the value strictly greater than every other one.

    NULL when two values tie for the largest or any value is NULL.
    """
    branches = None
    for label, value in labelled:
        v = _col(value)
        beats_all = reduce(and_, [v > _col(o) for lab, o in labelled if lab != label])
        branches = F.when(beats_all, F.lit(label)) if branches is None else branches.when(beats_all, F.lit(label))
    return branches
