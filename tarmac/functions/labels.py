"""Parsing of packed airport labels ``<city>, <state>: <name>``.

Delimiters are literal: ``': '`` separates the place from the name and ``', '``
the city from the state. Extra pieces are ignored: ``City, Township, ST: Name``
gives city ``City`` and state ``Township``; ``City, ST: Name: Terminal 2`` gives
name ``Name``. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEP = ": "
PLACE_SEP = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def place_part(label: str | Column) -> Column:
    """Text before the first ``': '``."""
    return F.substring_index(_col(label), NAME_SEP, 1)


def label_parses(label: str | Column) -> Column:
    """True when the label is non-NULL, holds ``': '``, and its place holds ``', '``."""
    lab = _col(label)
    return (
        lab.isNotNull()
        & (F.instr(lab, NAME_SEP) > 0)
        & (F.instr(place_part(lab), PLACE_SEP) > 0)
    )


def label_name(label: str | Column) -> Column:
    """Text after the first ``': '`` up to the next one or the end."""
    return F.split_part(_col(label), F.lit(NAME_SEP), F.lit(2))


def label_city(label: str | Column) -> Column:
    """Text of the place before its first ``', '``."""
    return F.split_part(place_part(label), F.lit(PLACE_SEP), F.lit(1))


def label_state(label: str | Column) -> Column:
    """Text of the place after its first ``', '`` up to the next one or the end."""
    return F.split_part(place_part(label), F.lit(PLACE_SEP), F.lit(2))
