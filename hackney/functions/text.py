"""Text normalisation: column builders and the column-name rule."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_ALNUM = re.compile(r"[^a-z0-9]")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces_upper(c: str | Column) -> Column:
    """Trim spaces (not tabs) at both ends, then upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def trim_blank_upper(c: str | Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends, then upper-case."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text that is empty or only white space."""
    return F.coalesce(_col(c).rlike(r"^\s*\z"), F.lit(False))


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn each character that is not an ASCII letter or digit
    into one underscore; runs are not collapsed."""
    return _NOT_ALNUM.sub("_", name.lower())
