"""Column builders for timestamps, durations and parts of the day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.presets import DAY_PART_ORDER, DAY_PARTS, NIGHT, TIMESTAMP_FORMAT

# The one accepted timestamp text shape: four-digit year, two-digit fields, one space.
_STRICT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse text of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else NULL.

    Padding, a ``T`` separator, fractions or zones make the value NULL rather than failing the
    job, and impossible dates (month 13, day 0) are NULL too. Text is read in the session time
    zone, which the engine keeps at UTC.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(fmt))
    return F.when(t.rlike(_STRICT_SHAPE), parsed)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds from start to end divided by 60; negative when end precedes start."""
    return ((F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(60.0)).cast("double")


def day_part(ts: str | Column) -> Column:
    """Part of the day of a timestamp's hour; a NULL timestamp is night."""
    h = F.hour(_col(ts))
    expr = None
    for label, lo, hi in DAY_PARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def day_part_rank(part: str | Column) -> Column:
    """Sort position of a day-part label: morning, afternoon, evening, then anything else."""
    p = _col(part)
    expr = None
    for i, label in enumerate(DAY_PART_ORDER[:-1]):
        expr = F.when(p == label, i) if expr is None else expr.when(p == label, i)
    return expr.otherwise(len(DAY_PART_ORDER) - 1)


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp; NULL stays NULL."""
    return F.to_date(_col(ts))


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` label of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")
