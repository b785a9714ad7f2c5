"""Scalar column functions.

Everything here compiles to Catalyst expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the value bands of the error report; each band is open below
# and closed above: (0, 10k], (10k, 50k], (50k, 200k], (200k, 1M], above 1M.
BAND_EDGES = [0.0, 10_000.0, 50_000.0, 200_000.0, 1_000_000.0, math.inf]
BAND_LABELS = ["0-10k", "10k-50k", "50k-200k", "200k-1M", "1M+"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def parse_period(c: str | Column, *, strict: bool = False) -> Column:
    """Parse text or timestamps to a timestamp without time zone.

    Lenient parsing gives NULL for text that is not a date; strict parsing fails
    the query instead.
    """
    col = _col(c)
    if strict:
        return col.cast("timestamp_ntz")
    return F.try_to_timestamp(col.cast("string")).cast("timestamp_ntz")


def months_before(c: str | Column, n: int) -> Column:
    """The date ``n`` calendar months earlier, clamped to the end of a shorter month."""
    return F.add_months(_col(c), -n)


def cyclic_month(c: str | Column) -> tuple[Column, Column]:
    """Sine and cosine of 2π·month/12 for the calendar month (1-12) of a date."""
    angle = F.lit(2.0 * math.pi) * F.month(_col(c)).cast("double") / F.lit(12.0)
    return F.sin(angle), F.cos(angle)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(num, den)


def digits_only(c: str | Column) -> Column:
    """The text with every character that is not 0-9 removed; NULL when none is left."""
    stripped = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(stripped) > 0, stripped)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp read in UTC, whatever the session time zone."""
    micros_per_day = F.lit(86_400_000_000)
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int")
    )


def value_band(c: str | Column, edges: list[float] | None = None, labels: list[str] | None = None) -> Column:
    """Label of the right-closed band ``(lo, hi]`` holding the value; NULL at or below the first edge."""
    edges = BAND_EDGES if edges is None else edges
    labels = BAND_LABELS if labels is None else labels
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per band")
    col = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = col > F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
