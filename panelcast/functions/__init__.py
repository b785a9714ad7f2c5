"""Column expressions shared by the operators; all are built-in Spark functions."""

from panelcast.functions.columns import (
    cyclic_month,
    digits_only,
    month_start,
    months_before,
    parse_period,
    safe_divide,
    utc_date,
    value_band,
    BAND_EDGES,
    BAND_LABELS,
)

__all__ = [
    "BAND_EDGES",
    "BAND_LABELS",
    "cyclic_month",
    "digits_only",
    "month_start",
    "months_before",
    "parse_period",
    "safe_divide",
    "utc_date",
    "value_band",
]
