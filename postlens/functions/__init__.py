"""Reusable column expressions built only from Spark's built-in functions."""

from postlens.functions.core import (
    bind,
    exploded,
    in_utc_days,
    java_trim,
    keep_rows,
    split_keep_leading,
    tumbling,
    utc_date,
    window_bounds,
)

__all__ = [
    "bind",
    "exploded",
    "in_utc_days",
    "java_trim",
    "keep_rows",
    "split_keep_leading",
    "tumbling",
    "utc_date",
    "window_bounds",
]
