"""Column helpers: trimming, splitting, event-time windows and row order.

All of them are JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c




def java_trim(c: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_keep_leading(c: Column | str, delimiters: str) -> Column:
    """Split on runs of ``delimiters`` (a regex character class body).

    A leading empty token is kept and trailing empty tokens are dropped, the
    way a JVM ``String.split`` does; Spark's own ``split`` keeps trailing ones.
    """
    run = f"[{delimiters}]+"
    return F.split(F.regexp_replace(_col(c), run + r"\z", ""), run)


def tumbling(ts: Column | str, size: str) -> Column:
    """Epoch-aligned, half-open tumbling window struct (start, end) of ``size``."""
    return F.window(_col(ts), size)


def window_bounds(window_col: str = "window") -> list[Column]:
    """Flatten a window struct into ``window_start`` and ``window_end``."""
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]




def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` (a let-binding).

    Catalyst substitutes a projected alias into every place that refers to
    it, so an expensive value (a regex split) used several times inside
    lambdas would be recomputed each time.  Passing it through a one-element
    ``transform`` binds it to a lambda variable instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


# Before any event time.
EARLIEST = "0001-01-02 00:00:00"


def keep_rows(df: DataFrame, condition: Column, ts: str = "ts") -> DataFrame:
    """``df.where(condition)`` that, on a stream, stays above the watermark.

    Catalyst pushes a streaming filter below ``withWatermark`` when it does
    not mention the event-time column; the watermark then only sees the rows
    that pass, so each result would close windows on its own latest row
    instead of the latest post read.  On a stream the condition is tested
    under one on the event-time column, which keeps the two in one predicate
    that cannot be split off and pushed.  Batch plans are unchanged (the
    filter still reaches the scan).
    """
    if df.isStreaming:
        condition = F.when(F.col(ts) > F.lit(EARLIEST).cast("timestamp"), condition).otherwise(F.lit(False))
    return df.where(condition)


def exploded(df: DataFrame, array: Column, ts: str = "ts") -> Column:
    """``array``, ready to be exploded, for rows of ``df``.

    Catalyst adds a filter on non-empty arrays below an explode.  On a stream
    the array is tied to the event-time column, so that this filter stays
    above the watermark too (see ``keep_rows``).
    """
    return F.when(F.col(ts) > F.lit(EARLIEST).cast("timestamp"), array) if df.isStreaming else array


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def in_utc_days(df: DataFrame, start: str | None, end: str | None, col: str = "ts", margin: str = "0 seconds") -> DataFrame:
    """Rows with ``col`` on any UTC day that ``[start, end)`` touches, or up to ``margin`` after the last.

    The bounds are constants to the planner, so they reach the scan.
    """
    def midnight(ts: Column) -> Column:
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 86400) * 86400)

    if start is not None:
        df = df.where(F.col(col) >= midnight(F.to_timestamp(F.lit(start))))
    if end is not None:
        last = midnight(F.to_timestamp(F.lit(end)) - F.expr("INTERVAL 1 MICROSECOND"))
        df = df.where(F.col(col) < last + F.expr("INTERVAL 24 HOURS") + F.expr(f"INTERVAL {margin}"))
    return df
