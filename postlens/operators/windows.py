"""Windowed aggregation, keyed 'latest' and 'first seen', and top-n per window.

These are the shared shapes behind every result table:

* ``windowed_counts``   - rows per tumbling window and key, with the first row's fields;
* ``latest_per_window`` - the last row per key and window;
* ``first_seen``        - each row joined to the values first seen for its key;
* ``top_n_per_window``  - the n highest distinct scores per window.

All aggregations are partial-then-final, so a hot key is combined inside
each map task before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import tumbling, window_bounds

DEFAULT_SIZE = "60 seconds"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def windowed_counts(df: DataFrame, key: Column | str, size: str = DEFAULT_SIZE, min_count: int = 1,
                    key_name: str = "key", carry: dict[str, Column | str] | None = None,
                    order: Sequence[str] = ("ts", "id"), ts: str = "ts") -> DataFrame:
    """Count rows per epoch-aligned tumbling window of ``size`` and ``key``.

    Output: window_start, window_end, <key_name>, cnt, first_ts and, for each
    ``carry`` entry, the value of the group's first row by ``order``.  Groups
    with fewer than ``min_count`` rows are dropped (per window).
    """
    aggs = [F.count(F.lit(1)).alias("cnt"), F.min(ts).alias("first_ts")]
    if carry:
        # min_by on a struct plans as a sort-based aggregate; only pay for it
        # when there are fields to carry.
        first = F.struct(*[_as_col(v).alias(k) for k, v in carry.items()])
        aggs.append(F.min_by(first, F.struct(*[F.col(c) for c in order])).alias("__first"))
    grouped = df.groupBy(tumbling(ts, size).alias("window"), _as_col(key).alias(key_name)).agg(*aggs)
    if min_count > 1:
        grouped = grouped.where(F.col("cnt") >= min_count)
    carried = [F.col(f"__first.{k}").alias(k) for k in (carry or {})]
    return grouped.select(*window_bounds(), F.col(key_name), *carried, "cnt", "first_ts")


def latest_per_window(df: DataFrame, key: str, size: str = DEFAULT_SIZE,
                      cols: Sequence[str] = ("id", "ts"), order: Sequence[str] = ("ts", "id"),
                      ts: str = "ts") -> DataFrame:
    """The row with the greatest ``order`` per window and ``key``.

    Output: window_start, window_end, key and ``cols`` of that row.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(tumbling(ts, size).alias("window"), F.col(key))
            .agg(latest.alias("__last"))
            .select(*window_bounds(), key, *[F.col(f"__last.{c}").alias(c) for c in cols]))


def first_values(df: DataFrame, key: str, cols: Sequence[str], order: Sequence[str] = ("ts", "id")) -> DataFrame:
    """One row per ``key`` with ``cols`` of its first row by ``order`` over the whole input."""
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(first.alias("__first")).select(key, *[F.col(f"__first.{c}").alias(c) for c in cols])


def first_seen(df: DataFrame, key: str, cols: Sequence[str], order: Sequence[str] = ("ts", "id")) -> DataFrame:
    """Every input row, with ``cols`` replaced by the values first seen for its ``key``.

    The row count does not change (this is not a de-duplication).  The first
    values are aggregated per key (partial aggregation absorbs hot keys) and
    joined back; adaptive execution splits a skewed key on the large side
    or broadcasts the key table when its measured size is small.
    """
    firsts = first_values(df, key, cols, order)
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest).join(firsts, key, "inner").select(*df.columns)


def top_n_per_window(df: DataFrame, score: str, n: int = 10, cols: Sequence[str] = (),
                     order: Sequence[str] = ("ts", "id"), ties: str = "collapse",
                     window_cols: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """The ``n`` highest scores per window, ranked 1..n.

    ``df`` already carries the window columns.  With ``ties="collapse"`` rows
    tied on a score collapse to one, the row with the greatest ``order``
    winning; ``ties="keep"`` ranks every row by (score desc, order desc).
    The ranking window is filtered by ``rank <= n``, which Spark plans as a
    group limit on both sides of the shuffle, so at most n rows per window
    and task cross the network.
    """
    keep = [score, *cols]
    payload = F.struct(*[F.col(c) for c in (*cols, *order)])
    wcols = [F.col(c) for c in window_cols]
    if ties == "collapse":
        ranked_input = (df.groupBy(*wcols, F.col(score))
                        .agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("__row"))
                        .select(*window_cols, score, *[F.col(f"__row.{c}").alias(c) for c in (*cols, *order)]))
        ordering = [F.col(score).desc()]
    elif ties == "keep":
        ranked_input = df.select(*window_cols, *keep, *[c for c in order if c not in keep])
        ordering = [F.col(score).desc(), *[F.col(c).desc() for c in order]]
    else:
        raise ValueError("ties must be 'collapse' or 'keep'")
    w = Window.partitionBy(*wcols).orderBy(*ordering)
    return (ranked_input.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(*window_cols, F.col("rank").cast("int").alias("rank"), *keep))


def with_window(df: DataFrame, size: str = DEFAULT_SIZE, ts: str = "ts") -> DataFrame:
    """Add the window_start and window_end of each row's tumbling window."""
    w = tumbling(ts, size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)
