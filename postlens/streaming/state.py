"""Keyed state for the live top-n: the values first seen for each key, for as long as they live.

Spark first reduces the posts of a window to one row per key, or one per key and
moment where values can expire, and hands these on when the window closes.  Only then
does the state see them, in order of time, so it holds a single row per key: the values
in force.  Nothing of open windows is kept in Python, and a hot key costs no more there
than others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from postlens.functions import tumbling

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def interval_micros(spark: SparkSession, interval: str) -> int:
    """Length of an interval such as ``7 days`` in microseconds."""
    return spark.sql(f"SELECT unix_micros(timestamp_seconds(0) + INTERVAL {interval})").first()[0]


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, on disk, whatever the session's own setting."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


class FirstSeen(StatefulProcessor):
    """Gives every row the values in force for its key, and starts anew when they have expired."""

    def __init__(self, key: str, frozen: Sequence[str], state: T.StructType, life: int | None, grace: int) -> None:
        self.key, self.frozen, self.schema, self.life, self.grace = key, list(frozen), state, life, grace

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getValueState("first", self.schema)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = tuple(self.first.get()) if self.first.exists() else None
        known, found = first, {}
        for row in pd.concat(list(rows)).sort_values("first_ts").itertuples(index=False):
            if first is None or (self.life is not None and row.first_ts >= first[0] + self.life):
                first = (int(row.first_ts), *(value.item() if hasattr(value, "item") else value
                                              for value in (getattr(row, c) for c in self.frozen)))
            last = (int(row.last_ts), int(row.last_id))
            window = (int(row.start), first[0])
            found[window] = max(found.get(window, (last, first)), (last, first), key=lambda entry: entry[0])
        if first != known:
            self.first.update(first)
            if self.life is not None:
                self.handle.registerTimer((first[0] + self.life + self.grace) // 1000 + 1)
        yield pd.DataFrame([(start, key[0], *last, *values[1:]) for (start, _), (last, values) in found.items()],
                           columns=["start", self.key, "ts", "id", *self.frozen])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.first.exists() and self.first.get()[0] + self.life + self.grace < expiredTimerInfo.getExpiryTimeInMs() * 1000:
            self.first.clear()
        return iter(())

    def close(self) -> None:
        pass


def first_seen_windows(rows: DataFrame, key: str, frozen: Sequence[str], size: str, time_to_live: str | None = None) -> DataFrame:
    """Per key and closed window: (window_start, window_end, key, ts, id, *frozen).

    ``rows`` is a stream with a watermark on ``ts`` and columns key, ts, id and ``frozen``.
    ``ts`` and ``id`` are the key's latest row in the window; ``frozen`` are the values of
    its first row.  With ``time_to_live`` these hold for rows up to that long after the
    first one; the next row sets new ones, and a window in which that happens has a row for
    each.  Expired values leave the state, also those of keys that never come back.

    The query must be started within ``rocksdb_state``.
    """
    spark, types = rows.sparkSession, {f.name: f.dataType for f in rows.schema.fields}
    micros = interval_micros(spark, size)
    life = None if time_to_live is None else interval_micros(spark, time_to_live)
    window = tumbling("ts", size).alias("window")
    moment = [] if life is None else [F.unix_micros("ts").alias("moment")]
    reduced = (rows.groupBy(window, key, *moment)
               .agg(F.min_by(F.struct("ts", *frozen), F.struct("ts", "id")).alias("first"), F.max(F.struct("ts", "id")).alias("last"))
               .select(F.window_time("window").alias("closing"), key, F.unix_micros("window.start").alias("start"),
                       F.unix_micros("first.ts").alias("first_ts"), F.unix_micros("last.ts").alias("last_ts"),
                       F.col("last.id").alias("last_id"), *[F.col(f"first.{c}").alias(c) for c in frozen]))
    values = [T.StructField(c, types[c]) for c in frozen]
    state = T.StructType([T.StructField("first_ts", T.LongType()), *values])
    out = T.StructType([T.StructField("start", T.LongType()), T.StructField(key, types[key]), T.StructField("ts", T.LongType()),
                        T.StructField("id", T.LongType()), *values])
    found = reduced.groupBy(key).transformWithStateInPandas(FirstSeen(key, frozen, state, life, micros), out, "Append", "eventTime")
    return found.select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + micros).alias("window_end"),
                        key, F.timestamp_micros("ts").alias("ts"), "id", *frozen)
