"""Cut a corpus into shards of equal size, with equal texts next to each other.

Every row has a key made of its text and its id.  A bounded sample of keys, drawn by
size, gives the splitters between key ranges; a range that turns out too large is
split again by a sample of its own.  Whole ranges then go to shards in order, and
since there are many to a shard, the shards come out even.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.text import read_documents, whole_text
from postlens.session import checkpoint_dir

SHARDS = 16
RANGES_PER_SHARD = 256
# Keys drawn for each range on average; the driver gets so many times the number of ranges.
DRAWS_PER_RANGE = 16
# Texts share a key up to these last bits, which come from the id.
ID_BITS = 24
# A range is too large if it holds so many times its share, its largest row aside.
OVERFULL = 2


def _keyed(docs: DataFrame) -> DataFrame:
    """Id, size and checksum of each row, and its key: rows of equal texts are neighbours, in an order that ids decide."""
    text, id_part = whole_text(), F.xxhash64(F.col("doc_id")).bitwiseAND((1 << ID_BITS) - 1)
    return docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.shiftleft(F.shiftright(F.xxhash64(text), ID_BITS), ID_BITS).bitwiseOR(id_part).alias("key"))


def _range_of(splitters: np.ndarray) -> Column:
    """Number of splitters up to the key."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys, side="right"), dtype="int32")

    return find("key")


def _choose_splitters(keys: np.ndarray, draws: np.ndarray, parts: int, low: int) -> np.ndarray:
    """Keys at even steps through the draws of a range that begins at ``low``.

    The first one within a group of equal texts moves to the group's beginning, so that small groups stay whole.
    """
    order = np.argsort(keys)
    reached = np.cumsum(draws[order])
    steps = np.arange(1, parts) * reached[-1] / parts
    chosen = np.unique(keys[order][np.searchsorted(reached, steps)])
    text_starts = (chosen >> ID_BITS) << ID_BITS
    first = np.r_[True, text_starts[1:] != text_starts[:-1]]
    return np.unique(np.where(first & (text_starts > low), text_starts, chosen))


def _measured(rows: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Rows, bytes and largest row of every range, in order."""
    return (rows.groupBy(_range_of(splitters).alias("range"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.max("size").alias("largest"))
            .toPandas().sort_values("range", ignore_index=True))


def _draw(rows: DataFrame, splitters: np.ndarray, rates: dict[int, float], seed: int) -> pd.DataFrame:
    """Keys of the given ranges, drawn as often as their size times the range's rate says; the rest of a draw is a hash's chance."""
    rate = np.zeros(len(splitters) + 1)
    rate[list(rates)] = list(rates.values())

    @F.pandas_udf("long")
    def draws(keys: pd.Series, sizes: pd.Series, chances: pd.Series) -> pd.Series:
        return np.floor(sizes * rate[np.searchsorted(splitters, keys, side="right")] + chances).astype("int64")

    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return rows.select("key", draws("key", "size", chance).alias("draws")).where("draws > 0").toPandas()


def find_splitters(rows: DataFrame, ranges: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Sorted splitters between about ``ranges`` ranges of equal size, and what each range holds."""
    splitters = np.empty(0, np.int64)
    measured = _measured(rows, splitters)
    share = max(1, measured["bytes"].sum() / ranges)
    for seed in range(64):
        full = measured[measured["bytes"] - measured["largest"] > OVERFULL * share]
        parts = np.ceil(full["bytes"] / share).astype(int)
        if full.empty:
            break
        drawn = _draw(rows, splitters, dict(zip(full["range"], parts * DRAWS_PER_RANGE / full["bytes"])), seed)
        at = np.searchsorted(splitters, drawn["key"], side="right")
        lows = np.r_[np.iinfo(np.int64).min, splitters]
        more = [_choose_splitters(drawn["key"].to_numpy()[at == r], drawn["draws"].to_numpy()[at == r], n, lows[r])
                for r, n in zip(full["range"], parts) if (at == r).any()]
        finer = np.union1d(splitters, np.concatenate([splitters, *more]))
        if len(finer) == len(splitters):
            break
        splitters = finer
        measured = _measured(rows, splitters)
    return splitters, measured


def shard_documents(docs: DataFrame, shards: int = SHARDS, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row.

    ``size`` is the text's length in UTF-8 plus 1, and the shards' sums of it are nearly
    equal: apart by less than two ranges, or the largest row if that is more.  Equal texts
    lie in one shard, except where a shard ends within a group of copies too large for
    one range.  ``slot`` counts the rows of a shard from 0.

    A null text counts as empty.  Rows that repeat both id and text have one key and stay
    together; a missing id is an id like any other.  An empty table gives an empty result.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = _keyed(docs).checkpoint()
    splitters, measured = find_splitters(rows, shards * ranges_per_shard)
    middle = measured["bytes"].cumsum() - measured["bytes"] / 2
    measured["shard"] = np.minimum(shards - 1, middle * shards // max(1, measured["bytes"].sum())).astype("int32")
    measured["before"] = measured.groupby("shard")["rows"].cumsum() - measured["rows"]
    places = measured.set_index("range")[["shard", "before"]].reindex(range(len(splitters) + 1), fill_value=0)

    @F.pandas_udf("shard int, before long")
    def place(ranges: pd.Series) -> pd.DataFrame:
        return places.iloc[ranges].reset_index(drop=True)

    within = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32", "size")
    return (rows.withColumn("range", _range_of(splitters)).withColumn("row", F.row_number().over(within) - 1)
            .withColumn("place", place("range"))
            .select("doc_id", "size", "text_crc32", "place.shard", (F.col("place.before") + F.col("row")).alias("slot")))


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = shard_documents(read_documents(spark, data_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
