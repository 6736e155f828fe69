"""Importance resampling: draw the documents of a corpus that look most like a set of target texts.

Runs of words are hashed into a fixed number of buckets.  How much commoner a bucket
is among the target texts than in the corpus gives each run a gain, and a document
weighs as much as its runs do on average.  Adding noise of the Gumbel distribution and
taking the highest scores draws documents without replacement, in proportion to weight.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.arrays import packed, unpacked
from postlens.llm.text import read_documents, spacing_table
from postlens.session import checkpoint_dir
from postlens.sources.archive import read_table

# A word is a run of digits, letters and characters outside ASCII.
WORD_TABLE = spacing_table(string.digits + string.ascii_lowercase)
LONGEST_RUN = 2
BUCKETS = 10_000
MIN_WORDS = 20
SHARE = 25
SEED = 7

# The checksum so far from which a space leads to that of an empty text.
BEFORE_SPACE = 0x0F6A7006


def run_patterns(longest: int = LONGEST_RUN) -> list[regex.Pattern]:
    """For each length, a run of so many words with the space before it; no run ends within a word."""
    return [regex.compile(rb" [^ ]++(?: [^ ]++){%d}(?= |\Z)" % more) for more in range(longest)]


def word_run_checksums(text: str | None, patterns: list[regex.Pattern]) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of words, joined by single spaces.

    Runs overlap, so each search goes on right behind the start of the match before.
    """
    words = (text or "").encode().translate(WORD_TABLE).split()
    line = b" ".join([b"", *words])
    found = [np.fromiter(map(crc32, map(regex.Match.group, pattern.finditer(line, overlapped=True)), repeat(BEFORE_SPACE)), np.uint32)
             for pattern in patterns]
    return len(words), np.concatenate(found)


def _features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, number of words and of features, and the buckets of all features, of each row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(longest)
        for batch in batches:
            rows = [word_run_checksums(text.as_py(), patterns) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in rows], pa.int64()), pa.array([len(found) for _, found in rows], pa.int64()),
                 pa.array([packed((found % buckets).astype(np.uint32)) for _, found in rows], pa.binary())],
                ["doc_id", "n_words", "n_features", "buckets"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_features long, buckets binary")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; the driver gets one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch["buckets"]:
                total += np.bincount(unpacked(found.as_py()), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets)
    counts[rows["bucket"]] = rows["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, with one added to every count."""
    size = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size)))).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_by_target(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED, min_words: int = MIN_WORDS,
                   longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``docs``.

    ``share`` percent of the documents with ``min_words`` or more are drawn, those with
    the highest scores; ``rank`` counts them from 1, ties by ``doc_id``, and is null for
    all others.  Features are all runs of up to ``longest`` words, repeats included.

    A null or empty text has no features and weighs 0.  Rows that repeat a ``doc_id`` get
    the same noise and are ranked one by one; a missing id draws as an empty one and comes
    last among equal scores.  Without target texts, common runs count against a document.
    An empty table gives an empty result.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    found = _features(docs, longest, buckets).checkpoint()
    wanted = _features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = docs.sparkSession.sparkContext.broadcast(gains(_bucket_counts(found, buckets), _bucket_counts(wanted, buckets)))

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        of = (gain.value[unpacked(row)] for row in features)
        return pd.Series([int(g.sum()) // len(g) if len(g) else 0 for g in of], dtype="int64")

    scored = (found.select("doc_id", "n_words", "n_features", weight("buckets").alias("weight"))
              .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).checkpoint())
    eligible = F.col("n_words") >= min_words
    # Scores are whole numbers of a few ten thousands, so this table stays small.
    everything = Window.orderBy(F.desc("score"))
    above = (scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
             .select("score", (F.sum("n").over(everything) - F.col("n")).alias("above"),
                     F.floor(F.sum("n").over(Window.partitionBy()) * share / 100).alias("drawn")))
    within = Window.partitionBy("score").orderBy(F.desc(eligible), F.asc_nulls_last("doc_id"), "n_features", "weight")
    place = F.col("above") + F.row_number().over(within)
    return (scored.join(above, "score", "left")
            .select("doc_id", "n_features", "weight", "score", F.when(eligible & (place <= F.col("drawn")), place).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is drawn, with all their columns; rows that share an id stay together."""
    drawn = rank_by_target(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the quarter of them drawn that looks most like the benchmark texts."""
    return rank_by_target(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
