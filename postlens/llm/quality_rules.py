"""Quality rules: countable faults of a text, and how much its n-grams look like trusted text.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one from trusted documents and one from the
whole corpus, give each document a log-likelihood ratio per n-gram; documents
below a fixed threshold are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.text import WordHashes, read_documents, words_of
from postlens.sources.archive import read_table

BUCKET_BITS = 16
SMOOTHING = 1.0
# Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_DOCUMENTS = 20_000
# Mean natural log ratio per n-gram below which a text is rejected: its n-grams are a tenth
# rarer among trusted texts than in the corpus.
MIN_RATIO = -0.1

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_SHARE = 20

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, log_ratio double, kept boolean")


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + size - max(start, covered)
            covered = start + size
    return total


def ngram_buckets(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Buckets of all words and adjacent word pairs."""
    single = hashes.of(words)
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    return (np.concatenate([single, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's n-gram counts: a row per bucket, over all texts and over trusted ones."""
    hashes = WordHashes()
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch["text"], batch["trusted"]):
            found = np.bincount(ngram_buckets(words_of(text.as_py()), hashes), minlength=1 << BUCKET_BITS)
            counts[0] += found
            if trusted.as_py():
                counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     ["bucket", "corpus", "target"])


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """log(p_trusted / p_corpus) of each bucket.

    Corpus counts cover every document.  The trusted side is fitted on at most
    ``max_trusted`` of the ``doc_id`` in ``trusted``, picked by hash.  Without
    trusted documents all ratios are 0, so nothing is rejected for its n-grams.
    """
    chosen = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
              .withColumn("trusted", F.lit(True)))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", "trusted")
    counts = (marked.mapInArrow(_count_buckets, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    corpus[counts["bucket"]], target[counts["bucket"]] = counts["corpus"], counts["target"]
    if not target.sum():
        return np.zeros(1 << BUCKET_BITS)
    # Trusted counts lean on the corpus, so that few of them reject little.
    corpus = (corpus + SMOOTHING) / (corpus.sum() + SMOOTHING * len(corpus))
    weight = SMOOTHING * len(corpus)
    return np.log((target + weight * corpus) / (target.sum() + weight) / corpus)


def quality_measures(spark: SparkSession, log_ratios: np.ndarray, text: str = "text",
                     min_ratio: float = MIN_RATIO) -> Column:
    """A struct of measures and the verdict for each text; an empty or null text has no words and fails."""
    model = spark.sparkContext.broadcast(log_ratios)

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        hashes, ratios, rows = WordHashes(), model.value, []
        for text in texts:
            raw = (text or "").encode()
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            repeats = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_SHARE * len(words)
            ratio = float(ratios[ngram_buckets(words, hashes)].mean()) if words else 0.0
            rows.append((len(words), len(text or "") - (len(raw) - len(raw.translate(None, SPACES))),
                         len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats,
                         failed, ratio, not failed and ratio >= min_ratio))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measure(F.col(text))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def drop_poor_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject; all columns stay as they are."""
    ratios = fit_log_ratios(docs, trusted)
    return docs.where(quality_measures(docs.sparkSession, ratios)["kept"])


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, data_dir)
    ratios = fit_log_ratios(docs, trusted_documents(spark, data_dir))
    return docs.select("doc_id", quality_measures(spark, ratios).alias("found")).select("doc_id", "found.*")
