"""A supervised text classifier on subword embeddings.

Words and the character n-grams within them are hashed to learned vectors.  A
document is the mean of its vectors, and a softmax over two classes gives the
probability of good quality.  Vectors and softmax are trained together by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.text import WordHashes, read_documents, words_of
from postlens.sources.archive import read_table

BUCKET_BITS = 17
DIMENSIONS = 8
NGRAM_SIZES = (3, 4)
# The bucket of word pairs that repeat an earlier pair of the same text.
REPEATED = 0
# Training steps of one document each, whatever the number of documents.
STEPS = 24_000
LEARNING_RATE = 0.1
# Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 8_000

MODEL = "vectors binary, weights binary"


def ngram_buckets(text: str, size: int) -> np.ndarray:
    """Buckets of all runs of ``size`` characters within words; white space at either end marks a word's edge."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes[space] = 32
    count = max(0, len(codes) - size + 1)
    mixed, within = np.full(count, size, np.uint64), np.ones(count, bool)
    for k in range(size):
        mixed = (mixed ^ codes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        if 0 < k < size - 1:
            within &= ~space[k:k + count]
    return mixed[within] >> np.uint64(64 - BUCKET_BITS)


def repeated_pairs(words: list[bytes]) -> int:
    """Adjacent word pairs that the text has had before."""
    return max(0, len(words) - 1 - len(set(zip(words, words[1:]))))


def text_buckets(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Buckets of every word, character n-gram and repeated word pair of a text; none for an empty text."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.int64)
    parts = [hashes.of(words) >> np.uint64(64 - BUCKET_BITS), *(ngram_buckets(text, n) for n in NGRAM_SIZES),
             np.full(repeated_pairs(words), REPEATED, np.uint64)]
    return np.concatenate(parts).astype(np.int64)


def document_features(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and their shares."""
    found, counts = np.unique(text_buckets(text, hashes), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Vectors (one row per bucket) and softmax weights (one column per class, the last row for the bias)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS + 1, 2), np.float32)
    hashes = WordHashes()
    features = [document_features(text, hashes) for text in texts]
    for step in range(STEPS if texts else 0):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        k = order[step % len(texts)]
        found, shares = features[k]
        hidden = np.append(shares @ vectors[found], np.float32(1))
        error = softmax(hidden @ weights)
        error[labels[k]] -= 1
        rate = LEARNING_RATE * (1 - step / STEPS)
        # Scaled so that the mean moves as far as a single vector would, whatever the length of the text.
        if len(found):
            vectors[found] -= np.outer(shares * (rate / (shares @ shares)), weights[:-1] @ error)
        weights -= rate * np.outer(hidden, error)
    return vectors, weights


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max())
    return raised / raised.sum()


def fit_classifier(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Train on at most ``max_documents`` of the labelled documents, picked by hash.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows without a label are
    left out.  Training runs in one task, whose input the bound keeps small.
    Without labelled documents every score is 0.5.
    """
    chosen = (labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    samples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values(["doc_id", "text"])
        vectors, weights = train(rows["text"].tolist(), [int(x) for x in rows["label"]])
        yield pd.DataFrame({"vectors": [vectors.tobytes()], "weights": [weights.tobytes()]})

    model = samples.repartition(1).mapInPandas(fit, MODEL).first()
    if model is None:  # Spark starts no task for a table that it knows to be empty.
        return train([], [])
    return (np.frombuffer(model["vectors"], np.float32).reshape(-1, DIMENSIONS),
            np.frombuffer(model["weights"], np.float32).reshape(-1, 2))


def quality_scores(spark: SparkSession, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> Column:
    """Probability of label 1 for each text; for an empty or null one, what the model says without any word."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        vectors, weights = shared.value
        # All that a bucket adds to the score of class 1 over class 0 is one number.
        effect, bias = vectors @ (weights[:-1, 1] - weights[:-1, 0]), weights[-1, 1] - weights[-1, 0]
        hashes = WordHashes()
        found = (text_buckets(text, hashes) for text in texts)
        margins = np.array([bias + (effect[b].mean() if len(b) else 0.0) for b in found], np.float64)
        return pd.Series(0.5 + np.tanh(margins / 2) / 2)

    return score(F.col(text))


def quality_scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted label of every document; a third of the documents is held out of training by id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(fold != 1).select("doc_id", F.col("quality").alias("label"))
    score = quality_scores(spark, fit_classifier(docs, labels))
    return (docs.select("doc_id", (fold == 1).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
