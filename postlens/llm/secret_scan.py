"""Secrets in texts: fixed patterns, and strings that look random to two character models.

One first-order Markov model is trained on labelled random strings, one on
labelled ordinary words.  A string of key-like characters counts as a secret when
it is clearly likelier under the first.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.text import read_documents, span_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# A key-like string that no other letter or digit touches, with at least one digit.
KEY_LIKE = re.compile(r"(?<![\w+/=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}(?![\w+/=-])")
# Mean log-likelihood ratio per character (natural logarithm) that makes such a string a secret.
MIN_RATIO = 0.5

ALPHABETS = (string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_letters + string.digits,
             string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits,
             string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_")
MASK = "[SECRET]"

FOUND = "n_assign long, n_access long, n_hex long, base_spans string, spans string, masked string"


def random_strings(count: int = 4000, seed: int = 7) -> list[str]:
    """Strings drawn evenly from the alphabets that keys are written in, as samples labelled random."""
    draw = random.Random(seed)
    return ["".join(draw.choices(draw.choice(ALPHABETS), k=draw.randint(20, 64))) for _ in range(count)]


def pair_counts(text: bytes) -> np.ndarray:
    """How often each ASCII character follows each other one."""
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    first, second = codes[:-1], codes[1:]
    plain = (first < 128) & (second < 128)
    return np.bincount(first[plain] * 128 + second[plain], minlength=128 * 128).reshape(128, 128)


def transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Smoothed log P(next character | character) over the printable characters."""
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((128, 128), np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += pair_counts((text.as_py() or "").encode())
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used])], ["pair", "n"])


def fit_random_ratios(docs: DataFrame, random_samples: Iterable[str] | None = None) -> np.ndarray:
    """log P_random - log P_ordinary for each pair of characters.

    Every word of every document is a sample labelled ordinary; the few secrets
    among them don't weigh against a corpus.  ``random_samples`` are the strings
    labelled random, by default :func:`random_strings`.
    """
    rows = (docs.select("text").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .toPandas())
    ordinary = np.zeros(128 * 128)
    ordinary[rows["pair"]] = rows["n"]
    samples = "\n".join(random_strings() if random_samples is None else random_samples).encode()
    return transition_log_probs(pair_counts(samples)) - transition_log_probs(ordinary.reshape(128, 128))


def looks_random(value: str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> bool:
    codes = np.frombuffer(value.encode(), np.uint8)
    return bool(ratios[codes[:-1], codes[1:]].mean() >= min_ratio)


def secret_spans(text: str, ratios: np.ndarray) -> list[tuple[int, int, str, int]]:
    """(start, rank of the kind, kind, end) of every secret.  A random string inside another secret isn't told again."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    known, next_known, covered = sorted(found), 0, 0
    for m in KEY_LIKE.finditer(text):
        # How far the secrets reach that begin no later than this string.
        while next_known < len(known) and known[next_known][0] <= m.start():
            covered = max(covered, known[next_known][3])
            next_known += 1
        if m.end() > covered and looks_random(m[0], ratios):
            found.append((m.start(), 3, "random", m.end()))
    return sorted(found)


def masked_text(text: str, spans: list[tuple[int, int, str, int]]) -> str:
    """The text with every stretch that secrets cover replaced by one mark."""
    parts, at = [], 0
    for start, _, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secrets_in(spark: SparkSession, ratios: np.ndarray, text: str = "text") -> Column:
    """A struct with the secrets of each text; ``masked`` is null where there are none."""
    model = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = secret_spans(text or "", model.value)
            kinds = [span[2] for span in spans]
            rows.append((*(kinds.count(kind) for kind in KINDS[:3]), span_text(s for s in spans if s[2] != "random"),
                         span_text(spans), masked_text(text, spans) if spans else None))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    return scan(F.col(text))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``, and ``n_chars``, where there is one, counted anew for changed texts."""
    found = secrets_in(docs.sparkSession, fit_random_ratios(docs))["masked"]
    marked = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("masked"))
    changed = {"text": F.coalesce("masked", "doc.text"),
               "n_chars": F.when(F.col("masked").isNull(), F.col("doc.n_chars")).otherwise(F.length("masked"))
               if "n_chars" in docs.columns else None}
    return marked.select(*[(changed[c] if c in changed else F.col("doc")[c]).alias(c) for c in docs.columns])


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_documents(spark, data_dir)
    found = docs.select("doc_id", secrets_in(spark, fit_random_ratios(docs)).alias("found"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex",
                        F.sha2("found.base_spans", 256).alias("base_sha256"), "found.spans")
