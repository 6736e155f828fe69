"""Text helpers shared by the corpus operators: ASCII lower case, words, word hashes, span lists."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import bind
from postlens.sources.archive import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words remembered per Python worker before its hash table starts afresh.
REMEMBERED_WORDS = 500_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def whole_text(text: Column | str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that every other character and all offsets stay as they are.

    A text without multi-byte characters takes Spark's faster ``lower``.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def spacing_table(characters: str) -> bytes:
    """For ``bytes.translate`` on UTF-8: A-Z in lower case, and a space for each ASCII character not in ``characters``."""
    plain = bytes(range(128)).lower()
    return bytes(c if chr(c) in characters else 32 for c in plain) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than space and U+0009 to U+000D, as UTF-8."""
    return text.encode().split() if text else []


# Texts are hashed in pieces of about so many bytes, which end between words.
PIECE = 1 << 16
SPACE = re.compile(rb"[ \t-\r]")
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(1).integers(0, (1 << 64) - 1, 256, dtype=np.uint64, endpoint=True)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    ups, downs = (np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def hash_words(text: bytes) -> np.ndarray:
    """64-bit hash of each word of a text in UTF-8, in order.

    A word's hash is the sum of its bytes' hashes, each times a power of the base, so running
    sums give those of all words at once.  Mix it further before using only some of its bits.
    """
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        cut = SPACE.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        piece = np.frombuffer(text, np.uint8, end - at, at)
        ups, downs = _powers(max(2 * PIECE, 1 << len(piece).bit_length()))
        gaps = np.ones(len(piece) + 2, bool)
        gaps[1:-1] = IS_SPACE[piece]
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_HASHES[piece] * ups[:len(piece)], out=sums[1:])
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * downs[edges[::2]])
        at = end
    return np.concatenate(found)


class WordHashes(dict):
    """64-bit hash of each word, computed once while the word is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def find_spans(text: Column, pattern: Column | str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points, end exclusive.

    The pieces between matches and the matches themselves tell where each one
    lies.  The pattern must not match the empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"))

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

    def located(found: Column) -> Column:
        sizes = F.struct(F.transform(found["gaps"], F.length).alias("gaps"),
                         F.transform(found["hits"], F.length).alias("hits"))
        return bind(sizes, lambda s: F.transform(found["hits"], lambda hit, i: bind(
            total(F.slice(s["gaps"], F.lit(1), i + 1)) + total(F.slice(s["hits"], F.lit(1), i)),
            lambda start: F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("value")))))

    return bind(both, located)


def span_text(spans: Iterable[tuple[int, int, str, int]]) -> str:
    """``kind:start:end`` joined by commas; spans are (start, rank of the kind, kind, end)."""
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
