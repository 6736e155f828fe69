"""Near copies: groups of documents whose word shingles overlap, found without comparing all with all.

The shingles of all documents have one common order, rare ones first.  Two sets that
are similar enough share at least ``SHARED`` of the shingles with which each begins
(its keys), so only documents with common keys are compared.  They are compared
in tiles: sorted by size, each one against those within the band of sizes that
could still be similar.  Bit signatures bound the overlap from above, and what
passes is settled by intersecting the sorted shingle arrays.

Documents with equal shingle sets are one class from the start and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.arrays import packed, unpacked
from postlens.llm.components import connected_components
from postlens.llm.key_filter import key_bits, may_contain
from postlens.llm.text import hash_words, read_documents
from postlens.session import checkpoint_dir

SHARED = 3
# A document is compared under its homes: the first so many of its shared keys at each level of commonness, as near
# copies in a large group have common shingles in common.  Pairs that meet under other keys only are looked up on their own.
HOMES = 2
LEVEL_SHIFT = 57
# Documents under one key are dealt to tiles of about this many.
TILE = 2000
SIGNATURE_BITS = 4096
# Length of the shorter signatures that pairs outside tiles are tested with, in 64-bit words.
SKETCH_WORDS = 16
# Shingles are counted by hash in so many buckets to tell common from rare ones.
COUNT_BITS = 18


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word runs of a text."""
    runs = np.sort(word_runs(text, size))
    return runs[np.concatenate([runs[:1] == runs[:1], runs[1:] != runs[:-1]])]


def word_runs(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of a text in UTF-8, with A-Z in lower case.

    A shorter text is one run as a whole, and one without words has none.
    """
    words = hash_words((text or b"").lower())
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def overlap_needed(one: int | np.ndarray, other: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The smallest overlap at which sets of these sizes are ``percent`` similar."""
    return -(-percent * (one + other) // (100 + percent))


def _commonness(docs: DataFrame, size: int) -> np.ndarray:
    """How many times more often than the mean each bucket of shingles occurs, as a power of two from 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                np.add.at(counts, (word_runs(text.as_py(), size) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        parts = counts.reshape(-1, 1 << 12)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([p.tobytes() for p in parts])], ["part", "n"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(n.as_buffer(), np.int64) for n in parts["n"])
        return pa.table({"part": parts["part"][:1], "n": [total.tobytes()]})

    rows = (docs.select("text").mapInArrow(count, "part long, n binary")
            .groupBy("part").applyInArrow(add, "part long, n binary").collect())
    counts = np.zeros((1 << COUNT_BITS >> 12, 1 << 12))
    for row in rows:
        counts[row["part"]] = np.frombuffer(row["n"], np.int64)
    return np.log2(np.maximum(counts.ravel() / max(1, counts.mean()), 1)).astype(np.uint64)


def _shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, number of shingles, digest of the set, keys (rarest first) and a sketch of each document."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_commonness(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = common.value
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingles(text.as_py(), size)
                ordered = (levels[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(LEVEL_SHIFT)) | (found >> np.uint64(64 - LEVEL_SHIFT))
                begin = len(found) - -(-percent * len(found) // 100) + SHARED
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                # A set links to a different one only if one shingle more or less leaves them similar.
                alone = 100 * len(found) < percent * (len(found) + 1)
                keys.append(np.empty(0, np.int64) if alone else np.sort(ordered)[:begin].astype(np.int64))
                bits = np.zeros(64 * SKETCH_WORDS, np.uint8)
                bits[(found % np.uint64(len(bits))).astype(np.int64)] = 1
                sketches.append(np.packbits(bits).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, keys array<long>, sketch array<long>")


def linked_pairs(doc_ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between the documents of a tile to connect all that are connected."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    doc_ids, sets = [doc_ids[k] for k in order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    signatures = np.zeros((len(sets), SIGNATURE_BITS), np.uint8)
    for row, found in zip(signatures, sets):
        row[(found % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = 1
    signatures = np.packbits(signatures, axis=1).view(np.uint64)
    group = np.arange(len(sets))
    links = []
    for k in range(len(sets) - 1):
        end = np.searchsorted(sizes, 100 * sizes[k] // percent, side="right")
        # Each bit that only the first one has stands for a shingle that the other one lacks.
        lacking = np.bitwise_count(signatures[k] & ~signatures[k + 1:end]).sum(axis=1, dtype=np.int64)
        needed = overlap_needed(sizes[k], sizes[k + 1:end], percent)
        for other in k + 1 + np.flatnonzero(sizes[k] - lacking >= needed):
            if group[other] != group[k] and len(np.intersect1d(sets[k], sets[other], True)) >= needed[other - k - 1]:
                group[group == group[other]] = group[k]
                links.append((doc_ids[k], doc_ids[other]))
    return links


def _compressed(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as compressed bytes, which is less to shuffle; a null text is an empty one."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [packed(np.frombuffer(text.as_py() or b"", np.uint8)) for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(small, pa.binary())], ["doc_id", "text"])

    return texts.select("doc_id", "text").mapInArrow(compress, "doc_id long, text binary")


def _unpacked_shingles(text: bytes, size: int) -> np.ndarray:
    return shingles(unpacked(text, np.uint8).tobytes(), size)


def _links_in_tiles(texts: DataFrame, homes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents with a common home."""
    by_key = homes.select("doc_id", F.explode("homes").alias("key"))
    crowds = (by_key.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / TILE).alias("parts")))
    # The documents of a crowded key are cut into parts, and every two parts meet in one tile.
    tiles = (by_key.join(crowds, "key").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
             .select("doc_id", "key", F.explode(F.transform(
                 F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                 lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))).alias("tile"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("key", "tile")).alias("tiles")))

    def compare(tile: pa.Table) -> pa.Table:
        sets = [_unpacked_shingles(text.as_py(), size) for text in tile["text"]]
        links = linked_pairs(tile["doc_id"].to_pylist(), sets, percent)
        return pa.table({name: pa.array([link[k] for link in links], pa.int64()) for k, name in enumerate("ab")})

    return (_compressed(texts).join(tiles, "doc_id").select("doc_id", "text", F.explode("tiles").alias("at"))
            .groupBy("at").applyInArrow(compare, "a long, b long"))


def _links_elsewhere(texts: DataFrame, keyed: DataFrame, homes: DataFrame, groups: DataFrame, sketches: DataFrame,
                     size: int, percent: int) -> DataFrame:
    """Links between documents that share keys but no home, and aren't connected yet.

    The sketches are compared as pairs meet, so only pairs that may be similar come out.
    """
    known = (keyed.join(homes, "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint())
    # Under most keys all documents are connected by now.  Keys with the same documents, such as those of one
    # passage, count as one.
    open_keys = (known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("documents"))
                 .where("low < high").groupBy("documents", "n", "low", "high").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("weight")))
    meeting = known.join(open_keys.select("key", "weight"), "key")
    enough = meeting.groupBy("doc_id").agg(F.sum("weight").alias("shared")).where(F.col("shared") >= SHARED)
    about = (sketches.join(enough.select("doc_id"), "doc_id").join(homes, "doc_id")
             .select("doc_id", "n_shingles", "homes", *[F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_WORDS)]))
    known = meeting.join(about, "doc_id")
    other = known.select("key", *[F.col(c).alias(f"other_{c}") for c in known.columns if c != "key"])
    low, high = F.col("n_shingles"), F.col("other_n_shingles")
    # Each bit that only the smaller set has stands for a shingle that the other one lacks.
    lacking = sum((F.bit_count(F.col(f"s{k}").bitwiseAND(F.bitwise_not(f"other_s{k}"))) for k in range(SKETCH_WORDS)), F.lit(0))
    may_link = (((low < high) | ((low == high) & (F.col("doc_id") < F.col("other_doc_id"))))
                & (100 * low >= percent * high) & (F.col("component") != F.col("other_component"))
                & ((100 + percent) * (low - lacking) >= percent * (low + high)) & ~F.arrays_overlap("homes", "other_homes"))
    pairs = (known.join(other, (known["key"] == other["key"]) & may_link)
             .groupBy(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).agg(F.sum(known["weight"]).alias("shared"))
             .where(F.col("shared") >= SHARED).select("a", "b").checkpoint())

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        sets = ((_unpacked_shingles(a, size), _unpacked_shingles(b, size)) for a, b in zip(one, other))
        return pd.Series([len(np.intersect1d(a, b, True)) >= overlap_needed(len(a), len(b), percent) for a, b in sets])

    involved = _compressed(texts.where(may_contain(key_bits(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id"), F.col("doc_id"))))
    one, other = involved.toDF("a", "text_a"), involved.toDF("b", "text_b")
    return pairs.join(one, "a").join(other, "b").where(similar("text_a", "text_b")).select("a", "b")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Documents link when their sets of ``size``-word shingles are ``percent`` similar
    (intersection by union) or more; ``component_id`` is the smallest ``doc_id``
    reachable by links.  A shorter text counts as one shingle.  A text without
    words, or null, links with nothing.  Rows that repeat a ``doc_id`` are one
    document, and rows without one stay alone with a null component.  Other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    sets = _shingle_sets(docs, size, percent).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    firsts = (filled.where("size(keys) > 0").groupBy("digest")
              .agg(F.min(F.struct("doc_id", "n_shingles", "keys", "sketch")).alias("first")).select("first.*").checkpoint())
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(shared.select("key"), "key", "left_semi").checkpoint()
    level = F.shiftright("key", LEVEL_SHIFT)
    homes = (keyed.groupBy("doc_id", level.alias("level")).agg(F.sort_array(F.collect_set("key")).alias("keys"))
             .groupBy("doc_id").agg(F.sum(F.size("keys")).alias("n"),
                                    F.flatten(F.collect_list(F.slice("keys", 1, HOMES))).alias("homes"))
             .where(F.col("n") >= SHARED).select("doc_id", "homes").checkpoint())
    candidates = texts.where(may_contain(key_bits(homes, "doc_id"), F.col("doc_id")))
    links = _links_in_tiles(candidates, homes, size, percent).checkpoint()
    more = _links_elsewhere(candidates, keyed, homes, connected_components(links), firsts, size, percent)
    # A document that repeats an id ties its classes together.
    same_id = filled.join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = connected_components(links.union(more).union(same_id))
    return (sets.join(groups, sets["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest ``doc_id``."""
    dropped = near_copies(docs, size, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 percent similar."""
    return near_copies(read_documents(spark, data_dir), size=4, percent=85)
