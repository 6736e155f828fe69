"""Packing tokenised documents into fixed-length training sequences by length patterns.

A pattern is a few lengths that fill a sequence.  Non-negative least squares
fits how often to repeat each pattern so that together they use up the
histogram of lengths; the counts are rounded, and what they leave over is packed
best-fit.  The plan depends on the histogram alone, which is bounded by the
sequence length, so planning costs the same for any number of documents.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.text import read_documents
from postlens.llm.tokens import load_ranks, split_encoding
from postlens.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
FIT_STEPS = 200
# Pieces of up to one in so many parts of a sequence count as short.
SHORT_SHARE = 8
# Share of the fitted repeats that is used; the other pieces are packed best-fit.
USED_SHARE = 0.8
# Rows of one length are numbered in so many groups, so that a common length is not numbered by one task.
GROUPS = 4096

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def length_patterns(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Every choice of two or three lengths that occur and fill a sequence; 0 stands for no third document."""
    present = histogram > 0
    lengths = np.flatnonzero(present)
    found = [np.empty((0, 3), np.int64)]
    for longest in lengths[lengths < capacity]:
        rest = capacity - longest
        middle = lengths[(lengths <= longest) & (lengths <= rest) & (2 * lengths >= rest)]
        middle = middle[(rest == middle) | present[rest - middle]]
        found.append(np.column_stack([np.full(len(middle), longest), middle, rest - middle]))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths add up to the histogram.

    Multiplicative updates keep every repeat non-negative.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0

    def collect(per_length: np.ndarray) -> np.ndarray:
        return per_length[patterns].sum(axis=1)

    repeats = np.ones(len(patterns))
    target = collect(wanted)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(wanted))
        used[0] = 0
        repeats *= target / np.maximum(collect(used), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(number of sequences, [(length, documents of it in each)]) covering the whole histogram.

    ``histogram[n]`` counts the pieces of ``n`` tokens, 1 to ``capacity``.
    """
    left = histogram.astype(np.int64).copy()
    plan = []
    if left[capacity]:
        plan.append((int(left[capacity]), [(capacity, 1)]))
        left[capacity] = 0
    # Short pieces stay out of patterns, as they fill the gaps that remain.
    short = left[:capacity // SHORT_SHARE + 1].copy()
    left[:len(short)] = 0
    patterns = length_patterns(left, capacity)
    # Rounding the running total keeps the sum where single repeats are below one.
    repeats = np.diff(np.floor(np.cumsum(USED_SHARE * fit_repeats(patterns, left)) + 0.5), prepend=0).astype(np.int64)
    for k in np.flatnonzero(repeats):
        need: dict[int, int] = defaultdict(int)
        for length in patterns[k].tolist():
            if length:
                need[length] += 1
        times = min(int(repeats[k]), *(int(left[length]) // n for length, n in need.items()))
        if times > 0:
            plan.append((times, sorted(need.items(), reverse=True)))
            for length, n in need.items():
                left[length] -= times * n
    left[:len(short)] = short
    return plan + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Longest first, each into the fullest sequence with room; equal sequences are handled together."""
    room: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count = int(left[length])
        space = length
        while count:
            while space <= capacity and not room[space]:
                space += 1
            if space > capacity:
                each = min(capacity // length, count)
                bins, count = count // each, count % each
                room[capacity - each * length].append((bins, [(length, each)]))
                space = length
                continue
            bins, held = room[space].pop()
            each = min(space // length, max(1, count // bins))
            used = min(bins, count // each)
            if used < bins:
                room[space].append((bins - used, held))
            room[space - each * length].append((used, [*held, (length, each)]))
            count -= used * each
    return [group for groups in room for group in groups]


def plan_slots(plan: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> dict[str, np.ndarray]:
    """For each length, which of its pieces (numbered from 0) go to which sequences, as sorted runs."""
    runs, taken, sequence = [], defaultdict(int), 0
    for bins, held in plan:
        offset = 0
        for length, each in held:
            runs.append((length, taken[length], each, sequence, offset))
            taken[length] += bins * each
            offset += length * each
        sequence += bins
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "each", "sequence", "offset"), table.T))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` there; ``pieces`` needs ``doc_id``, ``piece`` and ``length``.

    Lengths run from 1 to ``capacity``.  Each sequence is filled from offset 0
    without gaps.  The input is read more than once, so it should be stored.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)))
    counts = grouped.groupBy("length", "group").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = spark.sparkContext.broadcast(plan_slots(packing_plan(histogram, capacity), capacity))

    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("number", F.row_number().over(within) - 1).join(starts, ["length", "group"])
                .withColumn("number", F.col("number") + F.col("before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run, span = slots.value, np.int64(1) << 50
        n, k = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(run["length"] * span + run["first"], n * span + k, side="right") - 1
        sequence, turn = np.divmod(k - run["first"][at], run["each"][at])
        return pd.DataFrame({"sequence_id": run["sequence"][at] + sequence, "offset": run["offset"][at] + turn * n})

    return (numbered.withColumn("place", place("length", "number"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and an end mark, cut where longer than ``capacity``.

    Only the first piece of a document may be shorter than the others.  A null
    text counts as empty and gives the end mark alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = split_encoding(load_ranks(ranks_path))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), END_OF_TEXT], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                         for k, (start, end) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and place every piece in a sequence; an empty table gives an empty result."""
    checkpoint_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, ranks_path, capacity).checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"))
