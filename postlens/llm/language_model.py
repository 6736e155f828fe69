"""Scoring texts by how likely a language model finds them, next to a plain word-frequency score.

Word counts over all training texts give the frequency score and the subword
frequencies that the attention model starts from.  The model is then trained on
every training text, where it lies: every task improves its own copy, and
the changes are averaged.  Both grow with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import attention_model as attention
from postlens.llm.arrays import packed, ragged, unpacked
from postlens.llm.text import read_documents
from postlens.llm.tokens import load_ranks, split_encoding
from postlens.llm.word_blocks import word_blocks
from postlens.session import checkpoint_dir

# The attention model is trained in so many rounds, each on its own part of the texts; together they take every one.
ROUNDS = 2
WINDOWS_PER_STEP = 64
# The model's changes are added up in parts of so many numbers.
PART = 1 << 16
# Ids that are scored together: few enough to stay in a core's cache.
CHUNK = 8_000

# Words stand as 64-bit hashes; among ten billion distinct ones, a few pairs may count as one word.
BLOCK = "block long, words array<long>, uses array<int>, ids binary, sizes binary, n_texts long, texts binary, docs binary"
SCORES = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"


def _describe(ranks_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes a row per block: each distinct word, its ``uses`` in training texts and its subword ids; texts as word numbers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = split_encoding(load_ranks(ranks_path))
        for block, rows, texts, words in word_blocks(batches, lambda text: text.encode().lower().split()):
            train = rows["train"].fillna(False).astype(bool).to_numpy()
            used = np.concatenate([np.empty(0, np.uint32), *(t for t, k in zip(texts, train) if k)]).astype(np.int64)
            # Words are encoded as they stand after a space.
            found = [encoding.encode_ordinary(f" {word.decode()}") for word in words]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
            docs = pa.BufferOutputStream()
            table = pa.table({"doc_id": pa.array(rows["doc_id"], pa.int64(), from_pandas=True), "train": train,
                              "size": np.array([len(t) for t in texts], np.int64)})
            with pa.ipc.new_stream(docs, table.schema) as stream:
                stream.write_table(table)
            values = (block, hashes, np.bincount(used, minlength=len(words)).astype(np.int32),
                      packed(np.fromiter(chain.from_iterable(found), np.uint32)), packed(np.fromiter(map(len, found), np.uint32, len(found))),
                      int(train.sum()), packed(np.concatenate(texts)), docs.getvalue().to_pybytes())
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 2, pa.int64(), *[pa.binary()] * 2)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                             ["block", "words", "uses", "ids", "sizes", "n_texts", "texts", "docs"])

    return describe


def _texts_of(row: dict) -> tuple[pd.DataFrame, list[np.ndarray], Callable[[np.ndarray], np.ndarray]]:
    """Documents of a block, the word numbers of each, and what turns word numbers into subword ids."""
    docs = pa.ipc.open_stream(row["docs"]).read_all().to_pandas()
    texts = np.split(unpacked(row["texts"]), np.cumsum(docs["size"].to_numpy())[:-1])
    ids, sizes = unpacked(row["ids"]).astype(np.int64), unpacked(row["sizes"]).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    return docs, texts, lambda numbers: ids[ragged(starts[numbers], sizes[numbers])]


def subword_counts(blocks: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` subwords occurs in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for row in (row for batch in batches for row in batch.to_pylist()):
            total += np.bincount(unpacked(row["ids"]), np.repeat(row["uses"], unpacked(row["sizes"])), size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "uses"])

    rows = (blocks.select("uses", "ids", "sizes").mapInArrow(count, "id long, uses double")
            .groupBy("id").agg(F.sum("uses").alias("uses")).toPandas())
    found = np.zeros(size)
    found[rows["id"]] = rows["uses"]
    return found


def train_model(blocks: DataFrame, tree: attention.Tree) -> dict[str, np.ndarray]:
    """Train once on every training text; a number moves by its mean change over the tasks that changed it."""
    spark, end = blocks.sparkSession, len(tree.lengths) - 1
    model = attention.first_parameters(tree)
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast((model, tree))

        def improve(batches: Iterator[pa.RecordBatch], turn: int = turn, start=start) -> Iterator[pa.RecordBatch]:
            before, tree = start.value
            own = {k: v.copy() for k, v in before.items()}
            squares = {k: np.zeros_like(v) for k, v in own.items()}
            rng = np.random.default_rng(turn)
            for row in (row for batch in batches for row in batch.to_pylist()):
                docs, texts, subwords = _texts_of(row)
                chosen = [subwords(t) for k, (t, train) in enumerate(zip(texts, docs["train"])) if train and k % ROUNDS == turn]
                if chosen:
                    ids, targets, _ = map(np.concatenate, zip(*(attention.windows(t, end) for t in chosen)))
                    order = rng.permutation(len(ids))
                    for k in range(0, len(order), WINDOWS_PER_STEP):
                        some = order[k:k + WINDOWS_PER_STEP]
                        attention.train_step(own, squares, tree, ids[some], targets[some])
            change = np.concatenate([(own[k] - before[k]).ravel() for k in own])
            for part, at in enumerate(range(0, len(change), PART)):
                piece = change[at:at + PART]
                if piece.any():
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([piece.tobytes()]), pa.array(
                        [(piece != 0).astype(np.float32).tobytes()])], ["part", "change", "changed"])

        def add(parts: pa.Table) -> pa.Table:
            sums = {c: sum(np.frombuffer(v.as_buffer(), np.float32) for v in parts[c]).tobytes() for c in ("change", "changed")}
            return pa.table({"part": parts["part"][:1], **{c: [v] for c, v in sums.items()}})

        schema = "part long, change binary, changed binary"
        changes = blocks.select("ids", "sizes", "texts", "docs").mapInArrow(improve, schema).withColumn("team", F.spark_partition_id() % 64)
        teams = changes.groupBy("part", "team").applyInArrow(add, schema)
        flat = np.concatenate([v.ravel() for v in model.values()])
        for row in teams.groupBy("part").applyInArrow(add, schema).toLocalIterator():
            change, changed = (np.frombuffer(row[c], np.float32) for c in ("change", "changed"))
            flat[row["part"] * PART:][:len(change)] += change / np.maximum(changed, 1)
        ends = np.cumsum([v.size for v in model.values()])
        model = {k: part.reshape(v.shape) for (k, v), part in zip(model.items(), np.split(flat, ends[:-1]))}
    return model


def score_texts(docs: DataFrame, train: Column, ranks_path: str) -> tuple[DataFrame, int]:
    """Scores of each row, and the number of tokens in the texts that ``train`` is true for.

    Tokens are the words of a text, A-Z in lower case, and one end.  ``base_score``
    adds up log10 of each token's share among training tokens, smoothed by one; ``score`` is the
    attention model's log10 probability of the text.  A null text is an empty
    one: its only token is the end.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    blocks = docs.select(F.col("doc_id").cast("long"), "text", train.alias("train")).mapInArrow(_describe(ranks_path), BLOCK).checkpoint()
    counts = (blocks.select(F.explode(F.arrays_zip("words", "uses")).alias("w")).where("w.uses > 0")
              .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.uses").alias("uses")).checkpoint())
    ends = blocks.agg(F.sum("n_texts")).first()[0] or 0
    known = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = known[0] + ends, known[1] + (ends > 0)

    # The id after the last subword marks the end of a text.
    end = len(load_ranks(ranks_path))
    frequencies = subword_counts(blocks, end + 1)
    frequencies[end] = ends
    tree = attention.Tree(frequencies)
    shared = spark.sparkContext.broadcast((train_model(blocks, tree), tree))

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        model, tree = shared.value
        row = block.to_pylist()[0]
        docs, texts, subwords = _texts_of(row)
        numbers, uses = np.concatenate(texts), np.zeros(row["n_words"])
        uses[found["number"].to_numpy()] = found["uses"].to_numpy()
        owner = np.repeat(np.arange(len(docs)), docs["size"])
        n_tokens = docs["size"] + 1
        base = np.bincount(owner, np.log10(uses + 1)[numbers], len(docs)) + np.log10(ends + 1)
        return pa.table({
            "doc_id": pa.array(docs["doc_id"], pa.int64(), from_pandas=True), "train": docs["train"], "n_tokens": n_tokens,
            "n_known": np.bincount(owner, uses[numbers] > 0, len(docs)).astype(np.int64) + int(ends > 0),
            "base_score": base - n_tokens * np.log10(total + distinct + 1), "score": _log10_probabilities(model, tree, map(subwords, texts), len(docs))})

    found = (blocks.select("block", F.posexplode("words").alias("number", "word")).join(counts, "word")
             .select(F.col("block").alias("of_block"), "number", "uses"))
    texts = blocks.select("block", F.size("words").alias("n_words"), "ids", "sizes", "texts", "docs")
    scores = texts.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(score, SCORES)
    return scores, total


def _log10_probabilities(model: dict[str, np.ndarray], tree: attention.Tree, texts: Iterable[np.ndarray], n_texts: int) -> np.ndarray:
    """Each text's probability, many windows at a time."""
    scores, waiting, held = np.zeros(n_texts), [], 0
    table, end = attention.projected(model), len(tree.lengths) - 1
    for k, text in enumerate(texts):
        ids, targets, counts = attention.windows(text, end)
        waiting.append((ids, targets, counts, np.full(len(ids), k)))
        held += ids.size
        if held >= CHUNK or k == n_texts - 1:
            ids, targets, counts, owner = map(np.concatenate, zip(*waiting))
            for at in range(0, len(ids), CHUNK // attention.WINDOW):
                some = slice(at, at + CHUNK // attention.WINDOW)
                hidden, _ = attention.blend(*np.split(table[ids[some]], 4, axis=2), model["distance"])
                found = attention.log_probabilities(model, tree, hidden[counts[some]], targets[some][counts[some]])
                scores += np.bincount(np.repeat(owner[some], counts[some].sum(axis=1)), found, n_texts)
            waiting, held = [], 0
    return scores / np.log(10)


def scored_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both scores of every document; a seventh of the documents is held out of training by id."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores, total = score_texts(read_documents(spark, data_dir), ~held_out, ranks_path)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
