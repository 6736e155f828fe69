"""Byte-level BPE by distinct words: every word is encoded once and its ids are sent back to where it occurs.

A text is split into words (pre-tokens), which BPE encodes independently of each
other.  Documents are handled in blocks.  A block sends its distinct words
to the tasks that encode them, and keeps its texts as sequences of word numbers; when
the ids come back, each document is put together by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.arrays import packed, ragged, unpacked
from postlens.llm.text import REMEMBERED_WORDS, read_documents
from postlens.llm.tokens import SPLIT_PATTERN, load_ranks, split_encoding
from postlens.llm.word_blocks import word_blocks

# White space as encoders define it; the pattern module's \s has four control characters more.
WORD = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

# A block's words go out in so many shares by hash; one task encodes one share of so many blocks.
SHARES = 64
BLOCKS_TOGETHER = 1024
# Compression of what is shipped.
LEVEL = 6

ROW = "block long, share int, words binary, texts binary, sizes binary, doc_ids binary"
# A byte that no UTF-8 text has.
BETWEEN = b"\xff"


def _send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of words to encode, and per block one row of what stays as it is."""
    for block, rows, texts, words in word_blocks(batches, WORD.findall):
        shares: list[list[bytes]] = [[] for _ in range(SHARES)]
        share_of = np.empty(len(words), np.uint8)
        for k, word in enumerate(words):
            raw = word.encode()
            share_of[k] = share = xxhash.xxh32_intdigest(raw) % SHARES
            shares[share].append(raw)
        sent = [(block, k, packed(np.frombuffer(BETWEEN.join(own), np.uint8), LEVEL), None, None, None) for k, own in enumerate(shares) if own]
        ids = pd.array(rows["doc_id"], "Int64")
        known = np.array([ids.isna(), ids.fillna(0)], np.int64).ravel()
        sizes = np.array([len(text) for text in texts], np.uint32)
        stays = (block, -1, packed(share_of), packed(np.concatenate(texts), LEVEL), packed(sizes), packed(known))
        yield _rows([*sent, stays])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), *[pa.binary()] * 4)
    names = ["block", "share", "words", "texts", "sizes", "doc_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _put_together(block: pa.Table) -> pa.Table:
    """The ids of each document of a block, by the numbers of its words."""
    rows = {row["share"]: row for row in block.to_pylist()}
    stays = rows.pop(-1)
    share_of = unpacked(stays["words"], np.uint8)
    sizes, starts, ids, at = np.zeros(len(share_of), np.int64), np.zeros(len(share_of), np.int64), [], 0
    for share, row in rows.items():
        own, found = unpacked(row["sizes"]), unpacked(row["texts"])
        sizes[share_of == share] = own
        starts[share_of == share] = at + np.cumsum(own) - own
        ids.append(found)
        at += len(found)
    words = unpacked(stays["texts"])
    every = np.concatenate([*ids, np.empty(0, np.uint32)])[ragged(starts[words], sizes[words])]
    until = np.concatenate([[0], np.cumsum(sizes[words])])[np.cumsum(np.concatenate([[0], unpacked(stays["sizes"])]))]
    missing, doc_ids = unpacked(stays["doc_ids"], np.int64).reshape(2, -1)
    return pa.table({"doc_id": pa.array(doc_ids, mask=missing.astype(bool)), "ids": pa.ListArray.from_arrays(
        pa.array(until.astype(np.int32)), pa.array(every.astype(np.int32)))})


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row; a null or empty text has no ids.

    ``ranks_path`` names a rank file that every Python process can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = split_encoding(load_ranks(ranks_path))
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["share"] >= 0:
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                    found = []
                    for word in unpacked(row["words"], np.uint8).tobytes().split(BETWEEN):
                        if word not in known:
                            known[word] = encoding.encode_ordinary(word.decode())
                        found.append(known[word])
                    flat = np.fromiter((i for ids in found for i in ids), np.uint32)
                    row |= {"words": None, "texts": packed(flat, LEVEL), "sizes": packed(np.array([*map(len, found)], np.uint32))}
                rows.append(tuple(row.values()))
            if rows:
                yield _rows(rows)

    # What needs no encoding spreads over all tasks.
    place = F.when(F.col("share") < 0, F.xxhash64("block")).otherwise(
        F.xxhash64("share", F.expr(f"block div {BLOCKS_TOGETHER}")))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_send_words, ROW).repartition(place)
            .mapInArrow(encode, ROW).groupBy("block").applyInArrow(_put_together, "doc_id long, ids array<int>"))


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that ``ids`` stand for, looked up in the table of token bytes."""

    @F.pandas_udf("binary")
    def decode(texts: pd.Series) -> pd.Series:
        token_bytes = {rank: token for token, rank in load_ranks(ranks_path).items()}
        return pd.Series([b"".join(map(token_bytes.__getitem__, text.tolist())) for text in texts])

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = F.col("ids")
    return encode_documents(read_documents(spark, data_dir), ranks_path).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(ids, ranks_path), 256).alias("decoded_sha256"))
