"""From a raw corpus to packed training sequences, stage by stage.

Every stage reads what the one before it has kept, and is stored before the next
one begins, so a lost executor costs one stage at most.  Run it with::

    run(spark, "/data/corpus")     # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.exact_copies import drop_exact_copies
from postlens.llm.near_copies import drop_near_copies
from postlens.llm.quality_rules import drop_poor_texts, trusted_documents
from postlens.llm.secret_scan import mask_secrets
from postlens.llm.sequence_packing import pack_documents
from postlens.llm.text import read_documents
from postlens.session import shared_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_poor_texts(docs, trusted_documents(spark, sf_dir))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_copies", keep_distinct_texts),
    ("near_copies", keep_one_near_copy),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the session's shared folder."""
    docs, folder = read_documents(spark, sf_dir), shared_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
