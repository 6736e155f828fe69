"""Exact deduplication by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Only texts that share their length and their beginning with another one have
their whole content hashed.  Texts themselves are never shuffled: each step
moves an id and a short key per row, and tells later steps through a
fixed-size bit set which keys occur more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.key_filter import key_bits, may_contain
from postlens.llm.text import ascii_lower, read_documents, whole_text

PREFIX_CHARS = 256

EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM texts
"""


def _recurring(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").count().where("count > 1")


def exact_copies(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Which row of each group of equal texts stays: one row per input row.

    Texts are equal when identical after lower-casing A-Z.  ``keep_id`` is the
    largest ``doc_id`` of the group and ``group_size`` its number of rows.
    ``carry`` adds columns computed from the input row.  A null text counts as
    empty; rows that repeat a ``doc_id`` with the same text share one decision;
    rows without a ``doc_id`` stay only if none of their group has one.  An empty
    table gives an empty result.  Other input columns are ignored.
    """
    text = whole_text()
    length = F.octet_length(text)
    prefix = F.xxhash64(length, ascii_lower(F.substring(text, 1, PREFIX_CHARS)))
    lengths = key_bits(_recurring(docs.select(length.alias("key"))), "key")
    same_length = docs.where(may_contain(lengths, length))
    prefixes = key_bits(_recurring(same_length.select(prefix.alias("key"))), "key")
    # A text without a partner keeps a key of its own, so that such rows spread out.
    alone = F.concat(F.lit("id"), F.coalesce(F.col("doc_id").cast("string"), F.uuid())).cast("binary")
    whole = F.unhex(F.sha2(ascii_lower(text), 256))
    keyed = docs.select(
        "doc_id", *[c.alias(name) for name, c in (carry or {}).items()],
        F.when(may_contain(prefixes, prefix), whole).otherwise(alone).alias("key"))
    groups = keyed.groupBy("key").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (keyed.join(groups, "key")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    *(carry or {})))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger ``doc_id`` repeats; all columns stay as they are."""
    digest = F.xxhash64(ascii_lower(whole_text()))
    dropped = (exact_copies(docs, {"digest": digest}).where(~F.col("kept"))
               .select(F.col("doc_id").alias("dropped_id"), "digest").distinct())
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (digest == dropped["digest"])
    return docs.join(dropped, same, "left_anti")


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept row, group size and text digest of every document."""
    digest = F.sha2(ascii_lower(whole_text()), 256)
    return exact_copies(read_documents(spark, data_dir), {"text_sha256": digest})
