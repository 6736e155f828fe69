"""The post archive: flattened posts, one row per delivered post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import STRING_POST_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path by which a stream reads table ``name``: a pattern, as it must match one file as well as a folder of files."""
    return table_path(data_dir, f"{{{name}}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Use every core when a scan comes in fewer, larger pieces than there are cores.

    A table stored as a few unsplittable files (one row group each) scans in
    one task per file, which leaves the per-row work (parsing, decoding,
    splitting text) on a handful of cores.  Such a scan is spread round-robin
    over the session's default parallelism; a large table, already read in
    at least that many splits, is returned unchanged and never shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def normalize_posts(df: DataFrame) -> DataFrame:
    """Posts as stored, with every null string read as the '' sentinel.

    Repeated rows are kept: a redelivered post counts each time it arrived.
    Columns other than the post record (such as ``ingested_at`` or ``seq``)
    pass through unchanged.
    """
    cols = []
    for name in df.columns:
        if name in STRING_POST_COLUMNS:
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``post_archive`` and apply the sentinel defaults."""
    return normalize_posts(spread(read_table(spark, data_dir, "post_archive")))

