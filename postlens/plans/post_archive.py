"""A stored post archive that follows the feed: one row per post, and none that the feed reports deleted.

Landed files are merged one by one.  Below the archive's folder lie

* ``posts``   - the archive, partitioned by the UTC date of each post;
* ``deleted`` - the ids reported deleted, in one folder per merged file, which also
  tells that the file is merged; they keep later deliveries out;
* ``pending`` - the dates that a merge is rewriting, as they shall be.  If it is cut off
  half-way, the next merge puts them in place first.

A merge reads two columns of the whole archive, to find the dates that hold a redelivered
or deleted post, and rewrites only those dates and the ones with new posts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import utc_date
from postlens.schema import POST_COLUMNS, POST_SCHEMA
from postlens.session import shared_path
from postlens.sinks.store import ensure_table, is_written, with_retry
from postlens.sources import feed
from postlens.sources.archive import read_table

ROW = ["seq", *POST_COLUMNS]
STORED = T.StructType([T.StructField("seq", T.LongType()), *POST_SCHEMA.fields, T.StructField("date", T.DateType())])


def _stored(spark: SparkSession, root: str) -> DataFrame:
    ensure_table(spark, root, "posts")
    return spark.read.schema(STORED).parquet(f"{root}/posts")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive: ``seq`` of the delivery each post was taken from, and the post record."""
    return _stored(spark, root).where("id is not null").select(*ROW)


def deleted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every id that a merged file reported deleted."""
    ensure_table(spark, root, "deleted")
    return spark.read.schema("id bigint").parquet(f"{root}/deleted").select("id").distinct()


def _replace_dates(spark: SparkSession, root: str) -> None:
    """Put the pending dates in place of the stored ones."""
    rows = spark.read.schema(STORED).parquet(f"{root}/pending")
    with_retry(lambda: rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("date").parquet(f"{root}/posts"))


def merge_feed_file(raw: DataFrame, root: str, name: str) -> bool:
    """Merge the messages of one landed file, unless a file of this name is merged already.

    Of a post delivered more than once, the delivery with the greatest ``seq`` stays.  A
    deleted post goes, and so does every retweet of it, since that carries its text.
    """
    spark, merged = raw.sparkSession, f"{root}/deleted/file={name}"
    if is_written(spark, merged):
        return False
    if is_written(spark, f"{root}/pending"):
        _replace_dates(spark, root)
    posts = feed.ingest_json_posts(raw).withColumn("date", utc_date("ts"))
    reported = feed.deleted_posts(raw).distinct()
    gone = deleted_ids(spark, root).union(reported).distinct()
    stored = _stored(spark, root)
    held = stored.select("date", F.explode(F.array("id", F.when(F.col("is_retweet"), F.col("retweet_id")))).alias("id"))
    touched = (held.join(posts.select("id").union(reported), "id", "left_semi").select("date")
               .union(posts.select("date")).distinct())
    dates = [row.date for row in touched.collect()]
    if dates:
        rows = stored.where(F.col("date").isin(dates) & F.col("id").isNotNull()).unionByName(posts)
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "seq").alias("row")).select("row.*")
        original = F.when(F.col("is_retweet"), F.col("retweet_id"))
        kept = latest.join(gone, "id", "left_anti").join(gone.select(F.col("id").alias("gone")), original == F.col("gone"), "left_anti")
        # A row without an id in each date, so that a date which loses all its posts is rewritten too.
        marks = spark.createDataFrame([(date,) for date in dates], "date date")
        with_retry(lambda: kept.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(f"{root}/pending"))
        _replace_dates(spark, root)
        spark.createDataFrame([], STORED).write.mode("overwrite").parquet(f"{root}/pending")
    with_retry(lambda: reported.write.mode("overwrite").parquet(merged))
    return True


def landed_files(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """The messages of each landed file, in order of arrival."""
    messages = read_table(spark, data_dir, "landed_feed")
    numbers = sorted(row.file_no for row in messages.select("file_no").distinct().collect())
    return {number: messages.where(F.col("file_no") == number) for number in numbers}


def compliant_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive after all landed files."""
    root = shared_path(spark, "postlens-runs", f"archive-{uuid.uuid4().hex[:12]}")
    for number, messages in landed_files(spark, data_dir).items():
        merge_feed_file(messages, root, str(number))
    return read_archive(spark, root)
