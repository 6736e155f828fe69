"""A stored table of the values first seen for every author and every retweeted post.

The two top-ten results rank on first-seen values, which otherwise takes all posts since
the beginning.  With this table, a day is computed from the day's posts alone.

Landed files are merged one by one, each into a folder of its own that holds only what
the table did not know yet, or knew from a later post.  Readers take the earliest row of
each key, so neither the order of the merges nor a repeated one changes the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import in_utc_days
from postlens.operators import analytics, select
from postlens.operators.windows import DEFAULT_SIZE
from postlens.plans.post_archive import landed_files
from postlens.session import shared_path
from postlens.sinks.store import ensure_table, is_written, with_retry
from postlens.sources import feed

AUTHOR, RETWEET = "author", "retweet"
COLUMNS = ["kind", "key", "first_ts", "first_id", "score", "screen_name", "account_name", "img_url", "text"]
STORED = ("kind string, key string, first_ts timestamp, first_id bigint, seq bigint, score bigint, "
          "screen_name string, account_name string, img_url string, text string")


def _earliest(rows: DataFrame) -> DataFrame:
    """The earliest row of each kind and key."""
    first = F.min_by(F.struct(*[c for c in rows.columns if c not in ("kind", "key")]), F.struct("first_ts", "first_id", "seq"))
    return rows.groupBy("kind", "key").agg(first.alias("first")).select("kind", "key", "first.*")


def first_rows(posts: DataFrame) -> DataFrame:
    """What ``posts`` (with ``seq``) say first about each credited author and each retweeted post."""
    def credited(column: str) -> Column:
        return F.when(F.col("is_retweet"), F.col(f"retweet_{column}")).otherwise(F.col(column))

    author = F.struct(F.lit(AUTHOR).alias("kind"), credited("screen_name").alias("key"), credited("followers").alias("score"),
                      *[credited(c).alias(c) for c in ("screen_name", "account_name", "img_url")], F.lit("").alias("text"))
    retweet = F.struct(F.lit(RETWEET).alias("kind"), F.col("retweet_id").cast("string").alias("key"),
                       F.col("retweet_count").alias("score"), F.col("retweet_screen_name").alias("screen_name"),
                       F.col("retweet_account_name").alias("account_name"), F.col("retweet_img_url").alias("img_url"), F.col("text").alias("text"))
    both = F.when(F.col("is_retweet"), F.array(author, retweet)).otherwise(F.array(author))
    rows = posts.select(F.col("ts").alias("first_ts"), F.col("id").alias("first_id"), "seq", F.inline(both))
    return _earliest(rows)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    ensure_table(spark, root, "first-values")
    return spark.read.schema(STORED).parquet(f"{root}/first-values").select(*[c.split()[0] for c in STORED.split(", ")])


def read_first_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per kind and key, with the values of its first post."""
    return _earliest(_stored(spark, root)).select(*COLUMNS)


def merge_first_values(posts: DataFrame, root: str, name: str) -> bool:
    """Merge the posts of one landed file, unless a file of this name is merged already."""
    spark, folder = posts.sparkSession, f"{root}/first-values/file={name}"
    if is_written(spark, folder):
        return False
    known = _stored(spark, root).select("kind", "key", F.struct("first_ts", "first_id", "seq").alias("known"))
    found = first_rows(posts)
    as_early = ((known["kind"] == found["kind"]) & (known["key"] == found["key"])
                & (known["known"] <= F.struct(found["first_ts"], found["first_id"], found["seq"])))
    # Written in full before it becomes part of the table that it is compared with.
    fresh = shared_path(spark, "postlens-runs", f"first-values-{uuid.uuid4().hex[:12]}")
    with_retry(lambda: found.join(known, as_early, "left_anti").write.mode("overwrite").parquet(fresh))
    with_retry(lambda: spark.read.parquet(fresh).write.mode("overwrite").parquet(folder))
    return True


def top_tens_of_dates(posts: DataFrame, first: DataFrame, start: str, end: str, size: str = DEFAULT_SIZE,
                      n: int = 10) -> dict[str, DataFrame]:
    """Both top-n results for the UTC dates that ``[start, end)`` touches, from their posts and the stored first values."""
    days = in_utc_days(posts, start, end, margin=size)
    authors = first.where(F.col("kind") == AUTHOR).select("screen_name", "account_name", "img_url", F.col("score").alias("followers"))
    originals = (first.where(F.col("kind") == RETWEET)
                 .select(F.col("key").cast("bigint").alias("post_id"), F.col("score").alias("retweet_count"), "screen_name", "account_name",
                         "img_url", "text", select.permalink(F.col("screen_name"), F.col("key").cast("bigint")).alias("permalink")))
    tables = {"influencers": analytics.top_influencers(days, size, n, first=authors),
              "retweets": analytics.top_retweets(days, None, size, n, max_age=None, first=originals)}
    return {name: in_utc_days(table, start, end, "window_start") for name, table in tables.items()}


def incremental_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after all landed files."""
    root = shared_path(spark, "postlens-runs", f"first-seen-{uuid.uuid4().hex[:12]}")
    for number, messages in landed_files(spark, data_dir).items():
        merge_first_values(feed.ingest_json_posts(messages), root, str(number))
    return read_first_values(spark, root)
