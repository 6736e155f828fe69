"""Batch jobs that write: backfill, the shared enriched-post table, index export.

Each library function takes explicit target folders; the ``(spark, data_dir)``
wrappers below pick a fresh run folder under the session's shared
checkpoint folder and return what was written.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import utc_date
from postlens.plans import archive_jobs, results, rollups
from postlens.schema import ENRICHED_COLUMNS
from postlens.session import shared_path
from postlens.sinks import documents, store
from postlens.sources import feed
from postlens.sources.archive import read_table, spread


def _run_folder(spark: SparkSession, name: str) -> str:
    return shared_path(spark, "postlens-runs", f"{name}-{uuid.uuid4().hex[:12]}")


# --- backfill ------------------------------------------------------------------------

def backfill_results(tables: dict[str, DataFrame], target_root: str, start: str | None = None,
                     end: str | None = None, parallel: int = 4) -> None:
    """Write each result table for the UTC dates that ``[start, end)`` touches.

    Tables are partitioned by date and created when missing; a rerun
    replaces the dates of its range, leaving the other dates as they were.
    Up to ``parallel`` tables are written at once (separate Spark jobs
    submitted from separate threads share the cluster).
    """
    def write(item):
        name, table = item
        store.replace_dates(table, target_root, name, start, end)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, tables.items()))


def archive_backfill_results(spark: SparkSession, data_dir: str, start: str | None = None,
                             end: str | None = None, target_root: str | None = None) -> DataFrame:
    """Backfill the ten result tables from the archive (all dates by default); returns the long form."""
    root = target_root or f"{_run_folder(spark, 'backfill')}/results"
    backfill_results(archive_jobs.archive_results(spark, data_dir, start=start, end=end), root, start, end)
    return results.long_results({n: store.read_result(spark, root, n, results.RESULT_SCHEMAS[n])
                                 for n in results.RESULTS})


# --- enriched post table -------------------------------------------------------------

def write_enriched_posts(raw_feed: DataFrame, gazetteer: DataFrame, lexicons: DataFrame, target: str,
                         quarantine: str, batch: str = "feed") -> None:
    """Ingest the raw feed once into a date-partitioned table of enriched posts.

    ``batch`` names the messages read, such as their file.  A rerun over the same
    batch replaces it, so rows are never duplicated, and other batches stay,
    also those of the same dates.  Unreadable messages go to ``quarantine``.
    """
    posts = feed.ingest_json_posts(raw_feed)
    enriched = results.enrich_posts(posts, gazetteer, lexicons).select("seq", *ENRICHED_COLUMNS)
    store.with_retry(lambda: enriched.withColumn("date", utc_date("ts")).write.mode("overwrite")
                     .partitionBy("date").parquet(f"{target}/batch={batch}"))
    bad = feed.malformed_feed_messages(raw_feed)
    store.with_retry(lambda: bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch}"))


def enriched_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_folder(spark, "enriched")
    write_enriched_posts(spread(read_table(spark, data_dir, "feed_messages")), archive_jobs.gazetteer(spark, data_dir),
                         archive_jobs.lexicons(spark, data_dir), f"{run}/posts", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/posts").select("seq", *ENRICHED_COLUMNS)


# --- documents and index export -----------------------------------------------------

def stored_archive_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Backfill the ten result tables into a fresh run folder and read them back."""
    root = f"{_run_folder(spark, 'results')}/results"
    backfill_results(archive_jobs.archive_results(spark, data_dir), root)
    return {n: store.read_result(spark, root, n, results.RESULT_SCHEMAS[n]) for n in results.RESULTS}


def hashtag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag result rows as search-index documents."""
    return documents.result_documents(archive_jobs.hashtag_counts(spark, data_dir), "hashtags")


def result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of all ten result tables: (index, window_start, doc)."""
    return documents.all_result_documents(stored_archive_results(spark, data_dir))


def export_documents(docs: DataFrame, target_root: str) -> None:
    """Write documents as JSON lines, one folder per index (``<root>/index=<name>``), created when missing."""
    store.with_retry(lambda: docs.select("index", "doc").write.mode("append").partitionBy("index")
                     .text(target_root))


def result_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten result tables' documents; returns what the folders hold."""
    root = f"{_run_folder(spark, 'index-export')}/indexes"
    export_documents(documents.all_result_documents(stored_archive_results(spark, data_dir)), root)
    return spark.read.text(root).select("index", F.col("value").alias("doc"))


# --- dashboard -----------------------------------------------------------------------

def _panel(name: str, df: DataFrame, label, value, rank=None, share=None, bucket=None) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        label.cast("string").alias("label"),
        (bucket if bucket is not None else F.lit(None)).cast("timestamp").alias("bucket_start"),
        value.cast("double").alias("value"),
        (share if share is not None else F.lit(None)).cast("double").alias("share"),
    )


def dashboard_panels(tables: dict[str, DataFrame], start: str | None = None, end: str | None = None) -> DataFrame:
    """All sixteen saved panels for windows starting in ``[start, end)``, in one long table."""
    r = rollups
    c = F.col
    path = F.concat_ws(" / ", c("img_url"), c("account_name"), c("screen_name"))
    panels = [
        _panel("total_posts", r.total_posts(tables["count"], start, end), F.lit(""), c("total")),
        _panel("post_types", r.post_type_breakdown(tables["count"], 5, start, end), c("post_type"), c("total"),
               c("rank"), c("share")),
        _panel("posts_per_minute", r.post_timeline(tables["count"], "2 minutes", start, end), F.lit(""),
               c("per_minute"), bucket=c("bucket_start")),
        _panel("top_hashtags_bar", r.top_hashtags(tables["hashtags"], 30, start, end), c("hashtag"), c("total"),
               c("rank")),
        _panel("top_hashtags_cloud", r.top_hashtags(tables["hashtags"], 20, start, end), c("hashtag"), c("total"),
               c("rank")),
        _panel("hashtag_timeline", r.hashtag_timeline(tables["hashtags"], 15, "2 minutes", start, end),
               c("hashtag"), c("total"), bucket=c("bucket_start")),
        _panel("top_links", r.top_links(tables["links"], 20, start, end), c("link_url"), c("total"), c("rank")),
        _panel("client_apps", r.top_client_apps(tables["source"], 10, start, end), c("app"), c("total"), c("rank"),
               c("share")),
        _panel("gender", r.gender_breakdown(tables["gender"], 5, start, end), c("gender"), c("total"), c("rank"),
               c("share")),
        _panel("gender_share", r.gender_breakdown(tables["gender"], 5, start, end), c("gender"), c("total"),
               c("rank"), c("share")),
        _panel("profile_hashtags", r.top_profile_hashtags(tables["profile-topics"], 15, start, end), c("word"),
               c("total"), c("rank")),
        _panel("profile_topics", r.top_profile_topics(tables["profile-topics"], 20, start, end), c("word"),
               c("total"), c("rank")),
        _panel("profile_bigrams", r.top_profile_bigrams(tables["profile-bigrams"], 15, start, end), c("bigram"),
               c("total"), c("rank")),
        _panel("influencers", r.influencer_leaderboard(tables["influencers"], 10, start, end), path,
               c("followers")),
        _panel("retweets", r.retweet_leaderboard(tables["retweets"], 20, start, end),
               F.concat_ws(" / ", c("img_url"), c("account_name"), c("screen_name"), c("text"), c("permalink")),
               c("avg_retweet_count")),
        _panel("regions", r.region_totals(tables["geo"], "UK", 3, 300, start, end), c("iso_code"), c("total")),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Refresh every dashboard panel from the archive's stored result tables."""
    return dashboard_panels(stored_archive_results(spark, data_dir), start, end)


# Each saved panel's query, the table it reads, its label columns and its value.
SAVED_PANELS = {
    "total_posts": (rollups.total_posts, "count", (), "total"),
    "post_type_breakdown": (rollups.post_type_breakdown, "count", ("post_type",), "total"),
    "post_timeline": (rollups.post_timeline, "count", (), "total"),
    "top_hashtags": (rollups.top_hashtags, "hashtags", ("hashtag",), "total"),
    "hashtag_timeline": (rollups.hashtag_timeline, "hashtags", ("hashtag",), "total"),
    "top_links": (rollups.top_links, "links", ("link_url",), "total"),
    "top_client_apps": (rollups.top_client_apps, "source", ("app",), "total"),
    "gender_breakdown": (rollups.gender_breakdown, "gender", ("gender",), "total"),
    "top_profile_hashtags": (rollups.top_profile_hashtags, "profile-topics", ("word",), "total"),
    "top_profile_topics": (rollups.top_profile_topics, "profile-topics", ("word",), "total"),
    "top_profile_bigrams": (rollups.top_profile_bigrams, "profile-bigrams", ("bigram",), "total"),
    "influencer_leaderboard": (rollups.influencer_leaderboard, "influencers", ("img_url", "account_name", "screen_name"), "followers"),
    "retweet_leaderboard": (rollups.retweet_leaderboard, "retweets",
                            ("img_url", "account_name", "screen_name", "text", "permalink"), "avg_retweet_count"),
    "region_totals": (rollups.region_totals, "geo", ("iso_code",), "total"),
}


def refresh_panels(spark: SparkSession, target_root: str, start: str | None = None, end: str | None = None,
                   days: int = 60) -> DataFrame:
    """Every saved panel's query over result tables that a live job may be writing: (panel, bucket_start, label, value).

    Covers windows that start in ``[start, end)``: by default the ``days`` up to the end of
    the latest window in any table.  Only the dates of the range are read, and of a table
    being written only complete micro-batches.  The cloud of hashtags and the second
    gender chart show the rows of ``top_hashtags`` and ``gender_breakdown``.
    """
    if end is None:
        latest = [store.read_result(spark, target_root, name, results.RESULT_SCHEMAS[name]).select(F.max("window_end").alias("at"))
                  for name in results.RESULTS]
        end = reduce(DataFrame.union, latest).select(F.max("at").cast("string")).first()[0]
    if start is None and end is not None:
        start = spark.range(1).select((F.to_timestamp(F.lit(end)) - F.make_dt_interval(F.lit(days))).cast("string")).first()[0]
    tables = {name: store.read_result(spark, target_root, name, schema, start, end) for name, schema in results.RESULT_SCHEMAS.items()}
    panels = []
    for panel, (query, table, labels, value) in SAVED_PANELS.items():
        rows = query(tables[table])
        bucket = F.col("bucket_start") if "bucket_start" in rows.columns else F.lit(None).cast("timestamp")
        # Concatenated with every value, as a null label column counts as an empty one.
        label = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in labels]) if labels else F.lit("")
        panels.append(rows.select(F.lit(panel).alias("panel"), bucket.alias("bucket_start"), label.alias("label"),
                                  F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, panels)
