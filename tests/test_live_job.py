"""The whole live job over landed files: one shared table, ten results and the caller's own, failures and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlens.operators import analytics
from postlens.plans import archive_jobs, exports, live_jobs, post_archive, results
from postlens.sinks import store
from postlens.sources import feed
from postlens.sources.archive import table_path
from postlens.streaming import live
from tests.conftest import data_root

REPLIES = live.OwnResult("replies", live_jobs.replies_drawn, "replies that each post draws")


def same(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def run(spark):
    """A run folder after the job has read eight landed files in three goes, the first of which failed."""
    folder, data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp"), str(data_root() / "sf0.001")
    live_jobs.write_settings(spark, f"{folder}/settings", {
        "source.kind": "json", "source.path": f"{folder}/landing", "retweet_age": "any", "link_exclude": archive_jobs.FEED_OWN_HOST,
        "gazetteer": table_path(data_dir, "gazetteer_lines"), "lexicons": table_path(data_dir, "lexicon_lines"),
        "targets": f"{folder}/results", "checkpoints": f"{folder}/checkpoints", "enriched": f"{folder}/enriched"})
    files = post_archive.landed_files(spark, data_dir)

    def land(*numbers: int) -> None:
        for number in numbers:
            files[number].drop("file_no").coalesce(1).write.mode("append").parquet(f"{folder}/landing")

    def fails(posts):
        return live_jobs.replies_drawn(posts).withColumn("cnt", F.raise_error(F.lit("made to fail")).cast("bigint"))

    land(1, 2, 3)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        live_jobs.run_live_job(spark, f"{folder}/settings", (live.OwnResult("broken", fails),))
    assert not spark.streams.active
    land(4, 5)
    live_jobs.run_live_job(spark, f"{folder}/settings", (REPLIES,))
    land(6, 7, 8)
    live_jobs.run_live_job(spark, f"{folder}/settings", (REPLIES,))
    return folder


def closed(posts, table):
    return table.where(F.col("window_end") <= F.lit(posts.agg(F.max("ts")).first()[0]) - F.expr("INTERVAL 2 HOURS"))


def test_shared_table_holds_every_delivery_once(spark, run):
    raw = spark.read.parquet(table_path(str(data_root() / "sf0.001"), "landed_feed"))
    posts = live_jobs.read_enriched(spark, f"{run}/enriched")
    assert same(posts.select("seq", "id", "ts", "text"), feed.ingest_json_posts(raw).select("seq", "id", "ts", "text"))
    quarantine = live_jobs.read_quarantine(spark, f"{run}/enriched")
    assert quarantine.count() > 0 and same(quarantine, feed.malformed_feed_messages(raw))


def test_results_equal_batch_results_of_the_shared_table(spark, run):
    posts = live_jobs.read_enriched(spark, f"{run}/enriched")
    lexicons = archive_jobs.lexicons(spark, str(data_root() / "sf0.001"))
    expected = results.result_tables(posts, lexicons, archive_jobs.ARCHIVE_SETTINGS)
    expected["retweets"] = analytics.top_retweets(posts, None, max_age=None)
    written = live.read_result_tables(spark, f"{run}/results")
    for name, table in expected.items():
        wanted = results.to_long(name, closed(posts, table)).cache()
        assert wanted.count() > 0 and same(results.to_long(name, written[name]), wanted), name
    own = store.read_result(spark, f"{run}/results", "replies", live_jobs.REPLIES_SCHEMA)
    assert own.count() > 0 and same(own, closed(posts, live_jobs.replies_drawn(posts)).select(own.columns))


def test_dashboards_follow_a_table_that_is_being_written(spark, run):
    panels = exports.refresh_panels(spark, f"{run}/results").collect()
    assert {p.panel for p in panels} == set(exports.SAVED_PANELS)
    counts = live.read_result_tables(spark, f"{run}/results")["count"]
    since = counts.agg(F.max("window_end")).first()[0]
    total = counts.where(F.col("window_start") >= F.lit(since) - F.expr("INTERVAL 60 DAYS")).agg(F.sum("cnt")).first()[0]
    assert [p.value for p in panels if p.panel == "total_posts"] == [total]
    assert total < counts.agg(F.sum("cnt")).first()[0]
    # Made up for the test: a micro-batch without the mark that it is complete.
    half = counts.limit(1).withColumns({"date": F.to_date("window_start"), "batch": F.lit(10**6)})
    before = counts.count()
    half.write.mode("append").partitionBy("date", "batch").parquet(f"{run}/results/count")
    assert live.read_result_tables(spark, f"{run}/results")["count"].count() == before


def test_merged_dates_hold_the_same_rows(spark, run):
    schema = results.RESULT_SCHEMAS["hashtags"]
    before = store.read_result(spark, f"{run}/results", "hashtags", schema).collect()
    store.merge_batches(spark, f"{run}/results", "hashtags", schema, "2026-07-01")
    assert sorted(store.read_result(spark, f"{run}/results", "hashtags", schema).collect()) == sorted(before)
