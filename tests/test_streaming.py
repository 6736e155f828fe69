"""Live results equal batch results on closed windows, across micro-batches and a restart."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.operators.windows import windowed_counts
from postlens.plans import archive_jobs, live_jobs, results
from postlens.sinks import store
from postlens.sources.archive import normalize_posts, table_path
from postlens.streaming import live
from tests.conftest import data_root
from tests.helpers import at, collect, posts_df

SCALE = "sf0.01"


def _land(folder: str, table, start: int, stop: int, parts: int) -> None:
    """Write rows [start, stop) of ``table`` into ``parts`` files, keeping arrival order."""
    step = max(1, (stop - start + parts - 1) // parts)
    for k, lo in enumerate(range(start, stop, step)):
        pq.write_table(table.slice(lo, min(step, stop - lo)), f"{folder}/part-{start + k:05d}.parquet")


def _closed(df, max_ts):
    return df.where(F.col("window_end") <= F.lit(max_ts) - F.expr("INTERVAL 2 HOURS"))


@pytest.fixture(scope="module")
def archive_table():
    table = pq.read_table(table_path(str(data_root() / SCALE), "post_archive"))
    return table.sort_by("ingested_at")


def test_stream_equals_batch_over_batches_and_restart(spark, archive_table):
    data_dir = str(data_root() / SCALE)
    names = ("hashtags", "geo", "profile-bigrams", "influencers", "retweets")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.read.parquet(table_path(data_dir, "post_archive")).schema
    gaz, lex = archive_jobs.gazetteer(spark, data_dir), archive_jobs.lexicons(spark, data_dir)
    settings = live.StreamSettings(as_of=archive_jobs.ARCHIVE_AS_OF, link_exclude=archive_jobs.FEED_OWN_HOST,
                                   results=names)
    half = archive_table.num_rows // 2

    def run():
        stream = normalize_posts(live.read_stream(spark, landing, schema, max_files_per_trigger=1))
        enriched = results.enrich_posts(stream, gaz, lex)
        live.ensure_result_tables(spark, f"{out}/results", names)
        live.run_results(enriched, lex, settings, f"{out}/results", f"{out}/checkpoints")

    _land(landing, archive_table, 0, half, 3)
    run()
    _land(landing, archive_table, half, archive_table.num_rows, 3)
    run()
    run()  # nothing new: a rerun writes nothing twice

    got = live.read_long_results(spark, f"{out}/results", names)
    max_ts = archive_jobs.posts(spark, data_dir).agg(F.max("ts")).first()[0]
    expected_tables = {n: t for n, t in archive_jobs.archive_results(spark, data_dir).items() if n in names}
    expected = _closed(results.long_results(expected_tables), max_ts)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_streaming_hashtags_query_equals_batch(spark):
    data_dir = str(data_root() / SCALE)
    got = live_jobs.streaming_hashtag_counts(spark, data_dir)
    max_ts = archive_jobs.posts(spark, data_dir).agg(F.max("ts")).first()[0]
    expected = _closed(archive_jobs.hashtag_counts(spark, data_dir), max_ts)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_streaming_limit_notices_equal_batch(spark):
    data_dir = str(data_root() / SCALE)
    got = live_jobs.streaming_limit_notices(spark, data_dir)
    expected = archive_jobs.limit_notices(spark, data_dir)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_streams_read_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made up for the test: two notices, each in a file of its own, and one post long before another.
    notices = [(k, at(k), '{"limit": {"track": %d, "timestamp_ms": "%d"}}' % (10 * k, 1000 * k)) for k in (1, 2)]
    messages = spark.createDataFrame(notices, "seq bigint, received_at timestamp, value string")
    messages.repartition(2, "seq").write.parquet(table_path(folder, "feed_messages"))
    posts = posts_df(spark, [{"hashtags": ["fen", "fen"], "has_hashtags": True}, {"ts": at(90_000)}])
    posts.repartition(2, "id").write.parquet(table_path(folder, "post_archive"))
    spark.createDataFrame([], "line_id bigint, list_name string, list_order int, line_no int, entry string").write.parquet(
        table_path(folder, "lexicon_lines"))
    assert collect(live_jobs.streaming_limit_notices(spark, folder), "seq", "limited") == [(1, 10), (2, 20)]
    assert collect(live_jobs.streaming_hashtag_counts(spark, folder), "hashtag", "cnt") == [("fen", 2)]


def test_feed_without_notices_gives_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "seq bigint, received_at timestamp, value string").write.parquet(table_path(folder, "feed_messages"))
    assert live_jobs.streaming_limit_notices(spark, folder).count() == 0


def _batch_live_equivalent(spark, data_dir, posts):
    gaz, lex = archive_jobs.gazetteer(spark, data_dir), archive_jobs.lexicons(spark, data_dir)
    tables = results.result_tables(results.enrich_posts(posts, gaz, lex), lex, archive_jobs.ARCHIVE_SETTINGS)
    max_ts = posts.agg(F.max("ts")).first()[0]
    return _closed(results.long_results(tables), max_ts)


def test_json_feed_live_job_equals_batch(spark):
    from postlens.sources import feed
    from postlens.sources.lookups import followed_users, tracked_languages, tracked_terms
    from postlens.operators import select
    data_dir = str(data_root() / SCALE)
    got = live_jobs.json_feed_live_results(spark, data_dir)
    rules = spark.read.parquet(table_path(data_dir, "track_rules"))
    posts = select.tracked_posts(feed.ingest_json_posts(spark.read.parquet(table_path(data_dir, "feed_messages"))),
                                 tracked_terms(rules), followed_users(rules), tracked_languages(rules))
    expected = _batch_live_equivalent(spark, data_dir, posts)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_avro_topic_live_job_equals_batch(spark):
    from postlens.sources import avro
    data_dir = str(data_root() / SCALE)
    got = live_jobs.avro_topic_live_results(spark, data_dir)
    posts = avro.ingest_avro_posts(spark.read.parquet(table_path(data_dir, "avro_records")))
    expected = _batch_live_equivalent(spark, data_dir, posts)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_windows_close_on_the_latest_post_whatever_it_holds(spark):
    data_dir = str(data_root() / "sf0.001")
    names = ("hashtags", "links", "source", "gender", "geo", "profile-topics")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = spark.read.parquet(table_path(data_dir, "post_archive"))
    # Made up for the test: the last post has no tag, link, app, name, place or bio.
    last = (stored.where(F.col("ts").isNotNull()).orderBy(F.desc("ts")).limit(1)
            .withColumns({"ts": F.col("ts") + F.expr("INTERVAL 5 HOURS"), "has_hashtags": F.lit(False),
                          "hashtags": F.array().cast("array<string>"), "has_links": F.lit(False),
                          "links": F.array().cast("array<string>"),
                          **{c: F.lit("") for c in ("source", "account_name", "profile_location", "profile_text")}}))
    stored.unionByName(last).coalesce(1).write.mode("append").parquet(landing)
    gaz, lex = archive_jobs.gazetteer(spark, data_dir), archive_jobs.lexicons(spark, data_dir)
    settings = live.StreamSettings(as_of=archive_jobs.ARCHIVE_AS_OF, link_exclude=archive_jobs.FEED_OWN_HOST,
                                   results=names)
    stream = results.enrich_posts(normalize_posts(live.read_stream(spark, landing, stored.schema)), gaz, lex)
    live.ensure_result_tables(spark, f"{out}/results", names)
    live.run_results(stream, lex, settings, f"{out}/results", f"{out}/checkpoints")
    got = live.read_result_tables(spark, f"{out}/results", names)
    posts = normalize_posts(spark.read.parquet(landing))
    max_ts = posts.agg(F.max("ts")).first()[0]
    expected = results.result_tables(posts, lex, archive_jobs.ARCHIVE_SETTINGS, gaz)
    for name in names:
        closed = results.to_long(name, _closed(expected[name], max_ts))
        written = results.to_long(name, got[name])
        assert written.count() == closed.count() > 0, name
        assert closed.exceptAll(written).count() == 0, name


def test_job_that_keeps_running_with_a_result_of_the_callers_own(spark):
    data_dir, run = str(data_root() / "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live_jobs.write_settings(spark, f"{run}/settings", {
        "source.kind": "posts", "source.path": data_dir, "source.glob": "post_archive.parquet", "trigger": "1 second",
        "gazetteer": table_path(data_dir, "gazetteer_lines"), "lexicons": table_path(data_dir, "lexicon_lines"),
        "targets": f"{run}/results", "checkpoints": f"{run}/checkpoints"})

    def posts_by_language(posts):
        return windowed_counts(posts, "lang")

    own = live.OwnResult("languages", posts_by_language, "posts in each language")
    queries = live_jobs.start_live_job(spark, live_jobs.load_settings(spark, f"{run}/settings"), (own,))
    try:
        assert len(queries) == len(results.RESULTS) + 1
        queries[-1].processAllAvailable()
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    posts = archive_jobs.posts(spark, data_dir)
    want = _closed(posts_by_language(posts), posts.agg(F.max("ts")).first()[0])
    got = store.read_result(spark, f"{run}/results", "languages", want.schema)
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_topic_or_path_is_needed(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/settings"
    live_jobs.write_settings(spark, path, {"source.kind": "json", "gazetteer": "g", "lexicons": "l", "targets": "t", "checkpoints": "c"})
    with pytest.raises(ValueError, match="source.topic"):
        live_jobs.load_settings(spark, path)
