"""Whole jobs: rerun-safe writes, retries, approximate answers within their bounds, panels."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from postlens.operators import analytics, select
from postlens.plans import archive_jobs, exports, results
from postlens.sinks import store
from tests.conftest import data_root

SCALE = "sf0.01"


def test_backfill_rerun_replaces_only_its_dates(spark):
    data_dir = str(data_root() / SCALE)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results"
    tables = archive_jobs.archive_results(spark, data_dir)
    exports.backfill_results(tables, root)
    first = {n: store.read_result(spark, root, n, results.RESULT_SCHEMAS[n]).count() for n in results.RESULTS}
    exports.backfill_results(tables, root, "2026-05-16 00:00:00", "2026-05-17 00:00:00")
    again = {n: store.read_result(spark, root, n, results.RESULT_SCHEMAS[n]).count() for n in results.RESULTS}
    assert first == again and first["count"] > 0
    total = store.read_result(spark, root, "count", results.RESULT_SCHEMAS["count"]).agg(F.sum("cnt")).first()[0]
    assert total == archive_jobs.posts(spark, data_dir).count()


def test_backfill_of_one_hour_keeps_its_day_and_empties_dates_without_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results"
    schema = results.RESULT_SCHEMAS["count"]
    rows = spark.sql("""SELECT ts AS window_start, ts + INTERVAL 1 MINUTE AS window_end, 'Reply' AS post_type,
                               1L AS cnt, ts AS first_ts
                        FROM VALUES (timestamp_seconds(0)), (timestamp_seconds(7200)), (timestamp_seconds(90000)),
                                    (timestamp_seconds(180000)) AS t(ts)""")

    def stored():
        found = store.read_result(spark, root, "count", schema).select(F.unix_seconds("window_start")).collect()
        return sorted(s for (s,) in found)

    exports.backfill_results({"count": rows}, root)
    exports.backfill_results({"count": rows}, root, "1970-01-01T02:00:00Z", "1970-01-01T03:00:00Z")
    assert stored() == [0, 7200, 90000, 180000]
    exports.backfill_results({"count": rows.where("window_start < timestamp_seconds(90000)")}, root,
                             "1970-01-01T00:00:00Z", "1970-01-03T00:00:00Z")
    assert stored() == [0, 7200, 180000]


def test_a_short_backfill_prunes_the_scan(spark):
    tables = archive_jobs.archive_results(spark, str(data_root() / SCALE), start="2026-05-16T13:00:00Z",
                                          end="2026-05-16T14:00:00Z")
    plan = tables["count"]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_a_second_feed_file_keeps_the_first(spark):
    data_dir = str(data_root() / SCALE)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    gaz, lex = archive_jobs.gazetteer(spark, data_dir), archive_jobs.lexicons(spark, data_dir)
    for batch in ("even", "odd", "odd"):
        exports.write_enriched_posts(raw.where(F.col("seq") % 2 == int(batch == "odd")), gaz, lex, f"{run}/posts",
                                     f"{run}/quarantine", batch)
    assert spark.read.parquet(f"{run}/posts").count() == archive_jobs.ingest_json_posts(spark, data_dir).count()


def test_enriched_table_rerun_does_not_duplicate(spark):
    data_dir = str(data_root() / SCALE)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    gaz, lex = archive_jobs.gazetteer(spark, data_dir), archive_jobs.lexicons(spark, data_dir)
    exports.write_enriched_posts(raw, gaz, lex, f"{run}/posts", f"{run}/quarantine")
    exports.write_enriched_posts(raw, gaz, lex, f"{run}/posts", f"{run}/quarantine")
    stored = spark.read.parquet(f"{run}/posts")
    assert stored.count() == archive_jobs.ingest_json_posts(spark, data_dir).count()
    assert stored.select("seq").distinct().count() == stored.count()
    assert spark.read.parquet(f"{run}/quarantine").count() == archive_jobs.malformed_feed_messages(
        spark, data_dir).count()


def test_write_is_retried(monkeypatch):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("store unavailable")

    store.with_retry(flaky, attempts=5, delay=0)
    assert len(calls) == 3


def test_approx_trending_hashtags_within_bound(spark):
    data_dir = str(data_root() / SCALE)
    posts = archive_jobs.posts(spark, data_dir)
    occ = select.explode_hashtags(posts).select(F.window("ts", "1 hour").start.alias("window_start"),
                                                 F.lower("hashtag").alias("tag"))
    exact = {(r.window_start, r.tag): r["count"] for r in occ.groupBy("window_start", "tag").count().collect()}
    totals = {r.window_start: r["count"] for r in occ.groupBy("window_start").count().collect()}
    approx = analytics.approx_trending_hashtags(posts).collect()
    assert approx
    for r in approx:
        n = totals[r.window_start]
        assert abs(r.est_cnt - exact[(r.window_start, r.tag)]) <= 0.001 * n
    for w, n in totals.items():
        counts = sorted((c for (ws, _), c in exact.items() if ws == w), reverse=True)
        tenth = counts[9] if len(counts) >= 10 else 0
        must = {t for (ws, t), c in exact.items() if ws == w and c > tenth + 0.002 * n}
        assert must <= {r.tag for r in approx if r.window_start == w}


def test_approx_unique_authors_within_five_percent(spark):
    data_dir = str(data_root() / SCALE)
    posts = archive_jobs.posts(spark, data_dir)
    exact = {r.window_start: r.n for r in posts.groupBy(F.window("ts", "1 hour").start.alias("window_start"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.window_start: r.authors for r in analytics.approx_unique_authors(posts).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.05 * n


def test_dashboard_has_every_panel(spark):
    data_dir = str(data_root() / SCALE)
    panels = {r.panel for r in exports.dashboard_refresh(spark, data_dir).select("panel").distinct().collect()}
    assert len(panels) == 16


def test_rollup_time_range_is_half_open_on_window_start(spark):
    from postlens.plans import rollups
    data_dir = str(data_root() / SCALE)
    counts = archive_jobs.post_type_counts(spark, data_dir)
    start, end = "2026-05-16T13:00:00Z", "2026-05-16T14:00:00Z"
    total = rollups.total_posts(counts, start, end).first().total
    posts = archive_jobs.posts(spark, data_dir)
    expected = posts.where((F.col("ts") >= F.to_timestamp(F.lit(start)))
                           & (F.col("ts") < F.to_timestamp(F.lit(end)))).count()
    assert total == expected > 0
    assert rollups.total_posts(counts, end, start).first().total == 0
