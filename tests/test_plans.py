"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from postlens.plans import archive_jobs
from tests.conftest import data_root

SCALE = "sf0.01"


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_counts_aggregate_partially_and_prune_the_scan(spark):
    text = plan(archive_jobs.hashtag_counts(spark, str(data_root() / SCALE)))
    assert "partial_count" in text
    assert "PushedFilters: [IsNotNull(has_hashtags), EqualTo(has_hashtags,true)" in text
    assert "ReadSchema: struct<id:bigint,ts:timestamp,has_hashtags:boolean,hashtags:array<string>>" in text


def test_lookups_are_broadcast_and_stay_on_the_jvm(spark):
    for job in (archive_jobs.gender_counts, archive_jobs.location_counts):
        text = plan(job(spark, str(data_root() / SCALE)))
        assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
        assert "SortMergeJoin" not in text
        assert "EvalPython" not in text and "MapInArrow" not in text


def test_text_jobs_do_not_shuffle(spark):
    for job in (archive_jobs.content_words, archive_jobs.text_bigrams, archive_jobs.profile_bigrams):
        text = plan(job(spark, str(data_root() / SCALE)))
        assert "hashpartitioning" not in text and "SortMergeJoin" not in text
        assert "EvalPython" not in text


def test_posts_meet_tracking_lists_without_a_shuffle(spark):
    text = plan(archive_jobs.tracked_posts(spark, str(data_root() / SCALE)))
    assert "BroadcastHashJoin LeftOuter BuildRight" in text and "SortMergeJoin" not in text
    assert "EvalPython" not in text


def test_top_n_limits_each_window_before_the_shuffle(spark):
    text = plan(archive_jobs.top_influencers(spark, str(data_root() / SCALE)))
    assert text.count("WindowGroupLimit") >= 2
    assert "partial_max_by" in text and "partial_min_by" in text


def test_rollup_top_n_is_bounded(spark):
    text = plan(archive_jobs.top_hashtags(spark, str(data_root() / SCALE)))
    assert "TakeOrderedAndProject" in text
