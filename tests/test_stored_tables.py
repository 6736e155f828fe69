"""Tables kept between runs: merging files in any order, twice or at once gives the same table."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.operators import analytics
from postlens.plans import first_values, post_archive
from postlens.sources import feed
from tests.conftest import data_root

SCALE = "sf0.001"


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def files(spark):
    return post_archive.landed_files(spark, str(data_root() / SCALE))


def test_archive_holds_the_latest_delivery_of_every_post_not_deleted(spark, files):
    root = folder()
    for number, messages in files.items():
        assert post_archive.merge_feed_file(messages, root, str(number))
    assert not post_archive.merge_feed_file(files[1], root, "1")
    raw = spark.read.parquet(str(data_root() / SCALE / "landed_feed.parquet"))
    gone = {json.loads(r.value)["delete"]["status"]["id"] for r in raw.where("value like '{\"delete%'").collect()}
    latest = {}
    for row in sorted(feed.ingest_json_posts(raw).collect(), key=lambda r: r.seq):
        latest[row.id] = row
    expected = {i: row for i, row in latest.items() if i not in gone and not (row.is_retweet and row.retweet_id in gone)}
    assert 0 < len(expected) < len(latest)
    assert {r.id: r for r in post_archive.read_archive(spark, root).collect()} == expected
    at_once = folder()
    post_archive.merge_feed_file(raw, at_once, "all")
    assert same(post_archive.read_archive(spark, at_once), post_archive.read_archive(spark, root))


def messages(spark, *values: dict):
    """Made-up feed messages."""
    return spark.createDataFrame([(k, json.dumps(v)) for k, v in enumerate(values, 1)], "seq bigint, value string")


def post(number: int, day: int, retweet_of: int | None = None) -> dict:
    made = {"created_at": f"Sat May {day} 12:00:00 +0000 2026", "id": number, "text": f"made up {number}", "user": {"id": 1}}
    return made | ({"retweeted_status": {"id": retweet_of, "text": "made up", "user": {}}} if retweet_of else {})


def gone(number: int) -> dict:
    return {"delete": {"status": {"id": number}}}


def test_deleted_posts_leave_stored_dates_and_stay_out(spark):
    root = folder()

    def ids() -> list[int]:
        return sorted(r.id for r in post_archive.read_archive(spark, root).collect())

    post_archive.merge_feed_file(messages(spark, post(1, 16), post(2, 16), post(3, 23), post(4, 23, retweet_of=1), gone(9)), root, "a")
    assert ids() == [1, 2, 3, 4]
    post_archive.merge_feed_file(messages(spark, gone(1), gone(3)), root, "b")
    assert ids() == [2]
    # A date without posts keeps none of the old text, and a late delivery does not bring a deleted post back.
    assert spark.read.parquet(f"{root}/posts").where("text = 'made up 3'").isEmpty()
    post_archive.merge_feed_file(messages(spark, post(1, 16), post(9, 16), post(5, 16, retweet_of=3), post(6, 30)), root, "c")
    assert ids() == [2, 6]


def test_a_merge_that_was_cut_off_is_finished_by_the_next(spark, monkeypatch):
    root = folder()
    post_archive.merge_feed_file(messages(spark, post(1, 16), post(2, 23)), root, "a")
    with monkeypatch.context() as patch:
        # The first call looks for an earlier merge to finish; the second one fails.
        calls = iter([None])
        patch.setattr(post_archive, "_replace_dates", lambda *_: next(calls))
        with pytest.raises(StopIteration):
            post_archive.merge_feed_file(messages(spark, post(3, 16)), root, "b")
    post_archive.merge_feed_file(messages(spark, post(4, 30)), root, "c")
    assert sorted(r.id for r in post_archive.read_archive(spark, root).collect()) == [1, 2, 3, 4]
    assert post_archive.merge_feed_file(messages(spark, post(3, 16)), root, "b")
    assert sorted(r.id for r in post_archive.read_archive(spark, root).collect()) == [1, 2, 3, 4]


def test_first_values_do_not_depend_on_how_files_are_merged(spark, files):
    posts = feed.ingest_json_posts(spark.read.parquet(str(data_root() / SCALE / "landed_feed.parquet"))).cache()
    tables = []
    for order in ([1, 2, 3, 4, 5, 6, 7, 8, 1], [8, 3, 1, 2, 5, 4, 7, 6]):
        root = folder()
        for number in order:
            first_values.merge_first_values(feed.ingest_json_posts(files[number]), root, str(number))
        tables.append(first_values.read_first_values(spark, root))
    at_once = first_values.first_rows(posts).select(*first_values.COLUMNS)
    assert at_once.count() > 0 and same(tables[0], at_once) and same(tables[1], at_once)
    plain = {}
    for row in sorted(posts.collect(), key=lambda r: (r.ts, r.id, r.seq)):
        name = row.retweet_screen_name if row.is_retweet else row.screen_name
        plain.setdefault(name, (row.ts, row.id, row.retweet_followers if row.is_retweet else row.followers))
    assert {r.key: (r.first_ts, r.first_id, r.score) for r in at_once.where("kind = 'author'").collect()} == plain


def test_one_date_of_top_tens_from_stored_values(spark):
    posts = feed.ingest_json_posts(spark.read.parquet(str(data_root() / SCALE / "landed_feed.parquet")))
    first = first_values.first_rows(posts).select(*first_values.COLUMNS)
    tables = first_values.top_tens_of_dates(posts, first, "2026-05-23T00:00:00Z", "2026-05-24T00:00:00Z")
    whole = {"influencers": analytics.top_influencers(posts), "retweets": analytics.top_retweets(posts, None, max_age=None)}
    for name, table in tables.items():
        expected = whole[name].where(F.to_date("window_start") == "2026-05-23")
        assert expected.count() > 0 and same(table, expected), name
