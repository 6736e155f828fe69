"""Ingest round trips: posts encoded as binary records or status JSON decode back to the same posts."""

from __future__ import annotations

import json
import struct
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from postlens.schema import POST_COLUMNS
from postlens.sources import avro, feed
from tests.conftest import data_root


def _long(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _string(s: str) -> bytes:
    raw = s.encode("utf-8")
    return _long(len(raw)) + raw


def encode(post: dict) -> bytes:
    """Encode a post as one headerless record of the 52-field schema (test-side writer)."""
    values = {field: post[col] for col, field in avro.FIELD_OF_COLUMN.items()}
    values["date"] = int(post["ts"].replace(tzinfo=timezone.utc).timestamp() * 1000)
    values["links"] = " ".join(post["links"])
    out = bytearray()
    for name, typ in avro.RECORD_FIELDS:
        v = values.get(name)
        if typ in ("long", "int"):
            out += _long(int(v or 0))
        elif typ == "string":
            out += _string(v or "")
        elif typ == "boolean":
            out.append(1 if v else 0)
        elif typ == "double":
            out += struct.pack("<d", 0.0)
        else:
            items = v or []
            if items:
                out += _long(len(items)) + b"".join(_string(x) for x in items)
            out += _long(0)
    return bytes(out)


@pytest.fixture(scope="module")
def sample_posts(spark):
    # Stored posts from the odd-rows archive, trimmed to millisecond times as records carry them.
    df = spark.read.parquet(str(data_root() / "odd" / "post_archive.parquet")).limit(300)
    rows = []
    for r in df.collect():
        d = r.asDict()
        d = {c: ("" if d[c] is None and c in ("text", "lang", "screen_name", "account_name", "img_url",
                                               "profile_text", "profile_location", "source",
                                               "retweet_screen_name", "retweet_account_name",
                                               "retweet_img_url") else d[c]) for c in POST_COLUMNS}
        d["ts"] = d["ts"].replace(microsecond=d["ts"].microsecond // 1000 * 1000)
        d["links"] = [x for x in d["links"] if x and " " not in x]
        rows.append(d)
    return rows


def test_binary_records_round_trip(spark, sample_posts):
    raw = spark.createDataFrame([(i, bytearray(encode(p))) for i, p in enumerate(sample_posts)],
                                "seq bigint, value binary")
    decoded = {r.seq: r.asDict() for r in avro.ingest_avro_posts(raw).collect()}
    assert len(decoded) == len(sample_posts)
    for i, post in enumerate(sample_posts):
        got = decoded[i]
        for c in POST_COLUMNS:
            want = post[c]
            if c == "ts":
                assert got[c].replace(tzinfo=None) == want.replace(tzinfo=None), c
            else:
                assert got[c] == want, (c, got[c], want)


def test_bad_record_fails_the_job(spark, sample_posts):
    # Deliberately corrupted records, made up for the test: a trailing byte, a truncated record.
    good = encode(sample_posts[0])
    raw = spark.createDataFrame([(1, bytearray(good + b"\x02")), (2, bytearray(good[:-3]))],
                                "seq bigint, value binary")
    with pytest.raises(Exception):
        avro.ingest_avro_posts(raw).collect()


def test_malformed_records_can_be_dropped(spark, sample_posts):
    # Deliberately corrupted records, made up for the test.
    good = encode(sample_posts[0])
    raw = spark.createDataFrame([(1, bytearray(good)), (2, bytearray(good + b"\x02")), (3, bytearray(good[:-3]))],
                                "seq bigint, value binary")
    assert [r.seq for r in avro.ingest_avro_posts(raw, mode="DROPMALFORMED").collect()] == [1]


def status_json(post: dict, first_key: str) -> str:
    """A status document for a post (test-side writer); keys start with ``first_key``."""
    user = {"id": post["user_id"], "name": post["account_name"], "screen_name": post["screen_name"],
            "location": post["profile_location"], "description": post["profile_text"],
            "verified": post["verified"], "followers_count": post["followers"],
            "profile_image_url": post["img_url"]}
    doc = {
        "created_at": post["ts"].strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": post["id"],
        "text": ("RT @x: " + post["text"][:20]) if post["is_retweet"] else post["text"],
        "source": post["source"], "lang": post["lang"],
        "in_reply_to_status_id": post["in_reply_to"] if post["in_reply_to"] > 0 else None, "user": user,
        "entities": {"hashtags": [{"text": h} for h in post["hashtags"]],
                     "urls": [{"expanded_url": u} for u in post["links"]]},
    }
    if post["is_retweet"]:
        doc["retweeted_status"] = {
            "id": post["retweet_id"], "text": post["text"], "retweet_count": post["retweet_count"],
            "user": {"name": post["retweet_account_name"], "screen_name": post["retweet_screen_name"],
                     "followers_count": post["retweet_followers"], "favourites_count": 1,
                     "profile_image_url": post["retweet_img_url"]}}
    ordered = {first_key: doc[first_key], **doc}
    return json.dumps(ordered, ensure_ascii=first_key == "id")


def test_status_json_round_trip(spark, sample_posts):
    posts = [dict(p, ts=p["ts"].replace(microsecond=0)) for p in sample_posts]
    values = [(i, status_json(p, "id" if i % 2 else "created_at")) for i, p in enumerate(posts)]
    raw = spark.createDataFrame(values, "seq bigint, value string")
    decoded = {r.seq: r.asDict() for r in feed.ingest_json_posts(raw).collect()}
    assert len(decoded) == len(posts)
    for i, post in enumerate(posts):
        got = decoded[i]
        for c in POST_COLUMNS:
            want = post[c]
            if c == "ts":
                assert got[c].replace(tzinfo=None) == want.replace(tzinfo=None)
            elif c == "in_reply_to":
                assert got[c] == (want if want > 0 else -1)
            elif c in ("has_links", "has_hashtags"):
                assert got[c] == bool(post["links" if c == "has_links" else "hashtags"])
            elif c.startswith("retweet_") and not post["is_retweet"]:
                assert got[c] in ("", 0)
            else:
                assert got[c] == want, (c, got[c], want)


def test_feed_routing_counts_on_stored_feed(spark):
    raw = spark.read.parquet(str(data_root() / "sf0.01" / "feed_messages.parquet"))
    routed = feed.route_messages(raw)
    assert routed.count() == raw.count()
    kinds = {r.kind: r["count"] for r in routed.groupBy("kind").count().collect()}
    assert kinds["post"] > 0 and kinds["limit"] > 0
    ingested = feed.ingest_json_posts(raw)
    assert ingested.where(F.col("ts").isNull()).count() == 0
    assert ingested.count() + feed.malformed_feed_messages(raw).count() >= kinds["post"]
    assert datetime(2026, 1, 1) < ingested.agg(F.min("ts")).first()[0].replace(tzinfo=None)
