"""Binary post records from a message topic: headerless Avro, one record per value.

The record schema is fixed (52 fields, no unions).  A decoder of Arrow batches
runs inside ``mapInArrow``, so no Avro module is needed: Spark partitions the
work, and each task decodes its batches without per-row round trips to the JVM.
A value that does not decode to exactly one record fails the job.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.schema import POST_COLUMNS, POST_SCHEMA

# The post record schema: field name and Avro type, in wire order.
RECORD_FIELDS: list[tuple[str, str]] = [
    ("id", "long"), ("accountName", "string"), ("screenName", "string"), ("imgUrl", "string"),
    ("imgMiniUrl", "string"), ("text", "string"), ("date", "long"), ("retweet", "boolean"),
    ("followers", "long"), ("userId", "long"), ("verified", "boolean"), ("searchTerm", "string"),
    ("profileText", "string"), ("sentiment", "int"), ("geoEnabled", "boolean"), ("longitude", "double"),
    ("latitude", "double"), ("numFavourites", "long"), ("numRetweets", "long"), ("numTweets", "long"),
    ("profileLocation", "string"), ("profileTown", "string"), ("profileArea", "string"),
    ("profileRegion", "string"), ("profileCountry", "string"), ("profileResolvedLocation", "string"),
    ("geoAccuracy", "int"), ("lang", "string"), ("numFollowing", "int"), ("retweetId", "long"),
    ("userSince", "long"), ("inReplyTo", "long"), ("inReplyToUserId", "long"), ("quotedTweetId", "long"),
    ("quotedUserId", "long"), ("hasLinks", "boolean"), ("links", "string"), ("hasHashtags", "boolean"),
    ("hashtags", "array<string>"), ("hasMentions", "boolean"), ("mentions", "string"), ("source", "string"),
    ("retweetAccountName", "string"), ("retweetScreenName", "string"), ("retweetNumRetweets", "long"),
    ("retweetFollowers", "long"), ("tweetsPerDay", "int"), ("tweetHasImg", "boolean"), ("tweetImgId", "long"),
    ("tweetImgUrl", "string"), ("tweetExpandedImgUrl", "string"), ("retweetImgUrl", "string"),
]

# Post column <- record field, for the fields a post keeps (ts and links are derived).
FIELD_OF_COLUMN = {
    "id": "id", "text": "text", "lang": "lang", "user_id": "userId", "screen_name": "screenName",
    "account_name": "accountName", "img_url": "imgUrl", "followers": "followers", "verified": "verified",
    "profile_text": "profileText", "profile_location": "profileLocation", "in_reply_to": "inReplyTo",
    "source": "source", "has_links": "hasLinks", "has_hashtags": "hasHashtags", "hashtags": "hashtags",
    "is_retweet": "retweet", "retweet_id": "retweetId", "retweet_count": "retweetNumRetweets",
    "retweet_followers": "retweetFollowers", "retweet_screen_name": "retweetScreenName",
    "retweet_account_name": "retweetAccountName", "retweet_img_url": "retweetImgUrl",
}
_KEPT = {f for f in FIELD_OF_COLUMN.values()} | {"date", "links"}


class RecordDecodeError(ValueError):
    """A value is not exactly one record of the post schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if pos >= len(buf):
            raise RecordDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise RecordDecodeError("varint too long")
    return (result >> 1) ^ -(result & 1), pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise RecordDecodeError("bad string length")
    return buf[pos:end].decode("utf-8"), end


def decode_record(buf: bytes) -> dict:
    """Decode one headerless record; only the fields a post keeps are returned."""
    pos, out = 0, {}
    for name, typ in RECORD_FIELDS:
        if typ in ("long", "int"):
            value, pos = _read_long(buf, pos)
        elif typ == "string":
            value, pos = _read_string(buf, pos)
        elif typ == "boolean":
            if pos >= len(buf) or buf[pos] > 1:
                raise RecordDecodeError("bad boolean")
            value, pos = buf[pos] == 1, pos + 1
        elif typ == "double":
            if pos + 8 > len(buf):
                raise RecordDecodeError("truncated double")
            value, pos = struct.unpack_from("<d", buf, pos)[0], pos + 8
        else:
            items = []
            while True:
                count, pos = _read_long(buf, pos)
                if count == 0:
                    break
                if count < 0:
                    count = -count
                    _, pos = _read_long(buf, pos)
                for _ in range(count):
                    item, pos = _read_string(buf, pos)
                    items.append(item)
            value = items
        if name in _KEPT:
            out[name] = value
    if pos != len(buf):
        raise RecordDecodeError(f"{len(buf) - pos} bytes left after the record")
    return out


_OUT_SCHEMA = pa.schema([pa.field("seq", pa.int64())] + [
    pa.field(name, {"ts": pa.timestamp("us", tz="UTC")}.get(
        name, pa.list_(pa.string()) if name in ("links", "hashtags") else
        pa.bool_() if name in ("verified", "has_links", "has_hashtags", "is_retweet") else
        pa.int64() if name in ("id", "user_id", "followers", "in_reply_to", "retweet_id", "retweet_count",
                               "retweet_followers") else pa.string()))
    for name in POST_COLUMNS])


def _decoder(drop_malformed: bool):
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _decode_batch(batch, drop_malformed)
    return decode_batches


def _decode_batch(batch: pa.RecordBatch, drop_malformed: bool) -> pa.RecordBatch:
    seqs = batch.column("seq").to_pylist()
    values = batch.column("value").to_pylist()
    columns: dict[str, list] = {name: [] for name in _OUT_SCHEMA.names}
    for seq, value in zip(seqs, values):
        try:
            if value is None:
                raise RecordDecodeError(f"record {seq} is null")
            rec = decode_record(value)
        except (RecordDecodeError, UnicodeDecodeError, IndexError):
            if drop_malformed:
                continue
            raise
        columns["seq"].append(seq)
        for col, field in FIELD_OF_COLUMN.items():
            columns[col].append(rec[field])
        columns["ts"].append(rec["date"] * 1000)
        links = rec["links"]
        columns["links"].append(links.split(" ") if links else [])
    arrays = [pa.array(columns[f.name], type=f.type if f.name != "ts" else pa.int64())
              for f in _OUT_SCHEMA]
    arrays[_OUT_SCHEMA.get_field_index("ts")] = arrays[_OUT_SCHEMA.get_field_index("ts")].cast(
        pa.timestamp("us", tz="UTC"))
    return pa.RecordBatch.from_arrays(arrays, schema=_OUT_SCHEMA)


def ingest_avro_posts(raw: DataFrame, mode: str = "FAILFAST") -> DataFrame:
    """Post rows (seq, then the post record) from binary records in column ``value``.

    ``ts`` is the record's ``date`` (epoch milliseconds, UTC); ``links`` is
    its space-joined string split on single spaces (``[]`` when empty).
    ``mode`` is ``FAILFAST`` (a record that does not decode fails the job)
    or ``DROPMALFORMED`` (such records are left out).
    """
    if mode not in ("FAILFAST", "DROPMALFORMED"):
        raise ValueError("mode must be FAILFAST or DROPMALFORMED")
    spark_schema = "seq bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POST_SCHEMA)
    return raw.select("seq", "value").mapInArrow(_decoder(mode == "DROPMALFORMED"), spark_schema)
