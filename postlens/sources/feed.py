"""The raw JSON feed: routing, post ingest, rate-limit notices, quarantine.

Every message is parsed once against one fixed status schema, then routed on the parsed fields - whatever the key
order - into posts, rate-limit notices and other messages.  All of it is
narrow, so the same functions run on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import java_trim
from postlens.schema import POST_COLUMNS

_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("profile_image_url", T.StringType()),
])
_ORIGINAL_USER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("profile_image_url", T.StringType()),
])
# The fixed status schema every feed message is read against.  ``delete`` is a
# variant, so that a member without a value still differs from no member.
STATUS_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.VariantType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("user", _USER),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
        T.StructField("urls", T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))),
    ])),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("user", _ORIGINAL_USER),
    ])),
    T.StructField("limit", T.StructType([
        T.StructField("track", T.VariantType()),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
    T.StructField("delete", T.VariantType()),
])

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# created_at as written by the feed, e.g. "Sat May 16 12:00:02 +0000 2026".
# Spark reads no weekdays, so the pattern checks that part.
CREATED_AT = r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) \w{3} \d\d \d\d:\d\d:\d\d \+0000 \d{4}\z"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _is_number(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))


def parse_messages(raw: DataFrame, value: str = "value") -> DataFrame:
    """Add ``msg`` (the parsed status struct) and ``kind`` ('post', 'limit' or 'other').

    A message is read as the only element of a JSON array, so that anything after
    its object makes it unreadable.  The explode of one value makes Spark
    parse each message once, however often the columns below are used.
    """
    elements = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), T.ArrayType(STATUS_SCHEMA), _STRICT)
    parsed = raw.select("*", F.explode(F.array(elements)).alias("__elements"))
    parsed = parsed.withColumn("msg", F.when(F.size("__elements") == 1, F.get("__elements", F.lit(0)))).drop("__elements")
    m = F.col("msg")
    is_post = m["created_at"].isNotNull() & _is_number(m["id"]) & m["user"].isNotNull()
    is_limit = (_is_number(m["limit"]["track"])
                & F.coalesce(m["limit"]["timestamp_ms"].rlike(r"\A[0-9]+\z"), F.lit(False)))
    return parsed.withColumn("kind", F.when(is_post, "post").when(is_limit, "limit").otherwise("other"))


def route_messages(raw: DataFrame) -> DataFrame:
    """Label each message post, limit or other (every input row kept)."""
    return parse_messages(raw)


def created_at_ts(created_at: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss +0000 yyyy`` (UTC); null when it does not parse."""
    return F.when(created_at.rlike(CREATED_AT),
                  F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(CREATED_AT_FORMAT)))


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _n(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def status_to_post(m: Column) -> list[Column]:
    """Post-record columns (in table order) from a parsed status struct."""
    rs, user, ents = m["retweeted_status"], m["user"], m["entities"]
    is_rt = rs.isNotNull()
    links = F.coalesce(F.transform(ents["urls"], lambda u: u["expanded_url"]), F.array().cast("array<string>"))
    tags = F.coalesce(F.transform(ents["hashtags"], lambda h: h["text"]), F.array().cast("array<string>"))
    columns = {
        "id": F.try_variant_get(m["id"], "$", "bigint"),
        "ts": created_at_ts(m["created_at"]),
        "text": _s(F.when(is_rt, rs["text"]).otherwise(m["text"])),
        "lang": _s(m["lang"]),
        "user_id": _n(user["id"]),
        "screen_name": _s(user["screen_name"]),
        "account_name": _s(user["name"]),
        "img_url": _s(user["profile_image_url"]),
        "followers": _n(user["followers_count"]),
        "verified": F.coalesce(user["verified"], F.lit(False)),
        "profile_text": _s(user["description"]),
        "profile_location": _s(user["location"]),
        "in_reply_to": F.coalesce(m["in_reply_to_status_id"], F.lit(-1).cast("bigint")),
        "source": _s(m["source"]),
        "has_links": F.size(links) > 0,
        "links": links,
        "has_hashtags": F.size(tags) > 0,
        "hashtags": tags,
        "is_retweet": is_rt,
        "retweet_id": F.when(is_rt, _n(rs["id"])).otherwise(F.lit(0).cast("bigint")),
        "retweet_count": F.when(is_rt, _n(rs["retweet_count"])).otherwise(F.lit(0).cast("bigint")),
        "retweet_followers": F.when(is_rt, _n(rs["user"]["followers_count"])).otherwise(F.lit(0).cast("bigint")),
        "retweet_screen_name": F.when(is_rt, _s(rs["user"]["screen_name"])).otherwise(F.lit("")),
        "retweet_account_name": F.when(is_rt, _s(rs["user"]["name"])).otherwise(F.lit("")),
        "retweet_img_url": F.when(is_rt, _s(rs["user"]["profile_image_url"])).otherwise(F.lit("")),
    }
    return [columns[c].alias(c) for c in POST_COLUMNS]


def ingest_json_posts(raw: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Post rows (``keep`` columns, then the post record) from messages routed 'post'.

    A redelivered message gives another equal row; a post whose created_at
    does not parse is dropped (and quarantined by ``malformed_feed_messages``).
    """
    posts = parse_messages(raw).where(F.col("kind") == "post")
    return posts.select(*keep, *status_to_post(F.col("msg"))).where(F.col("ts").isNotNull())


def limit_notices(raw: DataFrame) -> DataFrame:
    """Rate-limit notices: seq, limited (posts withheld so far) and ts."""
    notices = parse_messages(raw).where(F.col("kind") == "limit")
    return notices.select(
        "seq",
        F.try_variant_get("msg.limit.track", "$", "bigint").alias("limited"),
        F.timestamp_millis(F.col("msg.limit.timestamp_ms").try_cast("bigint")).alias("ts"),
    )


def deleted_posts(raw: DataFrame) -> DataFrame:
    """Ids of posts that the feed reports deleted (``id``), as often as it does."""
    status_id = F.try_variant_get("msg.delete", "$.status.id", "variant")
    return (parse_messages(raw).where(_is_number(status_id))
            .select(F.try_variant_get("msg.delete", "$.status.id", "bigint").alias("id")).where("id is not null"))


def _unreadable(m: Column) -> Column:
    """Whether a parsed, non-blank message is no post, limit or delete notice, or a post whose time does not parse."""
    bad_post = (F.col("kind") == "post") & created_at_ts(m["created_at"]).isNull()
    other = (F.col("kind") == "other") & ~F.coalesce(m["delete"].isNotNull(), F.lit(False))
    return bad_post | (other & (java_trim(F.col("value")) != ""))


def malformed_feed_messages(raw: DataFrame) -> DataFrame:
    """Quarantine: non-blank messages that are no post, limit or delete notice, and posts whose time does not parse."""
    return parse_messages(raw).where(_unreadable(F.col("msg"))).select("seq", "value")


def posts_and_unreadable(raw: DataFrame) -> DataFrame:
    """The rows of ``ingest_json_posts`` and of the quarantine in one pass.

    ``unreadable`` holds a quarantined message as received, and is null for a post.
    """
    m = F.col("msg")
    parsed = parse_messages(raw).withColumn("unreadable", F.when(_unreadable(m), F.col("value")))
    rows = parsed.where((F.col("kind") == "post") | F.col("unreadable").isNotNull())
    return rows.select("seq", *status_to_post(m), "unreadable")
