"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The post record after ingest, before enrichment, in table order.
POST_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("ts", T.TimestampType()),
    ("text", T.StringType()),
    ("lang", T.StringType()),
    ("user_id", T.LongType()),
    ("screen_name", T.StringType()),
    ("account_name", T.StringType()),
    ("img_url", T.StringType()),
    ("followers", T.LongType()),
    ("verified", T.BooleanType()),
    ("profile_text", T.StringType()),
    ("profile_location", T.StringType()),
    ("in_reply_to", T.LongType()),
    ("source", T.StringType()),
    ("has_links", T.BooleanType()),
    ("links", T.ArrayType(T.StringType())),
    ("has_hashtags", T.BooleanType()),
    ("hashtags", T.ArrayType(T.StringType())),
    ("is_retweet", T.BooleanType()),
    ("retweet_id", T.LongType()),
    ("retweet_count", T.LongType()),
    ("retweet_followers", T.LongType()),
    ("retweet_screen_name", T.StringType()),
    ("retweet_account_name", T.StringType()),
    ("retweet_img_url", T.StringType()),
]
POST_COLUMNS = [name for name, _ in POST_FIELDS]
POST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POST_FIELDS])
STRING_POST_COLUMNS = [n for n, t in POST_FIELDS if isinstance(t, T.StringType)]

# Columns that enrichment adds: post type, resolved place, gender label.
PLACE_COLUMNS = ["location", "town", "area", "region", "country", "lat", "lon", "accuracy", "iso_code"]
ENRICHED_COLUMNS = POST_COLUMNS + ["post_type"] + PLACE_COLUMNS + ["gender"]
