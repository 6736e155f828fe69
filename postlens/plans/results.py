"""The ten windowed result tables, computed together from one post input.

``enrich_posts`` adds the post type, place and gender once; ``result_tables``
derives the ten tables from it; ``long_results`` stacks them into one
``(result, window_start, window_end, label, cnt)`` table, the form the live
jobs and the backfill append to storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import analytics, lookups, select
from postlens.operators.windows import DEFAULT_SIZE

# Result names, in the order the live jobs register them, with the column
# that labels each row and the column counted.
RESULTS: dict[str, tuple[str, str]] = {
    "hashtags": ("hashtag", "cnt"),
    "count": ("post_type", "cnt"),
    "links": ("link_url", "cnt"),
    "source": ("app", "cnt"),
    "gender": ("gender", "cnt"),
    "geo": ("location", "cnt"),
    "profile-topics": ("word", "cnt"),
    "profile-bigrams": ("bigram", "cnt"),
    "influencers": ("screen_name", "followers"),
    "retweets": ("post_id", "retweet_count"),
}


@dataclass(frozen=True)
class ResultSettings:
    """Parameters shared by the ten result tables.

    ``link_exclude`` names the feed's own status-page host, whose links are
    not counted as shared links; ``as_of`` is the reference time for the
    five-day retweet limit (``None`` means the current time).
    """

    size: str = DEFAULT_SIZE
    as_of: str | None = None
    link_exclude: str = "twitter.com/"
    top_n: int = 10


def enrich_posts(posts: DataFrame, gazetteer: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Add post_type, the resolved place columns and the gender label."""
    typed = select.classify_posts(posts)
    placed = lookups.resolve_locations(typed, gazetteer)
    return lookups.label_gender(placed, lexicons)


def result_tables(posts: DataFrame, lexicons: DataFrame, settings: ResultSettings = ResultSettings(),
                  gazetteer: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ten result tables, keyed by result name.

    ``posts`` may already be enriched (a live stream's shared table); when a
    result's enrichment column is missing it is added for that result only,
    so over a columnar archive each result reads just the columns it needs.
    """
    s = settings
    if s.as_of is None:
        raise ValueError("as_of is required for batch results")
    placed = posts if "accuracy" in posts.columns else lookups.resolve_locations(posts, _need(gazetteer))
    labelled = posts if "gender" in posts.columns else lookups.label_gender(posts, lexicons)
    return {
        "hashtags": analytics.hashtag_counts(posts, s.size),
        "count": analytics.post_type_counts(posts, s.size),
        "links": analytics.link_counts(posts, s.size, s.link_exclude),
        "source": analytics.client_app_counts(posts, s.size),
        "gender": analytics.gender_counts(labelled, s.size),
        "geo": analytics.location_counts(placed, s.size),
        "profile-topics": analytics.profile_topic_counts(posts, lexicons, s.size),
        "profile-bigrams": analytics.profile_bigram_counts(posts, lexicons, s.size),
        "influencers": analytics.top_influencers(posts, s.size, s.top_n),
        "retweets": analytics.top_retweets(posts, s.as_of, s.size, s.top_n),
    }


def _need(gazetteer: DataFrame | None) -> DataFrame:
    if gazetteer is None:
        raise ValueError("posts without place columns need a gazetteer")
    return gazetteer


def to_long(result: str, table: DataFrame) -> DataFrame:
    """One result table in the long form (result, window_start, window_end, label, cnt)."""
    label, value = RESULTS[result]
    return table.select(F.lit(result).alias("result"), "window_start", "window_end",
                        F.col(label).cast("string").alias("label"), F.col(value).cast("bigint").alias("cnt"))


def long_results(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack result tables into the long form."""
    frames = [to_long(name, df) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Data columns of each stored result table, as DDL.
_COUNT = "window_start timestamp, window_end timestamp, {label}, cnt bigint, first_ts timestamp"
RESULT_SCHEMAS = {
    "hashtags": (_COUNT.format(label="hashtag string")),
    "count": (_COUNT.format(label="post_type string")),
    "links": (_COUNT.format(label="link_url string")),
    "source": ("window_start timestamp, window_end timestamp, app string, app_url string, cnt bigint, "
                      "first_ts timestamp"),
    "gender": (_COUNT.format(label="gender string")),
    "geo": ("window_start timestamp, window_end timestamp, cnt bigint, first_ts timestamp, location string, "
                   "town string, area string, region string, country string, lat double, lon double, "
                   "accuracy int, iso_code string"),
    "profile-topics": ("window_start timestamp, window_end timestamp, word string, is_hashtag boolean, "
                              "cnt bigint, first_ts timestamp"),
    "profile-bigrams": (_COUNT.format(label="bigram string")),
    "influencers": ("window_start timestamp, window_end timestamp, rank int, followers bigint, "
                           "screen_name string, account_name string, img_url string"),
    "retweets": ("window_start timestamp, window_end timestamp, rank int, retweet_count bigint, "
                        "post_id bigint, screen_name string, account_name string, img_url string, text string, "
                        "permalink string"),
}
