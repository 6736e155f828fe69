"""The windowed result tables: counts per window for each analytic, and top-n.

Each function takes posts (already enriched where it needs place, type or
gender columns) and returns one result table.  Window size defaults to 60
seconds, epoch-aligned and half-open on the post's event time ``ts``.
"first" means least (ts, id[, array position]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators import select, text
from postlens.operators.windows import (
    DEFAULT_SIZE,
    latest_per_window,
    top_n_per_window,
    windowed_counts,
    with_window,
)
from postlens.functions import keep_rows, tumbling, window_bounds


def hashtag_counts(posts: DataFrame, size: str = DEFAULT_SIZE, min_count: int = 2) -> DataFrame:
    """Hashtag occurrences per window, grouped ignoring case, labelled with the first spelling."""
    occ = select.explode_hashtags(posts)
    return windowed_counts(occ, F.lower("hashtag"), size, min_count, key_name="__tag",
                           carry={"hashtag": "hashtag"}, order=("ts", "id", "pos")).drop("__tag")


def post_type_counts(posts: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Posts per window and post type; no threshold."""
    typed = posts if "post_type" in posts.columns else select.classify_posts(posts)
    return windowed_counts(typed, "post_type", size, key_name="post_type")


def link_counts(posts: DataFrame, size: str = DEFAULT_SIZE, exclude: str = "twitter.com/",
                min_count: int = 2) -> DataFrame:
    """External links per window by exact URL, kept when shared at least ``min_count`` times."""
    return windowed_counts(select.external_links(posts, exclude), "link_url", size, min_count, key_name="link_url")


def client_app_counts(posts: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Posts per window and posting app, with the app URL of the first post."""
    return windowed_counts(select.client_apps(posts), "app", size, key_name="app",
                           carry={"app_url": "app_url"})


def gender_counts(posts: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Posts per window and non-empty gender label (posts, not people)."""
    return windowed_counts(keep_rows(posts, F.col("gender") != ""), "gender", size, key_name="gender")


def location_counts(posts: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Posts per window and resolved place label, with the first post's place fields."""
    placed = keep_rows(posts, F.col("accuracy") > 0)
    carry = {c: c for c in ("town", "area", "region", "country", "lat", "lon", "accuracy", "iso_code")}
    out = windowed_counts(placed, "location", size, key_name="location", carry=carry)
    return out.select("window_start", "window_end", "cnt", "first_ts", "location", *carry)


def profile_topic_counts(posts: DataFrame, lexicons: DataFrame, size: str = DEFAULT_SIZE,
                         min_count: int = 2) -> DataFrame:
    """Bio words of unverified posters per window, once per post and occurrence."""
    eligible = keep_rows(posts, ~F.col("verified") & (F.col("profile_text") != ""))
    words = text.content_word_rows(eligible, lexicons, "profile_text", "profile", keep=("id", "ts"))
    out = windowed_counts(words, "word", size, min_count, key_name="word")
    return out.select("window_start", "window_end", "word", F.col("word").startswith("#").alias("is_hashtag"),
                      "cnt", "first_ts")


def profile_bigram_counts(posts: DataFrame, lexicons: DataFrame, size: str = DEFAULT_SIZE,
                          min_count: int = 2) -> DataFrame:
    """Bio phrases per window from each unverified user's latest bio in that window."""
    eligible = keep_rows(posts, ~F.col("verified") & (F.length("profile_text") > 1))
    latest = latest_per_window(eligible, "user_id", size, cols=("id", "ts", "profile_text"))
    phrases = text.profile_bigrams(latest, lexicons, "profile_text", keep=("window_start", "window_end", "ts"))
    return (phrases.groupBy("window_start", "window_end", "bigram")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("first_ts"))
            .where(F.col("cnt") >= min_count)
            .select("window_start", "window_end", "bigram", "cnt", "first_ts"))


def latest_bios(posts: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Each author's latest post per window: id, ts and profile_text."""
    return latest_per_window(posts, "user_id", size, cols=("id", "ts", "profile_text"))


# --- top-n --------------------------------------------------------------------

INFLUENCER_FIELDS = ("account_name", "img_url", "followers")
RETWEET_FIELDS = ("retweet_count", "screen_name", "account_name", "img_url", "text", "permalink")


def _with_first_values(rows: DataFrame, key: str, fields: tuple[str, ...], size: str, first: DataFrame | None) -> DataFrame:
    """Per window and key, the (ts, id) of the key's latest row, and the values first seen for the key.

    The rows are read once and reduced to one per window and key, from which the key's
    first values are taken.  ``first`` gives them instead where they are stored.
    """
    latest = F.max(F.struct("ts", "id")).alias("last")
    by_window = rows.groupBy(tumbling("ts", size).alias("window"), key)
    if first is not None:
        return by_window.agg(latest).select(*window_bounds(), key, "last.*").join(first, key)
    earliest = F.min_by(F.struct(*fields), F.struct("ts", "id")).alias("values")
    found = by_window.agg(latest, F.min(F.struct("ts", "id")).alias("since"), earliest)
    over_all = F.min_by("values", "since").over(Window.partitionBy(key))
    return (found.select(*window_bounds(), key, "last.*", over_all.alias("first"))
            .select("window_start", "window_end", key, "ts", "id", "first.*"))


def top_influencers(posts: DataFrame, size: str = DEFAULT_SIZE, n: int = 10, first: DataFrame | None = None) -> DataFrame:
    """The n credited authors with the most followers per window, on first-seen author values.

    ``first`` may give these values by ``screen_name``, for posts that begin later than the feed.
    """
    candidates = _with_first_values(select.attribute_authors(posts), "screen_name", INFLUENCER_FIELDS, size, first)
    return top_n_per_window(candidates, "followers", n, cols=("screen_name", "account_name", "img_url"))


def top_influencers_fresh(posts: DataFrame, size: str = DEFAULT_SIZE, n: int = 10) -> DataFrame:
    """Top n authors per window ranked on each author's latest values inside the window."""
    authors = select.attribute_authors(posts)
    latest = latest_per_window(authors, "screen_name", size,
                               cols=("ts", "id", "account_name", "img_url", "followers"))
    return top_n_per_window(latest, "followers", n, cols=("screen_name", "account_name", "img_url"))


def top_retweets(posts: DataFrame, as_of: str | None, size: str = DEFAULT_SIZE, n: int = 10,
                 max_age: str | None = "5 days", first: DataFrame | None = None) -> DataFrame:
    """The n originals with the highest carried retweet count per window, on first-seen values.

    ``first`` may give these values by ``post_id``, for posts that begin later than the feed.
    """
    candidates = _with_first_values(select.recent_retweets(posts, as_of, max_age), "post_id", RETWEET_FIELDS, size, first)
    return top_n_per_window(candidates, "retweet_count", n,
                            cols=("post_id", "screen_name", "account_name", "img_url", "text", "permalink"))


def top_posters(posts: DataFrame, size: str = DEFAULT_SIZE, n: int = 10, score: str = "followers") -> DataFrame:
    """Generic top-n per window over posts with their own screen_name and score."""
    windowed = with_window(posts.select("id", "ts", "screen_name", score), size)
    return top_n_per_window(windowed, score, n, cols=("screen_name",))


# --- approximate --------------------------------------------------------------

def approx_trending_hashtags(posts: DataFrame, size: str = "1 hour", n: int = 10,
                             max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate top-n lower-cased hashtags per window with a mergeable frequent-items sketch.

    Each task keeps a bounded sketch per window (``max_items_tracked``
    counters) and sketches merge after the shuffle, so memory does not grow
    with the number of distinct tags.  The count error is at most about
    3.5 / max_items_tracked of the window's occurrences.
    """
    occ = select.explode_hashtags(posts).select("ts", F.lower("hashtag").alias("tag"))
    top = (occ.groupBy(tumbling("ts", size).alias("window"))
           .agg(F.expr(f"approx_top_k(tag, {int(n)}, {int(max_items_tracked)})").alias("top")))
    return (top.select(*window_bounds(), F.posexplode("top").alias("pos", "item"))
            .select("window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("item.item").alias("tag"), F.col("item.count").cast("double").alias("est_cnt")))


def approx_unique_authors(posts: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct posting accounts per window (HyperLogLog++, relative error ``rsd``)."""
    return (posts.groupBy(tumbling("ts", size).alias("window"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("authors"))
            .select(*window_bounds(), "authors"))
