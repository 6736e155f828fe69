"""Batch jobs over a folder of stored tables, one function per job.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``: ``post_archive`` (flattened posts), ``feed_messages``
(raw JSON feed lines), ``avro_records`` (binary post records),
``gazetteer_lines``, ``lexicon_lines`` and ``track_rules``.  Each returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import in_utc_days
from postlens.operators import analytics, coverage, influence, lookups, select, text, windows
from postlens.operators import rules as rule_ops
from postlens.operators import spread as spread_ops
from postlens.plans import results, rollups
from postlens.plans.results import ResultSettings
from postlens.session import shared_path
from postlens.sources import feed, lookups as lookup_sources
from postlens.sources.archive import read_post_archive, read_table, spread

# The captured feed's own status-page host: links back to it are not counted
# as shared links.
FEED_OWN_HOST = "pebble.example/"
# Reference time for the five-day retweet limit when replaying the archive.
ARCHIVE_AS_OF = "2026-05-21T14:00:00Z"
ARCHIVE_SETTINGS = ResultSettings(as_of=ARCHIVE_AS_OF, link_exclude=FEED_OWN_HOST)


# --- inputs ------------------------------------------------------------------

def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_post_archive(spark, data_dir)


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_sources.load_gazetteer(read_table(spark, data_dir, "gazetteer_lines"))


def lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_sources.load_lexicons(read_table(spark, data_dir, "lexicon_lines"))


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place lookup table, one row per (priority, alias)."""
    return gazetteer(spark, data_dir)


def load_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and name lookup table, one row per (lexicon, term)."""
    return lexicons(spark, data_dir)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_rules")


# --- selections ----------------------------------------------------------------

def track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.track_terms(posts(spark, data_dir), lookup_sources.tracked_terms(_rules(spark, data_dir)))


def follow_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.follow_users(posts(spark, data_dir), lookup_sources.followed_users(_rules(spark, data_dir)))


def filter_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.filter_languages(posts(spark, data_dir), lookup_sources.tracked_languages(_rules(spark, data_dir)))


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    return select.tracked_posts(posts(spark, data_dir), lookup_sources.tracked_terms(rules),
                                lookup_sources.followed_users(rules), lookup_sources.tracked_languages(rules))


def tracking_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    return rule_ops.tracking_rule_report(posts(spark, data_dir), lookup_sources.tracked_terms(rules),
                                         lookup_sources.followed_users(rules), lookup_sources.tracked_languages(rules))


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.classify_posts(posts(spark, data_dir)).select("id", "ts", "post_type")


def attribute_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.attribute_authors(posts(spark, data_dir))


def recent_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.recent_retweets(posts(spark, data_dir), ARCHIVE_AS_OF)


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.explode_hashtags(posts(spark, data_dir))


def external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.external_links(posts(spark, data_dir), FEED_OWN_HOST)


def client_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return select.client_apps(posts(spark, data_dir))


# --- text ----------------------------------------------------------------------

def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.normalized_tokens(posts(spark, data_dir), "text")


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.content_words(posts(spark, data_dir), lexicons(spark, data_dir), "profile_text", "profile")


def text_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.text_bigrams(posts(spark, data_dir), lexicons(spark, data_dir), "text")


def profile_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.profile_bigrams(posts(spark, data_dir), lexicons(spark, data_dir), "profile_text")


# --- lookups -------------------------------------------------------------------

def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = lookups.resolve_locations(posts(spark, data_dir).select("id", "profile_location"),
                                         gazetteer(spark, data_dir))
    return resolved.select("id", *lookups.PLACE_FIELDS)


def label_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = lookups.label_gender(posts(spark, data_dir).select("id", "account_name"), lexicons(spark, data_dir))
    return labelled.select("id", "gender")


# --- windows, state, top-n -----------------------------------------------------

def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = select.attribute_authors(posts(spark, data_dir))
    return windows.first_seen(authors, "screen_name", ("account_name", "img_url", "followers"))


def latest_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_bios(posts(spark, data_dir))


def windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per window and language (null and '' are one key), min_count 1."""
    return windows.windowed_counts(posts(spark, data_dir), F.col("lang"), key_name="key")


def top_n_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_posters(posts(spark, data_dir), n=10, score="followers")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hashtag_counts(posts(spark, data_dir))


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.post_type_counts(posts(spark, data_dir))


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.link_counts(posts(spark, data_dir), exclude=FEED_OWN_HOST)


def client_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.client_app_counts(posts(spark, data_dir))


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = lookups.label_gender(posts(spark, data_dir).select("id", "ts", "account_name"),
                                    lexicons(spark, data_dir))
    return analytics.gender_counts(labelled)


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    placed = lookups.resolve_locations(posts(spark, data_dir).select("id", "ts", "profile_location"),
                                       gazetteer(spark, data_dir))
    return analytics.location_counts(placed)


def profile_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.profile_topic_counts(posts(spark, data_dir), lexicons(spark, data_dir))


def profile_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.profile_bigram_counts(posts(spark, data_dir), lexicons(spark, data_dir))


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_influencers(posts(spark, data_dir))


def top_influencers_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_influencers_fresh(posts(spark, data_dir))


def top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_retweets(posts(spark, data_dir), ARCHIVE_AS_OF)


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_trending_hashtags(posts(spark, data_dir))


def approx_unique_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_unique_authors(posts(spark, data_dir))


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence.retweet_influence(posts(spark, data_dir))


def retweet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_ops.retweet_spread(posts(spark, data_dir))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_ops.related_hashtags(posts(spark, data_dir))


# --- dashboard rollups ---------------------------------------------------------

def _stored(spark: SparkSession, result: DataFrame) -> DataFrame:
    """A result table written once to the shared checkpoint folder and read back.

    The nested leaderboards read their input more than once (the level-one
    winners, then the paths below them); they then reread this small stored
    table, as they do in production, instead of recomputing the top-n (two
    aggregations and a join over the archive) for each read.
    """
    path = shared_path(spark, "postlens-runs", f"result-{uuid.uuid4().hex[:12]}")
    result.write.parquet(path)
    return spark.read.parquet(path)


def total_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.total_posts(post_type_counts(spark, data_dir))


def post_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.post_type_breakdown(post_type_counts(spark, data_dir))


def post_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.post_timeline(post_type_counts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_hashtags(hashtag_counts(spark, data_dir))


def hashtag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hashtag_timeline(hashtag_counts(spark, data_dir))


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_links(link_counts(spark, data_dir))


def top_client_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_client_apps(client_app_counts(spark, data_dir))


def gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.gender_breakdown(gender_counts(spark, data_dir))


def top_profile_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_profile_hashtags(profile_topic_counts(spark, data_dir))


def top_profile_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_profile_topics(profile_topic_counts(spark, data_dir))


def top_profile_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_profile_bigrams(profile_bigram_counts(spark, data_dir))


def influencer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.influencer_leaderboard(_stored(spark, top_influencers(spark, data_dir)))


def retweet_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.retweet_leaderboard(_stored(spark, top_retweets(spark, data_dir)))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.region_totals(location_counts(spark, data_dir))


# --- whole result sets -----------------------------------------------------------



def archive_results(spark: SparkSession, data_dir: str, settings: ResultSettings = ARCHIVE_SETTINGS,
                    start: str | None = None, end: str | None = None) -> dict[str, DataFrame]:
    """The ten result tables over the whole archive, or for the UTC dates that ``[start, end)`` touches.

    Only the two top-n tables read older posts then, for the first values of each key.

    Each result scans only the archive columns it needs (the archive is
    columnar) and adds only its own enrichment; copying the enriched posts
    once would write every column, long texts included, before ten reads.
    """
    every = posts(spark, data_dir)
    tables = results.result_tables(in_utc_days(every, start, end, margin=settings.size), lexicons(spark, data_dir),
                                   settings, gazetteer(spark, data_dir))
    return tables | {
        "influencers": analytics.top_influencers(every, settings.size, settings.top_n),
        "retweets": analytics.top_retweets(every, settings.as_of, settings.size, settings.top_n),
    }


# --- raw feed ingest -------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_messages"))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.route_messages(_feed(spark, data_dir)).select("seq", "kind")


def ingest_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.ingest_json_posts(_feed(spark, data_dir))


def limit_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.limit_notices(_feed(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.feed_coverage(_feed(spark, data_dir))


def malformed_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.malformed_feed_messages(_feed(spark, data_dir))


def ingest_avro_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    from postlens.sources import avro
    return avro.ingest_avro_posts(spread(read_table(spark, data_dir, "avro_records")))
