"""Dashboard rollups over the result tables.

Each panel reads one result table, optionally restricted to windows whose
``window_start`` lies in ``[start, end)``, and aggregates again: totals per
label, shares, two-minute timelines and nested leaderboards.  Result tables
are small (thresholded per window), and every top-n ends in a bounded
``orderBy(...).limit(n)`` or a rank filter, never a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.broadcast import attach_row


def in_range(df: DataFrame, start: str | None = None, end: str | None = None, col: str = "window_start") -> DataFrame:
    """Rows with ``col`` in ``[start, end)``; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(col) >= F.to_timestamp(F.lit(start)))
    if end is not None:
        df = df.where(F.col(col) < F.to_timestamp(F.lit(end)))
    return df


def top_terms(df: DataFrame, label: str, n: int, share: bool = False, value: str = "cnt") -> DataFrame:
    """Sum ``value`` per ``label``; keep the n largest totals, ties by label ascending.

    Output: label, total[, share], rank.  ``share`` divides by the total over
    all labels in the input, not only the kept ones.  The top n is a
    ``TakeOrderedAndProject`` (per-task top n, then a merge of n rows per
    task), so no task ever holds every label.
    """
    totals = df.groupBy(label).agg(F.sum(value).cast("bigint").alias("total"))
    order = [F.col("total").desc(), F.col(label)]
    top = totals.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    cols = [label, "total"]
    if share:
        grand = totals.agg(F.sum("total").alias("__grand"))
        ranked = attach_row(ranked, grand)
        cols.append((F.col("total") / F.col("__grand")).alias("share"))
    return ranked.select(*cols, F.col("rank").cast("int").alias("rank"))


def total_posts(post_type_counts: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row: the sum of all counts (0 when there are none)."""
    return (in_range(post_type_counts, start, end)
            .agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total")))


def post_type_breakdown(post_type_counts: DataFrame, n: int = 5, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Total and share per post type."""
    return top_terms(in_range(post_type_counts, start, end), "post_type", n, share=True)


def _buckets(df: DataFrame, bucket: str) -> DataFrame:
    b = F.window("window_start", bucket)
    return df.withColumn("bucket_start", b.start).withColumn("bucket_end", b.end)


def post_timeline(post_type_counts: DataFrame, bucket: str = "2 minutes", start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Posts per bucket (by window_start) with a per-minute rate; the last, partial bucket is left out."""
    per_bucket = (_buckets(in_range(post_type_counts, start, end), bucket)
                  .groupBy("bucket_start", "bucket_end").agg(F.sum("cnt").cast("bigint").alias("total")))
    last = per_bucket.agg(F.max("bucket_start").alias("__last"))
    minutes = (F.unix_seconds("bucket_end") - F.unix_seconds("bucket_start")) / F.lit(60.0)
    return (attach_row(per_bucket, last).where(F.col("bucket_start") < F.col("__last"))
            .select("bucket_start", "bucket_end", "total",
                    (F.col("total") / minutes).alias("per_minute")))


def top_hashtags(hashtag_counts: DataFrame, n: int = 30, start: str | None = None, end: str | None = None,
                 fold_case: bool = False) -> DataFrame:
    """Most used hashtags by stored spelling (``fold_case`` groups spellings ignoring case)."""
    df = in_range(hashtag_counts, start, end)
    if fold_case:
        df = df.withColumn("hashtag", F.lower("hashtag"))
    return top_terms(df, "hashtag", n)


def hashtag_timeline(hashtag_counts: DataFrame, n: int = 15, bucket: str = "2 minutes",
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """One summed series per bucket for each of the n hashtags with the largest totals."""
    df = in_range(hashtag_counts, start, end)
    leaders = top_terms(df, "hashtag", n).select("hashtag")
    # At most n rows by construction, so the broadcast is bounded.
    series = df.join(F.broadcast(leaders), "hashtag", "left_semi")
    return (_buckets(series, bucket).groupBy("bucket_start", "hashtag")
            .agg(F.sum("cnt").cast("bigint").alias("total")))


def top_links(link_counts: DataFrame, n: int = 20, start: str | None = None, end: str | None = None) -> DataFrame:
    return top_terms(in_range(link_counts, start, end), "link_url", n)


def top_client_apps(client_app_counts: DataFrame, n: int = 10, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    return top_terms(in_range(client_app_counts, start, end), "app", n, share=True)


def gender_breakdown(gender_counts: DataFrame, n: int = 5, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    return top_terms(in_range(gender_counts, start, end), "gender", n, share=True)


def top_profile_hashtags(profile_topic_counts: DataFrame, n: int = 15, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    return top_terms(in_range(profile_topic_counts, start, end).where(F.col("is_hashtag")), "word", n)


def top_profile_topics(profile_topic_counts: DataFrame, n: int = 20, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Most common plain bio words; hashtags are excluded."""
    return top_terms(in_range(profile_topic_counts, start, end).where(~F.col("is_hashtag")), "word", n)


def top_profile_bigrams(profile_bigram_counts: DataFrame, n: int = 15, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    return top_terms(in_range(profile_bigram_counts, start, end), "bigram", n)


def nested_top(df: DataFrame, levels: Sequence[str], metric: str, agg: str, n: int,
               score_name: str) -> DataFrame:
    """Nested top-n: at each level keep the n best values within each kept parent path.

    Each level's score (``agg`` of ``metric``: max or avg) is computed over
    all input rows of its path; ties go to the value ascending.  One output
    row per kept full path, with the last level's score.

    The input is first reduced to one row per full path (sum and count, or
    max).  Each level's scores are aggregated from those rows, and every task
    keeps the n best values of a parent before they are shuffled, so a parent
    that most rows share, such as a default image, never comes to one task in
    full.  The kept paths of a level are those that extend a kept parent.
    """
    if agg == "avg":
        paths = df.groupBy(*levels).agg(F.sum(metric).alias("__s"), F.count(metric).alias("__c"))
        score = F.sum("__s") / F.sum("__c")
    elif agg == "max":
        paths = df.groupBy(*levels).agg(F.max(metric).alias("__s"))
        score = F.max("__s")
    else:
        raise ValueError("agg must be 'max' or 'avg'")
    order = [F.col(score_name).desc(), F.col("own")]
    kept = (paths.where(F.col(levels[0]).isNotNull()).groupBy(F.col(levels[0]).alias("own")).agg(score.alias(score_name))
            .orderBy(*order).limit(n).withColumnRenamed("own", levels[0]))
    for depth in range(2, len(levels) + 1):
        above = levels[:depth - 1]
        scored = paths.groupBy(*above, F.col(levels[depth - 1]).alias("own")).agg(score.alias(score_name))
        best = (scored.withColumn("__rank", F.row_number().over(Window.partitionBy(*above).orderBy(*order)))
                .where(F.col("__rank") <= n).withColumnRenamed("own", levels[depth - 1]))
        parents = kept.select(*[F.col(c).alias(f"__{c}") for c in above])
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in above]
        kept = best.join(parents, same, "left_semi")
    return kept.select(*levels, score_name)


def influencer_leaderboard(top_influencers: DataFrame, n: int = 10, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Nested top n by max followers: image, then account name, then screen name."""
    out = nested_top(in_range(top_influencers, start, end), ["img_url", "account_name", "screen_name"],
                     "followers", "max", n, "followers")
    return out.withColumn("followers", F.col("followers").cast("bigint"))


def retweet_leaderboard(top_retweets: DataFrame, n: int = 20, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Nested top n by average retweet count: image, account, screen name, text, link."""
    return nested_top(in_range(top_retweets, start, end),
                      ["img_url", "account_name", "screen_name", "text", "permalink"],
                      "retweet_count", "avg", n, "avg_retweet_count")


def region_totals(location_counts: DataFrame, country: str = "UK", min_accuracy: int = 3, n: int = 300,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Posts per subdivision code of one country, for places resolved to an area or a town."""
    df = in_range(location_counts, start, end).where((F.col("country") == country)
                                                     & (F.col("accuracy") >= min_accuracy))
    return top_terms(df, "iso_code", n).select("iso_code", "total")


__all__ = [
    "gender_breakdown", "hashtag_timeline", "in_range", "influencer_leaderboard", "nested_top",
    "post_timeline", "post_type_breakdown", "region_totals", "retweet_leaderboard", "top_client_apps",
    "top_hashtags", "top_links", "top_profile_bigrams", "top_profile_hashtags", "top_profile_topics",
    "top_terms", "total_posts",
]
