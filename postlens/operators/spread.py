"""How retweeted posts spread, and which hashtags go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.broadcast import attach_row


def retweet_spread(posts: DataFrame) -> DataFrame:
    """Per retweeted post (``post_id``): ``retweets``, ``accounts``, ``reach``, ``first_ts``, ``half_ts`` and ``last_ts``.

    Each retweet counts once, whatever its age.  ``reach`` adds up the accounts' greatest
    follower counts, and by ``half_ts`` half of the retweets were made.  A viral post is
    reduced to its accounts, and to its distinct times, before one task sees it.
    """
    once = posts.where("is_retweet").select("id", F.col("retweet_id").alias("post_id"), "user_id", "followers", "ts").dropDuplicates(["id"])
    accounts = (once.groupBy("post_id", "user_id").agg(F.max("followers").alias("followers"))
                .groupBy("post_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum("followers").alias("reach")))
    whole = Window.partitionBy("post_id")
    times = (once.groupBy("post_id", "ts").agg(F.count(F.lit(1)).alias("n"))
             .select("post_id", "ts", "n", F.sum("n").over(whole.orderBy("ts")).alias("so_far"), F.sum("n").over(whole).alias("every")))
    half = F.min(F.when(2 * F.col("so_far") >= F.col("every"), F.col("ts"))).alias("half_ts")
    made = times.groupBy("post_id").agg(F.sum("n").alias("retweets"), F.min("ts").alias("first_ts"), half, F.max("ts").alias("last_ts"))
    return made.join(accounts, "post_id").select("post_id", "retweets", "accounts", "reach", "first_ts", "half_ts", "last_ts")


def related_hashtags(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Pairs of hashtags found together in ``min_posts`` posts, with ``lift``: how much more often than by chance.

    Case and repeats within a post don't matter, and each post counts once.  ``tag_a`` is the
    lesser of the two, ``posts_a`` and ``posts_b`` are the posts with each tag.
    """
    tags = F.array_distinct(F.transform(F.filter("hashtags", lambda tag: tag.isNotNull() & (tag != "")), F.lower))
    tagged = (posts.where("has_hashtags").select("id", "hashtags").dropDuplicates(["id"])
              .select(F.array_sort(tags).alias("tags")).where("size(tags) > 0"))
    single = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    later = F.transform("tags", lambda tag, at: F.transform(F.slice("tags", at + 2, F.size("tags")), lambda other: F.struct(
        tag.alias("tag_a"), other.alias("tag_b"))))
    pairs = (tagged.where("size(tags) > 1").select(F.inline(F.flatten(later))).groupBy("tag_a", "tag_b")
             .agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts))
    counted = (pairs.join(single.toDF("tag_a", "posts_a"), "tag_a").join(single.toDF("tag_b", "posts_b"), "tag_b")
               .select("tag_a", "tag_b", "posts", "posts_a", "posts_b"))
    lift = F.col("posts") * F.col("every").cast("double") / (F.col("posts_a") * F.col("posts_b"))
    return attach_row(counted, tagged.agg(F.count(F.lit(1)).alias("every"))).withColumn("lift", lift).drop("every")
