"""What each tracking rule brings in, and what would be lost without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import select


def tracking_rule_report(posts: DataFrame, terms: DataFrame, users: DataFrame, langs: DataFrame) -> DataFrame:
    """Per term and followed account: ``posts`` that match it, ``only_posts`` that no other rule matches, and their ``authors``.

    Posts are those in the listed languages, each id once.  A rule that matches nothing has zeros.
    """
    listed = posts if langs.isEmpty() else select.filter_languages(posts, langs)
    once = listed.select("id", "user_id", "text").dropDuplicates(["id"])
    by_term = select.matching_terms(once, terms, "id").join(once.select("id", "user_id"), "id").select("id", "user_id", F.lit("term").alias("kind"), F.col("term").alias("value"))
    by_user = once.join(users, "user_id").select("id", "user_id", F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("value"))
    matches = by_term.union(by_user)
    alone = matches.groupBy("id").agg(F.count(F.lit(1)).alias("rules"))
    counted = (matches.join(alone, "id").groupBy("kind", "value")
               .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("rules") == 1).alias("only_posts"), F.countDistinct("user_id").alias("authors")))
    rules = (terms.select(F.lit("term").alias("kind"), F.col("term").alias("value"))
             .union(users.select(F.lit("user"), F.col("user_id").cast("string"))))
    return rules.join(counted, ["kind", "value"], "left").na.fill(0).select("kind", "value", "posts", "only_posts", "authors")
