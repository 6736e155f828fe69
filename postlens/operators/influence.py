"""Standing in the retweet network: a retweet by an influential account weighs more than one by others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.broadcast import attach_row
from postlens.session import checkpoint_dir

DAMPING = 0.85
# Greatest relative error of a score.
TOLERANCE = 5e-5
# Steps between two stored states.
STEPS = 6


def retweet_counts(posts: DataFrame) -> DataFrame:
    """How often each account (``name``) retweeted each other one (``original``), every post counted once."""
    retweets = posts.where("is_retweet and screen_name <> retweet_screen_name and screen_name <> '' and retweet_screen_name <> ''")
    return (retweets.select("id", F.col("screen_name").alias("name"), F.col("retweet_screen_name").alias("original")).distinct()
            .groupBy("name", "original").agg(F.count(F.lit(1)).alias("retweets")))


def retweet_influence(posts: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``screen_name``, ``score`` and ``retweets`` (of the account's posts) of every account in the retweet network.

    An account hands ``damping`` of its score to those it retweets, in proportion to how
    often it does; the rest, and the score of accounts that retweet nobody, goes to all
    alike.  Scores sum to 1.

    What goes to all alike only scales the scores.  So each account starts with 1 and gets
    what flows to it, step by step, and the sums are scaled in the end.  Once no account
    gets more than ``tolerance`` in a step, all later steps together add at most that share
    to any score.
    """
    checkpoint_dir(posts.sparkSession)
    counts = retweet_counts(posts).checkpoint()
    given = counts.groupBy("name").agg(F.sum("retweets").alias("given"))
    names = counts.select("name").union(counts.select("original")).distinct()
    arcs = counts.join(given, "name").select("name", F.col("original").alias("to"), (damping * F.col("retweets") / F.col("given")).alias("share"))
    # An arc to itself, without a share, carries an account's sum into the next step.
    arcs = arcs.union(names.select("name", F.col("name").alias("to"), F.lit(None).cast("double"))).checkpoint()
    state = names.select("name", F.lit(1.0).alias("total"), F.lit(1.0).alias("latest"))
    greatest = None
    while greatest is None or greatest > tolerance:
        for _ in range(STEPS):
            inflow = F.coalesce(F.sum(F.col("latest") * F.col("share")), F.lit(0.0))
            kept = F.sum(F.when(F.col("share").isNull(), F.col("total")))
            state = (state.join(arcs, "name").groupBy("to").agg((kept + inflow).alias("total"), inflow.alias("latest"))
                     .withColumnRenamed("to", "name"))
        state = state.checkpoint()
        greatest = state.agg(F.coalesce(F.max("latest"), F.lit(0.0))).first()[0]
    received = counts.groupBy(F.col("original").alias("name")).agg(F.sum("retweets").alias("retweets"))
    scored = attach_row(state.select("name", "total"), state.agg(F.sum("total").alias("everything")))
    return (scored.join(received, "name", "left")
            .select(F.col("name").alias("screen_name"), (F.col("total") / F.col("everything")).alias("score"),
                    F.coalesce("retweets", F.lit(0)).alias("retweets")))
