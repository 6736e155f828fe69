"""How complete the tracked feed is: posts delivered against posts withheld at its rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import tumbling, window_bounds
from postlens.operators.windows import DEFAULT_SIZE
from postlens.sources.feed import parse_messages


def feed_coverage(raw: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Per window of arrival with a post or limit notice: ``delivered``, ``withheld`` and ``coverage``.

    A post counts where its id first arrives.  Notices hold a running count of withheld
    posts, so a window withholds what its greatest count adds to all counts before.

    Messages are parsed once and reduced to one row per window and post.  The running
    maximum is taken within each day, and over one row per day before that.
    """
    found = (parse_messages(raw).where("kind IN ('post', 'limit')")
             .select(tumbling("received_at", size).alias("window"),
                     F.when(F.col("kind") == "post", F.try_variant_get("msg.id", "$", "bigint")).alias("id"),
                     F.when(F.col("kind") == "limit", F.try_variant_get("msg.limit.track", "$", "bigint")).alias("track"))
             .groupBy("window", "id").agg(F.max("track").alias("track")))
    # Notices have no id, and each of their windows stands alone.
    first = F.min("window.start").over(Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("window.start"))))
    windows = (found.withColumn("new", F.col("id").isNotNull() & (F.col("window.start") == first))
               .groupBy("window").agg(F.count_if("new").alias("delivered"), F.max("track").alias("track"))
               .withColumn("day", F.date_trunc("day", F.col("window.start"))))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = windows.groupBy("day").agg(F.max("track").alias("track")).select("day", F.max("track").over(earlier).alias("days_before"))
    before = Window.partitionBy("day").orderBy("window.start").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.greatest(F.max("track").over(before), "days_before"), F.lit(0))
    counted = (windows.join(days, "day").withColumn("known", known)
               .select(*window_bounds(), "delivered", (F.greatest(F.coalesce("track", "known"), "known") - F.col("known")).alias("withheld")))
    return counted.withColumn("coverage", F.try_divide("delivered", F.col("delivered") + F.col("withheld")))
