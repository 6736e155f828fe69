"""Result rows as search-index JSON documents, in the dashboard's field names.

Tables keep Unicode labels; only the exported documents of the hashtag,
post-type, link, gender, bio-word and bio-phrase results drop non-ASCII
characters from their label (so two labels may export equal, or empty).
``timestamp`` is epoch milliseconds: the first post's time for counts, the
window start for the top-n results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_only(c: Column) -> Column:
    """Remove every non-ASCII character."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def _label(c: str, strip: bool) -> Column:
    return ascii_only(F.col(c)) if strip else F.col(c)


def _fields(result: str, strip: bool) -> list[Column]:
    ts_first = F.unix_millis("first_ts").alias("timestamp")
    ts_window = F.unix_millis("window_start").alias("timestamp")
    if result == "hashtags":
        return [_label("hashtag", strip).alias("hashtag"), F.col("cnt"), ts_first]
    if result == "count":
        return [_label("post_type", strip).alias("tweetType"), F.col("cnt"), ts_first]
    if result == "links":
        return [_label("link_url", strip).alias("linkUrl"), F.col("cnt"), ts_first]
    if result == "source":
        return [F.col("app").alias("source"), F.col("app_url").alias("sourceUrl"), F.col("cnt"), ts_first]
    if result == "gender":
        return [_label("gender", strip).alias("gender"), F.col("cnt"), ts_first]
    if result == "geo":
        point = F.when(F.col("lat").isNotNull(), F.concat_ws(",", F.col("lat").cast("decimal(12,7)").cast("string"),
                                                              F.col("lon").cast("decimal(12,7)").cast("string")))
        return [F.col("location"), F.col("town"), F.col("area"), F.col("region"), F.col("country"),
                point.alias("locationGeo"), F.col("accuracy"), F.col("iso_code").alias("iso31662"),
                F.col("cnt").alias("count"), ts_first]
    if result == "profile-topics":
        return [_label("word", strip).alias("word"), F.col("is_hashtag").alias("isHashtag"), F.col("cnt"), ts_first]
    if result == "profile-bigrams":
        return [_label("bigram", strip).alias("word"), F.col("cnt"), ts_first]
    if result == "influencers":
        return [F.col("screen_name").alias("screenName"), F.col("account_name").alias("accountName"),
                F.col("img_url").alias("imgUrl"), F.col("followers").alias("numFollowers"), ts_window]
    if result == "retweets":
        return [F.col("post_id").alias("tweetId"), F.col("retweet_count").alias("numRetweets"),
                F.col("screen_name").alias("screenName"), F.col("account_name").alias("accountName"),
                F.col("img_url").alias("imgUrl"), F.col("text").alias("tweetText"),
                F.col("permalink").alias("tweetLink"), ts_window]
    raise ValueError(f"unknown result {result!r}")


def result_documents(table: DataFrame, result: str, ascii_labels: bool = True) -> DataFrame:
    """One JSON document per result row: (index, window_start, doc)."""
    doc = F.to_json(F.struct(*_fields(result, ascii_labels)))
    return table.select(F.lit(result).alias("index"), "window_start", doc.alias("doc"))


def all_result_documents(tables: dict[str, DataFrame], ascii_labels: bool = True) -> DataFrame:
    """Documents of several result tables stacked into one (index, window_start, doc) table."""
    frames = [result_documents(t, name, ascii_labels) for name, t in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_documents(docs: DataFrame, fmt: str, options: dict[str, str] | None = None,
                    per_index: bool = True) -> None:
    """Write documents through any Spark data source (a search-index connector, say).

    With ``per_index`` each result goes to its own index named after it (the
    ``index`` column), created by the connector when missing.
    """
    names = [r["index"] for r in docs.select("index").distinct().collect()] if per_index else [None]
    for name in names:
        part = docs if name is None else docs.where(F.col("index") == name)
        writer = part.select(F.col("doc")).write.format(fmt).mode("append")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(name) if name is not None else writer.save()
