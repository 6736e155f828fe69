"""Row-level selections and projections over posts.

Tracking filters (terms, followed users, languages), the post-type label,
author credit, recent retweets, and the exploded hashtag, link and
posting-app rows the windowed counts read.  Posts are not shuffled unless a
tracking list is too long for every task to hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import bind, exploded, keep_rows
from postlens.operators.broadcast import MAX_SET_VALUES, LookupTooLarge, lookup_rows

# --- tracking filters ---------------------------------------------------------


def _term_match(tokens: Column, terms: Column) -> Column:
    """True when any term's words all appear among the tokens.

    A word ``w`` matches token ``t`` when ``t == w``, or when ``w`` has no
    leading ``#`` and ``t == '#' + w``.
    """
    def word_ok(w):
        return (F.array_contains(tokens, w)
                | (~w.startswith("#") & F.array_contains(tokens, F.concat(F.lit("#"), w))))

    return F.exists(terms, lambda term: F.forall(term, word_ok))


def term_tokens(text: Column) -> Column:
    """Lower-cased text split at every character that is not a letter, digit, '#' or '_'."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}#_]+"), lambda t: t != "")


def term_index(terms: DataFrame) -> DataFrame:
    """(token, term, word, n_words): which tokens stand for which word of a term, and how many words it has.

    A word without a leading '#' is found as a hashtag too.
    """
    words = terms.select("term", F.array_distinct(F.filter(F.split("term", " "), lambda w: w != "")).alias("words"))
    each = words.select("term", F.explode("words").alias("word"), F.size("words").alias("n_words"))
    tokens = F.when(F.col("word").startswith("#"), F.array("word")).otherwise(F.array("word", F.concat(F.lit("#"), "word")))
    return each.select(F.explode(tokens).alias("token"), "term", "word", "n_words")


def matching_terms(texts: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """(key, term) for every term of which all words occur in the ``text`` of a key."""
    tokens = texts.select(key, F.explode(F.array_distinct(term_tokens(F.col("text")))).alias("token"))
    return (tokens.join(term_index(terms), "token").select(key, "term", "word", "n_words").distinct()
            .groupBy(key, "term", "n_words").agg(F.count(F.lit(1)).alias("found"))
            .where("found = n_words").select(key, "term"))


def _with_mark(df: DataFrame, key: Column, listed: DataFrame, mark: str) -> DataFrame:
    """Add the column ``mark``: whether ``key`` is among the values of the one column of ``listed``."""
    marks = listed.toDF(f"{mark}_key").distinct().withColumn(f"{mark}_found", F.lit(True))
    joined = df.join(marks, key == F.col(f"{mark}_key"), "left")
    return joined.select(*df.columns, F.coalesce(f"{mark}_found", F.lit(False)).alias(mark))


def _with_term_mark(posts: DataFrame, terms: DataFrame, mark: str, max_terms: int = MAX_SET_VALUES) -> DataFrame:
    """Add the column ``mark``: whether any term matches the post's text.

    A term matches when each of its space-separated words matches a token of the text, in
    any order.  Terms ride in the plan and are tested inside each row.  More than
    ``max_terms`` meet the distinct texts in a join on words instead, except on a stream,
    which cannot gather the words of a text again.
    """
    try:
        rows = lookup_rows(terms, "term", max_rows=None if posts.isStreaming else max_terms)
    except LookupTooLarge:
        texts = posts.select("text").distinct()
        return _with_mark(posts, F.col("text"), matching_terms(texts.withColumn("key", F.col("text")), terms, "key").select("key"), mark)
    words = [[w for w in term.split(" ") if w] for term in sorted({term for (term,) in rows})]
    listed = F.array(*[F.array(*[F.lit(w) for w in term]) for term in words if term]).cast("array<array<string>>")
    return posts.withColumn(mark, bind(term_tokens(F.col("text")), lambda tokens: _term_match(tokens, listed)))


def track_terms(posts: DataFrame, terms: DataFrame, max_terms: int = MAX_SET_VALUES) -> DataFrame:
    """Posts that match any tracked term (column ``term``, already normalised); no terms keep no posts."""
    return _with_term_mark(posts, terms, "__matched", max_terms).where("__matched").drop("__matched")


def follow_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts written by a followed author (``users.user_id``)."""
    return posts.join(users.select("user_id"), "user_id", "left_semi").select(*posts.columns)


def filter_languages(posts: DataFrame, langs: DataFrame) -> DataFrame:
    """Posts whose lower-cased ``lang`` is listed (``langs.lang``, lower-cased)."""
    listed = langs.select(F.col("lang").alias("__lang"))
    return posts.join(listed, F.lower("lang") == F.col("__lang"), "left_semi")


def tracked_posts(posts: DataFrame, terms: DataFrame, users: DataFrame, langs: DataFrame, also: Column | None = None) -> DataFrame:
    """(matching term OR followed author) AND listed language.

    A kind with no rules leaves its clause out; with no rules every post is kept.
    Rows for which ``also`` holds stay in any case.
    """
    has_terms, has_users, has_langs = (not rules.isEmpty() for rules in (terms, users, langs))
    marked, wanted = posts, F.lit(True)
    if has_langs:
        marked = _with_mark(marked, F.lower("lang"), langs.select("lang"), "__listed")
        wanted = F.col("__listed")
    if has_users:
        marked = _with_mark(marked, F.col("user_id"), users.select("user_id"), "__followed")
    if has_terms:
        marked = _with_term_mark(marked, terms, "__matched")
    if has_terms or has_users:
        wanted &= (F.col("__matched") if has_terms else F.lit(False)) | (F.col("__followed") if has_users else F.lit(False))
    return marked.where(wanted if also is None else wanted | also).select(*posts.columns)


# --- labels and projections ---------------------------------------------------

def post_type(is_retweet: Column | str = "is_retweet", in_reply_to: Column | str = "in_reply_to") -> Column:
    """'Retweet', else 'Reply' for a positive ``in_reply_to``, else 'Original Tweet'."""
    rt = F.col(is_retweet) if isinstance(is_retweet, str) else is_retweet
    reply = F.col(in_reply_to) if isinstance(in_reply_to, str) else in_reply_to
    return (F.when(rt, "Retweet").when(reply > 0, "Reply").otherwise("Original Tweet"))


def classify_posts(posts: DataFrame) -> DataFrame:
    """Add ``post_type``."""
    return posts.withColumn("post_type", post_type())


AUTHOR_FIELDS = ("screen_name", "account_name", "img_url", "followers")


def attribute_authors(posts: DataFrame) -> DataFrame:
    """Credit a retweet to the original author and any other post to its poster.

    Output: id, ts and the credited screen_name, account_name, img_url, followers.
    """
    credited = [F.when(F.col("is_retweet"), F.col(f"retweet_{c}")).otherwise(F.col(c)).alias(c)
                for c in AUTHOR_FIELDS]
    return posts.select("id", "ts", *credited)


def permalink(screen_name: Column, post_id: Column) -> Column:
    return F.format_string("https://twitter.com/%s/status/%d", screen_name, post_id)


def recent_retweets(posts: DataFrame, as_of: str | None, max_age: str | None = "5 days") -> DataFrame:
    """Retweets with ``ts`` strictly after ``as_of - max_age``, as the original post.

    ``as_of`` of ``None`` means the current time (of each micro-batch, on a
    stream), and ``max_age`` of ``None`` keeps retweets of any age.  Output: id, ts (the retweet's own), post_id, retweet_count,
    screen_name, account_name, img_url, text and a permalink to the original.
    """
    wanted = F.col("is_retweet")
    if max_age is not None:
        now = F.current_timestamp() if as_of is None else F.to_timestamp(F.lit(as_of))
        wanted &= F.col("ts") > now - F.expr(f"INTERVAL {max_age}")
    return (keep_rows(posts, wanted)
            .select("id", "ts",
                    F.col("retweet_id").alias("post_id"),
                    "retweet_count",
                    F.col("retweet_screen_name").alias("screen_name"),
                    F.col("retweet_account_name").alias("account_name"),
                    F.col("retweet_img_url").alias("img_url"),
                    "text",
                    permalink(F.col("retweet_screen_name"), F.col("retweet_id")).alias("permalink")))


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence (id, ts, pos, hashtag) of posts flagged ``has_hashtags``."""
    return (keep_rows(posts, F.col("has_hashtags"))
            .select("id", "ts", F.posexplode(exploded(posts, F.col("hashtags"))).alias("pos", "hashtag")))


def external_links(posts: DataFrame, exclude: str = "twitter.com/") -> DataFrame:
    """One row per link (id, ts, pos, link_url) of posts flagged ``has_links``.

    Links whose lower-cased form contains ``exclude`` (the feed's own status
    pages) are left out.
    """
    return (keep_rows(posts, F.col("has_links"))
            .select("id", "ts", F.posexplode(exploded(posts, F.col("links"))).alias("pos", "link_url"))
            .where(~F.coalesce(F.lower("link_url").contains(exclude.lower()), F.lit(False))))


ANCHOR_HEAD, ANCHOR_TAIL = '<a href="', "</a>"


def client_apps(posts: DataFrame) -> DataFrame:
    """Posting app name and URL (id, ts, app, app_url) from a well-formed source anchor.

    The anchor is the whole source: ``href`` comes first, and neither the URL nor
    the name, which is a single line, is empty.
    """
    source = F.col("source")
    inner = F.substring(source, F.lit(len(ANCHOR_HEAD) + 1), F.length(source) - len(ANCHOR_HEAD + ANCHOR_TAIL))
    url = F.substring_index(inner, '"', 1)
    after_url = F.substring(inner, F.length(url) + 2, F.length(inner))
    tag_end = F.instr(after_url, ">")
    name = F.substring(after_url, tag_end + 1, F.length(after_url))
    whole = (source.startswith(ANCHOR_HEAD) & source.endswith(ANCHOR_TAIL) & (url != "") & (tag_end > 0)
             & (name != "") & ~name.rlike(r"\R"))
    return keep_rows(posts, whole).select("id", "ts", name.alias("app"), url.alias("app_url"))
