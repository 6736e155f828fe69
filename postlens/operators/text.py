"""Text jobs: turn a text column into a long table of words or word pairs.

* ``normalized_tokens`` - cleaned lower-case words, without mentions, retweet
  marks and URL heads;
* ``content_words``     - those minus a stop list;
* ``text_bigrams``      - neighbouring raw tokens, neither a stop word;
* ``profile_bigrams``   - two-word bio phrases without hashtags, stop words,
  clause breaks or stock phrases.

The token arrays are built and filtered inside each row with Spark's
higher-order functions, and stop-list membership is a hash-set probe per
token, so no text job shuffles.  A stop list too long for that is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import bind, exploded, java_trim, split_keep_leading
from postlens.operators.broadcast import LookupTooLarge, lookup_values

# Token delimiters: ASCII white space (as in a JVM regex \s), comma, full stop, semicolon.
WORD_DELIMITERS = r" \t\n\x0B\f\r,.;"
# Bio phrase delimiters: ASCII white space and '|'.
PHRASE_DELIMITERS = r" \t\n\x0B\f\r|"
# Tokens with these case-sensitive prefixes are dropped: mentions, retweet marks, URL heads.
IGNORED_PREFIX = r"\A(@|RT|http)"


def word_tokens(text: Column) -> Column:
    """Raw tokens: trimmed text split on runs of white space, ',', '.' or ';'."""
    return split_keep_leading(java_trim(text), WORD_DELIMITERS)


def cleaned_words(text: Column) -> Column:
    """Tokens without mentions, retweet marks and URL heads, lower-cased, reduced to [a-z0-9#-], non-empty."""
    kept = F.filter(word_tokens(text), lambda t: ~t.rlike(IGNORED_PREFIX))
    cleaned = F.transform(kept, lambda t: F.regexp_replace(F.lower(t), "[^a-z0-9#-]", ""))
    return F.filter(cleaned, lambda t: t != "")


def normalized_tokens(df: DataFrame, col: str = "text", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per cleaned token: ``keep`` columns, pos (after cleaning) and word."""
    return df.select(*keep, F.posexplode(cleaned_words(F.col(col))).alias("pos", "word"))


def without_terms(df: DataFrame, words: tuple[str, ...], lexicons: DataFrame, lexicon: str) -> DataFrame:
    """Rows of ``df`` in which none of the columns ``words`` is a term of the lexicon.

    A list within the bound for the plan is a hash-set test; a longer one is an anti join.
    """
    terms = lexicons.where(F.col("lexicon") == lexicon).select(F.col("term").alias("__term"))
    try:
        listed = lookup_values(terms, "__term")
    except LookupTooLarge:
        for word in words:
            df = df.join(terms, F.col(word) == F.col("__term"), "left_anti")
        return df
    for word in words:
        df = df.where(~F.coalesce(F.col(word).isin(listed), F.lit(False)))
    return df


def content_word_rows(df: DataFrame, lexicons: DataFrame, col: str = "profile_text", lexicon: str = "profile",
                      keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Cleaned words minus the ``lexicon`` stop list, without positions, so a stream can use it too."""
    words = df.select(*keep, F.explode(exploded(df, cleaned_words(F.col(col)))).alias("word"))
    return without_terms(words, ("word",), lexicons, lexicon)


def content_words(df: DataFrame, lexicons: DataFrame, col: str = "profile_text", lexicon: str = "profile",
                  keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Cleaned words minus the ``lexicon`` stop list; pos is the position after removal.

    Stop entries compare as written, after cleaning: "i've" becomes 'ive' and stays.
    A list within the bound for the plan is tested inside each row.  Beyond it, the
    stop words that occur in each distinct text are looked up by a join first.
    """
    terms = lexicons.where(F.col("lexicon") == lexicon).select(F.col("term").alias("__word"))
    texts = df.select(*keep, F.col(col).alias("__text"))
    try:
        listed = lookup_values(terms, "__word")
        is_stop = lambda word: word.isin(listed)
    except LookupTooLarge:
        stops = (texts.select("__text").distinct()
                 .select("__text", F.explode(F.array_distinct(cleaned_words(F.col("__text")))).alias("__word"))
                 .join(terms, "__word", "left_semi")
                 .groupBy("__text").agg(F.collect_set("__word").alias("__stops")))
        texts = texts.join(stops, "__text", "left")
        is_stop = lambda word: F.array_contains("__stops", word)
    kept = F.filter(cleaned_words(F.col("__text")), lambda word: ~F.coalesce(is_stop(word), F.lit(False)))
    return texts.select(*keep, F.posexplode(kept).alias("pos", "word"))


def _pairs(tokens: Column) -> Column:
    """Neighbouring token pairs as structs (i, a, b); empty below two tokens.

    The token array is bound once per row (see ``bind``).
    """
    def pairs_of(toks: Column) -> Column:
        n = F.size(toks)
        idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
        return F.transform(idx, lambda i: F.struct(i.alias("i"), F.get(toks, i).alias("a"),
                                                   F.get(toks, i + 1).alias("b")))
    return bind(tokens, pairs_of)


def text_bigrams(df: DataFrame, lexicons: DataFrame, col: str = "text", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Neighbouring raw-token pairs of ``col`` in which neither lower-cased token is a general stop word.

    Pairing comes before filtering, so the words either side of a stop word
    never form a pair.  Output: ``keep`` columns, pos (the first token's index) and bigram.
    """
    pairs = (df.select(*keep, F.explode(_pairs(word_tokens(F.col(col)))).alias("p"))
             .select(*keep, F.col("p.i").alias("pos"), F.lower("p.a").alias("__a"), F.lower("p.b").alias("__b")))
    return without_terms(pairs, ("__a", "__b"), lexicons, "general").select(*keep, "pos", F.concat_ws(" ", "__a", "__b").alias("bigram"))


def profile_bigrams(df: DataFrame, lexicons: DataFrame, col: str = "profile_text",
                    keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Two-word bio phrases: no hashtag, no general stop word, no clause break, no stock phrase.

    Tokens split on white space or '|' with punctuation attached.  A pair is
    joined, lower-cased, stripped of one trailing ',', '.' and ';' (in that
    order) and kept when longer than 3 characters, free of ', ' and '. ', and
    not a stock phrase.  Output: ``keep`` columns, pos and bigram.
    """
    tokens = split_keep_leading(java_trim(F.col(col)), PHRASE_DELIMITERS)
    pairs = F.filter(_pairs(tokens), lambda p: ~p["a"].startswith("#") & ~p["b"].startswith("#"))
    bigram = F.col("bigram")
    phrases = (df.select(*keep, F.explode(pairs).alias("p"))
               .select(*keep, F.col("p.i").alias("pos"), F.lower("p.a").alias("__a"), F.lower("p.b").alias("__b"))
               .withColumn("bigram", F.regexp_replace(F.concat_ws(" ", "__a", "__b"), r";?\.?,?\z", ""))
               .where((F.length(bigram) > 3) & ~bigram.contains(", ") & ~bigram.contains(". ")))
    phrases = without_terms(phrases, ("__a", "__b"), lexicons, "general")
    return without_terms(phrases, ("bigram",), lexicons, "bigram").select(*keep, "pos", "bigram")
