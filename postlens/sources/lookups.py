"""Lookup tables built from line files: places, word lists, tracking rules.

Each loader takes the lines as a DataFrame and returns a small relational
table.  The operators that use them broadcast these tables only after
checking their size (see ``postlens.operators.broadcast``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import java_trim


def load_gazetteer(lines: DataFrame) -> DataFrame:
    """Place table, one row per (priority, alias).

    Input columns: ``file_rank`` (lower wins), ``line_no`` and ``line``, a
    headerless CSV line ``aliases,town,area,region,country,accuracy,lat,lon[,iso_code]``
    without quoting.  Aliases are ``|``-separated and lower-cased but not
    trimmed.  When one file repeats an alias, its later line wins.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)

    def field(i: int):
        return F.coalesce(F.try_element_at(fields, F.lit(i + 1)), F.lit(""))

    parsed = lines.select(
        F.col("file_rank").cast("int").alias("priority"),
        F.col("line_no"),
        F.explode(F.split(F.lower(field(0)), r"\|", -1)).alias("alias"),
        field(1).alias("town"), field(2).alias("area"), field(3).alias("region"),
        field(4).alias("country"),
        field(5).try_cast("int").alias("accuracy"),
        field(6).try_cast("double").alias("lat"),
        field(7).try_cast("double").alias("lon"),
        field(8).alias("iso_code"),
    )
    place = F.struct("town", "area", "region", "country", "lat", "lon", "accuracy", "iso_code")
    latest = (parsed.groupBy("priority", "alias")
              .agg(F.max_by(place, F.col("line_no")).alias("p")))
    label = F.concat_ws(", ", *[F.nullif(F.col(f"p.{c}"), F.lit("")) for c in ("town", "area", "region", "country")])
    return latest.select(
        "priority", "alias", label.alias("location"),
        "p.town", "p.area", "p.region", "p.country", "p.lat", "p.lon",
        F.coalesce(F.col("p.accuracy"), F.lit(0)).alias("accuracy"), "p.iso_code",
    )


# The lists a lexicon line file holds, and which lexicon each feeds.
GENERAL_STOP = "general_stop"
PROFILE_STOP = "profile_stop"
STOP_BIGRAMS = "stop_bigrams"
MALE_NAMES = "male_names"
FEMALE_NAMES = "female_names"


def load_lexicons(lines: DataFrame) -> DataFrame:
    """Word and name table: (lexicon, term, label), one row per (lexicon, term).

    * ``general`` - general stop words, as written;
    * ``profile`` - general plus profile stop words, as written;
    * ``bigram``  - stock bio phrases, as written;
    * ``name``    - first names lower-cased (not trimmed), labelled ``Male`` or
      ``Female``; a name on both lists takes the label of the list loaded later.

    Blank entries are dropped.
    """
    kept = lines.where(java_trim("entry") != "")
    words = kept.select(
        F.explode(
            F.when(F.col("list_name") == GENERAL_STOP, F.array(F.lit("general"), F.lit("profile")))
            .when(F.col("list_name") == PROFILE_STOP, F.array(F.lit("profile")))
            .when(F.col("list_name") == STOP_BIGRAMS, F.array(F.lit("bigram")))
            .otherwise(F.array().cast("array<string>"))
        ).alias("lexicon"),
        F.col("entry").alias("term"),
        F.lit("").alias("label"),
    ).distinct()
    names = (kept.where(F.col("list_name").isin(MALE_NAMES, FEMALE_NAMES))
             .select(F.lower("entry").alias("term"),
                     F.when(F.col("list_name") == MALE_NAMES, "Male").otherwise("Female").alias("label"),
                     F.struct("list_order", "line_no").alias("o"))
             .groupBy("term").agg(F.max_by("label", "o").alias("label"))
             .select(F.lit("name").alias("lexicon"), "term", "label"))
    return words.unionByName(names)


def tracked_terms(rules: DataFrame) -> DataFrame:
    """Distinct tracked terms (kind 'term'), trimmed and lower-cased."""
    return (rules.where(F.col("kind") == "term")
            .select(F.lower(java_trim("value")).alias("term"))
            .where(F.col("term") != "").distinct())


def followed_users(rules: DataFrame) -> DataFrame:
    """Distinct followed author ids (kind 'user'), read as integers."""
    return (rules.where(F.col("kind") == "user")
            .select(java_trim("value").try_cast("bigint").alias("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())


def tracked_languages(rules: DataFrame) -> DataFrame:
    """Distinct tracked language codes (kind 'lang'), trimmed and lower-cased."""
    return (rules.where(F.col("kind") == "lang")
            .select(F.lower(java_trim("value")).alias("lang"))
            .where(F.col("lang") != "").distinct())
