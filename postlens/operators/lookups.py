"""Dictionary lookups: geocoding free-text locations and name-based gender labels.

Both keep the post side narrow - never shuffled or exploded - so the same
plan works on a stream: places are tested inside the row against a
size-checked hash set, and values come from a join with the dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import bind, java_trim
from postlens.operators.broadcast import MAX_SET_VALUES, LookupTooLarge, lookup_rows

PLACE_FIELDS = ("location", "town", "area", "region", "country", "lat", "lon", "accuracy", "iso_code")


def resolve_locations(posts: DataFrame, gazetteer: DataFrame, col: str = "profile_location",
                      max_set_rows: int = MAX_SET_VALUES) -> DataFrame:
    """Add the place columns resolved from ``col``.

    The location is lower-cased, split on ',' and each part trimmed.  Among
    the parts that equal an alias, the best (lowest) priority wins, then the
    leftmost part; parts never disambiguate each other.  No match gives ''
    strings, null coordinates and accuracy 0.

    Per priority, the leftmost matching part is found inside the row with a
    hash-set test against that priority's (size-checked) aliases; the place
    fields then come from a hash join on (priority, alias).  A gazetteer above
    ``max_set_rows`` is matched by joins instead (see ``resolve_locations_by_join``),
    except on a stream, which cannot gather the parts of a location again.
    """
    try:
        alias_rows = lookup_rows(gazetteer, "priority", "alias", max_rows=None if posts.isStreaming else max_set_rows)
    except LookupTooLarge:
        return resolve_locations_by_join(posts, gazetteer, col)
    aliases: dict[int, set] = {}
    for priority, alias in alias_rows:
        if priority is not None and alias is not None:
            aliases.setdefault(priority, set()).add(alias)
    priorities = sorted(aliases)
    aliases = {p: sorted(v) for p, v in aliases.items()}

    def member_of(values: list):
        return lambda x: x.isin(values)

    def choose(parts: Column) -> Column:
        found = [(p, F.get(F.filter(parts, member_of(aliases[p])), 0)) for p in priorities]
        priority = F.coalesce(*[F.when(m.isNotNull(), F.lit(p)) for p, m in found], F.lit(None).cast("int"))
        alias = F.coalesce(*[m for _, m in found], F.lit(None).cast("string"))
        return F.struct(priority.cast("int").alias("p"), alias.alias("a"))

    base = [c for c in posts.columns if c not in PLACE_FIELDS]
    split_parts = F.transform(F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), ","), java_trim)
    keyed = posts.select(*base, bind(split_parts, choose).alias("__best")).select(
        *base, F.col("__best.p").alias("__priority"), F.col("__best.a").alias("__alias"))
    places = gazetteer.select(F.col("priority").cast("int").alias("__priority"), F.col("alias").alias("__alias"),
                              *[F.col(c).alias(f"__g_{c}") for c in PLACE_FIELDS])
    joined = keyed.join(places, ["__priority", "__alias"], "left")
    g = {c: F.col(f"__g_{c}") for c in PLACE_FIELDS}
    strings = {c: F.coalesce(g[c], F.lit("")).alias(c) for c in ("location", "town", "area", "region", "country",
                                                                   "iso_code")}
    return joined.select(
        *base, strings["location"], strings["town"], strings["area"], strings["region"], strings["country"],
        g["lat"].alias("lat"), g["lon"].alias("lon"),
        F.coalesce(g["accuracy"], F.lit(0)).cast("int").alias("accuracy"), strings["iso_code"])


def resolve_locations_by_join(posts: DataFrame, gazetteer: DataFrame, col: str = "profile_location") -> DataFrame:
    """``resolve_locations`` for a gazetteer too large to hold in every task (batch input).

    The place depends only on the location string, so the distinct strings
    are resolved once: their trimmed parts are exploded, equi-joined with the
    gazetteer on alias, and the best (priority, part position) kept per
    string.  The answers are joined back to the posts on the string; the
    planner (with adaptive execution) picks broadcast or shuffle and splits a
    skewed string such as the empty location.
    """
    key = F.coalesce(F.col(col), F.lit(""))
    parts = (posts.select(key.alias("__loc")).distinct()
             .select("__loc", F.posexplode(F.transform(F.split(F.lower("__loc"), ","), java_trim))
                     .alias("__pos", "__part")))
    places = gazetteer.select(F.col("alias").alias("__part"), F.col("priority").alias("__priority"),
                              *[F.col(c).alias(f"__g_{c}") for c in PLACE_FIELDS])
    best = (parts.join(places, "__part")
            .groupBy("__loc")
            .agg(F.min_by(F.struct(*[F.col(f"__g_{c}") for c in PLACE_FIELDS]),
                          F.struct("__priority", "__pos")).alias("__best")))
    base = [c for c in posts.columns if c not in PLACE_FIELDS]
    joined = posts.select(*base, key.alias("__loc")).join(best, "__loc", "left")
    g = {c: F.col(f"__best.__g_{c}") for c in PLACE_FIELDS}
    strings = {c: F.coalesce(g[c], F.lit("")).alias(c) for c in ("location", "town", "area", "region", "country",
                                                                   "iso_code")}
    return joined.select(
        *base, strings["location"], strings["town"], strings["area"], strings["region"], strings["country"],
        g["lat"].alias("lat"), g["lon"].alias("lon"),
        F.coalesce(g["accuracy"], F.lit(0)).cast("int").alias("accuracy"), strings["iso_code"])


def label_gender(posts: DataFrame, lexicons: DataFrame, col: str = "account_name") -> DataFrame:
    """Add ``gender``: the label of the lower-cased display name's first word, else ''.

    The first word is the text before the first space, with no trimming, so
    a leading space or a name of only spaces gives ''.  The label comes from
    a join with the name list, broadcast or shuffled as Spark decides.
    """
    names = (lexicons.where(F.col("lexicon") == "name")
             .select(F.col("term").alias("__first"), F.col("label").alias("__label")))
    base = [c for c in posts.columns if c != "gender"]
    first = F.substring_index(F.lower(F.coalesce(F.col(col), F.lit(""))), " ", 1)
    joined = posts.select(*base, first.alias("__first")).join(names, "__first", "left")
    label = F.when(F.col("__first") == "", F.lit("")).otherwise(F.coalesce(F.col("__label"), F.lit("")))
    return joined.select(*base, label.alias("gender"))
