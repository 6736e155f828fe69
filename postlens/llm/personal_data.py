"""Personal data in texts: fixed patterns, and terms that give away who or what they belong to.

Patterns find addresses, card and phone numbers: the protected entities.  How
often a term stands beside an entity across the corpus, against how often
the term and the entity occur at all, tells how much the term discloses.  Terms
beyond a threshold are marked too, in every document, as they would identify the entity
after it has been removed.

Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import bind
from postlens.llm.key_filter import key_bits, may_contain
from postlens.llm.text import ascii_lower, find_spans, read_documents, whole_text

KINDS = ("email", "ip", "card", "phone", "term")

# Possessive repeats, and starts only where a run of characters starts or the last match ended, keep the time
# linear in long runs without changing what is found.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
# Only runs of 12 digits or more can be card numbers.
CARD = r"[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# A term is a run of letters of this length or more, told apart without regard to the case of A-Z.
TERM = r"\p{L}{4,}+"
# Characters on either side of an entity in which terms count as standing beside it.
CONTEXT_CHARS = 80
# Share of an entity's information that a term may give away: 1 means it occurs with that entity only.
MAX_DISCLOSURE = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number, given as a string of digits, is right."""
    values = F.split(F.reverse(digits), "")
    weighed = F.transform(values, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _as_span(kind: str) -> Callable[[Column], Column]:
    """Turns a match into (start, rank of the kind, kind, end, value)."""
    return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                              s["end"].alias("end"), ascii_lower(s["value"]).alias("value"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def entity_spans(text: Column) -> Column:
    """Every protected entity of a text as an array of (start, rank, kind, end, value), sorted."""
    def n_digits(span: Column) -> Column:
        return F.length(_digits(span["value"]))

    checks = {
        "email": (EMAIL, lambda s: F.lit(True)),
        "ip": (IP, lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        "card": (CARD, lambda s: n_digits(s).between(12, 19) & passes_luhn(_digits(s["value"]))),
        "phone": (PHONE, lambda s: n_digits(s).between(9, 15)),
    }
    found = [F.transform(F.filter(find_spans(text, pattern), check), _as_span(kind))
             for kind, (pattern, check) in checks.items()]
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*found))).otherwise(none)


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms that disclose an entity beyond the threshold, one row each.

    With N different texts, of which n(e) have the entity, n(t) the term, and n(t,e) the
    term beside the entity, a term discloses log(n(t,e) N / (n(t) n(e))) of the
    log(N / n(e)) that the entity is worth.  Copies of a text count once.  A term beside an
    entity in a single text is no sign of it in others, so it takes two.
    """
    text = whole_text()
    digest = F.xxhash64(ascii_lower(text))
    found = (docs.where(text.rlike("[0-9@]")).select(digest.alias("digest"), text.alias("text"), entity_spans(text).alias("entities"))
             .select("digest", "text", F.explode("entities").alias("entity")))
    start, end = F.col("entity.start"), F.col("entity.end")
    before = F.substring(F.col("text"), F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1,
                         F.least(start, F.lit(CONTEXT_CHARS)))
    # Words that the edge of the context cuts are left out.
    around = F.concat_ws(" ", F.regexp_replace(before, r"^\p{L}+", ""), F.regexp_replace(
        F.substring(F.col("text"), end + 1, F.lit(CONTEXT_CHARS)), r"\p{L}+$", ""))
    beside = (found.select("digest", F.col("entity.value").alias("entity"), ascii_lower(around).alias("around"))
              .select("digest", "entity", F.explode(F.array_distinct(F.regexp_extract_all("around", F.lit(TERM), F.lit(0)))).alias("term")))
    together = beside.groupBy("entity", "term").agg(F.countDistinct("digest").alias("n_both")).where("n_both > 1")
    with_entity = (found.select("digest", F.col("entity.value").alias("entity"))
                   .groupBy("entity").agg(F.countDistinct("digest").alias("n_entity")))
    # Only texts that may have copies are told apart while terms are counted.
    digests = docs.select(digest.alias("digest")).groupBy("digest").count()
    copied = F.when(may_contain(key_bits(digests.where("count > 1"), "digest"), digest), digest)
    with_term = (_terms_among(docs.select("text", copied.alias("copied")), together)
                 .groupBy("term", "copied").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("term").agg(F.sum(F.when(F.col("copied").isNull(), F.col("n")).otherwise(1)).alias("n_term")))
    total = digests.agg(F.count(F.lit(1))).scalar()
    disclosed = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_entity")))
    return (together.join(with_entity, "entity").join(with_term, "term")
            .where(disclosed >= MAX_DISCLOSURE * F.log(total / F.col("n_entity")))
            .where(F.col("n_entity") < total).select("term").distinct())


def _terms_among(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` once for each distinct term of ``text`` that may be one of ``terms``; ``text`` in lower case."""
    own = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    return (docs.withColumn("text", ascii_lower(whole_text())).select("*", F.explode(own).alias("term"))
            .where(may_contain(key_bits(terms, "term"), F.col("term"))))


def personal_data(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """``doc_id`` with the entities and the disclosing terms of each text, as sorted arrays of spans.

    ``terms`` (a column ``term``) are by default those that :func:`disclosing_terms`
    finds in ``docs``.  A null text counts as empty and has no spans; rows that
    repeat a ``doc_id`` each get the terms of all of them.
    """
    terms = disclosing_terms(docs) if terms is None else terms
    text = whole_text()
    # Few documents have such a term; only those look for its places.  The join is on what they find, so that
    # Spark can't move it ahead of the search, where it would ship whole texts.
    as_word = F.concat(F.lit(r"(?<!\p{L})"), F.col("term"), F.lit(r"(?!\p{L})"))
    places = (_terms_among(docs.select("doc_id", "text"), terms)
              .select("doc_id", F.explode(F.transform(find_spans(F.col("text"), as_word), _as_span("term"))).alias("span"))
              .join(terms.select(F.col("term").alias("known")), F.col("span.value") == F.col("known"), "left_semi")
              .groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("terms")))
    return docs.select("doc_id", entity_spans(text).alias("entities")).join(places, "doc_id", "left")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each entity generalised to its kind and each disclosing term removed.

    ``spans`` is a sorted array of spans; of overlapping ones the first holds.
    """
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda kept, s: F.when(s["start"] < kept["at"], kept).otherwise(F.struct(
            F.concat(kept["done"], F.substring(text, kept["at"] + 1, s["start"] - kept["at"]),
                     F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
                     ).alias("done"), s["end"].alias("at"))))
    return bind(step, lambda kept: F.concat(kept["done"], F.substring(text, kept["at"] + 1, F.length(text))))


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(read_documents(spark, data_dir))
    counts = [_count("entities", kind).alias(f"n_{kind}") for kind in KINDS[:-1]]
    every = F.when(F.col("terms").isNull(), F.col("entities")).otherwise(
        F.sort_array(F.concat("entities", F.coalesce("terms", F.array().cast(found.schema["terms"].dataType)))))
    return found.select("doc_id", *counts, F.sha2(_span_text(F.col("entities")), 256).alias("base_sha256"),
                        _span_text(every).alias("spans"))
