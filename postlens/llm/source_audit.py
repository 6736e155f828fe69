"""How far each source departs from the rest of its language: the terms it overuses, and its distance from other sources.

Values depend on counts alone, so terms with equal counts share a cell, and each
cell is evaluated once.  Only the cells that reach the top ranks, by the number of
terms in better ones, are opened again into their terms.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.text import read_documents, spacing_table
from postlens.session import checkpoint_dir

# A term is a run of letters and characters outside ASCII.
TERM_TABLE = spacing_table(string.ascii_lowercase)
MIN_DOCUMENTS = 3
TOP = 200
# Shares are whole numbers of billionths, so that all arithmetic is exact.
BILLION = 1_000_000_000
# Numbers compared at once by a task.
BLOCK = 1 << 21

SOURCE_AUDIT_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
found AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT row) >= 3),
grp AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT g.lang, g.source, k.term, k.n AS lang_n, coalesce(c.n, 0) AS n
    FROM grp g JOIN kept k ON g.lang = k.lang
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM found GROUP BY ALL) c
      ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
shares AS (
    SELECT *, 1 + (1000000000 * (n + 1)::HUGEINT) // (sum(n) OVER s + count(*) OVER s) AS p,
           1 + (1000000000 * (lang_n + 1)::HUGEINT) // (sum(lang_n) OVER s + count(*) OVER s) AS q
    FROM counts WINDOW s AS (PARTITION BY lang, source)),
vals AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
    FROM grp a JOIN grp b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
               FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL) v
      ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM vals QUALIFY part = 'pair' OR rank <= 200
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group of a batch, and documents with it.

    Every text begins with an empty term, which stands for the document itself.
    """
    for batch in batches:
        if not len(batch):
            continue
        plain = [b" " + text.as_py().encode().translate(TERM_TABLE) for text in batch["text"]]
        words = pc.ascii_split_whitespace(pa.array(plain, pa.large_binary()).cast(pa.large_string()))
        terms = pc.list_flatten(words).dictionary_encode()
        size = len(terms.dictionary)
        rows = pc.list_parent_indices(words).to_numpy()
        of_rows, uses = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
        lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        cells, first, at = np.unique(group[of_rows // size] * size + of_rows % size, return_index=True, return_inverse=True)
        n = np.zeros(len(cells), np.int64)
        np.add.at(n, at, uses)
        example = of_rows[first] // size
        yield pa.RecordBatch.from_arrays(
            [batch["lang"].take(pa.array(example)), batch["source"].take(pa.array(example)),
             terms.dictionary.take(pa.array(cells % size)).cast(pa.string()), pa.array(n), pa.array(np.bincount(at))],
            ["lang", "source", "term", "n", "docs"])


def _share(count: str, total: str) -> Column:
    """One more than the billionths that ``count`` has of ``total``, with one added to the count of every term."""
    return F.expr(f"1 + ({BILLION} * cast({count} + 1 AS decimal(20, 0))) div ({total} + terms_kept)")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As ``_share``, by long division in three steps, so that no product leaves 64 bits."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // totals, rest % totals
    return whole + 1


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums over all kept terms for every two sources of a language.

    The table of sources that every task gets is as long as the square root of the result.
    """
    table: dict[str, list] = {}
    for row in groups.where("terms_kept > 0").orderBy("lang", "source").collect():
        table.setdefault(row.lang, []).append((row.source, row.total + row.terms_kept))
    known = cells.sparkSession.sparkContext.broadcast(table)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = {lang: pa.array([name for name, _ in rows]) for lang, rows in known.value.items()}
        totals = {lang: np.array([total for _, total in rows]) for lang, rows in known.value.items()}
        sums = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                part = batch.filter(pc.equal(batch["lang"], lang))
                width = len(sources[lang])
                total = sums.setdefault(lang, np.zeros((width, width), np.int64))
                for start in range(0, len(part), max(1, BLOCK // width)):
                    block = part.slice(start, max(1, BLOCK // width))
                    spread = pc.list_flatten(block["spread"])
                    counts = np.zeros((len(block), width), np.int64)
                    at = pc.index_in(spread.field("source"), sources[lang]).to_numpy()
                    counts[pc.list_parent_indices(block["spread"]).to_numpy(), at] = spread.field("n").to_numpy()
                    p, terms = shares(counts, totals[lang]), block["terms"].to_numpy()
                    for k in range(width):
                        q = p[:, k:k + 1]
                        total[:, k] += terms @ ((p - q) ** 2 // q)
        for lang, total in sums.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * total.size, pa.string()), sources[lang].take(pa.array(a)), sources[lang].take(pa.array(b)),
                 pa.array(total.ravel())], ["lang", "source", "item", "value"])

    return (cells.select("lang", "spread", "terms")
            .mapInArrow(measure, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _overused(counted: DataFrame, cells: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each group that are commoner there than in its language."""
    at = ["lang", "source", "n", "lang_n"]
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    valued = (cells.select("lang", "lang_n", "terms", F.inline("spread"))
              .groupBy(*at).agg(F.sum("terms").alias("terms")).join(groups, ["lang", "source"])
              .select(*at, "terms", p.alias("p"), q.alias("q")).where("p > q")
              .select(*at, "terms", F.expr("((p - q) * (p - q)) div q").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each value has a term at least, so the top terms have the top values.
    values = (valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
              .withColumn("better", F.sum("terms").over(by_value) - F.col("terms")).where(F.col("better") < top))
    chosen = valued.drop("terms").join(values.select("lang", "source", "value", "better"), ["lang", "source", "value"])
    within = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (counted.where("term <> ''").select("lang", "lang_n", "term", F.inline("spread")).join(chosen, at)
            .withColumn("place", F.row_number().over(within)).where(F.col("place") <= top)
            .withColumn("rank", (F.col("better") + F.col("place")).cast("int")).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def source_audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how the sources of each language differ.

    A language keeps the terms found in ``min_documents`` of its documents.  With p the
    share that a term has in a group (a source within a language), the value against a
    share q is (p - q)² / q.  Part ``pair`` ranks the other sources of the language by the
    sum over all kept terms; part ``term`` ranks the ``top`` terms that the group uses more
    than its language does.  Equal values rank by item, in the order of UTF-8.

    Null texts, languages and sources count as empty ones.  Each row is a document, also
    one that repeats another.  A group without kept terms still has its pairs.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = (texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
                                            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("spread"))
               .where((F.col("docs") >= min_documents) | (F.col("term") == "")).checkpoint())
    is_term = F.col("term") != ""
    groups = (counted.select("lang", "term", F.inline("spread")).groupBy("lang", "source")
              .agg(F.coalesce(F.sum(F.when(is_term, F.col("n"))), F.lit(0)).alias("total"))
              .join(counted.groupBy("lang").agg(F.count_if(is_term).alias("terms_kept"),
                                                F.coalesce(F.sum(F.when(is_term, F.col("lang_n"))), F.lit(0)).alias("lang_total")), "lang")
              .checkpoint())
    cells = counted.where(is_term).groupBy("lang", "lang_n", "spread").agg(F.count(F.lit(1)).alias("terms"))
    others = groups.select("lang", F.col("source").alias("item"))
    by_distance = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(_distances(cells, groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(by_distance)))
    return pairs.unionByName(_overused(counted, cells, groups, top))


def source_audit_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of every language against its language and the other sources."""
    return source_audit(read_documents(spark, data_dir))
