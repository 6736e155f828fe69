"""Source audit, shards and target-like samples against plain versions of themselves, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from postlens.llm import sharding, source_audit, target_sampling
from tests.conftest import data_root, duckdb_rows, spark_rows

# With columns named like those that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, key string, score double, range int"
WORDS = "river stone lamp quiet orange market seven 12 folding paper été winter signal copper garden thread".split()


def rows_of(texts: list[tuple]) -> list[tuple]:
    return [(*row, "x", 1, "x", 0.5, 1) for row in texts]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choices(WORDS, k=draw.randint(1, 80))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", ""]))
             for i in range(300)]
    texts += [(i, "the same Copy of a text " * 30, "en", "a") for i in range(300, 500)]
    texts += [(500, None, "en", "a"), (501, "", "fr", "only"), (502, " \n ", "it", "x"), (503, "1 2 3", "it", None), (3, texts[3][1], "en", "a"),
              (None, "no id at all", "en", "b"), (504, "long " * 40_000, "en", "c"), (505, "x" * 300_000, "en", "c")]
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_source_audit_matches_sql(spark):
    columns, rows = spark_rows(source_audit.source_audit_of_documents(spark, str(data_root() / "odd")))
    assert rows == duckdb_rows(source_audit.SOURCE_AUDIT_SQL, data_root() / "odd", columns)


def test_source_audit_of_odd_rows(docs, empty):
    groups, found = defaultdict(Counter), defaultdict(Counter)
    for row in docs.collect():
        lang, source = row.lang or "", row.source or ""
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang, source].update(terms)
        found[lang].update(set(terms))
    expected = {}
    for (lang, source), counts in groups.items():
        kept = [t for t, n in found[lang].items() if n >= 3]
        shares = {}
        for other in (k for k in groups if k[0] == lang):
            total = sum(groups[other][t] for t in kept) + len(kept)
            shares[other[1]] = {t: 1 + 10**9 * (groups[other][t] + 1) // total for t in kept}
        everywhere = {t: sum(groups[k][t] for k in groups if k[0] == lang) for t in kept}
        total = sum(everywhere.values()) + len(kept)
        p = shares.pop(source)
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in shares.items()]
        q = {t: 1 + 10**9 * (everywhere[t] + 1) // total for t in kept}
        over = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[t] and p[t] > q[t]]
        for part, values in (("pair", pairs), ("term", over)):
            ranked = sorted(values, key=lambda v: (v[0], v[1].encode()))[:5 if part == "term" else None]
            expected |= {(lang, source, part, item): (-value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    rows = source_audit.source_audit(docs, top=5).collect()
    assert {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in rows} == expected
    assert len(rows) == len(expected)
    assert source_audit.source_audit(empty).count() == 0


def test_shards_are_even_and_keep_small_groups_whole(docs, empty):
    rows = sharding.shard_documents(docs.where("doc_id is null or doc_id < 504"), shards=4).collect()
    assert len(rows) == 506
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(r.slot for r in members) == list(range(len(members))) for members in shards.values())
    sizes = [sum(r.size for r in members) for members in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1
    assert sharding.shard_documents(empty).count() == 0


def test_copies_share_a_shard_where_they_fit(spark):
    texts = [(i, f"{i // 3} " + "word " * 50, "en", "a") for i in range(3000)] + [(9000, "y" * 100_000, "en", "a")]
    rows = sharding.shard_documents(spark.createDataFrame(rows_of(texts), SCHEMA), shards=4, ranges_per_shard=16).collect()
    places = defaultdict(set)
    for r in rows:
        places[r.text_crc32].add(r.shard)
    assert all(len(shards) == 1 for shards in places.values())


def plain_ranks(docs: dict[int, str], target: list[str | None]) -> dict[int, tuple]:
    def features(text: str | None) -> list[int]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = {i: features(t) for i, t in docs.items()}
    s, t = (Counter(b for f in fs for b in f) for fs in (found.values(), map(features, target)))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = {}
    for i, f in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, f in found.items() if len(f) >= 39), key=lambda i: (-rows[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[:25 * len(able) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_target_sample_matches_a_plain_version(spark, docs, empty):
    target = spark.createDataFrame([("Copper Garden-thread winter",), (None,), ("",), ("été 12 signal " * 9,)], "text string")
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in target_sampling.rank_by_target(known, target).collect()}
    assert found == plain_ranks({r.doc_id: r.text for r in known.collect()}, [r.text for r in target.collect()])
    everything = target_sampling.rank_by_target(docs, target).collect()
    assert len(everything) == docs.count()
    ranks = sorted(r["rank"] for r in everything if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1))
    drawn = target_sampling.resample(docs, target)
    assert drawn.columns == docs.columns
    assert drawn.count() >= len(ranks)
    assert target_sampling.rank_by_target(empty, target).count() == 0
