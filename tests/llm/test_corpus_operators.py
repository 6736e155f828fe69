"""Each corpus operator against a plain version of itself, on small texts made up for the tests.

Credentials, addresses and numbers in them are invented.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from postlens.llm import (
    attention_model,
    byte_encoding,
    exact_copies,
    language_model,
    license_scan,
    near_copies,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sequence_packing,
)
from postlens.llm.text import PIECE, hash_words
from postlens.llm.tokens import load_ranks, split_encoding
from tests.conftest import data_root, duckdb_rows, spark_rows

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, digest string, key string, count long"
WORDS = "river stone lamp quiet orange market seven folding paper winter signal copper garden thread".split()


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "er"]) for _ in range(n))


# Nulls, empty and very long texts, repeated rows and ids, and columns named like the operators' own.
TEXTS = [None, "", " \n\t ", "ÉTÉ Straße", "étÉ straSSe", "One", "one", "ONE", prose(1), prose(1).upper(), prose(2), prose(3, 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, "no id")]
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_sql(spark):
    columns, rows = spark_rows(exact_copies.exact_copies_of_documents(spark, str(data_root() / "sf0.001")))
    assert rows == duckdb_rows(exact_copies.EXACT_COPIES_SQL, data_root() / "sf0.001", columns)


def test_exact_copies_of_odd_rows(docs, empty):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.exact_copies(docs).collect()}
    assert (found[0], found[1], found[5], found[6], found[8], found[3]) == ((1, 2), (1, 2), (7, 3), (7, 3), (9, 2), (3, 2))
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 2, 3, 4, 7, 9, 10, 11}
    assert exact_copies.exact_copies(empty).count() == 0


def test_word_hashes_tell_words_apart():
    draw = random.Random(4)
    # Made up for the test: every kind of gap, words longer than a piece, and a text of several pieces.
    words = ["".join(draw.choices("ab\xa0é中", k=draw.randint(1, 6))) for _ in range(60_000)] + ["ab" * PIECE, "ba" * PIECE, "b"]
    joined = "".join(word + draw.choice([" ", "  ", "\t", "\r\n", "\x0b", "\x0c"]) for word in words)
    hashes = hash_words(f" {joined}".encode()).tolist()
    assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert len(hash_words(b"")) == len(hash_words(b" \n")) == 0


def test_near_copies_shuffle_compressed_texts(spark):
    df = spark.createDataFrame([(1, "one fen and one moor " * 200), (2, None)], "doc_id long, text string")
    small = {r.doc_id: bytes(r.text) for r in near_copies._compressed(df).collect()}
    assert len(small[1]) < 200 and near_copies._unpacked_shingles(small[2], 4).size == 0
    assert (near_copies._unpacked_shingles(small[1], 4) == near_copies.shingles(df.first().text.encode(), 4)).all()


def plain_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: (t or "").encode().lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in sets.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_copies_match_all_pairs(spark, docs, empty):
    draw, texts = random.Random(5), {}
    for family in range(6):
        words = prose(100 + family, 90).split()
        for member in range(12):
            copy = list(words)
            for _ in range(member // 3):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts[family * 12 + member] = " ".join(copy)
    texts |= {900: None, 901: "", 902: "two words", 903: "Two  words"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(df, 4, 85).collect()}
    assert found == plain_groups(texts, 4, 85)
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_copies(empty).count() == 0


def test_encoding_matches_the_library(spark, docs, empty):
    draw = random.Random(3)
    pool = list("abAB 'stl01²½٣  \n\t\r\x0b\x1c\x85\xa0é中🎉_!#\x00") + ["<|endoftext|>"]
    texts = dict(enumerate(["".join(draw.choices(pool, k=draw.randint(0, 14))) for _ in range(3000)]))
    encoding = split_encoding(load_ranks(RANKS))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = byte_encoding.encode_documents(df, RANKS)
    for row in ids.select("doc_id", "ids", byte_encoding.decoded(ids["ids"], RANKS).alias("text")).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id])
        assert bytes(row.text).decode() == texts[row.doc_id]
    assert byte_encoding.encode_documents(docs, RANKS).count() == docs.count()
    assert byte_encoding.encode_documents(empty, RANKS).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = sorted(sequence_packing.pack_documents(docs, RANKS, 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = Counter()
    for row in rows:
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 256 and len(filled) == math.ceil(sum(filled.values()) / 256)
    assert sequence_packing.pack_documents(empty, RANKS).count() == 0


def test_packing_plan_uses_every_piece():
    lengths = np.random.default_rng(1).integers(1, 129, 5000)
    histogram = np.bincount(lengths, minlength=129)
    plan = sequence_packing.packing_plan(histogram, 128)
    used = Counter()
    for bins, held in plan:
        assert sum(length * n for length, n in held) <= 128
        for length, n in held:
            used[length] += bins * n
    assert used == Counter(lengths.tolist())
    assert sum(bins for bins, _ in plan) <= 1.01 * lengths.sum() / 128


def test_quality_rules(spark, docs, empty):
    assert quality_rules.repeated_words("a b c d e x a b c d e".encode().split()) == 10
    assert quality_rules.repeated_words("a a a a a a".encode().split()) == 6
    good = spark.createDataFrame([(i, prose(i)) for i in range(600)] + [(999, " ".join(f"{w}%%%" for w in prose(7).split()))],
                                 "doc_id long, text string")
    kept = quality_rules.drop_poor_texts(good, good.where("doc_id < 400").select("doc_id"))
    assert {r.doc_id for r in kept.collect()} == set(range(600))
    assert quality_rules.drop_poor_texts(docs, empty).columns == docs.columns
    assert quality_rules.drop_poor_texts(empty, empty).count() == 0


def test_secrets(spark, docs, empty):
    key = "q7Zp2LxV9sKd4RtB8mWc1NfH"
    texts = [f"{prose(4)} api_key: 'abc123' {prose(5)}", f"{prose(4)} {key} end", "AKIA" + "Z9" * 8, "ab" * 12, prose(6), "token=abc"]
    texts += [prose(600 + i, 400) for i in range(100)]
    df = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(df).collect()}
    assert [masked[i].text != texts[i] for i in range(len(texts))] == [True] * 4 + [False] * 102
    assert key not in masked[1].text and masked[1].n_chars == len(masked[1].text)
    assert secret_scan.mask_secrets(docs).columns == docs.columns
    assert secret_scan.mask_secrets(empty).count() == 0


def test_a_long_text_with_many_secrets_takes_linear_time():
    # Made-up keys, 5 MB of them.
    text = "token=q7Zp2LxV9sKd4RtB8mWc1NfH and more of it\n" * 110_000
    spans = secret_scan.secret_spans(text, np.zeros((128, 128)))
    assert len(spans) == 110_000 and {kind for _, _, kind, _ in spans} == {"assign"}


def test_classifier_without_documents_or_labels(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, label int")
    for texts in (docs, empty):
        model = quality_classifier.fit_classifier(texts, labels)
        scores = texts.select(quality_classifier.quality_scores(spark, model).alias("score")).collect()
        assert len(scores) == texts.count() and all(row.score == 0.5 for row in scores)


def test_personal_data(spark, docs, empty):
    rows = [(i, f"{prose(200 + i, 9)} Zorblax {prose(300 + i, 9)} zed@mail.example.com {prose(400 + i, 9)}") for i in range(8)]
    rows = [(i, t.replace("zed@", "Zorblax zed@")) for i, t in rows]
    rows += [(50 + i, prose(500 + i)) for i in range(140)] + [(200, "Ask Zorblax."), (201, "+1 (555) 010-0199, 300.1.1.1, 10.0.0.1, 4111 1111 1111 1111")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(df).collect()}
    assert [(s.kind, s.start) for s in found[201].entities] == [("phone", 0), ("ip", 30), ("card", 40)]
    assert [(s.start, s.end) for s in found[200].terms] == [(4, 11)]
    assert all(found[50 + i].terms is None and not found[50 + i].entities for i in range(140))
    assert personal_data.personal_data(docs).count() == docs.count()
    assert personal_data.personal_data(empty).count() == 0


def test_licences(docs):
    text = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal.\n\nThe above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software.\nLicensed under the Apache License, Version 2.0.")
    assert [name for name, _, _ in license_scan.licences(license_scan.licence_sentences(text))] == ["MIT", "Apache-2.0"]
    assert license_scan.licences(license_scan.licence_sentences("A licence to fish.")) == []
    assert docs.select(license_scan.licences_in()["n_sentences"]).distinct().collect()[0][0] == 0


def test_copies_and_signatures_do_not_hide_terms(spark):
    # Made-up letters with one signature; the first letter and a question without the address have many copies.
    letters = [f"{prose(600 + i)}\nWith kind regards from Zorblax zed@mail.example.com, by the old harbour" for i in range(10)]
    texts = [*letters, *[letters[0]] * 100, *["Ask Zorblax."] * 100, *[prose(700 + i) for i in range(140)]]
    terms = personal_data.disclosing_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.term for r in terms.collect()}
    assert "zorblax" in found and not found & set(prose(1, 500).split())


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS"."""
FREE_SOFTWARE = """This file is part of Lamp.

Lamp is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


@pytest.mark.parametrize("text, expected", [
    ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with '
     "the License.\nYou may obtain a copy of the License at", ["Apache-2.0"]),
    ('The ASF licenses this file\n# to you under the Apache License, Version 2.0 (the\n# "License"); you may not use this file '
     "except in compliance\n# with the License.", ["Apache-2.0"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
    ("This project is not licensed under the MIT License.", []),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
     "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", ["MPL-2.0"]),
    ("Released under CC BY 4.0.", ["CC-BY-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    (MIT_TEXT, ["MIT"]),
    (" ".join(MIT_TEXT.split()), ["MIT"]),
    *[("\n".join(f"{mark} {line}".rstrip() for line in MIT_TEXT.split("\n")), ["MIT"]) for mark in ("#", " *", "//", "--")],
    (FREE_SOFTWARE.format(""), ["GPL-3-or-later"]),
    (FREE_SOFTWARE.format("Lesser "), ["LGPL-3-or-later"]),
    (FREE_SOFTWARE.format("Affero "), ["AGPL-3-or-later"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:\n\n * Neither the name of Lamp Inc. nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("This is free and unencumbered software released into the public\ndomain.", ["Unlicense"]),
])
def test_licence_headers(text, expected):
    assert [name for name, _, _ in license_scan.licences(license_scan.licence_sentences(text))] == expected


def test_classifier_on_held_out_documents(spark):
    scores = quality_classifier.quality_scores_of_documents(spark, str(data_root() / "sf0.01")).where("held_out")
    labels = spark.read.parquet(str(data_root() / "sf0.01" / "labels.parquet"))
    rows = scores.join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_language_model(spark, docs, empty):
    texts = {i: prose(i, 40) for i in range(60)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    scores, total = language_model.score_texts(df, df["doc_id"] < 50, RANKS)
    counts = Counter(w for i in range(50) for w in [*texts[i].split(), None])
    assert total == sum(counts.values())
    for row in scores.collect():
        words = [*texts[row.doc_id].split(), None]
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row.score < 0
    assert language_model.score_texts(docs, docs["doc_id"] > 2, RANKS)[0].count() == docs.count()
    assert language_model.score_texts(empty, empty["doc_id"] > 2, RANKS)[0].count() == 0


def test_language_model_learns_from_every_training_text(spark):
    # Each text repeats a word of its own, over more windows than one step takes.
    texts = [(i, " ".join([word] * 2_000), i != 4) for i, word in enumerate(WORDS)]
    blocks = (spark.createDataFrame(texts, "doc_id long, text string, train boolean").coalesce(1)
              .mapInArrow(language_model._describe(RANKS), language_model.BLOCK).checkpoint())
    encoding, size = split_encoding(load_ranks(RANKS)), len(load_ranks(RANKS)) + 1
    tree = attention_model.Tree(language_model.subword_counts(blocks, size))
    moved = (language_model.train_model(blocks, tree)["embedding"] != attention_model.first_parameters(tree)["embedding"]).any(axis=1)
    assert [i for i, word in enumerate(WORDS) if moved[encoding.encode_ordinary(f" {word}")].all()] == [i for i, _, train in texts if train]


@pytest.mark.parametrize("size", [3, 400])
def test_training_step_follows_the_gradient(size):
    draw = np.random.default_rng(size)
    tree = attention_model.Tree(1000 / np.arange(1, size + 1))
    # Common branchings stand in a table, and an id's first decisions are all the others.
    for i, (start, length, rare) in enumerate(zip(tree.starts, tree.lengths, tree.rare)):
        nodes, sides = tree.nodes[start:start + length], tree.sides[start:start + length]
        assert (nodes[:rare] < tree.first_common).all()
        row = np.zeros(tree.common_sides.shape[1])
        row[nodes[rare:] - tree.first_common] = sides[rare:]
        assert (tree.common_sides[i] == row).all()
    before = {k: v + draw.normal(0, 0.3, v.shape) for k, v in attention_model.first_parameters(tree).items()}
    ids, targets = draw.integers(0, size, (2, 5, attention_model.WINDOW))

    def mean(p):
        hidden, _ = attention_model.blend(*np.split(attention_model.projected(p)[ids], 4, axis=2), p["distance"])
        return attention_model.log_probabilities(p, tree, hidden.reshape(-1, attention_model.DIMENSIONS), targets.ravel()).mean()

    after, squares = {k: v.copy() for k, v in before.items()}, {k: np.zeros_like(v) for k, v in before.items()}
    attention_model.train_step(after, squares, tree, ids, targets)
    for name, values in before.items():
        for at in draw.integers(0, values.size, 12):
            ahead, behind = ({**before, name: values.copy()} for _ in range(2))
            ahead[name].flat[at] += 1e-4
            behind[name].flat[at] -= 1e-4
            gradient = (mean(ahead) - mean(behind)) / 2e-4
            assert np.sqrt(squares[name].flat[at]) == pytest.approx(abs(gradient), rel=1e-3, abs=1e-7)
            assert (after[name] - values).flat[at] == pytest.approx(attention_model.RATE * gradient / np.sqrt(gradient ** 2 + 1e-8), rel=1e-2, abs=1e-4)


def test_digest_of_no_spans(spark):
    row = secret_scan.secrets_of_documents(spark, str(data_root() / "sf0.001")).where("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()
