"""Licences named in texts, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences, which
gives it an identifier.  A licence rule is an ordered sequence of identifiers;
a document has a licence where its own sequence contains the rule's.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.text import read_documents

# How a sentence that names a licence begins, and what may follow the name.
GRANT = (r"((this|the|all|our) (\S+ ){0,6}?(is|are) )?(also |hereby |dual[- ])?(made )?"
         r"(released|licensed|distributed|available|provided|subject) (under|to) (the |a )?(terms (and conditions )?of )?(the |a )?")
REST = r"( \(the \Wlicen[cs]e\W\))?(\W+(see|you may|a copy) .*)?"
VERSION = r",? (version |v\.? ?)?(?P<v>[\d.]+)"
FREE_SOFTWARE = (r"(\S+ ){{1,6}}is free software[:;,] you can redistribute it and/or modify it under the terms of the gnu {}"
                 r"general public licen[cs]e as published by the free software foundation"
                 r"[,;] either version (?P<v>[\d.]+) of the licen[cs]e,? or \(at your option\) any later version")

# Identifier and normalised wording of known sentences.  A group named "v" is a version, which becomes
# part of the identifier.
SENTENCES = (
    ("grant-mit", GRANT + r"mit licen[cs]e( \(mit\))?" + REST),
    ("grant-apache", rf"({GRANT}|the asf licenses this file to you under the )apache licen[cs]e{VERSION}{REST}"),
    ("grant-gpl", GRANT + r"gnu general public licen[cs]e" + VERSION + REST),
    ("grant-lgpl", GRANT + r"gnu lesser general public licen[cs]e" + VERSION + REST),
    ("grant-agpl", GRANT + r"gnu affero general public licen[cs]e" + VERSION + REST),
    ("grant-mpl", GRANT + r"mozilla public licen[cs]e" + VERSION + REST),
    ("grant-cc", GRANT + r"(cc|creative commons)[ -](?P<v>(by|zero|attribution)(-(nc|noncommercial))?(-(sa|sharealike|nd|noderivatives))?"
                         r"[ -][\d.]+)( international)?( licen[cs]e)?" + REST),
    ("free-software", FREE_SOFTWARE.format("")),
    ("free-software-lgpl", FREE_SOFTWARE.format("lesser ")),
    ("free-software-agpl", FREE_SOFTWARE.format("affero ")),
    ("permission-mit", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                       r"and associated documentation files .*"),
    ("notice-mit", r"the above copyright notice and this permission notice shall be included in all copies or "
                   r"substantial portions of the software"),
    ("permission-isc", r"permission to use, copy, modify, and/?(or)? distribute this software for any purpose with or "
                       r"without fee is hereby granted, provided that .*"),
    ("redistribution-bsd", r"redistribution and use in source and binary forms, with or without modification, are "
                           r"permitted provided that the following conditions are met.*"),
    ("no-endorsement", r"neither the name of .* may be used to endorse or promote products derived from this software "
                       r"without specific prior written permission"),
    ("public-domain", r"this is free and unencumbered software released into the public domain"),
)
# Terms of a Creative Commons licence that identifiers shorten.
SHORT = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd"}
PATTERNS = tuple((name, re.compile(wording)) for name, wording in SENTENCES)

# Licence and the identifiers that make it up, in order; "*" takes the version of the sentence.  Where
# two rules begin at the same sentence, the longer one holds.
RULES = (
    ("MIT", ("grant-mit",)),
    ("MIT", ("permission-mit", "notice-mit")),
    ("ISC", ("permission-isc",)),
    ("Apache-*", ("grant-apache",)),
    ("GPL-*", ("grant-gpl",)),
    ("GPL-*-or-later", ("free-software",)),
    ("LGPL-*", ("grant-lgpl",)),
    ("LGPL-*-or-later", ("free-software-lgpl",)),
    ("AGPL-*", ("grant-agpl",)),
    ("AGPL-*-or-later", ("free-software-agpl",)),
    ("MPL-*", ("grant-mpl",)),
    ("CC-*", ("grant-cc",)),
    ("BSD-3-Clause", ("redistribution-bsd", "no-endorsement")),
    ("BSD-2-Clause", ("redistribution-bsd",)),
    ("Unlicense", ("public-domain",)),
)
LONGEST_FIRST = tuple(sorted(RULES, key=lambda rule: -len(rule[1])))

# Words of which every known sentence has one; a text without any is not split into sentences.
CUE = re.compile(r"licen[cs]e|permi|redistribution|unencumbered|endorse|commons|\bcc\b", re.IGNORECASE)
# What begins a line of a comment, or fills one without words.
MARKS = r"[\s#*/;%!<>=-]"
# A sentence ends at an end mark before white space, at the colon before a list of conditions, and at a line without
# words.  The full stop of "v. 2.0" or "Inc. nor" ends none.
SENTENCE_END = re.compile(
    r"(?<=[.!?])(?!((?<=\b[Vv]\.)|(?<=\b[Ii]nc\.)|(?<=\b[Ll]td\.)|(?<=\b[Cc]orp\.))" + MARKS + r"+[a-z0-9])\s+"
    r"|(?<=conditions:)\s+|\n" + MARKS + r"*\n")

FOUND = "n_sentences int, licenses array<string>, spans string"


def normalised(sentence: str) -> str:
    """Lower case, comment marks and repeated white space gone, no end mark."""
    return " ".join(re.sub(rf"(?m)^{MARKS}+", " ", sentence).lower().split()).strip(" .!?*#/")


def licence_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """(identifier, version, start, end) of each known sentence, in order; offsets are code points."""
    if not CUE.search(text):
        return []
    found, start = [], 0
    for end, following in [*((m.start(), m.end()) for m in SENTENCE_END.finditer(text)), (len(text), len(text))]:
        sentence = text[start:end]
        # A sentence may follow unpunctuated lines, so each later line is tried as a beginning as well.
        for at in [0, *(m.end() for m in re.finditer("\n", sentence))] if CUE.search(sentence) else []:
            plain = normalised(sentence[at:])
            match = next(((name, m) for name, pattern in PATTERNS if (m := pattern.fullmatch(plain))), None)
            if match:
                found.append((match[0], match[1].groupdict().get("v") or "", start + at, end))
                break
        start = following
    return found


def licences(sentences: list[tuple[str, str, int, int]]) -> list[tuple[str, int, int]]:
    """(licence, start, end) of each rule whose identifiers occur in order; other known sentences may lie between."""
    found, used = [], set()
    for first in range(len(sentences)):
        for name, rule in LONGEST_FIRST if first not in used else ():
            places, at = [], first
            for wanted in rule:
                at = next((k for k in range(at, len(sentences)) if k not in used and sentences[k][0] == wanted), None)
                if at is None:
                    break
                places.append(at)
            if len(places) == len(rule) and places[0] == first:
                version = "-".join(SHORT.get(w, w) for w in re.split("[ -]", sentences[first][1])).upper()
                found.append((name.replace("*", version), sentences[first][2], sentences[places[-1]][3]))
                used.update(places)
                break
    return found


def licences_in(text: str = "text") -> Column:
    """A struct with the licences named in each text; none for an empty or null one."""

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            sentences = licence_sentences(text or "")
            named = licences(sentences)
            rows.append((len(sentences), sorted({name for name, _, _ in named}),
                         ",".join(f"{name}:{start}:{end}" for name, start, end in named)))
        return pd.DataFrame(rows, columns=["n_sentences", "licenses", "spans"])

    return scan(F.col(text))


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    return read_documents(spark, data_dir).select("doc_id", licences_in().alias("found")).select("doc_id", "found.*")
