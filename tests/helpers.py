"""Builders for small hand-made inputs.

All names, places, word lists and posts here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from postlens.schema import POST_COLUMNS, POST_SCHEMA
from postlens.sources.lookups import load_gazetteer, load_lexicons

T0 = datetime(2026, 5, 16, 12, 0, 0)

DEFAULTS = {
    "id": 0, "ts": T0, "text": "", "lang": "", "user_id": 0, "screen_name": "", "account_name": "",
    "img_url": "", "followers": 0, "verified": False, "profile_text": "", "profile_location": "",
    "in_reply_to": -1, "source": "", "has_links": False, "links": [], "has_hashtags": False, "hashtags": [],
    "is_retweet": False, "retweet_id": 0, "retweet_count": 0, "retweet_followers": 0,
    "retweet_screen_name": "", "retweet_account_name": "", "retweet_img_url": "",
}


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def posts_df(spark, rows: list[dict]):
    """Posts with every unset column at its sentinel default and ids 1, 2, ... unless given."""
    data = []
    for i, row in enumerate(rows):
        rec = {**DEFAULTS, "id": i + 1, **row}
        data.append(tuple(rec[c] for c in POST_COLUMNS))
    return spark.createDataFrame(data, POST_SCHEMA)


# Invented for the tests: filler words, more of them for bios, set phrases, and first names, one of them on both lists.
GENERAL_STOP = ["at", "by", "its", "we're", "of"]
PROFILE_STOP = ["living", "mostly", "here"]
STOP_BIGRAMS = ["est 1987", "ask away"]
MALE_NAMES = ["Oswin", "marlo"]
FEMALE_NAMES = ["tilde", "Marlo"]


def lexicon_lines(spark, general=GENERAL_STOP, profile=PROFILE_STOP, bigrams=STOP_BIGRAMS,
                  male=MALE_NAMES, female=FEMALE_NAMES):
    rows, line_id = [], 0
    for order, (name, entries) in enumerate([("general_stop", general), ("profile_stop", profile),
                                             ("stop_bigrams", bigrams), ("male_names", male),
                                             ("female_names", female)], start=1):
        for no, entry in enumerate(list(entries) + [""], start=1):
            line_id += 1
            rows.append((line_id, name, order, no, entry))
    return spark.createDataFrame(rows, "line_id bigint, list_name string, list_order int, line_no int, entry string")


def lexicons(spark, **kw):
    return load_lexicons(lexicon_lines(spark, **kw))


# An invented country in two files: islands, which go first and have codes, and the mainland, which has none.
ISLAND_LINES = [
    "vessa|Port Vessa,Vessa,Inner Isles,Westreach,Oria,4,10.5,-3.25,OR-VES",
    "inner isles,,Inner Isles,Westreach,Oria,3,10.6,-3.3,OR-INN",
    "westreach,,,Westreach,Oria,2,11.0,-3.0,OR-WES\r",
    "oria|the realm,,,,Oria,1,12.0,-2.0,OR-ALL",
    "skerry,Skerry,Outer Isles,Westreach,Oria,4,10.1,-4.5,OR-OUT",
    "skerry,Skerry,Far Isles,Westreach,Oria,4,10.2,-4.6,OR-FAR",
]
MAINLAND_LINES = [
    "dunmar,Dunmar,Low Plain,,Oria,4,14.5,1.5",
    "low plain|LP,,Low Plain,,Oria,3,14.0,1.0",
    "vessa,Vessa,High Plain,,Oria,4,15.5,2.5",
]


def gazetteer(spark, first=ISLAND_LINES, second=MAINLAND_LINES):
    rows, line_id = [], 0
    for rank, (name, lines) in enumerate([("islands.csv", first), ("mainland.csv", second)], start=1):
        for no, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, rank, no, line))
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, file_rank int, line_no int, line string")
    return load_gazetteer(df)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
