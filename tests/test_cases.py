"""Small hand-made cases for each rule: counts, text, lookups, top-n, ingest and export."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postlens.operators import analytics, lookups, select, text, windows
from postlens.plans import rollups
from postlens.sinks import documents
from postlens.sources import feed
from tests.helpers import at, collect, gazetteer, lexicons, posts_df


# --- windowed counts ----------------------------------------------------------

def test_hashtags_counted_per_tag(spark):
    rows = [{"has_hashtags": True, "hashtags": ["a"]} for _ in range(4)]
    rows += [{"has_hashtags": True, "hashtags": ["a", "b"]} for _ in range(2)]
    out = analytics.hashtag_counts(posts_df(spark, rows))
    assert collect(out, "hashtag", "cnt") == [("a", 6), ("b", 2)]


def test_no_hashtags_no_rows(spark):
    assert analytics.hashtag_counts(posts_df(spark, [{}, {}, {}])).count() == 0


def test_hashtag_case_folded_first_spelling_kept(spark):
    rows = [{"ts": at(1), "has_hashtags": True, "hashtags": ["Spark"]},
            {"ts": at(2), "has_hashtags": True, "hashtags": ["spark"]}]
    assert collect(analytics.hashtag_counts(posts_df(spark, rows)), "hashtag", "cnt") == [("Spark", 2)]


def test_tag_twice_in_one_post_counts_twice(spark):
    rows = [{"has_hashtags": True, "hashtags": ["x", "x"]}]
    assert collect(analytics.hashtag_counts(posts_df(spark, rows)), "hashtag", "cnt") == [("x", 2)]


def test_window_boundary_splits_counts(spark):
    rows = [{"ts": at(59.999), "has_hashtags": True, "hashtags": ["t"]},
            {"ts": at(60), "has_hashtags": True, "hashtags": ["t"]}]
    assert analytics.hashtag_counts(posts_df(spark, rows)).count() == 0


def test_flag_false_gives_no_hashtag_rows(spark):
    rows = [{"has_hashtags": False, "hashtags": ["a"]}]
    assert select.explode_hashtags(posts_df(spark, rows)).count() == 0


def test_links_counted_and_own_host_excluded(spark):
    rows = [{"has_links": True, "links": ["https://a.example/x"]} for _ in range(3)]
    rows += [{"has_links": True, "links": ["https://a.example/x", "https://b.example/y"]},
             {"has_links": True, "links": ["https://b.example/y"]}, {}, {},
             {"has_links": True, "links": ["https://Twitter.com/x", "https://nottwitter.com/x"]},
             {"has_links": True, "links": ["https://Twitter.com/x", "https://nottwitter.com/x"]}]
    out = analytics.link_counts(posts_df(spark, rows))
    assert collect(out, "link_url", "cnt") == [("https://a.example/x", 4), ("https://b.example/y", 2)]


def test_post_types(spark):
    rows = [{"is_retweet": True, "in_reply_to": 5}, {"in_reply_to": 7}, {"in_reply_to": 0}, {"in_reply_to": -1}]
    out = select.classify_posts(posts_df(spark, rows))
    assert collect(out, "id", "post_type") == [(1, "Retweet"), (2, "Reply"), (3, "Original Tweet"),
                                               (4, "Original Tweet")]
    assert sum(r.cnt for r in analytics.post_type_counts(posts_df(spark, rows)).collect()) == 4


def test_client_apps_need_a_whole_anchor(spark):
    rows = [{"source": "web"}, {"source": '<a href="https://x.example/" rel="nofollow">X App</a> more'},
            {"source": '<a href="https://x.example/" rel="nofollow">X App</a>'},
            {"source": '<a href="" rel="nofollow">Empty</a>'},
            {"source": "<a href='https://x.example/'>Single</a>"},
            {"source": '<a href="https://x.example/">X App</a>\n'}]
    out = select.client_apps(posts_df(spark, rows))
    assert collect(out, "id", "app", "app_url") == [(3, "X App", "https://x.example/")]


# --- text ---------------------------------------------------------------------

def test_normalized_tokens_rules(spark):
    df = posts_df(spark, [{"text": "RT @a RTE Café https://t.co/abc #Big-Data Http"}])
    assert [r.word for r in text.normalized_tokens(df).orderBy("pos").collect()] == [
        "caf", "coabc", "#big-data", "http"]


def test_content_words_remove_after_cleaning(spark):
    lex = lexicons(spark)
    df = posts_df(spark, [{"profile_text": "We're mostly at sea"}])
    out = text.content_words(df, lex).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in out] == [(0, "were"), (1, "sea")]


def test_text_bigrams(spark):
    lex = lexicons(spark)
    df = posts_df(spark, [{"text": "king of pop"}, {"text": "data nerd."}, {"text": ",Hello World"}])
    assert collect(text.text_bigrams(df, lex), "id", "pos", "bigram") == [
        (2, 0, "data nerd"), (3, 0, " hello"), (3, 1, "hello world")]


def test_profile_bigrams(spark):
    lex = lexicons(spark)
    df = posts_df(spark, [{"profile_text": "harbour, tide tables. #maps old"},
                          {"profile_text": "ask away | est 1987; y"},
                          {"profile_text": "dusk; lamp lit"}])
    assert collect(text.profile_bigrams(df, lex), "id", "bigram") == [
        (1, "tide tables"), (2, "1987; y"), (2, "away est"), (3, "dusk; lamp"), (3, "lamp lit")]


def test_bio_words_and_phrases_need_two_in_a_window(spark):
    # Word k of the invented vocabulary stands in the bios of k accounts, always before the same word.
    vocabulary = ["quartz", "vellum", "sextant", "plover"]
    bios = [" | ".join(f"{word} x{k}" for k, word in enumerate(vocabulary, 1) if k > account) for account in range(4)]
    df = posts_df(spark, [{"user_id": account, "profile_text": bio} for account, bio in enumerate(bios, 1)])
    words = {(w, k) for k, word in enumerate(vocabulary, 1) if k > 1 for w in (word, f"x{k}")}
    found = set(collect(analytics.profile_topic_counts(df, lexicons(spark)), "word", "cnt"))
    assert {row for row in found if row[0] != "|"} == words
    phrases = {r.bigram: r.cnt for r in analytics.profile_bigram_counts(df, lexicons(spark)).collect()}
    assert {f"{word} x{k}": k for k, word in enumerate(vocabulary, 1) if k > 1}.items() <= phrases.items()


def test_repeat_poster_counts_twice_for_topics_once_for_phrases(spark):
    rows = [{"user_id": 7, "ts": at(1), "profile_text": "data nerd"},
            {"user_id": 7, "ts": at(2), "profile_text": "data nerd"}]
    lex = lexicons(spark)
    assert collect(analytics.profile_topic_counts(posts_df(spark, rows), lex), "word", "cnt") == [
        ("data", 2), ("nerd", 2)]
    assert analytics.profile_bigram_counts(posts_df(spark, rows), lex).count() == 0


# --- lookups ------------------------------------------------------------------

def test_lexicons(spark):
    rows = {(r.lexicon, r.term): r.label for r in lexicons(spark).collect()}
    terms = {name: {term for lexicon, term in rows if lexicon == name} for name in ("general", "profile", "bigram", "name")}
    assert terms["profile"] - terms["general"] == {"living", "mostly", "here"} and terms["general"] < terms["profile"]
    assert terms["bigram"] == {"est 1987", "ask away"}
    assert {term: rows["name", term] for term in terms["name"]} == {"oswin": "Male", "tilde": "Female", "marlo": "Female"}


@pytest.mark.parametrize("name, label", [
    ("OSWIN of the hills", "Male"), ("Tilde", "Female"), ("marlo", "Female"), (" Tilde", ""), ("Tilde-Ann", ""), ("    ", ""), ("", "")])
def test_gender_comes_from_the_first_word_as_written(spark, name, label):
    found = lookups.label_gender(posts_df(spark, [{"account_name": name}]), lexicons(spark)).first()
    assert found.gender == label


# What each free-text location resolves to, by rule.
PLACES = {
    "any case and padding": ("  pOrT vEsSa ", "Vessa, Inner Isles, Westreach, Oria", 4, "OR-VES"),
    "the first file before an earlier part": ("Dunmar, westreach", "Westreach, Oria", 2, "OR-WES"),
    "the leftmost part within a file": ("the realm, vessa", "Oria", 1, "OR-ALL"),
    "parts do not tell places apart": ("vessa, low plain", "Vessa, Inner Isles, Westreach, Oria", 4, "OR-VES"),
    "the later line of a file": ("skerry", "Skerry, Far Isles, Westreach, Oria", 4, "OR-FAR"),
    "no code in the second file": ("somewhere,lp", "Low Plain, Oria", 3, ""),
    "whole parts only": ("near vessa", "", 0, ""),
    "nothing": ("", "", 0, ""),
}


def test_places(spark):
    df = posts_df(spark, [{"text": rule, "profile_location": place[0]} for rule, place in PLACES.items()])
    found = lookups.resolve_locations(df, gazetteer(spark)).collect()
    assert {r.text: (r.profile_location, r.location, r.accuracy, r.iso_code) for r in found} == PLACES
    assert all((r.lat is None) == (r.accuracy == 0) for r in found)


def test_large_gazetteer_join_path_matches_set_path(spark):
    from tests.conftest import data_root
    data_dir = str(data_root() / "sf0.01")
    from postlens.plans import archive_jobs
    posts = archive_jobs.posts(spark, data_dir).select("id", "ts", "profile_location")
    gaz = archive_jobs.gazetteer(spark, data_dir)
    by_set = lookups.resolve_locations(posts, gaz)
    by_join = lookups.resolve_locations(posts, gaz, max_set_rows=10)
    assert by_set.count() == by_join.count() == posts.count()
    assert by_set.exceptAll(by_join).count() == 0


# --- first seen and top-n -----------------------------------------------------

def test_top_influencers_once_each(spark):
    # Twelve made-up accounts, each posting twice in one window and once in the next, where two more fall silent.
    names = ["ash", "birch", "cedar", "elm", "fir", "gum", "hazel", "ivy", "juniper", "larch", "maple", "oak"]
    reach = {name: 70 + 13 * k for k, name in enumerate(names)}
    rows = [{"ts": at(2 * k + turn), "screen_name": n, "followers": reach[n]} for turn in (0, 1) for k, n in enumerate(names)]
    rows += [{"ts": at(60 + k), "screen_name": n, "followers": reach[n]} for k, n in enumerate(names[2:])]
    out = analytics.top_influencers(posts_df(spark, rows)).orderBy("window_start", "rank").collect()
    assert [r.screen_name for r in out] == 2 * names[:1:-1]
    assert [r.followers for r in out] == 2 * [reach[n] for n in names[:1:-1]]


def test_first_seen_versus_latest_in_window(spark):
    rows = [{"ts": at(1), "screen_name": "u", "followers": 100},
            {"ts": at(61), "screen_name": "u", "followers": 900}]
    frozen = analytics.top_influencers(posts_df(spark, rows))
    fresh = analytics.top_influencers_fresh(posts_df(spark, rows))
    assert [r.followers for r in frozen.orderBy("window_start").collect()] == [100, 100]
    assert [r.followers for r in fresh.orderBy("window_start").collect()] == [100, 900]


def test_first_seen_keeps_row_count(spark):
    rows = [{"ts": at(2), "screen_name": "u", "followers": 5}, {"ts": at(1), "screen_name": "u", "followers": 3},
            {"ts": at(3), "screen_name": "v", "followers": 8}]
    out = windows.first_seen(select.attribute_authors(posts_df(spark, rows)), "screen_name",
                             ("account_name", "img_url", "followers"))
    assert collect(out, "id", "followers") == [(1, 3), (2, 3), (3, 8)]


def test_tied_scores_collapse_to_latest(spark):
    rows = [{"ts": at(1), "screen_name": "a", "followers": 5}, {"ts": at(2), "screen_name": "b", "followers": 5},
            {"ts": at(3), "screen_name": "c", "followers": 3}]
    df = windows.with_window(posts_df(spark, rows))
    collapsed = windows.top_n_per_window(df, "followers", 3, cols=("screen_name",))
    kept = windows.top_n_per_window(df, "followers", 3, cols=("screen_name",), ties="keep")
    assert [r.screen_name for r in collapsed.orderBy("rank").collect()] == ["b", "c"]
    assert sorted(r.screen_name for r in kept.collect()) == ["a", "b", "c"]


def test_recent_retweets_limit_is_strict(spark):
    as_of = "2026-05-21 12:00:00"
    rows = [{"ts": at(0), "is_retweet": True, "retweet_id": 9, "retweet_screen_name": "o"},
            {"ts": at(1), "is_retweet": True, "retweet_id": 9, "retweet_screen_name": "o"}]
    out = select.recent_retweets(posts_df(spark, rows), as_of).collect()
    assert [r.id for r in out] == [2]
    assert out[0].permalink == "https://twitter.com/o/status/9"


# --- rollups ------------------------------------------------------------------

def test_nested_leaderboard_limits_each_level(spark):
    rows = [("i1", "a1", "s1", 10), ("i1", "a1", "s2", 30), ("i1", "a2", "s3", 20), ("i2", "a3", "s4", 25),
            ("i3", "a4", "s5", 5)]
    df = spark.createDataFrame(rows, "img_url string, account_name string, screen_name string, followers bigint")
    out = rollups.nested_top(df, ["img_url", "account_name", "screen_name"], "followers", "max", 2, "followers")
    assert collect(out, "img_url", "account_name", "screen_name", "followers") == [
        ("i1", "a1", "s1", 10), ("i1", "a1", "s2", 30), ("i1", "a2", "s3", 20), ("i2", "a3", "s4", 25)]


def test_leaderboard_with_one_image_for_many_authors(spark):
    rows = [("default.png", f"name {k % 40}", f"user{k}", k) for k in range(400)] + [("own.png", None, "solo", 1000), (None, "x", "y", 5000)]
    posts = spark.createDataFrame(rows, "img string, name string, who string, n int")
    got = rollups.nested_top(posts, ["img", "name", "who"], "n", "max", 2, "n").collect()
    assert {tuple(row) for row in got} == {("own.png", None, "solo", 1000), *(
        ("default.png", f"name {k % 40}", f"user{k}", k) for k in (358, 359, 398, 399))}


def test_top_terms_share_uses_all_labels(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2)], "label string, cnt bigint")
    out = rollups.top_terms(df, "label", 2, share=True).orderBy("rank").collect()
    assert [(r.label, r.total, round(r.share, 3), r.rank) for r in out] == [("a", 5, 0.5, 1), ("b", 3, 0.3, 2)]


# --- feed ingest and export ---------------------------------------------------

def _feed(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values, start=1)], "seq bigint, value string")


# Made-up feed messages: a retweet, a limit notice, a delete notice, truncated JSON and a blank line.
STATUS = json.dumps({
    "id": 5, "created_at": "Sat May 16 12:00:02 +0000 2026", "text": "RT @o: hi", "source": "web", "lang": "en",
    "in_reply_to_status_id": None,
    "user": {"id": 1, "name": "Oswin", "screen_name": "o", "followers_count": 3, "verified": False},
    "entities": {"hashtags": [{"text": "Tag"}], "urls": []},
    "retweeted_status": {"id": 9, "text": "hi there", "retweet_count": 4,
                         "user": {"name": "O", "screen_name": "o", "followers_count": 10, "favourites_count": 99}},
})


def test_routing_and_ingest(spark):
    raw = _feed(spark, [STATUS, '{"limit":{"track":7,"timestamp_ms":"1778932854612"}}',
                        '{"delete":{"status":{"id":1}}}', '{"created_at":"Sat May', "   ",
                        '{"created_at":"not a date","id":6,"user":{}}'])
    kinds = collect(feed.route_messages(raw), "seq", "kind")
    assert kinds == [(1, "post"), (2, "limit"), (3, "other"), (4, "other"), (5, "other"), (6, "post")]
    posts = feed.ingest_json_posts(raw).collect()
    assert len(posts) == 1
    p = posts[0]
    assert (p.text, p.retweet_followers, p.in_reply_to, p.is_retweet, p.hashtags, p.has_links) == (
        "hi there", 10, -1, True, ["Tag"], False)
    assert collect(feed.limit_notices(raw), "seq", "limited") == [(2, 7)]
    assert collect(feed.malformed_feed_messages(raw), "seq") == [(4,), (6,)]


def test_documents_strip_non_ascii_only_in_export(spark):
    rows = [{"ts": at(1), "has_hashtags": True, "hashtags": ["café", "café"]}]
    table = analytics.hashtag_counts(posts_df(spark, rows))
    assert [r.hashtag for r in table.collect()] == ["café"]
    doc = json.loads(documents.result_documents(table, "hashtags").first().doc)
    assert doc["hashtag"] == "caf" and doc["cnt"] == 2 and isinstance(doc["timestamp"], int)


# One made-up row of each result, and its document.
MADE_UP_DOCUMENTS = {
    "hashtags": ("'Früh' AS hashtag", {"hashtag": "Frh", "cnt": 3}),
    "count": ("'Reply' AS post_type", {"tweetType": "Reply", "cnt": 3}),
    "links": ("'https://a.example/é' AS link_url", {"linkUrl": "https://a.example/", "cnt": 3}),
    "source": ("'Büro' AS app, 'https://b.example' AS app_url", {"source": "Büro", "sourceUrl": "https://b.example", "cnt": 3}),
    "gender": ("'Female' AS gender", {"gender": "Female", "cnt": 3}),
    "geo": ("'Vessa, Oria' AS location, 'Vessa' AS town, '' AS area, '' AS region, 'Oria' AS country, 10.5D AS lat, -3.25D AS lon, "
            "4 AS accuracy, 'OR-VES' AS iso_code",
            {"location": "Vessa, Oria", "town": "Vessa", "area": "", "region": "", "country": "Oria",
             "locationGeo": "10.5000000,-3.2500000", "accuracy": 4, "iso31662": "OR-VES", "count": 3}),
    "profile-topics": ("'#ñandu' AS word, true AS is_hashtag", {"word": "#andu", "isHashtag": True, "cnt": 3}),
    "profile-bigrams": ("'tide tables' AS bigram", {"word": "tide tables", "cnt": 3}),
    "influencers": ("1 AS rank, 9L AS followers, 'ann' AS screen_name, 'Änn' AS account_name, 'i' AS img_url",
                    {"screenName": "ann", "accountName": "Änn", "imgUrl": "i", "numFollowers": 9}),
    "retweets": ("1 AS rank, 9L AS retweet_count, 5L AS post_id, 'ann' AS screen_name, 'Ann' AS account_name, 'i' AS img_url, "
                 "'é' AS text, 'p' AS permalink",
                 {"tweetId": 5, "numRetweets": 9, "screenName": "ann", "accountName": "Ann", "imgUrl": "i", "tweetText": "é", "tweetLink": "p"}),
}


@pytest.mark.parametrize("result", MADE_UP_DOCUMENTS)
def test_document_of_each_result(spark, result):
    columns, fields = MADE_UP_DOCUMENTS[result]
    table = spark.sql(f"SELECT timestamp_seconds(60) AS window_start, timestamp_seconds(120) AS window_end, 3L AS cnt, "
                      f"timestamp_seconds(61) AS first_ts, {columns}")
    first = 60_000 if result in ("influencers", "retweets") else 61_000
    assert json.loads(documents.result_documents(table, result).first().doc) == fields | {"timestamp": first}


def test_tracking_filters(spark):
    rules = spark.createDataFrame([(1, "term", " Harbor League "), (2, "term", "#QuayCup"), (3, "user", " 42"),
                                   (4, "lang", "EN")], "rule_id bigint, kind string, value string")
    from postlens.sources.lookups import followed_users, tracked_languages, tracked_terms
    rows = [{"text": "the league of the harbor", "lang": "en"}, {"text": "#harbor-league", "lang": "en"},
            {"text": "go #quaycup", "lang": "en"}, {"text": "quaycup", "lang": "en"},
            {"text": "nothing", "user_id": 42, "lang": "EN"}, {"text": "harbor league", "lang": "fr"},
            {"text": "Harbor #league", "lang": ""}]
    df = posts_df(spark, rows)
    terms, users, langs = tracked_terms(rules), followed_users(rules), tracked_languages(rules)
    assert collect(select.track_terms(df, terms), "id") == [(1,), (2,), (3,), (6,), (7,)]
    assert collect(select.follow_users(df, users), "id") == [(5,)]
    assert collect(select.filter_languages(df, langs), "id") == [(1,), (2,), (3,), (4,), (5,)]
    assert collect(select.tracked_posts(df, terms, users, langs), "id") == [(1,), (2,), (3,), (5,)]
    no_rules = rules.where(F.lit(False))
    assert select.tracked_posts(df, tracked_terms(no_rules), followed_users(no_rules),
                                tracked_languages(no_rules)).count() == len(rows)


def test_many_terms_are_joined_with_the_same_result(spark):
    from tests.conftest import data_root
    from postlens.plans import archive_jobs
    from postlens.sources.lookups import tracked_terms
    data_dir = str(data_root() / "sf0.01")
    posts, terms = archive_jobs.posts(spark, data_dir), tracked_terms(spark.read.parquet(f"{data_dir}/track_rules.parquet"))
    in_row, joined = select.track_terms(posts, terms), select.track_terms(posts, terms, max_terms=1)
    assert in_row.columns == joined.columns
    assert in_row.count() == joined.count() > 0 and in_row.exceptAll(joined).isEmpty()


def test_feed_messages_are_read_strictly(spark):
    from postlens.sources import feed
    # Made up for the test, some deliberately malformed.
    post = '{"created_at": "Sat May 16 12:00:02 +0000 2026", "id": 5, "user": {"id": 1}}'
    cases = [
        (post, "post", True), (f" \n{post} ", "post", True),
        (post.replace("5,", "5.0,"), "post", True),
        (post.replace('{"id": 1}', '{"followers_count": "many"}'), "post", True),
        (post.replace("Sat", "Xxx"), "post", False), (post.replace("+0000", "+0100"), "post", False),
        (post.replace("5,", '"5",'), "other", False), (post.replace("5,", "NaN,"), "other", False),
        (post + " more", "other", False), (post + post, "other", False), (f"{post},{post}", "other", False),
        (post.replace('"', "'"), "other", False), (post[:-1], "other", False), ("", "other", False),
        (None, "other", False), ('{"limit": {"track": 7, "timestamp_ms": "1000"}}', "limit", False),
        ('{"limit": {"track": "7", "timestamp_ms": "1000"}}', "other", False),
    ]
    raw = spark.createDataFrame([(k, value) for k, (value, _, _) in enumerate(cases)], "seq long, value string")
    assert collect(feed.route_messages(raw), "seq", "kind") == [(k, kind) for k, (_, kind, _) in enumerate(cases)]
    posts = feed.ingest_json_posts(raw)
    assert collect(posts, "seq", "id") == [(k, 5) for k, (_, _, read) in enumerate(cases) if read]
    assert posts._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_long_stop_lists_are_joined_with_the_same_result(spark, monkeypatch):
    from postlens.operators import broadcast
    from postlens.plans import archive_jobs
    from tests.conftest import data_root
    data_dir = str(data_root() / "sf0.001")
    jobs = (archive_jobs.content_words, archive_jobs.text_bigrams, archive_jobs.profile_bigrams,
            archive_jobs.profile_topic_counts)
    in_plan = [sorted(map(tuple, job(spark, data_dir).collect())) for job in jobs]

    def too_large(*args, **kwargs):
        raise broadcast.LookupTooLarge("forced for the test")

    monkeypatch.setattr(text, "lookup_values", too_large)
    assert [sorted(map(tuple, job(spark, data_dir).collect())) for job in jobs] == in_plan
    assert all(in_plan[:3])
