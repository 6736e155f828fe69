"""Retweet influence against an exact solution, and what removing a tracking rule loses."""

from __future__ import annotations

from collections import Counter

import numpy as np

from postlens.operators.influence import retweet_influence
from postlens.operators import select
from postlens.plans import archive_jobs
from postlens.sources import lookups
from tests.conftest import data_root
from tests.helpers import posts_df


def exact_scores(retweets: set[tuple[int, str, str]]) -> dict[str, float]:
    counts = Counter((b, a) for _, b, a in retweets)
    names = sorted({name for pair in counts for name in pair})
    at = {name: k for k, name in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for (b, a), n in counts.items():
        flow[at[a], at[b]] = n
    given = flow.sum(axis=0)
    flow = np.where(given > 0, flow / np.maximum(given, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))))


def check(posts) -> None:
    retweets = {(r.id, r.screen_name, r.retweet_screen_name) for r in posts.where("is_retweet").collect()
                if r.screen_name != r.retweet_screen_name and r.screen_name and r.retweet_screen_name}
    exact, found = exact_scores(retweets), retweet_influence(posts).collect()
    assert {r.screen_name for r in found} == set(exact)
    assert all(abs(r.score / exact[r.screen_name] - 1) < 1e-4 for r in found)
    assert abs(sum(r.score for r in found) - 1) < 1e-9
    assert sum(r.retweets for r in found) == len(retweets)


def test_influence_of_the_archive(spark):
    check(archive_jobs.posts(spark, str(data_root() / "odd")))


def test_influence_in_a_circle_and_without_retweets(spark):
    def retweet(by: str, of: str) -> dict:
        return {"is_retweet": True, "screen_name": by, "retweet_screen_name": of}

    # Made-up accounts: a circle of three, one that only retweets, one that only is retweeted.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "a"), ("d", "e"), ("A", "a"), ("a", "a"), ("", "a")]
    check(posts_df(spark, [retweet(*pair) for pair in pairs]))
    assert retweet_influence(posts_df(spark, [{"text": "no retweet"}])).isEmpty()


def test_a_rule_loses_only_its_own_posts(spark):
    data_dir = str(data_root() / "sf0.01")
    posts = archive_jobs.posts(spark, data_dir)
    rules = spark.read.parquet(f"{data_dir}/track_rules.parquet")
    terms, users, langs = lookups.tracked_terms(rules), lookups.followed_users(rules), lookups.tracked_languages(rules)
    report = archive_jobs.tracking_rule_report(spark, data_dir).where("kind = 'term'").orderBy("only_posts", ascending=False).first()
    assert report.only_posts > 0
    every = select.tracked_posts(posts, terms, users, langs).select("id").distinct().count()
    fewer = select.tracked_posts(posts, terms.where(terms["term"] != report.value), users, langs).select("id").distinct().count()
    assert every - fewer == report.only_posts


def test_terms_match_by_their_words(spark):
    texts = spark.createDataFrame([(1, "Goal! late goal"), (2, "#Goal for the city"), (3, "city goals"), (4, ""), (5, "goal_city")], "id long, text string")
    terms = spark.createDataFrame([("goal",), ("#goal",), ("city goal",), ("goal  goal",)], "term string")
    found = {(r.id, r.term) for r in select.matching_terms(texts, terms, "id").collect()}
    assert found == {(1, "goal"), (1, "goal  goal"), (2, "goal"), (2, "#goal"), (2, "city goal"), (2, "goal  goal")}
