"""First-seen values on a stream: they live for a given time, and leave the state afterwards."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators import analytics
from postlens.streaming import live
from tests.helpers import at, posts_df

HOUR, DAY = 3600, 86400


def top_authors(spark, batches: list[list[dict]], **settings) -> tuple[list[tuple], str]:
    """Ranked authors per closed window, with one micro-batch per list of posts; and the folder of the run."""
    landing, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chosen = live.StreamSettings(results=("influencers",), max_age=None, **settings)
    live.ensure_result_tables(spark, f"{out}/results", chosen.results)
    for rows in batches:
        posts_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = live.read_stream(spark, landing, posts_df(spark, []).schema)
        live.run_results(stream, None, chosen, f"{out}/results", f"{out}/checkpoints")
    found = live.read_result_tables(spark, f"{out}/results", chosen.results)["influencers"]
    return sorted((r.window_start, r["rank"], r.screen_name, r.followers) for r in found.collect()), out


def post(number: int, seconds: float, name: str, followers: int) -> dict:
    return {"id": number, "ts": at(seconds), "screen_name": name, "followers": followers}


BATCHES = [
    [post(1, 0, "ann", 10), post(2, 20, "ben", 7), post(3, 30, "ann", 11)],
    [post(4, 10, "ben", 99), post(5, 3 * HOUR, "ann", 12), post(6, DAY - 10, "ann", 13), post(7, DAY + 10, "ann", 14), post(8, DAY + 20, "ann", 15)],
    [post(9, 3 * DAY, "cat", 1), post(10, 3 * DAY + 5, "ann", 16)],
    [post(11, 4 * DAY, "dan", 1)],
]


def expected(life: float) -> list[tuple]:
    """Each author's rows in order of time, with the values of the life they fall in."""
    first, windows = {}, defaultdict(dict)
    for row in sorted((row for rows in BATCHES for row in rows), key=lambda r: (r["ts"], r["id"])):
        since = first.get(row["screen_name"])
        if since is None or (row["ts"] - since["ts"]).total_seconds() >= life:
            since = first[row["screen_name"]] = row
        start = row["ts"].replace(second=0)
        if start < at(4 * DAY - 2 * HOUR):
            windows[start][since["followers"]] = row["screen_name"]
    return sorted((start, rank, scores[score], score) for start, scores in windows.items()
                  for rank, score in enumerate(sorted(scores, reverse=True), 1))


@pytest.mark.parametrize("time_to_live, seconds", [("1 day", DAY), ("30 days", 30 * DAY), (None, 10**9)])
def test_values_hold_for_their_time_to_live(spark, time_to_live, seconds):
    assert top_authors(spark, BATCHES, time_to_live=time_to_live)[0] == expected(seconds)


def test_expired_values_leave_the_state(spark):
    _, out = top_authors(spark, BATCHES, time_to_live="1 day")
    held = (spark.read.format("statestore").option("operatorId", 0).option("stateVarName", "first")
            .load(f"{out}/checkpoints/influencers"))
    assert {r.key.screen_name for r in held.collect()} == {"cat", "ann"}


def test_a_long_life_gives_the_batch_result(spark):
    rows = [row for batch in BATCHES for row in batch]
    batch = analytics.top_influencers(posts_df(spark, rows)).where(F.col("window_end") <= F.lit(at(4 * DAY - 2 * HOUR)))
    assert sorted((r.window_start, r["rank"], r.screen_name, r.followers) for r in batch.collect()) == expected(10**9)
