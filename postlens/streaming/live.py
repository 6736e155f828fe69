"""Live jobs: keep the result tables current from a post stream.

A post stream (from the raw JSON feed, binary records or landed post files)
is enriched with the same functions as the batch jobs, given a watermark,
and fanned out into one streaming query per result.  Windowed counts are
append-mode aggregations, so each window is written once, when the
watermark passes its end.  The two top-n results keep first-seen values as
keyed state, for as long as a time-to-live says, and rank each closed window
inside ``foreachBatch``.  Every
query has its own checkpoint, and every write is keyed by the micro-batch
id, so a restart neither loses nor repeats windows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import keep_rows, tumbling, window_bounds
from postlens.operators import analytics, select, text
from postlens.operators.windows import DEFAULT_SIZE, top_n_per_window
from postlens.plans import results
from postlens.sinks import store
from postlens.streaming.state import first_seen_windows, rocksdb_state


@dataclass(frozen=True)
class OwnResult:
    """A caller's own result beside the built-in ones.

    ``make`` turns the enriched posts, with their watermark, into an append-mode stream
    with ``window_start`` and ``window_end``.  The description names its jobs in Spark's
    logs, and ``target`` is the folder of its table if that isn't to lie with the others.
    """

    name: str
    make: Callable[[DataFrame], DataFrame]
    description: str = ""
    target: str | None = None


@dataclass(frozen=True)
class StreamSettings:
    """How a live job windows and bounds its state.

    ``max_age`` limits the age of retweets that can be ranked, at ``as_of`` or the current
    time.  First-seen values are forgotten after ``time_to_live``, or never.
    """

    size: str = DEFAULT_SIZE
    lateness: str = "2 hours"
    as_of: str | None = None
    max_age: str | None = "5 days"
    time_to_live: str | None = None
    link_exclude: str = "twitter.com/"
    top_n: int = 10
    results: tuple[str, ...] = tuple(results.RESULTS)
    trigger: dict = field(default_factory=lambda: {"availableNow": True})


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """A message topic as a raw feed stream: (seq, received_at, value binary).

    Needs Spark's Kafka connector on the classpath.  The partition offset
    (with the partition in the high bits) serves as ``seq``; decode ``value``
    with ``sources.avro`` (binary records) or cast it to string for the JSON
    feed.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select((F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
                      F.col("timestamp").alias("received_at"), "value")


# --- per-result streams -------------------------------------------------------

def profile_bigram_counts_stream(posts: DataFrame, lexicons: DataFrame, size: str, min_count: int = 2) -> DataFrame:
    """Bio phrases per window from each user's latest bio; both stages use one event-time window."""
    eligible = keep_rows(posts, ~F.col("verified") & (F.length("profile_text") > 1))
    latest = (eligible.groupBy(tumbling("ts", size).alias("window"), "user_id")
              .agg(F.max_by(F.struct("id", "ts", "profile_text"), F.struct("ts", "id")).alias("last"))
              .select("window", "last.id", "last.ts", "last.profile_text"))
    phrases = text.profile_bigrams(latest, lexicons, "profile_text", keep=("window", "ts"))
    return (phrases.groupBy(tumbling("window", size).alias("window"), "bigram")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("first_ts"))
            .where(F.col("cnt") >= min_count)
            .select(*window_bounds(), "bigram", "cnt", "first_ts"))


def influencer_candidates_stream(posts: DataFrame, settings: StreamSettings) -> DataFrame:
    """Credited authors per closed window with their first-seen values (ranked later)."""
    return first_seen_windows(select.attribute_authors(posts), "screen_name", analytics.INFLUENCER_FIELDS, settings.size,
                              settings.time_to_live)


def retweet_candidates_stream(posts: DataFrame, settings: StreamSettings) -> DataFrame:
    """Recent originals per closed window with their first-seen values (ranked later)."""
    candidates = select.recent_retweets(posts, settings.as_of, settings.max_age)
    return first_seen_windows(candidates, "post_id", analytics.RETWEET_FIELDS, settings.size, settings.time_to_live)


def rank_influencers(candidates: DataFrame, n: int = 10) -> DataFrame:
    return top_n_per_window(candidates, "followers", n, cols=("screen_name", "account_name", "img_url"))


def rank_retweets(candidates: DataFrame, n: int = 10) -> DataFrame:
    return top_n_per_window(candidates, "retweet_count", n,
                            cols=("post_id", "screen_name", "account_name", "img_url", "text", "permalink"))


def result_streams(enriched: DataFrame, lexicons: DataFrame, settings: StreamSettings
                   ) -> dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame] | None]]:
    """For each result: the stream to run and the per-batch step (ranking) that finishes it."""
    s = settings
    posts = enriched.withWatermark("ts", s.lateness)
    every = {
        "hashtags": lambda: (analytics.hashtag_counts(posts, s.size), None),
        "count": lambda: (analytics.post_type_counts(posts, s.size), None),
        "links": lambda: (analytics.link_counts(posts, s.size, s.link_exclude), None),
        "source": lambda: (analytics.client_app_counts(posts, s.size), None),
        "gender": lambda: (analytics.gender_counts(posts, s.size), None),
        "geo": lambda: (analytics.location_counts(posts, s.size), None),
        "profile-topics": lambda: (analytics.profile_topic_counts(posts, lexicons, s.size), None),
        "profile-bigrams": lambda: (profile_bigram_counts_stream(posts, lexicons, s.size), None),
        "influencers": lambda: (influencer_candidates_stream(posts, s),
                                lambda df: rank_influencers(df, s.top_n)),
        "retweets": lambda: (retweet_candidates_stream(posts, s),
                             lambda df: rank_retweets(df, s.top_n)),
    }
    return {name: every[name]() for name in s.results}


# --- writers ----------------------------------------------------------------------

def start_result_query(name: str, stream: DataFrame, finish: Callable[[DataFrame], DataFrame] | None,
                       target_root: str, checkpoint_root: str, trigger: dict, description: str = "") -> StreamingQuery:
    """Start one append-mode query that writes closed windows of ``name`` under ``target_root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if description:
            batch.sparkSession.sparkContext.setJobDescription(f"{name}: {description}")
        out = finish(batch) if finish else batch
        store.write_batch(out, target_root, name, batch_id)

    with rocksdb_state(stream.sparkSession):
        return (stream.writeStream.outputMode("append")
                .queryName(f"result_{name.replace('-', '_')}_{abs(hash((target_root, name))) % 10**8}")
                .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
                .foreachBatch(write)
                .trigger(**trigger)
                .start())


def supervise(queries: list[StreamingQuery], ends: bool, pause: float = 1.0) -> None:
    """Wait for the queries of a job; when one fails, stop the others and raise its error.

    A job that ``ends`` is over when all have ended, any other one as soon as one was stopped.
    """
    running = list(queries)
    try:
        while running:
            for query in [q for q in running if not q.isActive]:
                query.awaitTermination()
                running.remove(query)
                if not ends:
                    return
            time.sleep(pause if running else 0)
    finally:
        for query in running:
            query.stop()


def start_results(enriched: DataFrame, lexicons: DataFrame, settings: StreamSettings, target_root: str,
                  checkpoint_root: str, own: tuple[OwnResult, ...] = ()) -> list[StreamingQuery]:
    """Start one query per result, built-in ones and the caller's own."""
    queries = [start_result_query(name, stream, finish, target_root, checkpoint_root, settings.trigger)
               for name, (stream, finish) in result_streams(enriched, lexicons, settings).items()]
    posts = enriched.withWatermark("ts", settings.lateness)
    return queries + [start_result_query(result.name, result.make(posts), None, result.target or target_root, checkpoint_root,
                                         settings.trigger, result.description) for result in own]


def run_results(enriched: DataFrame, lexicons: DataFrame, settings: StreamSettings, target_root: str, checkpoint_root: str) -> None:
    """Run the query of each result until it ends; the first one that fails ends all."""
    supervise(start_results(enriched, lexicons, settings, target_root, checkpoint_root), ends="processingTime" not in settings.trigger, pause=0.1)


def read_result_tables(spark: SparkSession, target_root: str, names=tuple(results.RESULTS)) -> dict[str, DataFrame]:
    """The written result tables, read with their known schemas."""
    return {n: store.read_result(spark, target_root, n, results.RESULT_SCHEMAS[n]) for n in names}


def read_long_results(spark: SparkSession, target_root: str, names=tuple(results.RESULTS)) -> DataFrame:
    """The written result tables in the long (result, window_start, window_end, label, cnt) form."""
    return results.long_results(read_result_tables(spark, target_root, names))


def ensure_result_tables(spark: SparkSession, target_root: str, names=tuple(results.RESULTS)) -> None:
    """Create every missing result table before the first write."""
    for name in names:
        store.ensure_table(spark, target_root, name)
