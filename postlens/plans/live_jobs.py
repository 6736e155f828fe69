"""Live jobs driven by a settings file, and stream runs over stored tables.

A live job starts from a settings file (``key = value`` lines, ``#`` for
comments) naming its source, tracking rules, lookup tables, window size and
targets::

    source.kind = json            # json (raw feed), avro (binary records) or posts
    source.path = /landing/feed   # folder the source's parquet files land in
    source.glob = *.parquet       # optional file-name filter
    source.topic = posts          # instead of source.path: a message topic, for json and avro
    source.servers = host:9092    # the topic's servers
    trigger = 30 seconds          # optional; without it the job handles what is there and ends
    track_rules = /config/track_rules.parquet     # optional (json feeds)
    gazetteer = /config/gazetteer_lines.parquet
    lexicons = /config/lexicon_lines.parquet
    window = 60 seconds
    lateness = 2 hours
    as_of =                       # optional; empty means the current time
    link_exclude = twitter.com/
    targets = /results            # one folder per result table
    checkpoints = /checkpoints/live
    retweet_age = 5 days          # older retweets are not ranked; "any" ranks all
    time_to_live = 7 days         # optional; how long first-seen values are remembered
    restarts = 10                 # optional; how often a job that failed is started again
    enriched = /tables/enriched   # optional: ingest and enrich once into this
                                  # table; the ten result queries stream from it

The ``(spark, data_dir)`` functions at the bottom run such jobs once
(``availableNow``) over the tables in ``data_dir`` and return what they wrote.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import keep_rows, utc_date
from postlens.operators import lookups as lookup_ops
from postlens.operators import select
from postlens.operators.windows import windowed_counts
from postlens.plans import archive_jobs, exports, results
from postlens.session import shared_path
from postlens.sinks import store
from postlens.sources import avro, feed
from postlens.sources import lookups as lookup_sources
from postlens.sources.archive import normalize_posts, stream_path, table_path
from postlens.streaming import live


RESTART_DELAY_SECONDS = 5.0
REPLIES_SCHEMA = "window_start timestamp, window_end timestamp, post_id bigint, cnt bigint, first_ts timestamp"


@dataclass(frozen=True)
class LiveJob:
    source_kind: str
    source_path: str | None
    source_glob: str | None
    track_rules: str | None
    gazetteer: str
    lexicons: str
    targets: str
    checkpoints: str
    settings: live.StreamSettings
    enriched: str | None = None
    topic: str | None = None
    servers: str | None = None
    restarts: int = 0


def load_settings(spark: SparkSession, path: str) -> LiveJob:
    """Read a settings file (from any file system Spark can read)."""
    lines = [r.value for r in spark.read.text(path).collect()]
    conf: dict[str, str] = {}
    for line in lines:
        line = line.split("#", 1)[0].strip()
        if "=" in line:
            key, value = line.split("=", 1)
            conf[key.strip()] = value.strip()
    stream = live.StreamSettings(
        size=conf.get("window", live.DEFAULT_SIZE),
        lateness=conf.get("lateness", "2 hours"),
        as_of=conf.get("as_of") or None,
        max_age=None if conf.get("retweet_age") == "any" else conf.get("retweet_age", "5 days"),
        time_to_live=conf.get("time_to_live") or None,
        link_exclude=conf.get("link_exclude", "twitter.com/"),
        trigger={"processingTime": conf["trigger"]} if conf.get("trigger") else {"availableNow": True},
    )
    if bool(conf.get("source.path")) == bool(conf.get("source.topic")):
        raise ValueError("a live job needs either source.path or source.topic")
    return LiveJob(
        source_kind=conf["source.kind"], source_path=conf.get("source.path") or None, source_glob=conf.get("source.glob") or None,
        track_rules=conf.get("track_rules") or None, gazetteer=conf["gazetteer"], lexicons=conf["lexicons"],
        targets=conf["targets"], checkpoints=conf["checkpoints"], settings=stream,
        enriched=conf.get("enriched") or None, topic=conf.get("source.topic") or None, servers=conf.get("source.servers") or None,
        restarts=int(conf.get("restarts", "0")))


def write_settings(spark: SparkSession, path: str, conf: dict[str, str]) -> None:
    """Write a settings file with one ``key = value`` line per entry."""
    rows = [(f"{k} = {v}",) for k, v in conf.items()]
    spark.createDataFrame(rows, "value string").coalesce(1).write.mode("overwrite").text(path)


def message_stream(spark: SparkSession, job: LiveJob, value_type: str) -> DataFrame:
    """The job's raw messages, from its topic or from landed files."""
    if job.topic:
        raw = live.read_topic_stream(spark, job.servers, job.topic, starting_offsets="earliest")
        return raw.withColumn("value", F.col("value").cast(value_type))
    return live.read_stream(spark, job.source_path, f"seq bigint, received_at timestamp, value {value_type}", job.source_glob)


def post_stream(spark: SparkSession, job: LiveJob) -> DataFrame:
    """The job's source as a post stream, with ``unreadable`` for messages of the JSON feed that go to quarantine.

    Tracking rules apply to the posts of the JSON feed.
    """
    if job.source_kind == "json":
        posts = feed.posts_and_unreadable(message_stream(spark, job, "string"))
        if job.track_rules:
            rules = spark.read.parquet(job.track_rules)
            posts = select.tracked_posts(posts, lookup_sources.tracked_terms(rules), lookup_sources.followed_users(rules),
                                         lookup_sources.tracked_languages(rules), also=F.col("unreadable").isNotNull())
        return posts
    if job.source_kind == "avro":
        posts = avro.ingest_avro_posts(message_stream(spark, job, "binary"))
    elif job.source_kind == "posts" and job.source_path:
        schema = spark.read.parquet(f"{job.source_path.rstrip('/')}/{job.source_glob or '*'}").schema
        posts = normalize_posts(live.read_stream(spark, job.source_path, schema, job.source_glob))
    else:
        raise ValueError(f"unknown source kind {job.source_kind!r}")
    return posts.withColumn("unreadable", F.lit(None).cast("string"))


def start_live_job(spark: SparkSession, job: LiveJob, own: tuple[live.OwnResult, ...] = ()) -> list[StreamingQuery]:
    """Start the queries of a job and those of the caller's ``own`` results.

    Without ``enriched`` each result query parses and enriches the source
    itself.  With it, one query parses and enriches every post once into
    that table (exactly once, through the file sink's log), and the result
    queries stream from the table.
    """
    gazetteer = lookup_sources.load_gazetteer(spark.read.parquet(job.gazetteer))
    lexicons = lookup_sources.load_lexicons(spark.read.parquet(job.lexicons))
    enriched = results.enrich_posts(post_stream(spark, job), gazetteer, lexicons)
    live.ensure_result_tables(spark, job.targets)
    for result in own:
        store.ensure_table(spark, result.target or job.targets, result.name)
    if not job.enriched:
        posts = enriched.where("unreadable IS NULL").drop("unreadable")
        return live.start_results(posts, lexicons, job.settings, job.targets, job.checkpoints, own)
    kind = F.when(F.col("unreadable").isNull(), "post").otherwise("unreadable")
    dated = enriched.withColumns({"kind": kind, "date": utc_date("ts")})
    ingest = (dated.writeStream.outputMode("append").format("parquet").partitionBy("kind", "date")
              .option("checkpointLocation", f"{job.checkpoints.rstrip('/')}/enriched")
              .trigger(**job.settings.trigger).start(job.enriched))
    if "processingTime" not in job.settings.trigger:
        ingest.awaitTermination()
    shared = live.read_stream(spark, job.enriched, dated.schema).where("kind = 'post'").drop("kind", "date", "unreadable")
    return [ingest, *live.start_results(shared, lexicons, job.settings, job.targets, job.checkpoints, own)]


def run_live_job(spark: SparkSession, settings_path: str, own: tuple[live.OwnResult, ...] = ()) -> None:
    """Run the job that the settings file describes, until it is stopped or its source is used up.

    When a query fails, all stop, and the job starts again where it was, up to as many
    times as the settings say.
    """
    job = load_settings(spark, settings_path)
    for left in range(job.restarts, -1, -1):
        try:
            return live.supervise(start_live_job(spark, job, own), ends="processingTime" not in job.settings.trigger)
        except StreamingQueryException:
            if not left:
                raise
            time.sleep(RESTART_DELAY_SECONDS)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The posts of a job's shared table."""
    return spark.read.parquet(path).where("kind = 'post'").drop("kind", "date", "unreadable")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The unreadable messages beside the posts of a job's shared table, as received."""
    return spark.read.parquet(path).where("kind = 'unreadable'").select("seq", F.col("unreadable").alias("value"))


# --- runs over the stored tables ------------------------------------------------------

def _run_folder(spark: SparkSession, name: str) -> str:
    return shared_path(spark, "postlens-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _live_over_tables(spark: SparkSession, data_dir: str, kind: str, table: str, own: tuple[live.OwnResult, ...] = (),
                      **settings: str) -> str:
    """Run a live job over a stored table of messages; returns the folder of its results."""
    run = _run_folder(spark, f"{kind}-live")
    conf = {
        "source.kind": kind, "source.path": stream_path(data_dir, table),
        "gazetteer": table_path(data_dir, "gazetteer_lines"), "lexicons": table_path(data_dir, "lexicon_lines"),
        "window": "60 seconds", "lateness": "2 hours", "link_exclude": archive_jobs.FEED_OWN_HOST,
        "targets": f"{run}/results", "checkpoints": f"{run}/checkpoints", "enriched": f"{run}/enriched",
    }
    write_settings(spark, f"{run}/settings", conf | settings)
    run_live_job(spark, f"{run}/settings", own)
    return f"{run}/results"


def json_feed_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main live job over the raw JSON feed: tracked, enriched posts into the ten result tables."""
    return live.read_long_results(spark, _live_over_tables(
        spark, data_dir, "json", "feed_messages", as_of=archive_jobs.ARCHIVE_AS_OF, track_rules=table_path(data_dir, "track_rules")))


def avro_topic_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message-topic live job over binary records into the ten result tables."""
    return live.read_long_results(spark, _live_over_tables(spark, data_dir, "avro", "avro_records", as_of=archive_jobs.ARCHIVE_AS_OF))


def enriched_stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job over several days of landed feed: every post is stored once, and the ten results read that table."""
    return live.read_long_results(spark, _live_over_tables(spark, data_dir, "json", "landed_feed", retweet_age="any"))


def live_dashboard_refresh(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The dashboard's panels from the tables that the live job over the landed feed writes."""
    return exports.refresh_panels(spark, _live_over_tables(spark, data_dir, "json", "landed_feed", retweet_age="any"), start, end)


def replies_drawn(posts: DataFrame) -> DataFrame:
    """How many replies each post draws per window, whether or not the feed holds that post."""
    replies = keep_rows(posts, F.col("post_type") == "Reply")
    return windowed_counts(replies, "in_reply_to", key_name="post_id")


def custom_live_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job over the landed feed with one more result: replies drawn by each post."""
    own = live.OwnResult("replies", replies_drawn, "replies that each post draws per window")
    targets = _live_over_tables(spark, data_dir, "json", "landed_feed", (own,), retweet_age="any")
    return store.read_result(spark, targets, own.name, REPLIES_SCHEMA)


def stream_state_expiry(spark: SparkSession, data_dir: str, time_to_live: str = "7 days") -> DataFrame:
    """Live top tens of the landed feed whose first-seen values are forgotten after ``time_to_live``."""
    run = _run_folder(spark, "expiring-top-tens")
    posts = feed.ingest_json_posts(live.read_stream(
        spark, stream_path(data_dir, "landed_feed"), "seq bigint, received_at timestamp, value string"))
    settings = live.StreamSettings(results=("influencers", "retweets"), max_age=None, time_to_live=time_to_live)
    live.ensure_result_tables(spark, f"{run}/results", settings.results)
    live.run_results(posts, None, settings, f"{run}/results", f"{run}/checkpoints")
    tables = live.read_result_tables(spark, f"{run}/results", settings.results)
    labelled = [tables[name].select(F.lit(name).alias("result"), "window_start", "window_end", "rank",
                                    F.col(label).cast("string").alias("label"), F.col(score).alias("score"))
                for name, (label, score) in results.RESULTS.items() if name in tables]
    return labelled[0].unionByName(labelled[1])


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, "post_archive")).schema
    return normalize_posts(live.read_stream(spark, stream_path(data_dir, "post_archive"), schema))


def _stream_one(spark: SparkSession, data_dir: str, result: str, prepare=None) -> DataFrame:
    run = _run_folder(spark, f"stream-{result}")
    posts = _archive_stream(spark, data_dir)
    if prepare is not None:
        posts = prepare(posts)
    settings = live.StreamSettings(as_of=archive_jobs.ARCHIVE_AS_OF, link_exclude=archive_jobs.FEED_OWN_HOST,
                                   results=(result,))
    live.ensure_result_tables(spark, f"{run}/results", (result,))
    live.run_results(posts, archive_jobs.lexicons(spark, data_dir), settings, f"{run}/results", f"{run}/checkpoints")
    return live.read_result_tables(spark, f"{run}/results", (result,))[result]


def streaming_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "hashtags").select(
        "window_start", "window_end", "hashtag", "cnt", "first_ts")


def streaming_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = archive_jobs.gazetteer(spark, data_dir)
    return _stream_one(spark, data_dir, "geo", lambda p: lookup_ops.resolve_locations(p, gazetteer)).select(
        "window_start", "window_end", "cnt", "first_ts", "location", "town", "area", "region", "country",
        "lat", "lon", "accuracy", "iso_code")


def streaming_profile_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "profile-bigrams").select(
        "window_start", "window_end", "bigram", "cnt", "first_ts")


def streaming_top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "influencers").select(
        "window_start", "window_end", "rank", "followers", "screen_name", "account_name", "img_url")


def streaming_top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_one(spark, data_dir, "retweets").select(
        "window_start", "window_end", "rank", "retweet_count", "post_id", "screen_name", "account_name",
        "img_url", "text", "permalink")


def stream_limit_notices(spark: SparkSession, source_path: str, source_glob: str | None, target: str,
                         checkpoint: str, trigger: dict | None = None):
    """Append the feed's rate-limit notices to ``target`` (parquet, exactly once via the checkpoint)."""
    raw = live.read_stream(spark, source_path, "seq bigint, received_at timestamp, value string", source_glob)
    notices = feed.limit_notices(raw).withColumn("date", utc_date("ts"))
    return (notices.writeStream.outputMode("append").format("parquet").partitionBy("date")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start(target))


def streaming_limit_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_folder(spark, "limit-notices")
    q = stream_limit_notices(spark, stream_path(data_dir, "feed_messages"), None, f"{run}/notices", f"{run}/checkpoint")
    q.awaitTermination()
    # Without a notice there is no file that names the columns.
    return spark.read.schema("seq bigint, limited bigint, ts timestamp, date date").parquet(f"{run}/notices").select("seq", "limited", "ts")
