"""Date-partitioned result tables: create, replace a date range, append idempotently.

Each result lives in its own folder ``<root>/<result>``, partitioned by
``date`` (the UTC date of ``window_start``).  Batch backfills overwrite the
dates of their range, so a rerun over the same range replaces instead of
doubling.  Streaming appends go through
``foreachBatch`` and are keyed by the micro-batch id.  A batch counts once a mark
says that it is complete, so readers can follow a job that is writing, and a
replayed batch is written once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import in_utc_days, utc_date
from postlens.session import shared_path

WRITE_ATTEMPTS = 5
RETRY_DELAY_SECONDS = 2.0
# In place of a micro-batch's number, for dates whose batches are merged.
MERGED = -1


def with_retry(action: Callable[[], None], attempts: int = WRITE_ATTEMPTS,
               delay: float = RETRY_DELAY_SECONDS) -> None:
    """Run ``action``; on failure retry up to ``attempts`` times, ``delay`` seconds apart."""
    for attempt in range(attempts + 1):
        try:
            action()
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(delay)


def table_location(root: str, result: str) -> str:
    return f"{root.rstrip('/')}/{result}"


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date("window_start"))


def _in_file_system(spark: SparkSession, path: str):
    """The path and the file system it lies in, whichever that is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been completed."""
    marker, fs = _in_file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def ensure_table(spark: SparkSession, root: str, result: str) -> None:
    """Create the result table's folder when it is missing (readers supply the schema)."""
    path, fs = _in_file_system(spark, table_location(root, result))
    if not fs.exists(path):
        fs.mkdirs(path)


def replace_dates(df: DataFrame, root: str, result: str, start: str | None = None, end: str | None = None) -> None:
    """Replace the UTC dates that ``[start, end)`` touches with the rows ``df`` has for them.

    The range is widened to whole dates, so a rerun of one hour keeps the rest of its
    day.  A stored date without rows in ``df`` becomes empty; other dates stay.
    """
    spark, path = df.sparkSession, table_location(root, result)
    rows = _dated(in_utc_days(df, start, end, "window_start"))
    ensure_table(spark, root, result)
    stored = in_utc_days(read_result(spark, root, result, df.schema), start, end, "window_start")
    stored_dates = {r.date for r in stored.select(utc_date("window_start").alias("date")).distinct().collect()}
    if stored_dates:
        # Computed in full before the first stored date is touched.
        fresh = shared_path(spark, "postlens-runs", f"{result}-{uuid.uuid4().hex[:12]}")
        with_retry(lambda: rows.write.mode("overwrite").parquet(fresh))
        rows = spark.read.schema(rows.schema).parquet(fresh)
        stored_dates -= {r.date for r in rows.select("date").distinct().collect()}
    with_retry(lambda: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("date").parquet(path))
    for date in stored_dates:
        with_retry(lambda: rows.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={date}"))


def _written_batches(spark: SparkSession, root: str, result: str) -> list[str] | None:
    """Marks of the micro-batches that are written in full; none at all in a table that no live job writes."""
    folder, fs = _in_file_system(spark, f"{table_location(root, result)}/_written")
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else None


def write_batch(df: DataFrame, root: str, result: str, batch_id: int) -> None:
    """Append one micro-batch's rows; a batch that its query has written before is left as it is.

    Readers see the batch only once its mark is set, so they never see half of it.
    """
    spark, path = df.sparkSession, table_location(root, result)
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    mark, fs = _in_file_system(spark, f"{path}/_written/{query}_{batch_id}")
    if fs.exists(mark):
        return
    fs.mkdirs(mark.getParent())
    out = _dated(df).withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", "date")
    with_retry(lambda: out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("date", "batch").parquet(path))
    with_retry(lambda: fs.create(mark, True).close())


def merge_batches(spark: SparkSession, root: str, result: str, schema: str | T.StructType, before: str) -> None:
    """Store every UTC date before ``before`` in few files instead of some for each micro-batch.

    For dates that a live job has closed; readers should not be at work on them meanwhile.
    """
    path = table_location(root, result)
    stored = spark.read.schema(schema).parquet(path)
    if "batch" not in stored.columns:
        return
    split = (stored.where(F.col("date") < F.to_date(F.lit(before))).groupBy("date").agg(F.countDistinct("batch").alias("n")).where("n > 1"))
    dates = [row.date for row in split.collect()]
    if not dates:
        return
    fresh = shared_path(spark, "postlens-runs", f"merged-{uuid.uuid4().hex[:12]}")
    rows = read_result(spark, root, result, schema).withColumn("date", utc_date("window_start")).where(F.col("date").isin(dates))
    with_retry(lambda: rows.write.mode("overwrite").partitionBy("date").parquet(fresh))
    fs = _in_file_system(spark, path)[1]
    fs.create(_in_file_system(spark, f"{path}/_written/merged_{MERGED}")[0], True).close()
    for date in dates:
        day = spark.read.schema(rows.drop("date").schema).parquet(f"{fresh}/date={date}").withColumn("batch", F.lit(MERGED))
        with_retry(lambda: day.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static")
                   .partitionBy("batch").parquet(f"{path}/date={date}"))


def read_result(spark: SparkSession, root: str, result: str, schema: str | T.StructType | None = None,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """A result table without its storage partition columns, or its windows that start in ``[start, end)``.

    Of a table that a live job is writing, only complete micro-batches are read, and the
    dates of the range alone.  With ``schema`` (DDL of the data columns) an empty or
    just-created table reads as an empty DataFrame instead of failing schema inference.
    """
    written = _written_batches(spark, root, result)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_location(root, result))
    if written is not None and "batch" in df.columns:
        df = df.where(F.col("batch").isin([int(mark.rsplit("_", 1)[1]) for mark in written]))
    dated = "date" in df.columns
    if start is not None:
        since = F.to_timestamp(F.lit(start))
        df = df.where((F.col("window_start") >= since) & (F.col("date") >= utc_date(since) if dated else F.lit(True)))
    if end is not None:
        until = F.to_timestamp(F.lit(end))
        df = df.where((F.col("window_start") < until) & (F.col("date") <= utc_date(until) if dated else F.lit(True)))
    return df.drop("date", "batch")
