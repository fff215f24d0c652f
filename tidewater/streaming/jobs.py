"""Streaming building blocks.

Landings use ``foreachBatch`` with one output folder per micro-batch id, overwritten when a batch is replayed
after a failure. With the checkpointed source offsets this gives exactly-once results across stops and
restarts. Counters (see ``counts``) work alike and keep no state in the stream: late events simply add to the
counts of the batch that received them, so none is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def idempotent_batch_writer(path: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``<path>/batch_id=<id>``, replacing that
    folder if the batch runs again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, path: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame],
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a stream whose micro-batches are transformed and written idempotently under ``path``."""
    writer = stream.writeStream.foreachBatch(idempotent_batch_writer(path, transform)) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``start_batches`` (partial results of every micro-batch)."""
    reader = spark.read.schema(f"{schema}, {BATCH_COL} long") if schema else spark.read
    return reader.parquet(path)


def hourly_counts(events: DataFrame, ts: str, keys: Sequence[str], hour_col: str = "event_hour",
                  count_col: str = "num_hits") -> DataFrame:
    """Rows per UTC hour (its first instant) and key."""
    return (events.groupBy(F.date_trunc("hour", F.col(ts)).alias(hour_col), *keys)
                  .agg(F.count(F.lit(1)).alias(count_col)))


def window_counts(events: DataFrame, ts: str, keys: Sequence[str], duration: str = "1 hour",
                  count_col: str = "trips") -> DataFrame:
    """Rows per tumbling event-time window (aligned to the epoch) and key."""
    return (events.groupBy(F.window(F.col(ts), duration).alias("_w"), *keys)
                  .agg(F.count(F.lit(1)).alias(count_col))
                  .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys,
                          count_col))


def stream_sessions(events: DataFrame, keys: Sequence[str], ts: str, gap: str = "5 minutes",
                    delay: str = "5 seconds") -> DataFrame:
    """Watermarked session windows per key; in append mode a session is emitted once the watermark passes
    its end. Events arriving after their whole session window is behind the watermark are dropped."""
    return (events.withWatermark(ts, delay)
                  .groupBy(*keys, F.session_window(F.col(ts), gap).alias("_s"))
                  .agg(F.count(F.lit(1)).alias("trip_count"))
                  .select(*keys, "trip_count", F.col("_s.start").alias("window_start"),
                          F.col("_s.end").alias("window_end")))


def replay_batches(recorded: DataFrame, number: str, base: str,
                   start: Callable[[DataFrame, str], StreamingQuery]) -> dict[int, str]:
    """Feed a recorded stream to a query again, each recorded batch as one micro-batch, and drain it.

    ``recorded`` numbers its batches in the column ``number``. Each is landed under ``base``, then ``start(stream, checkpoint)``
    resumes the query for it; after the last one a batch without data lets the final watermark close what it can. Calling
    this again with the same ``base`` goes on where it stopped. Returns the watermark that the engine used in each batch
    that it ran.
    """
    spark = recorded.sparkSession
    numbers = [row[0] for row in recorded.select(number).distinct().orderBy(number).collect()]
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false",
                # One watermark both for dropping late events and for closing sessions.
                "spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    watermarks = {}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for n in numbers:
            recorded.where(F.col(number) == n).drop(number).write.mode("ignore").parquet(f"{base}/input/{n}")
            if n == numbers[-1]:
                spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
            stream = spark.readStream.schema(recorded.drop(number).schema).parquet(f"{base}/input/*")
            query = start(stream, f"{base}/checkpoint")
            run_to_end(query)
            for progress in query.recentProgress:
                if progress["numInputRows"] and "watermark" in progress["eventTime"]:
                    watermarks[n] = progress["eventTime"]["watermark"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return watermarks


def write_stream(stream: DataFrame, sink: str, checkpoint: str, path: str | None = None, mode: str = "append",
                 available_now: bool = False, options: dict | None = None) -> StreamingQuery:
    """Start a stream into a sink (``console``, ``parquet``, ``kafka`` ...) with a checkpoint, so a restart
    resumes from the recorded offsets."""
    writer = stream.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    writer = writer.options(**(options or {}))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
