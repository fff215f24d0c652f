"""Ride-message and event-log jobs: decoding, route sessions (batch and stream), lateness, exactly-once
landing, hourly counters and message publishing.

Topics are folders of Parquet message files (``green_ride_messages`` in ``root``); a broker source with
the same columns can replace them. Streams run with ``availableNow`` here so each job drains its input
and stops; the same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.operators import sessions as SS
from tidewater.session import prepare, run_dir
from tidewater.sources import messages as M
from tidewater.sources.tables import read_table, scan_csv_gzip
from tidewater.streaming import counts as C
from tidewater.streaming import jobs as J

log = logging.getLogger(__name__)

ROUTE = ["PULocationID", "DOLocationID"]
GAP_SECONDS = 5 * 60
WATERMARK_SECONDS = 5
HOURLY_KEYS = ["event_hour", "test_data"]
EVENTS_SCHEMA = "test_data int, event_timestamp timestamp"
LANDED_SCHEMA = ("msg_id long, event_time timestamp, pickup_time timestamp, pu_location_id long, "
                 "do_location_id long, passenger_count int, trip_distance double, tip_amount double")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "green_ride_messages")


def _message_stream(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return M.read_topic_stream(spark, f"{root}/green_ride_messages.parquet")


# ---------------------------------------------------------------- batch

def decoded_ride_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with event time; undecodable ones are written to a quarantine table."""
    messages = _messages(spark, root)
    M.undecodable_messages(messages).write.mode("overwrite").parquet(run_dir(spark, "ride_message_quarantine"))
    return M.decode_messages(messages)


def route_sessions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute-gap sessions per pickup-dropoff route over all decodable messages with an event time."""
    return SS.sessionize(M.ride_events(_messages(spark, root)), ROUTE, "event_time", GAP_SECONDS)


def longest_route_streak(spark: SparkSession, root: str) -> DataFrame:
    """The route session with the longest unbroken run of trips."""
    return SS.longest_streak(route_sessions_batch(spark, root), ROUTE)


def route_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per route: sessions, trips, the longest session's trips and mean trips per session."""
    return SS.session_summary(route_sessions_batch(spark, root), ROUTE)


def monthly_route_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per route and month: sessions, trips and the longest session, to follow how streaks change."""
    return SS.monthly_session_summary(route_sessions_batch(spark, root), ROUTE)


def late_event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The events that the session stream drops as too late, with the watermark that the engine had reached.

    Runs the sessions over the recorded batches; an event is dropped if a session of its own would already be closed when
    its batch arrives.
    """
    _, watermarks = _replay_sessions(spark, root, run_dir(spark, "late_event_sessions"))
    reached = spark.createDataFrame(list(watermarks.items()), "batch_no int, watermark string").select(
        "batch_no", F.col("watermark").cast("timestamp").alias("watermark"))
    recorded = read_table(spark, root, "ride_message_batches")
    events = M.ride_events(recorded).select("msg_id", *ROUTE, "event_time")
    arrived = events.join(recorded.select("msg_id", "batch_no", "publish_ts"), "msg_id").join(F.broadcast(reached), "batch_no")
    return arrived.where(F.col("event_time") + F.make_dt_interval(secs=F.lit(GAP_SECONDS)) <= F.col("watermark")).select(
        "msg_id", *ROUTE, "event_time", "publish_ts", "batch_no", "watermark")


def hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC hour and test code from the processed event log."""
    prepare(spark)
    return J.hourly_counts(read_table(spark, root, "processed_events"), "event_timestamp", ["test_data"])


def publish_trip_messages(spark: SparkSession, root: str, sink_format: str = "parquet",
                          options: dict | None = None) -> DataFrame:
    """Publish trips as unkeyed JSON messages of seven string fields (missing values as empty text).

    ``sink_format='kafka'`` with broker options publishes to a topic; the default lands the messages
    in a Parquet message folder, which is read back and returned.
    """
    prepare(spark)
    trips = read_table(spark, root, "yellow_trips")
    messages = M.encode_trip_messages(trips, M.YELLOW_COLUMNS)
    if sink_format == "parquet":
        path = run_dir(spark, "trip_messages")
        messages.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    messages.write.format(sink_format).options(**(options or {})).save()
    return messages


def replay_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Publish green trips from compressed CSV files as messages and read them back, all fields as text.

    Each of ``paths`` is a file, or a folder of files with the same columns. A column that a file lacks is missing in its
    messages and null in the result.
    """
    prepare(spark)
    topic = run_dir(spark, "green_trip_messages")
    for path in paths:
        M.encode_trip_messages(scan_csv_gzip(spark, path, M.MESSAGE_FIELDS)).write.mode("append").parquet(topic)
    sent = spark.read.parquet(topic)
    log.info("%s messages sent", sent.count())
    return M.decode_messages(sent.withColumn("msg_id", F.lit(None).cast("long"))).select(*M.MESSAGE_FIELDS)


# ---------------------------------------------------------------- streaming

def _replay_sessions(spark: SparkSession, root: str, base: str) -> tuple[DataFrame, dict[int, str]]:
    """Sessions closed by the stream over the recorded batches, and the engine's watermark in each batch."""
    prepare(spark)

    def start(stream: DataFrame, checkpoint: str):
        events = M.ride_events(stream).select(*ROUTE, "event_time")
        sessions = J.stream_sessions(events, ROUTE, "event_time", f"{GAP_SECONDS} seconds", f"{WATERMARK_SECONDS} seconds")
        return J.write_stream(sessions, "parquet", checkpoint, f"{base}/sessions", available_now=True)

    watermarks = J.replay_batches(read_table(spark, root, "ride_message_batches"), "batch_no", base, start)
    sessions = spark.read.schema("PULocationID string, DOLocationID string, trip_count long, window_start timestamp, "
                                 "window_end timestamp").parquet(f"{base}/sessions")
    return sessions, watermarks


def route_sessions_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Continuous route sessions (5-minute gap, 5-second watermark on dropoff time) over the recorded batches.

    Closed sessions are appended to a Parquet sink, which is returned; those still open when the input ends stay in the
    checkpoint. Restarting with the same ``base`` resumes.
    """
    return _replay_sessions(spark, root, base or run_dir(spark, "route_sessions_stream"))[0]


def land_ride_messages(spark: SparkSession, root: str, base: str | None = None, topic: DataFrame | None = None) -> DataFrame:
    """Land decoded, typed ride events exactly once: each micro-batch replaces its own folder, and the
    checkpoint records which messages are done. Restarting with the same ``base`` resumes.

    ``topic`` is the stream to read instead of the recorded messages, such as a broker's (``sources.topics.stream_topic``).
    """
    base = base or run_dir(spark, "land_ride_messages")
    query = J.start_batches(topic or _message_stream(spark, root), f"{base}/table", f"{base}/checkpoint",
                            lambda batch: M.typed_events(M.decode_messages(batch)))
    J.run_to_end(query)
    return J.read_batches(spark, f"{base}/table", LANDED_SCHEMA).drop(J.BATCH_COL)


def hourly_hits_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Hourly hit counts per test code maintained from the event-log stream; no event is dropped as late.

    ``counts.read_counts`` reads them from ``<base>/counts``. Restarting with the same ``base`` resumes.
    """
    prepare(spark)
    base = base or run_dir(spark, "hourly_hits_stream")
    stream = M.read_topic_stream(spark, f"{root}/processed_events.parquet", schema=EVENTS_SCHEMA)
    J.run_to_end(C.start_counts(stream, f"{base}/counts", f"{base}/checkpoint",
                                lambda batch: J.hourly_counts(batch, "event_timestamp", ["test_data"]), HOURLY_KEYS, "num_hits"))
    return C.read_counts(spark, f"{base}/counts", "event_hour timestamp, test_data int, num_hits long", HOURLY_KEYS, "num_hits")


def pickup_zone_hourly_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Ride events per pickup location and one-hour event-time window, from the message stream."""
    base = base or run_dir(spark, "pickup_zone_hourly_stream")
    keys = ["window_start", "window_end", "PULocationID"]
    J.run_to_end(C.start_counts(_message_stream(spark, root), f"{base}/counts", f"{base}/checkpoint",
                                lambda batch: J.window_counts(M.ride_events(batch), "event_time", ["PULocationID"]), keys, "trips"))
    return C.read_counts(spark, f"{base}/counts", "window_start timestamp, window_end timestamp, PULocationID string, trips long",
                         keys, "trips")


def consume_ride_topic(spark: SparkSession, root: str, base: str | None = None, topic: DataFrame | None = None) -> DataFrame:
    """Consume the ride topic from its earliest offsets and report each partition's position and gaps.

    Decodable messages are landed in ``<base>/messages``, the next offset of each partition in the table
    ``<base>/positions``. Calling this again with the same ``base`` goes on where the last sitting stopped.
    ``topic`` is the stream to read instead of the recorded messages.
    """
    base = base or run_dir(spark, "consume_ride_topic")
    fields = [F.col(f"_msg.{f}").alias(f) for f in M.MESSAGE_FIELDS]

    def received(batch: DataFrame) -> DataFrame:
        return M.with_decoded(batch).select("msg_id", "msg_partition", "msg_offset", "decodable", *fields)

    J.run_to_end(J.start_batches(topic or _message_stream(spark, root), f"{base}/messages", f"{base}/checkpoint", received))
    schema = "msg_id long, msg_partition int, msg_offset long, decodable boolean, " + ", ".join(f"{f} string" for f in M.MESSAGE_FIELDS)
    # Messages are counted for each offset first, so a busy partition is shared by many tasks.
    offsets = (J.read_batches(spark, f"{base}/messages", schema).groupBy("msg_partition", "msg_offset")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("decodable")).alias("bad")))
    first, following = F.min("msg_offset"), F.max("msg_offset") + 1
    report = offsets.groupBy("msg_partition").agg(
        F.sum("n").alias("messages"), F.sum("bad").alias("undecodable"), first.alias("first_offset"), following.alias("next_offset"),
        (following - first - F.count("msg_offset")).alias("missing_offsets"))
    return sinks.replace_table(report, f"{base}/positions")


def correct_streamed_sessions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The nightly correction of the streamed route sessions: which of them are wrong because events came late.

    Compares the published sessions with those of all events: ``remove`` names a published session that isn't a true one,
    ``add`` a true one that is missing. The corrected sessions are kept in the table ``<base>/corrected``.
    """
    base = base or run_dir(spark, "correct_streamed_sessions")
    published = route_sessions_stream(spark, root, base)
    events = M.ride_events(read_table(spark, root, "ride_message_batches"))
    true = sinks.replace_table(SS.sessionize(events, ROUTE, "event_time", GAP_SECONDS).select(*published.columns), f"{base}/true")
    corrections = sinks.replace_table(SS.session_corrections(published, true), f"{base}/corrections")
    by = {kind: corrections.where(F.col("action") == kind).drop("action") for kind in ("remove", "add")}
    sinks.replace_table(published.exceptAll(by["remove"]).unionByName(by["add"]), f"{base}/corrected")
    return corrections
