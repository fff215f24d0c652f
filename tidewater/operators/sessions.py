"""Gap-based sessions, computed so that no key is ever handled by a single task.

Sessionizing with a window partitioned by key puts each key's events in one task; a route holding a third
of all events would then be sorted by one task. Instead the events are range-partitioned on
(keys, time), which splits a hot key over many tasks, sessions are cut inside each range, and only the
pieces at range edges (at most two per key and range) are merged in a second, tiny step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _gap_us(gap_seconds: int) -> int:
    return int(gap_seconds) * 1_000_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work area and read it back, so later range sampling and
    reuse read stored columns instead of recomputing the lineage (JSON decoding, for example)."""
    from tidewater.session import run_dir

    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def session_pieces(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                   ranges: int | None = None) -> DataFrame:
    """Sessions cut inside each range of (keys, time): keys, ``_start``, ``_last`` (microseconds), ``_n``
    and ``_edge`` (first or last piece of its key in its range, the only pieces that may continue elsewhere)."""
    keys = list(keys)
    gap = _gap_us(gap_seconds)
    t = F.unix_micros(F.col(ts))
    ranged = (events.select(*keys, t.alias("_t")).where(F.col("_t").isNotNull())
                    .repartitionByRange(*([ranges] if ranges else []), *keys, "_t")
                    .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid", *keys).orderBy("_t")
    cut = ranged.withColumn("_new", F.coalesce((F.col("_t") - F.lag("_t").over(w)) > gap, F.lit(True)).cast("int"))
    cut = cut.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = (cut.groupBy("_pid", *keys, "_sid")
                 .agg(F.min("_t").alias("_start"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")))
    edge = Window.partitionBy("_pid", *keys)
    pieces = pieces.withColumn("_edge", (F.col("_sid") == 1) | (F.col("_sid") == F.max("_sid").over(edge)))
    return pieces.select(*keys, "_start", "_last", "_n", "_edge")


def sessionize(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
               ranges: int | None = None) -> DataFrame:
    """Sessions per key: a new session starts where the time since the key's previous event exceeds the gap
    (exactly the gap merges). Returns keys, ``trip_count``, ``window_start`` (first event) and
    ``window_end`` (last event plus the gap).

    The key and time columns are stored once in the shared work folder, so the range sampling and the
    shuffle read them instead of recomputing the input twice; the pieces of ``session_pieces`` are stored
    too, so the interior pieces and the edge merge both read them (this function runs jobs).
    """
    keys = list(keys)
    gap = _gap_us(gap_seconds)
    narrow = _stored(events.select(*keys, ts).where(F.col(ts).isNotNull()), "session_events")
    pieces = _stored(session_pieces(narrow, keys, ts, gap_seconds, ranges), "session_pieces")
    interior = pieces.where(~F.col("_edge")).select(*keys, "_start", "_last", "_n")
    edges = pieces.where("_edge")
    ew = Window.partitionBy(*keys).orderBy("_start", "_last")
    edges = edges.withColumn("_new", F.coalesce((F.col("_start") - F.lag("_last").over(ew)) > gap,
                                                F.lit(True)).cast("int"))
    # Pieces of one key never overlap in time (equal (key, time) rows share a range), so comparing each
    # piece with the previous piece's end is exact.
    edges = edges.withColumn("_gid", F.sum("_new").over(ew.rowsBetween(Window.unboundedPreceding, 0)))
    merged = (edges.groupBy(*keys, "_gid")
                   .agg(F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
                   .select(*keys, "_start", "_last", "_n"))
    sessions = interior.unionByName(merged)
    return sessions.select(*keys, F.col("_n").cast("long").alias("trip_count"),
                           F.timestamp_micros("_start").alias("window_start"),
                           F.timestamp_micros(F.col("_last") + gap).alias("window_end"))


def session_corrections(published: DataFrame, true: DataFrame) -> DataFrame:
    """What turns the ``published`` sessions into the ``true`` ones: ``action`` ('remove' or 'add') and the session's columns.

    Rows are compared as wholes, null equal to null; one that comes too often or too seldom is listed as many times. Both
    directions come from one grouping, so each side is read and shuffled once.
    """
    sides = published.withColumn("_more", F.lit(1)).unionByName(true.withColumn("_more", F.lit(-1)))
    more = sides.groupBy(*published.columns).agg(F.sum("_more").cast("int").alias("_more")).where("_more <> 0")
    action = F.when(F.col("_more") > 0, F.lit("remove")).otherwise(F.lit("add"))
    return more.select(F.explode(F.array_repeat(action, F.abs("_more"))).alias("action"), *published.columns)


def longest_streak(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The one session with the most trips; ties go to the longer span, then keys (nulls first), then the
    earlier start. A distributed top-1: each partition keeps its best row, then one row per partition merges."""
    span = F.unix_micros("window_end") - F.unix_micros("window_start")
    order = [F.col("trip_count").desc(), span.desc(), *[F.col(k).asc_nulls_first() for k in keys],
             F.col("window_start").asc()]
    return sessions.orderBy(*order).limit(1)


def session_summary(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: number of sessions, trips in them, the longest session's trip count and the mean trips per
    session. Grouped with partial aggregation, so a hot key costs no single task more than its session rows."""
    return (sessions.groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("sessions"), F.sum("trip_count").alias("trips"),
                         F.max("trip_count").alias("longest_session_trips"),
                         (F.sum("trip_count") / F.count(F.lit(1))).alias("avg_trips_per_session")))


def monthly_session_summary(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and UTC month of the session start: sessions, trips and the longest session's trips."""
    month = F.trunc(F.to_date("window_start"), "month").alias("session_month")
    return (sessions.groupBy(*keys, month)
                    .agg(F.count(F.lit(1)).alias("sessions"), F.sum("trip_count").alias("trips"),
                         F.max("trip_count").alias("longest_session_trips")))
