"""Writers read back what they stored; reruns append or replace as documented; streams resume exactly once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.plans import messages, rides, taxi
from tidewater.session import work_root
from tidewater.sources.tables import read_table
from tidewater.streaming import counts


def _parquet_files(path):
    return [f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")]


def test_repartitioned_write_is_even_and_overwrites(spark, small, scratch):
    trips = read_table(spark, small, "yellow_trips")
    out = os.path.join(scratch, "even")
    sinks.write_repartitioned(trips, out, 4)
    stored = sinks.write_repartitioned(trips, out, 4)
    assert stored.count() == trips.count()
    assert len(_parquet_files(out)) == 4
    shares = [r["count"] / trips.count() for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert all(0.2 <= s <= 0.3 for s in shares)
    report = sinks.file_size_report(spark, out).first()
    sizes = [os.path.getsize(os.path.join(out, f)) for f in _parquet_files(out)]
    assert report.files == 4 and report.total_bytes == sum(sizes)
    assert abs(report.mean_size_mb - sum(sizes) / 4 / 1048576) < 1e-12


def test_dealt_times_take_little_space(spark, scratch):
    seconds = spark.range(40000, numPartitions=1).select((F.col("id") * 7919 % 40000).alias("second"))
    trips = seconds.select(F.timestamp_seconds(F.col("second") + 1.7e9).alias("pickup"))
    dealt = os.path.join(work_root(spark), "tidewater", "dealt_rows")
    before = set(os.listdir(dealt)) if os.path.exists(dealt) else set()
    stored = sinks.write_repartitioned(trips, f"{scratch}/trips", 4)
    [run] = set(os.listdir(dealt)) - before
    size = sinks.file_size_report(spark, f"{dealt}/{run}").first().total_bytes
    assert size < 40000 * 2
    assert stored.exceptAll(trips).isEmpty() and stored.count() == 40000


def test_only_stored_columns_of_valid_trips_are_dealt(spark, scratch):
    (spark.range(100).selectExpr("1L VendorID", "timestamp_seconds(id * 3600) tpep_pickup_datetime",
                                 "timestamp_seconds(id * 3600 + 90) tpep_dropoff_datetime", "1D passenger_count", "2D trip_distance",
                                 "3L PULocationID", "4L DOLocationID", "id * 1D fare_amount", "id * 2D total_amount")
          .write.parquet(f"{scratch}/yellow_trips.parquet"))
    dealt = os.path.join(work_root(spark), "tidewater", "dealt_rows")
    before = set(os.listdir(dealt)) if os.path.exists(dealt) else set()
    stored = taxi.enriched_valid_trips(spark, scratch)
    [run] = set(os.listdir(dealt)) - before
    derived = ["pickup_date", "pickup_hour", "trip_duration_min"]
    assert set(spark.read.parquet(f"{dealt}/{run}").columns) == {*stored.columns, "_file"} - {*derived}
    rows = sorted(stored.select("fare_amount", *derived).collect())
    assert rows == [(i, dt.date(1970, 1, 1 + i // 24), i % 24, 1.5) for i in range(1, 100)]


def test_append_doubles_and_replace_does_not(spark, scratch):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b double")
    path = os.path.join(scratch, "t")
    sinks.append_table(df, path)
    assert sinks.append_table(df, path).count() == 4
    assert sinks.replace_table(df, path).count() == 2


def test_landing_keeps_earlier_runs_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "landing")
    first = spark.createDataFrame([("x,y\n1,2\n", "pop", "ET", "r1")], "content string, dataset string, "
                                                                      "country_code string, run_stamp string")
    second = spark.createDataFrame([("x,y\n3,4\n", "pop", "ET", "r2")], first.schema)
    sinks.land_objects(first, path, ["dataset", "country_code", "run_stamp"])
    sinks.land_objects(second, path, ["dataset", "country_code", "run_stamp"])
    stored = sinks.land_objects(second, path, ["dataset", "country_code", "run_stamp"])
    assert sorted((r.run_stamp, r.content) for r in stored.collect()) == [("r1", "x,y\n1,2\n"), ("r2", "x,y\n3,4\n")]


def test_partitioned_write_prunes_month_folders(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2024, m, 3), m % 2, m) for m in range(1, 7)],
                               "t timestamp, vendorid int, v int")
    path = os.path.join(scratch, "by_month")
    sinks.write_partitioned(df, path, "t", ["vendorid"], month_col="month")
    assert sorted(d for d in os.listdir(path) if d.startswith("month=")) == [f"month=2024-0{m}-01" for m in range(1, 7)]
    read = spark.read.parquet(path).where(F.col("month") >= F.lit(dt.date(2024, 5, 1)))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and read.count() == 2


def test_incremental_append_rerun_adds_nothing(spark, scratch):
    rows = [("f", dt.datetime(2009, 5, 31), 1.0), ("f", dt.datetime(2009, 6, 1), 2.0),
            ("f", dt.datetime(2009, 6, 2), 3.0), ("f", None, 4.0)]
    df = spark.createDataFrame(rows, "feed string, c timestamp, v double")
    path = os.path.join(scratch, "inc")
    first = sinks.append_incremental(df, path, "c", dt.datetime(2009, 6, 1), keys=["feed"])
    assert sorted(r.v for r in first.collect()) == [2.0, 3.0]
    again = sinks.append_incremental(df, path, "c", dt.datetime(2009, 6, 1), keys=["feed"])
    assert again.count() == 2
    # A new row sharing the cursor value is taken; the row already loaded at that value is not.
    more = spark.createDataFrame(rows + [("f", dt.datetime(2009, 6, 2), 9.0)], df.schema)
    assert sorted(r.v for r in sinks.append_incremental(more, path, "c", dt.datetime(2009, 6, 1),
                                                        keys=["feed"]).collect()) == [2.0, 3.0, 9.0]
    cursor = spark.read.parquet(f"{path}_cursor").first()
    assert cursor.c == dt.datetime(2009, 6, 2)


@pytest.mark.parametrize("keys", [["feed"], []])
def test_incremental_append_after_a_run_that_stored_no_cursor(spark, scratch, keys):
    day = lambda n: dt.datetime(2009, 6, n)
    df = spark.createDataFrame([("f", day(1), 1.0), ("f", day(3), 2.0), ("g", day(3), 3.0)], "feed string, c timestamp, v double")
    path = os.path.join(scratch, f"stopped{len(keys)}")
    sinks.append_incremental(df, path, "c", day(1), keys=keys)
    more = df.unionByName(spark.createDataFrame([("f", day(5), 4.0), ("f", day(6), None)], df.schema))
    more.where("c > '2009-06-04'").write.mode("append").parquet(path)  # as if the run had stopped right after this
    for _ in range(2):
        assert sinks.append_incremental(more, path, "c", day(1), keys=keys).count() == 5
    last = more.unionByName(spark.createDataFrame([("g", day(7), 5.0)], df.schema))
    assert sinks.append_incremental(last, path, "c", day(1), keys=keys).count() == 6


def test_paged_incremental_job_rerun(spark, small, scratch):
    full = rides.paged_rides_full_load(spark, small)
    inc = rides.paged_rides_incremental(spark, small)
    assert inc.count() == full.where(F.col("trip_pickup_date_time") >= F.lit(dt.datetime(2009, 6, 1))).count()


def test_lasting_tables_grow_run_by_run(spark, small, scratch):
    from tidewater.plans import taxi

    raw, feed = os.path.join(scratch, "raw"), os.path.join(scratch, "rides")
    once = taxi.append_month_raw(spark, small, raw).count()
    assert taxi.append_month_raw(spark, small, raw).count() == 2 * once
    first = rides.paged_rides_incremental(spark, small, feed).count()
    assert rides.paged_rides_incremental(spark, small, feed).count() == first > 0


def test_months_with_other_types_and_name_case_load_together(spark, scratch):
    from tidewater.plans import taxi

    files = [os.path.join(scratch, f"{m}.parquet") for m in (1, 2)]
    first = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, VendorID long, fare_amount double"
    spark.createDataFrame([(dt.datetime(2024, 1, 1), None, 1, 2.5), (None, None, 1, 2.0)], first).write.parquet(files[0])
    second = "tpep_pickup_datetime string, tpep_dropoff_datetime string, vendorid int, Fare_Amount long"
    spark.createDataFrame([("2024-02-01 00:00:00", None, 2, 3), ("2024-02-01 00:00:00", None, 2, -3)], second).write.parquet(files[1])
    loaded = taxi.monthly_trip_ingest(spark, scratch, files)
    assert sorted((r.vendorid, r.fare_amount) for r in loaded.collect()) == [(1, 2.5), (2, 3.0)]


def test_landing_messages_resumes_exactly_once(spark, small, scratch):
    base = os.path.join(scratch, "landed")
    first = messages.land_ride_messages(spark, small, base=base).count()
    again = messages.land_ride_messages(spark, small, base=base)
    assert again.count() == first
    assert again.select("msg_id").distinct().count() == first


def test_hourly_stream_equals_batch(spark, small, scratch):
    base = os.path.join(scratch, "hits")
    stream = messages.hourly_hits_stream(spark, small, base=base)
    messages.hourly_hits_stream(spark, small, base=base)
    batch = messages.hourly_hits(spark, small)
    key = lambda r: (r.event_hour, r.test_data is None, r.test_data or 0)
    kept = counts.read_counts(spark, f"{base}/counts", "event_hour timestamp, test_data int, num_hits long", messages.HOURLY_KEYS, "num_hits")
    expected = sorted(batch.select(*stream.columns).collect(), key=key)
    assert sorted(stream.collect(), key=key) == sorted(kept.collect(), key=key) == expected


def test_many_batches_leave_few_files_and_the_same_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(counts, "FAN_IN", 3)
    rows = spark.range(290).select((F.col("id") % 7).cast("int").alias("code"))
    path = f"{scratch}/counts"

    def run(stop_after=None):
        stream = spark.readStream.schema("code int").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/events")
        seen = []

        def count(batch):
            seen.append(1)
            if stop_after and len(seen) > stop_after:
                raise RuntimeError("stopped")
            return batch.groupBy("code").count()

        query = counts.start_counts(stream, path, f"{scratch}/checkpoint", count, ["code"], "count")
        if stop_after:
            with pytest.raises(Exception, match="stopped"):
                query.awaitTermination()
        else:
            query.awaitTermination()

    rows.repartition(29).write.parquet(f"{scratch}/events")
    run(stop_after=10)
    assert len(counts.live_folders(spark, path)) == 2  # nine batches and one
    run()
    found = counts.read_counts(spark, path, "code int, count long", ["code"], "count").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, rows.groupBy("code").count().collect()))
    assert len(counts.live_folders(spark, path)) <= 5 and len(os.listdir(path)) <= 8


def test_topic_positions_follow_the_offsets(spark, scratch):
    # Made-up messages: a gap at 12 to 14, two at offset 11, one that isn't JSON.
    at = dt.datetime(2024, 10, 1)
    rows = [(1, 0, 10, "{}"), (2, 0, 11, "{}"), (3, 0, 11, "{"), (4, 0, 15, '{"PULocationID": "7"}'), (5, 1, 0, "[]")]
    schema = "msg_id long, msg_partition int, msg_offset long, publish_ts timestamp, msg_key string, value string"
    topic = f"{scratch}/green_ride_messages.parquet"

    def publish(part):
        spark.createDataFrame([(i, p, o, at, None, v) for i, p, o, v in part], schema).write.mode("append").parquet(topic)

    publish(rows[:3])
    first = messages.consume_ride_topic(spark, scratch, f"{scratch}/consumer").collect()
    publish(rows[3:])
    then = messages.consume_ride_topic(spark, scratch, f"{scratch}/consumer").collect()
    assert sorted(map(tuple, first)) == [(0, 3, 1, 10, 12, 0)]
    assert sorted(map(tuple, then)) == [(0, 4, 1, 10, 16, 3), (1, 1, 1, 0, 1, 0)]


def test_corrections_turn_published_sessions_into_true_ones(spark, small, scratch):
    corrections = messages.correct_streamed_sessions(spark, small, scratch)
    corrected = spark.read.parquet(sinks.current_version(spark, f"{scratch}/corrected"))
    true = spark.read.parquet(sinks.current_version(spark, f"{scratch}/true"))
    assert {r.action for r in corrections.collect()} - {"remove"} == {"add"}
    assert corrected.exceptAll(true).isEmpty() and true.exceptAll(corrected).isEmpty()


def test_pickup_zone_stream_counts_all_events(spark, small, scratch):
    counts = messages.pickup_zone_hourly_stream(spark, small, base=os.path.join(scratch, "zones"))
    from tidewater.sources import messages as M
    events = M.ride_events(read_table(spark, small, "green_ride_messages")).count()
    assert counts.agg(F.sum("trips")).first()[0] == events


def test_streams_read_folders_and_resume_with_new_files(spark, small, scratch):
    rows = read_table(spark, small, "green_ride_messages")
    topic = os.path.join(scratch, "root", "green_ride_messages.parquet")
    base = os.path.join(scratch, "landed")
    rows.where("msg_id % 3 > 0").repartition(4).write.parquet(topic)
    first = messages.land_ride_messages(spark, os.path.dirname(topic), base=base).count()
    rows.where("msg_id % 3 = 0").repartition(2).write.mode("append").parquet(topic)
    again = messages.land_ride_messages(spark, os.path.dirname(topic), base=base)
    whole = messages.land_ride_messages(spark, small)
    assert 0 < first < again.count()
    assert sorted(r.msg_id for r in again.collect()) == sorted(r.msg_id for r in whole.collect())


def test_replayed_sessions_follow_the_batches(spark, small, scratch):
    """The same rule in plain Python: drop what is too late, extend open sessions, then close those behind the watermark."""
    from tidewater.sources import messages as M

    recorded = read_table(spark, small, "ride_message_batches")
    events = M.ride_events(recorded).join(recorded.select("msg_id", "batch_no"), "msg_id").collect()
    gap, delay = dt.timedelta(minutes=5), dt.timedelta(seconds=5)
    open_sessions, closed, late, seen = [], set(), set(), None
    for batch in [*sorted({r.batch_no for r in recorded.select("batch_no").collect()}), None]:
        watermark = seen and seen - delay
        for e in sorted((e for e in events if e.batch_no == batch), key=lambda e: e.event_time):
            seen = max(seen or e.event_time, e.event_time)
            if watermark and e.event_time + gap <= watermark:
                late.add(e.msg_id)
                continue
            route, start, end, count = (e.PULocationID, e.DOLocationID), e.event_time, e.event_time + gap, 1
            for other in [s for s in open_sessions if s[0] == route and s[1] <= end and start <= s[2]]:
                open_sessions.remove(other)
                start, end, count = min(start, other[1]), max(end, other[2]), count + other[3]
            open_sessions.append((route, start, end, count))
        if watermark:
            closed |= {(*s[0], s[3], s[1], s[2]) for s in open_sessions if s[2] <= watermark}
            open_sessions = [s for s in open_sessions if s[2] > watermark]
    base = os.path.join(scratch, "sessions")
    found = [tuple(r) for r in messages.route_sessions_stream(spark, small, base=base).collect()]
    assert len(found) == len(set(found)) and set(found) == closed
    assert sorted(map(tuple, messages.route_sessions_stream(spark, small, base=base).collect()), key=str) == sorted(found, key=str)
    assert {r.msg_id for r in messages.late_event_sessions(spark, small).collect()} == late


def test_monthly_files_stack_and_append(spark, scratch):
    from tidewater.operators.generic import union_months
    from tidewater.sources.tables import scan_months

    spark.createDataFrame([(1, 2)], "VendorID long, fare_amount long").write.parquet(
        os.path.join(scratch, "yellow_tripdata_2024-01.parquet"))
    spark.createDataFrame([(2.5, 1)], "fare_amount double, vendorid long").write.parquet(
        os.path.join(scratch, "yellow_tripdata_2024-02.parquet"))
    stacked = union_months(scan_months(spark, scratch, 2024, [1, 2]))
    assert sorted(r.fare_amount for r in stacked.collect()) == [2.0, 2.5]
    table = os.path.join(scratch, "raw")
    sinks.append_month(spark, scratch, 2024, 1, table)
    assert sinks.append_month(spark, scratch, 2024, 1, table).count() == 2


def test_watermarked_sessions_drop_only_events_behind_the_watermark(spark, scratch):
    import json

    from tidewater.sources import messages as M
    from tidewater.streaming import jobs as J

    topic = os.path.join(scratch, "topic")
    base = dt.datetime(2024, 10, 1)

    def message(msg_id, route, seconds):
        # Made-up ride messages for the test.
        value = json.dumps({"lpep_dropoff_datetime": (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S"),
                            "PULocationID": route, "DOLocationID": route})
        return (msg_id, 0, msg_id, base, None, value)

    batches = [[message(1, "A", 2000)], [message(2, "B", 2001)], [message(3, "C", 10), message(4, "D", 1900)],
               [message(5, "E", 9000)]]
    # One file per micro-batch; the file source takes files in modification-time order.
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for i, rows in enumerate(batches):
        part = os.path.join(topic, f"b{i}")
        spark.createDataFrame(rows, M.TOPIC_SCHEMA).coalesce(1).write.parquet(part)
        data = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.link(os.path.join(part, data), os.path.join(flat, f"part-{i}.parquet"))
        os.utime(os.path.join(flat, f"part-{i}.parquet"), (1_700_000_000 + i * 10,) * 2)
    stream = M.read_topic_stream(spark, flat, max_files_per_trigger=1)
    events = M.ride_events(stream).select("PULocationID", "DOLocationID", "event_time")
    sink = os.path.join(scratch, "sessions")
    query = J.write_stream(J.stream_sessions(events, ["PULocationID", "DOLocationID"], "event_time"), "parquet",
                           os.path.join(scratch, "ckpt"), path=sink, available_now=True)
    J.run_to_end(query)
    routes = {r.PULocationID for r in spark.read.parquet(sink).collect()}
    assert "C" not in routes and {"A", "B", "D"} <= routes


def test_landed_runs_feed_the_latest_snapshot_choice(spark, scratch):
    import time

    from tidewater.sources import snapshots as S

    landing = os.path.join(scratch, "landing")
    schema = "content string, dataset string, country_code string, run_stamp string"
    # Made-up slices for the test: two runs of one country, landed one after the other.
    first = spark.createDataFrame([(S.POPULATION_LAYOUT.header + "\n", "ipc_population", "ET", "20240101T000000")], schema)
    second = spark.createDataFrame([(S.POPULATION_LAYOUT.header + "\nET,Ethiopia,2024-02-01,,3+,CS,people,5,4,6,\n",
                                     "ipc_population", "ET", "20240201T000000")], schema)
    sinks.land_objects(first, landing, ["dataset", "country_code", "run_stamp"])
    time.sleep(1.1)
    sinks.land_objects(second, landing, ["dataset", "country_code", "run_stamp"])
    listing = S.landed_listing(spark, landing)
    chosen = S.latest_snapshots(listing).first()
    assert chosen.path == "raw/ipc_population/ET/20240201T000000.csv"
    records = S.good_records(listing, S.POPULATION).collect()
    assert len(records) == 1 and records[0].value == 5.0
