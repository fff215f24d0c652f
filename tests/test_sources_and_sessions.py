"""Snapshot objects, paged feeds, messages and sessions on hand-built inputs, checked against brute force."""

import datetime as dt
import random

import pytest

from tidewater.operators import sessions as SS
from tidewater.sources import messages as M
from tidewater.sources import pages as P
from tidewater.sources import snapshots as S

HEADER = S.POPULATION_LAYOUT.header


def _listing(spark, objects):
    return spark.createDataFrame([(p, dt.datetime.fromisoformat(t), len(c), c) for p, t, c in objects],
                                 "path string, modification_time timestamp, length long, content string")


def test_latest_snapshot_choice(spark):
    # Made-up object listing for the test.
    listing = _listing(spark, [
        ("raw/ipc_population/ET/20240101T000000.csv", "2024-06-01 00:00:00", "a"),   # older name, newer time
        ("raw/ipc_population/ET/20240501T000000.csv", "2024-05-01 00:00:00", "b"),
        ("raw/ipc_population/ET/20240601T000000.csv.tmp", "2024-07-01 00:00:00", "c"),
        ("raw/ipc_population/20240601T000000.csv", "2024-07-01 00:00:00", "d"),
        ("raw/ipc_population/KE/b.csv", "2024-05-01 00:00:00", "e"),                   # time tie: smaller path
        ("raw/ipc_population/KE/a.csv", "2024-05-01 00:00:00", "f"),
    ])
    chosen = {(r.dataset, r.country_code): r.path for r in S.latest_snapshots(listing).collect()}
    assert chosen == {("ipc_population", "ET"): "raw/ipc_population/ET/20240101T000000.csv",
                      ("ipc_population", "KE"): "raw/ipc_population/KE/a.csv"}


def test_csv_records_and_bad_rows(spark):
    # Made-up snapshot text for the test, with a quoted newline, a short row and deliberately broken rows.
    text = (HEADER + "\n"
            "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,10,9,11,2024-03-01 00:00:00\n"
            'ET,"Ethi\nopia, the",2024-02-01,2024-05-31,3+,ML,people,10,9,11,2024-03-01 00:00:00\n'
            "ET,Ethiopia,2024-02-01\n"
            "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,n/a,9,11,2024-03-01 00:00:00\n"
            "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,10,9,11,2024-03-01 00:00:00,extra\n"
            "ET,Ethiopia,2024-02-01,2024-05-31,3+,CS,people,10,9,11,2024-03-01 00:00:00,\n")
    listing = _listing(spark, [("raw/ipc_population/ET/x.csv", "2024-06-01 00:00:00", text)])
    records = S.dataset_records(listing, S.POPULATION).orderBy("record_no").collect()
    assert [r.record_no for r in records] == [1, 2, 3, 4, 5, 6]
    assert [r._bad for r in records] == [False, False, False, True, True, True]
    assert records[1].country == "Ethi\nopia, the"
    assert records[2].projection_end is None and records[2].value is None
    bad = S.bad_records(listing, [S.POPULATION]).orderBy("record_no").collect()
    assert [r.record_no for r in bad] == [4, 5, 6]
    assert bad[0].record.endswith("n/a,9,11,2024-03-01 00:00:00")


def _page(fid, page, status, body, second):
    return (fid, "feed_a", page, dt.datetime(2024, 1, 1, 0, 0, second), status, body)


def test_paged_feed_stops_at_first_empty_page(spark):
    # Made-up API responses for the test, including a failed fetch and a page after the end.
    rec = '{"vendor_name": "V", "Trip_Pickup_DateTime": "2009-06-01 00:00:00", "Passenger_Count": 2, "Fare_Amt": 3.5}'
    responses = spark.createDataFrame([
        _page(1, 1, 200, f"[{rec}, {rec}]", 1), _page(2, 2, 503, '{"error": "x"}', 2), _page(3, 2, 200, f"[{rec}]", 3),
        _page(4, 3, 200, "[]", 4), _page(5, 4, 200, f"[{rec}]", 5)],
        "fetch_id long, feed string, page_no long, fetched_at timestamp, http_status int, body string")
    records = P.feed_records(responses).collect()
    assert len(records) == 3 and records[0].passenger_count == 2 and records[0].fare_amt == 3.5
    assert records[0].trip_pickup_date_time == dt.datetime(2009, 6, 1)
    audit = P.feed_audit(responses).first()
    assert (audit.end_page, audit.pages_used, audit.failed_fetches, audit.records, audit.ignored_pages) == (3, 2, 1, 3, 1)


def test_message_decoding(spark):
    # Made-up messages for the test: one good, one cut off, one missing a field, one not an object.
    msgs = spark.createDataFrame([
        (1, '{"lpep_dropoff_datetime": "2024-10-01 10:00:00", "PULocationID": "74", "tip_amount": ""}'),
        (2, '{"lpep_dropoff_datetime": "2024-10-01 10:0'),
        (3, '{"lpep_dropoff_datetime": "10/01/2024 10:00", "PULocationID": "74"}'),
        (4, "[1, 2]")], "msg_id long, value string")
    decoded = {r.msg_id: r for r in M.decode_messages(msgs).collect()}
    assert set(decoded) == {1, 3}
    assert decoded[1].event_time == dt.datetime(2024, 10, 1, 10) and decoded[1].tip_amount == ""
    assert decoded[3].event_time is None and decoded[1].DOLocationID is None
    assert {r.msg_id for r in M.undecodable_messages(msgs).collect()} == {2, 4}


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.append((k, n, start, last + dt.timedelta(seconds=gap)))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, n, start, last + dt.timedelta(seconds=gap)))
    return sorted(out, key=lambda r: (str(r[0]), r[2]))


def test_sessions_gap_rule(spark):
    base = dt.datetime(2024, 10, 1)
    df = spark.createDataFrame([("a", base + dt.timedelta(seconds=s)) for s in [0, 300, 601]], "k string, t timestamp")
    got = sorted((r.trip_count, r.window_start, r.window_end) for r in SS.sessionize(df, ["k"], "t", 300).collect())
    assert got == [(1, base + dt.timedelta(seconds=601), base + dt.timedelta(seconds=901)),
                   (2, base, base + dt.timedelta(seconds=600))]


def test_sessions_match_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 10, 1)
    events = [("hot", base + dt.timedelta(seconds=rng.randint(0, 200_000))) for _ in range(3000)]
    events += [(k, base + dt.timedelta(seconds=rng.randint(0, 50_000))) for k in ["a", "b", None] for _ in range(200)]
    df = spark.createDataFrame(events, "k string, t timestamp")
    got = sorted(((r.k, r.trip_count, r.window_start, r.window_end) for r in
                  SS.sessionize(df, ["k"], "t", 300, ranges=16).collect()), key=lambda r: (str(r[0]), r[2]))
    assert got == _brute_sessions(events, 300)
    assert sum(r[1] for r in got) == len(events)


def test_corrections_come_from_one_grouping_of_whole_rows(spark):
    published = spark.createDataFrame([("1", None, 2), ("1", None, 2), ("2", "3", 1), ("4", "5", 1)], "a string, b string, n long")
    true = spark.createDataFrame([("1", None, 2), ("2", "3", 4), ("4", "5", 1), ("6", None, 1), ("6", None, 1)], "a string, b string, n long")
    found = SS.session_corrections(published, true)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("remove", "1", None, 2), ("remove", "2", "3", 1), ("add", "2", "3", 4), ("add", "6", None, 1), ("add", "6", None, 1)]))
    assert SS.session_corrections(true, true).isEmpty()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_feeds_with_gaps_or_cut_off_pages_fail(spark):
    # Made-up API responses for the test: a missing page, a page that never succeeded, and one cut off.
    schema = "fetch_id long, feed string, page_no long, fetched_at timestamp, http_status int, body string"
    good, end = '[{"vendor_name": "V"}]', "[]"
    for broken in ([_page(1, 1, 200, good, 1), _page(2, 3, 200, end, 2)],
                   [_page(1, 1, 200, good, 1), _page(2, 3, 200, good, 2)],
                   [_page(1, 1, 200, good, 1), _page(2, 2, 503, "", 2), _page(3, 3, 200, end, 3)],
                   [_page(1, 1, 200, '[{"vendor_name": "V"}, {"ven', 1), _page(2, 2, 200, end, 2)]):
        with pytest.raises(Exception, match="lacks a readable response"):
            P.feed_records(spark.createDataFrame(broken, schema)).collect()


def test_blank_lines_take_no_number_and_quoted_returns_stay(spark):
    # Made-up snapshot text for the test, with Windows line ends.
    text = HEADER + '\r\n\r\nET,"a\r\nb",x\r\n\nKE,c\r\n'
    listing = _listing(spark, [("raw/ipc_population/ET/x.csv", "2024-06-01 00:00:00", text)])
    rows = S.csv_records(S.latest_snapshots(listing)).orderBy("record_no").collect()
    assert [(r.record_no, r.record) for r in rows] == [(0, HEADER), (1, 'ET,"a\r\nb",x'), (2, "KE,c")]


def test_text_after_a_message_makes_it_undecodable(spark):
    # Made-up messages for the test.
    rows = [(1, '{"tip_amount": "1"} more'), (2, '{"tip_amount": "1"}, {}'), (3, ' {"tip_amount": "1"} '), (4, None)]
    messages = spark.createDataFrame(rows, "msg_id long, value string")
    assert [r.msg_id for r in M.decode_messages(messages).collect()] == [3]
    assert M.undecodable_messages(messages).count() == 3


def test_numbers_are_published_as_plain_decimals(spark):
    rows = [(15000000.0, 0.0001), (1.5, None), (1e40, 3.0)]
    trips = spark.createDataFrame(rows, "trip_distance double, tip_amount double")
    values = [r.value for r in M.encode_trip_messages(trips).collect()]
    assert values == ['{"trip_distance":"15000000.0","tip_amount":"0.0001"}', '{"trip_distance":"1.5","tip_amount":""}',
                      '{"trip_distance":"1.0E40","tip_amount":"3.0"}']


def test_absurd_amounts_stay_in_sums(spark):
    from tidewater.functions.columns import exact_mean, exact_sum

    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e16), ("b", 1.0), ("c", float("inf")), ("d", None),
                                  ("e", float("nan"))], "k string, v double")
    sums = {r.k: r.s for r in rows.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert sums == {"a": 0.3, "b": 1e16 + 1, "c": float("inf"), "d": None, "e": None}
    assert rows.where("k = 'a'").agg(exact_mean("v")).first()[0] == 0.15
