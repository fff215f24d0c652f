"""Physical plans have the intended shape: pushed filters, broadcast lookups, pruned partitions, no Python."""

import uuid

import pytest

from tidewater import sinks
from tidewater.plans import messages, rides, taxi


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small):
    plan = _plan(taxi.trips_on_day(spark, small))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_fact_broadcasts_both_zone_lookups(spark, small):
    df = taxi._fact(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in final


def test_zone_reports_aggregate_before_the_join(spark, small):
    df = taxi.trips_per_zone_name(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert "Aggregate" in plan[join_at:], "trips are counted per zone id below the join"


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(taxi.trips_per_vendor(spark, small))
    assert "ReadSchema: struct<VendorID:bigint>" in plan


@pytest.mark.parametrize("job", [taxi.monthly_zone_revenue, taxi.trip_fact,
                                 rides.paged_rides_full_load,
                                 messages.route_sessions_batch, messages.decoded_ride_messages])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_sessions_range_partition_routes(spark, small):
    from tidewater.operators.sessions import session_pieces
    from tidewater.sources import messages as M
    from tidewater.sources.tables import read_table

    events = M.ride_events(read_table(spark, small, "green_ride_messages"))
    plan = _plan(session_pieces(events, ["PULocationID", "DOLocationID"], "event_time", 300))
    assert "rangepartitioning(PULocationID" in plan


@pytest.mark.parametrize("query", [taxi.parquet_file_sizes, taxi.repartitioned_trip_write, taxi.enriched_valid_trips])
def test_even_files_are_written_without_shuffling_rows(spark, small, query):
    group = f"{query.__name__} {uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, group)
    query(spark, small)
    tracker = spark.sparkContext.statusTracker()
    _schema, _deal, write = [tracker.getJobInfo(job).stageIds for job in sorted(tracker.getJobIdsForGroup(group))[:3]]
    spark.sparkContext.setJobGroup("other", "other")
    assert [tracker.getStageInfo(stage).numTasks for stage in write] == [4]


def test_trip_fact_is_written_by_compiled_methods(spark, small, monkeypatch):
    limits, write = [], sinks.write_partitioned
    monkeypatch.setattr(sinks, "write_partitioned", lambda *a, **k: limits.append(int(spark.conf.get(sinks.METHOD_LIMIT))) or write(*a, **k))
    before = spark.conf.get(sinks.METHOD_LIMIT)
    assert taxi.trip_fact(spark, small).count() > 0
    assert limits == [8000] and spark.conf.get(sinks.METHOD_LIMIT) == before
