"""The monthly taxi run on lasting tables, with trips made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import repeats
from tidewater.operators import trips as T
from tidewater.operators.trips import TRIP_COLUMNS
from tidewater.plans import warehouse
from tidewater.plans.taxi import declared_checks

UTC = dt.timezone.utc
TYPES = {"VendorID": "long", "tpep_pickup_datetime": "timestamp", "tpep_dropoff_datetime": "timestamp",
         "store_and_fwd_flag": "string", "PULocationID": "long", "DOLocationID": "long", "payment_type": "long"}


def _trips(spark, *trips):
    """One row for each (pickup, distance, pickup zone, total)."""
    rows = []
    for pickup, distance, zone, total in trips:
        given = {"VendorID": 1, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=10),
                 "passenger_count": 1.0, "trip_distance": distance, "PULocationID": zone, "DOLocationID": 2,
                 "payment_type": 1, "fare_amount": 8.0, "total_amount": total}
        rows.append(tuple(given.get(c) for c in TRIP_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} {TYPES.get(c, 'double')}" for c in TRIP_COLUMNS))


def test_months_build_on_the_tables_left_by_the_last_run(spark, scratch):
    zones = spark.createDataFrame([(1, "Queens", "Airport", "Boro Zone"), (2, "Bronx", "Park", "Boro Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    january = _trips(spark, (dt.datetime(2024, 1, 5, tzinfo=UTC), 2.0, 1, 10.0),
                     (dt.datetime(2023, 12, 31, tzinfo=UTC), 2.0, 1, 99.0),  # before the staging window
                     (dt.datetime(2024, 1, 6, tzinfo=UTC), 0.0, 1, 99.0),  # no distance
                     (dt.datetime(2024, 1, 7, tzinfo=UTC), 2.0, 9, 99.0))  # unknown zone
    february = _trips(spark, (dt.datetime(2024, 1, 31, 23, 55, tzinfo=UTC), 1.0, 1, 5.5),
                      (dt.datetime(2024, 2, 2, tzinfo=UTC), 1.0, 1, None))
    months = [(january, dt.date(2024, 1, 1)), (february, dt.date(2024, 2, 1)), (february, dt.date(2024, 2, 1))]
    for trips, month in months:
        loads = warehouse.load_month(trips, zones, scratch, month)

    assert sorted(map(tuple, loads.collect())) == [
        (dt.date(2024, 1, 1), 4, 3, 1, 10.0), (dt.date(2024, 2, 1), 2, 2, 2, 5.5), (dt.date(2024, 2, 1), 2, 2, 2, 5.5)]
    assert spark.read.parquet(f"{scratch}/raw_trips").count() == 8
    revenue = spark.table("dm_monthly_zone_revenue").orderBy("revenue_month")
    assert [(r.total_trips, r.total_revenue) for r in revenue.collect()] == [(3, 21.0), (2, None)]

    # The loads' own checks add up to those over all rows at once.
    everything = T.stage_trips(spark.read.parquet(f"{scratch}/raw_trips").drop("load"))
    expected = declared_checks(everything, T.dim_zones(zones), T.fact_trips(everything, zones))
    found = {r.check_name: (r.failures, r.status) for r in warehouse.check_results(spark, scratch).collect()}
    assert found == {r.check_name: (r.failures, r.status) for r in expected.collect()}
    assert len(found) == 19 and found["stg:tripid:unique"] == (2, "warn")


def test_a_load_that_stops_halfway_changes_nothing(spark, scratch, monkeypatch):
    zones = spark.createDataFrame([(1, "Queens", "Airport", "Boro Zone"), (2, "Bronx", "Park", "Boro Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    january = _trips(spark, (dt.datetime(2024, 1, 5, tzinfo=UTC), 2.0, 1, 10.0))
    warehouse.load_month(january, zones, scratch, dt.date(2024, 1, 1))
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "key_filters", None)
        with pytest.raises(TypeError):
            warehouse.load_month(january, zones, scratch, dt.date(2024, 2, 1))
    assert warehouse.read_loads(spark, scratch, "raw_trips").count() == 1
    loads = warehouse.load_month(january, zones, scratch, dt.date(2024, 2, 1))
    assert loads.count() == 2 and spark.table("dm_monthly_zone_revenue").first().total_trips == 2


def test_a_load_sums_only_its_own_trips(spark, scratch, monkeypatch):
    zones = spark.createDataFrame([(1, "Queens", "Airport", "Boro Zone"), (2, "Bronx", "Park", "Boro Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    summed, parts = [], T.zone_revenue_parts
    monkeypatch.setattr(T, "zone_revenue_parts", lambda fact, *tip: summed.append(fact.count()) or parts(fact, *tip))
    for trips in (3, 1):
        day = dt.datetime(2024, 1, 5, tzinfo=UTC)
        warehouse.load_month(_trips(spark, *[(day, 2.0, 1, 0.1)] * trips), zones, scratch, dt.date(2024, 1, 1))
    revenue = spark.table("dm_monthly_zone_revenue").first()
    assert summed == [3, 1] and (revenue.total_trips, revenue.total_revenue) == (4, 0.4)


def test_filters_find_every_stored_key_and_few_others(spark):
    keys = spark.range(20000).select("id", (F.col("id") % 3).alias("month"))
    filters = repeats.key_filters(keys.where("id < 10000"), ["id"], "month", 10000).withColumn("load", F.lit("a"))
    more = repeats.key_filters(keys.where("id between 10000 and 10004"), ["id"], "month", 5).withColumn("load", F.lit("b"))
    found = {r.id for r in repeats.possible_repeats(keys, ["id"], "month", filters.unionByName(more)).collect()}
    assert found >= set(range(10005)) and len(found) < 11000


def test_repeated_keys_are_searched_once(spark, monkeypatch):
    def counted(*ids):
        return repeats.count_keys(spark.createDataFrame([(i, 1) for i in ids], "id long, month int").withColumn("seen", F.lit(True)),
                                  ["id"], "month", ["seen"])

    plans, lookup = [], repeats.lookup
    monkeypatch.setattr(repeats, "lookup", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or lookup(df))
    stored, new = counted(1, 2, 2, 3, None), counted(2, 3, 4, 4, 5, None)
    filters = repeats.key_filters(stored, ["id"], "month", 5).withColumn("load", F.lit("a"))
    found = repeats.newly_repeated(new, ["id"], "month", ["seen"], stored.withColumn("load", F.lit("a")), filters)
    assert found.first().seen == 3  # 3, 4 and the missing id; 2 was repeated before
    assert len(plans) == 3 and not any("Join" in plan for plan in plans), "a search would run for its size and again for its rows"


def test_a_file_without_trips_is_loaded(spark, scratch):
    zones = spark.createDataFrame([(1, "Queens", "Airport", "Boro Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    none = _trips(spark, (dt.datetime(2024, 1, 5, tzinfo=UTC), 2.0, 1, 10.0)).where("VendorID = 9")
    for trips in (none, none):
        loads = warehouse.load_month(trips, zones, scratch, None)
    assert sorted(map(tuple, loads.collect())) == [(None, 0, 0, 0, None)] * 2
    assert {r.failures for r in warehouse.check_results(spark, scratch).collect()} == {0}
