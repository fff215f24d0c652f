"""Operator rules on small hand-built rows, including nulls, NaN, ties and boundary values."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.functions.columns import payment_label, snake_case, surrogate_key
from tidewater.operators import food as FS
from tidewater.operators import generic, quality
from tidewater.operators import trips as T
from tidewater.sources import tables

NAN = float("nan")


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_clean_trips_fares_and_missing_columns(spark):
    df = spark.createDataFrame([(ts("2024-01-01 00:00:00"), f) for f in [-1.0, 0.0, None, NAN, 5.0]] +
                               [(None, 5.0)], "tpep_pickup_datetime timestamp, fare_amount double")
    kept = sorted(r.fare_amount for r in T.clean_trips(df).collect())
    assert kept == [0.0, 5.0]
    no_fare = spark.createDataFrame([("not a date",)], "TPEP_PICKUP_DATETIME string")
    assert T.clean_trips(no_fare).count() == 0


def test_validity_bounds_are_strict(spark):
    base = ts("2024-01-01 00:00:00")
    rows = [(base, base + dt.timedelta(seconds=s), 1.0, 10.0) for s in [0, 1, 17999, 18000]]
    rows += [(base, base + dt.timedelta(seconds=60), NAN, 10.0), (base, base + dt.timedelta(seconds=60), 1.0, None)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
                                     "trip_distance double, fare_amount double")
    enriched = T.enrich_trip_times(df)
    kept = sorted(r.trip_duration_min for r in T.valid_trips(enriched).collect())
    assert kept == [0.02, 299.98]
    audit = generic.filter_audit(enriched, T.validity(enriched)).first()
    assert (audit.total_rows, audit.valid_rows, audit.dropped_rows) == (6, 2, 4)


def test_range_is_half_open(spark):
    df = spark.createDataFrame([(ts("2024-01-01 00:00:00"),), (ts("2024-07-01 00:00:00"),), (None,)],
                               "tpep_pickup_datetime timestamp")
    assert [r[0] for r in T.trips_in_range(df).collect()] == [ts("2024-01-01 00:00:00")]


def test_payment_labels_and_keys(spark):
    df = spark.createDataFrame([(0,), (5,), (7,), (None,), (1,)], "p long")
    assert [r[0] for r in df.select(payment_label("p")).collect()] == ["EMPTY", "Unknown", "EMPTY", "EMPTY",
                                                                       "Credit card"]
    keys = spark.createDataFrame([("a", None), (None, "a")], "x string, y string").select(
        surrogate_key("x", "y").alias("k")).collect()
    assert keys[0].k != keys[1].k and len(keys[0].k) == 32


def test_snake_case_names():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Fare_Amt") == "fare_amt"
    assert snake_case("vendor_name") == "vendor_name"


def test_zone_dimension_renames_boro(spark):
    seed = spark.createDataFrame([(1, "EWR", "Newark", "EWR"), (2, "Queens", "X ", "Boro Zone"), (3, None, None, None)],
                                 "LocationID int, Borough string, Zone string, service_zone string")
    rows = T.dim_zones(seed).orderBy("locationid").collect()
    assert [r.service_zone for r in rows] == ["EWR", "Green Zone", None]
    assert rows[1].zone == "X "


RAW_SCHEMA = ("VendorID long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count double, "
              "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID long, "
              "DOLocationID long, payment_type long, fare_amount double, extra double, mta_tax double, "
              "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
              "congestion_surcharge double, Airport_fee double")


def _raw_trip(pick, drop, pu=1, do=1, passengers=1.0, distance=1.0, fare=3.0, tip=1.0, payment=1):
    return Row(VendorID=1, tpep_pickup_datetime=ts(pick), tpep_dropoff_datetime=ts(drop), passenger_count=passengers,
               trip_distance=distance, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=pu, DOLocationID=do,
               payment_type=payment, fare_amount=fare, extra=0.0, mta_tax=0.5, tip_amount=tip, tolls_amount=0.0,
               improvement_surcharge=0.3, total_amount=fare + (tip or 0), congestion_surcharge=None, Airport_fee=None)


def test_fact_rules(spark):
    zones = spark.createDataFrame([(1, "Manhattan", "A", "Yellow Zone"), (2, "Unknown", "B", "Boro Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    raw = spark.createDataFrame([
        _raw_trip("2024-02-01 00:00:50", "2024-02-01 00:01:10"),                      # 0 minutes, tip 33.33
        _raw_trip("2024-02-01 00:01:50", "2024-02-01 00:00:10", pu=2, tip=None),      # -1 minute, null tip
        _raw_trip("2024-02-01 00:00:00", "2024-02-01 00:10:00", passengers=None),     # no passengers: dropped
        _raw_trip("2024-02-01 00:00:00", "2024-02-01 00:10:00", pu=99),               # unknown zone: dropped
        _raw_trip("2024-02-01 00:00:00", "2024-02-01 00:10:00", fare=35.2, tip=5.5),  # exact half: 15.63
    ], RAW_SCHEMA)
    staged = T.stage_trips(raw)
    assert staged.where(F.col("airport_fee") == 0).count() == 5
    fact = T.fact_trips(staged, zones).orderBy("pickup_datetime", "fare_amount").collect()
    assert len(fact) == 3
    by_fare = {(r.fare_amount, r.tip_amount): r for r in fact}
    assert by_fare[(3.0, 1.0)].trip_duration_minutes == 0 and by_fare[(3.0, 1.0)].tip_pct == 33.33
    assert by_fare[(3.0, None)].trip_duration_minutes == -1 and by_fare[(3.0, None)].tip_pct is None
    assert by_fare[(3.0, None)].pickup_service_zone == "Green Zone"
    assert by_fare[(35.2, 5.5)].tip_pct == 15.63


def test_mart_averages_rounded_tip_percentages(spark):
    zones = spark.createDataFrame([(1, "Manhattan", "A", "Yellow Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    raw = spark.createDataFrame([_raw_trip("2024-03-01 00:00:00", "2024-03-01 00:10:00", fare=10.0, tip=1.0),
                                 _raw_trip("2024-03-02 00:00:00", "2024-03-02 00:10:00", fare=100.0, tip=1.0)],
                                RAW_SCHEMA)
    mart = T.monthly_zone_revenue(T.fact_trips(T.stage_trips(raw), zones)).first()
    assert mart.avg_tip_pct == 5.5 and mart.total_trips == 2 and mart.credit_card_trips == 2


def test_zone_names_merge_and_top_k(spark):
    zones = spark.createDataFrame([(1, "B", "Same"), (2, "B", "Same"), (3, "Q", "Other"), (4, "Q", "Empty")],
                                  "LocationID int, Borough string, Zone string")
    trips = spark.createDataFrame([(1,), (2,), (3,), (99,)], "PULocationID long")
    counts = {r.zone: r.trips for r in T.trips_per_zone(trips, zones).collect()}
    assert counts == {"Same": 2, "Other": 1}
    least = T.least_frequent_zones(trips, zones, 1).collect()
    assert [(r.rank_no, r.zone, r.trips) for r in least] == [(1, "Other", 1)]


def test_newer_than_target(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert generic.newer_than_target(df, None, "x").count() == 3
    assert [r.x for r in generic.newer_than_target(df, df.where("x <= 2"), "x").collect()] == [3]
    assert generic.newer_than_target(df, df.where("x > 9"), "x").count() == 0


def test_union_months_widens_and_matches_case(spark):
    a = spark.createDataFrame([(1, 2)], "VendorID long, fare long")
    b = spark.createDataFrame([(2.5, 1)], "fare double, vendorid long")
    out = generic.union_months([a, b])
    assert dict(out.dtypes)["fare"] == "double" and out.count() == 2


def test_describe_measures_skips_nan(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (NAN,), (None,)], "v double")
    r = generic.describe_measures(df, ["v"]).first()
    assert (r.n, r.mean, r.min_value, r.max_value) == (2, 2.0, 1.0, 3.0)
    one = generic.describe_measures(spark.createDataFrame([(1.0,)], "v double"), ["v"]).first()
    assert one.stddev is None


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "id int, kind string")
    assert quality.check_not_null(df, "id").count() == 1
    assert [r.id for r in quality.check_unique(df, "id").collect()] == [1]
    assert {r.kind for r in quality.check_accepted_values(df, "kind", ["a"]).collect()} == {"b", "c"}
    parent = spark.createDataFrame([(1,)], "key int")
    assert quality.check_relationships(df, "id", parent, "key").count() == 1
    report = quality.quality_report([
        quality.row_check_failures(df, "t", [quality.RowCheck("id", "not_null", quality.WARN),
                                             quality.RowCheck("kind", "accepted", values=["a", "b", "c"])]),
        quality.unique_failures(df, "t", "id"),
        quality.relationship_failures(df, "t", ["id"], parent, "key")]).collect()
    status = {r.check_name: (r.failures, r.status) for r in report}
    assert status == {"t:id:not_null": (1, "warn"), "t:kind:accepted": (0, "pass"), "t:id:unique": (1, "error"),
                      "t:id:relationship": (1, "error")}


POP_SCHEMA = ("country_code string, country string, projection_start date, projection_end date, phase string, "
              "scenario string, unit string, value double, low_value double, high_value double, created timestamp")
PHASE_SCHEMA = ("country_code string, country string, geographic_unit_name string, fnid string, projection_start date, "
                "projection_end date, scenario string, value double, created timestamp")


def _pop(code, date, scenario, value, country="Country", phase=" 3+"):
    return Row(country_code=code, country=country, projection_start=date, projection_end=None, phase=phase,
               scenario=scenario, unit="people", value=value, low_value=value, high_value=value, created=None)


def test_population_staging_filters_raw_values(spark):
    d = dt.date(2024, 2, 1)
    raw = spark.createDataFrame([_pop(" et ", d, "CS", 2.5), _pop("ET", d, " cs", 1.0), _pop("ET", d, "CS", None),
                                 _pop("ET", d, "ML1", 1.0), _pop("ZZ", d, "PN", -2.5, country=" Zed ")], POP_SCHEMA)
    staged = FS.stage_population(raw).orderBy("country_code").collect()
    assert [(r.country_code, r.population_estimate, r.phase_label) for r in staged] == [("ET", 3, "3+"),
                                                                                        ("ZZ", -3, "3+")]
    fact = {r.country_code: r for r in FS.fact_population(FS.stage_population(raw), FS.dim_countries(spark)).collect()}
    assert fact["ZZ"].country_name == "ZED" and fact["ZZ"].sub_region is None
    assert fact["ET"].country_name == "Ethiopia" and fact["ET"].sub_region == "East Africa"


def test_phase_staging_rounds_half_up(spark):
    d = dt.date(2024, 2, 1)
    rows = [Row(country_code="ke", country="Kenya", geographic_unit_name=" A ", fnid=" F1 ", projection_start=d,
                projection_end=None, scenario="ML1", value=v, created=None) for v in [0.5, 2.5, 5.0, 5.5, None]]
    phases = FS.stage_phases(spark.createDataFrame(rows, PHASE_SCHEMA)).collect()
    assert sorted(r.ipc_phase for r in phases) == [3, 5]
    assert phases[0].area_name == "A" and phases[0].country_code == "KE"


def test_crisis_trends_keep_ties(spark):
    rows = [_pop("ET", dt.date(2024, 2, 1), "CS", 1.0), _pop("ET", dt.date(2024, 6, 1), "CS", 2.0),
            _pop("ET", dt.date(2024, 6, 1), "CS", 3.0), _pop("ET", dt.date(2024, 10, 1), "ML", 9.0)]
    fact = FS.fact_population(FS.stage_population(spark.createDataFrame(rows, POP_SCHEMA)), FS.dim_countries(spark))
    trend = FS.crisis_trends(fact).collect()
    assert sorted(r.pop_phase3plus for r in trend) == [2, 3]
    assert {r.latest_period_date for r in trend} == {dt.date(2024, 6, 1)}


def test_recency_check(spark):
    rows = [_pop("AA", dt.date(2019, 2, 1), "CS", 1.0), _pop("BB", dt.date(2020, 2, 1), "CS", 1.0)]
    stale = FS.stale_countries(FS.stage_population(spark.createDataFrame(rows, POP_SCHEMA))).collect()
    assert [(r.country_code, r.latest_year) for r in stale] == [("AA", 2019)]


def test_crisis_reports_sum_each_latest_period(spark):
    day = dt.date
    staged = spark.createDataFrame(
        [("ET", day(2023, 3, 1), 2023, "3+", "CS", 10), ("ET", day(2023, 9, 1), 2023, "3+", "CS", 5),
         ("ET", day(2023, 9, 1), 2023, "3+", "CS", 7), ("ET", day(2023, 9, 1), 2023, "4+", "CS", 1),
         ("ET", day(2024, 1, 1), 2024, "3+", "ML", 99), ("KE", day(2016, 1, 1), 2016, "3+", "CS", 4)],
        "country_code string, period_date date, period_year int, phase_label string, scenario string, "
        "population_estimate long")
    assert sorted(map(tuple, FS.crisis_snapshot(staged).collect())) == [
        ("ET", day(2023, 9, 1), "3+", 12), ("ET", day(2023, 9, 1), "4+", 1), ("KE", day(2016, 1, 1), "3+", 4)]
    assert list(map(tuple, FS.crisis_series(staged).collect())) == [("ET", 2023, 13)]


def test_repeated_rows_compare_nulls_and_nan(spark, scratch):
    nan = float("nan")
    rows = spark.createDataFrame([(1, nan), (1, nan), (None, 2.0), (None, 2.0), (None, 2.0), (1, 2.0), (2, None)],
                                 "a int, b double")
    found = quality.repeated_rows(rows, f"{scratch}/hashes").collect()
    assert sorted((r.a is None, str(r.b), r.occurrences) for r in found) == [(False, "nan", 2), (True, "2.0", 3)]


def test_borough_revenue_by_hand(spark):
    trips = spark.createDataFrame([(1, 10.0, 12.5), (2, 5.005, 6.0), (2, NAN, None), (3, 1.0, 1.0), (9, 1.0, 1.0)],
                                  "PULocationID long, fare_amount double, total_amount double")
    zones = spark.createDataFrame([(1, "Queens"), (2, "Queens"), (3, None)], "LocationID int, Borough string")
    assert list(map(tuple, T.borough_revenue(trips, zones).collect())) == [("Queens", 3, 18.5, 7.5)]


def test_longest_trips_of_a_day_by_hand(spark):
    trips = spark.createDataFrame(
        [(ts("2024-03-15T00:00:00+00:00"), ts("2024-03-15T01:00:00+00:00"), 1.0),
         (ts("2024-03-15T23:59:59+00:00"), ts("2024-03-16T00:59:59+00:00"), 2.0),
         (ts("2024-03-15T05:00:00+00:00"), ts("2024-03-15T05:20:00+00:00"), 9.0),
         (ts("2024-03-15T06:00:00+00:00"), None, 9.0),
         (ts("2024-03-16T00:00:00+00:00"), ts("2024-03-16T09:00:00+00:00"), 3.0)],
        "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double")
    found = T.longest_trips(trips, dt.date(2024, 3, 15), 3).collect()
    assert [(r.rank_no, r.trip_distance, r.trip_duration_hours) for r in found] == [(1, 1.0, 1.0), (2, 2.0, 1.0), (3, 9.0, 0.33)]


def test_recent_rows_of_a_country_include_the_bound(spark):
    days = [dt.date(2023, 5, 31), dt.date(2023, 6, 1), dt.date(2030, 1, 1)]
    staged = spark.createDataFrame([(c, d) for c in ("ET", "KE") for d in days], "country_code string, period_date date")
    rows = FS.recent_for_country(staged, "ET", dt.date(2025, 6, 1)).collect()
    assert sorted(r.period_date for r in rows) == days[1:] and {r.country_code for r in rows} == {"ET"}


def test_seed_columns_take_the_given_types(spark, scratch):
    with open(f"{scratch}/zones.csv", "w") as file:
        file.write('LocationID,Zone\n1,"Park, north"\n2,\n')
    seed = tables.load_seed(spark, f"{scratch}/zones.csv", {"LocationID": "long"})
    assert seed.schema["LocationID"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, seed.collect())) == [(1, "Park, north"), (2, None)]
    assert generic.row_count(seed).first().rows == 2


def test_only_small_lookups_are_broadcast(spark):
    zones = spark.createDataFrame([(1, "x" * 50), (2, None)], "id int, name string")
    hinted = [df._jdf.queryExecution().analyzed().toString().startswith("ResolvedHint") for df in (
        generic.lookup(zones), generic.lookup(zones, max_rows=1), generic.lookup(zones, max_bytes=50), generic.lookup(zones.limit(0)))]
    assert hinted == [True, False, False, True]


def test_absurd_amounts_neither_vanish_nor_stop_a_report(spark):
    # Made-up trips with amounts far outside of what a meter shows.
    at = dt.datetime(2024, 1, 5, 8)
    given = [(1, at, 1e-10, 1.0, 1e15), (1, at, 1e16, 5.0, 20.0), (1, at, 8.0, 1e16, 5.25), (1, at, 8.0, 1.25, None)]
    trips = spark.createDataFrame(given, "VendorID long, tpep_pickup_datetime timestamp, fare_amount double, tip_amount double, "
                                         "total_amount double").withColumns(
        {c: F.lit(1.0) for c in T.TRIP_COLUMNS if c not in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                                            "fare_amount", "tip_amount", "total_amount", "store_and_fwd_flag")}
        | {"tpep_dropoff_datetime": F.col("tpep_pickup_datetime"), "store_and_fwd_flag": F.lit("N")})
    zones = spark.createDataFrame([(1, "EWR", "Newark", "EWR")], "LocationID int, Borough string, Zone string, service_zone string")
    assert T.borough_revenue(trips, zones).first().total_revenue == 1e15 + 25.25
    assert T.vendor_summary(trips).first().avg_fare == pytest.approx(2.5e15)
    fact = T.fact_trips(T.stage_trips(trips), zones)
    assert sorted(r.tip_pct for r in fact.collect()) == [0.0, 15.63, 1e12, 1.25e17]
    revenue = T.monthly_zone_revenue(fact).first()
    assert revenue.total_revenue == 1e15 + 25.25 and revenue.avg_tip_pct == pytest.approx((1.25e17 + 1e12 + 15.63) / 4)


def test_peak_matches_a_count_at_every_pickup(spark, small):
    trips = T.valid_trips(T.enrich_trip_times(tables.read_table(spark, small, "yellow_trips")))
    day = dt.date(2024, 3, 6)
    chosen = trips.where(F.to_date("tpep_pickup_datetime").between(day - dt.timedelta(days=1), day)).select(*T.TRIP_COLUMNS)
    found = {r.trip_date: r for r in T.peak_trips_under_way(chosen).withColumn("peak_at", F.unix_seconds("peak_at")).collect()}
    spans = [tuple(r) for r in chosen.select(F.unix_seconds("tpep_pickup_datetime"), F.unix_seconds("tpep_dropoff_datetime")).collect()]
    midnight = int(dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc).timestamp())
    instants = sorted({midnight} | {a for a, _ in spans if midnight <= a < midnight + 86400})
    counts = [(sum(a <= t < b for a, b in spans), -t) for t in instants]
    assert (found[day].peak_trips, -found[day].peak_at) == max(counts)


def test_forecast_beats_repeating_the_week_before(spark, small):
    trips, zones = tables.read_table(spark, small, "yellow_trips"), tables.read_table(spark, small, "taxi_zones")
    week = dt.date(2024, 6, 24)
    rows = T.zone_demand_forecast(trips, zones, week).collect()
    assert len(rows) == 265 * 7 and {r.pickup_date for r in rows} == {week + dt.timedelta(days=d) for d in range(7)}
    assert sum((r.forecast - r.trips) ** 2 for r in rows) < sum((r.week_before - r.trips) ** 2 for r in rows)
    earlier = trips.where(F.col("tpep_pickup_datetime") < F.lit("2024-06-24").cast("timestamp"))
    blind = {(r.LocationID, r.pickup_date): r.forecast for r in T.zone_demand_forecast(earlier, zones, week).collect()}
    assert blind == {(r.LocationID, r.pickup_date): r.forecast for r in rows} and sum(r.trips for r in rows) > 0


@pytest.mark.parametrize("rows", [[], [(1, "x", -2), (None, "y", 3), (2, "z", -1), (3, "z", None), (4, None, 0)]])
def test_checks_counted_while_writing_equal_those_of_the_stored_table(spark, scratch, rows):
    df = spark.createDataFrame(rows, "id int, kind string, amount int").repartition(3)
    checks = [quality.RowCheck("id", "not_null"), quality.RowCheck("kind", "accepted", quality.WARN, ["x"]),
              quality.RowCheck("amount", "non_negative")]
    stored, failures = quality.write_checked(df, "t", checks, lambda d: sinks.replace_table(d, f"{scratch}/t"))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
    assert [r.failures for r in failures.collect()] == ([1, 2, 2] if rows else [0, 0, 0])
    assert failures.collect() == quality.row_check_failures(stored, "t", checks).collect()


def test_whole_hundredths_sum_like_decimals(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from tidewater.functions.columns import exact_sum

    amounts = [0.1, 0.2, 0.07, 1.005, -3.15, -0.0, 99999.99, 100000.01, 123456789.123, float("nan"), None]
    rows = spark.createDataFrame([(a,) for a in amounts], "v double")
    assert rows.agg(exact_sum("v")).first()[0] == float(sum(Decimal(repr(a)) for a in amounts if a is not None and a == a))

    pairs = [(t / 100, f / 100) for t in (-5, 0, 1, 7, 125, 550, 1999) for f in (1, 3, 8, 800, 3520, 99999)]
    found = spark.createDataFrame(pairs, "tip_amount double, fare_amount double").select("*", T.tip_pct().alias("pct")).collect()
    for tip, fare, pct in found:
        exact = Decimal(repr(tip)) * 100 / Decimal(repr(fare))
        assert pct == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
