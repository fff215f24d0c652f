"""Taxi jobs: each takes a session and the folder holding the landed tables, and returns its result.

Landed tables: ``yellow_trips`` (raw metered trips) and ``taxi_zones`` (the zone seed). Jobs that must
store something write under the session's shared work folder (see ``tidewater.session.run_dir``) and
return the stored data read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.functions.columns import timestamp_literal
from tidewater.operators import generic, quality, trips as T
from tidewater.session import prepare, run_dir, setting
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

#: Example parameters of the reports below.
REPORT_DAY = dt.date(2024, 3, 15)
LONGEST_K = 5
LEAST_FREQUENT_K = 10
PREVIEW_ROWS = 5
TOP_ZONES = 5
OUTPUT_FILES = 4
#: Staged trips before this instant form the stored target of the incremental staging example.
INCREMENTAL_TARGET_END = dt.datetime(2024, 4, 1)
#: Insert batch size for relational loads.
INSERT_CHUNK = 100_000

#: The columns that a trip's ``tripid`` is made of.
#: First day of the week whose demand is forecast.
FORECAST_WEEK = dt.date(2024, 6, 24)
TRIP_KEY = ["vendorid", "pickup_datetime", "dropoff_datetime"]

FACT_COLUMNS = [
    "tripid", "vendorid", "taxi_type", "ratecodeid", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes",
    "pickup_locationid", "pickup_borough", "pickup_zone", "pickup_service_zone", "dropoff_locationid",
    "dropoff_borough", "dropoff_zone", "dropoff_service_zone", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "payment_type", "payment_type_description", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
    "tip_pct",
]


def _trips(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "yellow_trips")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return T.stage_trips(_trips(spark, root))


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return T.fact_trips(_staged(spark, root), _zones(spark, root))


# ---------------------------------------------------------------- batch analytics

def enriched_valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips with pickup date, hour and duration, stored as 4 even Parquet files; logs the audit."""
    trips = _trips(spark, root)
    valid = T.select_trip_columns(T.enriched_valid_trips(trips))
    stored = sinks.write_repartitioned(valid, run_dir(spark, "enriched_valid_trips"), OUTPUT_FILES, T.enrich_trip_times)
    # Both counts come from Parquet footers (no filter), so the audit costs no further pass over the data.
    total, valid = trips.count(), stored.count()
    log.info("valid trip audit: total=%s valid=%s dropped=%s", total, valid, total - valid)
    return stored


def valid_trip_audit(spark: SparkSession, root: str) -> DataFrame:
    """Total, valid and dropped trips under the batch validity rule, in one pass."""
    trips = T.enrich_trip_times(_trips(spark, root))
    return generic.filter_audit(trips, T.validity(trips))


def trip_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of distance, fare and passengers."""
    return generic.describe_measures(_trips(spark, root), ["trip_distance", "fare_amount", "passenger_count"])


def trips_per_day(spark: SparkSession, root: str) -> DataFrame:
    return T.trips_per_day(_trips(spark, root))


def trips_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return T.trips_per_hour(_trips(spark, root))


def trips_per_vendor(spark: SparkSession, root: str) -> DataFrame:
    return T.trips_per_vendor(_trips(spark, root))


def vendor_summary(spark: SparkSession, root: str) -> DataFrame:
    return T.vendor_summary(_trips(spark, root))


def trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    """All trips picked up on the report day; the row count is that day's trip count."""
    return T.trips_on_day(_trips(spark, root), REPORT_DAY)


def longest_trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    return T.longest_trips(_trips(spark, root), REPORT_DAY, LONGEST_K)


def trip_preview(spark: SparkSession, root: str) -> DataFrame:
    return generic.preview(_trips(spark, root), PREVIEW_ROWS)


def trips_with_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    return T.with_pickup_zone(_trips(spark, root), _zones(spark, root))


def trips_per_zone_name(spark: SparkSession, root: str) -> DataFrame:
    return T.trips_per_zone(_trips(spark, root), _zones(spark, root))


def least_frequent_zones(spark: SparkSession, root: str) -> DataFrame:
    return T.least_frequent_zones(_trips(spark, root), _zones(spark, root), LEAST_FREQUENT_K)


def borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup borough, highest revenue first."""
    return T.borough_revenue(_trips(spark, root), _zones(spark, root)).orderBy(F.col("total_revenue").desc(),
                                                                               "pickup_borough")


# ---------------------------------------------------------------- star schema

def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, stored as a table."""
    prepare(spark)
    stored = sinks.replace_table(T.dim_zones(_zones(spark, root)), run_dir(spark, "dim_zones"))
    stored.createOrReplaceTempView("dim_zones")
    return stored


def staged_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips for the first half of 2024, exposed as the view ``stg_yellow_tripdata``."""
    staged = _staged(spark, root)
    staged.createOrReplaceTempView("stg_yellow_tripdata")
    return staged


def trip_fact(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact, stored partitioned by pickup month and sorted by vendor then payment type."""
    fact = _fact(spark, root)
    with setting(spark, sinks.METHOD_LIMIT, sinks.COMPILED_BYTES):
        stored = sinks.write_partitioned(fact, run_dir(spark, "fact_trips"), "pickup_datetime",
                                         ["vendorid", "payment_type"], month_col="pickup_month")
    stored = stored.select(*FACT_COLUMNS)
    stored.createOrReplaceTempView("fact_trips")
    return stored


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone from the trip fact, stored as a table."""
    mart = T.monthly_zone_revenue(_fact(spark, root))
    stored = sinks.replace_table(mart, run_dir(spark, "dm_monthly_zone_revenue"))
    stored.createOrReplaceTempView("dm_monthly_zone_revenue")
    return stored


def top_zones_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue pickup zones of each month, from the monthly zone revenue mart."""
    return T.top_zones_by_month(T.monthly_zone_revenue(_fact(spark, root)), TOP_ZONES)


def incremental_trip_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips strictly later than the latest pickup in a stored target (staged trips before April)."""
    staged = _staged(spark, root)
    target = sinks.replace_table(staged.where(F.col("pickup_datetime") < timestamp_literal(INCREMENTAL_TARGET_END))
                                 .select("pickup_datetime"),
                                 run_dir(spark, "incremental_target"))
    return generic.newer_than_target(staged, target, "pickup_datetime")


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return T.payment_mix_by_month(_staged(spark, root))


def monthly_borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    return T.monthly_borough_revenue(_fact(spark, root))


def daily_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    return T.daily_zone_demand(_fact(spark, root))


def hourly_borough_demand(spark: SparkSession, root: str) -> DataFrame:
    return T.hourly_borough_demand(_fact(spark, root))


def route_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.route_trip_counts(_fact(spark, root))


def fare_quantiles_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return T.fare_quantiles_by_borough(_fact(spark, root))


def approx_distinct_routes_by_month(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_distinct_routes_by_month(T.trips_in_range(_trips(spark, root)))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """The fleet that each day needed: the most trips under way at once, and when."""
    return T.peak_trips_under_way(_trips(spark, root))


def zone_demand_forecast(spark: SparkSession, root: str, week: dt.date = FORECAST_WEEK) -> DataFrame:
    """Expected trips per pickup zone and day of a week, from the trips before it, beside the actual number.

    Logs the squared error of the forecast and that of repeating the week before.
    """
    found = sinks.replace_table(T.zone_demand_forecast(_trips(spark, root), _zones(spark, root), week), run_dir(spark, "demand_forecast"))
    error = {c: F.sum(F.pow(F.col(c) - F.col("trips"), 2)).alias(c) for c in ("forecast", "week_before")}
    errors = found.agg(*error.values()).first()
    log.info("squared error of the forecast: %s, of the week before: %s", errors.forecast, errors.week_before)
    return found.drop("week_before")


# ---------------------------------------------------------------- files and loads

def repartitioned_trip_write(spark: SparkSession, root: str) -> DataFrame:
    """All trips rewritten as 4 even Parquet files; the folder's contents read back."""
    return sinks.write_repartitioned(_trips(spark, root), run_dir(spark, "repartitioned_trips"), OUTPUT_FILES)


def parquet_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """File count, bytes and mean MiB of the Parquet files of the trips written as 4 files."""
    folder = run_dir(spark, "repartitioned_trips")
    sinks.write_repartitioned(_trips(spark, root), folder, OUTPUT_FILES)
    return sinks.file_size_report(spark, folder)


def monthly_trip_ingest(spark: SparkSession, root: str, files: Sequence[str] | None = None, jdbc_url: str | None = None,
                        table: str = "yellow_taxi_trips") -> DataFrame:
    """Clean monthly trip files, stack them by lower-cased column name and replace the target table.

    ``files`` lists the months' Parquet files, whose columns may differ in type and name case; without it, the landed trips
    in ``root`` are loaded. With ``jdbc_url`` the target is a relational table loaded in insert batches of ``INSERT_CHUNK``
    rows, otherwise a Parquet table. Logs the loaded row count.
    """
    prepare(spark)
    months = [spark.read.parquet(f) for f in files] if files else [_trips(spark, root)]
    cleaned = generic.union_months([T.clean_trips(m) for m in months])
    if jdbc_url:
        loaded = sinks.write_jdbc(cleaned, jdbc_url, table, INSERT_CHUNK)
        log.info("loaded %s rows into %s", loaded, table)
        return spark.read.jdbc(jdbc_url, table)
    stored = sinks.replace_table(cleaned, run_dir(spark, table))
    log.info("loaded %s rows into %s", stored.count(), table)
    return stored


def append_month_raw(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the landed trips to the raw trips table at ``target``; a rerun appends them again.

    Without ``target`` the table starts empty in the work folder.
    """
    return sinks.append_table(_trips(spark, root), target or run_dir(spark, "yellow_tripdata_raw"))


# ---------------------------------------------------------------- data checks

def null_pickup_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_trips(spark, root), "tpep_pickup_datetime")


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root)
    return quality.check_unique(staged, TRIP_KEY)


def unaccepted_vendor_ids(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(spark, root)
    return quality.check_accepted_values(staged, "vendorid", [1, 2])


def orphan_trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips per role and zone id absent from the zone lookup (ids counted once per role)."""
    staged = T.trips_in_range(_trips(spark, root))
    roles = F.array(F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("locationid")),
                    F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("locationid")))
    per_id = (staged.select(F.inline(roles)).where(F.col("locationid").isNotNull())
                    .groupBy("role", "locationid").agg(F.count(F.lit(1)).alias("trips")))
    known = _zones(spark, root).select(F.col("LocationID").cast("long").alias("locationid"))
    return per_id.join(generic.lookup(known), "locationid", "left_anti").select("role", "locationid", "trips")


def zone_borough_check(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup violations: null ids, repeated ids, null boroughs and boroughs outside the list."""
    zones = _zones(spark, root)
    prepare(spark)
    null_id = zones.where(F.col("LocationID").isNull()).agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("null_id").alias("kind"), F.lit(None).cast("string").alias("value"), "count")
    repeated = quality.check_unique(zones, "LocationID").select(
        F.lit("repeated_id").alias("kind"), F.col("LocationID").cast("string").alias("value"),
        F.col("occurrences").alias("count"))
    null_borough = zones.where(F.col("Borough").isNull()).agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("null_borough").alias("kind"), F.lit(None).cast("string").alias("value"), "count")
    bad = quality.check_accepted_values(zones, "Borough", T.ACCEPTED_BOROUGHS).select(
        F.lit("bad_borough").alias("kind"), F.col("Borough").alias("value"), F.col("rows").alias("count"))
    return null_id.unionByName(repeated).unionByName(null_borough).unionByName(bad).where(F.col("count") > 0)


def duplicate_raw_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows identical in all columns (null equals null, NaN equals NaN) that occur more than once."""
    return quality.repeated_rows(_trips(spark, root), run_dir(spark, "repeated_hashes"))


#: Declared checks that look at one row at a time, by table.
ROW_CHECKS = {
    "stg": [quality.RowCheck("tripid", "not_null", quality.WARN), quality.RowCheck("pickup_datetime", "not_null"),
            quality.RowCheck("dropoff_datetime", "not_null"), quality.RowCheck("vendorid", "accepted", quality.WARN, [1, 2])],
    "zones": [quality.RowCheck("locationid", "not_null"), quality.RowCheck("borough", "not_null"),
              quality.RowCheck("borough", "accepted", values=T.ACCEPTED_BOROUGHS)],
    "fact": [quality.RowCheck(c, "not_null") for c in ("tripid", "pickup_datetime", "dropoff_datetime", "pickup_locationid",
                                                       "dropoff_locationid")],
}


def declared_checks(staged: DataFrame, zones: DataFrame, fact: DataFrame, repeated: Sequence[DataFrame] | None = None,
                    by_row: Sequence[DataFrame] | None = None) -> DataFrame:
    """The 19 declared checks on staged trips, the zone dimension and the trip fact.

    ``repeated`` replaces the two searches for repeated trip keys and ``by_row`` the ``ROW_CHECKS``, where their results are
    known already.
    """
    W, E = quality.WARN, quality.ERROR
    tables = {"stg": staged, "zones": zones, "fact": fact}
    return quality.quality_report([
        *(by_row or [quality.row_check_failures(df, name, ROW_CHECKS[name]) for name, df in tables.items()]),
        *(repeated or [quality.unique_failures(staged, "stg", "tripid", W, by=TRIP_KEY),
                       quality.unique_failures(fact, "fact", "tripid", W, by=TRIP_KEY)]),
        quality.relationship_failures(staged, "stg", ["pickup_locationid", "dropoff_locationid"], zones,
                                      "locationid", W),
        quality.unique_failures(zones, "zones", "locationid", E),
        quality.relationship_failures(fact, "fact", ["pickup_locationid", "dropoff_locationid"], zones,
                                      "locationid", E),
    ])


def taxi_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the staged, zone and fact tables, then run the declared checks on them.

    Each table is stored once, and its row-level checks are counted while it is written.
    """
    prepare(spark)
    by_row = []

    def store(df: DataFrame, name: str, table: str) -> DataFrame:
        stored, failures = quality.write_checked(df, name, ROW_CHECKS[name],
                                                 lambda rows: sinks.replace_table(rows, run_dir(spark, table)))
        by_row.append(failures)
        return stored

    zones_raw = _zones(spark, root)
    zones = store(T.dim_zones(zones_raw), "zones", "dim_zones")
    staged = store(_staged(spark, root), "stg", "stg_yellow_tripdata")
    fact = store(T.fact_trips(staged, zones_raw), "fact", "fact_trips")
    return declared_checks(staged, zones, fact, by_row=by_row)
