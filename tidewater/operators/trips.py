"""Taxi trip operators: cleaning, staging, the zone dimension, the trip fact and its marts, batch analytics.

Every function maps DataFrames to a DataFrame and leaves execution to Spark. Aggregations that end in a
join with the zone lookup aggregate per zone id first, so the join sees one row per id instead of one per
trip, and partial (map-side) aggregation absorbs hot pickup zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    exact,
    exact_mean,
    exact_sum,
    hundredths,
    nan_to_null,
    parts_mean,
    parts_sum,
    payment_label,
    round_to_long,
    rounded_mean,
    rounded_sum,
    sum_parts,
    surrogate_key,
    timestamp_literal,
)
from tidewater.operators.generic import lookup, top_k

#: Raw trip columns, in file order.
TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "Airport_fee",
]

#: What the revenue mart tells apart besides months.
ZONE_KEYS = ["taxi_type", "pickup_locationid", "pickup_borough", "pickup_zone", "pickup_service_zone"]

#: Boroughs a zone may belong to.
ACCEPTED_BOROUGHS = ["Manhattan", "Queens", "Brooklyn", "Bronx", "Staten Island", "EWR", "Unknown"]

#: The staging window: pickups in [start, end).
STAGE_START = dt.datetime(2024, 1, 1)
STAGE_END = dt.datetime(2024, 7, 1)


def _ts(value) -> Column:
    return timestamp_literal(value)


# ---------------------------------------------------------------- cleaning (single-month ingest)

def clean_trips(df: DataFrame) -> DataFrame:
    """Ingest cleaning: lower-case names, parse datetime columns, drop rows without pickup or with a
    negative, null or NaN fare. Each rule applies only when its column exists (zero fares stay)."""
    from tidewater.operators.generic import coerce_datetimes, lowercase_columns

    df = coerce_datetimes(lowercase_columns(df))
    if "tpep_pickup_datetime" in df.columns:
        df = df.where(F.col("tpep_pickup_datetime").isNotNull())
    if "fare_amount" in df.columns:
        df = df.where(nan_to_null("fare_amount") >= 0)
    return df


# ---------------------------------------------------------------- batch analytics on raw trips

def select_trip_columns(df: DataFrame) -> DataFrame:
    """Vendor, both times, passengers, distance, both locations, fare and total."""
    return df.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                     "trip_distance", "PULocationID", "DOLocationID", "fare_amount", "total_amount")


def _elapsed_seconds(start: str, end: str) -> Column:
    return F.unix_timestamp(F.col(end)) - F.unix_timestamp(F.col(start))


def duration_rounded(start: str, end: str, unit_seconds: int) -> Column:
    """Whole-second difference divided by ``unit_seconds``, rounded half away from zero to 2 decimals,
    computed in decimal so that no binary fraction tips a half."""
    secs = _elapsed_seconds(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(unit_seconds).cast("decimal(10,0)"), 2).cast("double")


def enrich_trip_times(df: DataFrame) -> DataFrame:
    """Add ``pickup_date``, ``pickup_hour`` and ``trip_duration_min`` (UTC)."""
    return df.withColumns({
        "pickup_date": F.to_date("tpep_pickup_datetime"),
        "pickup_hour": F.hour("tpep_pickup_datetime"),
        "trip_duration_min": duration_rounded("tpep_pickup_datetime", "tpep_dropoff_datetime", 60),
    })


def validity(df: DataFrame, max_minutes: float = 300) -> Column:
    """Batch validity: distance > 0, fare > 0 and 0 < duration < ``max_minutes``; null or NaN fails."""
    return ((nan_to_null("trip_distance") > 0) & (nan_to_null("fare_amount") > 0)
            & (F.col("trip_duration_min") > 0) & (F.col("trip_duration_min") < max_minutes))


def valid_trips(df: DataFrame, max_minutes: float = 300) -> DataFrame:
    """Keep the trips that pass ``validity``; expects ``trip_duration_min`` (see ``enrich_trip_times``)."""
    return df.where(validity(df, max_minutes))


def enriched_valid_trips(trips: DataFrame, max_minutes: float = 300) -> DataFrame:
    """Core columns plus pickup date, hour and duration, valid trips only."""
    return valid_trips(enrich_trip_times(select_trip_columns(trips)), max_minutes)


def trips_on_day(df: DataFrame, day, col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips picked up on one UTC date. Written as a half-open timestamp range so the Parquet scan
    receives it as a pushed filter."""
    start = F.lit(day).cast("date").cast("timestamp")
    return df.where((F.col(col) >= start) & (F.col(col) < start + F.expr("INTERVAL 1 DAY")))


def trips_in_range(df: DataFrame, start=STAGE_START, end=STAGE_END, col: str = "tpep_pickup_datetime") -> DataFrame:
    """Pickups in the half-open range [start, end)."""
    return df.where((F.col(col) >= _ts(start)) & (F.col(col) < _ts(end)))


def trips_per_day(df: DataFrame) -> DataFrame:
    """Unfiltered trips per UTC pickup date (null pickups form one null row)."""
    return df.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))


def trips_per_hour(df: DataFrame) -> DataFrame:
    """Unfiltered trips per UTC hour of day of pickup."""
    return df.groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips"))


def trips_per_vendor(df: DataFrame) -> DataFrame:
    """Trips per vendor code, unexpected codes included."""
    return df.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"))


def vendor_summary(df: DataFrame) -> DataFrame:
    """Per vendor: trips, and mean fare and distance rounded half away from zero to cents."""
    sums = df.groupBy("VendorID").agg(F.count(F.lit(1)).alias("trips"), *sum_parts("fare_amount", "_fare"),
                                      *sum_parts("trip_distance", "_distance"))
    return sums.select("VendorID", "trips", rounded_mean("_fare").alias("avg_fare"),
                       rounded_mean("_distance").alias("avg_distance"))


def longest_trips(df: DataFrame, day, k: int = 5) -> DataFrame:
    """The day's ``k`` longest trips by ``trip_duration_hours``; ties broken by pickup, dropoff, distance."""
    day_trips = trips_on_day(df, day).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
        duration_rounded("tpep_pickup_datetime", "tpep_dropoff_datetime", 3600).alias("trip_duration_hours"))
    order = [F.col("trip_duration_hours").desc_nulls_last(), F.col("tpep_pickup_datetime").asc_nulls_last(),
             F.col("tpep_dropoff_datetime").asc_nulls_last(), F.col("trip_distance").asc_nulls_last()]
    return top_k(day_trips, order, k).select("rank_no", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                              "trip_distance", "trip_duration_hours")


# ---------------------------------------------------------------- zone lookups on raw trips

def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip plus ``pickup_zone`` and ``pickup_borough``; trips with an unknown zone keep nulls."""
    z = zones.select(F.col("LocationID").cast("long").alias("_zone_id"), F.col("Zone").alias("pickup_zone"),
                     F.col("Borough").alias("pickup_borough"))
    return (trips.join(lookup(z), trips["PULocationID"] == z["_zone_id"], "left")
                 .select(*[trips[c] for c in trips.columns], "pickup_zone", "pickup_borough"))


def _per_pickup_id(trips: DataFrame, *aggs: Column) -> DataFrame:
    return trips.groupBy(F.col("PULocationID").alias("_zone_id")).agg(F.count(F.lit(1)).alias("_trips"), *aggs)


def trips_per_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per exact, non-null pickup zone name; ids sharing a name merge; unmatched trips are left out."""
    per_id = _per_pickup_id(trips)
    z = zones.select(F.col("LocationID").cast("long").alias("_zone_id"), F.col("Zone").alias("zone"))
    return (per_id.join(lookup(z), "_zone_id").where(F.col("zone").isNotNull())
                  .groupBy("zone").agg(F.sum("_trips").alias("trips")))


def least_frequent_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the fewest trips; ties by name in code-point order."""
    counts = trips_per_zone(trips, zones)
    return top_k(counts, [F.col("trips").asc(), F.col("zone").asc()], k).select("rank_no", "zone", "trips")


def borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per non-null pickup borough: trips, total revenue and mean fare, both rounded to cents."""
    parts = [*sum_parts("total_amount", "_revenue"), *sum_parts("fare_amount", "_fare")]
    per_id = _per_pickup_id(trips, *parts)
    z = zones.select(F.col("LocationID").cast("long").alias("_zone_id"), F.col("Borough").alias("pickup_borough"))
    sums = (per_id.join(lookup(z), "_zone_id").where(F.col("pickup_borough").isNotNull()).groupBy("pickup_borough")
            .agg(F.sum("_trips").alias("trips"), *[F.sum(c).alias(c) for c in per_id.columns if c.startswith(("_revenue", "_fare"))]))
    return sums.select("pickup_borough", "trips", rounded_sum("_revenue").alias("total_revenue"),
                       rounded_mean("_fare").alias("avg_fare"))


# ---------------------------------------------------------------- star schema

def dim_zones(seed: DataFrame) -> DataFrame:
    """Zone dimension: integer id, borough, zone, and service zone with 'Boro' replaced by 'Green'."""
    return seed.select(F.col("LocationID").cast("int").alias("locationid"), F.col("Borough").alias("borough"),
                       F.col("Zone").alias("zone"),
                       F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"))


def stage_trips(raw: DataFrame, start=STAGE_START, end=STAGE_END) -> DataFrame:
    """Staged trips: pickups in [start, end), renamed and typed columns, trip key, trip type and payment label.

    Ids and counts are rounded half away from zero to long; amounts are copied with NaN as null; only the
    congestion surcharge and airport fee default to 0. Repeated rows all stay.
    """
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")

    def amount(c: str) -> Column:
        return nan_to_null(F.col(c).cast("double"))

    return trips_in_range(raw, start, end).select(
        surrogate_key("VendorID", pick, drop).alias("tripid"),
        round_to_long(F.col("VendorID").cast("double")).alias("vendorid"),
        round_to_long(F.col("RatecodeID").cast("double")).alias("ratecodeid"),
        round_to_long(F.col("PULocationID").cast("double")).alias("pickup_locationid"),
        round_to_long(F.col("DOLocationID").cast("double")).alias("dropoff_locationid"),
        pick.alias("pickup_datetime"),
        drop.alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        round_to_long(F.col("passenger_count").cast("double")).alias("passenger_count"),
        amount("trip_distance").alias("trip_distance"),
        F.lit(1).cast("long").alias("trip_type"),
        round_to_long(F.col("payment_type").cast("double")).alias("payment_type"),
        payment_label("payment_type").alias("payment_type_description"),
        amount("fare_amount").alias("fare_amount"),
        amount("extra").alias("extra"),
        amount("mta_tax").alias("mta_tax"),
        amount("tip_amount").alias("tip_amount"),
        amount("tolls_amount").alias("tolls_amount"),
        amount("improvement_surcharge").alias("improvement_surcharge"),
        amount("total_amount").alias("total_amount"),
        F.coalesce(amount("congestion_surcharge"), F.lit(0.0)).alias("congestion_surcharge"),
        F.coalesce(amount("Airport_fee"), F.lit(0.0)).alias("airport_fee"),
    )


def billable(df: DataFrame) -> Column:
    """Distance, fare and passengers all > 0 (null fails); dropoff before pickup is allowed."""
    return (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0) & (F.col("passenger_count") > 0)


def tip_pct() -> Column:
    """100 x tip / fare rounded half away from zero to 2 decimals; 0 when fare <= 0.

    Computed in whole hundredths or decimals, so no binary fraction tips a half. Amounts too large or too fine for these are
    divided as doubles.
    """
    tip, fare = F.col("tip_amount"), F.col("fare_amount")
    fits = (exact(tip).cast("double") == tip) & (exact(fare).cast("double") == fare)
    ratio = F.when(fits, F.round(F.try_divide(exact(tip) * F.lit(100), exact(fare)), 2).cast("double")).otherwise(
        F.round(F.try_divide(tip * 100.0, fare), 2))
    tips, fares = hundredths(tip), hundredths(fare)
    rounded = F.call_function("div", F.abs(tips) * 20000 + fares, fares * 2)  # hundredths of a percent, half away from zero
    quick = F.when(tips < 0, -rounded).otherwise(rounded) / 100
    return F.when((fares > 0) & tips.isNotNull(), quick).when(fare > 0, ratio).when(fare.isNotNull(), 0.0)


def fact_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip fact: billable staged trips whose pickup and dropoff zones both exist, with zone attributes for
    each role, ``taxi_type``, whole ``trip_duration_minutes`` (toward zero) and ``tip_pct``.

    The zone lookup is broadcast after a size check, so the hot pickup zones cause no shuffle skew.
    """
    dz = lookup(dim_zones(zones))
    pu = dz.select(F.col("locationid").cast("long").alias("pickup_locationid"),
                   F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"),
                   F.col("service_zone").alias("pickup_service_zone"))
    do = dz.select(F.col("locationid").cast("long").alias("dropoff_locationid"),
                   F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"),
                   F.col("service_zone").alias("dropoff_service_zone"))
    trips = staged.where(billable(staged))
    joined = trips.join(pu, "pickup_locationid").join(do, "dropoff_locationid")
    return joined.select(
        "tripid", "vendorid", F.lit("Yellow").alias("taxi_type"), "ratecodeid", "pickup_datetime",
        "dropoff_datetime",
        F.expr("timestampdiff(MINUTE, pickup_datetime, dropoff_datetime)").cast("long").alias("trip_duration_minutes"),
        "pickup_locationid", "pickup_borough", "pickup_zone", "pickup_service_zone",
        "dropoff_locationid", "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
        "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", "payment_type",
        "payment_type_description", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
        tip_pct().alias("tip_pct"),
    )


def zone_revenue_parts(fact: DataFrame, tip: Column | None = None) -> DataFrame:
    """Sums and counts per UTC pickup month and pickup zone from which ``zone_revenue`` makes its measures.

    ``tip``: the tip percentage of a trip, where it is stored already.
    """
    return fact.groupBy(F.date_trunc("month", "pickup_datetime").alias("revenue_month"), *ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("passenger_count").alias("total_passengers"),
        *sum_parts("trip_distance", "distance"), F.sum("trip_duration_minutes").alias("minutes"),
        F.count("trip_duration_minutes").alias("minutes_n"), *sum_parts("fare_amount", "fare"),
        *sum_parts("tip_amount", "tips"), *sum_parts("tolls_amount", "tolls"), *sum_parts("total_amount", "revenue"),
        *sum_parts(tip_pct() if tip is None else tip, "tip_pct"),
        F.count_if(F.col("payment_type") == 1).alias("credit_card_trips"),
        F.count_if(F.col("payment_type") == 2).alias("cash_trips"))


def add_revenue_parts(parts: DataFrame) -> DataFrame:
    """Add up the ``zone_revenue_parts`` of several sets of trips."""
    keys = ["revenue_month", *ZONE_KEYS]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def zone_revenue(parts: DataFrame) -> DataFrame:
    """The measures of the revenue mart from their parts."""
    return parts.select(
        "revenue_month", *ZONE_KEYS, "total_trips", "total_passengers",
        parts_sum("distance").alias("total_distance_miles"), parts_mean("distance").alias("avg_distance_miles"),
        F.try_divide(F.col("minutes").cast("double"), F.col("minutes_n").cast("double")).alias("avg_duration_minutes"),
        parts_sum("fare").alias("total_fare"), parts_sum("tips").alias("total_tips"), parts_sum("tolls").alias("total_tolls"),
        parts_sum("revenue").alias("total_revenue"), parts_mean("revenue").alias("avg_revenue_per_trip"),
        parts_mean("tip_pct").alias("avg_tip_pct"), "credit_card_trips", "cash_trips")


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue mart: one row per UTC pickup month and pickup zone with trip, passenger, distance, duration,
    money and tip measures. Means are exact sums over counts; ``avg_tip_pct`` averages the per-trip,
    already rounded percentages."""
    return zone_revenue(zone_revenue_parts(fact))


def monthly_borough_revenue(fact: DataFrame) -> DataFrame:
    """Per UTC pickup month and pickup borough: trips, revenue and mean tip percentage."""
    return (fact.groupBy(F.date_trunc("month", "pickup_datetime").alias("revenue_month"), "pickup_borough")
                .agg(F.count(F.lit(1)).alias("total_trips"), exact_sum("total_amount").alias("total_revenue"),
                     exact_mean(tip_pct()).alias("avg_tip_pct")))


def payment_mix_by_month(staged: DataFrame) -> DataFrame:
    """Per UTC pickup month and payment label: trips, revenue and mean fare."""
    return (staged.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"),
                           "payment_type_description")
                  .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_revenue"),
                       exact_mean("fare_amount").alias("avg_fare")))


def daily_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per UTC pickup date and pickup zone id."""
    return (fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_locationid")
                .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_revenue"),
                     exact_mean("trip_distance").alias("avg_distance")))


def hourly_borough_demand(fact: DataFrame) -> DataFrame:
    """Trips and mean whole-minute duration per UTC pickup hour and pickup borough."""
    return (fact.groupBy(F.hour("pickup_datetime").alias("pickup_hour"), "pickup_borough")
                .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_minutes").alias("avg_duration_minutes")))


def route_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips, mean distance and mean revenue per ordered (pickup, dropoff) zone pair."""
    return (fact.groupBy("pickup_locationid", "dropoff_locationid")
                .agg(F.count(F.lit(1)).alias("trips"), exact_mean("trip_distance").alias("avg_distance"),
                     exact_mean("total_amount").alias("avg_revenue")))


def fare_quantiles_by_borough(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup borough, with the exact trip count.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy) and returns fares
    that occur in the group, so a hot borough never has to be sorted in one task.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
                .select("pickup_borough", "trips", F.col("_q")[0].alias("fare_p50"),
                        F.col("_q")[1].alias("fare_p90"), F.col("_q")[2].alias("fare_p99")))


def approx_distinct_routes_by_month(staged_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC pickup month: exact trips and a HyperLogLog estimate of distinct ordered zone pairs."""
    pair = F.struct("PULocationID", "DOLocationID")
    return (staged_raw.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("pickup_month"))
                      .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("distinct_routes")))


def top_zones_by_month(mart: DataFrame, k: int = 5) -> DataFrame:
    """Per revenue month, the ``k`` pickup zones with the highest revenue (ties by zone id).

    The ranking window is partitioned by month over the mart, which holds at most one row per zone and month,
    so every window partition is bounded by the number of zones.
    """
    w = Window.partitionBy("revenue_month").orderBy(F.col("total_revenue").desc_nulls_last(), "pickup_locationid")
    return (mart.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= k)
                .select("revenue_month", "rank_no", "pickup_locationid", "pickup_borough", "pickup_zone",
                        "total_trips", "total_revenue"))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per UTC date the greatest number of valid trips under way at one instant, and the first such instant.

    A trip is under way from its pickup up to, not including, its dropoff. Trips are cut at full hours, and every hour is
    swept by itself over the changes at each instant, so no task holds more than an hour.
    """
    valid = valid_trips(enrich_trip_times(select_trip_columns(trips)))
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    hours = F.sequence(F.date_trunc("hour", start), F.date_trunc("hour", end - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 HOUR"))
    pieces = valid.select(start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
    turns = F.array(F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = (pieces.select("hour", F.inline(turns)).where(F.col("at") < F.col("hour") + F.expr("INTERVAL 1 HOUR"))
               .groupBy("hour", "at").agg(F.sum("change").alias("change")))
    under_way = changes.select("hour", "at", F.sum("change").over(Window.partitionBy("hour").orderBy("at")).alias("trips"))
    highest = F.struct(F.col("trips"), (-F.unix_micros("at")).alias("earliest"))
    peaks = under_way.groupBy(F.to_date("hour").alias("trip_date")).agg(F.max(highest).alias("peak"))
    return peaks.select("trip_date", F.col("peak.trips").alias("peak_trips"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, week: dt.date, weeks: int = 8) -> DataFrame:
    """Forecast each zone's trips for the seven days from ``week`` on, beside the actual ones and those a week earlier.

    The forecast is the mean of the same weekday over the ``weeks`` before, days without trips included. Later trips only
    count as ``trips``.
    """
    first = F.lit(week)
    near = trips_in_range(trips, week - dt.timedelta(weeks=weeks), week + dt.timedelta(weeks=1))
    daily = near.groupBy(F.col("PULocationID").alias("LocationID"), F.to_date("tpep_pickup_datetime").alias("day")).count()
    ahead = F.datediff("day", first)
    per_weekday = daily.groupBy("LocationID", F.pmod(ahead, F.lit(7)).alias("weekday")).agg(
        F.sum(F.when(ahead >= 0, F.col("count"))).alias("trips"), F.sum(F.when(ahead < 0, F.col("count"))).alias("before"),
        F.sum(F.when(ahead.between(-7, -1), F.col("count"))).alias("week_before"))
    days = zones.select("LocationID").withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    number = lambda c: F.coalesce(c, F.lit(0))
    return days.join(per_weekday, ["LocationID", "weekday"], "left").select(
        "LocationID", F.date_add(first, F.col("weekday")).alias("pickup_date"), number("trips").alias("trips"),
        (number("before") / F.lit(float(weeks))).alias("forecast"), number("week_before").alias("week_before"))
