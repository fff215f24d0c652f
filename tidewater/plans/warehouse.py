"""The monthly taxi run: one month's trip file at a time, on tables that outlive the run.

Every load writes its rows to folders of its own and is published in one step, so a load that stops halfway changes
nothing, and running it again stores nothing twice. What a load costs depends on its own rows and on the months that they
touch, not on the months loaded before.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater import sinks
from tidewater.functions.columns import exact_sum
from tidewater.operators import trips as T
from tidewater.operators.quality import WARN, quality_report, row_check_failures, write_checked
from tidewater.operators.repeats import count_keys, key_filters, newly_repeated
from tidewater.plans.taxi import FACT_COLUMNS, ROW_CHECKS, TRIP_KEY, declared_checks
from tidewater.session import setting

log = logging.getLogger(__name__)

#: The stored month column of the trip fact table.
PICKUP_MONTH = "pickup_month"


def read_loads(spark: SparkSession, warehouse: str, table: str, loads: list[str] | None = None,
               schema: StructType | None = None) -> DataFrame | None:
    """A table of the warehouse with the column ``load``: the rows of all published loads, or of those named; None without any.

    Without a ``schema`` at least one of the loads must have rows.
    """
    loads = sinks.published(spark, warehouse) if loads is None else loads
    folders = [f"{warehouse}/{table}/load={load}" for load in loads]
    if not folders:
        return None
    reader = spark.read.option("basePath", f"{warehouse}/{table}")
    schema = StructType([f for f in (schema or reader.parquet(*folders).schema) if f.name != "load"]).add("load", "string")
    return reader.schema(schema).parquet(*folders)


def check_results(spark: SparkSession, warehouse: str, loads: list[str] | None = None) -> DataFrame:
    """The declared checks over everything loaded so far, added up from what each load found in its own rows.

    The zone dimension is replaced by every load, so its checks are those of the latest.
    """
    loads = sinks.published(spark, warehouse) if loads is None else loads
    found = read_loads(spark, warehouse, "findings", loads).where(
        ~F.col("check_name").startswith("zones:") | (F.col("load") == loads[-1]))
    values = F.count_distinct("value")
    return quality_report([found.groupBy("check_name", "severity").agg(
        F.when(values > 0, values).otherwise(F.sum("failures")).alias("failures"))])


def load_month(trips: DataFrame, zones: DataFrame, warehouse: str, file_month: dt.date | None) -> DataFrame:
    """Load one monthly file and bring the tables in the folder ``warehouse`` up to date.

    ``raw_trips`` gets the file's rows unchanged and ``fact_trips`` their fact rows, so a month loaded twice has its rows
    twice. ``monthly_zone_revenue`` is added up anew for the pickup months that the file touches, from the sums that each load
    kept of its own trips. The declared checks look
    at the new rows; repeated trip keys are also sought among the stored keys of the same months. Failures are logged and
    undo nothing. Rows are counted while they are written, which saves reading them again. Returns the table ``loads``, one row
    for each file loaded so far.
    """
    spark, load, earlier = trips.sparkSession, uuid.uuid4().hex, sinks.published(trips.sparkSession, warehouse)
    loads = [*earlier, load]

    def store(df: DataFrame, table: str) -> DataFrame:
        with setting(spark, sinks.TIMESTAMP_FORM, "TIMESTAMP_MICROS"):
            df.write.parquet(f"{warehouse}/{table}/load={load}")
        return spark.read.schema(df.schema).parquet(f"{warehouse}/{table}/load={load}")

    def store_fact(rows: DataFrame) -> DataFrame:
        rows = rows.observe(fact_seen, F.count(F.lit(1)).alias("rows"), exact_sum("total_amount").alias("revenue"))
        with (setting(spark, sinks.TIMESTAMP_FORM, "TIMESTAMP_MICROS"),  # nearly all trips of a file are of one month
              setting(spark, sinks.METHOD_LIMIT, sinks.COMPILED_BYTES)):
            return sinks.write_partitioned(rows, f"{warehouse}/fact_trips/load={load}", "pickup_datetime",
                                           ["vendorid", "payment_type"], month_col=PICKUP_MONTH, rebalance=False)

    raw_seen, fact_seen, keys_seen = Observation(), Observation(), Observation()
    raw = store(trips.observe(raw_seen, F.count(F.lit(1)).alias("rows")), "raw_trips")
    staged = T.stage_trips(raw)
    fact, fact_checks = write_checked(T.fact_trips(staged, zones), "fact", ROW_CHECKS["fact"], store_fact)
    dimension, zone_checks = write_checked(T.dim_zones(zones), "zones", ROW_CHECKS["zones"], lambda rows: store(rows, "dim_zones"))

    parts = store(T.zone_revenue_parts(fact, F.col("tip_pct")), "revenue_parts")
    months = [row[0] for row in parts.select(F.to_date("revenue_month")).distinct().collect()]
    all_parts = read_loads(spark, warehouse, "revenue_parts", loads, parts.schema).drop("load")
    revenue = T.zone_revenue(T.add_revenue_parts(all_parts.where(F.to_date("revenue_month").isin(months))))
    if earlier:  # a small table: one row for each zone and month
        kept = read_loads(spark, warehouse, "monthly_zone_revenue", earlier[-1:], revenue.schema).drop("load")
        revenue = revenue.unionByName(kept.where(~F.col("revenue_month").cast("date").isin(months)))
    store(revenue, "monthly_zone_revenue")

    def trip_keys(table: str, df: DataFrame) -> DataFrame:
        return df.select(*TRIP_KEY, F.trunc("pickup_datetime", "month").alias("month"),
                         *[F.lit(table == t).alias(t) for t in ("stg", "fact")])

    counts = count_keys(trip_keys("stg", staged).unionByName(trip_keys("fact", fact)), TRIP_KEY, "month", ["stg", "fact"])
    keys = store(counts.observe(keys_seen, F.sum("stg").alias("staged_rows")), "key_counts")
    staged_rows = keys_seen.get["staged_rows"] or 0
    filters = store(key_filters(keys, TRIP_KEY, "month", max(staged_rows, 1)), "key_filters")
    repeats = newly_repeated(keys, TRIP_KEY, "month", ["stg", "fact"], read_loads(spark, warehouse, "key_counts", earlier, keys.schema),
                             read_loads(spark, warehouse, "key_filters", earlier, filters.schema), filters).first()
    repeated = [spark.range(1).select(F.lit(f"{table}:tripid:unique").alias("check_name"), F.lit(WARN).alias("severity"),
                                      F.lit(repeats[table]).cast("long").alias("failures")) for table in ("stg", "fact")]
    by_row = [row_check_failures(staged, "stg", ROW_CHECKS["stg"]), zone_checks, fact_checks]
    checks = declared_checks(staged, dimension, fact, repeated, by_row).select("check_name", "severity", "failures", F.lit(None).cast("long").alias("value"))
    vendors = keys.where("stg > 0 and vendorid not in (1, 2)").select("vendorid").distinct().select(
        F.lit("stg:vendorid:accepted").alias("check_name"), F.lit(WARN).alias("severity"), F.lit(0).cast("long").alias("failures"),
        F.col("vendorid").alias("value"))
    store(checks.unionByName(vendors), "findings")

    store(spark.range(1).select(
        F.lit(file_month).cast("date").alias("file_month"), F.lit(raw_seen.get["rows"]).cast("long").alias("raw_rows"),
        F.lit(staged_rows).cast("long").alias("staged_rows"), F.lit(fact_seen.get["rows"]).cast("long").alias("fact_rows"),
        F.lit(fact_seen.get["revenue"]).cast("double").alias("total_revenue")), "loads")
    sinks.publish_version(spark, warehouse, load)

    T.stage_trips(read_loads(spark, warehouse, "raw_trips").drop("load")).createOrReplaceTempView("stg_yellow_tripdata")
    dimension.createOrReplaceTempView("dim_zones")
    read_loads(spark, warehouse, "fact_trips", loads, fact.schema).select(*FACT_COLUMNS).createOrReplaceTempView("fact_trips")
    read_loads(spark, warehouse, "monthly_zone_revenue", [load], revenue.schema).drop("load").createOrReplaceTempView("dm_monthly_zone_revenue")
    for check in check_results(spark, warehouse).where("status <> 'pass'").collect():
        log.warning("%s: check %s: %s failures (%s)", file_month, check.check_name, check.failures, check.status)
    return read_loads(spark, warehouse, "loads").drop("load")
