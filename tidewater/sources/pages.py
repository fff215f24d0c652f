"""A page-numbered JSON ride API, read from its recorded responses.

Responses are rows of (fetch_id, feed, page_no, fetched_at, http_status, body). A 200 body is a JSON array
of ride records and the first empty array ends the feed; later pages are ignored. Other statuses are
failed attempts (the page is fetched again). Page choice, end detection and record expansion are grouped
aggregations and a ``from_json`` + ``posexplode`` per page, so feeds and pages are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import round_to_long, snake_case

#: Fields of a ride record as the API sends them, with the type they are read as.
RIDE_FIELDS = [
    ("vendor_name", T.StringType()),
    ("Trip_Pickup_DateTime", T.StringType()),
    ("Trip_Dropoff_DateTime", T.StringType()),
    ("Passenger_Count", T.DoubleType()),
    ("Trip_Distance", T.DoubleType()),
    ("Start_Lon", T.DoubleType()),
    ("Start_Lat", T.DoubleType()),
    ("Rate_Code", T.StringType()),
    ("store_and_forward", T.StringType()),
    ("End_Lon", T.DoubleType()),
    ("End_Lat", T.DoubleType()),
    ("Payment_Type", T.StringType()),
    ("Fare_Amt", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("Tip_Amt", T.DoubleType()),
    ("Tolls_Amt", T.DoubleType()),
    ("Total_Amt", T.DoubleType()),
]
RIDE_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in RIDE_FIELDS]))
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
OK = 200


def page_states(responses: DataFrame) -> DataFrame:
    """One row per feed and page, from small columns only.

    ``fetch_id`` and ``records`` (length of the array) are those of the page's latest 200 response (fetch id breaks a time
    tie), null without one; ``failed`` counts its other responses. ``end_page`` is the feed's first page with an empty array,
    ``used`` marks the pages before it, and ``complete`` says whether each of them has a readable response. A feed without an
    end uses all pages up to its last.
    """
    good = F.col("http_status") == OK
    chosen = F.max_by(F.struct("fetch_id", F.json_array_length("body").alias("records")),
                      F.when(good, F.struct("fetched_at", "fetch_id")))
    feed = Window.partitionBy("feed")
    last = F.coalesce(F.col("end_page") - 1, F.max("page_no").over(feed))
    return (responses.groupBy("feed", "page_no").agg(chosen.alias("_c"), F.count_if(~good | good.isNull()).alias("failed"))
            .select("feed", "page_no", "failed", "_c.fetch_id", "_c.records")
            .withColumn("end_page", F.min(F.when(F.col("records") == 0, F.col("page_no"))).over(feed))
            .withColumn("used", (F.col("page_no") >= 1) & (F.col("page_no") <= last))
            .withColumn("complete", F.count_if(F.col("used") & F.col("records").isNotNull()).over(feed) == last))


def used_pages(responses: DataFrame) -> DataFrame:
    """The chosen response of every used page. A feed that lacks one, or has one cut off, raises an error, so that a load
    never replaces good data with a part of the feed."""
    broken = F.raise_error(F.concat(F.lit("feed "), "feed", F.lit(" lacks a readable response for a page"))).cast("boolean")
    used = page_states(responses).where(F.when(F.col("complete"), F.col("used")).otherwise(broken))
    return responses.join(used.select("fetch_id"), "fetch_id").select("feed", "page_no", "body")


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of the given pages, one row each, with snake-case column names and typed values.

    Times parse as ``yyyy-MM-dd HH:mm:ss`` (UTC); numbers are doubles except the passenger count (long);
    text is kept exactly; a missing field is null. A record repeated on two pages appears twice.
    """
    exploded = pages.select("feed", "page_no", F.posexplode(F.from_json("body", RIDE_SCHEMA)).alias("record_pos", "r"))
    cols = [F.col("feed")]
    for name, dtype in RIDE_FIELDS:
        value = F.col("r").getField(name)
        if name in ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"):
            value = F.try_to_timestamp(value, F.lit(TIME_FORMAT))
        elif name == "Passenger_Count":
            value = round_to_long(value)
        cols.append(value.alias(snake_case(name)))
    return exploded.select(*cols)


def feed_records(responses: DataFrame) -> DataFrame:
    """All records of a feed's used pages."""
    return page_records(used_pages(responses))


def feed_audit(responses: DataFrame) -> DataFrame:
    """Per feed: end page, pages used, failed fetch attempts, records read and pages ignored after the end."""
    return (page_states(responses).groupBy("feed")
            .agg(F.first("end_page").cast("long").alias("end_page"), F.sum("failed").alias("failed_fetches"),
                 F.coalesce(F.sum(F.when(F.col("used"), F.col("records"))), F.lit(0)).cast("long").alias("records"),
                 F.count_if(F.col("page_no") > F.col("end_page")).alias("ignored_pages"))
            .select("feed", "end_page", (F.col("end_page") - 1).alias("pages_used"), "failed_fetches", "records",
                    "ignored_pages"))


def daily_totals(records: DataFrame) -> DataFrame:
    """Rides, fare total and card rides (payment type 'credit', any case and padding) per UTC pickup date."""
    from tidewater.functions.columns import exact_sum

    return (records.groupBy(F.to_date("trip_pickup_date_time").alias("pickup_date"))
                   .agg(F.count(F.lit(1)).alias("rides"), exact_sum("total_amt").alias("total_amt_sum"),
                        F.count_if(F.lower(F.trim("payment_type")) == "credit").alias("card_rides")))
