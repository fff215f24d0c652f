"""Paged ride feed jobs over the recorded API responses ``ride_pages`` in ``root``."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tidewater import sinks
from tidewater.session import prepare, run_dir
from tidewater.sources import pages as P
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

#: Pickup-time cursor of the incremental load and its first value.
CURSOR = "trip_pickup_date_time"
INITIAL_CURSOR = dt.datetime(2009, 6, 1)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "ride_pages")


def paged_rides_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Read every feed up to its first empty page and replace the rides table with all records."""
    stored = sinks.replace_table(P.feed_records(_responses(spark, root)), run_dir(spark, "rides"))
    log.info("rides table replaced: %s rows loaded", stored.count())
    return stored


def paged_rides_incremental(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append records at or after each feed's stored pickup-time cursor to the rides table at ``target``.

    A rerun adds nothing. Without ``target`` the table starts empty in the work folder.
    """
    return sinks.append_incremental(P.feed_records(_responses(spark, root)), target or run_dir(spark, "rides_incremental"),
                                    CURSOR, INITIAL_CURSOR, keys=["feed"])


def ride_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.feed_audit(_responses(spark, root))


def ride_feed_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_totals(P.feed_records(_responses(spark, root)))
