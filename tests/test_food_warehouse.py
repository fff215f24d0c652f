"""Food-security runs on lasting tables, dashboard reads and fetch outcomes, with answers made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.operators import food as FS
from tidewater.sources import snapshots as S
from tidewater.sources import web

ANSWERS = ("answer_id long, run_started_at timestamp, dataset string, country_code string, start_date string, end_date string, "
           "answered_at timestamp, http_status int, body string")
RUNS = [dt.datetime(2024, month, 1, 6, tzinfo=dt.timezone.utc) for month in range(1, 7)]


def population(*rows):
    return "\n".join([S.POPULATION_LAYOUT.header, *(f"{c},x,{d},,3+,{s},people,{v},,," for c, d, s, v in rows)])


PHASES = S.PHASES_LAYOUT.header + "\nKE,Kenya,x,a1,2024-02-01,,CS,2,\n"


def _answers(spark, scratch, rows):
    rows = [(n, RUNS[run], dataset, country, "", "", RUNS[run], status, body)
            for n, (run, dataset, country, status, body) in enumerate(rows)]
    table = spark.createDataFrame(rows, ANSWERS)
    table.write.parquet(os.path.join(scratch, "slice_answers.parquet"))
    return table


def test_a_write_stopped_halfway_leaves_the_old_rows(spark, scratch):
    path = f"{scratch}/table"
    sinks.replace_table(spark.range(5), path)
    stops = F.when(F.col("id") == 900, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(spark.range(1000).repartition(8).select(stops.alias("id")), path)
    assert spark.read.parquet(sinks.current_version(spark, path)).count() == 5
    sinks.replace_table(spark.range(7), path)
    assert spark.read.parquet(sinks.current_version(spark, path)).count() == 7


def test_projection_errors(spark):
    rows = [("KE", 1, "CS", 100), ("KE", 1, "CS", 80), ("KE", 1, "ML", 50), ("KE", 2, "CS", 10), ("KE", 2, "ML", 20), ("KE", 3, "CS", 9),
            ("ET", 1, "CS", 0), ("ET", 1, "ML", 5)]
    staged = spark.createDataFrame(rows, "country_code string, period_date int, scenario string, population_estimate long")
    assert [tuple(r) for r in FS.projection_accuracy(staged).collect()] == [("KE", 2, 1, 75.0)]


def test_requests_are_counted_by_outcome(spark, scratch):
    table = _answers(spark, scratch, [(0, "p", "KE", 200, "h\n1\n2"), (0, "p", "ET", 200, "h"), (0, "p", "SO", 200, "\n "), (0, "p", "SD", None, None),
                                      (0, "p", "ML", 500, "h\n1"), (0, "q", "KE", 200, None), (1, "p", "KE", 404, "")])
    found = [tuple(r)[1:] for r in web.fetch_report(table).orderBy("run_started_at", "dataset").collect()]
    assert found == [("p", 5, 2, 1, 2, 2), ("q", 1, 0, 1, 0, 0), ("p", 1, 0, 0, 1, 0)]
