"""Extraction from web services, run on executors.

``fetch_slices`` sends one CSV request per dataset and country from executor tasks (``mapInPandas``), with
the transport passed in, and records status and body instead of failing the job. ``RidePagesSource`` is a
Python data source that reads ranges of page numbers of a paged JSON API in parallel;
``extract_pages`` reads it in waves until a wave holds the first empty page. Both produce the same rows as
the recorded response tables, so the loaders downstream are the same.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: A transport: (dataset, country_code, start_date, end_date) -> (HTTP status, body text).
Fetch = Callable[[str, str, dt.date, dt.date], tuple[int, str]]

RESPONSE_SCHEMA = "status int, body string, error string"
PAGE_SCHEMA = "feed string, page_no long, fetched_at timestamp, http_status int, body string"


def slice_requests(spark: SparkSession, datasets: Sequence[str], countries: Sequence[str], start: dt.date,
                   end: dt.date | None = None) -> DataFrame:
    """One request row per dataset and country over [start, end] (``end`` defaults to today)."""
    end_col = F.lit(end) if end is not None else F.current_date()
    base = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"))
    return (base.select("dataset", F.explode(F.array(*[F.lit(c) for c in countries])).alias("country_code"))
                .withColumns({"start_date": F.lit(start), "end_date": end_col}))


def fetch_slices(requests: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Run each request on an executor. A failed request (exception) is recorded with a null status and
    its error text; nothing is retried, as the slices are fetched again on the next run."""
    def run(batches):
        for pdf in batches:
            statuses, bodies, errors = [], [], []
            for row in pdf.itertuples(index=False):
                try:
                    status, body = fetch(row.dataset, row.country_code, row.start_date, row.end_date)
                    statuses.append(status)
                    bodies.append(body)
                    errors.append(None)
                except Exception as exc:
                    statuses.append(None)
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(status=statuses, body=bodies, error=errors)

    spread = requests.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields)
    return spread.mapInPandas(run, f"{fields}, {RESPONSE_SCHEMA}")


def outcome(status: Column, body: Column) -> Column:
    """What became of a request: ``failed`` (no answer, or a status of 400 and more), ``blank`` (nothing but white space in
    the body) or ``fetched``."""
    return (F.when(status.isNull() | (status >= 400), "failed")
            .when(F.coalesce(body, F.lit("")).rlike(r"[^\x09-\x0D\x20]"), "fetched").otherwise("blank"))


def classify_slices(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` to answers from ``fetch_slices``, plus ``records`` (data lines) and ``bytes``."""
    lines = F.size(F.filter(F.split(F.coalesce("body", F.lit("")), "\n"), lambda x: F.length(x) > 0))
    return responses.withColumns({"outcome": outcome(F.col("status"), F.col("body")),
                                  "records": F.greatest(lines - 1, F.lit(0)).cast("long"),
                                  "bytes": F.coalesce(F.length(F.encode(F.col("body"), "UTF-8")), F.lit(0)).cast("long")})


def fetch_report(answers: DataFrame) -> DataFrame:
    """Requests of each run and dataset by outcome, from recorded answers; ``records`` counts the data lines fetched."""
    found = classify_slices(answers.withColumnRenamed("http_status", "status"))
    return found.groupBy("run_started_at", "dataset").agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("fetched", "blank", "failed")],
        F.sum(F.when(F.col("outcome") == "fetched", F.col("records")).otherwise(0)).alias("records"))


def http_csv_fetch(base_url: str, timeout: float = 60.0) -> Fetch:
    """A transport for a CSV web service taking dataset, country and date range as query parameters."""
    def fetch(dataset: str, country: str, start: dt.date, end: dt.date) -> tuple[int, str]:
        url = f"{base_url.rstrip('/')}/{dataset}.csv?country_code={country}&start_date={start}&end_date={end}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return fetch


# ---------------------------------------------------------------- paged JSON API as a data source

class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def _get(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


class _PagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.feed = options.get("feed", "feed")
        self.first = int(options.get("first_page", "1"))
        self.last = int(options["last_page"])
        self.per_partition = int(options.get("pages_per_partition", "8"))
        self.retries = int(options.get("retries", "3"))
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [_PageRange(p, min(p + self.per_partition - 1, self.last))
                for p in range(self.first, self.last + 1, self.per_partition)]

    def read(self, partition: _PageRange):
        for page in range(partition.first, partition.last + 1):
            for attempt in range(self.retries + 1):
                status, body = _get(self.url.format(page=page), self.timeout)
                yield (self.feed, page, dt.datetime.now(dt.timezone.utc), status, body)
                if status not in (429, 503):
                    break
                time.sleep(min(2 ** attempt, 30))


class RidePagesSource(DataSource):
    """``spark.read.format("ride_pages_api")``: pages ``first_page..last_page`` of ``url`` (a template with
    ``{page}``), ``pages_per_partition`` pages per task. Throttled (429) and unavailable (503) answers are
    recorded and the page is fetched again, up to ``retries`` times."""

    @classmethod
    def name(cls) -> str:
        return "ride_pages_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PagesReader(self.options)


def extract_pages(spark: SparkSession, url: str, folder: str, feed: str = "feed", wave: int = 64,
                  pages_per_partition: int = 8) -> DataFrame:
    """Fetch a feed in waves of ``wave`` pages until a wave contains an empty page; each wave is stored
    under ``folder`` before the next starts. A service that cannot be reached, or a page that still has no 200 response
    after its retries, ends the extraction with an error. Returns all recorded responses (the recorded-pages form)."""
    spark.dataSource.register(RidePagesSource)
    first = 1
    while True:
        last = first + wave - 1
        part = f"{folder.rstrip('/')}/wave={first}"
        (spark.read.format("ride_pages_api").option("url", url).option("feed", feed).option("first_page", first)
              .option("last_page", last).option("pages_per_partition", pages_per_partition).load()
              .write.mode("overwrite").parquet(part))
        good = spark.read.parquet(part).where("http_status = 200")
        end, read = good.select(F.min(F.when(F.json_array_length("body") == 0, F.col("page_no"))),
                                F.collect_set("page_no")).first()
        missing = set(range(first, last + 1 if end is None else end)) - set(read)
        if missing:
            raise ConnectionError(f"feed {feed}: no 200 response for page {min(missing)}")
        if end is not None:
            break
        first = last + 1
    return (spark.read.parquet(folder).withColumn("fetch_id", F.monotonically_increasing_id())
                 .select("fetch_id", "feed", "page_no", "fetched_at", "http_status", "body"))
