"""Landed snapshot objects: listing, latest object per country, CSV records and typed, tolerant loading.

A landing area holds one object per fetch run: ``raw/<dataset>/<country_code>/<run stamp>.csv``. The
listing is a DataFrame of (path, modification_time, length, content) -- the ``food_snapshots`` table, or
``list_objects`` over a real folder. Records are split out of the object text inside Spark (quote-aware,
so a quoted newline stays in its record), cut into fields and typed with ``try_*`` casts, so that every bad
record can be reported with its object and record number instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir
from tidewater.sources.csv_text import file_records, record_fields, text_records

POPULATION = "ipc_population"
PHASES = "ipc_phases"


@dataclass(frozen=True)
class CsvLayout:
    """Header columns of a dataset's CSV objects and the type each must parse as (text when absent)."""
    columns: tuple[str, ...]
    types: dict

    @property
    def header(self) -> str:
        return ",".join(self.columns)


#: Layout of the population objects (country-level phase 3+ head counts).
POPULATION_LAYOUT = CsvLayout(
    ("country_code", "country", "projection_start", "projection_end", "phase", "scenario", "unit", "value",
     "low_value", "high_value", "created"),
    {"projection_start": "date", "projection_end": "date", "value": "double", "low_value": "double",
     "high_value": "double", "created": "timestamp"},
)

#: Layout of the phase objects (area-level phase classifications).
PHASES_LAYOUT = CsvLayout(
    ("country_code", "country", "geographic_unit_name", "fnid", "projection_start", "projection_end", "scenario",
     "value", "created"),
    {"projection_start": "date", "projection_end": "date", "value": "double", "created": "timestamp"},
)

LAYOUTS = {POPULATION: POPULATION_LAYOUT, PHASES: PHASES_LAYOUT}

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def list_objects(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """List the files under ``folder`` as (path relative to the folder, modification_time, length, content)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    base = folder.rstrip("/") + "/"
    out = files.select(F.substring_index(F.col("path"), base, -1).alias("path"),
                       F.col("modificationTime").alias("modification_time"), F.col("length"),
                       *([F.decode("content", "UTF-8").alias("content")] if with_content else []))
    return out


def snapshot_objects(listing: DataFrame) -> DataFrame:
    """Keep ``.csv`` objects (case-sensitive) with at least four path segments and name their parts:
    dataset (second segment), country_code (third, as written) and run_stamp (file name without '.csv')."""
    parts = F.split(F.col("path"), "/")
    return (listing.where(F.col("path").endswith(".csv") & (F.size(parts) >= 4))
                   .withColumns({"dataset": parts[1], "country_code": parts[2],
                                 "run_stamp": F.regexp_replace(F.element_at(parts, -1), r"\.csv$", "")}))


def latest_snapshots(listing: DataFrame, dataset: str | None = None) -> DataFrame:
    """Each (dataset, country_code)'s newest object by modification time; a tie goes to the smaller path.

    The choice is a grouped ``min_by`` over object metadata (partial aggregation, no window, content not
    shuffled), and the winners -- one per country -- are joined back to fetch their content.
    """
    objects = snapshot_objects(listing)
    if dataset is not None:
        objects = objects.where(F.col("dataset") == dataset)
    order = F.struct((-F.unix_micros("modification_time")).alias("t"), F.col("path").alias("p"))
    winners = (objects.groupBy("dataset", "country_code")
                      .agg(F.min_by("path", order).alias("path")))
    # One winner per country: adaptive execution turns this into a broadcast join at run time.
    return objects.join(winners.select("path"), "path")


def csv_records(objects: DataFrame) -> DataFrame:
    """Split each object's text into CSV records, honouring quotes; record 0 is the header.

    Each text is split inside its own row. Blank lines are no records and take no number. Returns ``dataset``, ``path``,
    ``record_no`` and ``record``.
    """
    rows = objects.select("dataset", "path", F.posexplode(text_records(F.col("content"))).alias("record_no", "record"))
    return rows.withColumn("record_no", F.col("record_no").cast("long"))


def _typed(raw, kind: str):
    if kind == "date":
        return F.try_to_date(raw, DATE_FORMAT)
    if kind == "timestamp":
        return F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT))
    return raw.try_cast(kind)


def typed_fields(record: F.Column, layout: CsvLayout) -> tuple[dict[str, F.Column], F.Column]:
    """The layout's typed columns of a record whose fields are in the array column ``record``, and whether it is bad.

    Short records are padded with nulls and empty fields are null. A record is bad if it has more fields than the header,
    or a non-empty field that does not parse as its type.
    """
    raw = {c: F.nullif(F.get(record, F.lit(i)), F.lit("")) for i, c in enumerate(layout.columns)}
    typed = {c: (_typed(raw[c], layout.types[c]) if c in layout.types else raw[c]) for c in layout.columns}
    bad = F.size(record) > len(layout.columns)
    for c in layout.types:
        bad = bad | (raw[c].isNotNull() & typed[c].isNull())
    return typed, bad


def parse_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse data records (``record_no`` >= 1) into the layout's typed columns, with ``_bad`` (see ``typed_fields``)."""
    data = records.where(F.col("record_no") >= 1).withColumn("_fields", record_fields(F.col("record")))
    typed, bad = typed_fields(F.col("_fields"), layout)
    return data.select("dataset", "path", "record_no", "record", *[typed[c].alias(c) for c in layout.columns],
                       bad.alias("_bad"))


def dataset_records(listing: DataFrame, dataset: str) -> DataFrame:
    """Typed records of the latest object per country of one dataset, each flagged good or bad."""
    return parse_records(csv_records(latest_snapshots(listing, dataset)), LAYOUTS[dataset])


def good_records(listing: DataFrame, dataset: str) -> DataFrame:
    """The loadable records of a dataset's latest objects, in the layout's columns (text untrimmed)."""
    return dataset_records(listing, dataset).where(~F.col("_bad")).select(*LAYOUTS[dataset].columns)


def bad_records(listing: DataFrame, datasets=(POPULATION, PHASES)) -> DataFrame:
    """Records of the chosen latest objects that cannot be loaded, with dataset, path and record number."""
    out = None
    for ds in datasets:
        bad = dataset_records(listing, ds).where(F.col("_bad")).select("dataset", "path", "record_no", "record")
        out = bad if out is None else out.unionByName(bad)
    return out


class TooManyBadRecords(RuntimeError):
    """A tolerant load found more bad records than it allows; nothing was written."""


def load_csv_tolerant(spark: SparkSession, paths, layout: CsvLayout, max_bad: int = 100) -> DataFrame:
    """Load CSV files (one header line each) into the layout's typed columns, tolerating bad records.

    Records are bad as in ``typed_fields``. More than ``max_bad`` bad records raise ``TooManyBadRecords`` (exactly ``max_bad``
    passes). Large files are read by many tasks at once; the parsed records are stored, so that counting and loading read
    the text no further.
    """
    path = run_dir(spark, "parsed_csv")
    records = file_records(spark, paths).where("not header").select(record_fields(F.col("record")).alias("_fields"))
    typed, bad = typed_fields(F.col("_fields"), layout)
    records.select(*[typed[c].alias(c) for c in layout.columns], bad.alias("_bad")).write.parquet(path)
    parsed = spark.read.parquet(path)
    found = parsed.where("_bad").count()
    if found > max_bad:
        raise TooManyBadRecords(f"{found} bad records (at most {max_bad} allowed)")
    return parsed.where("not _bad").select(*layout.columns)


def landed_listing(spark: SparkSession, folder: str, root: str = "raw") -> DataFrame:
    """The objects of a landing area written by ``sinks.land_objects`` in listing form:
    ``<root>/<dataset>/<country_code>/<run_stamp>.csv`` with the stored file's modification time, so that
    ``latest_snapshots`` and the loaders read landed slices exactly like any other object store listing."""
    landed = spark.read.schema("content string, dataset string, country_code string, run_stamp string").parquet(folder)
    return landed.select(
        F.concat_ws("/", F.lit(root), "dataset", "country_code", F.concat("run_stamp", F.lit(".csv"))).alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.length(F.encode("content", "UTF-8")).cast("long").alias("length"),
        "content")
