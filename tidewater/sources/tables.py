"""Parquet tables, monthly trip files and CSV seeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def month_paths(root: str, prefix: str, year: int, months: Iterable[int]) -> list[str]:
    """Paths of monthly files named ``<prefix>_<year>-<MM>.parquet``."""
    return [f"{root.rstrip('/')}/{prefix}_{year}-{m:02d}.parquet" for m in months]


def scan_months(spark: SparkSession, root: str, year: int, months: Iterable[int],
                prefix: str = "yellow_tripdata") -> list[DataFrame]:
    """Read each monthly file ``<prefix>_<year>-<MM>.parquet`` on its own, keeping its own schema; stack the
    frames with ``operators.generic.union_months`` (months may differ in column types or name case)."""
    return [spark.read.parquet(p) for p in month_paths(root, prefix, year, months)]


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV file with a header. An explicit schema avoids the extra inference pass over the data."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """A small lookup CSV, with named columns forced to a type (for example ``{"LocationID": "int"}``)."""
    df = scan_csv(spark, path)
    if column_types:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in column_types.items()})
    return df


def scan_csv_gzip(spark: SparkSession, path: str, keep: list[str]) -> DataFrame:
    """Read (gzip) CSV files as text and keep whichever of the ``keep`` columns exist; empty fields stay ''.

    Compressed files are not splittable, so each file is one task; many files read in parallel.
    """
    df = spark.read.options(header=True, emptyValue="", escape='"', multiLine=True).csv(path)
    present = [c for c in keep if c in df.columns]
    return df.select(*present).fillna("", subset=present)


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL (CTEs allowed) over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def read_objects(spark: SparkSession, paths, base: str | None = None) -> DataFrame:
    """Whole files as objects (path, modification_time, length, content), the form snapshot listings take.

    Each file is one row, so this suits many small files (one per fetch run), not single huge files.
    """
    files = spark.read.format("binaryFile").load(paths)
    path = F.col("path") if base is None else F.substring_index(F.col("path"), base.rstrip("/") + "/", -1)
    return files.select(path.alias("path"), F.col("modificationTime").alias("modification_time"), "length",
                        F.decode("content", "UTF-8").alias("content"))
