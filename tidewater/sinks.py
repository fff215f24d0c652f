"""Writers: replace, append, evenly split, month-partitioned and clustered, landed snapshots, file sizes.

Each writer returns what a reader of the stored data sees, read back from storage, so downstream steps
start from the stored table instead of recomputing its lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir, setting

#: Whether Spark puts the only tasks of stacked tables together into one.
MERGE_UNION_TASKS = "spark.sql.unionOutputPartitioning"
#: How Spark stores timestamps in Parquet. As microseconds they take less space and time than in its default form.
TIMESTAMP_FORM = "spark.sql.parquet.outputTimestampType"
#: Above this many bytes, Spark gives up a method that it generated for a whole stage and runs the stage's operators one by one.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
#: The JVM interprets larger methods instead of compiling them. Stages that work out many columns, such as the trip fact's, exceed this.
COMPILED_BYTES = "8000"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and the path as its object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> list[str]:
    fs, folder = file_system(spark, f"{path}/versions")
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def new_version(path: str) -> str:
    """The folder for the data of a new version of the table at ``path``; nobody reads it before ``publish_version``."""
    return f"{path}/data/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Switch readers of the table to ``version``, a folder from ``new_version`` that is written in full.

    The switch is the creation of one empty file whose name holds a running number and the folder's, so it happens at once
    or not at all. If two writers publish at a time, one of them has the last word.
    """
    known = _versions(spark, path)
    number = int(known[-1].split("-")[0]) + 1 if known else 1
    fs, marker = file_system(spark, f"{path}/versions/{number:010d}-{version.rsplit('/', 1)[-1]}")
    fs.create(marker, False).close()


def published(spark: SparkSession, path: str) -> list[str]:
    """The names of all versions ever published for ``path``, oldest first."""
    return [name.split("-")[1] for name in _versions(spark, path)]


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's published data, or None if nothing was ever published."""
    known = published(spark, path)
    return f"{path}/data/{known[-1]}" if known else None


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace a table's whole contents in one step and return the stored table.

    Each call writes a new version beside the old one, which stays readable until the new one is complete, and for good if
    the write fails. ``current_version`` names the folder to read. Earlier versions are kept for those who still read them.
    """
    version = new_version(path)
    df.write.format(fmt).save(version)
    publish_version(df.sparkSession, path, version)
    return df.sparkSession.read.format(fmt).load(version)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Append rows to a table (created on first use); running it twice stores the rows twice."""
    df.write.mode("append").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def append_month(spark: SparkSession, root: str, year: int, month: int, table_path: str,
                 prefix: str = "yellow_tripdata") -> DataFrame:
    """Append one month's raw file to the raw table unchanged; running it twice stores the month twice."""
    from tidewater.sources.tables import month_paths

    return append_table(spark.read.parquet(month_paths(root, prefix, year, [month])[0]), table_path)


def write_repartitioned(df: DataFrame, path: str, n: int = 4,
                        derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Overwrite a folder with exactly ``n`` Parquet files of nearly equal row counts (rows are dealt in turn).

    One task writes a file, so what it reads grows with the table. The rows are therefore dealt into compressed columns in the
    work folder first, by as many tasks as the input has: these take a fraction of the space of shuffled rows. They are sorted by
    time and stored as differences between neighbours, which takes the least. ``derive`` adds columns that follow from a row's
    others; the tasks that write the files work them out, so they needn't be dealt.
    """
    spark, dealt = df.sparkSession, run_dir(df.sparkSession, "dealt_rows")
    turn = (F.monotonically_increasing_id() + F.spark_partition_id()) % n
    keyed = df.withColumn("_file", turn.cast("int"))
    times = [name for name, kind in df.dtypes if kind == "timestamp"]
    with setting(spark, TIMESTAMP_FORM, "TIMESTAMP_MICROS"):
        (keyed.sortWithinPartitions("_file", *times).write.option("compression", "zstd")
              .option("parquet.writer.version", "PARQUET_2_0").partitionBy("_file").parquet(dealt))
    rows = spark.read.schema(keyed.schema).parquet(dealt)
    parts = [rows.where(F.col("_file") == i).drop("_file") for i in range(n)]
    files = [(derive(part) if derive else part).coalesce(1) for part in parts]
    with setting(spark, MERGE_UNION_TASKS, "false"):  # a task for each file
        reduce(DataFrame.unionAll, files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, time_col: str, cluster_by: Sequence[str] = (),
                      month_col: str = "_month", mode: str = "overwrite", rebalance: bool = True) -> DataFrame:
    """Write month partitions (``month_col`` = first day of the UTC month of ``time_col``), sorted within files
    by the clustering columns so Parquet row-group statistics skip data on those keys.

    Rows are rebalanced by month and day of month: adaptive execution hashes them on those keys, splits any
    group larger than the advisory partition size into several tasks and merges small ones, so no task holds
    an oversized month, small tables still use all cores, and no sampling pass over the input is needed. Rows of few months in tasks of like size can do without (``rebalance=False``):
    each task then writes its own, unshuffled. Readers should filter on ``month_col`` as well as on ``time_col`` so that whole
    folders are pruned.
    """
    keyed = df.withColumns({month_col: F.trunc(F.to_date(time_col), "month"), "_day": F.dayofmonth(time_col)})
    keys = [month_col, *cluster_by]
    spread = keyed.hint("rebalance", month_col, "_day") if rebalance else keyed
    (spread.drop("_day").sortWithinPartitions(*keys, time_col)
           .write.mode(mode).partitionBy(month_col).parquet(path))
    return df.sparkSession.read.schema(keyed.drop("_day").schema).parquet(path)


def land_objects(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Store objects (one row each) under ``keys`` folders, replacing only the key combinations being landed.

    Dynamic partition overwrite makes landing idempotent: landing the same objects again leaves one copy,
    and objects under other keys (earlier runs) are never removed.
    """
    (df.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_size_report(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """Count, total bytes and mean size in MiB of the files under ``path`` whose name ends in ``suffix``.

    The binary-file listing reads only file metadata; content is never loaded.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
             .option("recursiveFileLookup", "true").load(path).select("length"))
    return files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("total_bytes")) \
        .withColumn("total_bytes", F.coalesce("total_bytes", F.lit(0).cast("long"))) \
        .withColumn("mean_size_mb", F.try_divide(F.col("total_bytes").cast("double"),
                                                 F.col("files").cast("double")) / F.lit(1048576.0))


def write_jdbc(df: DataFrame, url: str, table: str, chunk: int = 100_000, mode: str = "overwrite",
               properties: dict | None = None) -> int:
    """Load a table over JDBC in insert batches of ``chunk`` rows and read back the stored row count."""
    (df.write.mode(mode).option("batchsize", chunk).jdbc(url, table, properties=properties or {}))
    return df.sparkSession.read.jdbc(url, table, properties=properties or {}).count()


def _table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def append_incremental(df: DataFrame, path: str, cursor: str, initial, keys: Sequence[str] = ()) -> DataFrame:
    """Append the rows at or after the stored cursor, skipping rows loaded before.

    The cursor is the greatest ``cursor`` value loaded so far per ``keys`` (``initial`` where none was). Each run adds its own
    to the small table ``<path>_cursor``, so the target is only read from the lowest cursor on. The bound is inclusive, so
    late rows sharing the last loaded instant are still taken, and a null-safe anti join against the target's rows from
    there on keeps a rerun from adding anything, also after a run that stopped before it stored its cursor. Returns the
    stored table.
    """
    spark = df.sparkSession
    keys = list(keys)
    from tidewater.functions.columns import timestamp_literal

    start = timestamp_literal(initial) if isinstance(initial, dt.datetime) else F.lit(initial)
    start = start.cast(df.schema[cursor].dataType)
    cursors = f"{path}_cursor"
    if _table_exists(spark, path):
        target = spark.read.parquet(path)
        known = spark.read.parquet(cursors) if _table_exists(spark, cursors) else target
        bounds = known.groupBy(*keys).agg(F.max(cursor).alias("_bound"))
        recent = target.where(F.col(cursor) >= bounds.select(F.min("_bound")).scalar())
        if keys:
            candidates = df.join(bounds, keys, "left")
            recent = recent.join(bounds, keys).where(F.col(cursor) >= F.col("_bound"))
        else:
            candidates = df.withColumn("_bound", bounds.scalar())
        candidates = candidates.where(F.col(cursor) >= F.coalesce("_bound", start))
        new = candidates.join(recent, [candidates[c].eqNullSafe(recent[c]) for c in df.columns], "left_anti").select(*df.columns)
    else:
        new = df.where(F.col(cursor) >= start)
    added = replace_table(new, run_dir(spark, "new_rows"))
    added.write.mode("append").parquet(path)
    added.groupBy(*keys).agg(F.max(cursor).alias(cursor)).write.mode("append").parquet(cursors)
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Expose a model under ``name``: ``view`` keeps it lazy (a temporary view over its inputs); ``table``
    stores it at ``path`` and registers the stored data, so later models read the table, not the lineage."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or path is None:
        raise ValueError("a table needs kind='table' and a path")
    stored = replace_table(df, path)
    stored.createOrReplaceTempView(name)
    return stored
