"""Running counts of a stream, kept in few files however many micro-batches it has seen.

Each micro-batch stores its own counts. As soon as ten batches are complete their counts are merged into one folder, ten of
these into the next, and so on, so that a reader adds up some tens of folders after thousands of batches. What a folder
holds follows from the batches that it covers: a batch that runs again after a failure writes the same folders again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks import file_system

FAN_IN = 10


def merge_counts(partials: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Final counts from partial ones."""
    return partials.groupBy(*keys).agg(F.sum(count_col).cast("long").alias(count_col))


def live_folders(spark: SparkSession, path: str) -> list[str]:
    """The fewest complete folders that cover all batches so far, each batch once.

    A folder ``<level>-<n>`` covers the nth run of ``FAN_IN ** level`` batches.
    """
    fs, folder = file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    widest: dict[int, tuple[int, str]] = {}
    for name in names:
        level, number = map(int, name.split("-"))
        begin = number * FAN_IN ** level
        if level >= widest.get(begin, (-1, ""))[0] and fs.exists(file_system(spark, f"{path}/{name}/_SUCCESS")[1]):
            widest[begin] = level, name
    at, found = 0, []
    while at in widest:
        level, name = widest[at]
        found.append(f"{path}/{name}")
        at += FAN_IN ** level
    return found


def start_counts(stream: DataFrame, path: str, checkpoint: str, count: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                 count_col: str) -> StreamingQuery:
    """Start a stream that keeps the counts which ``count`` makes of each micro-batch under ``path``, and drain its input.

    Folders that this call wrote are deleted once a merged one has replaced them; those of earlier calls are only left unread.
    """
    written: set[str] = set()

    def store(counts: DataFrame, name: str) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
        written.add(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = count(batch)
        store(counts, f"0-{batch_id}")
        level, done = 0, batch_id + 1
        while done % FAN_IN == 0:
            parts = [f"{level}-{n}" for n in range(done - FAN_IN, done)]
            level, done = level + 1, done // FAN_IN
            store(merge_counts(spark.read.schema(counts.schema).parquet(*[f"{path}/{p}" for p in parts]), keys, count_col),
                  f"{level}-{done - 1}")
            for part in written.intersection(parts):
                fs, folder = file_system(spark, f"{path}/{part}")
                fs.delete(folder, True)
                written.discard(part)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_counts(spark: SparkSession, path: str, schema: str, keys: Sequence[str], count_col: str) -> DataFrame:
    """The counts over all batches so far."""
    folders = live_folders(spark, path)
    partials = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return merge_counts(partials, keys, count_col)
