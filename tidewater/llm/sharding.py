"""Shards of near-equal bytes by sampled splitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.ranges import range_index, splitters
from tidewater.llm.storage import stored

#: Ranges for each shard, and rows for which one more range is made, so that none outgrows a task.
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 200_000


def shard_by_bytes(documents: DataFrame, shards: int, overhead: int = 8) -> DataFrame:
    """Put documents into ``shards`` shards, numbered from 0, whose bytes differ by about one document.

    A document weighs its UTF-8 bytes plus ``overhead``; a null text has none. Records are ordered by a hash of the
    text, then of the id, so equal texts stay together. Splitters drawn by size cut this order into ranges, ranges
    that still hold over twice their share (one row repeated very often) are subdivided, and exact sums over the
    ranges place each record. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the record's gapless
    position in its shard. Reruns agree; rows repeated in every column share their places between them.
    """
    text = F.col("text").cast("string")
    high = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32)
    key = high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 32))
    rows = stored(documents.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), key.alias("key"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = shards * RANGES_PER_SHARD + count // ROWS_PER_RANGE
    bounds = splitters(rows, "key", "size", ranges, total) or [0]
    ranged = rows.withColumn("range", range_index(F.col("key"), bounds))

    fair = 2 * total / ranges + 1
    parts = (ranged.groupBy("range").agg(F.sum("size").alias("range_size"))
             .select("range", F.ceil(F.col("range_size") / fair).alias("parts")).where("parts > 1"))
    split = (ranged.join(stored(parts, "overfull"), "range", "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0))))

    in_order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "row")
    placed = stored(split.select(
        "doc_id", "size", "text_crc32", "range", "part", (F.sum("size").over(in_order) - F.col("size")).alias("bytes"),
        F.row_number().over(in_order).alias("nth")), "placed")
    through = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("range", "part").agg(F.sum("size").alias("s"), F.count("*").alias("n"))
              .select("range", "part", F.coalesce(F.sum("s").over(through), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(through), F.lit(0)).alias("rows_before")))
    middle = F.col("bytes_before") + F.col("bytes") + F.col("size") / 2
    sharded = (placed.join(stored(starts, "range-starts"), ["range", "part"])
               .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
               .withColumn("place", F.col("rows_before") + F.col("nth")))
    first = stored(sharded.groupBy("shard").agg(F.min("place").alias("first")), "shard-starts")
    return sharded.join(first, "shard").select("doc_id", "size", "text_crc32", "shard",
                                               (F.col("place") - F.col("first")).cast("long").alias("slot"))
