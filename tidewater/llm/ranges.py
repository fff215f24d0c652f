"""Even splits of a long key's range, from a weighted sample of its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys behind each boundary; the share of a range then varies by about a fifth.
SAMPLES_PER_RANGE = 24


def splitters(keys: DataFrame, key: str, weight: str, ranges: int, total: int) -> list[int]:
    """First keys of about ``ranges`` ranges of near-equal weight, ascending; each is a key of the table.

    A row enters the sample with a chance in proportion to its weight, decided by a hash of its key, so reruns
    agree. The driver receives ``SAMPLES_PER_RANGE`` keys for each range. Null keys are left out; a table without
    keys gives an empty list.
    """
    chance = F.col(weight) * (SAMPLES_PER_RANGE * ranges / max(total, 1))
    draw = (F.xxhash64(key, F.lit("sample")) / F.lit(float(1 << 64))) + 0.5
    found = keys.where(F.col(key).isNotNull())
    lowest = found.agg(F.min(key)).first()[0]
    if lowest is None:
        return []
    sample = sorted(row[0] for row in found.where(draw < chance).select(key).collect())
    step = max(1.0, len(sample) / ranges)
    return sorted({lowest, *(sample[int(i * step)] for i in range(1, ranges) if int(i * step) < len(sample))})


def _longs(values: list[int]) -> Column:
    """A constant array; Spark folds it once, however long."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def range_index(key: Column, bounds: list[int]) -> Column:
    """Index of the range that holds ``key``: the last bound at or below it, found by binary search."""
    steps = [1 << n for n in reversed(range(max(1, len(bounds).bit_length())))]
    table = _longs(bounds)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda low, step: F.when(F.get(table, low + step) <= key, low + step).otherwise(low))


def with_next(rows: DataFrame, key: str, columns: list[str], rows_per_range: int = 2000) -> DataFrame:
    """Add ``next``, a struct of the ``columns`` of the row that follows in ascending order of the long column ``key``.

    The first row follows the last. Null keys come last; rows with equal keys follow each other in an order that their
    columns decide. Each range of keys is ordered by itself, with a copy of the row that starts the next range.
    """
    order = F.coalesce(F.col(key), F.lit((1 << 63) - 1))
    keys = rows.select(order.alias("key"), F.lit(1).alias("one"))
    count = keys.count()
    bounds = splitters(keys, "key", "one", max(1, count // rows_per_range), count) or [0]
    own = range_index(F.col("_key"), bounds)
    ranged = rows.withColumn("_key", order).withColumn("_range", own)
    starts = F.get(_longs(bounds), F.col("_range")) == F.col("_key")
    here = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    before = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(bounds))).alias("range"), F.lit(True).alias("copy"))
    dealt = ranged.withColumn("_at", F.explode(F.when(starts, F.array(here, before)).otherwise(F.array(here))))
    in_order = Window.partitionBy("_at.range").orderBy("_at.copy", "_key", F.xxhash64(*columns))
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(in_order))
            .where("not _at.copy").drop("_key", "_range", "_at"))
