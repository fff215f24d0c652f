"""Repeated keys over many loads, found without comparing each load with all earlier ones.

Every load leaves its keys and a Bloom filter of them (one hash, a fixed number of bits a key) for each group, such as a
month. A new key is compared with the stored ones only if a filter of its group says that it may be among them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.generic import lookup
from tidewater.session import run_dir

#: With 16 bits a key, about one new key in 16 is compared for nothing.
BITS_PER_KEY = 16


def _slot(columns: Sequence[str], bits: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), bits) + 1


def key_filters(keys: DataFrame, columns: Sequence[str], group: str, count: int) -> DataFrame:
    """Bloom filters of ``count`` keys: ``group``, ``slots`` (bits of the whole filter), ``bucket`` and its ``bits``."""
    slots = F.lit(1 << max(15, (count * BITS_PER_KEY - 1).bit_length())).cast("long")
    slot = _slot(columns, slots)
    return (keys.groupBy(group, slots.alias("slots"), F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))


def possible_repeats(keys: DataFrame, columns: Sequence[str], group: str, filters: DataFrame) -> DataFrame:
    """The rows of ``keys`` that may be stored already, by the ``filters`` of earlier loads (told apart by ``load``)."""
    sizes = filters.select(group, "load", "slots").distinct()
    asked = keys.join(lookup(sizes), group).withColumn("_slot", _slot(columns, F.col("slots")))
    asked = asked.withColumns({"bucket": F.bitmap_bucket_number("_slot"), "_bit": F.bitmap_bit_position("_slot")})
    byte = F.conv(F.hex(F.substring("bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = asked.join(filters, [group, "load", "slots", "bucket"]).where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return found.select(*keys.columns).distinct()


def count_keys(rows: DataFrame, columns: Sequence[str], group: str, marks: Sequence[str]) -> DataFrame:
    """One row for each key (``group`` and ``columns``, null equal to null), with the number of rows where each mark is true."""
    return rows.groupBy(group, *columns).agg(*[F.count_if(m).alias(m) for m in marks])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back, as both the check of its size and the join after it need it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newly_repeated(new: DataFrame, columns: Sequence[str], group: str, marks: Sequence[str], stored: DataFrame | None,
                   filters: DataFrame | None, new_filters: DataFrame | None = None) -> DataFrame:
    """How many keys occur more than once since the rows counted in ``new`` came in, but did not before.

    ``new`` and ``stored`` come from ``count_keys``, the latter from each earlier load, with the ``filters`` of their keys (None:
    there are none). ``new_filters``: those of the new keys, if they are stored; they name the groups in far fewer rows. One
    row, with a column for each mark.
    """
    keys = [group, *columns]
    counts, before = new, {m: F.lit(0) for m in marks}
    if stored is not None:
        groups = [row[0] for row in (new if new_filters is None else new_filters).select(group).distinct().collect()]
        stored, filters = stored.where(F.col(group).isin(groups)), filters.where(F.col(group).isin(groups))
        maybe = lookup(_stored(possible_repeats(new.select(*keys), columns, group, filters), "possible_repeats"))
        same = [stored[k].eqNullSafe(maybe[k]) for k in keys]
        known = stored.join(maybe, same, "left_semi").groupBy(*keys).agg(*[F.sum(m).alias(f"_{m}") for m in marks])
        known = lookup(_stored(known.withColumnsRenamed({k: f"_{k}" for k in keys}), "known_keys"))
        counts = new.join(known, [new[k].eqNullSafe(known[f"_{k}"]) for k in keys], "left")
        before = {m: F.coalesce(f"_{m}", F.lit(0)) for m in marks}
    return counts.agg(*[F.count_if((before[m] <= 1) & (F.col(m) > 0) & (before[m] + F.col(m) > 1)).alias(m) for m in marks])
