"""Document fingerprints that estimate how much of one text another contains.

A fingerprint keeps every hash of a five-word shingle below a fixed fraction of the hash range, by default half of
it. Such sketches grow with their texts, the sketch of two texts together is the union of theirs, and the shared part
of two sketches estimates the shared part of the texts however unequal they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import WORD

SHINGLE = 5
#: Share of all shingle hashes that are kept. A short text inside a long one is only found by hashes that both keep: with half
#: of them, one text of ten shingles in a thousand has none.
FRACTION = 1 / 2


def with_sketch(rows: DataFrame, text: str, name: str, shingle: int = SHINGLE, fraction: float = FRACTION) -> DataFrame:
    """Add the sketch of a text column as a sorted array of hashes.

    A text with fewer words than a shingle has one shingle of all; one without words, or null, has an empty sketch. The
    smallest hash is always kept, so that short texts have one too. A text shorter than a shingle is found in equal texts
    only.
    """
    found, size = F.col("_words"), F.size("_words")
    many = F.transform(F.sequence(F.lit(0), F.greatest(size - shingle, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(shingle)]))
    hashes = F.when(size >= shingle, many).when(size > 0, F.array(F.xxhash64(found))).otherwise(
        F.array().cast("array<bigint>"))
    highest = int(fraction * (1 << 64)) - (1 << 63) - 1
    kept = F.filter("_hashes", lambda h: h <= highest)
    lowest = F.filter(F.array(F.array_min("_hashes")), lambda h: h.isNotNull())
    split = F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(WORD), F.lit(0))
    return (rows.withColumn("_words", F.transform(split, lambda w: F.xxhash64(w))).withColumn("_hashes", hashes)
            .withColumn(name, F.sort_array(F.array_distinct(F.concat(kept, lowest)))).drop("_words", "_hashes"))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other holds; 1 if both are empty, 0 if one is."""
    smaller = F.least(F.size(one), F.size(other))
    return F.when(smaller > 0, F.size(F.array_intersect(one, other)) / smaller).otherwise(
        (F.size(one) == F.size(other)).cast("double"))


def printed(sketch: Column) -> Column:
    """The sketch as text: its hashes in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
