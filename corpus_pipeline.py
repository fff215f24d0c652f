"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and returns those that it keeps, with the same columns; the
last returns the packed sequences' pieces. Each result is written as Parquet and read again, so a stage never
repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import mixing, packing, passages, quality, queries, simhash
from tidewater.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, queries.learnt_labels(spark, sf_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_copies(docs, shingle=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds too."""
    return passages.without_repeats(docs, window=20)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight allows, some documents twice."""
    return mixing.mix(docs, **queries.MIX)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack(docs, queries.tokenizer_file(queries.WORD_TOKENIZER))


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", without_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
