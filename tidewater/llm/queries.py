"""Corpus jobs ``(spark, root) -> DataFrame`` over the tables in the folder ``root``.

Each applies one operator of this package to a whole table and reports what it did to every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (alignment, archive, containment, mixing, packing, passages, quality, sharding, simhash, token_counts,
                           urls, vectors, whitening)
from tidewater.llm.ranges import with_next
from tidewater.session import run_dir

#: Sources take these weights in turn; the mix has one and a half times the corpus's words, no source more than twice.
MIX = {"weights": (5, 2, 1), "share": 1.5, "epochs": 2}
SHARDS = 24
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))
WORD_TOKENIZER, BYTE_RANKS = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANKS, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learnt_labels(spark: SparkSession, root: str) -> DataFrame:
    """The quality labels that a model may learn from."""
    return _table(spark, root, "labels").where(~held_out(F.col("doc_id")))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.taken_words(_table(spark, root, "documents"), **MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, for shards of near-equal bytes."""
    return sharding.shard_by_bytes(_table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 20 words and more that repeat earlier text."""
    cut = passages.remove_repeated_passages(_table(spark, root, "documents"), window=20)
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.line_tokens(_table(spark, root, "documents"), tokenizer_file(BYTE_RANKS))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, with a quarter of the labels held out."""
    scores = quality.quality_scores(_table(spark, root, "documents"), learnt_labels(spark, root))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half is the start of the next document.

    Shows how the fingerprints rate a half-changed text (``near_edited``) and an unrelated one (``near_next``).
    """
    texts = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, "doc_id", ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    # Sketches are about as large as their texts, so they are made after the shuffle.
    for text, name in (("text", "sketch"), ("edited", "edited_sketch"), ("next.text", "next_sketch")):
        rows = containment.with_sketch(rows, text, name)
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        containment.printed(F.col("sketch")).alias("fingerprint"),
        containment.printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page, by its address."""
    return urls.judge_urls(_table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return vectors.top_inner_products(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and the group of near duplicates of each document."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their links are in all documents."""
    return alignment.align_tokenizers(_table(spark, root, "documents"), tokenizer_file(ENGLISH_RANKS), tokenizer_file(PIECE_TOKENIZER))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, each payload once, and report what the archive holds of every page."""
    written = archive.write_archive(archive.page_records(_table(spark, root, "pages")), run_dir(spark, "page-archive"))
    return archive.archived_pages(spark, written)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 leading components of all embeddings, at unit variance."""
    found = whitening.whiten(_table(spark, root, "embeddings"), components=16)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
