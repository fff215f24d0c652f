"""Mix sources to target weights by words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.texts import WORD

#: Shuffle keys are cut to these bits, level by level, to find where a source's budget ends: at most 4,096 prefix
#: sums a source and level, and a 16-millionth of a source's rows at the last.
LEVELS = (52, 40, 0)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_key(doc_id: Column) -> Column:
    """The document's place in its source's random order, the same in every run."""
    return F.xxhash64(doc_id.cast("string"), F.lit("mix"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Add each source's ``target`` words to a table of (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and divide ``share`` times all words. None
    gets more than ``epochs`` times its own size; what is over goes to the others by weight. That amounts to one
    fill level for all: a source gets level times weight, or its limit if that is less, and the right level is the
    highest of those that follow from taking the first 0, 1, 2 ... sources, by limit over weight, as full.
    """
    everywhere = Window.partitionBy()
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    by_limit = everywhere.orderBy(F.try_divide("most", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                        (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * float(epochs))
            .withColumn("left", F.sum("source_size").over(everywhere) * float(share)
                        - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("level", F.max(F.try_divide(F.col("left"), F.sum("weight").over(after))).over(everywhere))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")))


def source_cuts(sized: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: float = 1.0) -> DataFrame:
    """Where each source's budget ends, from rows of (``source``, ``key``, ``size``).

    Per source: ``source_size``, ``target``, ``rounds`` (times that all of it is taken), ``cut_key`` (documents with
    a smaller key are taken once more) and ``cut_words`` (words taken from the document at that key). Prefix sums
    run over key ranges first, then over the keys inside the range where the budget ends, so that no task handles a
    whole source.
    """
    total = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(total, weights, share, epochs).withColumn("rounds", rounds.cast("long")), "targets")
    cut = targets.select("source", F.lit(0).cast("long").alias("range"),
                         (F.floor("target") - F.col("rounds") * F.col("source_size")).alias("rest"))
    last = None
    for shift in LEVELS:
        inside = F.lit(0).cast("long") if last is None else F.shiftright("key", last)
        rows = sized.select("source", "size", "key", inside.alias("range")).alias("r")
        found = rows.join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                          & (F.col("r.range") == F.col("c.range")))
        sums = (found.groupBy(F.col("r.source").alias("source"), F.shiftright("r.key", shift).alias("range"))
                .agg(F.sum("r.size").alias("words"), F.count("*").alias("rows"), F.first("c.rest").alias("rest")))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        cut = (sums.withColumn("before", running - F.col("words"))
               .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
               .select("source", "range", (F.col("rest") - F.col("before")).alias("rest"), "rows"))
        last = shift
    cut = cut.select(F.col("source").alias("cut_source"), F.col("range").alias("cut_key"),
                     F.floor(F.col("rest") / F.col("rows")).alias("cut_words"))
    return stored(targets.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"), "cuts")


def with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Attach each row's source figures; the stored table of sources is small enough to broadcast when Spark says so."""
    cuts = cuts.withColumnRenamed("source", "cut_source")
    return rows.join(cuts, rows["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source")


def taken_words(documents: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: float = 1.0) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``. A source's taken words add up
    to its target, rounded down. Documents are taken in a random order that depends on ``doc_id`` alone; the one at
    the end of the budget gives only its first words. Rows that share an id are treated alike, so the sum may then
    fall short by a few words. Empty and null texts have size 0; an empty table gives an empty result.
    """
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size"),
                                    shuffle_key(F.col("doc_id")).alias("key")), "sized")
    rows = with_cuts(sized, source_cuts(sized, weights, share, epochs))
    more = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("rounds") * F.col("size") + more).cast("long").alias("taken"))


def mix(documents: DataFrame, weights: Sequence[float], share: float = 1.0, epochs: float = 1.0) -> DataFrame:
    """The mixed corpus: the documents' own columns, one row for each time that a document is taken.

    The document at the end of its source's budget keeps its first words only, white space between them included.
    Documents without words are taken as often as their place in the order says.
    """
    sized = stored(documents.select(F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size"),
                                    shuffle_key(F.col("doc_id")).alias("key")), "sized")
    names = documents.columns
    rows = with_cuts(documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"),
                                      F.col("source").cast("string").alias("source")),
                     source_cuts(sized, weights, share, epochs))
    key = shuffle_key(F.col("doc.doc_id"))
    whole = F.col("rounds") + F.when(key < F.col("cut_key"), 1).otherwise(0)
    part = F.when((key == F.col("cut_key")) & (F.col("cut_words") > 0), F.array("cut_words")).otherwise(
        F.array().cast("array<bigint>"))
    taken = rows.select("doc", F.explode(F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), part))
                        .alias("words"))
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("words") < 0, F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, 1, F.greatest(F.col("words"), F.lit(0)).cast("int")), ""))
    own = {"text": text}
    if "n_chars" in names:
        own["n_chars"] = F.when(F.col("words") < 0, F.col("doc.n_chars")).otherwise(
            F.length(text)).cast(documents.schema["n_chars"].dataType)
    return taken.select(*[own.get(n, F.col(f"doc.`{n}`")).alias(n) for n in names])
