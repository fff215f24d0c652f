"""Judge web addresses by hand-kept rules, and all others by rules mined from those that the first ones judge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: Least share of the judged addresses that a mined combination occurs in, and of those with it that are blocked.
SUPPORT = 0.01
CONFIDENCE = 0.9
#: A combination must also occur this often: a single address proves nothing, and all subsets of its tokens would count.
LEAST = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BLOCKED = "=block"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or null.

    A rule such as ``example.org/es/`` fits its host and all subdomains, for paths that start with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((F.col("host") == name) | F.col("host").endswith("." + name))
                           & F.col("path").startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: labels of the host, parts of the path; a number counts by its first digit."""
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("."), t))
    parts = F.transform(F.regexp_extract_all("path", F.lit("[^/.]+"), F.lit(0)),
                        lambda t: F.concat(F.lit("/"), F.regexp_replace(t, r"^(\d)\d*$", "$1*")))
    return F.array_sort(F.array_distinct(F.concat(labels, parts)))


def mined_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations that mean ``block``, from rows of ``tokens`` and ``verdict``: ``needs`` and ``confidence``."""
    marked = F.when(F.col("verdict") == "block", F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = judged.select(F.concat("tokens", marked).alias("items"))
    support = min(1.0, max(support, LEAST / max(baskets.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    return (model.associationRules.where(F.element_at("consequent", 1) == _BLOCKED)
            .select(F.array_sort("antecedent").alias("needs"), "confidence"))


def stand_ins(judged: DataFrame) -> DataFrame:
    """One token for each group of tokens that occur in just the same rows of ``judged``: ``token`` and its ``stand_in``.

    Such tokens are in the same rules. Mined one by one, all subsets of a long address's own tokens would count.
    """
    kinds = judged.groupBy("tokens").count()
    seen = kinds.select(F.explode("tokens").alias("token"), "count", *[F.xxhash64("tokens", F.lit(n)).alias(f"h{n}") for n in (1, 2)])
    places = seen.groupBy("token").agg(F.struct(F.sum("count"), F.bit_xor("h1"), F.bit_xor("h2")).alias("places"))
    return places.join(places.groupBy("places").agg(F.min("token").alias("stand_in")), "places").select("token", "stand_in")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], support: float = SUPPORT,
               confidence: float = CONFIDENCE) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``rules`` lists (verdict, host and path); the longest that fits decides. The addresses that they judge are the labels
    from which FP-growth mines token combinations that are nearly always blocked. An address that no listed rule fits is
    blocked if it holds such a combination, else allowed. Mined rules are found through an index by their first token.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` (of the mined rule that blocked, else
    null). A null address, or one without ``://``, has an empty host and path and is allowed.
    """
    url = F.col("url").cast("string")
    split = pages.select("page_id", host(url).alias("host"), path(url).alias("path"))
    judged = stored(split.withColumns({"listed": listed_rule(rules), "tokens": tokens()}), "judged-urls")
    labelled = judged.where("listed is not null").select("tokens", "listed.verdict")
    known = stored(stand_ins(labelled), "known-tokens")
    kinds = stored(judged.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(known, "token")
                   .groupBy("tokens").agg(F.array_sort(F.collect_set("stand_in")).alias("known")), "known-kinds")
    baskets = labelled.join(kinds, "tokens").select(F.col("known").alias("tokens"), "verdict")
    mined = stored(mined_rules(baskets, support, confidence).withColumn("token", F.element_at("needs", 1)), "mined-rules")
    hits = (kinds.withColumn("token", F.explode("known")).join(mined, "token")
            .where(F.size(F.array_except("needs", "known")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))
    decided = judged.join(stored(hits, "blocked-tokens"), "tokens", "left")
    listed = F.col("listed").isNotNull()
    return decided.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                          F.when(listed, F.col("listed.verdict")).when(F.col("confidence").isNotNull(), "block")
                          .otherwise("allow").alias("verdict"),
                          F.when(~listed, F.col("confidence")).alias("confidence"))
