"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: A key with more than one in this many rows counts as frequent, so there are fewer frequent keys than this.
FREQUENT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for each ``key``; its column ``n_rows`` counts the key's rows.

    No task receives all rows of a frequent key: these keys, fewer than ``FREQUENT``, are broadcast, and only the other rows
    are shuffled. Both tables are read several times, so ``rows`` should be stored.
    """
    frequent = F.broadcast(groups.where(F.col("n_rows") > rows.count() / FREQUENT).drop("n_rows"))
    others = rows.join(frequent, key, "left_anti").join(groups.drop("n_rows"), key)
    return rows.join(frequent, key).unionByName(others)


def with_group_value(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add the aggregate ``value`` of all rows with the same ``key`` to each row, as the column ``name``.

    Rows with a null key are left out.
    """
    return join_groups(rows, rows.groupBy(key).agg(F.count("*").alias("n_rows"), value.alias(name)), key)


def _with_nearest(links: DataFrame) -> DataFrame:
    """Add the smallest neighbour of each link's node ``a``, itself included, as ``low``."""
    return with_group_value(links, "a", F.least(F.min("b"), F.col("a")), "low")


def components(links: DataFrame) -> DataFrame:
    """Label each node of the undirected links (``a``, ``b``) with the smallest node that it reaches.

    Returns ``node`` and ``component`` for the nodes that have links to others. Alternates two steps until nothing
    changes: link each node's larger neighbours to its smallest one, then each node and its smaller neighbours to the
    smallest. Both keep components whole and never add links, and the graph ends as one star around each smallest
    node. Every round is stored in the shared folder; the driver sees only a count and a checksum.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_nearest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stored(large, "links")
        small = _with_nearest(large)
        small = (small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
