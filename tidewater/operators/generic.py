"""General operators: lookups of checked size, cleaning, stacking, audits, summaries and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from tidewater.functions.columns import nan_to_null

#: Largest lookup table that joins broadcast, in rows and in bytes of text; larger ones are left to Spark's shuffle joins.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 << 20


def lookup(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a dimension for a broadcast join only after checking its size.

    Rows and the length of their values as text are measured in one small job. Above ``max_rows`` or ``max_bytes`` the table
    is returned unhinted, so Spark plans a sort-merge join (adaptive execution still broadcasts it at run time if it turns
    out small).
    """
    size = F.octet_length(F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in df.columns]))
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if found.rows <= max_rows and found.bytes <= max_bytes else df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def coerce_datetimes(df: DataFrame, match: str = "datetime") -> DataFrame:
    """Make every column whose name contains ``match`` a timestamp; text that does not parse becomes null."""
    out = {}
    for field in df.schema.fields:
        if match in field.name.lower() and not isinstance(field.dataType, TimestampType):
            col = F.col(field.name)
            out[field.name] = F.try_to_timestamp(col.cast("string")) if isinstance(field.dataType, StringType) \
                else col.try_cast("timestamp")
    return df.withColumns(out) if out else df


def union_months(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack monthly frames by column name, keeping duplicates.

    Names are matched case-insensitively (lower-cased first). Numeric columns whose type differs between
    months are widened to double before the union; columns missing from a month become null.
    """
    frames = [lowercase_columns(f) for f in frames]
    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType)
    widen = {name for name, ts in types.items() if len(ts) > 1 and all(isinstance(t, NumericType) for t in ts)}
    frames = [f.withColumns({c: F.col(c).cast("double") for c in widen if c in f.columns}) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def newer_than_target(df: DataFrame, target: DataFrame | None, col: str) -> DataFrame:
    """Rows strictly later than the target's latest ``col``.

    With no target every row passes. An empty target has a null maximum, so nothing passes. The maximum is
    one scalar, applied as an uncorrelated scalar subquery inside the plan.
    """
    if target is None:
        return df
    latest = target.select(F.max(col)).scalar()
    return df.where(F.col(col) > latest)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def filter_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """Total, kept and dropped rows under ``predicate`` in one pass; a null test counts as dropped."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("valid_rows"))
              .withColumn("dropped_rows", F.col("total_rows") - F.col("valid_rows")))


def describe_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Per column: count, mean, sample standard deviation, min and max over values that are not null or NaN.

    All statistics come from one aggregation over the table; the result is reshaped to one row per column.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("measure"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                     F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min_value"),
                     F.col(f"max{i}").alias("max_value")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows under ``order`` (include tie-breakers in it), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows per partition,
    so no full sort or single-task shuffle of the input happens.
    """
    from pyspark.sql import Window

    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A handful of rows in no set order."""
    return df.limit(n)


def sorted_report(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """A report in a multi-key, mixed-direction order, e.g. ``[("revenue_month", True), ("total_revenue", False)]``.

    Stored tables keep no order, so reports sort when they are read.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in keys])
