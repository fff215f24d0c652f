"""Data-quality checks.

Two forms are offered. The ``check_*`` functions return the offending rows (no rows means a pass), for
inspection and quarantine. The ``*_failures`` builders count failures for a report: all row-level checks of
one table (not null, accepted values, non-negative) run in a single aggregation pass, uniqueness needs one
grouping per column, and relationship checks pre-aggregate the child per key before an anti join with the
parent, so the join input is one row per distinct key rather than one per child row. ``write_checked`` counts the
row-level failures of a table while it is written, which saves that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.operators.generic import lookup

WARN = "warn"
ERROR = "error"


# ---------------------------------------------------------------- violation rows

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """One row per repeated key (all parts non-null) with its number of occurrences."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    keyed = df.where(present)
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def repeated_rows(df: DataFrame, scratch: str) -> DataFrame:
    """Rows that occur more than once, with their number of ``occurrences``; null equals null and NaN equals NaN.

    Whole rows are compared only where their hash repeats, so all others are shuffled as eight bytes. The repeated hashes
    are stored in the new folder ``scratch``.
    """
    row_hash = F.xxhash64(*df.columns)
    df.groupBy(row_hash.alias("_hash")).count().where("count > 1").select("_hash").write.parquet(scratch)
    hashes = df.sparkSession.read.schema("_hash long").parquet(scratch)
    candidates = df.withColumn("_hash", row_hash).join(lookup(hashes), "_hash", "left_semi")
    return (candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per non-null value outside ``values`` (exact comparison) with its row count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no matching ``key`` in the parent."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_non_negative(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows where ``col`` is below zero, with the ``keep`` columns."""
    return df.where(F.col(col) < 0).select(*keep)


def check_group_recency(df: DataFrame, key: str | list[str], col: str, minimum: int) -> DataFrame:
    """Groups whose greatest ``col`` is below ``minimum``; a group with no rows cannot be caught."""
    return (df.groupBy(key).agg(F.max(col).alias("latest")).where(F.col("latest") < minimum))


# ---------------------------------------------------------------- failure counts for reports

@dataclass
class RowCheck:
    """A check decided row by row: ``not_null``, ``accepted`` (distinct values outside the list) or
    ``non_negative`` (rows below zero)."""
    column: str
    kind: str
    severity: str = ERROR
    values: list = field(default_factory=list)
    name: str | None = None


def _row_check_count(check: RowCheck) -> Column:
    col = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(col.isNull())
    if check.kind == "accepted":
        return F.count_distinct(F.when(col.isNotNull() & ~col.isin(check.values), col))
    if check.kind == "non_negative":
        return F.count_if(col < 0)
    raise ValueError(f"unknown row check kind {check.kind!r}")


def row_check_failures(df: DataFrame, table: str, checks: Sequence[RowCheck], per: Sequence[str] = ()) -> DataFrame:
    """All row-level checks of one table in one aggregation; one output row per check.

    The columns ``per`` tell apart several states of the table, such as runs: each is checked by itself.
    """
    aggs = [_row_check_count(c).cast("long").alias(f"_c{i}") for i, c in enumerate(checks)]
    return df.groupBy(*per).agg(*aggs).select(*per, _check_rows(table, checks, [F.col(f"_c{i}") for i in range(len(checks))]))


def _check_rows(table: str, checks: Sequence[RowCheck], failures: Sequence[Column]) -> Column:
    """One output row per check."""
    return F.inline(F.array(*[
        F.struct(F.lit(c.name or f"{table}:{c.column}:{c.kind}").alias("check_name"), F.lit(c.severity).alias("severity"),
                 found.alias("failures")) for c, found in zip(checks, failures)]))


def write_checked(df: DataFrame, table: str, checks: Sequence[RowCheck],
                  write: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Store ``df`` by ``write`` and count the failures of its row-level checks on the way.

    Returns the stored table, as ``write`` returns it, and what ``row_check_failures`` would find in it. The stored rows are
    read again only to tell values outside a list apart, if there are any. ``write`` must not shuffle the rows: the tasks
    that write count theirs once even if they are repeated, others might not.
    """
    rows = [F.count_if(F.col(c.column).isNotNull() & ~F.col(c.column).isin(c.values)) if c.kind == "accepted"
            else _row_check_count(c) for c in checks]
    seen = Observation()
    stored = write(df.observe(seen, *[count.cast("long").alias(f"_c{i}") for i, count in enumerate(rows)]))
    failures = [seen.get[f"_c{i}"] for i in range(len(checks))]
    open_lists = [i for i, c in enumerate(checks) if c.kind == "accepted" and failures[i]]
    if open_lists:
        for i, distinct in zip(open_lists, stored.agg(*[_row_check_count(checks[i]) for i in open_lists]).first()):
            failures[i] = distinct
    return stored, df.sparkSession.range(1).select(
        _check_rows(table, checks, [F.lit(found).cast("long") for found in failures]))


def unique_failures(df: DataFrame, table: str, col: str, severity: str = ERROR, by: Sequence[str] = (),
                    per: Sequence[str] = ()) -> DataFrame:
    """Number of distinct non-null values of ``col`` that occur more than once (``per``: see ``row_check_failures``).

    Where ``col`` is a key never null that is made of other columns, name those in ``by``: they are grouped instead, nulls
    equal to nulls, which spares computing and shuffling the key's text.
    """
    rows = df if by else df.where(F.col(col).isNotNull())
    repeated = rows.groupBy(*per, *(by or [col])).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return (repeated.groupBy(*per).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            .select(*per, F.lit(f"{table}:{col}:unique").alias("check_name"), F.lit(severity).alias("severity"), "failures"))


def relationship_failures(child: DataFrame, table: str, cols: Sequence[str], parent: DataFrame, key: str,
                          severity: str = ERROR) -> DataFrame:
    """For each child column, the number of child rows whose non-null value is missing from the parent key.

    One scan of the child serves all columns: each row is expanded into (column, value) pairs and counted
    per distinct pair before the anti join.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("long").alias("_value")) for c in cols])
    per_value = (child.select(F.inline(pairs)).where(F.col("_value").isNotNull())
                      .groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_rows")))
    keys = parent.select(F.col(key).cast("long").alias("_value")).where(F.col("_value").isNotNull()).distinct()
    missing = per_value.join(keys, "_value", "left_anti")
    failures = [F.coalesce(F.sum(F.when(F.col("_column") == c, F.col("_rows"))), F.lit(0)).cast("long") for c in cols]
    rows = [F.struct(F.lit(f"{table}:{c}:relationship").alias("check_name"), F.lit(severity).alias("severity"),
                     F.col(f"_c{i}").alias("failures")) for i, c in enumerate(cols)]
    return missing.agg(*[f.alias(f"_c{i}") for i, f in enumerate(failures)]).select(F.inline(F.array(*rows)))


def recency_failures(df: DataFrame, table: str, key: str, col: str, minimum: int, severity: str = ERROR,
                     name: str | None = None, per: Sequence[str] = ()) -> DataFrame:
    """Number of groups whose latest ``col`` is below ``minimum`` (``per``: see ``row_check_failures``)."""
    return (check_group_recency(df, [*per, key], col, minimum).groupBy(*per).agg(F.count(F.lit(1)).cast("long").alias("failures"))
              .select(*per, F.lit(name or f"{table}:{col}:recency").alias("check_name"), F.lit(severity).alias("severity"),
                      "failures"))


def quality_report(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack per-check failure counts and grade them: ``pass`` at 0, else the check's severity.

    A ``warn`` result never fails a run; callers decide what an ``error`` does.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
