"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewater.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the planner the table's true size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores added until none of the ``columns`` has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
