"""CSV records from text: inside one cell, or from files of any size that many tasks read in byte ranges.

A quote opens a quoted field only where a field starts, and only if a later quote closes it, followed by a comma or a line
end. Any other quote is an ordinary character, so a stray one costs at most its own record. Quoted fields may hold
commas, line ends and doubled quotes.

Spark hands each byte range of a file to a task as lines. Whether a range starts inside a quoted field depends on the
ranges before it, and whether its last quote opens a field on those after it. So a first pass reduces every range to four
facts, a pass over these (one row a range) settles both ends, and the second reading of the text cuts the records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.generic import lookup
from tidewater.session import run_dir

_INSIDE = r'(?:[^"]++|"")*+'
_CLOSED = r'"(?=,|\r?(?:\n|\z))'
_FIELD = rf'(?:"{_INSIDE}{_CLOSED}|[^,\n]*+)'
#: A record of a text that holds several; empty matches between records are none.
RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
#: A field of a single record.
FIELD = rf'(?<![^,])(?:"{_INSIDE}"(?![^,])|[^,]*+)'

# Lines by themselves: does one leave a quoted field open, if it starts outside of one or inside?
_OPEN = rf'"{_INSIDE}\z'
_OPENS = rf'\A(?:(?:"{_INSIDE}{_CLOSED}|(?!{_OPEN}|"{_INSIDE}{_CLOSED})[^,]*+),)*+{_OPEN}'
_CLEAR = rf"\A{_INSIDE}\z"
_CLOSES = rf"\A{_INSIDE}{_CLOSED}"

_RANGES = "path string, start bigint, inside boolean, continues boolean, header boolean"
_CUT = "path string, start bigint, record string, part boolean, begins boolean, header boolean"


def text_records(text: Column) -> Column:
    """The records of a CSV text, without blank lines and line ends."""
    found = F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(found, lambda r: r != "")


def record_fields(record: Column) -> Column:
    """The fields of one record, unquoted; records without quotes take a faster way."""
    def unquoted(field: Column) -> Column:
        inner = F.regexp_extract(field, rf'\A"({_INSIDE})"\z', 1)
        return F.when(field.rlike(rf'\A"{_INSIDE}"\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    quoted = F.transform(F.regexp_extract_all(record, F.lit(FIELD), F.lit(0)), unquoted)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def _lines(spark: SparkSession, paths) -> DataFrame:
    """Every line with its file and the byte range that it was read in; ``line`` orders those of one range."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    value, quoted = F.col("value"), F.col("value").contains('"')
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value",
        F.when(quoted, F.struct(value.rlike(_OPENS).alias("opens"), value.rlike(_CLEAR).alias("clear"),
                                value.rlike(_CLOSES).alias("closes"),
                                F.concat(F.lit('"'), value).rlike(_OPENS).alias("reopens"))).alias("quotes"))


def _then(one: Column, two: Column) -> Column:
    """The facts of two pieces of text as one piece."""
    inside = two["clear"] | F.when(two["closes"], two["reopens"]).otherwise(two["opens"])
    return F.struct(F.when(one["opens"], inside).otherwise(two["opens"]).alias("opens"),
                    (one["clear"] & two["clear"]).alias("clear"),
                    F.when(one["clear"], two["closes"]).otherwise(one["closes"]).alias("closes"),
                    F.when(one["clear"], two["reopens"]).when(one["reopens"], inside).otherwise(two["opens"])
                    .alias("reopens"))


def _settle(ranges: pd.DataFrame) -> pd.DataFrame:
    """For each range of one file: does it start inside a quoted field, and does one go on after its end?"""
    ranges = ranges.sort_values("start", ignore_index=True)
    closed_later, closed = [], False
    for row in ranges[::-1].itertuples():
        closed_later.append(closed)
        closed = closed if row.clear else row.closes
    inside, starts, ends = False, [], []
    for row, closed in zip(ranges.itertuples(), closed_later[::-1]):
        starts.append(inside)
        inside = bool(closed and (row.reopens if inside else row.opens))
        ends.append(inside)
    header = ranges.index == (ranges["filled"].idxmax() if ranges["filled"].any() else -1)
    return ranges[["path", "start"]].assign(inside=starts, continues=ends, header=header)


class _Range:
    """Cuts the lines of one byte range into records; ``held`` are the lines since a quote that may have opened a field."""

    def __init__(self, inside: bool, continues: bool, header: bool):
        self.held, self.begun_before, self.continues, self.header = [] if inside else None, inside, continues, header
        self.rows: list[tuple] = []

    def add(self, record: str, part: bool = False) -> None:
        part, begins, self.begun_before = part or self.begun_before, not self.begun_before, False
        header = self.header and begins and record.strip("\r") != ""
        self.header = self.header and not header
        self.rows.append((record, part, begins, header))

    def release(self) -> None:
        for record in self.held or []:
            self.add(record)
        self.held = None

    def quoted(self, line: str, quotes: dict) -> None:
        if self.held is not None:
            if quotes["clear"]:
                self.held.append(line)
                return
            if quotes["closes"]:
                record = "\n".join([*self.held, line])
                self.held = [record] if quotes["reopens"] else None
                if self.held is None:
                    self.add(record)
                return
            self.release()
        if quotes["opens"]:
            self.held = [line]
        else:
            self.add(line)

    def end(self) -> None:
        if self.held is not None and self.continues:
            self.add("\n".join(self.held), part=True)
        else:
            self.release()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "start", "record", "part", "begins", "header"]
    current, place = None, None

    def made() -> pa.RecordBatch:
        rows, current.rows = current.rows, []
        columns = list(zip(*rows)) if rows else [()] * 4
        kinds = [pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([place[0]] * len(rows), pa.string()), pa.array([place[1]] * len(rows), pa.int64()),
                                           *map(pa.array, columns, kinds)], names)

    for batch in batches:
        paths, starts, values = batch["path"], batch["start"].to_numpy(), batch["value"]
        at_quotes = np.flatnonzero(np.asarray(batch["quotes"].is_valid()))
        changes = np.flatnonzero(np.asarray(pc.not_equal(paths[1:], paths[:-1])) | (starts[1:] != starts[:-1])) + 1
        for low, high in zip([0, *changes], [*changes, len(values)]):
            if low == high:
                continue
            if place != (paths[low].as_py(), int(starts[low])):
                if current:
                    current.end()
                    yield made()
                place = paths[low].as_py(), int(starts[low])
                current = _Range(*(batch[c][low].as_py() or False for c in ("inside", "continues", "header")))
            at = low
            for quote in [*at_quotes[(at_quotes >= low) & (at_quotes < high)], high]:
                while at < quote and (current.header or current.held is not None):
                    if current.held is not None:
                        current.held += values[at:quote].to_pylist()
                        at = quote
                    else:
                        current.add(values[at].as_py())
                        at += 1
                if at < quote:  # most lines: each is a record
                    n = int(quote) - at
                    no = pa.array(np.zeros(n, bool))
                    yield pa.RecordBatch.from_arrays([paths[at:quote], pa.array(starts[at:quote]), values[at:quote], no, no, no], names)
                if quote < high:
                    current.quoted(values[quote].as_py(), batch["quotes"][quote].as_py())
                at = quote + 1
            yield made()
    if current:
        current.end()
        yield made()


def file_records(spark: SparkSession, paths) -> DataFrame:
    """The records of CSV files as ``path``, ``record`` and ``header`` (true for each file's first), in no set order.

    A file may be of any size: its byte ranges are read by many tasks, and only records that cross from one range into the
    next are put together afterwards. Blank lines are no records.
    """
    lines = _lines(spark, paths)
    start = F.struct(F.lit(False).alias("opens"), F.lit(True).alias("clear"), F.lit(False).alias("closes"),
                     F.lit(True).alias("reopens"))
    quotes = F.transform(F.sort_array(F.collect_list(F.when(F.col("quotes").isNotNull(), F.struct("line", "quotes")))),
                         lambda q: q["quotes"])
    facts = (lines.groupBy("path", "start")
             .agg(F.max(~F.col("value").isin("", "\r")).alias("filled"), F.aggregate(quotes, start, _then).alias("f"))
             .select("path", "start", "filled", "f.*"))
    settled = run_dir(spark, "csv_ranges")
    facts.groupBy("path").applyInPandas(_settle, _RANGES).where("inside or continues or header").write.parquet(settled)
    ranges = spark.read.schema(_RANGES).parquet(settled)
    # One row at most for each range, so nearly always small enough to broadcast; the sort keeps lines in order in any case.
    known = (lines.join(lookup(ranges), ["path", "start"], "left").sortWithinPartitions("path", "start", "line")
             .select("path", "start", "value", "quotes", "inside", "continues", "header"))
    cut = known.mapInArrow(_cut, _CUT)
    whole = cut.where("not part").select("path", "record", "header")
    in_file = Window.partitionBy("path").orderBy("start", "begins")
    pieces = (cut.where("part").withColumn("number", F.sum(F.col("begins").cast("long")).over(in_file))
              .groupBy("path", "number")
              .agg(F.sort_array(F.collect_list(F.struct("start", "begins", "record"))).alias("p"), F.max("header").alias("header")))
    joined = pieces.select("path", F.array_join(F.transform("p", lambda p: p["record"]), "\n").alias("record"), "header")
    return (whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''"))
