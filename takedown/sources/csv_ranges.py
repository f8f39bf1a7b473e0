"""Reading large quoted CSV files in many tasks.

A quoted field may hold line breaks, so a task that begins in the middle of a
file cannot tell from its own lines whether it begins inside a field.  The file
is therefore read twice as plain lines, which Spark splits into byte ranges:

1. Every range's quotes are counted.  Doubled quotes count twice, so an odd
   number before a range means that it begins inside a field.
2. Every task joins the lines of its ranges to records and parses them.  A record
   that crosses into other ranges leaves one fragment in each; these, at most two
   a range, are put together afterwards.

Quotes may stand only around fields and, doubled, inside them, as CSV writers
put them.  Blank lines are skipped.  Lines may end with ``\\n`` or ``\\r\\n``.
"""

from __future__ import annotations

import sys
from contextlib import contextmanager
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from takedown.session import staged

# The line joiner travels with the task, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAD, TAIL = 0, 1  # a fragment that continues a record, and one that begins it


@contextmanager
def steady_ranges(spark: SparkSession) -> Iterator[None]:
    """Keep Spark from cutting files elsewhere when executors come or go, so
    that both passes see the same ranges."""
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.set(key, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value, quotes, file, start, id)``: every line with its number of quotes
    and its byte range."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.octet_length("value") - F.octet_length(F.translate("value", '"', ""))
    return lines.withColumns({"quotes": quotes, "id": F.xxhash64("file", "start")})


def byte_ranges(lines: DataFrame) -> DataFrame:
    """``(file, start, id, opened)``: whether each range begins inside a field.
    One row per range, however many lines it holds."""
    counts = lines.groupBy("file", "start", "id").agg(F.sum("quotes").alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("file", "start", "id", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("opened"))


class _Range:
    """The record that is being joined in the current byte range."""

    def __init__(self, id: int, opened: bool, start: int):
        self.id, self.place, self.header = id, HEAD if opened else TAIL, start == 0
        self.inside, self.lines = opened, []

    def add(self, values: list[str], quotes: np.ndarray) -> Iterator[tuple]:
        """Take the next lines; yield ``(record, id, place, header)`` for every
        record that ends in them, without id and place if it also began here."""
        inside = (np.cumsum(quotes) + self.inside) % 2
        begin = 0
        for end in (np.flatnonzero(inside == 0) + 1).tolist():
            record = "\n".join([*self.lines, *values[begin:end]]) if self.lines or end - begin > 1 else values[begin]
            at_head = self.place == HEAD
            yield record, self.id if at_head else None, HEAD if at_head else None, self.header
            self.lines, self.place, self.header, begin = [], TAIL, False, end
        self.lines += values[begin:]
        self.inside = bool(inside[-1])

    def rest(self) -> Iterator[tuple]:
        """The fragment of a record that goes on in the next range."""
        if self.lines:
            yield "\n".join(self.lines), self.id, self.place, False


def join_lines(batches: Iterator[pa.RecordBatch], opened: set[int], header: str) -> Iterator[pa.RecordBatch]:
    """Records and fragments of records from lines in file order."""

    def pack(found: list[tuple]) -> pa.RecordBatch:
        for record, *_ in (f for f in found if f[3]):
            if record.rstrip("\r").replace('"', "") != header:
                raise ValueError(f"expected the CSV header {header!r}, found {record[:1000]!r}")
        kept = [f[:3] for f in found if not f[3] and (f[1] is not None or f[0] not in ("", "\r"))]
        columns = zip(*kept) if kept else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32()))], ["record", "range", "place"])

    now = None
    for batch in batches:
        values, quotes, starts, ids = batch.column(0).to_pylist(), *(batch.column(i).to_numpy() for i in (1, 2, 3))
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        found: list[tuple] = []
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if now is None or now.id != ids[a]:
                found += now.rest() if now else []
                now = _Range(int(ids[a]), int(ids[a]) in opened, int(starts[a]))
            found += now.add(values[a:b], quotes[a:b])
        yield pack(found)
    if now:
        yield pack(list(now.rest()))


def stitch_fragments(fragments: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(seq, record)`` of the records that cross ranges."""
    in_file = Window.partitionBy("file").orderBy("start", "place")
    numbered = fragments.join(ranges.select("file", "start", F.col("id").alias("range")), "range").withColumn("n", F.sum("place").over(in_file))
    pieces = F.array_sort(F.collect_list(F.struct("start", "place", "record")))
    return numbered.groupBy("file", "n").agg(
        F.min("seq").alias("seq"), F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record"))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """The rows of headered CSV files with a unique ``seq`` each.

    ``schema`` names the columns as the header does.  Rows are parsed once and
    stored below the shared folder, so ``seq`` stays the same however often the
    result is used.  The driver holds one number for each range that begins
    inside a field.
    """
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def parsed(record: Column) -> Column:
        return F.from_csv(F.regexp_replace(record, "\r\\z", ""), types, {**options, "multiLine": "true"})

    with steady_ranges(spark):
        lines = read_lines(spark, path)
        ranges = staged(byte_ranges(lines), "csv-ranges")
        opened, header = {row.id for row in ranges.where("opened").select("id").collect()}, ",".join(schema.names)
        found = lines.select("value", "quotes", "start", "id").mapInArrow(
            lambda batches: join_lines(batches, opened, header), "record string, range long, place int")
        whole = F.col("range").isNull()
        stored = staged(found.select(
            F.monotonically_increasing_id().alias("seq"), "range", "place",
            F.when(whole, parsed(F.col("record"))).alias("row"), F.when(~whole, F.col("record")).alias("record")), "csv-rows")
    crossing = stitch_fragments(stored.where(~whole), ranges).select("seq", parsed(F.col("record")).alias("row"))
    return stored.where(whole).select("seq", "row").union(crossing).select("seq", "row.*")
