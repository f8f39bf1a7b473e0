"""Running a function over one column of a table in groups of whole values."""

from __future__ import annotations

from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def groups(column: pa.Array, chars: int = 1_000_000) -> Iterator[list]:
    """The values in runs of about ``chars`` in length."""
    group, size = [], 0
    for value in column:
        group.append(value.as_py())
        size += len(group[-1] or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def append_column(df: DataFrame, source: str, name: str, kind: str, make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Append the column ``name``; a task calls ``make()`` once and what that
    returns for every group of ``source`` values.  A column of that name is
    replaced."""
    df = df.drop(name)
    at, to = df.columns.index(source), pa.string() if kind == "string" else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            start = 0
            for group in groups(batch.column(at)):
                part = batch.slice(start, len(group))
                start += len(group)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(convert(group), to)], [*part.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(name, T.StringType() if kind == "string" else T.BinaryType())]))


def append_columns(df: DataFrame, inputs: list[str], added: str, convert: Callable[..., dict]) -> DataFrame:
    """Append the columns of the schema ``added``, which ``convert`` makes from
    a row's ``inputs``; the first input is the long one.  Columns of those names
    are replaced."""
    fields = T.StructType.fromDDL(added)
    df = df.drop(*(set(fields.names) - set(inputs)))
    kept = [f for f in df.schema if f.name not in fields.names]
    schema, arrow = T.StructType([*kept, *fields]), to_arrow_schema(fields)
    at = [df.columns.index(name) for name in inputs]
    kept = [df.columns.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in groups(batch.column(at[0])):
                part = batch.slice(start, len(texts))
                start += len(texts)
                rows = zip(texts, *(part.column(i).to_pylist() for i in at[1:]))
                new = pa.RecordBatch.from_pylist([convert(*row) for row in rows], arrow)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *new.columns], schema.names)

    return df.mapInArrow(run, schema)
