"""One quoted CSV file read in many byte ranges equals Spark's read of the whole
file.  The rows are made up for the test."""

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from takedown.sources import csv_io, csv_ranges

SCHEMA = T.StructType().add("Row No", "long").add("Text", "string").add("Other", "string")


def write_file(rows, end="\n", header=True):
    folder = tempfile.mkdtemp(prefix="csv-ranges-")
    with open(os.path.join(folder, "one.csv"), "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerows([SCHEMA.names] * header + rows)
    return folder


def awkward_rows(n, seed):
    rng = random.Random(seed)
    pieces = ['"', "\n", ",", "word", " ", "é", "\n\n", '""', "x" * 40, "\r"]
    return [[i, "".join(rng.choices(pieces, k=rng.randint(0, 12))), rng.choice(["", "plain", 'a "b" c', "\n" * 30])] for i in range(n)]


@pytest.fixture
def small_ranges(spark):
    """Byte ranges of a few records each."""
    keys = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def whole_file(spark, path):
    return spark.read.schema(SCHEMA).options(header="true", multiLine="true", **csv_io.FIELD_OPTIONS).csv(path)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_ranges_equal_the_whole_file(spark, small_ranges, seed):
    path = write_file(awkward_rows(400, seed))
    ranges = csv_ranges.byte_ranges(csv_ranges.read_lines(spark, path))
    assert ranges.count() > 20 and 0 < ranges.where("opened").count()
    found = csv_ranges.read_quoted_csv(spark, path, SCHEMA, csv_io.FIELD_OPTIONS)
    assert found.select("seq").distinct().count() == 400
    assert sorted(r[1:] for r in found.collect()) == sorted(map(tuple, whole_file(spark, path).collect()))
    assert found.select("seq", "Row No").exceptAll(found.select("seq", "Row No")).isEmpty()


def test_a_field_over_many_ranges_and_other_line_ends(spark, small_ranges):
    rows = [[1, "a", "b"], [2, "line\n" * 3000, "after"], [3, "c", ""], [4, "\n" * 5000, "last"]]
    for end in ("\n", "\r\n"):
        found = csv_ranges.read_quoted_csv(spark, write_file(rows, end), SCHEMA, csv_io.FIELD_OPTIONS)
        assert sorted(r[1:3] for r in found.collect()) == [tuple(r[:2]) for r in rows]


def test_wrong_header_and_empty_file(spark):
    with pytest.raises(Exception, match="expected the CSV header"):
        csv_ranges.read_quoted_csv(spark, write_file([[1, "a", "b"]], header=False), SCHEMA, csv_io.FIELD_OPTIONS)
    assert csv_ranges.read_quoted_csv(spark, write_file([]), SCHEMA, csv_io.FIELD_OPTIONS).count() == 0
