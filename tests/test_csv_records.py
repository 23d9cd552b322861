"""Parallel reading of CSV files whose quoted fields hold line breaks, against Python's own reader."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T
from dispatchlens.sources.raw import read_csv_text

NAMES = ("key", "comment", "extra")
SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in NAMES])
COMMENTS = ("plain", "a,b", 'say "so"', "one\ntwo\n\nthree", "cr\r\nlf", " spaced ", "", '"', "\n", "ü" * 200, "long" + "\nline" * 900)


@pytest.fixture
def small_blocks(spark):
    """Blocks of 2,000 bytes, so that one file is read by many tasks and records run over several blocks."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write_csv(path, rows, ending: str, names=NAMES) -> None:
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=ending)
        writer.writerow(names)
        writer.writerows(rows)


def test_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    write_csv(tmp_path / "t.csv" / "a.csv", [("1", "x", "y")] * 9, "\n")
    write_csv(tmp_path / "t.csv" / "b.csv", [("x", "2", "y")], "\n", names=("comment", "key", "extra"))
    with pytest.raises(Exception, match="another header"):
        read_csv_text(spark, str(tmp_path / "t.csv"), SCHEMA).collect()


def test_a_file_without_rows(spark, tmp_path):
    write_csv(tmp_path / "t.csv", [], "\n")
    assert read_csv_text(spark, str(tmp_path / "t.csv"), SCHEMA).count() == 0
