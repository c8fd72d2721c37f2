"""Nesting, pivoting and joining newest rows as general operators, on made-up rows."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from joinlens.operators import collapse_max, conditional_pivot, join_latest, nest_details, unnest_details
from joinlens.plans.common import write_table
from joinlens.sources.tables import read_table
from joinlens.streaming.sources import replica_stream
from tests.fixtures import GOLDEN, write_tables

ROWS = [("a", 3, "x", "in"), ("a", 1, "z", "out"), ("a", 2, "y", "in"), ("b", 5, None, None), (None, 7, "n", "in")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "k string, at int, name string, kind string")


def test_nesting_and_back(rows):
    nested = nest_details(rows, ["k"], ["name", "at"], ["at"])
    assert {r.k: (r.n, [tuple(d) for d in r.details]) for r in nested.collect()} == {
        "a": (3, [("z", 1), ("y", 2), ("x", 3)]), "b": (1, [(None, 5)]), None: (1, [("n", 7)]),
    }
    flat = unnest_details(nested, "details", field_names={"at": "time", "name": "name"}, before=["k"], after=["n"])
    assert flat.columns == ["k", "position", "time", "name", "n"]
    assert sorted(map(tuple, flat.where("k = 'a'").collect())) == [("a", 1, 1, "z", 3), ("a", 2, 2, "y", 3), ("a", 3, 3, "x", 3)]


def test_pivot_takes_each_cell_on_its_own(rows):
    cells = conditional_pivot(rows, ["k"], {"in_": F.col("kind") == "in", "rest_": F.col("kind") != "in"}, {"at": "at", "name": "name"})
    assert {tuple(r) for r in cells.collect()} == {("a", 3, "y", 1, "z"), ("b", None, None, None, None), (None, 7, "n", None, None)}
    assert {tuple(r) for r in collapse_max(rows, ["k"], ["name", "at"]).collect()} == {("a", "z", 3), ("b", None, 5), (None, "n", 7)}


def test_newest_row_is_joined_once(spark, rows):
    left = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "id string")
    got = join_latest(left, rows, "id", "k", ["at"], ["at", "name"]).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 3, "x"), ("a", 3, "x"), ("c", None, None), (None, None, None)]


def test_versions_are_kept(spark, rows, tmp_path):
    first = write_table(rows, str(tmp_path / "t"))
    second = write_table(first.where("at > 2"), str(tmp_path / "t"))
    assert (first.count(), second.count(), len(os.listdir(tmp_path / "t"))) == (5, 3, 2)


def test_a_table_stored_twice_is_refused(spark, tmp_path):
    source = write_tables(spark, str(tmp_path), GOLDEN)
    assert read_table(spark, source, "refund").count() == 3
    shutil.copytree(tmp_path / "refund.parquet", tmp_path / "refund")
    for read in (read_table, replica_stream):
        with pytest.raises(ValueError, match="stored twice"):
            read(spark, source, "refund")
