"""Tests that the audit detects discrepancies in the plain report files and the daily job repairs only affected days."""

import shutil

import pytest
from pyspark.sql import functions as F
from rooftally.days import Day
from rooftally.operators.reconciling import find_discrepancies
from rooftally.plans import audit
from tests.support.jobs import get_shuffle_keys
from tests.support.tables import day, runs, values

SECOND = Day("aa", day(2))
THIRD = Day("aa", day(3))


def test_classifies_discrepancies_in_single_shuffle(spark):
    def create_df(*rows):
        return spark.createDataFrame(list(rows), "id int, a string, content string")

    matching_rows = [(0, "x", None), (None, None, None)]
    expected_df = create_df(
        *matching_rows,
        (1, "x", "y"),
        (3, "x", None),
        (4, "x", "y"),
        (5, "", "y"),
        (6, "x", "y")
    )
    duplicate_rows = [(2, "x", "y"), (4, "x", "y")] * 2
    stored_df = create_df(
        *matching_rows,
        *duplicate_rows,
        (3, None, "x"),
        (5, None, "y"),
        (6, "x", "y"),
        (6, "x", "z")
    )
    discrepancies_df = find_discrepancies(
        {"one": stored_df, "other": expected_df.withColumn("note", F.lit(1))},
        {"one": expected_df, "other": expected_df},
        ["id"],
    )

    assert len(get_shuffle_keys(discrepancies_df)) == 1
    expected_kinds = [
        "missing",
        "extra",
        "different",
        "repeated",
        "different",
        "different",
    ]
    assert values(discrepancies_df, "*") == [
        ("one", row_id, kind) for row_id, kind in enumerate(expected_kinds, 1)
    ]
