from __future__ import annotations

import os
import unicodedata

import pytest

from keyflow.operators import sorting
from tests.oracle import duck


def brute_value(line: str):
    """Sequential reference of the integer line rule."""
    if not line:
        return None
    body = line[1:] if line[0] in "+-" else line
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    v = int("".join(str(unicodedata.digit(c)) for c in body))
    v = -v if line[0] == "-" else v
    return v if -2 ** 31 <= v <= 2 ** 31 - 1 else None


@pytest.fixture(scope="module")
def lines(sf001):
    return duck(sf001, "SELECT file_name, line_no, line FROM number_lines")


def _check_positions(rows, value_key="value"):
    ordered = sorted(rows, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(rows) + 1))
    vals = [r[value_key] for r in ordered]
    assert vals == sorted(vals)


def test_positions_with_one_hot_value(spark):
    # One value takes most rows: ranges still split it and positions stay exact.
    data = [(i, 0 if i % 3 else i) for i in range(3000)] + [(3000 + i, -5) for i in range(10)]
    df = spark.createDataFrame(data, "id long, value int")
    rows = sorting.with_positions(df, "value", ["id"], buckets=8).collect()
    _check_positions(rows)


def test_empty_input_gives_empty_output(spark):
    empty = spark.createDataFrame([], "file_name string, line_no int, value int")
    assert sorting.with_positions(empty, "value", ["file_name", "line_no"]).count() == 0
