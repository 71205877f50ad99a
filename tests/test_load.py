"""Test the full load on a small set of rows with known outcomes."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from cartlake import Field, LoadSettings, load
from tests.helpers import digest, rows_of

RUN_TIMESTAMP = datetime(2024, 2, 1)
LATER_RUN_TIMESTAMP = RUN_TIMESTAMP + timedelta(hours=1)
SMALL_BATCH_SETTINGS = LoadSettings(batch_size=10)

# Seven raw column values, followed by the expected outcome with a batch size of 10.
KNOWN_ROWS = [
    ("1", " S1 ", " toys ", "9.99", "2", " abandoned ", "2024-01-01 10:00:00", "clean"),
    ("2", "S2", "Books", "5", "1", "ABANDONED", "2024-01-01T10:00:00", "duplicate"),
    ("3", "S3", "Books", "0", "0", "Completed", "2024-01-01 10:00:00", "clean"),
    (
        "oops",
        None,
        "Books",
        "-1",
        "1",
        "ABANDONED",
        "2024-01-02",
        "schema_dtype_mismatch",
    ),
    (
        "5",
        "   ",
        "Books",
        "-1",
        "1",
        "ABANDONED",
        "2024-01-03",
        "missing_required_identifier",
    ),
    (
        "6",
        "S6",
        "Books",
        "-0.01",
        "1",
        "ABANDONED",
        "2024-01-04",
        "negative_numeric_value",
    ),
    ("7", "S7", None, None, "3.0", "abandoned", "01/05/2024", "clean"),
    ("8", "S8", "Books", "1", "1", "ABANDONED", "", "schema_dtype_mismatch"),
    ("9", "S9", "Books", "1", "1", "ABANDONED", None, "missing_required_identifier"),
    ("10", "S10", "Books", "1", "1", None, "2024-01-06", "clean"),
    ("11", "S1", "TOYS", "9.99", "2", "ABANDONED", "2024-01-01 10:00:00", "clean"),
    ("12", "S12", "Books", "1", None, "ABANDONED", "2024-01-07", "clean"),
    (
        "13",
        "S13",
        "Books",
        "NaN",
        "1",
        "ABANDONED",
        "2024-01-08",
        "schema_dtype_mismatch",
    ),
    (
        "14",
        "S14",
        "Books",
        "1",
        "2.5",
        "ABANDONED",
        "2024-01-09",
        "schema_dtype_mismatch",
    ),
]


@pytest.mark.parametrize("name", ["", "a.b", "_raw", "batch_id"])
def test_rejects_invalid_column_names(name):
    with pytest.raises(ValueError, match="Rename"):
        Field(name)


@pytest.mark.parametrize(
    "wrong",
    [
        {"batch_size": 0},
        {"dedup_scope": "day"},
        {"quarantine_format": "xml"},
        {"group_by": ()},
        {"row_id": "order_id"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        LoadSettings(**wrong)
