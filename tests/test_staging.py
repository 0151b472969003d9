"""Tests for CSV directory ingestion and staging table maintenance."""

import os
from datetime import UTC, datetime

import pytest

from martwright import Export
from martwright.model.feeds import COMPANY, STAGED_ROWS
from martwright.sources.tables import file_log
from martwright.staging.rows import split_valid_invalid
from tests.support.odd_export import build_csv_text
from tests.support.spark import collect_sorted_tuples

MONDAY, TUESDAY, NOW = (datetime(2025, 3, day) for day in (3, 4, 10))
DISPLAY_COLUMNS = ("ordernumber", "price_each", "status", "refresh_dt")


@pytest.fixture
def inbox(tmp_path):
    """Create an inbox with one malformed file and two valid files named in reverse mtime order."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    monday_rows = [
        {"ordernumber": number, "price_each": "10.0", "status": "Open"}
        for number in "12"
    ]
    tuesday_rows = [
        {"ordernumber": number, "price_each": "10.00", "status": "Sent"}
        for number in "23"
    ]
    malformed_csv = build_csv_text(COMPANY, [{"ordernumber": "4"}]) + "too,short\n"
    for name, text, mtime in [
        ("z.csv", build_csv_text(COMPANY, monday_rows), MONDAY),
        ("a.csv", build_csv_text(COMPANY, tuesday_rows), TUESDAY),
        ("broken.csv", malformed_csv, MONDAY),
    ]:
        (inbox_dir / name).write_text(text)
        os.utime(inbox_dir / name, (0, mtime.replace(tzinfo=UTC).timestamp()))
    return str(inbox_dir)


def test_split_valid_invalid_preserves_all_input_rows(spark, odd_export):
    staged_df = Export(spark, odd_export)[STAGED_ROWS]
    valid_df, invalid_df = split_valid_invalid(staged_df)
    assert collect_sorted_tuples(
        valid_df.unionByName(invalid_df.drop("faults"))
    ) == collect_sorted_tuples(staged_df)
    assert invalid_df.filter("size(faults) = 0").isEmpty()
