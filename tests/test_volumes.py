"""Tests for the volume of data that loads read, shuffle and send through the driver."""

from datetime import date, datetime

import pytest

from martwright.model.entities import ORDERS
from martwright.model.feeds import COMPANY
from martwright.star.jobs import ORDERS_BY_PERIOD
from martwright.star.partitions import append_new_orders
from tests.support.odd_export import build_csv_text
from tests.support.spark import measured, create_table_df, collect_sorted_tuples

NOW = datetime(2026, 1, 2)
FILE_COUNT = 600


@pytest.fixture
def crowded_inbox(tmp_path):
    """Create an inbox with many subdirectories, each containing a single-order CSV file."""
    for order_number in map(str, range(FILE_COUNT)):
        (folder := tmp_path / "inbox" / order_number).mkdir(parents=True)
        (folder / "orders.csv").write_text(
            build_csv_text(COMPANY, [{"ordernumber": order_number}])
        )
    return tmp_path / "inbox"


def test_append_does_not_broadcast_existing_keys(spark, warehouse):
    rows = [
        {"order_id": month, "order_dt": date(2023, month, 1)} for month in (1, 5, 9)
    ]
    orders_df = create_table_df(spark, ORDERS, rows)
    append_new_orders(
        warehouse, ORDERS_BY_PERIOD, orders_df.filter("order_id < 9"), NOW
    )
    with measured(spark) as metrics:
        append_new_orders(warehouse, ORDERS_BY_PERIOD, orders_df, NOW)
    assert collect_sorted_tuples(warehouse[ORDERS_BY_PERIOD], "order_id") == [
        (1,),
        (5,),
        (9,),
    ]
    assert metrics["broadcasts"] == 0
