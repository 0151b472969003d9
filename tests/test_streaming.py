"""Tests for streaming loads under crashes, out-of-order data and varying micro-batch boundaries."""

import os
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from martwright import Export, Warehouse
from martwright.model.feeds import COMPANY, FEEDS, STAGED_ROWS
from martwright.streaming import sink
from martwright.streaming.inbox import build_inbox_writer, read_staged_stream
from martwright.streaming.members import (
    CUSTOMER_SURNAMES_STREAM,
    LATE_PRODUCT_ROWS,
    PRODUCT_VERSIONS_STREAM,
)
from martwright.streaming.monitors import (
    ORDER_COLLISIONS_STREAM,
    DELIVERY_QUALITY_STREAM,
)
from martwright.streaming.orders import (
    DAILY_SALES_STREAM,
    REJECTED_ORDER_ROWS,
    build_order_facts_stream,
)
from martwright.streaming.replay import run_available_now
from tests.support.expected import expected_rows
from tests.support.odd_export import build_csv_text
from tests.support.spark import (
    assert_same_rows,
    measured,
    create_table_df,
    collect_sorted_tuples,
)


def assert_target_matches_expected(warehouse, load, job_name, export_dir):
    assert_same_rows(
        warehouse[load.target].toArrow().to_pylist(),
        expected_rows(job_name, export_dir),
    )


@pytest.mark.parametrize(
    ("load", "job_name", "feeds"),
    [
        (CUSTOMER_SURNAMES_STREAM, "stream_customers_scd1", "feed = 'individual'"),
        (DAILY_SALES_STREAM, "stream_daily_sales", "true"),
        (ORDER_COLLISIONS_STREAM, "stream_order_number_clashes", "true"),
    ],
)
def test_handles_out_of_order_and_duplicate_rows(
    warehouse, odd_export, load, job_name, feeds
):
    spark = warehouse.spark
    rows = Export(spark, odd_export)[STAGED_ROWS].filter(feeds).toArrow().to_pylist()
    random.Random(5).shuffle(rows)
    for batch_id, batch_rows in enumerate(
        [rows[0::3], rows[1::3] + rows[:90], [], rows[2::3]]
    ):
        batch_df = create_table_df(spark, STAGED_ROWS, batch_rows)
        load.apply(warehouse, batch_df.select(*load.columns), batch_id)
    assert_target_matches_expected(warehouse, load, job_name, odd_export)


def test_detects_all_collisions_when_one_feed_is_years_ahead(warehouse, odd_export):
    staged_df = Export(warehouse.spark, odd_export)[STAGED_ROWS].select(
        *ORDER_COLLISIONS_STREAM.columns
    )
    for feed in FEEDS:
        ORDER_COLLISIONS_STREAM.apply(
            warehouse, staged_df.filter(f"feed = '{feed.name}'"), feed.rank
        )
    assert_target_matches_expected(
        warehouse, ORDER_COLLISIONS_STREAM, "stream_order_number_clashes", odd_export
    )


def test_late_arriving_data_does_not_rewrite_product_history(warehouse):
    load = PRODUCT_VERSIONS_STREAM
    for batch_id, month in enumerate([2, 1]):
        row = {
            "productcode": "P",
            "price_each": str(month),
            "refresh_dt": datetime(2025, month, 1),
        }
        batch_df = create_table_df(warehouse.spark, STAGED_ROWS, [row]).select(
            *load.columns
        )
        load.apply(warehouse, batch_df, batch_id)
    assert collect_sorted_tuples(warehouse[load.target], "price_each", "is_active") == [
        (2, "Y")
    ]
    late_rows = collect_sorted_tuples(
        warehouse[LATE_PRODUCT_ROWS], "price_each", "refresh_dt", "active_since"
    )
    assert late_rows == [("1", datetime(2025, 1, 1), datetime(2025, 2, 1))]


def land_and_process_rows(warehouse, load, landing_dir, rows):
    """Append company rows to the landing directory and run the stream on all available data."""
    for feed in FEEDS:
        (landing_dir / feed.name).mkdir(parents=True, exist_ok=True)
    company_df = create_table_df(warehouse.spark, COMPANY.table, rows).coalesce(1)
    company_df.write.mode("append").parquet(str(landing_dir / COMPANY.name))
    run_available_now(
        load.writer(warehouse, read_staged_stream(warehouse.spark, str(landing_dir)))
    )


def make_order_rows(day, order_numbers):
    sale = {"quantityordered": "1", "orderdate": "2026-03-01", "price_each": str(day)}
    sale["refresh_dt"] = datetime(2026, 3, day)
    return [
        sale | {"ordernumber": str(n), "productcode": f"P{n % 20}"}
        for n in order_numbers
    ]


@pytest.mark.parametrize(
    "load",
    [build_order_facts_stream(), PRODUCT_VERSIONS_STREAM],
    ids=lambda load: load.name,
)
def test_batch_io_does_not_grow_with_history(warehouse, tmp_path, load):
    io_per_batch = []
    for day in range(1, 11):
        with measured(warehouse.spark) as metrics:
            land_and_process_rows(
                warehouse,
                load,
                tmp_path,
                make_order_rows(day, range(20 * day, 20 * day + 20)),
            )
        io_per_batch.append((metrics["read"], metrics["written"]))
    assert warehouse[load.target].count() == 200
    assert set(io_per_batch[1:]) == {io_per_batch[1]}


def test_writes_one_fact_per_order_and_quarantines_invalid_rows_despite_crash(
    warehouse, tmp_path
):
    class CrashingWarehouse(Warehouse):
        def commit(self, *args):
            super().commit(*args)
            raise OSError("A crash made up for the test")

    load = build_order_facts_stream()
    crashing_warehouse = CrashingWarehouse(warehouse.spark, warehouse.root.location)
    invalid_date_row = make_order_rows(1, [3])[0] | {"orderdate": "soon"}
    with pytest.raises(StreamingQueryException):
        land_and_process_rows(
            crashing_warehouse,
            load,
            tmp_path,
            [*make_order_rows(1, [1, 1, 2]), invalid_date_row],
        )
    land_and_process_rows(warehouse, load, tmp_path, make_order_rows(2, [2, 3]))

    assert collect_sorted_tuples(warehouse[load.target], "ordernumber") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_tuples(
        warehouse[REJECTED_ORDER_ROWS], "ordernumber", "orderdate"
    ) == [("3", "soon")]


def test_stream_periodically_compacts_small_folders(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_BETWEEN_COMPACTIONS", 2)
    load = build_order_facts_stream()
    for day in (1, 2):
        land_and_process_rows(warehouse, load, tmp_path, make_order_rows(day, [day]))
    assert len(warehouse.state(load.target).folders) == 1
    assert warehouse[load.target].count() == 2


def test_files_are_ingested_exactly_once_even_with_old_mtime(warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "empty.csv").touch()
    (inbox / "_hidden.csv").write_text("header")
    for order_number, year in (("1", 2025), ("2", 2020)):
        (inbox / f"{order_number}.csv").write_text(
            build_csv_text(COMPANY, [{"ordernumber": order_number}])
        )
        os.utime(inbox / f"{order_number}.csv", (0, datetime(year, 1, 1).timestamp()))
        run_available_now(build_inbox_writer(warehouse, COMPANY, str(inbox)))

    assert collect_sorted_tuples(warehouse[COMPANY.table], "ordernumber") == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_tuples(warehouse[COMPANY.file_log], "outcome") == [
        ("ERROR",),
        *[("SUCCESS",)] * 3,
    ]


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_failed_batch_is_counted_exactly_once_after_restart(
    warehouse, tmp_path, crash_after_commit
):
    class CrashingWarehouse(Warehouse):
        def commit(self, *args):
            if crash_after_commit:
                super().commit(*args)
            raise OSError("A crash made up for the test")

    spark = warehouse.spark
    root = warehouse.root.location
    load = DELIVERY_QUALITY_STREAM
    for feed in FEEDS:
        rows = [{"refresh_dt": datetime(2025, 1, 1)}] * (3 if feed is COMPANY else 0)
        create_table_df(spark, feed.table, rows).write.parquet(
            str(tmp_path / feed.name)
        )

    with pytest.raises(StreamingQueryException):
        run_available_now(
            load.writer(
                CrashingWarehouse(spark, root), read_staged_stream(spark, str(tmp_path))
            )
        )
    restarted_warehouse = Warehouse(spark, root)
    run_available_now(
        load.writer(restarted_warehouse, read_staged_stream(spark, str(tmp_path)))
    )

    assert collect_sorted_tuples(
        restarted_warehouse[load.target], "feed", "row_count"
    ) == [("company", 3)]
