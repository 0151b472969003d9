"""End-to-end CLI tests, from an empty directory to a validated star schema."""

from datetime import datetime
from decimal import Decimal

from martwright import Warehouse
from martwright.catalog import JOBS
from martwright.cli import main
from martwright.model.feeds import FEEDS, INDIVIDUAL
from martwright.quality.registry import CHECK_REGISTRY
from martwright.star.facts import build_fact_view
from martwright.star.summary import SALES_SUMMARY
from martwright.streaming.members import CUSTOMER_SURNAMES
from tests.support.odd_export import build_csv_text
from tests.support.spark import create_table_df, collect_sorted_tuples

# Synthetic sales record.
SALE = dict.fromkeys(INDIVIDUAL.fields, "x") | {
    "quantityordered": "3",
    "price_each": "10",
    "cogs_each": "6",
    "orderdate": "2027-05-06",
    "discount_rate": "10",
}


def test_loads_two_deliveries_from_inbox_into_star_schema(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    inbox = tmp_path / "inbox" / "individual"
    calendar_args = ["--calendar", "2027-01-01", "2027-12-31"]
    inbox.mkdir(parents=True)
    (inbox / "first.csv").write_text(build_csv_text(INDIVIDUAL, [SALE]))

    def collect_facts():
        view = build_fact_view(
            Warehouse(spark, root), "order_period", "cust_last_name", "net_amount"
        )
        return collect_sorted_tuples(view)

    assert main(["run", root, str(inbox.parent), *calendar_args]) == 0
    assert collect_facts() == [("2027_Q2", "x", Decimal("27.00"))]

    correction = SALE | {"price_each": "20", "customer_surname": "y"}
    (inbox / "second.csv").write_text(build_csv_text(INDIVIDUAL, [correction]))
    assert main(["watch", root, str(inbox.parent)]) == 0
    assert main(["load", root, "all", "--strict", "--enforce", *calendar_args]) == 0
    assert collect_facts() == [("2027_Q2", "y", Decimal("54.00"))]

    assert main(["check", root, "--constraints"]) == 0
    assert (
        collect_sorted_tuples(Warehouse(spark, root)[CHECK_REGISTRY], "run_status")
        == [("Completed",)] * 9
    )
    assert collect_sorted_tuples(
        JOBS["payment_mix"](spark, root), "order_year", "order_count"
    ) == [(2027, 1)]
    published_path = str(tmp_path / "published")
    assert (
        main(["publish", root, published_path])
        == main(["summarise", published_path])
        == 0
    )
    assert collect_sorted_tuples(
        Warehouse(spark, published_path)[SALES_SUMMARY], "net_amount"
    ) == [(Decimal("54.00"),)]
    main(["extract", root, "2027_Q2", str(tmp_path / "extract")])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "extract")), "line_no"
    ) == [(1,)]
    capsys.readouterr()
    main(["show", root, "load_log", "--where", "rows_updated > 0"])
    assert "fct_orders_load" in capsys.readouterr().out


def test_failures_return_nonzero_exit_code(spark, tmp_path, odd_export):
    root = str(tmp_path / "warehouse")
    (tmp_path / "short.csv").write_text("header\ntoo,short\n")
    assert main(["adopt", root, odd_export]) == 0
    assert main(["setup", root, "star"]) == 0
    assert main(["repair", root]) == 0
    assert main(["tidy", root, "ce_customers"]) == 0
    assert main(["quarantine", root]) == 0
    assert main(["validate", "company", str(tmp_path / "short.csv")]) == 1
    assert main(["load-files", root, "company", str(tmp_path / "short.csv")]) == 1
    assert main(["load", root, "ce_discounts", "--strict", "--keep-going"]) == 1
    assert main(["check", root]) == 1


def test_deduplicate_is_idempotent_and_preserves_unnumbered_rows(warehouse, odd_export):
    root, row_counts = warehouse.root.location, []
    main(["adopt", root, odd_export])
    for _ in range(2):
        main(["deduplicate", root, "individual"])
        snapshot = warehouse.snapshot()
        row_counts.append(
            [
                snapshot[table].count()
                for table in (INDIVIDUAL.table, INDIVIDUAL.unnumbered)
            ]
        )
    assert row_counts[0] == row_counts[1] and all(row_counts[0])


def test_surname_stream_consumes_only_individual_feed(warehouse, tmp_path):
    for feed in FEEDS:
        row = {"customercode": feed.name, "refresh_dt": datetime(2025, 1, 1)}
        create_table_df(warehouse.spark, feed.table, [row]).write.parquet(
            str(tmp_path / feed.name)
        )
    main(["stream", warehouse.root.location, CUSTOMER_SURNAMES.name, str(tmp_path)])
    assert collect_sorted_tuples(
        warehouse.snapshot()[CUSTOMER_SURNAMES], "customercode"
    ) == [("individual",)]


def test_lists_jobs_and_writes_job_output(spark, tmp_path, odd_export, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    main(["job", "payment_mix", odd_export, "--output", str(tmp_path / "mix")])
    output_df = spark.read.parquet(str(tmp_path / "mix"))
    assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
        JOBS["payment_mix"](spark, odd_export)
    )
