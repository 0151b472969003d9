"""Tests for jobs with exact results, against reference SQL or brute-force implementations."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import JOBS
from martwright.model.entities import COUNTRIES, ENTITY_TABLES, PRODUCTS
from martwright.model.table import DEFAULT_TIMESTAMP, UNKNOWN_ID
from tests.support.expected import has_exact_result
from tests.support.odd_export import write_export, write_edge_case_export
from tests.support.plain_warehouse import ReferenceWarehouse
from tests.support.spark import CODEGEN_CONF

EXACT_JOBS = [name for name in JOBS if has_exact_result(name)]
# These jobs report zero counts or derive bounds from the data, so empty tables are an edge case.
JOBS_ON_EMPTY_TABLES = [
    "company_staging_load",
    "entity_layer_setup",
    "surrogate_key_assignment",
    "fact_partition_plan",
    "run_all_quality_checks",
    "check_foreign_keys",
    "check_nulls_and_lengths",
    "check_derived_fields",
    "star_sales_cube",
    "sales_by_geography",
    "daily_active_customers",
    "customer_rfm_scores",
    "stream_daily_sales",
]
# These jobs special-case the unknown member and must not assume that its row exists.
JOBS_WITHOUT_DEFAULT_ROWS = [
    "entity_layer_setup",
    "fct_orders_load",
    "check_foreign_keys",
    "check_orders_lost_before_fact",
    "sales_by_geography",
]


@pytest.fixture(scope="module")
def exports(data_dir, odd_export, tmp_path_factory):
    return {
        "odd": odd_export,
        "own_payments": write_edge_case_export(
            tmp_path_factory.mktemp("paid"), own_payments=True
        ),
        "sample": str(data_dir / "sf0.001"),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
        "bare": write_edge_case_export(
            tmp_path_factory.mktemp("bare"), 1, [COUNTRIES, PRODUCTS]
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, exports):
    """Yield result futures for the selected cases, run concurrently as small jobs are mostly idle."""
    # The sample runs with codegen, as in production; the other exports use interpreted mode.
    codegen_session = spark.newSession()
    for setting in CODEGEN_CONF.items():
        codegen_session.conf.set(*setting)

    def run_job(export_name, job_name):
        session = codegen_session if export_name == "sample" else spark
        return JOBS[job_name](session, exports[export_name]).toArrow().to_pylist()

    selected_cases = [
        (item.callspec.params["export"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_job_returns_the_expected_rows"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def assert_statuses_match_outcomes(rows):
    status_patterns = {"SUCCESS": "SUCCESS", "ERROR": r"ERROR \w+: .+\. Details: .+"}
    assert all(
        re.fullmatch(status_patterns[row["outcome"]], row["status"]) for row in rows
    )


def assert_ids_are_preserved_or_new(rows, column, export_dir):
    if column.endswith("_surr_id"):
        assert all(
            (row[column] == UNKNOWN_ID) == (row["insert_dt"] == DEFAULT_TIMESTAMP)
            for row in rows
        )
        rows = [row for row in rows if row[column] != UNKNOWN_ID]
    new_ids = [row[column] for row in rows if not row.get(f"stored_{column}")]
    existing_ids = [
        row[column]
        for table in ENTITY_TABLES
        if table.id_column == column
        for row in ReferenceWarehouse(export_dir).rows(f"FROM {table.name}")
    ]
    assert all(
        row[column] == (row.get(f"stored_{column}") or row[column]) for row in rows
    )
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids, default=float("inf")) > max([0, *existing_ids])


def test_only_approximate_and_ml_jobs_lack_exact_results():
    packages = {
        JOBS[name].__module__.split(".")[1] for name in JOBS if name not in EXACT_JOBS
    }
    assert packages == {"estimates", "learning"}
