"""Fixed timestamps for the trial jobs, which run on an export and must be deterministic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.dates import time_sql
from martwright.sources.load_log import LOAD_LOG
from martwright.sources.warehouse import Warehouse

EARLIER_LOAD_TIME = datetime(2024, 1, 1)
DAY_BEFORE = datetime(2026, 1, 1)
LOAD_TIME = datetime(2026, 1, 2)
DAY_AFTER = datetime(2026, 1, 3)


def get_run_and_rerun_log(warehouse: Warehouse) -> DataFrame:
    """Return the log rows for the run at ``LOAD_TIME`` (``run_no`` 1) and its rerun (2)."""
    return (
        warehouse[LOAD_LOG]
        .filter("table_name IS NOT NULL")
        .select(
            expr(f"if(logged_at = {time_sql(LOAD_TIME)}, 1, 2) AS run_no"),
            "table_name",
            "rows_inserted",
            "rows_updated",
            "rows_after",
            "status",
            "logged_at",
        )
    )
