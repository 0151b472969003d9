"""Persistent registry of data quality checks and the time each last passed."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.model.entities import ENTITY_FOREIGN_KEYS, ENTITY_TABLES
from martwright.model.feeds import STAGED_ROWS, STAGING_TABLES
from martwright.model.star import STAR_FOREIGN_KEYS, STAR_TABLES
from martwright.model.table import BIGINT, MISSING, TEXT, TIMESTAMP, Table
from martwright.plans.audit import failure_logged
from martwright.session import run_concurrently
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CHECK_REGISTRY = Table(
    "data_quality_checks",
    {
        "check_id": TEXT,
        "check_title": TEXT,
        "check_purpose": TEXT,
        "discrepancies": BIGINT,
        "run_status": TEXT,
        "last_executed": TIMESTAMP,
        "outcome": TEXT,
        "check_sql": TEXT,
    },
)

_QUERYABLE_TABLES = {
    t.name: t for t in (STAGED_ROWS, *STAGING_TABLES, *ENTITY_TABLES, *STAR_TABLES)
}


@dataclass(frozen=True)
class Check:
    """A data quality check that can be registered.

    Its discrepancy count is the ``faults`` SQL expression summed over the output of ``report``.
    """

    check_id: str
    title: str
    purpose: str
    report: Callable[[Tables], DataFrame]
    faults: str
    sql: str | None = None

    def discrepancies(self, tables: Tables) -> int:
        """Run the check and return its discrepancy count."""
        return (
            self.report(tables)
            .selectExpr(f"coalesce(sum({self.faults}), 0)")
            .first()[0]
        )


def sql_check(check_id: str, sql: str, title: str = "", purpose: str = "") -> Check:
    """Create a SQL-only check whose full definition is stored in its registry row.

    ``sql`` selects the invalid rows. It may reference any staging, entity or star schema table,
    as well as the ``staged_rows`` view.
    """

    def run_query(tables: Tables) -> DataFrame:
        table_names = sorted(_QUERYABLE_TABLES.keys() & re.findall(r"\w+", sql.lower()))
        if not table_names:
            raise LookupError(
                f"The query of {check_id} names no table of the warehouse"
            )
        dfs_by_name = {name: tables[_QUERYABLE_TABLES[name]] for name in table_names}
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in table_names
        )
        query = sql.rstrip("; \n").replace("{", "{{").replace("}", "}}")
        return dfs_by_name[table_names[0]].sparkSession.sql(
            f"WITH {ctes} SELECT * FROM ({query}\n)", **dfs_by_name
        )

    return Check(check_id, title or check_id, purpose, run_query, "1", sql)


STANDARD_CHECKS = ()

TRANSFER_CHECKS = (
    sql_check(
        "PAYMENT_TRANSFER",
        f"""SELECT ordernumber, coalesce(payment_code, '{MISSING}') AS payment_code
        FROM staged_rows WHERE ordernumber IS NOT NULL
        EXCEPT
        SELECT orders_src_id, payments_src_id FROM ce_payments JOIN ce_orders USING (order_id)""",
        "Payment Transfer Check",
        "Every staged payment is stored with its order.",
    ),
    sql_check(
        "FACT_TRANSFER",
        """SELECT ordernumber FROM staged_rows WHERE ordernumber IS NOT NULL
        EXCEPT SELECT orders_src_id FROM fct_orders""",
        "Fact Transfer Check",
        "Every staged order number has a fact.",
    ),
    sql_check(
        "FACT_ORIGIN",
        "SELECT * FROM fct_orders ANTI JOIN ce_orders USING (orders_src_id)",
        "Fact Origin Check",
        "Every fact stems from a stored order.",
    ),
)

# Scheduled runs also check for rows that the load rules filter out.
SCHEDULED_CHECKS = (
    *STANDARD_CHECKS,
    *TRANSFER_CHECKS,
)

# Constraints that a database would enforce on every write. These run only if registered.
CONSTRAINT_CHECKS = ()
ALL_CHECKS = SCHEDULED_CHECKS + CONSTRAINT_CHECKS


def register_checks(
    warehouse: Warehouse,
    registered_at: datetime,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> None:
    """Add any unregistered checks to the registry with status 'Pending'."""
    registered_ids = {row["check_id"] for row in _read_registry(warehouse)}
    new_rows = [
        {
            "check_id": check.check_id,
            "check_title": check.title,
            "check_purpose": check.purpose,
            "discrepancies": None,
            "run_status": "Pending",
            "last_executed": registered_at,
            "outcome": None,
            "check_sql": check.sql,
        }
        for check in checks
        if check.check_id not in registered_ids
    ]
    if new_rows:
        draft = warehouse.with_fixed_rows(warehouse.unchanged(CHECK_REGISTRY), new_rows)
        warehouse.commit("register_checks", [draft], registered_at)


def run_registered_checks(
    warehouse: Warehouse, executed_at: datetime, checks: Sequence[Check] = ()
) -> DataFrame:
    """Run all registered checks and return the updated registry.

    Each check is resolved from its stored SQL, ``checks`` or the built-in checks, in that order.
    Its discrepancy count and ``outcome`` are recorded, and a failure does not stop other checks.
    Only checks that pass are marked 'Completed' and have ``last_executed`` updated. A check that
    is unknown or cannot run gets the outcome 'error' and an error row in the load log.
    """
    checks_by_id = {check.check_id: check for check in (*ALL_CHECKS, *checks)}

    def run_check(row: dict) -> dict:
        check_id, sql = row["check_id"], row["check_sql"]
        with failure_logged(
            warehouse, f"check_{check_id}", CHECK_REGISTRY, executed_at, reraise=False
        ):
            if not sql and check_id not in checks_by_id:
                raise LookupError(
                    f"The registry lists {check_id}, which has neither code nor SQL"
                )
            check = sql_check(check_id, sql) if sql else checks_by_id[check_id]
            if discrepancy_count := check.discrepancies(warehouse):
                logger.warning(
                    "Check %s found %d discrepancies", check_id, discrepancy_count
                )
                return row | {"discrepancies": discrepancy_count, "outcome": "failed"}
            completion_fields = {
                "run_status": "Completed",
                "last_executed": executed_at,
            }
            return row | {"discrepancies": 0, "outcome": "passed", **completion_fields}
        return row | {"discrepancies": None, "outcome": "error"}

    if registry_rows := _read_registry(warehouse):
        results = run_concurrently(
            warehouse.spark, *(partial(run_check, row) for row in registry_rows)
        )
        draft = warehouse.with_fixed_rows(warehouse.emptied(CHECK_REGISTRY), results)
        warehouse.commit(
            "run_checks",
            [replace(draft, inserted=0, updated=len(results))],
            executed_at,
        )
    return warehouse[CHECK_REGISTRY]


def has_failed_checks(registry_df: DataFrame) -> bool:
    """Return whether any check found a discrepancy in its last run or has no result."""
    return not registry_df.filter("discrepancies IS DISTINCT FROM 0").isEmpty()


def _read_registry(warehouse: Warehouse) -> list[dict]:
    """Collect the registry to the driver as one dict per check."""
    return [row.asDict() for row in warehouse[CHECK_REGISTRY].collect()]
