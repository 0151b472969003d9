"""Audit logging for failed loads."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import expr

from martwright.model.table import Table
from martwright.sources.load_log import SUCCESS, LogEntry
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The status of a failed load: SQLSTATE code, message, detail.
ERROR_STATUS_FORMAT = "ERROR %s: %s. Details: %s"
_SQLSTATE_INTERNAL_ERROR = "XX000"


class BadDataError(Exception):
    """Raised when a load rejects its input."""

    def __init__(self, code: str, message: str, detail: str):
        super().__init__(f"{message}\n{detail}")
        self.code = code


def format_error_status(error: Exception) -> str:
    """Format an exception as a single-line status using ``ERROR_STATUS_FORMAT``."""
    sql_state = None
    if isinstance(error, BadDataError):
        sql_state = error.code
    elif isinstance(error, PySparkException):
        sql_state = error.getSqlState()
    message, _, rest = str(error).strip().partition("\n")
    detail = " ".join(rest.split()) or type(error).__name__
    return ERROR_STATUS_FORMAT % (
        sql_state or _SQLSTATE_INTERNAL_ERROR,
        message.rstrip(".") or "Load failed",
        detail,
    )


def outcome_from_status() -> Column:
    """Map a log row's ``status`` to 'SUCCESS' or 'ERROR'."""
    return expr(f"if(status = '{SUCCESS}', '{SUCCESS}', 'ERROR')")


@contextmanager
def failure_logged(
    warehouse: Warehouse,
    proc_name: str,
    table: Table,
    load_time: datetime,
    reraise: bool = True,
) -> Iterator[None]:
    """Append an error row with zero insert and update counts to the load log if the block fails."""
    try:
        yield
    except Exception as error:
        status = format_error_status(error)
        logger.error("%s: %s", proc_name, status)
        row_count = warehouse.state(table).rows
        warehouse.log.append(
            LogEntry(proc_name, table.name, 0, 0, row_count, status, load_time), [], {}
        )
        if reraise:
            raise
