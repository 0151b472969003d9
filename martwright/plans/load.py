"""Table load definitions and row-level validation rules."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull

from martwright.functions.reading import has_parse_error
from martwright.model.feeds import STAGED_ROWS
from martwright.model.table import Table
from martwright.operators.changes import Changes
from martwright.plans.audit import BadDataError
from martwright.sources.tables import Tables

# SQLSTATE for a string that cannot be cast to the target type.
_SQLSTATE_INVALID_VALUE = "22018"


@dataclass(frozen=True)
class RowValidator:
    """Validates that staged rows have a non-null key and parseable values.

    Attributes:
        key: The column that must be non-null for a row to be loaded.
        values: The columns that must be either null or parseable.
        missing_key: How to handle a null key. 'allowed' treats it as expected, e.g. an order
            without a discount. 'rejected' rejects the row. 'fatal' also fails a strict load.
    """

    key: str
    values: tuple[str, ...]
    missing_key: Literal["allowed", "rejected", "fatal"] = "rejected"

    def usable(self, staged_df: DataFrame) -> DataFrame:
        """Return the rows with a non-null key and no parse errors."""
        return staged_df.filter(isnotnull(self.key) & ~has_parse_error(*self.values))

    def rejects(self) -> Column:
        """Return a predicate that matches rejected rows."""
        is_malformed = has_parse_error(*self.values)
        return (
            is_malformed
            if self.missing_key == "allowed"
            else is_malformed | isnull(self.key)
        )

    def enforce(self, staged_df: DataFrame) -> None:
        """Raise ``BadDataError`` for the first row that fails strict validation."""
        is_malformed = has_parse_error(*self.values)
        is_key_null = isnull(self.key)
        is_fatal = (
            is_malformed | is_key_null
            if self.missing_key == "fatal"
            else is_malformed & ~is_key_null
        )
        invalid_row = (
            staged_df.filter(is_fatal).select("feed", self.key, *self.values).first()
        )
        if invalid_row:
            message = "A staged value is missing or unreadable"
            raise BadDataError(
                _SQLSTATE_INVALID_VALUE, message, repr(invalid_row.asDict())
            )


@dataclass(frozen=True)
class Load:
    """Defines how a single target table is loaded.

    Attributes:
        target: The table to write to.
        sources: The other tables that the load reads.
        plan: Computes the changes from those tables and the load time, without writing.
        screen: Optional row validator. If set, ``plan`` receives only the valid staged rows,
            and the rejected rows overwrite the ``rejects`` table.
        kind: Distinguishes loads with the same target in the load log.
    """

    target: Table
    sources: tuple[Table, ...]
    plan: Callable[[Tables, datetime], Changes]
    screen: RowValidator | None = None
    kind: str = "load"

    @property
    def name(self) -> str:
        """The name under which the load is logged."""
        return f"{self.target.name}_{self.kind}"

    @cached_property
    def rejects(self) -> Table:
        """The table holding the staged rows rejected by the load's last run."""
        return Table(f"{self.target.name}_rejects", STAGED_ROWS.columns)
