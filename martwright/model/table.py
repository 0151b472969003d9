"""Table definitions and the conventions shared by all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from typing import Self

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(28, 2)
TOTAL = DecimalType(38, 2)

# Sentinel values. The three spellings have different meanings and appear in stored data.
UNKNOWN_ID = -1
UNKNOWN = "n.a."  # the unknown member itself
MISSING = "n.a"  # a missing attribute of a known member
UNMATCHED = "N.A."  # the name used when an id lookup finds no match
DEFAULT_DATE = date(1900, 1, 1)
DEFAULT_TIMESTAMP = datetime(1900, 1, 1)
OPEN_END_TIMESTAMP = datetime(9999, 12, 31)

SOURCE_COLUMNS = {"source_system": TEXT, "source_entity": TEXT}
AUDIT_COLUMNS = {**SOURCE_COLUMNS, "insert_dt": TIMESTAMP, "update_dt": TIMESTAMP}
SCD2_COLUMNS = {"is_active": TEXT, "end_dt": TIMESTAMP}

# Default row values, looked up by column name with a fallback to column type.
_DEFAULT_BY_NAME = {
    "source_system": "MANUAL",
    "source_entity": "MANUAL",
    "is_active": "Y",
    "end_dt": OPEN_END_TIMESTAMP,
}
_DEFAULT_BY_TYPE = {
    TEXT: UNKNOWN,
    INT: UNKNOWN_ID,
    BIGINT: UNKNOWN_ID,
    DATE: DEFAULT_DATE,
    TIMESTAMP: DEFAULT_TIMESTAMP,
    PRICE: Decimal("0.00"),
    AMOUNT: Decimal("0.00"),
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Mapping of column names to data types, in storage order.
        id_column: Surrogate key column, populated by the warehouse on insert.
        natural_key: Columns that uniquely identify the rows inserted by a single load.
        partition_column: Column used to partition the table on disk.
        default_row: Row that represents the unknown member.
    """

    name: str
    columns: Mapping[str, DataType]
    id_column: str | None = None
    natural_key: tuple[str, ...] = ()
    partition_column: str | None = None
    default_row: Mapping[str, object] | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return build_schema(self.columns)

    @property
    def folder_column(self) -> str | None:
        """The physical partition column. SCD2 tables default to ``is_active``."""
        return self.partition_column or (
            "is_active" if "is_active" in self.columns else None
        )

    @property
    def key_column(self) -> str:
        """The first column, which foreign keys in other tables reference."""
        return next(iter(self.columns))

    @property
    def code_column(self) -> str:
        """The business key column that identifies a member in the source feeds."""
        return next(name for name in self.columns if name.endswith("_src_id"))

    def with_default_row(self, **overrides: object) -> Self:
        """Return a copy of this table with the standard default row, applying ``overrides``."""
        row = {
            name: _DEFAULT_BY_NAME.get(name, _DEFAULT_BY_TYPE[data_type])
            for name, data_type in self.columns.items()
        }
        return replace(self, default_row=row | overrides)


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a Spark schema from a mapping of column names to data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def define_member_table(
    name: str,
    id_column: str,
    code_column: str,
    attributes: Mapping[str, DataType],
    natural_key: tuple[str, ...] = (),
    versioned: bool = False,
) -> Table:
    """Define an entity or dimension: surrogate key, business key, attributes and audit columns."""
    columns = {id_column: BIGINT, code_column: TEXT, **attributes, **AUDIT_COLUMNS}
    if versioned:
        columns |= SCD2_COLUMNS
    return Table(name, columns, id_column, natural_key or (code_column,))
