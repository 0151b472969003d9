"""Parse typed values from staged string columns.

A value is valid if, after trimming spaces, it matches its field's format exactly. Spark's own
casts are more lenient (they accept ``1e3`` or ``2024-1``), so each cast is guarded by a regex. The
parsers return null for null or malformed input and never raise. Rounding is half away from zero.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull

_INTEGER_PATTERN = "[+-]?+[0-9]++"
_DECIMAL_PATTERN = "[+-]?+[0-9]++(?:[.][0-9]++)?+"
_ISO_DATE_PATTERN = "(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"


def _read(name: str, pattern: str, sql_type: str) -> Column:
    return expr(
        rf"CASE WHEN {name} RLIKE r'\A *+{pattern} *+\z' THEN try_cast({name} AS {sql_type}) END"
    )


def read_int(name: str) -> Column:
    """Parse an optionally signed integer as ``int``."""
    return _read(name, _INTEGER_PATTERN, "int")


def read_price(name: str) -> Column:
    """Parse a number as ``decimal(10,2)``, rounding to cents."""
    return _read(name, _DECIMAL_PATTERN, "decimal(10,2)")


def read_percent(name: str) -> Column:
    """Parse a number as ``int``, rounding to a whole percent."""
    return _read(name, _DECIMAL_PATTERN, "decimal(10,0)").try_cast("int")


def read_date(name: str) -> Column:
    """Parse a valid yyyy-MM-dd date in the years 1900 to 9999."""
    return _read(name, _ISO_DATE_PATTERN, "date")


_FIELD_PARSERS = {
    "quantityordered": read_int,
    "price_each": read_price,
    "cogs_each": read_price,
    "total_sales": read_price,
    "orderdate": read_date,
    "qtr": read_int,
    "month": read_int,
    "year": read_int,
    "discount_rate": read_percent,
}

# Typed fields that are loaded into the entities; the others are only validated.
LOADED_TYPED_FIELDS = (
    "quantityordered",
    "price_each",
    "cogs_each",
    "orderdate",
    "discount_rate",
)


def parse_field(field: str) -> Column:
    """Parse a staged field into its target type."""
    return _FIELD_PARSERS[field](field)


def has_parse_error(*fields: str) -> Column:
    """Return true if any of the staged fields fails to parse. Null is not a parse error."""
    return reduce(
        or_, (isnotnull(field) & isnull(parse_field(field)) for field in fields)
    )
