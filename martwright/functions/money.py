"""Order amount expressions, using exact decimals wide enough for any price, quantity and rate."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def gross_amount() -> Column:
    """Return ``price_each * quantity``, which is negative for returned orders."""
    return expr("CAST(price_each * quantity AS decimal(28,2))")


def cost_amount() -> Column:
    """Return ``cost_each * quantity``."""
    return expr("CAST(cost_each * quantity AS decimal(28,2))")


def net_amount() -> Column:
    """Return the gross amount less ``discount_rate`` percent, rounded once, half away from zero."""
    discount_factor_sql = "(100 - CAST(discount_rate AS decimal(10,0))) * 0.01BD"
    return expr(
        f"CAST(price_each * quantity * ({discount_factor_sql}) AS decimal(28,2))"
    )


def derived_amount_columns() -> dict[str, Column]:
    """Return the fact table's derived amount columns, for use with ``withColumns``."""
    return {"gross_amount": gross_amount(), "net_amount": net_amount()}
