"""Build priced order facts and daily sales totals from incoming staged rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import BinaryType

from martwright.entities.members import get_current_versions, with_surrogate_id
from martwright.entities.sales import with_discount
from martwright.functions.dates import Calendar, with_order_period
from martwright.functions.money import gross_amount, net_amount
from martwright.functions.reading import parse_field
from martwright.functions.text import row_digest
from martwright.model.entities import CUSTOMERS, DISCOUNTS, PRODUCTS
from martwright.model.feeds import ALL_FIELDS, STAGED_ROWS
from martwright.model.star import partition_by_period
from martwright.model.table import (
    AMOUNT,
    BIGINT,
    DATE,
    INT,
    PRICE,
    TEXT,
    TIMESTAMP,
    TOTAL,
    UNKNOWN_ID,
    Table,
)
from martwright.operators.changes import Changes
from martwright.operators.frames import filter_sparse_rows, union_all
from martwright.operators.joins import lookup
from martwright.operators.picking import first_per_key
from martwright.session import run_concurrently
from martwright.sources.load_log import Draft
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.warehouse import Warehouse
from martwright.streaming.sink import StreamLoad, upsert_aggregates, record_seen_rows

LATE_AFTER_DAYS = 45

ORDER_FACTS = partition_by_period(
    Table(
        "live_order_facts",
        {
            "ordernumber": TEXT,
            "order_dt": DATE,
            "quantity": INT,
            "prod_id": BIGINT,
            "price_each": PRICE,
            "cust_id": BIGINT,
            "discount_id": BIGINT,
            "net_amount": AMOUNT,
        },
    )
)
DAILY_SALES = Table(
    "live_daily_sales",
    {
        "feed": TEXT,
        "order_dt": DATE,
        "order_rows": BIGINT,
        "units": BIGINT,
        "gross_amount": TOTAL,
        "late_rows": BIGINT,
    },
)
# Deduplication state: the staged rows already included in the daily totals.
COUNTED_ROWS = Table(
    "live_daily_sales_counted",
    {
        "feed": TEXT,
        "refresh_dt": TIMESTAMP,
        "digest": BinaryType(),
        "order_dt": DATE,
        "quantity": INT,
        "price_each": PRICE,
    },
)

_CODE_COLUMNS = ("productcode", "customercode", "discount_code")
_ORDER_INPUT_COLUMNS = (
    "feed_rank",
    "refresh_dt",
    "ordernumber",
    "orderdate",
    "quantityordered",
    *_CODE_COLUMNS,
)

# Staged rows that failed validation and cannot be loaded as facts.
REJECTED_ORDER_ROWS = Table(
    "live_order_facts_rejects",
    {name: STAGED_ROWS.columns[name] for name in _ORDER_INPUT_COLUMNS},
)


def build_order_facts_stream(calendar: Calendar | None = None) -> StreamLoad:
    """Build a streaming load that writes one fact per order number, from its earliest valid row.

    Rows missing an order number, a parsable quantity or a parsable date are routed to
    ``REJECTED_ORDER_ROWS``, as are rows dated outside ``calendar``, if one is given.
    """
    return StreamLoad(
        ORDER_FACTS,
        _ORDER_INPUT_COLUMNS,
        draft_order_facts,
        prepare=partial(_with_first_seen_markers, calendar),
    )


def _with_first_seen_markers(calendar: Calendar | None, staged: DataFrame) -> DataFrame:
    """Tag rows as 'usable' or 'unusable', and add a 'sighting' marker row per new order number.

    Seen order numbers are tracked in Spark's state store, so a batch never reads existing facts.
    """
    is_valid = expr(
        "ordernumber IS NOT NULL AND quantity IS NOT NULL AND order_dt IS NOT NULL"
    )
    if calendar:
        is_valid &= calendar.covers("order_dt")
    kind = when(is_valid, "usable").otherwise("unusable")
    tagged_df = _with_order_values(staged).withColumn("kind", kind)
    first_seen_df = (
        tagged_df.filter("kind = 'usable'").select("ordernumber").dropDuplicates()
    )
    return union_all([tagged_df, first_seen_df.withColumn("kind", lit("sighting"))])


def draft_order_facts(warehouse: Warehouse, batch: DataFrame) -> list[Draft]:
    """Append a fact for each order number first seen in this batch.

    Prices and keys come from the current entity tables; unmatched codes map to the unknown member.
    """
    keys = ["ordernumber"]
    with ScratchDirectory(warehouse.spark) as scratch:
        df = scratch.keep(batch)
        order_by = ["refresh_dt", "feed_rank", "order_dt", "quantity", *_CODE_COLUMNS]
        orders = first_per_key(df.filter("kind = 'usable'"), keys, order_by)
        new_orders = orders.join(df.filter("kind = 'sighting'").select(*keys), keys)
        rejected_df = filter_sparse_rows(df, "kind = 'unusable'")
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft(
                ORDER_FACTS, Changes(_build_priced_facts(new_orders, warehouse))
            ),
            lambda: warehouse.draft(REJECTED_ORDER_ROWS, Changes(rejected_df)),
        )


def _build_priced_facts(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    prices = get_current_versions(warehouse[PRODUCTS]).selectExpr(
        "products_src_id AS productcode", "prod_id", "price_each"
    )
    unknown_product = {"prod_id": UNKNOWN_ID, "price_each": 0}
    facts = lookup(orders, prices, ["productcode"], defaults=unknown_product)
    facts = with_surrogate_id(facts, warehouse, CUSTOMERS, "customercode")
    facts = with_surrogate_id(facts, warehouse, DISCOUNTS, "discount_code").drop(
        "discount_code"
    )
    return with_order_period(
        with_discount(facts, warehouse).withColumn("net_amount", net_amount())
    )


def draft_daily_sales(warehouse: Warehouse, batch: DataFrame) -> list[Draft]:
    """Deduplicate a batch and add it to the totals for its order dates, regardless of their age.

    Exact duplicates share a ``refresh_dt``, so only the batch's own deliveries are checked.
    """
    valid_df = (
        _with_order_values(batch)
        .withColumns(
            {"digest": row_digest(ALL_FIELDS), "price_each": parse_field("price_each")}
        )
        .dropna(subset=["order_dt", "quantity", "price_each"])
    )
    seen_draft, new_df, _ = record_seen_rows(warehouse, COUNTED_ROWS, valid_df)
    keys = ["feed", "order_dt"]
    batch_totals = new_df.groupBy(*keys).agg(
        expr("count(*) AS order_rows"),
        expr("sum(quantity) AS units"),
        F.sum(gross_amount()).alias("gross_amount"),
        expr(
            f"count_if(datediff(date(refresh_dt), order_dt) > {LATE_AFTER_DAYS}) AS late_rows"
        ),
    )
    update_exprs = {
        name: f"{name} + new.{name}" for name in DAILY_SALES.columns if name not in keys
    }
    changes = upsert_aggregates(
        warehouse.for_update(DAILY_SALES), batch_totals, keys, update_exprs
    )
    return [warehouse.draft(DAILY_SALES, changes), seen_draft]


def _with_order_values(staged: DataFrame) -> DataFrame:
    parsed_columns = {
        "order_dt": parse_field("orderdate"),
        "quantity": parse_field("quantityordered"),
    }
    return staged.withColumns(parsed_columns)


DAILY_SALES_STREAM = StreamLoad(
    DAILY_SALES, ("feed", "refresh_dt", *ALL_FIELDS), draft_daily_sales
)
