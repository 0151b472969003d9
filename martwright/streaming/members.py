"""Maintain product history (SCD Type 2) and customer surnames (SCD Type 1) from staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from martwright.entities.products import PRICED_PRODUCT, with_prices
from martwright.model.feeds import INDIVIDUAL, STAGED_ROWS
from martwright.model.table import (
    MISSING,
    PRICE,
    TEXT,
    TIMESTAMP,
    UNKNOWN,
    SCD2_COLUMNS,
    Table,
)
from martwright.operators.changes import Changes
from martwright.operators.frames import filter_sparse_rows, union_all
from martwright.operators.history import build_scd2_history
from martwright.operators.joins import lookup
from martwright.operators.picking import first_per_key
from martwright.session import run_concurrently
from martwright.sources.load_log import Draft
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.warehouse import Warehouse
from martwright.streaming.sink import StreamLoad, upsert_aggregates

_PRODUCT_INPUT_COLUMNS = (
    "feed_rank",
    "refresh_dt",
    "productcode",
    "product_group",
    "price_each",
    "cogs_each",
)

# Partitioned by the active flag so that closed versions are never read or rewritten.
PRODUCT_VERSIONS = Table(
    "live_product_versions",
    {
        "productcode": TEXT,
        "insert_dt": TIMESTAMP,
        "product_group": TEXT,
        "price_each": PRICE,
        "cost_each": PRICE,
        **SCD2_COLUMNS,
    },
    partition_column="is_active",
)
# Staged rows that arrived too late to change a product's history.
LATE_PRODUCT_ROWS = Table(
    "live_product_versions_rejects",
    {
        **{name: STAGED_ROWS.columns[name] for name in _PRODUCT_INPUT_COLUMNS},
        "active_since": TIMESTAMP,
    },
)
CUSTOMER_SURNAMES = Table(
    "live_customer_surnames",
    {
        "customercode": TEXT,
        "cust_last_name": TEXT,
        "surname_dt": TIMESTAMP,
        "first_seen_dt": TIMESTAMP,
        "last_seen_dt": TIMESTAMP,
    },
)


def draft_product_versions(warehouse: Warehouse, batch: DataFrame) -> list[Draft]:
    """Open a new version for each delivery that changes a product's price, cost or group.

    A batch holds any number of complete deliveries, each identified by its ``refresh_dt``.
    Within a delivery the company feed takes precedence, then the highest price. Deliveries must
    arrive in order: rows no newer than a product's active version cannot rewrite its history and
    are routed to ``LATE_PRODUCT_ROWS``. Only products present in the batch are processed.
    """
    keys = ["productcode"]
    tracked_columns = ["product_group", "price_each", "cost_each"]
    active_df = warehouse.for_update(PRODUCT_VERSIONS).filter("is_active = 'Y'")
    joined_df = lookup(
        PRICED_PRODUCT.usable(batch),
        active_df.selectExpr(*keys, "struct(*) AS active"),
        keys,
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        df = scratch.keep(joined_df).withColumn("active_since", col("active.insert_dt"))
        is_late = expr("coalesce(refresh_dt <= active_since, false)")
        candidates_df = first_per_key(
            with_prices(df.filter(~is_late)).fillna({"product_group": UNKNOWN}),
            [*keys, "refresh_dt"],
            ["feed_rank", desc("price_each"), desc("cost_each"), "product_group"],
        ).selectExpr(
            *keys, *tracked_columns, "refresh_dt AS insert_dt", "false AS stored"
        )
        existing_df = df.filter("active IS NOT NULL").selectExpr(
            "active.*", "true AS stored"
        )
        versions = build_scd2_history(
            union_all([candidates_df, existing_df.distinct()]),
            keys,
            tracked_columns,
            scratch,
        )
        closed_versions = versions.filter("stored AND is_active = 'N'")
        changes = Changes(
            versions.filter("NOT stored"), closed_versions, assigned=tuple(SCD2_COLUMNS)
        )
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft(PRODUCT_VERSIONS, changes),
            lambda: warehouse.draft(
                LATE_PRODUCT_ROWS, Changes(filter_sparse_rows(df, is_late))
            ),
        )


def draft_customer_surnames(warehouse: Warehouse, batch: DataFrame) -> list[Draft]:
    """Upsert each customer's latest non-null surname, regardless of arrival order.

    Ties resolve to the surname that sorts first.
    """
    surname_dt_sql = "if(customer_surname IS NULL, NULL, refresh_dt)"
    age_sql = "timestampdiff(MICROSECOND, refresh_dt, TIMESTAMP_NTZ '1970-01-01')"
    sort_key_sql = f"struct(customer_surname IS NULL, {age_sql}, customer_surname)"
    source_df = (
        batch.filter("customercode IS NOT NULL")
        .groupBy("customercode")
        .agg(
            expr(
                f"coalesce(min_by(customer_surname, {sort_key_sql}), '{MISSING}') cust_last_name"
            ),
            expr(f"max({surname_dt_sql}) AS surname_dt"),
            expr("min(refresh_dt) AS first_seen_dt"),
            expr("max(refresh_dt) AS last_seen_dt"),
        )
    )
    update_exprs = {
        "cust_last_name": """CASE
            WHEN new.surname_dt = surname_dt THEN least(cust_last_name, new.cust_last_name)
            WHEN new.surname_dt > surname_dt OR surname_dt IS NULL THEN new.cust_last_name
            ELSE cust_last_name END""",
        "surname_dt": "greatest(surname_dt, new.surname_dt)",
        "first_seen_dt": "least(first_seen_dt, new.first_seen_dt)",
        "last_seen_dt": "greatest(last_seen_dt, new.last_seen_dt)",
    }
    target_df = warehouse.for_update(CUSTOMER_SURNAMES)
    changes = upsert_aggregates(target_df, source_df, ["customercode"], update_exprs)
    return [warehouse.draft(CUSTOMER_SURNAMES, changes)]


PRODUCT_VERSIONS_STREAM = StreamLoad(
    PRODUCT_VERSIONS, _PRODUCT_INPUT_COLUMNS, draft_product_versions
)
CUSTOMER_SURNAMES_STREAM = StreamLoad(
    CUSTOMER_SURNAMES,
    ("refresh_dt", "customercode", "customer_surname"),
    draft_customer_surnames,
    condition=f"feed = '{INDIVIDUAL.name}'",
)
