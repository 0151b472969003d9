"""Monitor incoming staged rows for data quality issues and cross-feed order number collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from martwright.entities.members import get_min_id_per_code
from martwright.functions.reading import LOADED_TYPED_FIELDS, has_parse_error
from martwright.model.entities import CUSTOMERS, PRODUCTS
from martwright.model.feeds import COMPANY, INDIVIDUAL, Feed
from martwright.model.table import BIGINT, BOOLEAN, DATE, TEXT, TIMESTAMP, Table
from martwright.operators.changes import Changes
from martwright.operators.frames import union_all
from martwright.operators.joins import lookup
from martwright.sources.load_log import Draft
from martwright.sources.warehouse import Warehouse
from martwright.streaming.sink import StreamLoad, upsert_aggregates, record_seen_rows

ALERT_THRESHOLD_PERCENT = 0.5
COLLISION_WINDOW_HOURS = 35 * 24

DELIVERY_QUALITY = Table(
    "live_delivery_quality",
    {
        "feed": TEXT,
        "delivery_dt": DATE,
        "row_count": BIGINT,
        "null_key_rows": BIGINT,
        "unreadable_rows": BIGINT,
        "new_product_rows": BIGINT,
        "new_customer_rows": BIGINT,
        "alert": BOOLEAN,
    },
)
ORDER_COLLISIONS = Table(
    "live_order_clashes",
    {
        "ordernumber": TEXT,
        "company_refresh_dt": TIMESTAMP,
        "individual_refresh_dt": TIMESTAMP,
    },
)
# State table recording when each feed delivered each order number.
SEEN_ORDERS = Table(
    "live_order_sightings", {"feed": TEXT, "ordernumber": TEXT, "refresh_dt": TIMESTAMP}
)

_KEY_COLUMNS = ("ordernumber", "productcode", "customercode")


def draft_delivery_quality(warehouse: Warehouse, batch: DataFrame) -> list[Draft]:
    """Count rows with null keys, parse errors or unknown codes per feed and delivery date.

    The alert is set while more than ``ALERT_THRESHOLD_PERCENT`` of a day's rows fail to parse.
    """
    df = batch.select(
        "feed",
        "productcode",
        "customercode",
        expr("date(refresh_dt) AS delivery_dt"),
        expr(" OR ".join(f"{name} IS NULL" for name in _KEY_COLUMNS)).alias("null_key"),
        has_parse_error(*LOADED_TYPED_FIELDS).alias("unreadable"),
    )
    df = lookup(
        df, get_min_id_per_code(warehouse, PRODUCTS, "productcode"), ["productcode"]
    )
    df = lookup(
        df, get_min_id_per_code(warehouse, CUSTOMERS, "customercode"), ["customercode"]
    )
    metric_conditions = {
        "row_count": "true",
        "null_key_rows": "null_key",
        "unreadable_rows": "unreadable",
        "new_product_rows": "productcode IS NOT NULL AND prod_id IS NULL",
        "new_customer_rows": "customercode IS NOT NULL AND cust_id IS NULL",
    }
    keys = ["feed", "delivery_dt"]
    batch_metrics = (
        df.groupBy(*keys)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("alert", expr(_alert_condition_sql("unreadable_rows", "row_count")))
    )
    sum_exprs = {name: f"({name} + new.{name})" for name in metric_conditions}
    update_exprs = {
        **sum_exprs,
        "alert": _alert_condition_sql(
            sum_exprs["unreadable_rows"], sum_exprs["row_count"]
        ),
    }
    changes = upsert_aggregates(
        warehouse.for_update(DELIVERY_QUALITY), batch_metrics, keys, update_exprs
    )
    return [warehouse.draft(DELIVERY_QUALITY, changes)]


def draft_clashes(warehouse: Warehouse, batch: DataFrame) -> list[Draft]:
    """Append an alert when both feeds deliver an order number within ``COLLISION_WINDOW_HOURS``.

    A collision is emitted when the second of its two rows arrives, so either feed may run ahead.
    Rows are joined only within the same or adjacent time buckets, which prevents an order number
    that recurs for years from being joined to its entire history.
    """
    seen_draft, new_df, history_df = record_seen_rows(
        warehouse, SEEN_ORDERS, batch.dropna(), COLLISION_WINDOW_HOURS
    )
    seen_df = union_all([history_df, new_df.withColumn("is_new", lit(True))])

    def bucket_feed_rows(feed: Feed, bucket_radius: int) -> DataFrame:
        bucket_sql = f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', refresh_dt) div {COLLISION_WINDOW_HOURS}"
        return seen_df.filter(f"feed = '{feed.name}'").selectExpr(
            "ordernumber",
            f"refresh_dt AS {feed.name}_refresh_dt",
            f"is_new AS {feed.name}_is_new",
            f"explode(sequence({bucket_sql} - {bucket_radius}, {bucket_sql} + {bucket_radius})) AS stretch",
        )

    collisions = (
        bucket_feed_rows(COMPANY, bucket_radius=1)
        .join(bucket_feed_rows(INDIVIDUAL, bucket_radius=0), ["ordernumber", "stretch"])
        .filter("company_is_new OR individual_is_new")
        .filter(
            f"abs(company_refresh_dt - individual_refresh_dt) <= INTERVAL {COLLISION_WINDOW_HOURS} HOURS"
        )
    )
    return [warehouse.draft(ORDER_COLLISIONS, Changes(inserts=collisions)), seen_draft]


def _alert_condition_sql(parse_error_count: str, row_count: str) -> str:
    return f"{parse_error_count} * 100 > {row_count} * {ALERT_THRESHOLD_PERCENT}"


DELIVERY_QUALITY_STREAM = StreamLoad(
    DELIVERY_QUALITY,
    ("feed", "refresh_dt", *_KEY_COLUMNS, *LOADED_TYPED_FIELDS),
    draft_delivery_quality,
)
ORDER_COLLISIONS_STREAM = StreamLoad(
    ORDER_COLLISIONS, tuple(SEEN_ORDERS.columns), draft_clashes
)
