"""Incrementally refresh a materialized sales summary by month, category and country."""

from collections import ChainMap, Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc

from martwright.model.star import FCT_ORDERS
from martwright.model.table import BIGINT, DATE, TEXT, TOTAL, Table
from martwright.plans.audit import failure_logged
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse
from martwright.star.facts import build_fact_view

_GROUP_COLUMNS = {
    "order_period": TEXT,
    "order_month": DATE,
    "prod_category": TEXT,
    "country": TEXT,
}

SALES_SUMMARY = Table(
    "sales_summary", {**_GROUP_COLUMNS, "order_count": BIGINT, "net_amount": TOTAL}
)

# Per-period digest of the fact files that the summary was built from.
_SUMMARY_DIGESTS = Table("sales_summary_basis", {"order_period": TEXT, "digest": TEXT})

_ACTION_SQL = """CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'
    WHEN before = after THEN 'keep' ELSE 'update' END AS action"""


def refresh_sales_summary(warehouse: Warehouse, load_time: datetime) -> DataFrame:
    """Refresh ``SALES_SUMMARY`` and return each group's ``action`` and before/after metrics.

    Any new or repriced fact changes its quarter's files, and a key's category and country are
    immutable, so only quarters whose files changed since the last refresh are read. Groups with
    no remaining facts are deleted.
    """
    proc_name = f"{SALES_SUMMARY.name}_refresh"
    snapshot = warehouse.snapshot()
    with failure_logged(warehouse, proc_name, SALES_SUMMARY, load_time):
        digests = _compute_period_digests(snapshot)
        previous_digests = dict(snapshot[_SUMMARY_DIGESTS].collect())
        changed_periods = sorted(
            {period for period, _ in digests.items() ^ previous_digests.items()}
        )
        diff_df = materialize(_diff_summary(snapshot, changed_periods))
        drafts = [snapshot.unchanged(SALES_SUMMARY)]
        if changed_periods:
            action_counts = Counter(dict(diff_df.groupBy("action").count().collect()))
            summary_df = diff_df.filter("after IS NOT NULL").select(
                *_GROUP_COLUMNS, "after.*"
            )
            summary_draft = snapshot.draft_replacement(SALES_SUMMARY, summary_df)
            digest_rows = [
                dict(zip(_SUMMARY_DIGESTS.columns, row, strict=True))
                for row in digests.items()
            ]
            drafts = [
                replace(
                    summary_draft,
                    inserted=action_counts["insert"],
                    updated=action_counts["update"],
                ),
                snapshot.with_fixed_rows(
                    snapshot.emptied(_SUMMARY_DIGESTS), digest_rows
                ),
            ]
        warehouse.commit(proc_name, drafts, load_time)
    metric_exprs = [
        f"coalesce({side}.{column}, 0) AS {name}_{side}"
        for side in ("before", "after")
        for name, column in (("orders", "order_count"), ("net", "net_amount"))
    ]
    return diff_df.selectExpr(*_GROUP_COLUMNS, "action", *metric_exprs).drop(
        "order_period"
    )


def _compute_period_digests(warehouse: Warehouse) -> dict[str, str]:
    state = warehouse.state(FCT_ORDERS)
    folders_by_period = defaultdict(list)
    for folder in state.folders:
        folders_by_period[folder.rpartition("=")[2]].append(
            (folder, state.replaced.get(folder))
        )
    return {
        period: sha256(repr(folders).encode()).hexdigest()
        for period, folders in folders_by_period.items()
    }


def _diff_summary(warehouse: Warehouse, periods: list[str]) -> DataFrame:
    """Return each group's metrics ``before`` and ``after`` re-aggregating the given periods."""
    is_changed = col("order_period").isin(periods)
    star_tables = ChainMap(
        {FCT_ORDERS: warehouse[FCT_ORDERS].filter(is_changed)}, warehouse
    )
    recomputed_df = (
        build_fact_view(
            star_tables,
            "order_period",
            "order_dt",
            "prod_category",
            "country",
            "net_amount",
        )
        .withColumn("order_month", trunc("order_dt", "month"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(expr("count(*) AS order_count"), expr("sum(net_amount) AS net_amount"))
    )
    existing_df = warehouse[SALES_SUMMARY]
    before_df, after_df = (
        df.selectExpr(*_GROUP_COLUMNS, f"struct(order_count, net_amount) AS {side}")
        for side, df in (
            ("before", existing_df),
            ("after", existing_df.filter(~is_changed).unionByName(recomputed_df)),
        )
    )
    return before_df.join(after_df, list(_GROUP_COLUMNS), "full").selectExpr(
        "*", _ACTION_SQL
    )
