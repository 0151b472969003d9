"""The fact load, and reading facts through their dimension keys."""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when

from martwright.entities.members import (
    get_current_versions,
    first_payments,
    get_customers_with_location,
    with_category_name,
)
from martwright.entities.sales import with_payment
from martwright.functions.dates import CALENDAR, Calendar, with_order_period
from martwright.functions.money import derived_amount_columns
from martwright.model.entities import (
    CUSTOMERS,
    DISCOUNTS,
    ENTITY_TABLES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from martwright.model.star import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_DISCOUNTS,
    DIM_ORDERS,
    DIM_PAYMENTS,
    DIM_PRODUCTS,
    DIMENSIONS,
    FCT_ORDERS,
    ORDER_GRAIN_DIMENSIONS,
)
from martwright.model.table import SOURCE_COLUMNS, UNKNOWN, UNKNOWN_ID, Table
from martwright.operators.changes import (
    Changes,
    match_source_rows,
    update_version_reference,
    with_audit_timestamps,
)
from martwright.operators.joins import lookup, filter_by_keys, never_broadcast
from martwright.operators.picking import first_per_key
from martwright.plans.layers import get_non_default_rows
from martwright.plans.load import Load
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables
from martwright.star.dimensions import build_customer_members

# The keys of about so many orders can be broadcast. Cutting tables down to more of them would
# take a shuffle of its own, which costs more than it saves.
SMALL_BATCH_THRESHOLD = 1_000_000

_ORDER_KEY = ["orders_src_id"]
_PRICING_COLUMNS = ("price_each", "cost_each")


def plan_facts(tables: Tables, load_time: datetime) -> Changes:
    """Insert a fact for each order number that has none, and reprice the stored facts.

    An order number is represented by its lowest ``order_id`` and that order's first payment, and
    is priced at its product's current version. It gets no fact while its date, payment,
    discount, customer or current product is missing; ``quality.orders.lost_orders`` lists these.

    After the first load, only the ``outdated_orders`` are worked on, and a step for which there
    is none is left out.
    """
    if tables[FCT_ORDERS].isEmpty():
        products = _expand_by_entity_id(tables, PRODUCTS, _get_current_products(tables))
        priced = _with_dimension_keys(_deduplicate_orders(tables), tables).join(
            products, "prod_id"
        )
        return _build_fact_inserts(priced, load_time)

    due = materialize(find_outdated_orders(tables))
    new_orders = due.filter("fact IS NULL").select("unpublished.*", "new.*")
    stale = due.filter("fact IS NOT NULL")
    changes = Changes(balanced=True)
    if count := new_orders.count():
        sources = (
            _filter_tables_by_orders(new_orders, tables)
            if count <= SMALL_BATCH_THRESHOLD
            else tables
        )
        changes = _build_fact_inserts(
            _with_dimension_keys(new_orders, sources), load_time
        )
    if stale.isEmpty():
        return changes
    return changes.with_updates(
        reprice(stale.select("fact.*", "new"), "prod_surr_id", load_time)
    )


def find_outdated_orders(tables: Tables) -> DataFrame:
    """The orders whose ``fact`` is null or differs from their product's ``new``, current version.

    This is the only step that meets all stored facts, and it takes few of their columns. An
    order keeps its own, in ``unpublished``, only if it has no fact.
    """
    stored = tables[FCT_ORDERS]
    pointed = ("prod_surr_id", *_PRICING_COLUMNS)
    places = [name for name in stored.columns if name not in FCT_ORDERS.columns]
    held = struct(*pointed, "quantity", "discount_rate", "update_dt", *places)
    firsts = _deduplicate_orders(tables)
    own = when(isnull("fact"), struct(*firsts.drop("prod_id").columns)).alias(
        "unpublished"
    )
    orders = firsts.join(
        stored.select(*_ORDER_KEY, held.alias("fact")), _ORDER_KEY, "left"
    )
    orders = orders.select("prod_id", own, "fact")
    current = _expand_by_entity_id(
        tables, PRODUCTS, _get_current_products(tables)
    ).drop("products_src_id")
    outdated = " OR ".join(
        f"fact.{name} IS DISTINCT FROM new.{name}" for name in pointed
    )
    return match_source_rows(
        orders, materialize(current), ["prod_id"], hot_keys=True
    ).filter(outdated)


def reprice(pairs: DataFrame, version: str, load_time: datetime) -> Changes:
    """Move facts to the ``version`` that they are ``matched`` with; their amounts follow."""
    return update_version_reference(
        pairs, version, load_time, carried=_PRICING_COLUMNS
    ).recomputing(derived_amount_columns())


def build_fact_view(tables: Tables, *columns: str) -> DataFrame:
    """The facts with the named columns, joining only the dimensions that supply one."""
    view = tables[FCT_ORDERS]
    wanted = [name for name in columns if name not in FCT_ORDERS.columns]
    # The dimensions that are as large as the facts come first, while the rows are still narrow.
    for dimension in reversed(DIMENSIONS):
        if supplied := [name for name in wanted if name in dimension.columns]:
            key = dimension.key_column
            members = tables[dimension].select(key, *supplied)
            view = view.join(
                (
                    never_broadcast(members)
                    if dimension in ORDER_GRAIN_DIMENSIONS
                    else members
                ),
                key,
            )
    return view.select(*columns)


def preview_facts(entities: Tables, calendar: Calendar = CALENDAR) -> DataFrame:
    """The facts that a first load of the star would hold, worked out without storing anything.

    In place of dimension keys they carry their customer's code and place and their category.
    As in the star, a member that is coded as the unknown one counts as the default row.
    """
    code = ["discounts_src_id"]
    rates = first_per_key(entities[DISCOUNTS], code, ["discount_id"]).selectExpr(
        *code, f"if(discounts_src_id = '{UNKNOWN}', 0, discount_rate) AS discount_rate"
    )
    customers = build_customer_members(entities).selectExpr(
        "customers_src_id",
        *(
            f"if(customers_src_id = '{UNKNOWN}', '{UNKNOWN}', {c}) {c}"
            for c in ("city", "country")
        ),
    )
    products = with_category_name(
        get_current_versions(entities[PRODUCTS]), entities
    ).selectExpr(
        "products_src_id",
        f"if(products_src_id = '{UNKNOWN}', '{UNKNOWN}', prod_category) AS prod_category",
        *_PRICING_COLUMNS,
    )
    orders = _deduplicate_orders(entities).filter(calendar.covers("order_dt"))
    return _join_dimensions(
        with_payment(orders, entities), entities, rates, customers, products
    )


def _deduplicate_orders(tables: Tables) -> DataFrame:
    orders = first_per_key(tables[ORDERS], _ORDER_KEY, ["order_id"])
    return orders.select(
        *_ORDER_KEY, "order_id", "prod_id", "quantity", "order_dt", *SOURCE_COLUMNS
    )


def _filter_tables_by_orders(orders: DataFrame, tables: Tables) -> Tables:
    """The tables, with those that are as large as the facts cut down to some orders."""

    def narrowed(table: Table, wanted: DataFrame, key: str) -> DataFrame:
        return materialize(filter_by_keys(tables[table], wanted, key))

    payments, details = run_concurrently(
        orders.sparkSession,
        lambda: narrowed(PAYMENTS, orders, "order_id"),
        lambda: narrowed(DIM_ORDERS, orders, DIM_ORDERS.code_column),
    )
    payment_keys = narrowed(DIM_PAYMENTS, payments, DIM_PAYMENTS.code_column)
    return ChainMap(
        {PAYMENTS: payments, DIM_ORDERS: details, DIM_PAYMENTS: payment_keys}, tables
    )


def _get_current_products(tables: Tables) -> DataFrame:
    code = "products_src_id"
    keys = tables[DIM_PRODUCTS].filter("is_active = 'Y'").select(code, "prod_surr_id")
    return (
        get_current_versions(tables[PRODUCTS])
        .select(code, *_PRICING_COLUMNS)
        .join(keys, code)
    )


def _expand_by_entity_id(
    tables: Tables, entity: Table, members: DataFrame
) -> DataFrame:
    """Repeat each member for every entity id with its code, so that facts need only one join."""
    code = entity.code_column
    ids = tables[entity].select(entity.id_column, code)
    return lookup(ids, members, [code], "inner")


def _join_dimensions(
    paid: DataFrame,
    tables: Tables,
    rates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Join paid orders to three sets of members with one row per code, and work out amounts."""
    return (
        paid.join(_expand_by_entity_id(tables, DISCOUNTS, rates), "discount_id")
        .join(_expand_by_entity_id(tables, CUSTOMERS, customers), "cust_id")
        .join(_expand_by_entity_id(tables, PRODUCTS, products), "prod_id")
        .withColumns(derived_amount_columns())
    )


def _get_customer_keys(tables: Tables) -> DataFrame:
    """The dimension's keys. Its default row counts only if, like any member, it can be located."""
    code = "customers_src_id"
    unknown = get_customers_with_location(tables).filter(f"{code} = '{UNKNOWN}'")
    default_key = unknown.selectExpr(
        code, f"bigint({UNKNOWN_ID}) AS cust_surr_id"
    ).distinct()
    return (
        get_non_default_rows(tables, DIM_CUSTOMERS)
        .select(code, "cust_surr_id")
        .unionByName(default_key)
    )


def _build_fact_inserts(linked: DataFrame, load_time: datetime) -> Changes:
    facts = with_order_period(linked.withColumns(derived_amount_columns()))
    return Changes(with_audit_timestamps(facts, load_time), balanced=True)


def _with_dimension_keys(orders: DataFrame, tables: Tables) -> DataFrame:
    """The orders that can get a fact, with their rate and all dimension keys but the product's."""

    def keys_of(dimension: Table, *carried: str) -> DataFrame:
        return tables[dimension].select(
            dimension.code_column, dimension.id_column, *carried
        )

    payment_keys = never_broadcast(keys_of(DIM_PAYMENTS))
    unknown = {"payment_surr_id": UNKNOWN_ID}
    payments = lookup(
        tables[PAYMENTS], payment_keys, ["payments_src_id"], "left", unknown
    )
    # Payments meet their customers while they are narrow. One without any may still be the first.
    customers = _expand_by_entity_id(tables, CUSTOMERS, _get_customer_keys(tables))
    payments = payments.join(customers, "cust_id", "left")
    firsts = first_payments(payments, "payment_surr_id", "cust_surr_id", "discount_id")
    rates = keys_of(DIM_DISCOUNTS, "discount_rate")
    return (
        orders.join(never_broadcast(keys_of(DIM_ORDERS)), _ORDER_KEY)
        .join(get_non_default_rows(tables, DIM_DATES), "order_dt", "left_semi")
        .join(never_broadcast(firsts.filter("cust_surr_id IS NOT NULL")), "order_id")
        .join(_expand_by_entity_id(tables, DISCOUNTS, rates), "discount_id")
    )


FACTS_LOAD = Load(FCT_ORDERS, ENTITY_TABLES + DIMENSIONS, plan_facts)
