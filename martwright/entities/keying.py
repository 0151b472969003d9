"""Map staged business keys to surrogate keys without running a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from martwright.entities.members import (
    get_current_versions,
    get_min_id_per_code,
    with_surrogate_id,
)
from martwright.model.entities import ADDRESSES, CUSTOMERS, DISCOUNTS, PRODUCTS
from martwright.model.feeds import STAGED_ROWS
from martwright.model.table import UNKNOWN_ID, Table
from martwright.operators.joins import lookup
from martwright.operators.keys import assign_consecutive_keys
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables


def with_entity_keys(staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``prod_id``, ``cust_id``, ``address_id`` and ``discount_id``, using -1 if unmatched."""
    versions_df = get_current_versions(tables[PRODUCTS])
    products_df = versions_df.selectExpr("products_src_id AS productcode", "prod_id")
    keyed_df = lookup(
        staged_df, products_df, ["productcode"], defaults={"prod_id": UNKNOWN_ID}
    )
    keyed_df = with_surrogate_id(keyed_df, tables, CUSTOMERS, "customercode")
    keyed_df = with_surrogate_id(keyed_df, tables, ADDRESSES, "postalcode")
    return with_surrogate_id(keyed_df, tables, DISCOUNTS, "discount_code")


def build_key_map(tables: Tables, table: Table, key_column: str) -> DataFrame:
    """Map each staged business key to its id in ``table``, flagging new ids with ``is_new``.

    Existing keys keep their lowest id. New keys get consecutive ids after the highest existing
    id, in key order, so the mapping does not depend on row order or partitioning.
    """
    id_column = table.id_column
    keys_df = tables[STAGED_ROWS].select(key_column).dropna().distinct()
    joined_df = materialize(
        keys_df.join(get_min_id_per_code(tables, table, key_column), key_column, "left")
    )
    max_id = tables[table].selectExpr(f"greatest(max({id_column}), 0)").first()[0]
    unmatched_df = joined_df.filter(isnull(id_column)).select(key_column)
    new_df = assign_consecutive_keys(unmatched_df, id_column, [key_column], max_id)
    existing_df = joined_df.filter(isnotnull(id_column))
    return existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
