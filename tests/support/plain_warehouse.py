"""A reference warehouse on in-process DuckDB, loaded sequentially with INSERT and UPDATE."""

from datetime import datetime
from pathlib import Path

import duckdb

from martwright.model.entities import ENTITY_TABLES, PRODUCTS
from martwright.model.feeds import FEEDS
from martwright.model.table import Table
from martwright.operators.frames import create_arrow_table
from martwright.plain_sql import render_sql
from tests.support.odd_export import EXPORTED_TABLES
from tests.support.plain_csv import merge_files

# Maps each entity table to (SQL statement that computes its changes, columns set on update).
_ENTITY_LOADS = {
    "ce_countries": ("countries_load", []),
    "ce_cities": ("cities_load", []),
    "ce_addresses": ("addresses_load", []),
    "ce_product_categories": ("product_categories_load", []),
    "ce_products_scd": ("products_scd2_load", ["is_active", "end_dt"]),
    "ce_orders": ("orders_load", ["prod_id", "update_dt"]),
    "ce_discounts": ("discounts_load", []),
    "ce_customers": ("customers_load", ["cust_last_name", "update_dt"]),
    "ce_payments": ("payments_load", []),
}


class ReferenceWarehouse:
    """An isolated DuckDB copy of an export's tables."""

    def __init__(self, folder: str):
        self._db = duckdb.connect()
        for table in EXPORTED_TABLES:
            path = Path(folder, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._db.execute(f"CREATE TABLE {table.name} AS FROM '{files}'")

    def rows(self, sql: str) -> list[dict]:
        """Run a query and return its rows as dicts."""
        cursor = self._db.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]

    def count(self, from_clause: str) -> int:
        """Return the row count for a FROM clause."""
        return self.rows(f"SELECT count(*) AS n FROM {from_clause}")[0]["n"]

    def replace(self, table: Table, rows: list[dict]) -> None:
        """Overwrite a table with the given rows."""
        values = ([row[name] for name in table.columns] for row in rows)
        self._db.register("replacement", create_arrow_table(table.columns, values))
        self._db.execute(f"CREATE OR REPLACE TABLE {table.name} AS FROM replacement")

    def drop_entities(self) -> None:
        """Reset each entity table to contain only its default row."""
        for table in ENTITY_TABLES:
            self.replace(table, [table.default_row])

    def load_files(self) -> list[dict]:
        """Upsert pending files into staging and return their log rows."""
        log = []
        for feed in FEEDS:
            staged = self.rows(f"FROM {feed.table.name}")
            log += merge_files(staged, self.rows("FROM feed_files"), feed)
            self.replace(feed.table, staged)
        return log

    def load_entity(self, table: Table, load_time: datetime) -> dict:
        """Load one entity table and return its inserted, updated and total row counts."""
        statement, update_columns = _ENTITY_LOADS[table.name]
        self._db.execute(f"SET VARIABLE load_time = '{load_time}'")
        self._db.execute(f"CREATE OR REPLACE TABLE changes AS {render_sql(statement)}")
        new_rows = "changes"
        if update_columns:
            stored_id = f"stored_{table.id_column}"
            is_new = "action IN ('insert', 'open')"
            assignments = ", ".join(f"{name} = c.{name}" for name in update_columns)
            self._db.execute(
                f"""UPDATE {table.name} t SET {assignments}
                FROM changes c WHERE NOT {is_new} AND t.{table.id_column} = {stored_id}"""
            )
            audit_columns = "'SRC' || source_system[3:] AS source_entity"
            audit_columns += "" if table is PRODUCTS else ", update_dt AS insert_dt"
            new_rows = f"""(SELECT * EXCLUDE (action, {stored_id}), {audit_columns}
                FROM changes WHERE {is_new})"""
        # Start new IDs above 1000 so they cannot match the dangling foreign keys in the test data.
        last_id = f"(SELECT greatest(max({table.id_column}), 1000) FROM {table.name})"
        self._db.execute(
            f"""INSERT INTO {table.name} BY NAME
            SELECT *, {last_id} + row_number() OVER () AS {table.id_column} FROM {new_rows}"""
        )
        return {
            "table_name": table.name,
            "rows_inserted": self.count(new_rows),
            "rows_updated": self.count("changes") - self.count(new_rows),
            "rows_after": self.count(table.name),
        }

    def load_dimensions(self, load_time: datetime) -> None:
        """Upsert the two mutable dimensions: customers and products (active versions only)."""
        self._db.execute(f"SET VARIABLE load_time = '{load_time}'")
        self._db.execute(
            f"""CREATE OR REPLACE TABLE customers AS {render_sql("dim_customers_load")};
            CREATE TABLE IF NOT EXISTS dim_customers AS FROM customers;
            UPDATE dim_customers d SET cust_last_name = c.cust_last_name, update_dt = c.update_dt
            FROM customers c
            WHERE d.customers_src_id = c.customers_src_id AND d.cust_last_name <> c.cust_last_name;
            INSERT INTO dim_customers
            FROM customers ANTI JOIN dim_customers USING (customers_src_id);

            CREATE OR REPLACE TABLE products AS
            SELECT products_src_id, price_each, cost_each, TIMESTAMP '{load_time}' AS since,
                   coalesce(prod_category, 'N.A.') AS prod_category
            FROM ({render_sql("current_products")})
            LEFT JOIN ce_product_categories USING (prod_category_id)
            WHERE products_src_id <> 'n.a.';
            CREATE TABLE IF NOT EXISTS dim_products AS FROM products;
            DELETE FROM dim_products d USING products p
            WHERE d.products_src_id = p.products_src_id
              AND (d.price_each <> p.price_each OR d.cost_each <> p.cost_each);
            INSERT INTO dim_products FROM products ANTI JOIN dim_products USING (products_src_id)"""
        )

    def build(self, load_time: datetime) -> list[dict]:
        """Load entities and dimensions, and return the facts with their dimension attributes."""
        for table in ENTITY_TABLES:
            self.load_entity(table, load_time)
        self.load_dimensions(load_time)
        return self.rows(
            f"""SELECT f.*, since, order_status, coalesce(prod_category, 'n.a.') AS prod_category,
                   coalesce(cust_last_name, 'n.a.') AS cust_last_name,
                   coalesce(city, 'n.a.') AS city, coalesce(country, 'n.a.') AS country
            FROM ({render_sql("fct_orders_load")}) f
            JOIN (SELECT orders_src_id,
                         if(orders_src_id = 'n.a.', 'n.a.', arg_min(order_status, order_id))
                             AS order_status
                  FROM ce_orders GROUP BY orders_src_id) USING (orders_src_id)
            LEFT JOIN dim_products USING (products_src_id)
            LEFT JOIN dim_customers USING (customers_src_id)"""
        )

    def star_sizes(self) -> dict[str, int]:
        """Return the number of rows an initial load would insert into each star schema table."""
        exclude_unknown = "WHERE products_src_id <> 'n.a.'"
        return {
            "dim_customers": self.count(f"({render_sql('dim_customers_load')})"),
            "dim_products_scd": self.count(
                f"({render_sql('current_products')}) {exclude_unknown}"
            ),
            "dim_discounts": self.count(f"({render_sql('dim_discounts_load')})") - 1,
            "dim_order_details": self.count(f"({render_sql('dim_order_details_load')})")
            - 1,
            "dim_payments": self.count(f"({render_sql('dim_payments_load')})"),
            "dim_dates": 1461,
            "fct_orders": self.count(f"({render_sql('fct_orders_load')})"),
        }
