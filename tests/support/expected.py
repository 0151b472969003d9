"""Expected results for each job, computed from its SQL or a brute-force reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

from martwright.model.entities import CUSTOMERS, ENTITY_TABLES
from martwright.model.feeds import FEEDS, STAGING_TABLES
from martwright.model.star import FCT_ORDERS, STAR_TABLES
from martwright.plain_sql import render_sql, list_sql_statements
from tests.support.plain_csv import parse_csv
from tests.support.plain_warehouse import ReferenceWarehouse

RUN_TIMES = {1: datetime(2026, 1, 2), 2: datetime(2026, 1, 3)}
_REFERENCE_IMPLEMENTATIONS = {}


def expected_rows(job_name: str, folder: str) -> list[dict]:
    """Return a job's expected rows for an export, excluding columns with arbitrary values."""
    plain = ReferenceWarehouse(folder)
    if job_name in _REFERENCE_IMPLEMENTATIONS:
        return _REFERENCE_IMPLEMENTATIONS[job_name](plain)
    return plain.rows(render_sql(job_name))


def has_exact_result(job_name: str) -> bool:
    """Return whether ``expected_rows`` supports the job."""
    return job_name in _REFERENCE_IMPLEMENTATIONS or job_name in list_sql_statements()


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance over code points using dynamic programming."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_components(node_sets: list[set]) -> dict:
    """Map each node to its connected component, given sets of linked nodes."""
    component_by_node = {}
    for nodes in node_sets:
        merged = set(nodes).union(*(component_by_node.get(node, ()) for node in nodes))
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def _model(function):
    _REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def _drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _order_report(facts: list[dict]) -> list[dict]:
    return _drop_columns(
        facts, "order_period", "payments_src_id", "source_system", "since"
    )


def _facts_of_two_runs(
    plain, first_time: datetime, second_time: datetime
) -> tuple[list, list]:
    staged = {table: plain.rows(f"FROM {table.name}") for table in STAGING_TABLES}
    plain.drop_entities()
    for table, rows in staged.items():
        plain.replace(table, [row for row in rows if row["refresh_dt"] < first_time])
    initial_facts = plain.build(first_time)
    for table, rows in staged.items():
        plain.replace(table, rows)
    return initial_facts, plain.build(second_time)


@_model
def company_staging_load(plain):
    plain.load_files()
    return plain.rows("FROM src_company_sales")


@_model
def individual_staging_load(plain):
    plain.load_files()
    return plain.rows("FROM src_individual_sales")


@_model
def staging_load_log(plain):
    return plain.load_files()


@_model
def stream_csv_to_staging(plain):
    for table in STAGING_TABLES:
        plain.replace(table, [])
    plain.load_files()
    queries = (
        f"SELECT '{feed.name}' AS feed, * FROM {feed.table.name}" for feed in FEEDS
    )
    return plain.rows(" UNION ALL BY NAME ".join(queries))


@_model
def csv_file_validation(plain):
    rows = []
    for feed in FEEDS:
        for file in plain.rows(f"FROM feed_files WHERE feed = '{feed.name}'"):
            records = parse_csv(file["content"], len(feed.fields))
            order_numbers = [
                record[0] for record in records or [] if record[0] is not None
            ]
            counts = {
                "records": len(records or []),
                "null_order_records": len(records or []) - len(order_numbers),
                "repeated_order_records": len(order_numbers) - len(set(order_numbers)),
            }
            verdict = "ok" if records else "empty"
            if records is None:
                verdict = "malformed"
                counts = dict.fromkeys(counts)
            rows.append(
                dict(
                    counts, file_path=file["file_path"], feed=feed.name, verdict=verdict
                )
            )
    return rows


@_model
def entity_layer_run(plain):
    return [
        dict(
            plain.load_entity(table, time),
            run_no=run_no,
            status="SUCCESS",
            logged_at=time,
        )
        for run_no, time in RUN_TIMES.items()
        for table in ENTITY_TABLES
    ]


@_model
def load_failure_isolation(plain):
    failure_conditions = {
        "ce_products_scd": "productcode IS NULL OR bad_price OR bad_cost",
        "ce_orders": "ordernumber IS NOT NULL AND (bad_quantity OR bad_date)",
        "ce_discounts": "discount_code IS NOT NULL AND bad_rate",
    }
    rows = []
    for table in ENTITY_TABLES:
        if plain.count(
            f"({render_sql('staged_rows')}) WHERE {failure_conditions.get(table.name, 'false')}"
        ):
            counts = {
                "rows_inserted": 0,
                "rows_updated": 0,
                "rows_after": plain.count(table.name),
            }
            rows.append(dict(counts, table_name=table.name, outcome="ERROR"))
        else:
            rows.append(dict(plain.load_entity(table, RUN_TIMES[1]), outcome="SUCCESS"))
    return rows


@_model
def dim_customers_upsert(plain):
    plain.load_dimensions(datetime(2026, 1, 1))
    plain.load_entity(CUSTOMERS, RUN_TIMES[1])
    plain.load_dimensions(RUN_TIMES[1])
    return plain.rows(
        """SELECT customers_src_id, cust_first_name, cust_last_name, cust_company_name, city,
               country, insert_dt, update_dt,
               CASE WHEN day(insert_dt) = 2 THEN 'insert' WHEN update_dt > insert_dt THEN 'update'
                    ELSE 'keep' END AS action
        FROM dim_customers"""
    )


@_model
def star_layer_run(plain):
    return [
        {
            "run_no": run_no,
            "table_name": name,
            "rows_inserted": row_count if run_no == 1 else 0,
            "rows_updated": 0,
            "rows_after": row_count + name.startswith("dim_"),
            "status": "SUCCESS",
            "logged_at": time,
        }
        for name, row_count in plain.star_sizes().items()
        for run_no, time in RUN_TIMES.items()
    ]


@_model
def warehouse_full_build(plain):
    plain.drop_entities()
    return _order_report(plain.build(RUN_TIMES[1]))


@_model
def warehouse_files_to_star(plain):
    plain.load_files()
    return _order_report(plain.build(RUN_TIMES[1]))


@_model
def warehouse_incremental_run(plain):
    first_time = datetime(2025, 1, 1)
    second_time = RUN_TIMES[1]
    initial_facts, facts = _facts_of_two_runs(plain, first_time, second_time)
    versions = {
        f["orders_src_id"]: (f["products_src_id"], f["since"]) for f in initial_facts
    }
    for fact in facts:
        old_version = versions.get(fact["orders_src_id"])
        fact["insert_dt"] = first_time if old_version else second_time
        fact["update_dt"] = (
            first_time
            if old_version == (fact["products_src_id"], fact["since"])
            else second_time
        )
    excluded_columns = (
        "order_status",
        "city",
        "country",
        "discounts_src_id",
        "discount_rate",
    )
    return _drop_columns(_order_report(facts), *excluded_columns, "gross_amount")


@_model
def sales_summary_refresh(plain):
    amounts = defaultdict(lambda: ([], []))
    for run, facts in enumerate(
        _facts_of_two_runs(plain, datetime(2025, 1, 1), RUN_TIMES[1])
    ):
        for fact in facts:
            group_key = (
                fact["order_dt"].replace(day=1),
                fact["prod_category"],
                fact["country"],
            )
            amounts[group_key][run].append(fact["net_amount"])
    columns = "order_month prod_category country orders_before net_before orders_after net_after"
    rows = []
    for group_key, amounts_by_run in amounts.items():
        before, after = (
            (len(run_amounts), sum(run_amounts)) for run_amounts in amounts_by_run
        )
        action = "keep" if before == after else "update"
        action = "insert" if not before[0] else "delete" if not after[0] else action
        rows.append(
            dict(
                zip(columns.split(), group_key + before + after, strict=True),
                action=action,
            )
        )
    return rows


@_model
def delivery_reconciliation(plain):
    plain.load_files()
    status_by_order = {
        fact["orders_src_id"]: "fact" for fact in plain.build(RUN_TIMES[1])
    }
    for order in plain.rows(render_sql("check_orders_lost_before_fact")):
        if order["reason"] != "repeated_number":
            status_by_order[order["orders_src_id"]] = order["reason"]
    status_by_order |= {None: "no_number", "n.a.": "no_date"}
    rows = []
    for feed in FEEDS:
        for file in plain.rows(f"FROM feed_files WHERE feed = '{feed.name}'"):
            records, counts = parse_csv(file["content"], len(feed.fields)), Counter()
            for order_number, occurrences in Counter(
                record[0] for record in records or []
            ).items():
                counts[status_by_order.get(order_number, "not_stored")] += 1
                counts["no_number" if order_number is None else "repeated_in_file"] += (
                    occurrences - 1
                )
            status_counts = (
                {"refused": None} if records is None else +counts or {"empty": 0}
            )
            outcome = "ERROR" if records is None else "SUCCESS"
            file_info = {"file_path": file["file_path"], "outcome": outcome}
            rows += [
                file_info | {"fate": status, "records": count}
                for status, count in status_counts.items()
            ]
    return rows


@_model
def star_publish_gate(plain):
    limits = {"address": 100, "cust_type": 20, "order_status": 20, "payment_type": 20}

    def exceeds_column_limits(row):
        overflows = (abs(v) >= 10**8 for v in row.values() if isinstance(v, Decimal))
        too_long = (
            len(v) > limits.get(name, 50)
            for name, v in row.items()
            if isinstance(v, str)
        )
        return any(overflows) or any(too_long)

    plain.build(RUN_TIMES[1])
    # The SQL for these dimensions replays two loads; a uniform insert_dt reduces that to one.
    for name in ("ce_discounts", "ce_orders", "ce_payments"):
        plain.rows(f"UPDATE {name} SET insert_dt = '{RUN_TIMES[1]}'")
    rows, rejected_key_columns = [], []
    for table, source_count in zip(
        STAR_TABLES, plain.star_sizes().values(), strict=True
    ):
        is_versioned = "is_active" in table.columns
        sql = "FROM dim_products" if is_versioned else render_sql(f"{table.name}_load")
        source_rows = plain.rows(sql)
        is_dimension = table is not FCT_ORDERS
        oversize_count = sum(map(exceeds_column_limits, source_rows))
        facts = [] if is_dimension else source_rows
        orphan_count = sum(
            any(fact[key] != "n.a." for key in rejected_key_columns) for fact in facts
        )
        if oversize_count and is_dimension:
            rejected_key_columns.append(table.code_column)
        rows.append(
            {
                "table_name": table.name,
                "offered_rows": source_count,
                "oversize_rows": oversize_count,
                "orphan_rows": orphan_count,
                "outcome": "ERROR" if oversize_count or orphan_count else "SUCCESS",
                "rows_after": is_dimension
                + (0 if oversize_count or orphan_count else source_count),
            }
        )
    return rows


@_model
def warehouse_restart(plain):
    plain.drop_entities()
    plain.build(RUN_TIMES[1])
    row_counts = {table.name: plain.count(table.name) - 1 for table in ENTITY_TABLES}
    completed_tables = list(row_counts)[: list(row_counts).index("ce_orders")]
    return [
        {
            "table_name": name,
            "rows_at_stop": row_count if name in completed_tables else 0,
            "rows_final": row_count,
            "logged_inserts": row_count,
        }
        for name, row_count in (row_counts | plain.star_sizes()).items()
    ]


@_model
def check_entity_columns(plain):
    short_columns = "orders_src_id order_status discounts_src_id cust_type payments_src_id payment_type"
    limits = dict.fromkeys(short_columns.split(), 20) | {"address": 100, "is_active": 1}
    rows = []
    for table in ENTITY_TABLES:
        table_rows = plain.rows(f"FROM {table.name}")
        for name, data_type in table.columns.items():
            limit = limits.get(name, 50) if data_type.typeName() == "string" else None
            lengths = [
                len(row[name]) for row in table_rows if isinstance(row[name], str)
            ]
            violations = {
                "null_rows": sum(row[name] is None for row in table_rows),
                "too_long_rows": sum(length > limit for length in lengths),
            }
            rows.append(
                {
                    "table_name": table.name,
                    "column_name": name,
                    "length_limit": limit,
                    "empty_rows": lengths.count(0),
                    "max_length": max(lengths, default=None),
                    "passed": not any(violations.values()),
                    **violations,
                }
            )
    return rows


@_model
def city_spelling_suggestions(plain):
    known_cities = plain.rows("SELECT city_id, cities_src_id AS name FROM ce_cities")
    staged_counts = Counter(
        row["city"] for row in plain.rows(render_sql("staged_rows"))
    )
    rows = []
    for city in set(staged_counts) - {None} - {row["name"] for row in known_cities}:
        candidates = [
            (
                edit_distance(city.strip(" ").lower(), name.strip(" ").lower()),
                city_id,
                name,
            )
            for city_id, name in map(dict.values, known_cities)
            if city_id != -1
        ]
        best_match = min(
            (match for match in candidates if match[0] <= 2), default=[None] * 3
        )
        suggestion = dict(
            zip(["distance", "city_id", "suggested_city"], best_match, strict=True)
        )
        rows.append(dict(suggestion, city=city, staged_rows=staged_counts[city]))
    return rows


@_model
def customer_identity_groups(plain):
    codes_by_identity = defaultdict(set)
    for row in plain.rows("FROM src_individual_sales WHERE customercode IS NOT NULL"):
        parts = [
            row[name] for name in ("customer_name", "customer_surname", "postalcode")
        ]
        identity = tuple((part or "").strip(" ").lower() for part in parts)
        codes_by_identity[identity if all(identity) else row["customercode"]].add(
            row["customercode"]
        )
    return [
        {"customercode": code, "master_code": min(group), "group_size": len(group)}
        for code, group in find_components(list(codes_by_identity.values())).items()
    ]
