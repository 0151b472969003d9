"""Generate a small export of edge-case rows. All values are synthetic.

Values have low cardinality, so duplicate keys and ties are common. They include nulls, empty
strings, placeholders used as real codes, unparseable and extreme numbers, and dangling foreign keys.
"""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from martwright.model.entities import ENTITY_TABLES
from martwright.model.feeds import FEED_FILES, FEEDS, STAGING_TABLES, Feed
from martwright.model.table import OPEN_END_TIMESTAMP, Table
from martwright.operators.frames import create_arrow_table

EXPORTED_TABLES = (FEED_FILES, *STAGING_TABLES, *ENTITY_TABLES)

TIMES = [
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2022, 4, 1),
    datetime(2023, 2, 14, 9, 30),
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 5),
    datetime(2025, 1, 5, 0, 0, 0, 1),
    datetime(2025, 10, 1, 2),
]
DAYS = [
    "1900-01-01",
    "2021-11-30",
    "2022-01-01",
    "2022-04-01",
    "2023-01-01",
    "2023-01-28",
    "2023-01-29",
    "2023-02-14",
    "2023-03-31",
    "2024-02-29",
    "2024-08-15",
    "2024-11-16",
    "2024-11-17",
    "2025-12-31",
    "2026-01-01",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "n.a.",
    "n.a",
    "N.A.",
    "ALL",
    'say "hi", \\',
    "two\r\nlines",
    "😀",
    "～",
]
_PRICES = ["10.0", "10.00", "0.05", "19.995", " 7.5 ", "+3", "-0.005", "99999999.99"]
_INVALID_NUMBERS = [
    "",
    "1e3",
    "12,50",
    ".5",
    "5.",
    "7\n",
    "\t7",
    "٣",
    "99999999.995",
    "3000000000",
]
_INVALID_DATES = [
    "",
    "2025-02-30",
    "2024-1-5",
    "1899-12-31",
    "2024-01-05 10:00",
    " 2024-01-05 ",
]
_CITIES = [
    "Alder",
    "alder ",
    "Aldre",
    "Birch",
    "BİRCH",
    "Birchwood",
    "Ab",
    "Çedar",
    "Ceder",
    "Elm",
]


def _generate_codes(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(count)]


# Maps each staging field to (typical values, edge-case values).
_STAGED_VALUE_POOLS = {
    "ordernumber": (_generate_codes("", 260), _EDGE_CASE_TEXTS),
    "quantityordered": (
        ["1", "2", "03", "-4", " 5 ", "0", "2147483647"],
        ["3.0", *_INVALID_NUMBERS],
    ),
    "price_each": (_PRICES, _INVALID_NUMBERS),
    "cogs_each": (_PRICES[:4], _INVALID_NUMBERS),
    "total_sales": (["10", "20.00", "0"], _INVALID_NUMBERS),
    "orderdate": (DAYS, _INVALID_DATES),
    "status": (["Delivered", "Cancelled", "Returned", "cancelled"], _EDGE_CASE_TEXTS),
    "qtr": (["1", "4", "-2147483648"], _INVALID_NUMBERS),
    "month": (["1", "03", "11"], _INVALID_NUMBERS),
    "year": (["2023", "2024", "25"], _INVALID_NUMBERS),
    "product_group": (_generate_codes("Group ", 4), _EDGE_CASE_TEXTS),
    "product_group_code": (_generate_codes("G", 4), _EDGE_CASE_TEXTS),
    "productcode": (["P0"] * 8 + _generate_codes("P", 20), _EDGE_CASE_TEXTS),
    "customername": (_generate_codes("Firm ", 3), _EDGE_CASE_TEXTS),
    "customer_name": (["Ana", " ANA", "Bo", "Émile", "émile", "Dee"], _EDGE_CASE_TEXTS),
    "customer_surname": (_generate_codes("Surname ", 25), _EDGE_CASE_TEXTS),
    "customercode": (["C0"] * 15 + _generate_codes("C", 70), _EDGE_CASE_TEXTS),
    "customertype": (["Retail", "Trade"], _EDGE_CASE_TEXTS),
    "postalcode": (_generate_codes("00", 25), _EDGE_CASE_TEXTS),
    "address": (_generate_codes("Lane ", 5), ["long " * 500, *_EDGE_CASE_TEXTS]),
    "city": (_CITIES, _EDGE_CASE_TEXTS),
    "country": (_generate_codes("Land ", 5), _EDGE_CASE_TEXTS),
    "discount_code": (_generate_codes("D", 12), _EDGE_CASE_TEXTS),
    "discount_rate": (["5", "10", "12.5", "12.49", "-0.5", "150"], _INVALID_NUMBERS),
    "payment_code": (_generate_codes("PAY", 200), _EDGE_CASE_TEXTS),
    "payment_method": (["Card", "Cash"], _EDGE_CASE_TEXTS),
}

# Maps entity string columns to the staging fields they are sourced from.
_SOURCE_FIELD_BY_COLUMN = {
    "countries_src_id": "country",
    "cities_src_id": "city",
    "addresses_src_id": "postalcode",
    "postal_code": "postalcode",
    "product_categories_src_id": "product_group_code",
    "prod_category": "product_group",
    "products_src_id": "productcode",
    "orders_src_id": "ordernumber",
    "order_status": "status",
    "discounts_src_id": "discount_code",
    "customers_src_id": "customercode",
    "cust_first_name": "customer_name",
    "cust_last_name": "customer_surname",
    "cust_company_name": "customername",
    "cust_type": "customertype",
    "payments_src_id": "payment_code",
    "payment_type": "payment_method",
}
_ENTITY_ROW_COUNTS = {
    "country_id": 6,
    "city_id": 8,
    "address_id": 25,
    "prod_category_id": 4,
    "prod_id": 70,
    "order_id": 240,
    "discount_id": 12,
    "cust_id": 80,
    "payment_id": 400,
}


def write_export(
    folder: Path, rows: Mapping[Table, Iterable[Mapping[str, object]]]
) -> str:
    """Write an export as Parquet. Omitted tables are empty and omitted columns are null."""
    for table in EXPORTED_TABLES:
        values = (
            [row.get(name) for name in table.columns] for row in rows.get(table, ())
        )
        pq.write_table(
            create_arrow_table(table.columns, values), folder / f"{table.name}.parquet"
        )
    return str(folder)


def write_edge_case_export(
    folder: Path,
    seed: int = 0,
    no_default_row: Iterable[Table] = (),
    own_payments: bool = False,
) -> str:
    """Write a seeded edge-case export, omitting the default row from ``no_default_row`` tables.

    With ``own_payments``, no two staged orders share a payment code.
    """
    rng = random.Random(seed)
    rows = {feed.table: _generate_staged_rows(rng, feed) for feed in FEEDS}
    rows |= {table: _generate_entity_rows(rng, table) for table in ENTITY_TABLES}
    for row in (row for table in STAGING_TABLES for row in rows[table] if own_payments):
        row["payment_code"] = f"for {row['ordernumber']}"
    for table in no_default_row:
        rows[table].remove(table.default_row)
    return write_export(folder, {**rows, FEED_FILES: _files(rng)})


def build_csv_text(
    feed: Feed, records: Iterable[Mapping[str, str | None]], line_sep: str = "\n"
) -> str:
    """Serialize records as CSV text with a header. Missing fields are written as null."""

    def escape_field(value: str | None) -> str:
        if value is None or (value and not set(value) & set(',"\r\n')):
            return value or ""
        return '"' + value.replace('"', '""') + '"'

    lines = [
        ",".join(escape_field(record.get(name)) for name in feed.fields)
        for record in records
    ]
    return line_sep.join([",".join(feed.fields), *lines]) + line_sep


def _random_value(rng: random.Random, field: str) -> str:
    typical_values, edge_cases = _STAGED_VALUE_POOLS[field]
    return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)


def _random_record(rng: random.Random, feed: Feed) -> dict:
    return {
        name: None if rng.random() < 0.06 else _random_value(rng, name)
        for name in feed.fields
    }


def _generate_staged_rows(rng: random.Random, feed: Feed) -> list[dict]:
    rows = [
        _random_record(rng, feed) | {"refresh_dt": rng.choice(TIMES)}
        for _ in range(200)
    ]
    redelivered = [
        row | {"refresh_dt": rng.choice(TIMES)} for row in rng.sample(rows, 15)
    ]
    near_duplicates = [
        row | {field: _random_value(rng, field)}
        for row in rng.sample(rows, 40)
        for field in rng.sample(feed.fields[1:], 2)
    ]
    rows += rng.sample(rows, 15) + redelivered + near_duplicates
    return rng.sample(rows, len(rows))


def _generate_entity_rows(rng: random.Random, table: Table) -> list[dict]:
    def generate_value(name: str) -> object:
        if name in _ENTITY_ROW_COUNTS:
            return rng.choice(
                [-1, -1, 999] if rng.random() < 0.1 else range(_ENTITY_ROW_COUNTS[name])
            )
        if (
            field := _SOURCE_FIELD_BY_COLUMN.get(name, name)
        ) in _STAGED_VALUE_POOLS and name not in choices:
            return _random_value(rng, field)
        return rng.choice(choices[name])

    amounts = [Decimal(text) for text in ("10.00", "0.05", "20.00", "7.50", "-0.01")]
    choices = {
        "price_each": amounts,
        "cost_each": amounts[:2],
        "quantity": [1, 2, 3, -4, 0, 1000],
        "order_dt": [date.fromisoformat(day) for day in DAYS],
        "discount_rate": [0, 10, 13, 50, 150, -1],
        "insert_dt": TIMES,
        "update_dt": TIMES,
        "is_active": ["Y", "N"],
        "end_dt": [*TIMES, *[OPEN_END_TIMESTAMP] * 8],
        "source_system": [feed.source_system for feed in FEEDS],
        "source_entity": [feed.source_entity for feed in FEEDS] * 5 + ["MANUAL"],
    }
    rows = [
        {name: generate_value(name) for name in table.columns}
        | {table.id_column: row_id}
        for row_id in range(1, _ENTITY_ROW_COUNTS[table.id_column])
    ]
    return rng.sample([table.default_row, *rows], len(rows) + 1)


def _files(rng: random.Random) -> list[dict]:
    files = [("other", "a,b\n1,2\n")]
    for feed in FEEDS:
        texts = []
        for _ in range(9):
            records = [_random_record(rng, feed) for _ in range(20)]
            for record in records[:10]:
                record |= {
                    "ordernumber": str(rng.randrange(254, 264)),
                    "cogs_each": "1",
                }
                record |= {
                    "customer_surname": "",
                    "price_each": rng.choice(["1.0", "1.00", None]),
                }
            texts.append(build_csv_text(feed, records, rng.choice(["\n", "\r\n"])))
        # Deliberately malformed records: too few fields, too many fields, and an unclosed quote.
        bad_lines = ["1,2\n", "," * 30, "," * (len(feed.fields) - 1) + '"']
        malformed = [
            text + bad_line for text, bad_line in zip(texts[:3], bad_lines, strict=True)
        ]
        edge_cases = [
            "",
            build_csv_text(feed, []),
            "\r\n\n" + texts[3] + "\n\r\n",
            texts[4].rstrip("\r\n"),
        ]
        files += [
            (feed.name, text)
            for text in [*malformed, *edge_cases, *texts[5:], texts[5]]
        ]
    dir_names = ["../up", "_hidden", "späť ü", "a:b*", "x" * 300]
    return [
        {
            "file_path": f"{rng.choice(dir_names)}/{index}.csv",
            "feed": feed,
            "delivered_at": rng.choice(TIMES[-3:]),
            "content": content,
        }
        for index, (feed, content) in enumerate(files)
    ]
