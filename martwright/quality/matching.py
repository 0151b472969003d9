"""Fuzzy matching and entity resolution for likely duplicates with different codes or spellings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif

from martwright.functions.text import normalize_text
from martwright.model.feeds import STAGED_ROWS
from martwright.model.table import Table
from martwright.operators.components import connected_components
from martwright.operators.fuzzy import fuzzy_join_names
from martwright.operators.joins import anti_join, lookup
from martwright.operators.picking import first_per_key
from martwright.plans.layers import get_non_default_rows
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables

_IDENTITY_COLUMNS = ["customer_name", "customer_surname", "postalcode"]


def suggest_spellings(
    tables: Tables, table: Table, field: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest existing member for each staged ``field`` value missing from ``table``.

    Matching ignores case and surrounding spaces. Candidates are ranked by edit distance, with
    ties broken by lowest ID. The suggestion is null if none is within ``max_distance`` edits.
    """
    code_column = table.code_column
    staged_df = tables[STAGED_ROWS].select(field).dropna()
    value_counts_df = staged_df.groupBy(field).agg(expr("count(*) AS staged_rows"))
    existing_df = tables[table].selectExpr(f"{code_column} AS {field}")
    unmatched_df = materialize(
        anti_join(value_counts_df, existing_df, [field]).withColumn(
            "probe", normalize_text(field)
        )
    )
    members_df = get_non_default_rows(tables, table).select(
        normalize_text(code_column).alias("name"),
        table.id_column,
        col(code_column).alias(f"suggested_{field}"),
    )
    candidates_df = fuzzy_join_names(
        unmatched_df.select("probe").distinct(),
        first_per_key(members_df, ["name"], [table.id_column]),
        max_distance,
    )
    best_matches_df = first_per_key(
        candidates_df, ["probe"], ["distance", table.id_column]
    )
    return lookup(unmatched_df, best_matches_df, ["probe"]).drop("probe", "name")


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Map each ``customercode`` to its identity group's master (smallest) code and size.

    Two codes are linked if they were ever staged with the same first name, surname and postal
    code, ignoring case and surrounding spaces. Matching is transitive, so a code whose address
    or surname changed can connect groups. Each code is linked only to the smallest code with
    the same identity, which keeps the edge count linear even for very common identities.
    """
    identities_df = materialize(
        customers_df.filter("customercode IS NOT NULL")
        .select(
            "customercode",
            *(nullif(normalize_text(c), lit("")).alias(c) for c in _IDENTITY_COLUMNS),
        )
        .distinct()
    )
    complete_df = identities_df.dropna()
    min_codes_df = complete_df.groupBy(*_IDENTITY_COLUMNS).agg(
        expr("min(customercode) AS b")
    )
    edges_df = lookup(complete_df, min_codes_df, _IDENTITY_COLUMNS, "inner").selectExpr(
        "customercode AS a", "b"
    )
    master_codes_df = connected_components(edges_df).selectExpr(
        "node AS customercode", "root AS master_code"
    )
    group_sizes_df = master_codes_df.groupBy("master_code").agg(
        expr("count(*) + 1 AS group_size")
    )
    resolved_df = (
        identities_df.select("customercode")
        .distinct()
        .join(master_codes_df, "customercode", "left")
        .withColumn("master_code", coalesce("master_code", "customercode"))
    )
    result_df = lookup(
        resolved_df, group_sizes_df, ["master_code"], defaults={"group_size": 1}
    )
    return result_df.select("customercode", "master_code", "group_size")
