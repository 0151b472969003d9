"""Match names by edit distance without a cross join.

Implements the pigeonhole filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011). If a name
is split into k + 1 segments, any string within k edits contains one segment unchanged, near its
original position. Joining on segments therefore finds every match, and the number of join keys
per name does not depend on its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein


def fuzzy_join_names(
    probes_df: DataFrame, names_df: DataFrame, max_distance: int
) -> DataFrame:
    """Join each ``probe`` to every ``name`` within a Levenshtein distance of ``max_distance``.

    Returns the columns of both sides plus ``distance``, measured in code points. A pair appears
    once per matching segment.
    """
    k = max_distance
    start_sql = f"part * name_length div {k + 1}"
    length_sql = f"(part + 1) * name_length div {k + 1} - {start_sql}"
    name_segments_df = names_df.selectExpr(
        "*", "length(name) AS name_length", f"explode(sequence(0, {k})) AS part"
    ).withColumn("segment", expr(f"substr(name, {start_sql} + 1, {length_sql})"))

    # At least one unchanged segment has at most `part` edits before it and `k - part` after it.
    alignments = ", ".join(
        f"({part}, {length_diff}, {shift})"
        for part in range(k + 1)
        for length_diff in range(-k, k + 1)
        for shift in range(-part, part + 1)
        if abs(length_diff - shift) <= k - part
    )
    probe_segments_df = (
        probes_df.selectExpr(
            "*", f"inline(array({alignments})) AS (part, longer_by, shift)"
        )
        .withColumn("name_length", expr("length(probe) - longer_by"))
        .filter(f"name_length >= 0 AND {start_sql} + shift >= 0")
        .withColumn(
            "segment", expr(f"substr(probe, {start_sql} + shift + 1, {length_sql})")
        )
    )
    distance = levenshtein("probe", "name", k).alias("distance")
    return (
        probe_segments_df.join(name_segments_df, ["name_length", "part", "segment"])
        .select(*probes_df.columns, *names_df.columns, distance)
        .filter("distance >= 0")
    )
