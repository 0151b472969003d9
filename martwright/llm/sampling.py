"""Deterministic, bounded-size sampling for model fitting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, lit, substring

from martwright.llm.expressions import uniform


def compute_sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return a threshold on uniform values that is very likely to keep at least ``sample_size`` rows."""
    return (sample_size + 6 * math.sqrt(sample_size) + 20) / max(total_rows, 1)


def bounded_sample(df: DataFrame, sample_size: int, *keys: Column | str) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, in hash order.

    Rows are pre-filtered so that only slightly more than ``sample_size`` are shuffled.
    """
    uniform_hash = uniform(*keys)
    return (
        df.filter(uniform_hash < compute_sampling_threshold(sample_size, df.count()))
        .orderBy(uniform_hash)
        .limit(sample_size)
    )


def sample_passage(text: Column, max_length: Column, uniform_value: Column) -> Column:
    """Return up to ``max_length`` characters, starting at an offset chosen by ``uniform_value``."""
    max_offset = greatest(length(text) - max_length, lit(0))
    return substring(
        text, (uniform_value * (max_offset + 1)).cast("int") + 1, max_length
    )
