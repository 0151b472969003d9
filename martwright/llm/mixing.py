"""Mix sources to target weights by systematic sampling. Everything runs inside the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    map_from_arrays,
    pmod,
    size,
    spark_partition_id,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from martwright.llm.expressions import (
    pack_passthrough_columns,
    text_or_empty,
    unpack_passthrough_columns,
    words,
)
from martwright.llm.prefix_sums import (
    BUCKET_COLUMNS,
    hash_bucket_columns,
    with_prefix_sum,
)
from martwright.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")

# Expected copy counts are fixed-point multiples of 1 / _COPY, so their sums are exact in any order.
_COPY = 2**24
_SIZE_CLASSES_PER_DOUBLING = 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each document's copy count in the mix, given ``doc_id``, ``text`` and ``source``.

    The mix contains ``budget`` times the corpus word count, allocated to the sources by weight.
    ``weights`` is either a mapping by source (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to the other sources.

    Within a source, expected copy counts are summed cumulatively from one random offset, and a
    document gets one copy for each integer its interval crosses. Documents are sorted by size,
    which keeps the sampled word count within about one long document of the target. Documents of
    similar size are spread over many hash buckets, so a skewed source does not limit parallelism.

    Returns the ``keep`` columns (all by default), ``size`` in words, ``source_size``, the
    source's ``target``, the words ``taken`` and the number of ``copies``. A null text has size 0,
    null counts as its own source, and a source with no words is not sampled. The result depends on
    ``seed`` but not on input order or partitioning. Duplicate rows count as separate documents,
    and empty input returns an empty plan.
    """
    doc_hash = xxhash64("doc_id", "text", lit(seed))
    doc_sizes = materialize(
        docs.select(
            pack_passthrough_columns(docs, keep),
            _source_key(col("source")).alias("source"),
            size(words(text_or_empty())).cast("long").alias("size"),
            doc_hash.alias("draw"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), budget, max_copies
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    bucketed = doc_sizes.join(targets, "source").withColumns(
        {
            "expected": F.round(sampling_rate * _COPY).cast("long"),
            "size_class": floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING),
            **hash_bucket_columns(col("draw")),
        }
    )
    block_keys = ["size_class", *BUCKET_COLUMNS]
    prefix_sums = with_prefix_sum(
        bucketed, "expected", "before", ["source"], block_keys, ["size", "draw"]
    )
    offset = pmod(xxhash64("source", lit(seed)), lit(_COPY))
    copies = floor(((col("before") + offset) % _COPY + col("expected")) / _COPY)
    plan = prefix_sums.withColumns({"copies": copies, "taken": copies * col("size")})
    return unpack_passthrough_columns(plan, *PLAN_COLUMNS)


def take_copies(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document in the plan ``copies`` times."""
    exploded_copies = explode(array_repeat(lit(1), col("copies").cast("int")))
    return plan.withColumn("copies", exploded_copies).drop(*PLAN_COLUMNS)


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if is_mapping:
        keys = array(*(_source_key(lit(name)) for name in weights))
        weight = try_element_at(map_from_arrays(keys, lit(values)), col("source"))
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))

    # Range boundaries are sampled, so materialize the partition ids before they are read twice.
    partitioned = sources.repartitionByRange("source").withColumn(
        "slice", spark_partition_id()
    )
    unit_counts = materialize(partitioned).withColumn("one", lit(1))
    ranked = with_prefix_sum(unit_counts, "one", "rank", [], ["slice"], ["source"])
    weight_index = (col("rank") % len(values)).cast("int")
    return ranked.select(
        *sources.columns, get(lit(values), weight_index).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until the budget is allocated or every source is capped.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(capacity, weight * level)).drop(
                "weight"
            )
        level = next_level
