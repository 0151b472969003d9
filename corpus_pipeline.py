"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last return only the columns of
``documents``. See the individual operators for how nulls, duplicate rows and empty tables are
handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from martwright.llm.jobs import SOURCE_WEIGHTS, build_packing_plan
from martwright.llm.mixing import plan_mix, take_copies
from martwright.llm.quality_rules import apply_quality_rules
from martwright.llm.secret_scan import fit_secret_tagger, mask_secrets
from martwright.llm.simhash import drop_near_duplicates
from martwright.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from martwright.sources.scratch import materialize


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    evaluated_df = apply_quality_rules(
        docs, read_labels(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    masked_df = mask_secrets(docs, fit_secret_tagger(docs))
    n_chars = when(col("n_masked") > 0, length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies share an id."""
    return take_copies(plan_mix(docs, SOURCE_WEIGHTS, keep=DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a position in a training sequence, including tokens of repeated rows."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", reject_junk),
    ("simhash_near_dedup", drop_copies),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
