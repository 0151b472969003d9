"""Jobs that run the corpus operators on a folder of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from martwright.llm.html_extraction import extract_main_text, infer_wrappers
from martwright.llm.importance import fit_log_ratios, resample
from martwright.llm.language import fit_language_model, identify_languages
from martwright.llm.mixing import plan_mix
from martwright.llm.packing import split_into_chunks, pack_chunks
from martwright.llm.quality_rules import apply_quality_rules
from martwright.llm.secret_scan import PATTERNS, fit_secret_tagger, scan_secrets
from martwright.llm.simhash import near_duplicate_groups
from martwright.llm.tables import read_documents, read_labels, read_pages
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizing import tokenizer_path
from martwright.llm.winnowing import Winnowing

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the credentials in each document, with counts and a digest of the pattern matches."""
    docs = read_documents(spark, folder)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return concat_ws(",", spans)

    return scan_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, folder)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    held_out_flag = coalesce(held_out, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out_flag, "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and decide whether to keep it."""
    docs = read_documents(spark, folder)
    labels = read_labels(spark, folder)
    results = apply_quality_rules(docs, labels, keep=["doc_id"])
    return results.withColumn("broken_rules", concat_ws(",", "broken_rules"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_pages(spark, folder)
    return extract_main_text(pages, infer_wrappers(pages), keep=["page_id", "url"])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's winnowing fingerprints and their positions."""
    fingerprints = Winnowing().fingerprint("text")
    return read_documents(spark, folder).select("doc_id", fingerprints.alias("marks"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document's token chunks to positions in the training sequences."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    chunks = split_into_chunks(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS, with_ids=False
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return build_packing_plan(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's copy count, assigning source weights 5, 2 and 1 round-robin."""
    return plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS, keep=["doc_id"])


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and return the token tree used to recount after edits."""
    counts = count_tokens(
        read_documents(spark, folder), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select("doc_id", "n_tokens", "token_tree")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, folder), keep=["doc_id"])


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents similar to those labelled high quality, at the positive label rate."""
    docs = read_documents(spark, folder)
    labels = read_labels(spark, folder)
    target_flags = labels.groupBy("doc_id").agg(expr("min(quality) = 1 AS is_target"))
    positive_rate = target_flags.agg(expr("coalesce(avg(int(is_target)), 1D)")).first()[
        0
    ]
    log_ratios = fit_log_ratios(docs, target_flags.filter("is_target"))
    return resample(docs, log_ratios, positive_rate, keep=["doc_id"])


JOBS = (
    secret_findings,
    predicted_languages,
    quality_verdicts,
    page_texts,
    document_fingerprints,
    packed_pieces,
    source_mix,
    token_counts,
    near_duplicates,
    importance_sample,
)
