"""Readers for the Parquet tables in a corpus folder."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.folders import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Approximate maximum size of a Parquet row group. Spark cannot split a row group across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_and_repartition(spark, f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return _read_and_repartition(spark, f"{folder}/pages.parquet")


def _read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    """Read a table and repartition it if a single task would otherwise process all of it.

    Processing the text costs more than shuffling it.
    """
    df = spark.read.parquet(path)
    file_sizes = list(
        islice((f.size for f in Folder(spark, path).files() if not f.is_hidden), 2)
    )
    if len(file_sizes) == 1 and file_sizes[0] <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
