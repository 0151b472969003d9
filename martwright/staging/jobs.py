"""Staging jobs that run on an export folder. All writes go to a temporary warehouse."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.model.feeds import (
    COMPANY,
    FEED_FILES,
    FEEDS,
    INDIVIDUAL,
    STAGED_ROWS,
    STAGING_TABLES,
    Feed,
)
from martwright.model.table import BIGINT, TEXT, Table
from martwright.operators.frames import union_all
from martwright.plans.runner import replace_tables
from martwright.plans.trial import LOAD_TIME
from martwright.session import run_concurrently
from martwright.sources.archive import archived_lines, files_of, manifest_of, unpack
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.tables import Export, file_log
from martwright.sources.warehouse import Warehouse, open_tables
from martwright.staging.files import load_files, load_lines, validate_files
from martwright.staging.rows import QUARANTINED_ROWS, conform_staged_rows
from martwright.staging.upkeep import deduplicate, quarantine_faulty_rows

FILE_VALIDATION_RESULTS = Table(
    "file_verdicts",
    {
        "file_path": TEXT,
        "feed": TEXT,
        "verdict": TEXT,
        "records": BIGINT,
        "null_order_records": BIGINT,
        "repeated_order_records": BIGINT,
    },
    partition_column="verdict",
)
QUARANTINED_FILES = replace(FEED_FILES, name="feed_files_quarantined")


def company_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the company feed's pending CSV files into its staging table, and return the table."""
    return _load_pending_files(Export(spark, folder), COMPANY)


def individual_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the individual feed's pending CSV files into its staging table, and return it."""
    return _load_pending_files(Export(spark, folder), INDIVIDUAL)


def staging_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pending files of both feeds, and return each file's audit row."""
    export = Export(spark, folder)
    warehouse = Warehouse.temporary(spark).adopt(export, STAGING_TABLES)

    def load_feed(feed: Feed) -> None:
        load_lines(
            warehouse,
            feed,
            archived_lines(files_of(export[FEED_FILES], feed)),
            LOAD_TIME,
        )

    run_concurrently(spark, *(partial(load_feed, feed) for feed in FEEDS))
    return file_log(warehouse).drop("logged_at")


def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the structure of every pending file, and copy malformed files to quarantine.

    Results are partitioned by ``verdict``, so the 'ok' partition lists the files to load.
    """
    archive = Export(spark, folder)[FEED_FILES]
    warehouse = Warehouse.temporary(spark)
    results = union_all(
        validate_files(archived_lines(files_of(archive, feed)), feed) for feed in FEEDS
    )
    replace_tables(
        warehouse, "validate_files", {FILE_VALIDATION_RESULTS: results}, LOAD_TIME
    )
    malformed = warehouse[FILE_VALIDATION_RESULTS].filter("verdict = 'malformed'")
    quarantined = archive.join(malformed, "file_path", "left_semi")
    replace_tables(
        warehouse, "quarantine_files", {QUARANTINED_FILES: quarantined}, LOAD_TIME
    )
    return warehouse[FILE_VALIDATION_RESULTS].select(*FILE_VALIDATION_RESULTS.columns)


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Split staged rows into accepted and quarantined, and return one row per validation error."""
    warehouse = Warehouse.temporary(spark)
    quarantine_faulty_rows(warehouse, LOAD_TIME, open_tables(spark, folder))
    return warehouse[QUARANTINED_ROWS].selectExpr(
        "feed", "ordernumber", "refresh_dt", "inline(faults)"
    )


def staging_deduplicate(
    spark: SparkSession, folder: str, feed: Feed = INDIVIDUAL
) -> DataFrame:
    """Rewrite a staging table with the latest row per order, and count the duplicates removed."""
    warehouse = Warehouse.temporary(spark).adopt(Export(spark, folder), [feed.table])
    return deduplicate(warehouse, feed, LOAD_TIME)


def feeds_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Return both feeds conformed to one typed schema, with source lineage columns."""
    return conform_staged_rows(open_tables(spark, folder)[STAGED_ROWS])


def _load_pending_files(export: Export, feed: Feed) -> DataFrame:
    archive = export[FEED_FILES]
    warehouse = Warehouse.temporary(export.spark).adopt(export, [feed.table])
    with ScratchDirectory(export.spark) as landing_dir:
        load_files(
            warehouse,
            feed,
            unpack(archive, feed, landing_dir),
            LOAD_TIME,
            manifest_of(archive),
        )
    return warehouse[feed.table]
