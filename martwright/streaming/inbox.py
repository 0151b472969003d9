"""File stream sources for delivered CSV files and staged Parquet rows.

Files must be moved into a watched directory atomically and never modified afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.dates import utc_now
from martwright.model.feeds import FEEDS, Feed
from martwright.operators.frames import union_all
from martwright.sources.csv_records import located_lines, passed_over
from martwright.sources.load_log import Draft
from martwright.sources.tables import with_feed_columns
from martwright.sources.warehouse import Warehouse
from martwright.staging.files import draft_merge
from martwright.streaming.sink import StreamLoad

# Moving a file preserves its mtime, and by default Spark skips files a week older than the newest.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def build_inbox_writer(
    warehouse: Warehouse, feed: Feed, inbox_dir: str, manifest: DataFrame | None = None
) -> DataStreamWriter:
    """Build a stream writer that merges CSV files arriving under ``inbox_dir``.

    The caller sets a trigger and starts it. Each batch is merged as in ``load_files``, so the
    result does not depend on how files are batched. Malformed files are logged and quarantined
    without stopping the stream. Empty and hidden files, which Spark skips, are logged once, with
    the next batch.
    """

    def draft_batch(snapshot: Warehouse, lines: DataFrame) -> list[Draft]:
        if not (skipped_files := passed_over(snapshot.spark, inbox_dir)).isEmpty():
            logged_files = snapshot[feed.file_log].selectExpr("file_path AS location")
            lines = lines.unionByName(
                skipped_files.join(logged_files, "location", "left_anti")
            )
        return draft_merge(snapshot, feed, lines, utc_now(), manifest)

    source_df = warehouse.spark.readStream.options(**_FILE_STREAM_OPTIONS).text(
        inbox_dir, lineSep="\n"
    )
    lines = located_lines(source_df)
    return StreamLoad(feed.table, tuple(lines.columns), draft_batch).writer(
        warehouse, lines
    )


def read_staged_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream staged rows from the Parquet files arriving under ``<landing_dir>/<feed>``."""

    def read_feed_stream(feed: Feed) -> DataFrame:
        reader = spark.readStream.schema(feed.table.schema).options(
            **_FILE_STREAM_OPTIONS
        )
        return with_feed_columns(reader.parquet(f"{landing_dir}/{feed.name}"), feed)

    return union_all(map(read_feed_stream, FEEDS))
