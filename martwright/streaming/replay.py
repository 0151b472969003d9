"""Replay historical data through a stream to test it.

The history is split into time buckets. After each bucket is delivered, the stream resumes from
its checkpoint, processes the available data, and stops.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.dates import time_sql
from martwright.model.feeds import FEEDS, Feed
from martwright.session import settings, run_concurrently
from martwright.sources.archive import manifest_of, unpack
from martwright.sources.scratch import ScratchDirectory
from martwright.sources.warehouse import Warehouse
from martwright.streaming.inbox import build_inbox_writer, read_staged_stream
from martwright.streaming.sink import StreamLoad


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_staged_rows(
    warehouse: Warehouse, load: StreamLoad, staged: DataFrame, num_buckets: int = 2
) -> None:
    """Replay staged rows through a load in ``refresh_dt`` order, without splitting deliveries."""
    columns = [name for name in load.columns if name not in ("feed", "feed_rank")]
    filtered_df = staged.filter(load.condition)
    bucketed_df = filtered_df.select(
        _time_bucket(filtered_df, "refresh_dt", num_buckets).alias("wave"),
        "feed",
        *columns,
    )
    with ScratchDirectory(warehouse.spark) as landing:
        bucketed_df.write.parquet(landing.path("waiting"), partitionBy=["wave", "feed"])
        for bucket in range(num_buckets):
            for feed in FEEDS:
                landing.make(feed.name)
                if landing.exists(
                    partition_dir := f"waiting/wave={bucket}/feed={feed.name}"
                ):
                    landing.publish(partition_dir, f"{feed.name}/{bucket}")
            run_available_now(
                load.writer(
                    warehouse, read_staged_stream(warehouse.spark, landing.location)
                )
            )


def replay_files(
    warehouse: Warehouse, archive: DataFrame, num_buckets: int = 2
) -> None:
    """Replay archived CSV files into each feed's watched directory in ``delivered_at`` order."""
    bucketed_df = archive.withColumn(
        "wave", _time_bucket(archive, "delivered_at", num_buckets)
    )
    manifest = manifest_of(archive)

    def replay_feed(inbox: ScratchDirectory, feed: Feed) -> None:
        for bucket in range(num_buckets):
            feed_dir = unpack(bucketed_df.filter(f"wave = {bucket}"), feed, inbox)
            run_available_now(build_inbox_writer(warehouse, feed, feed_dir, manifest))

    # Cap file listing parallelism: by default Spark would launch one task per file in a batch.
    spark = warehouse.spark
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with settings(spark, listing_conf), ScratchDirectory(spark) as inbox:
        run_concurrently(spark, *(partial(replay_feed, inbox, feed) for feed in FEEDS))


def _time_bucket(df: DataFrame, time_column: str, num_buckets: int) -> Column:
    """Return the zero-based index of the equal-width time bucket that each row falls in."""
    min_time, max_time = df.selectExpr(
        f"min({time_column})", f"max({time_column})"
    ).first()
    bounds = (
        [
            min_time + (max_time - min_time) / num_buckets * i
            for i in range(1, num_buckets)
        ]
        if min_time
        else []
    )
    return expr(
        " + ".join(
            ["0", *(f"int({time_column} > {time_sql(bound)})" for bound in bounds)]
        )
    )
