"""A SparkSession tuned for small test data, and helpers to build and compare DataFrames."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.model.table import Table
from martwright.operators.frames import create_literal_df
from martwright.session import build_session

# Keep small datasets spread across many partitions to mimic large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Enable code generation as in production; the test session disables it.
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


def build_test_session() -> SparkSession:
    """Build a local session that retries failed tasks once and skips codegen, as data is small."""
    spark = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "6g",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = {field.name: field.dataType for field in StructType.fromDDL(ddl)}
    return create_literal_df(spark, columns, rows)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a table's schema, filling missing columns with null."""
    values = ([row.get(name) for name in table.columns] for row in rows)
    return create_literal_df(spark, table.columns, values)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Count a block's ``tasks``, ``broadcasts``, and rows ``read``, ``shuffled`` and ``written``.

    ``shuffled by <key>`` counts queries with a shuffle whose first partitioning key is ``<key>``,
    and ``shuffled_bytes`` is the total shuffle write size.
    Metrics are read from a temporary event log and are only available after the block exits.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in (Path(log_dir) / "events").read_text().splitlines():
            event = json.loads(line)
            if event["Event"] == "SparkListenerJobStart":
                metrics["broadcasts"] += "broadcast exchange" in line
            if event["Event"].endswith("SQLExecutionStart"):
                keys = re.findall(
                    r"Exchange hashpartitioning\((?:greatest\()?(\w+)", line
                )
                metrics.update({f"shuffled by {key}" for key in keys})
            if task_metrics := event.get("Task Metrics"):
                metrics.update(
                    tasks=1,
                    read=task_metrics["Input Metrics"]["Records Read"],
                    shuffled=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ],
                    shuffled_bytes=task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ],
                    written=task_metrics["Output Metrics"]["Records Written"],
                )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality on the expected columns, rounding floats to 11 significant digits."""
    columns = list(expected[0]) if expected else []

    def to_multiset(rows: list[dict]) -> Counter:
        values = ([row[name] for name in columns] for row in rows)
        return Counter(
            tuple(f"{v:.11g}" if isinstance(v, float) else v for v in r) for r in values
        )

    assert to_multiset(actual) == to_multiset(expected), columns
