"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.folders import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


class ScratchDirectory(Folder):
    """A temporary directory that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/martwright-{uuid4().hex}")
        self._spark = spark
        self.make(".")
        self._file_system.deleteOnExit(self._resolve("."))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._resolve("."), True)
        self._file_system.cancelDeleteOnExit(self._resolve("."))

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate lineage and get size statistics."""
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store the result until the application exits."""
    return ScratchDirectory(df.sparkSession).keep(df)
