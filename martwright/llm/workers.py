"""Helpers for running NumPy and Arrow code on executors over size-bounded slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martwright.sources.scratch import ScratchDirectory

SLICE_BYTES = 2**18
_VECTOR_BLOCK_SIZE = 2048
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, even when running from a source directory."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and package_dir.is_dir():
            scratch_dir = ScratchDirectory(spark)
            zip_name = f"{package_dir.name}-modules.zip"
            scratch_dir.create(zip_name, _zip_package(package_dir))
            spark.sparkContext.addPyFile(scratch_dir.path(zip_name))
            _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts that exceed ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    input_cols: Sequence[Column | str],
    output_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema`` (DDL) by applying ``compute`` to ``input_cols``.

    ``compute`` receives Arrow arrays, sliced by the size of the first input's texts, and returns
    one sequence per output column. Other columns never leave the JVM.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    fields = to_arrow_type(schema)

    def compute_in_slices(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in text_slices(arrays[0], slice_bytes):
            values = compute(*(array[row_slice] for array in arrays))
            columns = [
                pa.array(v, field.type) for v, field in zip(values, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(fields)))
        return pa.chunked_array(chunks, fields).combine_chunks()

    computed = arrow_udf(compute_in_slices, schema)(*input_cols)
    return df.withColumns({name: computed[name] for name in schema.names})


def count_occurrences(
    df: DataFrame, extract_indices: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Count how often ``extract_indices`` returns each index below ``size`` across all rows.

    ``df`` must have a ``text`` column. Each task accumulates one count vector, and the vectors
    are summed by block on the executors, so only the final vector is collected to the driver.
    """
    ship_library(df.sparkSession)
    shape = (-(-size // _VECTOR_BLOCK_SIZE), _VECTOR_BLOCK_SIZE)
    schema = "block long, counts binary"

    def pack_blocks(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_blocks = np.flatnonzero(counts.any(axis=1))
        packed = pa.array(
            [block.tobytes() for block in counts[nonzero_blocks]], pa.binary()
        )
        return pa.record_batch({"block": nonzero_blocks, "counts": packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, "<i8")
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                np.add.at(counts.reshape(-1), extract_indices(batch[row_slice]), 1)
        yield pack_blocks(counts)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, "<i8")
        for batch in batches:
            for block, packed in zip(
                batch["block"].to_pylist(), batch["counts"], strict=True
            ):
                counts[block] += np.frombuffer(packed.as_py(), "<i8")
        return counts

    partial_df = df.mapInArrow(count_partition, schema).repartition("block")
    total_df = partial_df.mapInArrow(
        lambda batches: [pack_blocks(sum_blocks(batches))], schema
    )
    return sum_blocks(total_df.toArrow().to_batches()).reshape(-1)[:size]
