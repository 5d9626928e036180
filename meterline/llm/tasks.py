"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import meterline
from meterline.storage.scratch import create_scratch_dir

# Result columns of equal length, in the order of the declared schema.
Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]

CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size. It caps a chunk's row count even when the texts are empty.
_ROW_BYTES = 256

_apps_with_library: set[str] = set()
# Objects cached by ``get_or_create_cached``, and the keys requested by the current task.
_worker_cache: dict[tuple, object] = {}
_requested_cache_keys: set[tuple] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow``, converting the columns it yields to record batches."""
    build_batch = _batch_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each containing about ``chunk_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def filter_texts(
    df: DataFrame,
    predicate: Callable[[pa.Table], np.ndarray],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Filter rows by the boolean mask that ``predicate`` returns for each chunk. It must handle null ``text``.

    Whole rows stream through the worker. With a scalar UDF, the JVM would buffer them while waiting for results.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, chunk_bytes):
            yield from chunk.filter(predicate(chunk)).to_batches()
        _release_memory()

    distribute_library(df.sparkSession)
    df = df.withColumn("text", col("text").cast("string"))
    # Rename the columns temporarily, because ``mapInArrow`` treats a dotted name as a nested field.
    renamed_df = df.toDF(
        *(
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(df.columns)
        )
    )
    return renamed_df.mapInArrow(process_partition, renamed_df.schema).toDF(*df.columns)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    build_batch = _batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(group))])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup of two DataFrames. The caller must ensure that every cogroup fits in memory."""
    build_batch = _batch_builder(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(left_group, right_group))])

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, ending each with the row that brings its size to ``chunk_bytes`` or more."""
    buffered, remaining_bytes = [], chunk_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        cumulative_bytes = np.concatenate([[0], np.cumsum(row_sizes)])
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                    )
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end] - cumulative_bytes[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], chunk_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def get_or_create_cached[T](factory: Callable[..., T], *args: object) -> T:
    """Return ``factory(*args)``, cached per Python worker until a task finishes without requesting it."""
    key = (factory, *args)
    _requested_cache_keys.add(key)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers, unless it was loaded from an archive that Spark already distributes."""
    package_dir = Path(meterline.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _apps_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = create_scratch_dir(spark, "library") / f"{package_dir.name}-{app_id}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.url)
    _apps_with_library.add(app_id)


def _release_memory() -> None:
    """Evict cache entries this task did not request, and return memory freed by Arrow and NumPy to the OS.

    Workers are reused across tasks and would otherwise retain this memory.
    """
    for key in _worker_cache.keys() - _requested_cache_keys:
        del _worker_cache[key]
    _requested_cache_keys.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    distribute_library(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def _to_arrow_array(
    column: pa.Array | pa.ChunkedArray | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
