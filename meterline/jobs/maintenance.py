"""Trip table maintenance: compaction, deduplication and verified exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnull, pmod, xxhash64

from meterline.operators.columns import partition_pruning_filter
from meterline.operators.groups import join_groups
from meterline.operators.quality import deduplicate_trips
from meterline.schemas import make_schema
from meterline.sinks.exports import CompressedExport
from meterline.sinks.trip_table import PARTITION_COLUMN, TripTable
from meterline.storage.paths import PathLike
from meterline.storage.scratch import materialize

ROWS_PER_FILE = 1_000_000

# Output files are assigned to tasks by hash. Extra tasks reduce collisions, which merge files of the same date.
_TASKS_PER_FULL_FILE = 4


class CopyMismatchError(RuntimeError):
    """Raised when the rows in a copy do not match the source."""


def file_layout(df: DataFrame) -> DataFrame:
    """Count ``files`` and ``trips`` per pickup date in a trip table scan, without decoding any data columns."""
    return _summarize_files_by_date(_count_rows_per_file(df))


def compact(
    table: TripTable, rows_per_file: int = ROWS_PER_FILE, dates: Column | None = None
) -> DataFrame:
    """Compact date partitions with more files than their row count requires, and return the previous layout.

    Each date is salted into one bucket per target file, so large partitions are rewritten in parallel.
    Only files present at the start are rewritten, so a stream can keep appending to any partition.
    """
    df = table.read() if dates is None else table.read().filter(dates)
    file_row_counts = materialize(_count_rows_per_file(df), "table-files")
    dates_to_compact = (
        _summarize_files_by_date(file_row_counts)
        .withColumn("needed", ceil(col("trips") / rows_per_file))
        .filter("files > needed")
    )
    small_files = materialize(
        join_groups(file_row_counts, dates_to_compact, [PARTITION_COLUMN], "inner"),
        "small-files",
    )
    row_count = small_files.agg(F.sum("count")).first()[0]
    if not row_count:
        return _summarize_files_by_date(file_row_counts)
    num_partitions = max(
        _TASKS_PER_FULL_FILE * row_count // rows_per_file,
        table.spark.sparkContext.defaultParallelism,
    )
    rows_to_compact = df.filter(partition_pruning_filter(small_files, PARTITION_COLUMN))
    rows_with_metadata = rows_to_compact.select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    repartitioned = rows_with_metadata.join(
        small_files.select("file_path", "needed"), "file_path"
    ).repartition(
        num_partitions,
        PARTITION_COLUMN,
        pmod(xxhash64("file_path", "row_index"), "needed"),
    )

    def validate_row_count(compacted: DataFrame) -> None:
        if compacted.count() != row_count:
            raise CopyMismatchError(
                f"the compacted files of {table.name} do not hold the {row_count} rows of the old ones"
            )

    table.replace_files(
        repartitioned.select(*df.columns), validate_row_count, small_files
    )
    return _summarize_files_by_date(file_row_counts)


def deduplicate(
    trips: DataFrame, location: PathLike, name: str | None = None
) -> TripTable:
    """Write each trip's earliest ingested row and ``copies`` count to a table. Reruns overwrite the affected dates."""
    target_table = TripTable.at(
        trips.sparkSession, location, name, extra=make_schema(copies="long")
    )
    write = (
        target_table.replace_dates
        if target_table.location.names()
        else target_table.append
    )
    write(deduplicate_trips(trips))
    return target_table


def export_verified_copy(df: DataFrame, export: CompressedExport) -> None:
    """Write a compressed export, read it back, and raise if its row count or checksum differs from the source."""
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    null_flags = [isnull(name) for name in export.schema.names]
    fingerprint = [
        count("*"),
        F.sum(xxhash64(*export.schema.names, *null_flags).cast("decimal(20,0)")),
    ]
    export.write(df)
    if export.read().agg(*fingerprint).first() != df.agg(*fingerprint).first():
        raise CopyMismatchError(
            f"the {export.codec} copy in {export.path} differs from its source"
        )


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy(PARTITION_COLUMN, col("_metadata.file_path")).count()


def _summarize_files_by_date(file_row_counts: DataFrame) -> DataFrame:
    return file_row_counts.groupBy(PARTITION_COLUMN).agg(
        count("*").alias("files"), F.sum("count").alias("trips")
    )
