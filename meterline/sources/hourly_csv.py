"""Hourly volume files: CSV with a header and lines like ``2024/3/5 7:00,"1,234"``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_number, isnotnull

from meterline.functions.clock import format_utc
from meterline.schemas import make_schema
from meterline.storage.paths import PathLike, StoragePath

# Column names and timestamp format of the hourly CSV files.
TIME_COLUMN = "Hourly"
VOLUME_COLUMN = "Trading volume"
HOURLY_TIME_FORMAT = "yyyy/M/d H:mm"

_ROWS_PER_FILE = 1_000_000
_CORRUPT_RECORD_COLUMN = "misshapen_row"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HourlyCsv:
    """An hourly CSV file or a directory of them. ``columns`` specifies the header for files with extra columns.

    Quoted fields may contain newlines, so each file is read by a single task. If there are no multiline
    fields, set ``split`` to read very large files in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        columns: Sequence[str] = (TIME_COLUMN, VOLUME_COLUMN),
        split: bool = False,
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.columns = columns
        self.split = split

    def read(self) -> DataFrame:
        """Read each row's ``source_file`` and its raw ``hourly`` and ``trading_volume`` strings.

        A header mismatch raises an error. Rows with the wrong number of fields are flagged in the
        ``misshapen`` column, so an unquoted ``1,234`` is not parsed as 1.
        """
        schema = make_schema(
            **dict.fromkeys([*self.columns, _CORRUPT_RECORD_COLUMN], "string")
        )
        raw_df = self.spark.read.csv(
            self.path.literal,
            schema,
            enforceSchema=False,
            multiLine=not self.split,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            recursiveFileLookup=True,
            **_CSV_OPTIONS,
        )
        return raw_df.select(
            col("_metadata.file_path").alias("source_file"),
            col(TIME_COLUMN).alias("hourly"),
            col(VOLUME_COLUMN).alias("trading_volume"),
            isnotnull(_CORRUPT_RECORD_COLUMN).alias("misshapen"),
        )

    def write(self, volumes: DataFrame) -> None:
        """Write ``hour_start`` and ``volume`` rows, sorted by time within each file."""
        self.write_cells(
            volumes.sortWithinPartitions("hour_start").select(
                format_utc("hour_start", HOURLY_TIME_FORMAT).alias("hourly"),
                format_number("volume", 0).alias("trading_volume"),
            )
        )

    def write_cells(self, raw_df: DataFrame) -> None:
        """Write raw string values unchanged, quoting where needed. Fails if the directory already exists."""
        renamed_df = raw_df.select(
            col("hourly").alias(TIME_COLUMN), col("trading_volume").alias(VOLUME_COLUMN)
        )
        renamed_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
            str(self.path), **_CSV_OPTIONS
        )
