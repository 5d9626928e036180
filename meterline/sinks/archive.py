"""The CSV archive of the output topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from meterline.functions.records import RECORD_HEADER
from meterline.operators.columns import row_index_in_task
from meterline.storage.delivery import Delivery, publish_folder
from meterline.storage.paths import PathLike, StoragePath

LINE_ENDING = "\r\n"
RECORDS_PER_HEADER = 100


class CsvArchive:
    """UTF-8 files with CRLF line endings and a header before each block of ``records_per_header`` records.

    Repeating the header within large files preserves the format without creating many small files.
    Each task counts its own records, so writing needs no shuffle. Spark's CSV writer would quote
    the records, so they are written as text and the files have a ``.txt`` extension.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        records_per_header: int = RECORDS_PER_HEADER,
        headers_per_file: int = 10_000,
    ):
        if records_per_header < 1 or headers_per_file < 1:
            raise ValueError(
                "records_per_header and headers_per_file must be at least 1"
            )
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.records_per_header = records_per_header
        self.records_per_file = records_per_header * headers_per_file

    def create(self) -> "CsvArchive":
        """Create the directory so that an empty archive can be read."""
        self.path.make_folder()
        return self

    def append(self, messages: DataFrame, delivery: Delivery | None = None) -> None:
        """Write each ``msg_value`` verbatim. Callers must filter out values flagged by ``unarchivable_reason``."""
        needs_header = row_index_in_task() % self.records_per_header == 0
        text = concat(
            when(needs_header, RECORD_HEADER + LINE_ENDING).otherwise(""), "msg_value"
        )
        writer = messages.select(text).write.options(
            lineSep=LINE_ENDING, maxRecordsPerFile=self.records_per_file
        )
        publish_folder(self.path, (delivery or Delivery()).label, writer.text)

    def read(self) -> DataFrame:
        """Read the archive directory recursively and return each non-header line as ``archive_line``."""
        lines = self.spark.read.text(
            self.path.literal, lineSep=LINE_ENDING, recursiveFileLookup=True
        )
        return lines.filter(col("value") != RECORD_HEADER).select(
            col("value").alias("archive_line")
        )
