"""An append-only Parquet table for quarantined records and side outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.operators.columns import conform_to_schema, empty_dataframe
from meterline.storage.delivery import (
    Delivery,
    publish_folder,
    build_file_stream_reader,
)
from meterline.storage.paths import PathLike, StoragePath


class LogTable:
    """An append-only table with an explicit schema and one directory per delivery."""

    def __init__(self, spark: SparkSession, path: PathLike, schema: StructType):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        publish_folder(
            self.path,
            (delivery or Delivery()).label,
            conform_to_schema(df, self.schema).write.parquet,
        )

    def read(self) -> DataFrame:
        if not self.path.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path.literal, recursiveFileLookup=True
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads each delivery once."""
        return (
            build_file_stream_reader(self.spark, max_files_per_batch)
            .schema(self.schema)
            .parquet(self.path.literal)
        )
