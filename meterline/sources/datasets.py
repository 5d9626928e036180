"""Readers for datasets: directories with one ``NAME.parquet`` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.sources.topics import FolderTopic
from meterline.storage.paths import PathLike, StoragePath

TABLE_SCHEMAS = {
    "trip_file_lines": schemas.FILE_LINE_SCHEMA,
    "trip_messages": schemas.MESSAGE_SCHEMA,
    "stored_trips": schemas.TRIP_SCHEMA,
    "output_messages": schemas.MESSAGE_SCHEMA,
    "committed_offsets": schemas.COMMIT_SCHEMA,
    "index_documents": schemas.DOCUMENT,
    "document_updates": schemas.DOCUMENT,
    "hourly_volumes": schemas.HOURLY_CELLS,
    "forecast_requests": schemas.FORECAST_REQUEST,
}


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _table_path(spark, data_dir, name).literal
    )


def open_table_as_topic(
    spark: SparkSession, data_dir: PathLike, name: str
) -> FolderTopic:
    """Open a message table as a topic that can be consumed."""
    return FolderTopic(spark, _table_path(spark, data_dir, name))


def _table_path(spark: SparkSession, data_dir: PathLike, name: str) -> StoragePath:
    return StoragePath(spark, data_dir) / f"{name}.parquet"
