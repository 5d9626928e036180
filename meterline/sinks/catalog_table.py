"""Sinks that append to catalog tables with any schema, format or partitioning."""

import hashlib
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from meterline.functions.clock import utc_date
from meterline.schemas import TRIP_SCHEMA
from meterline.session import PARQUET_SETTINGS, default_settings, temporary_settings
from meterline.storage.delivery import Delivery, own_pending_folder
from meterline.storage.paths import StoragePath

MAX_PARTITIONS = 100_000

# Hive-format tables need these settings for fully dynamic partitioning and Snappy compression.
HIVE_SETTINGS = {
    "hive.exec.dynamic.partition": "true",
    "hive.exec.dynamic.partition.mode": "nonstrict",
    "hive.exec.max.dynamic.partitions": str(MAX_PARTITIONS),
    "hive.exec.max.dynamic.partitions.pernode": str(MAX_PARTITIONS),
    "hive.exec.max.created.files": str(MAX_PARTITIONS),
    "hive.exec.compress.output": "true",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.SnappyCodec",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.orc.compression.codec": "snappy",
}


class TripSink(Protocol):
    """A sink for trips, implemented by ``TripTable`` and ``PositionalTable``."""

    def append(self, trips: DataFrame, delivery: Delivery | None = None) -> None:
        """Append trips. A retried delivery writes only the missing ones."""


class CatalogTable:
    """An existing file-based catalog table."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = quote_table_name(name)
        self.schema = spark.table(self.name).schema
        metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()[
            len(self.schema) :
        ]
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        self.location = StoragePath(spark, metadata["Location"])
        self.provider = metadata.get("Provider", "").lower()
        self.declares_codec = (
            "compression=" in metadata.get("Storage Properties", "").lower()
        )
        # After the column list, DESCRIBE repeats the partition columns in a section that ends with a blank row.
        labels = [row.col_name for row in metadata_rows]
        self.partitions = [
            label for label in labels[: labels.index("")] if label in self.schema.names
        ]

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def insert(
        self,
        rows: DataFrame,
        file_tag: str = "",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Insert rows matching the table's schema, including ``file_tag`` in the output file names.

        Rebalancing writes one file for a small partition and splits a large one across multiple tasks.
        """
        spark = rows.sparkSession
        rebalanced = (
            rows.hint("rebalance", *(f"`{name}`" for name in self.partitions))
            if self.partitions
            else rows
        )
        with (
            default_settings(spark, PARQUET_SETTINGS),
            temporary_settings(spark, HIVE_SETTINGS if self.provider == "hive" else {}),
            own_pending_folder(self.location, file_tag) as staging_options,
        ):
            # Use SQL because ``insertInto`` ignores write options.
            options_sql = ", ".join(
                f"'{key}' = '{value}'"
                for key, value in {**staging_options, **(options or {})}.items()
            )
            spark.sql(
                f"INSERT INTO {self.name} WITH ({options_sql}) SELECT * FROM {{rows}}",
                rows=rebalanced,
            )


class PositionalTable(CatalogTable):
    """A user-defined table that is appended to without changing its definition.

    Trip ``columns`` map to table columns by position, not by name. They default to the nine trip columns;
    ``pickup_date`` and the message's partition and offset are also available. Partition columns come last.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: Sequence[str] = tuple(TRIP_SCHEMA.names),
    ):
        super().__init__(spark, name)
        if len(columns) != len(self.schema):
            raise ValueError(
                f"{name} has {len(self.schema)} columns, but {len(columns)} are to be appended"
            )
        self.columns = columns

    def append(self, trips: DataFrame, delivery: Delivery | None = None) -> None:
        """Append trips with Snappy compression, unless the table declares another codec.

        Rows carry no delivery id, so it is encoded in the file names. A retried delivery skips rows already
        in its own files, but does not deduplicate against identical trips from other deliveries.
        """
        delivery = delivery or Delivery()
        file_tag = f"-{hashlib.sha256(delivery.label.encode()).hexdigest()[:24]}"
        rows = (
            trips.withColumn("pickup_date", utc_date("pickup_ts"))
            .select(*self.columns)
            .toDF(*self.schema.names)
        )
        if delivery.repeated:
            if self.partitions:
                self.spark.catalog.recoverPartitions(self.name)
            rows = rows.to(self.schema).exceptAll(
                self.read().filter(input_file_name().contains(file_tag))
            )
        self.insert(
            rows, file_tag, {} if self.declares_codec else {"compression": "snappy"}
        )
        # A streaming query writes in a separate session, so the caller's cached file listing would be stale.
        self.spark.catalog.refreshTable(self.name)


def quote_table_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))
