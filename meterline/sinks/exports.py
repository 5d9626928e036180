"""Compressed table exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.types import StructType, TimestampType

from meterline.schemas import TRIP_SCHEMA, make_schema
from meterline.session import PARQUET_SETTINGS, default_settings
from meterline.storage.paths import PathLike, StoragePath

# The file format for each codec. Spark ships an LZO codec for ORC only.
CODEC_FORMATS = {"snappy": "parquet", "lzo": "orc"}


class CompressedExport:
    """A compressed export in a dedicated directory. The codec is set per write, not on the session.

    ORC's timestamp type alters some values before 1970, so ORC exports store epoch microseconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        codec: str,
        schema: StructType = TRIP_SCHEMA,
    ):
        if codec not in CODEC_FORMATS:
            raise ValueError(
                f"unknown codec {codec!r}; choose one of {', '.join(CODEC_FORMATS)}"
            )
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.codec = codec
        self.schema = schema
        self._format = CODEC_FORMATS[codec]
        timestamp_columns = [
            field.name for field in schema if field.dataType == TimestampType()
        ]
        self._as_micros = timestamp_columns if self._format == "orc" else []

    def write(self, df: DataFrame) -> None:
        """Write the export. Fails if the directory already exists."""
        export_df = df.select(*self.schema.names).withColumns(
            {name: unix_micros(name) for name in self._as_micros}
        )
        with default_settings(self.spark, PARQUET_SETTINGS):
            export_df.write.save(str(self.path), self._format, compression=self.codec)

    def read(self) -> DataFrame:
        types = {field.name: field.dataType for field in self.schema} | dict.fromkeys(
            self._as_micros, "long"
        )
        export_df = self.spark.read.load(
            self.path.literal, self._format, make_schema(**types)
        )
        return export_df.withColumns(
            {name: timestamp_micros(name) for name in self._as_micros}
        )

    def size_bytes(self) -> int:
        return self.path.size_bytes()
