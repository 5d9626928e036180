"""A source for raw text files in any directory that Spark can read, such as ``s3a://bucket/prefix``."""

import time
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode, when

from meterline.operators.groups import number_slices
from meterline.schemas import FILE_LINE_SCHEMA
from meterline.storage.delivery import build_file_stream_reader
from meterline.storage.paths import PathLike, StoragePath

# Name patterns for Hadoop and Spark marker, checksum and temporary files.
MARKER_PATTERNS = ("_SUCCESS", ".*.crc", "_temporary", "_spark_metadata", "*._COPYING_")

_RECHECK_SECONDS = 60
_MAX_KEYS_IN_ERROR = 20


class UnreadableObjectsError(ValueError):
    """Raised when a bucket contains objects that Spark's readers would silently skip."""


class Bucket:
    """The objects under a path, through all folders. Reading a path that does not exist is an error.

    An object's key is its path below the bucket's; ``decode_key`` is for stores that encode keys in
    their paths. Files and folders whose names match ``MARKERS`` or a pattern of ``ignore`` are not objects.
    Spark cannot read any other name that starts with ``_`` or ``.``, so reading lines fails and names them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        decode_key: Callable[[Column], Column] | None = None,
        ignore: Sequence[str] = (),
    ):
        if not all(map(_is_hidden, ignore)):
            raise ValueError("only names that start with _ or . can be ignored")
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.decode_key = decode_key or (lambda key: key)
        self.ignore = ignore
        self._checked_at = float("-inf")

    def objects(self) -> DataFrame:
        """List ``object_key`` and ``size_bytes`` for all objects, including empty and hidden ones (metadata only)."""
        listing = pa.array(
            self._listing(), pa.struct({"key": pa.string(), "size_bytes": pa.int64()})
        )
        files_df = self.spark.createDataFrame(pa.Table.from_struct_array(listing))
        return files_df.select(
            self.decode_key(col("key")).alias("object_key"), "size_bytes"
        )

    def lines(self) -> DataFrame:
        """Read each UTF-8 line as ``object_key`` and ``line_text``. Large files are split across tasks.

        A byte order mark at the start of a file is treated as an encoding signature and stripped.
        """
        return self._keyed(self._text())

    def numbered_lines(self) -> DataFrame:
        """Like ``lines``, but add a per-file ``line_no``. Materializes a temporary copy of the lines."""
        lines = self._keyed(
            self._text(), col("_metadata.file_block_start").alias("slice")
        )
        return number_slices(lines, ["object_key"], "line_no").select(
            *FILE_LINE_SCHEMA.names
        )

    def stream_lines(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Like ``lines``, but return a stream that reads each file once. Files must be written atomically.

        The streaming job should call ``recheck`` on each batch, since unreadable objects may arrive later.
        """
        text_df = build_file_stream_reader(self.spark, max_files_per_batch).text(
            self.path.literal
        )
        self._require_readable()
        return self._keyed(text_df)

    def recheck(self) -> None:
        """Check for unreadable objects again, unless a check passed within the last minute."""
        if time.monotonic() - self._checked_at >= _RECHECK_SECONDS:
            self._require_readable()

    def _listing(self) -> Iterator[tuple[str, int]]:
        if not self.path.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self.path.files(
            lambda name: any(
                fnmatchcase(name, pattern)
                for pattern in (*MARKER_PATTERNS, *self.ignore)
            )
        )

    def _require_readable(self) -> None:
        hidden = sorted(
            key
            for key, size in self._listing()
            if size and any(map(_is_hidden, key.split("/")))
        )
        if hidden:
            raise UnreadableObjectsError(
                f"Spark cannot read {len(hidden)} of the objects in {self.path}, because a name starts with _ or . "
                f"in their keys. Rename them, or ignore them by a pattern: {', '.join(hidden[:_MAX_KEYS_IN_ERROR])}"
            )
        self._checked_at = time.monotonic()

    def _text(self) -> DataFrame:
        text_df = self.spark.read.text(self.path.literal, recursiveFileLookup=True)
        self._require_readable()
        return text_df

    def _keyed(self, text_df: DataFrame, *extra_columns: Column) -> DataFrame:
        return text_df.select(
            self._object_key(), col("value").alias("line_text"), *extra_columns
        )

    def _object_key(self) -> Column:
        """Derive the object key from Spark's file URL, where ``+`` is literal and must not decode to a space."""
        url = col("_metadata.file_path")
        root = self.path.url
        relative_path = when(url == root, col("_metadata.file_name")).otherwise(
            substr(url, lit(len(root) + 2))
        )
        key = url_decode(replace(relative_path, lit("+"), lit("%2B")))
        return self.decode_key(key).alias("object_key")


def _is_hidden(name: str) -> bool:
    """Return whether Spark treats ``name`` as hidden. ``_name=value`` is a partition, so it is not hidden."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
