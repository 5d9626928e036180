"""Scratch space on storage shared by all executors."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from meterline.session import PARQUET_SETTINGS, default_settings, is_local_mode
from meterline.storage.paths import OwnedPath, StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class ScratchTable:
    """A DataFrame materialized in a scratch directory until it is released or the application exits."""

    rows: DataFrame
    folder: OwnedPath

    def release(self) -> None:
        """Delete the backing files. DataFrames that read them must not be evaluated afterwards."""
        self.folder.remove()


def create_scratch_dir(spark: SparkSession, purpose: str) -> OwnedPath:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = StoragePath(spark, _get_scratch_root(spark)).new_child(
        f"{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    return scratch_dir


def write_scratch_table(
    rows: DataFrame, purpose: str, **parquet_options: str
) -> ScratchTable:
    """Write ``rows`` to a scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, freezes partition-dependent
    values, and gives Spark accurate size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, purpose)
    with default_settings(spark, PARQUET_SETTINGS):
        rows.write.options(**parquet_options).parquet(str(scratch_dir / "rows"))
    return ScratchTable(
        spark.read.schema(rows.schema).parquet((scratch_dir / "rows").literal),
        scratch_dir,
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Return ``rows`` backed by a scratch table that is retained until the application exits."""
    return write_scratch_table(rows, purpose).rows


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="meterline-")
