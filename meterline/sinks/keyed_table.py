"""A Parquet table with upserts by key, for aggregates, models or documents."""

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from meterline.functions.clock import SECONDS_PER_DAY, periods_since_epoch
from meterline.operators.columns import (
    conform_to_schema,
    empty_dataframe,
    list_partition_values,
)
from meterline.operators.groups import join_groups
from meterline.schemas import make_schema
from meterline.session import PARQUET_SETTINGS, default_settings
from meterline.storage.delivery import (
    Delivery,
    PersistentCounter,
    resolve_delivery_name,
    publish_folder,
    list_published_names,
)
from meterline.storage.paths import OwnedPath, PathLike, StoragePath

# Compact early when pending deltas exceed this size, so small batches do not have to scan a backfill.
_FOLD_BYTES = 64 << 20
_REVISIONS_PER_COMPACTION = 1 << 20


def day_partition(timestamp_column: str) -> Column:
    """Return the UTC day number, used to partition tables keyed by time."""
    return periods_since_epoch(timestamp_column, SECONDS_PER_DAY)


class KeyedTable:
    """A merge-on-read table with one row per key, for a single writer and any number of readers.

    Each delivery writes a delta directory containing only the changed rows, so an upsert's cost is
    proportional to its batch and it cannot corrupt existing rows. After ``fold_every`` deliveries, the deltas
    are compacted into new snapshots of only the affected partitions. A row's partition, ``part``, is an
    integer derived from its key. Reads resolve the latest row per key from the pending deltas and the
    required partition snapshots, so neither read nor write cost grows with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        key_schema: StructType,
        value_schema: StructType,
        part: Column | int = 0,
        fold_every: int = 30,
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.keys = key_schema.names
        self.values = value_schema.names
        self.schema = make_schema(key_schema, value_schema)
        self.part = coalesce(lit(part), lit(0)).cast("long")
        self.fold_every = fold_every
        self._stored = make_schema(self.schema, removed="boolean", revision="long")
        self._folds = PersistentCounter(self.path / "folds")
        self._own_changes: dict[int, list[OwnedPath]] = defaultdict(list)
        self._own_snapshots: dict[str, list[OwnedPath]] = {}
        self._superseded: list[OwnedPath] = []

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``among``."""
        delta_dirs = self._waiting()
        if among is None:
            return self._current(self._versions(delta_dirs, self._parts()))
        versions = self._versions(delta_dirs, self._parts(among))
        return self._current(
            join_groups(versions, among.select(*self.keys), self.keys, "left_semi")
        )

    def read_from(self, min_partition: int) -> DataFrame:
        """Return the current rows in ``min_partition`` and all higher partitions."""
        versions = self._versions(
            self._waiting(),
            [part for part in self._parts() if int(part) >= min_partition],
        )
        return self._current(versions.filter(self.part >= min_partition))

    def last_folded_part(self) -> int | None:
        """Return the highest partition that has a snapshot."""
        return max(map(int, self._parts()), default=None)

    def has_only(self, delivery: Delivery) -> bool:
        """Return whether the table has received no deliveries other than ``delivery``."""
        names = list_published_names(self._changes(0))
        return not self._folds.value() and all(
            name.partition(".")[2] == delivery.label for name in names
        )

    def upsert(self, changes: DataFrame, delivery: Delivery | None = None) -> None:
        """Insert or replace the rows in ``changes``, which must have unique keys.

        A row with ``removed`` set to true is a tombstone that deletes its key.
        """
        label = (delivery or Delivery()).label
        generation = self._folds.value()
        folder = self._changes(generation)
        seq_no, name = resolve_delivery_name(folder, label)
        if (
            seq_no
            and not (folder / name).exists()
            and (seq_no >= self.fold_every or folder.size_bytes() > _FOLD_BYTES)
        ):
            self._fold(generation)
            return self.upsert(changes, Delivery(label))
        delta_df = conform_to_schema(
            changes.withColumn(
                "revision", lit(generation * _REVISIONS_PER_COMPACTION + seq_no)
            ),
            self._stored,
        )
        if delta_dir := publish_folder(folder, name, delta_df.write.parquet):
            self._own_changes[generation].append(delta_dir)

    def accumulate(
        self, increments: DataFrame, delivery: Delivery | None = None
    ) -> None:
        """Add ``increments`` to the stored values; a new key starts from zero."""
        self.upsert(self.added_to_stored(increments, self.values), delivery)

    def added_to_stored(
        self, increments: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return ``increments`` with each key's stored values added to the given columns."""
        stored_df = self.read(among=increments).select(
            *self.keys, struct(*columns).alias("stored")
        )
        totals = {
            name: col(name) + coalesce(col("stored")[name], lit(0)) for name in columns
        }
        return (
            join_groups(increments, stored_df, self.keys)
            .withColumns(totals)
            .drop("stored")
        )

    def _changes(self, generation: int) -> StoragePath:
        return self.path / "changes" / str(generation)

    def _waiting(self) -> list[StoragePath]:
        folder = self._changes(self._folds.value())
        return [folder / name for name in list_published_names(folder)]

    def _parts(self, keys_df: DataFrame | None = None) -> list[str]:
        if not (self.path / "parts").exists():
            return []
        affected_partitions = (
            None if keys_df is None else list_partition_values(keys_df, self.part)
        )
        return (
            list_published_names(self.path / "parts")
            if affected_partitions is None
            else affected_partitions
        )

    def _versions(
        self, delta_dirs: list[StoragePath], partitions: list[str]
    ) -> DataFrame:
        """Read all row versions from the given deltas and the latest snapshot each partition points to."""
        snapshots = (
            (part, name)
            for part in partitions
            for name in list_published_names(self.path / "parts" / part)[-1:]
        )
        folders = [
            *delta_dirs,
            *(
                self.path / "snapshots" / name / f"part={part}"
                for part, name in snapshots
            ),
        ]
        if not folders:
            return empty_dataframe(self.spark, self._stored)
        paths = (folder.literal for folder in folders)
        return self.spark.read.schema(self._stored).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        non_key_columns = (name for name in self._stored.names if name not in self.keys)
        return versions.groupBy(*self.keys).agg(
            *(max_by(name, "revision").alias(name) for name in non_key_columns)
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        return (
            self._latest(versions).filter(_is_not_deleted()).select(*self.schema.names)
        )

    def _fold(self, generation: int) -> None:
        """Compact pending deltas into snapshots. Safe to interrupt: the deltas stay active until the final commit."""
        delta_dirs = self._waiting()
        latest_df = self._latest(
            self._versions(delta_dirs, self._parts(self._versions(delta_dirs, [])))
        )
        # Retain tombstones for one snapshot, so a partition emptied by deletes still gets a new snapshot.
        snapshot_df = latest_df.filter(
            _is_not_deleted()
            | (col("revision") >= generation * _REVISIONS_PER_COMPACTION)
        )
        name = f"{generation:012d}.{uuid.uuid4().hex}"
        snapshot_dir = (self.path / "snapshots").new_child(name)
        rebalanced_df = snapshot_df.withColumn("part", self.part).hint(
            "rebalance", "part"
        )
        with default_settings(self.spark, PARQUET_SETTINGS):
            rebalanced_df.write.partitionBy("part").parquet(str(snapshot_dir))
        superseded = self._own_changes.pop(generation, [])
        for folder in list_published_names(snapshot_dir):
            pointer = (self.path / "parts" / folder.removeprefix("part=")).new_child(
                name
            )
            pointer.touch()
            superseded += self._own_snapshots.get(folder, [])
            self._own_snapshots[folder] = [
                pointer,
                OwnedPath(self.spark, snapshot_dir / folder),
            ]
        self._folds.advance()
        # Delay cleanup by one compaction so readers can finish. Only paths written by this run are deleted.
        for folder in self._superseded:
            folder.remove()
        self._superseded = superseded


def _is_not_deleted() -> Column:
    return ~col("removed").eqNullSafe(True)
