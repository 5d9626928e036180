"""The trip table: a named catalog table of Snappy Parquet files, partitioned by UTC pickup date."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    lit,
    replace,
    split,
    url_decode,
)
from pyspark.sql.types import StructType

from meterline.functions.clock import utc_date
from meterline.operators.columns import (
    conform_to_schema,
    partition_pruning_filter,
    empty_dataframe,
)
from meterline.schemas import POSITION_SCHEMA, TRIP_SCHEMA, make_schema
from meterline.session import PARQUET_SETTINGS, default_settings
from meterline.sinks.catalog_table import CatalogTable, quote_table_name
from meterline.storage.delivery import (
    RUN_FILE_PREFIX,
    Delivery,
    list_published_names,
    remove_current_run_files,
)
from meterline.storage.paths import PathLike, StoragePath

# Row-level lineage columns. Each loader populates the ones available to it.
LINEAGE = make_schema(POSITION_SCHEMA, object_key="string", loaded_by="string")
PARTITION_COLUMN = "pickup_date"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS_DIR = "_versions"
_ACCEPTED_MARKER = "_ACCEPTED"
_REPLACED_FILES_DIR = "_replaced/files"
_FILE_SCHEMA = make_schema(folder="string", file_name="string")
_VERSION_PROPERTY = "meterline.version"
_CATALOG_THREADS = 8


def with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn(PARTITION_COLUMN, utc_date("pickup_ts"))


class TripTable(CatalogTable):
    """A table that supports streaming appends and batch overwrites of date partitions."""

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, name)
        missing = [
            column
            for column in (*TRIP_SCHEMA.names, PARTITION_COLUMN)
            if column not in self.schema.names
        ]
        if missing:
            raise ValueError(
                f"{name} lacks {', '.join(missing)}; trips can only be appended to it by position"
            )
        self._known_version = ""

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: PathLike,
        name: str | None = None,
        extra: StructType = LINEAGE,
    ) -> TripTable:
        """Open the table at ``location``, registering it in the catalog if needed.

        The directory is self-describing, so a session without a persistent catalog reads the same rows.
        ``extra`` defines the columns added to the trip schema when creating a new table.
        """
        folder = StoragePath(spark, location)
        name = quote_table_name(
            name
            or f"trips_{hashlib.sha256(folder.qualified.encode()).hexdigest()[:16]}"
        )
        if not spark.catalog.tableExists(name):
            folder.make_folder()
            schema = _read_stored_schema(folder) or make_schema(TRIP_SCHEMA, extra)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({make_schema(schema, pickup_date='date').toDDL()}) "
                f"USING parquet OPTIONS (compression 'snappy') PARTITIONED BY ({PARTITION_COLUMN}) "
                f"LOCATION {_quote_sql_string(folder.qualified)}"
            )
            if folder.names():
                spark.catalog.recoverPartitions(name)
        table = cls(spark, name)
        if table.location.qualified != folder.qualified:
            raise ValueError(f"{name} is kept in {table.location}, not in {folder}")
        return table

    def read(self) -> DataFrame:
        self._catch_up()
        return super().read()

    def append(self, trips: DataFrame, delivery: Delivery | None = None) -> None:
        """Append trips, resolving columns by name and partitioning by pickup date."""
        self._catch_up()
        start_version = self._known_version
        df = self._arranged(trips)
        if delivery and delivery.repeated:
            df = self._not_yet_stored(df)
        self.insert(df)
        if _list_accepted_versions(self.location, after=start_version):
            self._catch_up()
            self._carry_over(after=start_version)

    def replace_dates(self, trips: DataFrame) -> None:
        """Overwrite the date partitions present in ``trips``, leaving other partitions unchanged."""
        self.replace_files(self._arranged(trips).hint("rebalance", PARTITION_COLUMN))

    def replace_files(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        replaced_files: DataFrame | None = None,
    ) -> None:
        """Replace data files with ``df``, which must have the table's schema and the desired partitioning.

        The files to replace are the ``file_path`` values in ``replaced_files``, defaulting to all current files
        in the affected date partitions. The data is staged in a new version directory with a manifest of those
        files. The version is committed once ``check`` runs on the staged data without raising, and the catalog's
        partition locations are then updated. A failure before the commit leaves the table unchanged; after the
        commit, the next table access completes the update.

        Concurrent appends are safe. Their files are not in the manifest and are moved to the new directory:
        by this job if they land before the location switch, and by the appending job otherwise. Replaced files
        are deleted only if the current run appended them.
        """
        if self.provider != "parquet" or self.partitions != [PARTITION_COLUMN]:
            raise ValueError(
                f"dates can only be replaced in a Parquet table partitioned by {PARTITION_COLUMN} alone"
            )
        versions_root = self.location / _VERSIONS_DIR
        version_dir = (
            versions_root / f"{max(map(int, versions_root.names()), default=0) + 1:08d}"
        )
        with default_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.partitionBy(PARTITION_COLUMN).parquet(
                str(version_dir), compression="snappy"
            )
        current_dirs = self._current_folders()
        superseded_dirs = [
            current_dirs[name]
            for name in _list_partition_dirs(version_dir)
            if name in current_dirs
        ]
        manifest_df = (
            _list_files(self.spark, superseded_dirs)
            if replaced_files is None
            else _parse_file_paths(replaced_files)
        )
        manifest_df.write.parquet(str(version_dir / _REPLACED_FILES_DIR))
        if check:
            check(self.spark.read.schema(self.schema).parquet(version_dir.literal))
        (version_dir / _ACCEPTED_MARKER).touch()
        self._catch_up()
        current_run_files = self._replaced_by(version_dir).filter(
            col("file_name").startswith(RUN_FILE_PREFIX)
        )
        for folder, names in (
            current_run_files.groupBy("folder")
            .agg(collect_list("file_name"))
            .toLocalIterator()
        ):
            remove_current_run_files(current_dirs[folder], names)

    def superseded_folders(self) -> list[str]:
        """List superseded partition directories, which can be deleted once their readers and writers finish."""
        self._carry_over()
        return [
            str(old_dir)
            for *_, old_dir in self._folder_history()
            if old_dir and old_dir.exists()
        ]

    def _folder_history(
        self,
    ) -> Iterator[tuple[str, str, StoragePath, StoragePath | None]]:
        """Yield (version, partition name, partition directory, superseded directory) in version order."""
        current_dirs: dict[str, StoragePath] = {}
        for version, root in (
            {"": self.location} | _list_accepted_versions(self.location)
        ).items():
            for name in _list_partition_dirs(root):
                # A concurrent job may be about to write a partition's first file to the default location.
                yield version, name, root / name, current_dirs.get(
                    name, self.location / name if version else None
                )
                current_dirs[name] = root / name

    def _current_folders(self) -> dict[str, StoragePath]:
        return {name: folder for _, name, folder, _ in self._folder_history()}

    def _replaced_by(self, version_dir: StoragePath) -> DataFrame:
        return self.spark.read.schema(_FILE_SCHEMA).parquet(
            (version_dir / _REPLACED_FILES_DIR).literal
        )

    def _carry_over(self, after: str = "") -> None:
        """Move late-arriving files (those not in the manifest) from superseded directories to their replacements.

        A version without a manifest replaces all files.
        """
        history = list(self._folder_history())
        for version, version_dir in _list_accepted_versions(
            self.location, after
        ).items():
            if not (version_dir / _REPLACED_FILES_DIR).exists():
                continue
            old_dirs = {
                name: old_dir
                for entry_version, name, _, old_dir in history
                if entry_version == version
            }
            late_files = _list_files(self.spark, old_dirs.values()).join(
                self._replaced_by(version_dir), _FILE_SCHEMA.names, "left_anti"
            )
            for folder, name in late_files.toLocalIterator():
                _move_file_idempotent(
                    old_dirs[folder] / name, version_dir / folder / name
                )

    def _arranged(self, trips: DataFrame) -> DataFrame:
        return conform_to_schema(with_pickup_date(trips), self.schema)

    def _not_yet_stored(self, df: DataFrame) -> DataFrame:
        """Deduplicate a retried delivery against the table, scanning only its partitions and ingest time range.

        The ``LINEAGE`` columns identify a row's source message or file, so identical rows come from the same
        delivery. Rows are matched one-to-one, which preserves duplicates within a source file.
        """
        # The first attempt may have failed before moving its late files or registering a new partition.
        self._carry_over()
        self._add_partitions(self._current_folders())
        min_ts, max_ts = df.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
        in_ingest_range = col("ingest_ts").between(lit(min_ts), lit(max_ts))
        return df.exceptAll(
            self.read().filter(
                partition_pruning_filter(df, PARTITION_COLUMN) & in_ingest_range
            )
        )

    def _catch_up(self) -> None:
        """Sync the catalog with any committed versions that have not been applied to it yet."""
        if not _list_accepted_versions(self.location, after=self._known_version):
            return
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        self._known_version = properties.get(_VERSION_PROPERTY, "")
        pending = _list_accepted_versions(self.location, after=self._known_version)
        for version_dir in pending.values():
            self._switch_to(version_dir)
        if pending:
            self._carry_over(after=self._known_version)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{max(pending)}')"
            )
            self._known_version = max(pending)

    def _add_partitions(self, folders: Mapping[str, StoragePath]) -> dict[str, str]:
        """Register missing partitions in the catalog and return the SQL-quoted location for each partition spec."""
        locations = {
            _partition_spec(name): _quote_sql_string(folder.qualified)
            for name, folder in folders.items()
        }
        if locations:
            partition_clauses = " ".join(
                f"{spec} LOCATION {location}" for spec, location in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        return locations

    def _switch_to(self, version_dir: StoragePath) -> None:
        locations = self._add_partitions(
            {name: version_dir / name for name in _list_partition_dirs(version_dir)}
        )
        statements = [
            f"ALTER TABLE {self.name} {spec} SET LOCATION {location}"
            for spec, location in locations.items()
        ]
        with ThreadPoolExecutor(_CATALOG_THREADS) as pool:
            list(pool.map(self.spark.sql, statements))


def _parse_file_paths(paths_df: DataFrame) -> DataFrame:
    """Extract the partition ``folder`` and ``file_name`` from each ``file_path``."""
    segments = split(url_decode(replace("file_path", lit("+"), lit("%2B"))), "/")
    return paths_df.select(
        element_at(segments, -2).alias("folder"),
        element_at(segments, -1).alias("file_name"),
    )


def _list_files(spark: SparkSession, folders: Iterable[StoragePath]) -> DataFrame:
    paths = [folder.literal for folder in folders if folder.exists()]
    if not paths:
        return empty_dataframe(spark, _FILE_SCHEMA)
    files_df = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return _parse_file_paths(files_df.select("_metadata.file_path"))


def _move_file_idempotent(source: StoragePath, target: StoragePath) -> None:
    """Move a file, tolerating a race between the job that appended it and the job that replaced its partition."""
    try:
        source.move_to(target)
    except (OSError, Py4JJavaError):
        if source.exists():
            raise


def _list_accepted_versions(
    location: StoragePath, after: str = ""
) -> dict[str, StoragePath]:
    versions_root = location / _VERSIONS_DIR
    newer_versions = {
        version: versions_root / version
        for version in versions_root.names()
        if version > after
    }
    return {
        version: path
        for version, path in newer_versions.items()
        if (path / _ACCEPTED_MARKER).exists()
    }


def _read_stored_schema(location: StoragePath) -> StructType | None:
    for root in (location, *_list_accepted_versions(location).values()):
        for name in _list_partition_dirs(root):
            if list_published_names(root / name):
                return location.spark.read.parquet((root / name).literal).schema
    return None


def _list_partition_dirs(root: StoragePath) -> list[str]:
    return [name for name in root.names() if name.startswith(f"{PARTITION_COLUMN}=")]


def _partition_spec(folder_name: str) -> str:
    date = folder_name.removeprefix(f"{PARTITION_COLUMN}=")
    return f"PARTITION ({PARTITION_COLUMN} = {'NULL' if date == _NULL_PARTITION else _quote_sql_string(date)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
