"""File-based daily document indexes."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    md5,
    pmod,
    struct,
    when,
)

from meterline.operators.columns import (
    conform_to_schema,
    empty_dataframe,
    list_partition_values,
)
from meterline.operators.documents import select_latest_updates
from meterline.schemas import DOCUMENT, DOCUMENT_KEY, make_schema
from meterline.session import cached
from meterline.sinks.keyed_table import KeyedTable
from meterline.sinks.log_table import LogTable
from meterline.storage.delivery import (
    RUN_FILE_PREFIX,
    Delivery,
    own_pending_folder,
    remove_current_run_files,
)
from meterline.storage.paths import PathLike, StoragePath
from meterline.storage.scratch import materialize

INSERTED = "inserted"
REPLACED = "replaced"

_INDEX_FOLDER_COLUMN = "index_folder"
# ``origin`` identifies the delivery or source index that a document came from.
_APPENDED_SCHEMA = make_schema(DOCUMENT, origin="string", index_folder="string")
_MERGED_SCHEMA = make_schema(
    doc_version="long", doc="string", origin="string", action="string"
)
_FILE_SCHEMA = make_schema(index_folder="string", file_name="string")
_INDEX_GROUPS, _PARTS_PER_INDEX = 256, 16


class DocumentSink(Protocol):
    """A sink for ``schemas.DOCUMENT`` rows, implemented by ``DocumentIndex`` and ``SearchCluster``."""

    def add(self, documents: DataFrame, delivery: Delivery | None = None) -> None:
        """Insert documents whose ids are new to their index."""

    def merge(self, updates: DataFrame, delivery: Delivery | None = None) -> None:
        """Upsert documents, replacing stored ones only with higher versions."""


class DocumentIndex:
    """A store of versioned documents keyed by index name and id.

    Added documents are appended to Parquet files partitioned by index. Merged documents override them and
    are stored separately in a ``KeyedTable`` that is hash-partitioned by index name and id. Any number of
    jobs may add concurrently, but only one at a time may merge or drop.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = StoragePath(spark, path)
        partition_expr = (
            pmod(F.hash("index_name"), lit(_INDEX_GROUPS)) * _PARTS_PER_INDEX
        )
        partition_expr += pmod(F.hash("doc_id"), lit(_PARTS_PER_INDEX))
        self.merged = KeyedTable(
            spark, self.path / "_merged", DOCUMENT_KEY, _MERGED_SCHEMA, partition_expr
        )
        self._dropped = LogTable(spark, self.path / "_dropped" / "files", _FILE_SCHEMA)

    def add(self, documents: DataFrame, delivery: Delivery | None = None) -> None:
        """Insert documents whose ids are new to their index."""
        if delivery and delivery.repeated:
            documents = documents.join(
                self._added(beside=documents), DOCUMENT_KEY.names, "left_anti"
            )
        rebalanced = conform_to_schema(
            documents.withColumn(_INDEX_FOLDER_COLUMN, _index_folder_name()),
            _APPENDED_SCHEMA,
        ).hint("rebalance", _INDEX_FOLDER_COLUMN)
        with own_pending_folder(self.path) as options:
            rebalanced.write.options(**options).partitionBy(
                _INDEX_FOLDER_COLUMN
            ).parquet(str(self.path), mode="append")

    def merge(
        self,
        updates: DataFrame,
        delivery: Delivery | None = None,
        *,
        text_breaks_ties: bool = False,
    ) -> None:
        """Upsert each document's latest complete update if the document is new or the version is higher.

        With ``text_breaks_ties``, an equal version also replaces the stored one if its text sorts higher, which
        makes the result independent of how updates are batched. Merging is idempotent.
        """
        delivery = delivery or Delivery()
        key_columns = DOCUMENT_KEY.names
        precedence = (
            struct("doc_version", "doc") if text_breaks_ties else struct("doc_version")
        )
        with cached(select_latest_updates(updates)) as latest_updates:
            added = self._added(beside=latest_updates).select(*DOCUMENT.names)
            if (
                text_breaks_ties
                and added.join(
                    latest_updates, [*key_columns, "doc_version"], "left_semi"
                ).isEmpty()
            ):
                # With no version ties, skip reading the ``doc`` column, which holds most of an index's data.
                added = added.withColumn("doc", lit(""))
            stored_versions = added.join(
                latest_updates, key_columns, "left_semi"
            ).union(self.merged.read(latest_updates).select(*DOCUMENT.names))
            latest_stored = stored_versions.groupBy(*key_columns).agg(
                F.max(precedence).alias("stored")
            )
            action = when(isnull("stored"), INSERTED).when(
                precedence > col("stored"), REPLACED
            )
            changes = (
                latest_updates.join(latest_stored, key_columns, "left")
                .withColumn("action", action)
                .filter(isnotnull("action"))
            )
            self.merged.upsert(
                changes.withColumn("origin", lit(delivery.label)), delivery
            )

    def read(self) -> DataFrame:
        """Return the current documents, each with its ``origin`` and the ``action`` that wrote it."""
        return _apply_upserts(
            self._added(), self.merged.read() if self.merged.path.exists() else None
        )

    def drop(self, index_filter: Column, save: Callable[[DataFrame], None]) -> None:
        """Drop the indexes matching a predicate on ``index_name``, after passing their documents to ``save``.

        Documents added concurrently are kept. Files of a dropped index are excluded from reads; those written
        by this run are deleted, and ``dropped_files`` lists the rest.
        """
        files = materialize(
            self._added()
            .filter(index_filter)
            .select("index_name", *_FILE_SCHEMA.names)
            .distinct(),
            "index-files",
        )
        merged = self.merged.read().filter(index_filter)
        has_files = not files.isEmpty()
        has_merged = not merged.isEmpty()
        if has_files or has_merged:
            save(
                _apply_upserts(
                    self._added(beside=files).join(
                        files, _FILE_SCHEMA.names, "left_semi"
                    ),
                    merged,
                )
            )
        # Drop appended files before merged rows, so a failure in between cannot expose a superseded version.
        if has_files:
            self._dropped.append(files)
            for file in files.filter(
                col("file_name").startswith(RUN_FILE_PREFIX)
            ).toLocalIterator():
                remove_current_run_files(
                    self.path / f"{_INDEX_FOLDER_COLUMN}={file[_INDEX_FOLDER_COLUMN]}",
                    [file.file_name],
                )
        if has_merged:
            self.merged.upsert(
                merged.select(*DOCUMENT_KEY.names, lit(True).alias("removed"))
            )

    def dropped_files(self) -> DataFrame:
        """Return the ``path`` of each remaining file from a dropped index, for a cleanup job to delete."""
        orphaned_rows = self._scan([self.path]).join(
            self._dropped.read(), _FILE_SCHEMA.names, "left_semi"
        )
        return orphaned_rows.select("path").distinct()

    def _added(self, beside: DataFrame | None = None) -> DataFrame:
        """Read the added documents. If ``beside`` is given, list and scan only the indexes it references."""
        partition_values = (
            None
            if beside is None
            else list_partition_values(beside, _index_folder_name())
        )
        rows = self._scan(
            [self.path]
            if partition_values is None
            else [
                self.path / f"{_INDEX_FOLDER_COLUMN}={value}"
                for value in partition_values
            ]
        )
        return (
            rows.join(self._dropped.read(), _FILE_SCHEMA.names, "left_anti")
            if self._dropped.path.exists()
            else rows
        )

    def _scan(self, folders: list[StoragePath]) -> DataFrame:
        paths = [folder.literal for folder in folders if folder.exists()]
        if not paths:
            return empty_dataframe(
                self.spark,
                make_schema(_APPENDED_SCHEMA, file_name="string", path="string"),
            )
        rows = (
            self.spark.read.schema(_APPENDED_SCHEMA)
            .option("basePath", str(self.path))
            .parquet(*paths)
        )
        return rows.select(
            "*", "_metadata.file_name", col("_metadata.file_path").alias("path")
        )


def _apply_upserts(added: DataFrame, merged: DataFrame | None) -> DataFrame:
    rows = added.select(*DOCUMENT.names, "origin", lit(INSERTED).alias("action"))
    return (
        rows
        if merged is None
        else rows.join(merged, DOCUMENT_KEY.names, "left_anti").unionByName(merged)
    )


def _index_folder_name() -> Column:
    """Return the index name if it is a portable directory name, otherwise a name based on its MD5 hash."""
    name = coalesce("index_name", lit(""))
    return when(name.rlike(r"\A[a-z][a-z0-9_.-]{0,99}\z"), name).otherwise(
        concat(lit("x"), md5(name))
    )
