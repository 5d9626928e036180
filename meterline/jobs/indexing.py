"""Batch jobs that build, update, repair and expire the document indexes."""

import logging
from datetime import MINYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, md5, year

from meterline.functions.documents import INDEX_PREFIX, index_date
from meterline.jobs.maintenance import CopyMismatchError
from meterline.operators.documents import (
    FIRST_VERSION,
    reindex_by_pickup_day,
    incomplete_updates,
    trip_documents,
)
from meterline.operators.groups import join_groups
from meterline.operators.reconciliation import unindexed_trips
from meterline.schemas import DOCUMENT
from meterline.sinks.bulk_requests import BulkRequestFileSink
from meterline.sinks.document_index import DocumentIndex, DocumentSink
from meterline.sinks.log_table import LogTable
from meterline.storage.delivery import Delivery
from meterline.storage.scratch import materialize

log = logging.getLogger(__name__)


def rebuild_indexes(
    trips: DataFrame, request_sink: BulkRequestFileSink, prefix: str = INDEX_PREFIX
) -> int:
    """Write bulk requests that index every trip, and return the document count."""
    document_count = request_sink.write(trip_documents(trips, prefix))
    log.info(
        "wrote bulk requests for %d documents to %s", document_count, request_sink.path
    )
    return document_count


def repair_indexes(
    trips: DataFrame,
    documents: DataFrame,
    request_sink: BulkRequestFileSink,
    prefix: str = INDEX_PREFIX,
) -> DataFrame:
    """Write bulk requests for stored trips missing from the indexes, and return those trips."""
    missing_trips = materialize(unindexed_trips(trips, documents, prefix), "unindexed")
    rebuild_indexes(missing_trips, request_sink, prefix)
    return missing_trips


def post_requests(request_sink: BulkRequestFileSink, index: DocumentSink) -> None:
    """Index the documents in bulk request files. IDs hash the request and position, so reruns are idempotent."""
    metadata_columns = {
        "doc_id": md5(concat_ws(":", "request", "place")),
        "doc_version": lit(FIRST_VERSION),
    }
    index.add(
        request_sink.read().withColumns(metadata_columns), Delivery(repeated=True)
    )


def upsert(
    updates: DataFrame,
    index: DocumentSink,
    quarantine: LogTable,
    delivery: Delivery | None = None,
) -> None:
    """Merge complete updates into the indexes and quarantine incomplete ones."""
    quarantine.append(incomplete_updates(updates), delivery)
    index.merge(updates, delivery)


def reindex(
    documents: DataFrame, target: DocumentSink, prefix: str = INDEX_PREFIX
) -> None:
    """Reindex documents by pickup date into empty indexes, preserving their IDs."""
    target.add(reindex_by_pickup_day(documents, prefix))


def expire(
    index: DocumentIndex,
    archive_table: LogTable,
    cutoff_date: date,
    prefix: str = INDEX_PREFIX,
) -> None:
    """Move documents from daily indexes before ``cutoff_date`` to ``archive_table``, and drop those indexes.

    Expiry is based only on the index name. An index is dropped after reading back the archive table confirms
    it holds all of the index's documents. Retrying an interrupted run copies only the remaining documents.
    """

    def archive_documents(documents: DataFrame) -> None:
        min_index_name, max_index_name = documents.agg(
            F.min("index_name"), F.max("index_name")
        ).first()

        def find_unarchived() -> DataFrame:
            archived = archive_table.read().filter(
                col("index_name").between(min_index_name, max_index_name)
            )
            return join_groups(documents, archived, DOCUMENT.names, "left_anti")

        archive_table.append(find_unarchived())
        if not find_unarchived().isEmpty():
            raise CopyMismatchError(
                f"{archive_table.path} lacks documents of the expired indexes"
            )

    index_day = index_date(col("index_name"), prefix)
    index.drop(
        (year(index_day) >= MINYEAR) & (index_day < cutoff_date), archive_documents
    )
