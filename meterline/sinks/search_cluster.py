"""A sink for daily document indexes in a live search cluster, using the Elasticsearch bulk API."""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    translate,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.functions.documents import DOCUMENT_TYPE, bulk_action
from meterline.operators.columns import conform_to_schema
from meterline.operators.documents import select_latest_updates
from meterline.schemas import DOCUMENT, REJECTED_DOCUMENT, make_schema
from meterline.sinks import bulk_client
from meterline.sinks.bulk_client import REJECTED, BulkClient, BulkItem, BulkItemResult
from meterline.sinks.log_table import LogTable
from meterline.storage.delivery import Delivery

# Each rejected document gets its own receipt row; the rest are aggregated into counts by index and outcome.
RECEIPT = make_schema(REJECTED_DOCUMENT, outcome="string", documents="long")

_MAX_ID_BYTES = 512

# Pickle the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(bulk_client)


class SearchCluster:
    """Indexes documents from the executors and logs the results to ``receipts``, a table of ``RECEIPT`` rows.

    Writes with an ID and a version are idempotent: the cluster returns a conflict for a duplicate or stale
    version, which is recorded as ``superseded``. A missing ID is generated from the delivery label, the
    document's position in the delivery and its content, so retried requests do not create duplicates.
    Clusters on version 8 or later have no mapping types and require ``document_type=None``.
    """

    def __init__(
        self,
        client: BulkClient,
        receipts: LogTable,
        document_type: str | None = DOCUMENT_TYPE,
    ):
        self.client = client
        self.receipts = receipts
        self.document_type = document_type

    def add(self, documents: DataFrame, delivery: Delivery | None = None) -> None:
        """Index all documents. If the cluster remains unreachable, the job fails rather than dropping data."""
        delivery = delivery or Delivery()
        generated_id = md5(
            concat_ws(":", lit(delivery.label), monotonically_increasing_id(), "doc")
        )
        with_ids_df = conform_to_schema(documents, DOCUMENT).withColumn(
            "doc_id", coalesce("doc_id", generated_id)
        )
        action = bulk_action(
            col("index_name"), col("doc_id"), col("doc_version"), self.document_type
        )
        one_line_doc = translate("doc", "\r\n", "  ")
        reject_reason = (
            when(coalesce(trim(one_line_doc), lit("")) == "", "empty_doc")
            .when(~octet_length("doc_id").between(1, _MAX_ID_BYTES), "bad_id")
            .when(col("doc_version") < 0, "bad_version")
        )
        items = with_ids_df.withColumns(
            {
                "reason": reject_reason,
                "lines": concat(action, lit("\n"), one_line_doc, lit("\n")).cast(
                    "binary"
                ),
            }
        )
        self.receipts.append(
            items.mapInArrow(_make_partition_sender(self.client), RECEIPT), delivery
        )

    def merge(self, updates: DataFrame, delivery: Delivery | None = None) -> None:
        """Upsert the latest complete update per document; the cluster applies it only if its version is higher."""
        self.add(select_latest_updates(updates), delivery)

    def outcomes(self) -> DataFrame:
        """Return the ``documents`` count by index and outcome across all deliveries."""
        return (
            self.receipts.read()
            .groupBy("index_name", "outcome")
            .agg(F.sum("documents").alias("documents"))
        )

    def refused(self) -> DataFrame:
        """Return all quarantined documents with their rejection reasons."""
        return (
            self.receipts.read()
            .where(col("outcome") == REJECTED)
            .select(*REJECTED_DOCUMENT.names)
        )


def _make_partition_sender(
    client: BulkClient,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that sends a partition's documents and yields their receipts."""
    receipt_schema = to_arrow_schema(RECEIPT)

    def send_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        index_names, reasons, lines = (
            batch[name].to_pylist() for name in ("index_name", "reason", "lines")
        )
        validation_failures = (
            BulkItemResult(i, REJECTED, reason)
            for i, reason in enumerate(reasons)
            if reason
        )
        bulk_results = client.send(
            BulkItem(i, lines[i]) for i, reason in enumerate(reasons) if not reason
        )
        counts = Counter()
        for i, outcome, reason in chain(validation_failures, bulk_results):
            if outcome == REJECTED:
                yield batch.slice(i, 1).to_pylist()[0] | {
                    "reason": reason,
                    "outcome": outcome,
                    "documents": 1,
                }
            else:
                counts[index_names[i], outcome] += 1
        for (index_name, outcome), count in counts.items():
            yield {"index_name": index_name, "outcome": outcome, "documents": count}

    return lambda batches: (
        pa.RecordBatch.from_pylist(list(send_batch(batch)), receipt_schema)
        for batch in batches
    )
