"""The main ETL job: parse raw lines from a topic and write the trips to a topic, a table and a daily index."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.documents import INDEX_PREFIX
from meterline.operators.documents import trip_documents_with_ids
from meterline.operators.messages import output_messages
from meterline.operators.trips import (
    accepted_trips,
    classify_lines,
    is_reject,
    rejected_lines,
    with_ingest_ts_from_arrival,
    with_ingest_ts_from_clock,
    verdict_counts,
)
from meterline.schemas import REJECTED_MESSAGE
from meterline.session import cached, run_concurrently
from meterline.sinks.catalog_table import TripSink
from meterline.sinks.document_index import DocumentIndex, DocumentSink
from meterline.sinks.log_table import LogTable
from meterline.sinks.trip_table import TripTable
from meterline.sources.topics import FolderTopic, StartingOffsets, Topic
from meterline.storage.delivery import Delivery
from meterline.storage.paths import PathLike, StoragePath
from meterline.streaming.runner import StreamOptions, start_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TripSinks:
    """A quarantine table for ``schemas.REJECTED_MESSAGE`` rows, and up to three sinks that receive every trip.

    Writes are not atomic across sinks. If the job fails after only some have committed a batch, the whole
    batch is replayed and each sink skips what it has already written.
    """

    quarantine: LogTable
    topic: Topic | None = None
    table: TripSink | None = None
    index: DocumentSink | None = None
    index_prefix: str = INDEX_PREFIX

    @classmethod
    def in_folder(cls, spark: SparkSession, path: PathLike) -> "TripSinks":
        """Create all four sinks as folders under ``path``, for running without a broker or search cluster."""
        root = StoragePath(spark, path)
        return cls(
            LogTable(spark, root / "quarantine", REJECTED_MESSAGE),
            FolderTopic(spark, root / "topic").create(),
            TripTable.at(spark, root / "table"),
            DocumentIndex(spark, root / "index"),
        )

    def deliver(self, classified_df: DataFrame, delivery: Delivery) -> None:
        """Cache a batch so it is parsed once, and write it concurrently to each sink that it has rows for."""
        with cached(classified_df) as lines:
            counts = lines.agg(*verdict_counts()).first()
            trips, writes = accepted_trips(lines), []
            if counts.rejects:
                writes.append(
                    partial(self.quarantine.append, rejected_lines(lines), delivery)
                )
            if counts.trips and self.topic:
                writes.append(
                    partial(self.topic.send, output_messages(trips), delivery)
                )
            if counts.trips and self.table:
                writes.append(partial(self.table.append, trips, delivery))
            if counts.trips and self.index:
                writes.append(
                    partial(
                        self.index.add,
                        trip_documents_with_ids(trips, self.index_prefix),
                        delivery,
                    )
                )
            run_concurrently(lines.sparkSession, writes)
        log.info("delivered %s: %s", delivery.label, counts.asDict())


def start_trip_etl(
    source: Topic,
    sinks: TripSinks,
    options: StreamOptions,
    *,
    start: StartingOffsets = "earliest",
    zone: str = "UTC",
    lenient: bool = False,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Clean, enrich and write the lines from ``source``. The job is stateless apart from its checkpointed progress.

    ``ingest_ts``, which determines the target index, is the message timestamp or, with ``wall_clock``,
    the batch timestamp. Both stay the same when a batch is replayed.
    """
    lines = classify_lines(
        source.subscribe(options.checkpoint, start).drop("msg_key"),
        zone=zone,
        lenient=lenient,
    )
    timestamped_df = (
        with_ingest_ts_from_clock(lines)
        if wall_clock
        else with_ingest_ts_from_arrival(lines)
    )
    return start_stream(
        prepare_for_sinks(timestamped_df, "msg_value", "stream"), sinks.deliver, options
    )


def prepare_for_sinks(
    classified_df: DataFrame, line_col: str, loader: str
) -> DataFrame:
    """Add ``loaded_by`` and keep the raw text only for rejected rows, as it would dominate the cached batch size."""
    return classified_df.withColumns(
        {line_col: when(is_reject(), col(line_col)), "loaded_by": lit(loader)}
    )
