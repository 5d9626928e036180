"""End-to-end pipeline: the publisher, trip ETL job and archiver, connected by two topics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.streaming import StreamingQuery

from meterline.schemas import REJECTED_MESSAGE
from meterline.sinks.archive import CsvArchive
from meterline.sinks.log_table import LogTable
from meterline.sources.bucket import Bucket
from meterline.sources.topics import FolderTopic, Topic
from meterline.storage.paths import PathLike, StoragePath
from meterline.streaming.archiver import start_archiver
from meterline.streaming.files import start_publisher
from meterline.streaming.runner import StreamOptions
from meterline.streaming.supervision import supervise_jobs
from meterline.streaming.trip_etl import TripSinks, start_trip_etl


@dataclass(frozen=True)
class StreamingPipeline:
    """Streams raw files through ``input_topic`` to the ``sinks``, then from the output topic to the ``archive``.

    Each stage has its own checkpoint, so one can fail while the others keep running.
    """

    bucket: Bucket
    input_topic: Topic
    sinks: TripSinks
    archive: CsvArchive
    archive_quarantine: LogTable
    max_files_per_batch: int | None = None

    @classmethod
    def in_folder(cls, bucket: Bucket, path: PathLike) -> StreamingPipeline:
        """Build a minimal files-to-archive pipeline with both topics and all outputs under ``path``."""
        spark = bucket.spark
        root = StoragePath(spark, path)
        quarantine = LogTable(spark, root / "rejects", REJECTED_MESSAGE)
        return cls(
            bucket,
            FolderTopic(spark, root / "input-topic").create(),
            TripSinks(quarantine, FolderTopic(spark, root / "output-topic").create()),
            CsvArchive(spark, root / "archive").create(),
            LogTable(spark, root / "archive-rejects", REJECTED_MESSAGE),
        )

    def run(self, options: StreamOptions, **supervisor_options) -> Counter[str]:
        """Run the stages concurrently, or sequentially in drain mode, and return their restart counts.

        ``supervisor_options`` are passed to ``supervise_jobs``. Failed stages are not restarted in drain mode.
        """
        stages = self._stages(options)
        if not options.drain:
            return supervise_jobs(stages, **supervisor_options)
        for start_stage in stages.values():
            start_stage().awaitTermination()
        return Counter()

    def _stages(
        self, options: StreamOptions
    ) -> dict[str, Callable[[], StreamingQuery]]:
        checkpoint_root = StoragePath(self.bucket.spark, options.checkpoint)
        publisher_options, etl_options, archiver_options = (
            replace(options, checkpoint=checkpoint_root / stage)
            for stage in ("publisher", "etl", "archiver")
        )
        return {
            "publisher": lambda: start_publisher(
                self.bucket,
                self.input_topic,
                publisher_options,
                self.max_files_per_batch,
            ),
            "etl": lambda: start_trip_etl(self.input_topic, self.sinks, etl_options),
            "archiver": lambda: start_archiver(
                self.sinks.topic,
                self.archive,
                self.archive_quarantine,
                archiver_options,
            ),
        }
