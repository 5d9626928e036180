"""Utilities for idempotent writes.

After a failure, a streaming job replays its last batch to the sinks. Sinks with one directory per
delivery publish each directory once; partitioned tables append only the missing rows. Neither
approach overwrites or deletes the output of an earlier run.
"""

import secrets
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from meterline.session import PARQUET_SETTINGS, default_settings
from meterline.storage.paths import OwnedPath, StoragePath

# Readers skip names that start with an underscore.
_STAGING_DIR = "_drafts"
_READY_MARKER = ".ready"

# By default the file source ignores files over a week older than the newest, which could skip restored files.
_UNLIMITED_FILE_AGE = "36500d"
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# Unique file name prefix that identifies the files appended by the current run.
RUN_FILE_PREFIX = f"part-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Delivery:
    """Identifies one batch write. A retry reuses the same ``label`` and sets ``repeated``."""

    label: str = field(default_factory=lambda: uuid.uuid4().hex)
    repeated: bool = False

    @property
    def group(self) -> str:
        """The group name shared by 1,000 consecutive micro-batches of a stream."""
        return f"{self.label[:-3]}xxx"


class PersistentCounter:
    """A file-backed monotonic counter. A read lists three directories of at most 1,000 entries each."""

    def __init__(self, folder: StoragePath):
        self.folder = folder

    def value(self) -> int:
        digits = ""
        for _ in range(3):
            digits += "/" + max(
                list_published_names(self.folder / digits[1:]), default="000"
            )
        return int(digits.replace("/", ""))

    def advance(self) -> int:
        """Increment the counter and return a value unique to this call."""
        value = self.value() + 1
        while not (self.folder / f"{value:011,d}".replace(",", "/")).touch():
            value += 1
        return value


def publish_folder(
    parent: StoragePath, name: str, write_fn: Callable[[str], None]
) -> OwnedPath | None:
    """Run ``write_fn`` on a hidden staging directory and publish it as ``parent/name``, unless that exists.

    Returns the directory if this call wrote it. Directory renames are not atomic on object stores, so a
    ready marker is written first, and a later call that finds the marker completes the interrupted move.
    """
    staging_root = parent / _STAGING_DIR
    ready_markers = [
        entry
        for entry in staging_root.names()
        if entry.startswith(f"{name}.") and entry.endswith(_READY_MARKER)
    ]
    if ready_markers:
        _move_files(
            staging_root / ready_markers[0].removesuffix(_READY_MARKER), parent / name
        )
    if (parent / name).exists():
        return None
    staging_name = f"{name}.{uuid.uuid4().hex}"
    with default_settings(parent.spark, PARQUET_SETTINGS):
        write_fn(str(staging_root / staging_name))
    target_dir = parent.new_child(name)
    marker = staging_root.new_child(staging_name + _READY_MARKER)
    marker.touch()
    _move_files(staging_root / staging_name, target_dir)
    marker.remove()
    return target_dir


def list_published_names(parent: StoragePath) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``parent``."""
    return [name for name in parent.names() if not name.startswith(("_", "."))]


def resolve_delivery_name(parent: StoragePath, label: str) -> tuple[int, str]:
    """Return a delivery's sequence number and ``NUMBER.LABEL`` name. A new label gets the next number."""
    name_parts = (name.partition(".") for name in list_published_names(parent))
    sequence_by_label = {
        existing_label: int(digits)
        for digits, _, existing_label in name_parts
        if digits.isdecimal()
    }
    sequence_number = sequence_by_label.get(
        label, max(sequence_by_label.values(), default=-1) + 1
    )
    return sequence_number, f"{sequence_number:012d}.{label}"


def build_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that recursively reads each file under a path once.

    Without a file limit, a backlog is processed in batches sized for one full task per core.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


@contextmanager
def own_pending_folder(table: StoragePath, mark: str = "") -> Iterator[dict[str, str]]:
    """Yield writer options that isolate an append's uncommitted files from those of other appends.

    By default all appends to a directory are staged in ``_temporary/0``, and the next commit picks up
    everything there, including orphaned files from a killed run. ``mark`` is included in the file names.
    """
    attempt_id = str(secrets.randbelow(2**31 - 1) + 1)
    pending_dir = (table / "_temporary").new_child(attempt_id)
    yield {
        "mapreduce.job.application.attempt.id": attempt_id,
        "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
        "mapreduce.output.basename": RUN_FILE_PREFIX + mark,
    }
    pending_dir.remove()


def remove_current_run_files(folder: StoragePath, file_names: Iterable[str]) -> None:
    """Delete the given files, skipping any that the current run did not append."""
    for name in file_names:
        if name.startswith(RUN_FILE_PREFIX):
            OwnedPath(folder.spark, folder / name).remove()


def _move_files(staging_dir: StoragePath, target_dir: StoragePath) -> None:
    if not target_dir.exists():
        staging_dir.move_to(target_dir)
        return
    for name in set(staging_dir.names()) - set(target_dir.names()):
        (staging_dir / name).move_to(target_dir / name)
