"""Read and write token ids packed into fixed-length sequences, as Arrow IPC files that a trainer can memory-map.

A dataset is a folder of ``part-NNNNNN.arrow`` files and a ``manifest.parquet``. Documents are concatenated
in ``doc_id`` order, each terminated by an EOS token (``end_id``), and may span sequence boundaries.
Documents never span files, and only the last sequence of a file is padded. Each file has these columns:

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise.
- ``attention_mask``: a fixed-size list of booleans, false for padding.
- ``documents``: the ``doc_id``, ``offset`` and ``n_tokens`` of each document that starts in the sequence.

All record batches in a file except the last have the same number of sequences, allowing random access via the footer.

A null or empty text is encoded as just the EOS token. Null ``doc_id`` values sort last, texts that share a ``doc_id``
are ordered by hash, and duplicate rows are preserved. An empty input produces a manifest that lists no files.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meterline.llm.frames import row_key, store, text_or_empty, with_prefix_sums
from meterline.llm.tasks import Columns, map_partitions, text_chunks
from meterline.llm.tokenizing import max_token_id, get_worker_encoder
from meterline.llm.words import sizes_to_bounds
from meterline.storage.paths import PathLike, StoragePath

_MANIFEST = "manifest.parquet"
_FILES_SCHEMA = "part int, file string, n_sequences long, n_tokens long"
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. With ``parse_special_tokens``, special token strings in a text map to their ids."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 512
    pad_id: int = 0
    parse_special_tokens: bool = False


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: PathLike):
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._batch_sequences = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * self._batch_sequences
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_idx, row_idx = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame, folder: PathLike, tokenizer_file: PathLike, packing: PackingConfig
) -> DataFrame:
    """Tokenize all documents, write them as a new dataset and return its manifest.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Tasks write the files with PyArrow, which
    must be able to access ``folder``. The manifest is written last and marks the dataset as complete.
    """
    spark = docs.sparkSession
    output_dir = StoragePath(docs.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    fits_uint16 = (
        max(max_token_id(definition), packing.end_id, packing.pad_id) < 1 << 16
    )
    write = partial(
        _write_part,
        output_dir.url,
        definition,
        packing,
        np.dtype(np.uint16 if fits_uint16 else np.uint32),
    )
    output_dir.make_folder()

    sorted_df = (
        docs.select(row_key(), text_or_empty().alias("text"))
        .orderBy("row_key")
        .select("row_key.doc_id", "text")
    )
    file_stats = store(map_partitions(sorted_df, write, _FILES_SCHEMA), "token-parts")
    manifest = with_prefix_sums(
        file_stats.rows, [], ["part"], "n_tokens"
    ).withColumnRenamed("prefix_sum", "start")
    manifest.write.parquet(str(output_dir / _MANIFEST))
    file_stats.release()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read each file's ``part, file, n_sequences, n_tokens`` and ``start``, the token count of all preceding files."""
    return spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        (StoragePath(spark, folder) / _MANIFEST).literal
    )


def read_token_documents(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read a dataset as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the token count of all preceding documents, and ``ids`` are little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    files_df = manifest.repartitionById(max(manifest.count(), 1), "part")
    read = partial(_read_parts, StoragePath(spark, folder).url)
    return map_partitions(
        files_df, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    folder: str,
    definition: str,
    packing: PackingConfig,
    id_type: np.dtype,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition to a hidden temporary file, then rename it, so that task retries leave one complete file."""
    batches = _pack(_encode(definition, packing, id_type, rows), packing)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}.arrow"
    file_system, path = fs.FileSystem.from_uri(folder)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    num_sequences = num_tokens = 0
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            num_sequences += batch.num_rows
            num_tokens += batch["attention_mask"].values.true_count
    file_system.move(temp_path, f"{path}/{file_name}")
    yield [[partition_id], [file_name], [num_sequences], [num_tokens]]


def _encode(
    definition: str,
    packing: PackingConfig,
    id_type: np.dtype,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield document metadata and token ids for each chunk, with an EOS token appended to every document.

    The ``start`` column is the document's token offset within the partition.
    """
    offset = 0
    for chunk in text_chunks(rows):
        ids, bounds = get_worker_encoder(
            definition, packing.parse_special_tokens
        ).encode(chunk["text"])
        ids = np.insert(ids.astype(id_type), bounds[1:], packing.end_id)
        sizes = np.diff(bounds) + 1
        yield pa.table(
            {
                "doc_id": chunk["doc_id"],
                "start": offset + sizes_to_bounds(sizes)[:-1],
                "n_tokens": sizes,
            }
        ), ids
        offset += len(ids)


def _pack(
    chunks: Iterator[tuple[pa.Table, np.ndarray]], packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = packing.batch_sequences * packing.sequence_length
    pending_docs = []
    pending_ids = []
    batch_offset = 0
    for new_docs, new_ids in chunks:
        docs = pa.concat_tables([*pending_docs, new_docs])
        ids = np.concatenate([*pending_ids, new_ids])
        while len(ids) > tokens_per_batch:
            split_idx = np.searchsorted(
                docs["start"].to_numpy(), batch_offset + tokens_per_batch
            )
            yield _record_batch(
                docs[:split_idx], ids[:tokens_per_batch], batch_offset, packing
            )
            docs = docs[split_idx:]
            ids = ids[tokens_per_batch:]
            batch_offset = batch_offset + tokens_per_batch
        pending_docs, pending_ids = [docs], [ids]
    if pending_ids:
        yield _record_batch(pending_docs[0], pending_ids[0], batch_offset, packing)


def _record_batch(
    docs: pa.Table, ids: np.ndarray, batch_offset: int, packing: PackingConfig
) -> pa.RecordBatch:
    seq_len = packing.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=packing.pad_id)
    seq_indices, offsets = np.divmod(docs["start"].to_numpy() - batch_offset, seq_len)
    fields = [
        docs["doc_id"].combine_chunks(),
        offsets,
        docs["n_tokens"].combine_chunks(),
    ]
    bounds = np.searchsorted(seq_indices, np.arange(len(padded) // seq_len + 1))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "documents": pa.ListArray.from_arrays(
                bounds, pa.StructArray.from_arrays(fields, type=_DOCUMENT_TYPE)
            ),
        }
    )


def _read_parts(folder: str, manifest: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        docs = pa.array([], _DOCUMENT_TYPE)
        ids = np.zeros(0, "<u4")
        start = entry["start"]
        for batch in TokenFile(f"{folder}/{entry['file']}").batches():
            docs = pa.concat_arrays([docs, batch["documents"].flatten()])
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unpadded_ids.to_numpy()], dtype="<u4")
            bounds = sizes_to_bounds(docs.field("n_tokens").to_numpy())
            bounds = bounds[bounds <= len(ids)]
            num_complete = len(bounds) - 1
            id_bytes = pa.Array.from_buffers(
                pa.large_binary(),
                num_complete,
                [None, *map(pa.py_buffer, (4 * bounds, ids))],
            )
            yield [
                docs.field("doc_id")[:num_complete],
                start + bounds[:-1],
                np.diff(bounds),
                id_bytes,
            ]
            docs = docs[num_complete:]
            ids = ids[bounds[-1] :]
            start = start + bounds[-1]
