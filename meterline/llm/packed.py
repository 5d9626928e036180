"""Aggregations and lookups over billions of small keys, shuffled as compressed blocks instead of rows.

One row per n-gram or shingle would make the shuffle several times larger than the corpus. Instead, each row
is a *block*: an id and a few compressed columns. Keys are hash-partitioned into shards, each task emits one
block per shard, and Spark shuffles and groups the blocks. Keys are unique within a block, so a hot key
costs one entry per block. Keys are integers or strings without newlines, and are compared exactly.

A very high shard count would fragment a block into partitions of only a few entries. The fan-out is therefore
bounded: each partition covers a range of shards, and intermediate *relay* stages merge and repartition them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
)

from meterline.llm.frames import store
from meterline.llm.tasks import Columns, map_cogroups, map_groups, map_partitions
from meterline.llm.words import (
    sizes_to_bounds,
    distinct,
    hash_strings,
    mix64,
    strings_from_bytes,
)
from meterline.storage.scratch import ScratchTable

# Columns of Arrow strings or NumPy numbers. In a block of key-value entries, the first column holds the keys.
Block = list[pa.Array | np.ndarray]

BLOCK_SCHEMA = "block long, columns array<binary>"
SHARD_ENTRIES = 1 << 20
FAN_OUT = 256

_RESPONSE_SCHEMA = "block long, shard long, columns array<binary>"
_STRING_TYPE_CODE = b"s"
# Blocks are large and already compressed, and by default Parquet would buffer a hundred of them.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


@dataclass(frozen=True)
class Routing:
    """Multi-hop hash partitioning into ``shards``. Each hop splits a block into at most about ``fan_out`` partitions."""

    shards: int
    fan_out: int = FAN_OUT
    hop: int = 1

    @property
    def span(self) -> int:
        """The number of shards that each partition of this hop covers. It is 1 on the last hop."""
        return -(-self.shards // self.fan_out**self.hop)

    @property
    def onward(self) -> Routing:
        return replace(self, hop=self.hop + 1)

    def route(
        self, keys: pa.Array | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices that sort the keys by partition, and the ids and bounds of the non-empty partitions."""
        hashes = (
            hash_strings(keys)
            if isinstance(keys, pa.Array)
            else mix64(keys.astype(np.uint64))
        )
        partition_ids = hashes % np.uint64(self.shards) // np.uint64(self.span)
        min_id = int(partition_ids.min(initial=self.shards))
        partition_ids = (partition_ids - np.uint64(min_id)).astype(
            np.min_scalar_type(2 * self.fan_out)
        )
        sizes = np.bincount(partition_ids)
        non_empty = np.flatnonzero(sizes)
        return (
            np.argsort(partition_ids, kind="stable"),
            min_id + non_empty,
            sizes_to_bounds(sizes[non_empty]),
        )


@dataclass(frozen=True)
class ShardedTable:
    """A table of unique keys with ``width`` numeric values each. Block ``n`` holds the entries of shard ``n``."""

    blocks: DataFrame
    routing: Routing
    width: int


@dataclass(frozen=True)
class Lookup:
    """A per-block lookup of the keys ``keys_of(block)`` in ``table``."""

    table: ShardedTable
    keys_of: Callable[[Block], pa.Array]


def required_shard_count(entries: int, shard_entries: int = SHARD_ENTRIES) -> int:
    return entries // shard_entries + 1


def pack(block: Block) -> list[bytes]:
    return [_pack_column(column) for column in block]


def unpack(columns: Sequence[bytes]) -> Block:
    return [_unpack_column(column) for column in columns]


def store_blocks(blocks: DataFrame, purpose: str) -> ScratchTable:
    return store(blocks, purpose, **_PARQUET_OPTIONS)


def write_blocks(blocks: DataFrame, output_dir: str) -> None:
    blocks.write.options(**_PARQUET_OPTIONS).parquet(output_dir)


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], Columns], schema: str
) -> DataFrame:
    return map_partitions(
        blocks,
        lambda batches: (func(block) for _, block in _iter_blocks(batches)),
        schema,
    )


def partition_entries(entries: Block, routing: Routing) -> Columns:
    """Split entries into one ``BLOCK_SCHEMA`` row per partition. Runs inside a task."""
    order, partition_ids, bounds = routing.route(entries[0])
    return [
        partition_ids,
        _pack_slices([column.take(order) for column in entries], bounds),
    ]


def sum_by_key(
    partitioned: DataFrame,
    routing: Routing,
    finalise: Callable[[int, Block], Columns],
    schema: str,
) -> DataFrame:
    """Sum the values by key, then call ``finalise`` with each shard's id and aggregated entries."""
    while routing.span > 1:
        salted = partitioned.withColumn("relay", spark_partition_id() % routing.span)
        routing = routing.onward
        partitioned = map_groups(
            salted,
            ["block", "relay"],
            partial(_sum_and_repartition, routing),
            BLOCK_SCHEMA,
        )
    return map_groups(
        partitioned,
        ["block"],
        lambda pieces: finalise(pieces["block"][0].as_py(), _sum_entries(pieces)),
        schema,
    )


def map_with_lookups(
    blocks: DataFrame,
    lookups: Sequence[Lookup],
    parallelism: int,
    func: Callable[[Block, list[np.ndarray]], Columns],
    schema: str,
    purpose: str,
) -> ScratchTable:
    """Apply ``func`` to each stored block and its lookup results, and store the output.

    A lookup result has one row per value column of the table and one column per key; missing keys get zeros.
    Each lookup's keys are distributed over about ``parallelism`` groups, with shards replicated as needed.
    """
    responses = [_run_lookup(blocks, lookup, parallelism) for lookup in lookups]
    tagged_responses = (
        response.rows.withColumn("question", lit(index))
        for index, response in enumerate(responses)
    )
    lookup_specs = [
        (lookup.keys_of, lookup.table.routing, lookup.table.width) for lookup in lookups
    ]

    def process_block(block_rows: pa.Table, response_rows: pa.Table) -> Columns:
        block = unpack(block_rows["columns"][0].as_py())
        per_lookup = (
            response_rows.filter(pc.field("question") == index)
            for index in range(len(lookup_specs))
        )
        return func(
            block,
            [
                _restore_request_order(block, *spec, rows)
                for spec, rows in zip(lookup_specs, per_lookup)
            ],
        )

    result = store_blocks(
        map_cogroups(
            blocks,
            reduce(DataFrame.union, tagged_responses),
            ["block"],
            process_block,
            schema,
        ),
        purpose,
    )
    for response in responses:
        response.release()
    return result


def _sum_entries(pieces: pa.Table) -> Block:
    keys, *values = _concatenate(
        [unpack(columns) for columns in pieces["columns"].to_pylist()]
    )
    unique_keys, key_indices = distinct(keys)
    sums = [np.zeros(len(unique_keys), column.dtype) for column in values]
    for total, column in zip(sums, values):
        np.add.at(total, key_indices, column)
    return [
        unique_keys if isinstance(keys, pa.Array) else unique_keys.to_numpy(),
        *sums,
    ]


def _sum_and_repartition(routing: Routing, pieces: pa.Table) -> Columns:
    return partition_entries(_sum_entries(pieces), routing)


def _run_lookup(blocks: DataFrame, lookup: Lookup, parallelism: int) -> ScratchTable:
    """Return one response per partition of each block's keys: the values in request order, without the keys."""
    table = lookup.table
    routing = lookup.table.routing
    num_replicas = max(round(parallelism * routing.span / routing.shards), 1)
    requests = map_partitions(
        blocks, partial(_build_requests, lookup.keys_of, routing), _RESPONSE_SCHEMA
    )
    requests = requests.withColumn("copy", pmod(F.hash("block"), lit(num_replicas)))
    if routing.span > 1:
        merged = map_groups(
            requests, ["shard", "copy"], _merge_requests, "columns array<binary>"
        )
        relays = store_blocks(
            merged.withColumn("block", monotonically_increasing_id()), "relays"
        )
        next_hop_lookup = Lookup(replace(table, routing=routing.onward), itemgetter(0))
        responses = map_with_lookups(
            relays.rows,
            [next_hop_lookup],
            parallelism,
            _split_response,
            _RESPONSE_SCHEMA,
            "replies",
        )
        relays.release()
        return responses
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    shards = table.blocks.select(
        col("block").alias("shard"), "columns", replica_id.alias("copy")
    )
    responses = map_cogroups(
        shards,
        requests,
        ["shard", "copy"],
        partial(_build_responses, table.width),
        _RESPONSE_SCHEMA,
    )
    return store_blocks(responses, "replies")


def _build_requests(
    keys_of: Callable[[Block], pa.Array],
    routing: Routing,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for block_id, block in _iter_blocks(blocks):
        partition_ids, packed = partition_entries([keys_of(block)], routing)
        yield [np.full(len(partition_ids), block_id), partition_ids, packed]


def _unpack_request_keys(requests: pa.Table) -> tuple[pa.Array, np.ndarray]:
    key_arrays = [unpack(columns)[0] for columns in requests["columns"].to_pylist()]
    return pa.chunked_array(
        key_arrays, pa.large_string()
    ).combine_chunks(), sizes_to_bounds([len(keys) for keys in key_arrays])


def _merge_requests(requests: pa.Table) -> Columns:
    """Build a relay block: the deduplicated keys, plus the metadata needed to split the response by requester."""
    keys, bounds = _unpack_request_keys(requests)
    return [
        [
            pack(
                [
                    *distinct(keys),
                    bounds,
                    requests["block"].to_numpy(),
                    requests["shard"].to_numpy(),
                ]
            )
        ]
    ]


def _split_response(relay: Block, answers: list[np.ndarray]) -> Columns:
    _, key_indices, bounds, requester_ids, partition_ids = relay
    return [
        requester_ids,
        partition_ids,
        _pack_slices([values[key_indices] for values in answers[0]], bounds),
    ]


def _build_responses(width: int, shard: pa.Table, requests: pa.Table) -> Columns:
    requested_keys, bounds = _unpack_request_keys(requests)
    results = [np.zeros(len(requested_keys), np.int8)] * width
    if len(requested_keys) and len(shard):
        keys, *values = unpack(shard["columns"][0].as_py())
        key_indices = pc.index_in(requested_keys, keys).fill_null(len(keys)).to_numpy()
        results = [np.append(column, 0)[key_indices] for column in values]
    return [requests["block"], requests["shard"], _pack_slices(results, bounds)]


def _restore_request_order(
    block: Block,
    keys_of: Callable[[Block], pa.Array],
    routing: Routing,
    width: int,
    responses: pa.Table,
) -> np.ndarray:
    order, _, _ = routing.route(keys_of(block))
    result = np.zeros((width, len(order)))
    by_partition = [
        unpack(columns) for columns in responses.sort_by("shard")["columns"].to_pylist()
    ]
    for row, values in zip(result, _concatenate(by_partition)):
        row[order] = values
    return result


def _pack_slices(columns: Block, bounds: np.ndarray) -> list[list[bytes]]:
    return [
        pack([column[start:end] for column in columns])
        for start, end in zip(bounds, bounds[1:])
    ]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for block_id, columns in zip(batch["block"], batch["columns"]):
            yield block_id.as_py(), unpack(columns.as_py())


def _concatenate(blocks: Sequence[Block]) -> Block:
    return [
        (pa.concat_arrays if isinstance(parts[0], pa.Array) else np.concatenate)(parts)
        for parts in zip(*blocks)
    ]


def _pack_column(column: pa.Array | np.ndarray) -> bytes:
    """Serialise a column as a type code plus compressed data: newline-terminated strings or byte-shuffled numbers."""
    if isinstance(column, pa.Array):
        empty_string = pa.scalar("", column.type)
        newline = pa.scalar("\n", column.type)
        lines = pc.binary_join_element_wise(column, empty_string, newline).buffers()[2]
        return _STRING_TYPE_CODE + zstandard.compress(lines or b"", 3)
    byte_planes = (
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
    )
    return column.dtype.char.encode() + zstandard.compress(
        np.ascontiguousarray(byte_planes).ravel(), 1
    )


def _unpack_column(packed: bytes) -> pa.Array | np.ndarray:
    type_code = packed[:1]
    data = zstandard.decompress(packed[1:])
    if type_code == _STRING_TYPE_CODE:
        line_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
        return strings_from_bytes(
            data.translate(None, b"\n"),
            np.append(0, line_ends - np.arange(len(line_ends))),
        )
    dtype = np.dtype(type_code.decode())
    byte_planes = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
    return np.stack(byte_planes, axis=1).ravel().view(dtype)
