"""Shuffle large numbers of narrow integer rows as compressed blocks.

One Spark row per n-gram would take several times the space of the corpus. Tasks therefore hold these rows as
an ``(n_columns, n_rows)`` matrix, and pack all rows for the same shard into a single binary value.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from graftwatch.llm.words import Batches

BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "block": pa.binary()}
)

# Per-column encoding is not worth the overhead for smaller blocks.
MIN_DICT_ENCODED_ROWS = 1024

_SHAPE, _SIZE, _COLUMN = "<BI", "<Q", "<II?B"
_DICT_ENCODED_FLAG = 0x80
_SMALL_VALUE_LIMIT = 1 << 24

BatchTransform = Callable[[Batches], Iterator[pa.RecordBatch]]


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: pa.Schema = BLOCK_SCHEMA
) -> DataFrame:
    return df.mapInArrow(transform, from_arrow_schema(schema))


def map_shards(
    blocks: DataFrame,
    n_shards: int,
    transform: BatchTransform,
    schema: pa.Schema = BLOCK_SCHEMA,
) -> DataFrame:
    """Run ``transform`` once per shard, on a stream of its blocks sorted by ``kind``."""
    return map_batches(
        blocks.repartitionById(n_shards, "shard").sortWithinPartitions("kind"),
        transform,
        schema,
    )


def plan_shuffle_passes(n_shards: int, n_passes: int) -> list[range]:
    """Split the shards into ranges to process sequentially, so only part of the shuffle is on disk at a time."""
    shards_per_pass = ceil(n_shards / n_passes)
    return [
        range(start, min(start + shards_per_pass, n_shards))
        for start in range(0, n_shards, shards_per_pass)
    ]


def map_shuffle_pass(
    blocks: DataFrame,
    shard_range: range,
    transform: BatchTransform,
    schema: pa.Schema = BLOCK_SCHEMA,
    shards_per_task: int = 1,
) -> DataFrame:
    """Run ``map_shards`` on one range from ``plan_shuffle_passes``, combining ``shards_per_task`` shards in each task."""
    pass_blocks = blocks.where(F.col("shard").between(shard_range[0], shard_range[-1]))
    return map_shards(
        pass_blocks, ceil(len(shard_range) / shards_per_task), transform, schema
    )


def filter_to_pass(
    columns: np.ndarray | list[np.ndarray], shard_ids: np.ndarray, shard_range: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows whose shard is in ``shard_range``, along with their shard ids."""
    indices = np.flatnonzero(
        (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
    )
    filtered = np.empty((len(columns), len(indices)), np.int64)
    for column, out_column in zip(columns, filtered):
        column.take(indices, out=out_column, mode="clip")
    return filtered, shard_ids.take(indices)


def partition_into_blocks(
    columns: np.ndarray,
    shard_ids: np.ndarray,
    kind: int,
    without: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack rows into one block per non-empty shard, preserving row order. ``without`` selects rows to exclude."""
    n_shards = int(shard_ids.max(initial=0)) + 1
    shard_ids = shard_ids.astype(np.min_scalar_type(n_shards))
    if without is not None:
        shard_ids[without] = n_shards
    order = np.argsort(shard_ids, kind="stable")
    offsets = np.searchsorted(
        shard_ids, np.arange(n_shards + 1, dtype=shard_ids.dtype), sorter=order
    )
    columns, nonempty_shards = columns.take(
        order[: offsets[-1]], axis=1
    ), np.flatnonzero(np.diff(offsets))
    blocks = [
        pack_block(columns[:, offsets[shard] : offsets[shard + 1]])
        for shard in nonempty_shards
    ]
    return pa.record_batch(
        [nonempty_shards.astype(np.int32), [kind] * len(blocks), blocks], BLOCK_SCHEMA
    )


def unpack_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the kind and decoded columns of each block."""
    for batch in batches:
        for kind, block in zip(batch["kind"].to_pylist(), batch["block"]):
            yield kind, unpack_block(block.as_py())


def coalesce_blocks(
    blocks: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate small blocks into blocks of roughly ``target_rows`` rows."""
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += block.shape[1]
        if n_buffered >= target_rows:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def pack_block(columns: np.ndarray) -> bytes:
    """Compress 64-bit integers, splitting them into byte planes so that small values compress well.

    Large blocks also use dictionary encoding for repeated large values and delta encoding for mostly ascending columns.
    """
    n_columns, n_rows = columns.shape
    if n_rows < MIN_DICT_ENCODED_ROWS:
        return struct.pack(_SHAPE, n_columns, n_rows) + pa.compress(
            _to_byte_planes(columns), "zstd", asbytes=True
        )
    payload = b"".join(map(_dict_encode, np.asarray(columns, np.int64)))
    header = struct.pack(_SHAPE, n_columns | _DICT_ENCODED_FLAG, n_rows) + struct.pack(
        _SIZE, len(payload)
    )
    return header + pa.compress(payload, "zstd", asbytes=True)


def unpack_block(block: bytes) -> np.ndarray:
    width_and_flag, n_rows = struct.unpack_from(_SHAPE, block)
    body = memoryview(block)[struct.calcsize(_SHAPE) :]
    if not width_and_flag & _DICT_ENCODED_FLAG:
        return _from_byte_planes(
            pa.decompress(body, 8 * width_and_flag * n_rows, "zstd"),
            width_and_flag,
            n_rows,
        )
    reader = pa.BufferReader(
        pa.decompress(
            body[struct.calcsize(_SIZE) :], *struct.unpack_from(_SIZE, body), "zstd"
        )
    )
    columns = np.empty((width_and_flag ^ _DICT_ENCODED_FLAG, n_rows), np.int64)
    for column in columns:
        _dict_decode_into(column, reader)
    return columns


def build_padded_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    """Build a batch with missing columns filled with nulls, for tasks that emit two kinds of rows."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema,
    )


def _dict_encode(column: np.ndarray) -> bytes:
    """Dictionary-encode a column. Small values are their own codes; dictionary codes for the rest follow them."""
    codes = column.astype(np.uint32)
    n_small = int(column.view(np.uint64).max()) + 1
    large_values = column[:0]
    if n_small > _SMALL_VALUE_LIMIT:
        (large_indices,) = (column.view(np.uint64) >= _SMALL_VALUE_LIMIT).nonzero()
        dict_codes = np.arange(len(large_indices))
        large_values = column[large_indices]
        if len(large_values) >= MIN_DICT_ENCODED_ROWS:
            dict_codes, large_values = pd.factorize(large_values)
        codes[large_indices] = 0
        n_small = int(codes.max()) + 1
        codes[large_indices] = dict_codes + n_small
    n_bytes = ceil((n_small + len(large_values)).bit_length() / 8)
    use_delta = n_bytes > 1 and 5 * np.count_nonzero(codes[1:] < codes[:-1]) < len(
        codes
    )
    if use_delta:
        codes[1:] = codes[1:] - codes[:-1]
    parts = [
        struct.pack(_COLUMN, n_small, len(large_values), use_delta, n_bytes),
        _to_byte_planes(large_values[None]) if len(large_values) else b"",
    ]
    parts += [
        (codes >> shift if shift else codes).astype(np.uint8)
        for shift in range(0, 8 * n_bytes, 8)
    ]
    return b"".join(parts)


def _dict_decode_into(column: np.ndarray, reader: pa.BufferReader) -> None:
    n_small, n_large, use_delta, n_bytes = struct.unpack(
        _COLUMN, reader.read(struct.calcsize(_COLUMN))
    )
    large_values = (
        _from_byte_planes(reader.read_buffer(8 * n_large), 1, n_large)[0]
        if n_large
        else None
    )
    planes = np.frombuffer(reader.read_buffer(n_bytes * len(column)), np.uint8).reshape(
        n_bytes, -1
    )
    codes = planes[-1].astype(np.uint32)
    for plane in reversed(range(n_bytes - 1)):
        codes <<= 8
        codes |= planes[plane]
    if use_delta:
        np.add.accumulate(codes, dtype=np.uint32, out=codes)
        codes &= 256**n_bytes - 1
    column[:] = codes
    if n_large:
        (large_indices,) = (codes >= n_small).nonzero()
        column[large_indices] = large_values[column[large_indices] - n_small]


def _to_byte_planes(columns: np.ndarray) -> bytes:
    """Serialise each column as byte planes: the least significant byte of every value, then the next, and so on."""
    return (
        np.ascontiguousarray(columns, "<i8")
        .view(np.uint8)
        .reshape(*columns.shape, 8)
        .swapaxes(1, 2)
        .copy()
        .tobytes()
    )


def _from_byte_planes(buffer: pa.Buffer, n_columns: int, n_rows: int) -> np.ndarray:
    planes = np.frombuffer(buffer, np.uint8).reshape(n_columns, 8, n_rows)
    return planes.swapaxes(1, 2).copy().view("<i8").reshape(n_columns, n_rows)
