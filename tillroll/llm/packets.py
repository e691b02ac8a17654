"""Shuffle large numbers of small records as compressed packets.

With one row per word or window, Spark's row format overhead would exceed the payload. Instead,
each task sorts its records by destination bucket and emits one compressed packet per bucket.
With many buckets the packets would themselves become tiny. In that case they are first routed to
bucket groups, where they are merged and split again, so the cost per record stays constant.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tillroll.llm.arrays import make_record_batch, find_runs, iter_text_batches
from tillroll.llm.steps import task_count

Columns = list[np.ndarray]
Extract = Callable[[pa.RecordBatch], Columns]

PACKET_SCHEMA = "bucket int, packet binary"

# Approximate number of records a task holds in memory at a time.
TASK_RECORDS = 1_000_000

# Maximum number of packets that `dispatch` splits records into.
FAN_OUT = 512


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns one byte plane at a time, omitting all-zero high-order planes."""
    columns = [
        np.ascontiguousarray(column, np.int64).view(np.uint64) for column in columns
    ]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    header = np.array([len(columns), *map(len, columns), *widths], np.uint32).tobytes()
    size = len(header) + sum(
        len(column) * width for column, width in zip(columns, widths)
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(size)
    parts = [stream.compress(header)]
    for column, width in zip(columns, widths):
        for plane in range(width):
            parts.append(stream.compress(column.view(np.uint8)[plane::8].tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packet: bytes) -> Columns:
    """Decompress a packet into int64 columns."""
    data = np.frombuffer(zstandard.decompress(packet), np.uint8)
    num_columns = int(data[:4].view(np.uint32)[0])
    offset = 4 + 8 * num_columns
    columns = []
    for length, width in zip(
        *data[4:offset].view(np.uint32).reshape(2, num_columns).tolist()
    ):
        column = np.zeros(length, np.int64)
        for plane in range(width):
            column.view(np.uint8)[plane::8] = data[offset : offset + length]
            offset += length
        columns.append(column)
    return columns


def concat_columns(parts: Iterable[Columns]) -> Columns:
    """Concatenate the records of several parts, in order."""
    return [np.concatenate(column) for column in zip(*parts)]


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map fingerprints uniformly to bucket ids."""
    high_bits = hashes.view(np.uint64) >> np.uint64(32)
    return (high_bits * np.uint64(buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )


def scatter(bucket: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Pack records into one packet per non-empty bucket, preserving their order within each."""
    order = np.argsort(bucket, kind="stable")
    starts, lengths = find_runs(bucket[order])
    columns = [column[order] for column in columns]
    packets = [
        pack([column[start : start + length] for column in columns])
        for start, length in zip(starts, lengths)
    ]
    return make_record_batch(
        bucket=bucket[order[starts]].astype(np.int32),
        packet=pa.array(packets, pa.binary()),
    )


def group_sizes(buckets: int) -> list[int]:
    """Return the number of buckets that share a packet at each shuffle stage, ending with one."""
    sizes = [1]
    while sizes[0] * FAN_OUT < buckets:
        sizes.insert(0, sizes[0] * FAN_OUT)
    return sizes


def dispatch(bucket: np.ndarray, columns: Columns, buckets: int) -> pa.RecordBatch:
    """Pack records for ``gather`` to route to their buckets, for any number of buckets."""
    return _route_to_bucket_group(bucket, columns, group_sizes(buckets)[0])


def gather(
    packets: DataFrame,
    buckets: int,
    reduce_fn: Callable[[int, Columns], pa.RecordBatch],
    schema: str,
    empty_records: Columns | None = None,
) -> DataFrame:
    """Shuffle dispatched records to one task per bucket and call ``reduce_fn(bucket, records)``.

    Empty buckets are skipped unless ``empty_records`` is given, in which case they receive that.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for batch in batches:
            bucket = batch["bucket"][0].as_py()
            parts += map(unpack, batch["packet"].to_pylist())
        if parts:
            records = concat_columns(parts)
            parts.clear()
            yield reduce_fn(bucket, records)

    for size in group_sizes(buckets)[1:]:
        # Partition and sort by content hash, so a retried task produces the same packets.
        packet_hash = xxhash64("packet")
        shuffled = packets.repartition(
            buckets, "bucket", pmod(packet_hash, lit(size * FAN_OUT))
        )
        shuffled = shuffled.sortWithinPartitions("bucket", packet_hash)
        packets = shuffled.mapInArrow(partial(_relay, size=size), PACKET_SCHEMA)
    if empty_records is not None:
        all_buckets = packets.sparkSession.range(buckets, numPartitions=1)
        packets = packets.union(
            all_buckets.select(expr("int(id)"), lit(pack(empty_records)))
        )
    return packets.repartitionById(buckets, "bucket").mapInArrow(
        reduce_partition, schema
    )


def filter_by_fingerprint_frequency(
    texts: DataFrame,
    extract: Extract,
    fields: Sequence[str],
    expected: int,
    repeated: bool,
) -> DataFrame:
    """Return the records whose fingerprint is duplicated across the dataset, or the unique ones.

    A task sends a fingerprint to its bucket once per million records. Further occurrences are
    known duplicates and are distributed round-robin, so a hot fingerprint cannot skew a bucket.

    Args:
        texts: Rows with a binary column ``text``.
        extract: Converts rows into records whose first column is the fingerprint.
        fields: The column names of the records.
        expected: The estimated record count; only used to choose the number of buckets.
        repeated: Whether to return the duplicated records rather than the unique ones.
    """
    num_buckets = task_count(texts.sparkSession, expected, TASK_RECORDS)

    def dispatch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_parts(map(extract, iter_text_batches(batches, 2**19))):
            is_duplicate, is_representative = _find_duplicate_fingerprints(records[0])
            bucket = assign_buckets(records[0], num_buckets)
            if repeated:
                bucket[~is_representative] = (
                    np.arange(np.count_nonzero(~is_representative)) % num_buckets
                )
                yield dispatch(bucket, [*records, is_duplicate], num_buckets)
            else:
                yield dispatch(
                    bucket[is_representative],
                    [column[is_representative] for column in (*records, is_duplicate)],
                    num_buckets,
                )

    def filter_bucket(_: int, records: Columns) -> pa.RecordBatch:
        mask = (
            _find_duplicate_fingerprints(records[0])[0] | records[-1].astype(bool)
        ) == repeated
        return make_record_batch(
            **{name: column[mask] for name, column in zip(fields, records)}
        )

    schema = ", ".join(f"{name} long" for name in fields)
    return gather(
        texts.mapInArrow(dispatch_records, PACKET_SCHEMA),
        num_buckets,
        filter_bucket,
        schema,
    )


def _route_to_bucket_group(
    bucket: np.ndarray, columns: Columns, size: int
) -> pa.RecordBatch:
    return (
        scatter(bucket // size, [*columns, bucket])
        if size > 1
        else scatter(bucket, columns)
    )


def _relay(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("bucket")):
        for *columns, bucket in _coalesce_parts(unpack(row["packet"]) for row in group):
            yield _route_to_bucket_group(bucket, columns, size)


def _find_duplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for all duplicated fingerprints and for one occurrence of each distinct value."""
    order = np.argsort(fingerprints)
    starts, lengths = find_runs(fingerprints[order])
    is_duplicate = np.ones(len(fingerprints), bool)
    is_representative = np.zeros(len(fingerprints), bool)
    is_duplicate[order[starts[lengths == 1]]] = False
    is_representative[order[starts]] = True
    return is_duplicate, is_representative


def _coalesce_parts(parts: Iterable[Columns]) -> Iterator[Columns]:
    pending, num_records = [], 0
    for part in parts:
        pending.append(part)
        num_records += len(part[0])
        if num_records >= TASK_RECORDS // 2:
            merged = concat_columns(pending)
            pending = []
            num_records = 0
            yield merged
    if pending:
        yield concat_columns(pending)
