"""Bulk key lookups against a sharded table stored as files that any task can open.

Each block of keys sends a packet to every shard it needs and receives the results in the same
order, so individual keys need no sender id. With many shards those packets would become tiny.
In that case they are routed to shard groups, where requests from many blocks are pooled, and each
pool is looked up recursively as a block of its own.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillroll.llm.arrays import (
    make_record_batch,
    lengths_to_bounds,
    invert_permutation,
    find_runs,
    iter_rows,
)
from tillroll.llm.packets import (
    PACKET_SCHEMA,
    TASK_RECORDS,
    Columns,
    group_sizes,
    concat_columns,
    pack,
    scatter,
    unpack,
)
from tillroll.llm.steps import Store

_BLOCK_PACKET_SCHEMA = f"{PACKET_SCHEMA}, block long"
_POOLED_REQUEST_SCHEMA = f"{PACKET_SCHEMA}, senders array<long>, sizes array<long>"


@dataclass(frozen=True)
class ShardedLookup:
    """Routes keys to their shards and looks them up there.

    Attributes:
        shard_of: Maps each key to its shard.
        open_shard: Opens a shard and returns a function that maps its keys to one result each.
        poolings: The number of pooling stages the keys have passed through so far.
    """

    shards: int
    shard_of: Callable[[Columns], np.ndarray]
    open_shard: Callable[[int], Callable[[Columns], Columns]]
    poolings: int = 0

    def ask(
        self,
        blocks: DataFrame,
        extract_keys: Callable[[dict], Columns],
        materialize: Store,
    ) -> DataFrame:
        """Return the ``replies`` for each ``block`` that has keys; decode them with ``answers``.

        Requests for a hot shard are rebalanced across several tasks.
        """

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                keys = extract_keys(row)
                packets = scatter(self._group_of(keys), keys)
                yield packets.append_column(
                    "block", pa.array([row["block"]] * len(packets))
                )

        requests = blocks.mapInArrow(build_requests, _BLOCK_PACKET_SCHEMA).hint(
            "rebalance", "bucket"
        )
        requests = requests.sortWithinPartitions("bucket")
        if self._group_size == 1:
            replies = requests.mapInArrow(self._reply, _BLOCK_PACKET_SCHEMA)
        else:
            next_stage = replace(self, poolings=self.poolings + 1)
            pools = requests.mapInArrow(_pool_requests, _POOLED_REQUEST_SCHEMA)
            pools = materialize(
                pools.withColumn("block", monotonically_increasing_id())
            )
            pool_replies = next_stage.ask(
                pools, lambda pool: unpack(pool["packet"]), materialize
            )
            pool_replies = pools.join(pool_replies, "block")
            replies = pool_replies.mapInArrow(
                next_stage._hand_back, _BLOCK_PACKET_SCHEMA
            )
        sorted_packets = sort_array(collect_list(struct("bucket", "packet")))["packet"]
        return (
            materialize(replies).groupBy("block").agg(sorted_packets.alias("replies"))
        )

    def answers(self, keys: Columns, replies: list[bytes]) -> Columns:
        """Decode a block's replies and return the results in the order of its keys."""
        positions = invert_permutation(np.argsort(self._group_of(keys), kind="stable"))
        return [column[positions] for column in concat_columns(map(unpack, replies))]

    @property
    def _group_size(self) -> int:
        return group_sizes(self.shards)[self.poolings]

    def _group_of(self, keys: Columns) -> np.ndarray:
        return self.shard_of(keys) // self._group_size

    def _reply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, lookup = None, None
        for bucket, senders, sizes, keys in _batch_requests(batches):
            if bucket != current_shard:
                current_shard = bucket
                lookup = self.open_shard(bucket)
            yield _split_responses(bucket, senders, sizes, lookup(keys))

    def _hand_back(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_rows(batches):
            results = self.answers(unpack(pool["packet"]), pool["replies"])
            yield _split_responses(
                pool["bucket"], pool["senders"], pool["sizes"], results
            )


def _batch_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[int], list[int], Columns]]:
    """Yield request batches as (bucket, sender blocks, key count per block, concatenated keys)."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        blocks = batch["block"].to_pylist()
        for start, count in zip(*find_runs(buckets)):
            pending, num_keys = [], 0
            for end in range(start + 1, start + count + 1):
                pending.append(unpack(batch["packet"][end - 1].as_py()))
                num_keys += len(pending[-1][0])
                if num_keys >= TASK_RECORDS // 4 or end == start + count:
                    sizes = [len(keys[0]) for keys in pending]
                    yield int(buckets[start]), blocks[
                        end - len(pending) : end
                    ], sizes, concat_columns(pending)
                    pending, num_keys = [], 0


def _pool_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, senders, sizes, keys in _batch_requests(batches):
        bucket = np.array([bucket], np.int32)
        yield make_record_batch(
            bucket=bucket, packet=[pack(keys)], senders=[senders], sizes=[sizes]
        )


def _split_responses(
    bucket: int, senders: list[int], sizes: list[int], results: Columns
) -> pa.RecordBatch:
    """Split batched results into one response packet per sender block."""
    parts = (np.split(column, lengths_to_bounds(sizes)[1:-1]) for column in results)
    packets = [pack(columns) for columns in zip(*parts)]
    return make_record_batch(
        bucket=np.full(len(senders), bucket, np.int32), packet=packets, block=senders
    )
