"""Approximate nearest neighbour search with one HNSW graph per shard, merged across shards.

Rows are hash-partitioned into shards, so shards are balanced regardless of the vector distribution.
An index is a DataFrame with one row of flat arrays per shard, which can be stored as Parquet.
A search shuffles each graph once and streams the queries through it block by block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.llm import hnsw
from tillroll.llm.arrays import (
    make_record_batch,
    lengths_to_bounds,
    concat_ranges,
    find_runs,
)
from tillroll.llm.steps import store, task_count
from tillroll.llm.words import row_hashes
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ranking import top_per_group

_INDEX_SCHEMA = (
    "dimension int, shard long, vectors binary, layer_sizes array<long>, neighbours binary, "
    "ids array<long>, copies array<long>"
)
_SHARD_KEYS = ["dimension", "shard"]

# Number of queries searched against a shard at a time, to bound the size of intermediate arrays.
_QUERY_BATCH_SIZE = 128


def build_index(
    embeddings: DataFrame,
    shard_size: int = 32768,
    links: int = 24,
    candidates: int = 100,
) -> DataFrame:
    """Build a sharded HNSW index over the valid rows of ``vec_id`` and ``embedding``.

    Rows with a null id, and vectors that are null, all zero or contain a null or non-finite
    component, are dropped. Vectors of different dimensions get separate graphs and are never
    compared. Duplicate vectors within a shard share one node, so a very frequent vector cannot
    dominate its graph. Other columns are ignored, both here and in queries.

    Args:
        shard_size: The approximate number of rows per graph.
        links: The number of neighbours selected for each node.
        candidates: The number of nearby nodes those neighbours are selected from.
    """
    if links < 2 or min(shard_size, candidates) < 1:
        raise ValueError(
            "links must be at least 2, and shard_size and candidates positive"
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, members in enumerate(batch["members"]):
                ids, vectors = _unpack_members(members.values)
                # Sorting by hash makes duplicate vectors adjacent and randomizes the node levels.
                hashes = row_hashes(*vectors.view(np.int64).T)
                order = np.lexsort((ids, hashes))
                starts, copies = find_runs(hashes[order])
                graph = hnsw.build_graph(vectors[order[starts]], links, candidates)
                yield make_record_batch(
                    dimension=batch["dimension"].slice(row_idx, 1),
                    shard=batch["part"].slice(row_idx, 1),
                    vectors=[graph.vectors.tobytes()],
                    layer_sizes=[graph.layer_sizes],
                    neighbours=[graph.neighbours.tobytes()],
                    ids=[ids[order]],
                    copies=[copies],
                )

    return store(
        _partition_vectors(_filter_valid_vectors(embeddings), shard_size).mapInArrow(
            build_shards, _INDEX_SCHEMA
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 256,
    block_size: int = 4096,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid query by Euclidean distance.

    A query never matches its own id. Ties are broken by the smaller id. An id that is indexed
    several times is returned once, with its minimum distance, and queries that share an id share
    one result list.

    Args:
        beam_width: The number of candidate nodes a search keeps; higher trades speed for recall.
        block_size: The approximate number of queries sent to each shard together.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            if row["members"].null_count:
                shard = row
            elif shard and shard.select(_SHARD_KEYS).equals(row.select(_SHARD_KEYS)):
                yield from _search_shard(
                    shard, row["members"][0].values, k, max(beam_width, k + 1)
                )

    query_blocks = store(_partition_vectors(_filter_valid_vectors(queries), block_size))
    max_shards = index.groupBy("dimension").agg(F.max("shard").alias("last"))
    shard_ids = explode(sequence(lit(0), "last"))
    shard_queries = skew_safe_join(query_blocks, max_shards, "dimension").withColumn(
        "shard", shard_ids
    )
    matches = (
        index.unionByName(shard_queries.drop("last"), allowMissingColumns=True)
        .repartitionById(
            task_count(index.sparkSession, index.count(), 1),
            _shard_partition_key("shard"),
        )
        .sortWithinPartitions(*_SHARD_KEYS, asc_nulls_first("part"))
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    top_k = top_per_group(matches, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < float("inf"))

    df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", is_finite) & exists(
        "vector", lambda component: component != 0
    )
    return df.filter(col("id").isNotNull() & is_valid).withColumn(
        "dimension", F.size("vector")
    )


def _partition_vectors(df: DataFrame, size: int) -> DataFrame:
    """Deduplicate and hash-partition vectors, collecting ``members`` per dimension and ``part``."""
    part_counts = store(
        df.groupBy("dimension").agg(ceil(count("*") / size).alias("parts"))
    )
    num_tasks = task_count(
        df.sparkSession, part_counts.agg(F.sum("parts")).first()[0] or 0, 1
    )
    return (
        skew_safe_join(df, part_counts, "dimension")
        .withColumn("part", pmod(xxhash64("id", "vector"), "parts"))
        .distinct()
        .withColumn("task", _shard_partition_key("part"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "dimension", "part")
        .agg(collect_list(struct("id", "vector")).alias("members"))
        .drop("task")
    )


def _shard_partition_key(shard_col: str) -> Column:
    """Map consecutive shards to consecutive partitions; hashing would give some tasks several."""
    return (col(shard_col) + col("dimension")).cast("int")


def _unpack_members(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    vectors = members.field("vector").flatten().to_numpy().reshape(len(members), -1)
    return members.field("id").to_numpy(), vectors


def _search_shard(
    shard: pa.RecordBatch, query_block: pa.StructArray, k: int, beam_width: int
) -> Iterator[pa.RecordBatch]:
    query_ids, queries = _unpack_members(query_block)
    ids, copies, layer_sizes = (
        shard[name][0].values.to_numpy() for name in ("ids", "copies", "layer_sizes")
    )
    graph = hnsw.Graph(
        np.frombuffer(shard["vectors"][0].as_buffer()).reshape(layer_sizes[0], -1),
        layer_sizes,
        np.frombuffer(shard["neighbours"][0].as_buffer(), np.int32).reshape(
            layer_sizes.sum(), -1
        ),
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        nodes = graph.search(queries[start : start + _QUERY_BATCH_SIZE], beam_width)
        query_idx, beam_idx = np.nonzero(nodes != hnsw.NO_NODE)
        query_idx, nodes = query_idx + start, nodes[query_idx, beam_idx]
        distances = np.sqrt(
            np.square(graph.vectors[nodes] - queries[query_idx]).sum(axis=1)
        )
        # Only a node's k smallest ids can make the top k; take one extra in case of a self-match.
        id_counts = np.minimum(copies[nodes], k + 1)
        match_ids = ids[concat_ranges(lengths_to_bounds(copies)[nodes], id_counts)]
        query_idx = np.repeat(query_idx, id_counts)
        distances = np.repeat(distances, id_counts)
        order = np.lexsort((match_ids, distances, query_idx))
        order = order[match_ids[order] != query_ids[query_idx[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield make_record_batch(
            query_id=query_ids[query_idx[order]],
            vec_id=match_ids[order],
            score=distances[order],
        )
