"""Prefix trie over conversation turns, with aggregates for every subtree.

A node is a distinct prefix of turns. Its key is a 128-bit fingerprint, the XOR of one hash per turn
and depth, so all nodes can be computed with one running aggregate and one group-by.

Subtrees are summed in depth bands. A node contributes its values only to ancestors in its own band.
The band roots form a tree that is shallower by a factor of the band height and is aggregated
recursively; each root then propagates its total to its ancestors in the band above. Row fan-out is
bounded by the band height, and the number of rounds is logarithmic in the depth.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tillroll.llm.steps import Store, passing_steps, store
from tillroll.operators.joins import lookup_join

_TOTAL_COLUMNS = ("n_leaves", "n_nodes", "saved_tokens")

# Conversation ids are serialized in parallel, in chunks of at most 2**14 consecutive ids.
_CHUNK_BITS = 14


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's nodes and the terminal node of each conversation.

    Attributes:
        nodes: One row per ``node``, which represents the first ``depth`` turns of ``conv_id``, the
            smallest id with that prefix. Also has ``parent`` and ``parent_conv_id`` (null at the
            root), ``n_convs`` (conversations with the prefix), ``n_children`` and ``n_tokens``
            (tokens in its last turn). The subtree aggregates, which include the node itself, are
            ``n_nodes``, ``n_leaves`` and ``saved_tokens`` (tokens saved by computing each node
            once instead of once per conversation).
        ends: Each ``conv_id`` with its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = length,
    band_height: int = 32,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered as in ``number_turns`` and are equal if their role and text match. Other
    columns are dropped. Text of any length is reduced to a digest before the shuffle, unless turn
    numbers tie. Empty input produces no nodes, not even a root.

    Args:
        conversations: Rows with a ``conv_id``. Conversations without turns belong only to the root.
        count_tokens: Counts the tokens in a text. Defaults to one token per code point.
        band_height: The number of levels per band. Affects performance only, never the result.
    """
    if band_height < 2:
        raise ValueError("a band needs at least two levels")
    with passing_steps(turns.sparkSession) as checkpoint:
        prefixes = checkpoint(
            _build_prefixes(turns, conversations, count_tokens, checkpoint)
        )
        nodes = checkpoint(_aggregate_nodes(prefixes))
        node_values = nodes.select(
            "conv_id",
            "depth",
            (col("n_children") == 0).cast("long").alias("n_leaves"),
            lit(1).cast("long").alias("n_nodes"),
            ((col("n_convs") - 1) * col("n_tokens")).alias("saved_tokens"),
        )
        max_depth = nodes.agg(F.max("depth")).first()[0] or 0
        totals = _subtree_totals(
            node_values, prefixes, 1, band_height, max_depth, checkpoint
        )
        parents = nodes.filter("n_children > 0").select(
            col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
        )
        joined = lookup_join(nodes, parents, "parent", "left")
        ends = prefixes.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
        return PrefixTrie(
            store(joined.join(totals.drop("conv_id", "depth"), "node")), store(ends)
        )


def number_turns(turns: DataFrame, checkpoint: Store = store) -> DataFrame:
    """Return ``conv_id``, a 1-based ``depth``, ``role`` and ``text`` for each turn.

    Join on ``conv_id`` and ``depth`` to look up a node's last turn. A null role or text becomes an
    empty string. Turns are ordered by ``turn``, nulls first, with ties broken by role and text.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped.
    """
    return _with_depth(_clean_turns(turns), ["role", "text"], checkpoint).select(
        "conv_id", "depth", "role", "text"
    )


def compute_ending_digests(ends: DataFrame) -> DataFrame:
    """Return, per ``node``, the SHA-256 of the sorted, comma-joined integer ids that end there.

    Hashing is sequential, so the ids are serialized in chunks first and streamed into the hash.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            zip(*(column.to_numpy(False) for column in batch.columns))
            for batch in batches
        )
        for node, chunks in groupby(chain.from_iterable(rows), itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                digest.update(b"," + ids)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(batch)

    sorted_ids = sort_array(collect_list("conv_id")).cast("array<string>")
    return (
        ends.groupBy("node", shiftright("conv_id", _CHUNK_BITS).alias("chunk"))
        .agg(array_join(sorted_ids, ",").cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("node", "ids")
        .mapInArrow(hash_partition, "node binary, ends_sha256 string")
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    content = (
        coalesce(col(n).cast("string"), lit("")).alias(n) for n in ("role", "text")
    )
    return turns.select("conv_id", "turn", *content).filter(col("conv_id").isNotNull())


def _with_depth(turns: DataFrame, columns: list[str], checkpoint: Store) -> DataFrame:
    """Select ``columns`` and add ``depth``. Long conversations span several partitions (blocks)."""
    has_ties = (
        not turns.groupBy("conv_id", "turn").count().filter("count > 1").isEmpty()
    )
    order = ["conv_id", "turn", *(["role", "text", "copy"] if has_ties else [])]
    # Duplicate rows are interchangeable, so the input partition id can spread them across blocks.
    rows = turns.withColumn("copy", spark_partition_id()).select(
        *dict.fromkeys(order + columns)
    )
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = blocks.select(
        "conv_id",
        spark_partition_id().alias("block"),
        monotonically_increasing_id().alias("place"),
        *columns,
    )
    return _running_aggregate(
        checkpoint(blocks), F.sum, lambda a, b: a + b, depth=lit(1)
    )


def _running_aggregate(
    turns: DataFrame,
    agg_fn: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    **exprs: Column,
) -> DataFrame:
    """Compute running aggregates per conversation, combining each block with preceding blocks."""
    preceding = Window.partitionBy("conv_id").orderBy("block")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = (
        turns.groupBy("conv_id", "block")
        .agg(*(agg_fn(expr).alias(name) for name, expr in exprs.items()))
        .select(
            "conv_id",
            "block",
            *(agg_fn(n).over(preceding).alias(f"_{n}") for n in exprs),
        )
        .dropna()
    )
    within_block = Window.partitionBy("conv_id", "block").orderBy("place")
    within_block = within_block.rowsBetween(Window.unboundedPreceding, 0)
    results = (
        combine(agg_fn(expr).over(within_block), coalesce(f"_{name}", lit(0))).alias(
            name
        )
        for name, expr in exprs.items()
    )
    # Only a block's first conversation can start in an earlier block, so the broadcast side has
    # at most one row per block.
    joined = turns.join(broadcast(block_offsets), ["conv_id", "block"], "left")
    return joined.select(*turns.columns, *results)


def _build_prefixes(
    turns: DataFrame,
    conversations: DataFrame | None,
    count_tokens: Callable[[Column], Column],
    checkpoint: Store,
) -> DataFrame:
    """Return one row per conversation and depth (from 0), with its ``node`` and ``parent``."""
    content = concat_ws(":", octet_length("role"), "role", "text")
    digested = _clean_turns(turns).withColumns(
        {
            "digest": unhex(sha2(content, 256)),
            "n_tokens": count_tokens(col("text")).cast("long"),
        }
    )
    numbered = _with_depth(digested, ["digest", "n_tokens"], checkpoint)
    hashes = {half: xxhash64(lit(half), "depth", "digest") for half in ("high", "low")}
    hashed = checkpoint(
        numbered.withColumn("step", struct(*(c.alias(h) for h, c in hashes.items())))
    )
    running_xor = _running_aggregate(
        hashed,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
        **{h: col(f"step.{h}") for h in hashes},
    )
    non_root = running_xor.select(
        "conv_id",
        "depth",
        _fingerprint(*map(col, hashes)).alias("node"),
        _fingerprint(*(col(h).bitwiseXOR(col(f"step.{h}")) for h in hashes)).alias(
            "parent"
        ),
        "n_tokens",
    )
    ids = hashed.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").dropna()).distinct()
    zero = lit(0).cast("long")
    return non_root.union(
        ids.select("conv_id", zero, _fingerprint(zero, zero), lit(None), zero)
    )


def _fingerprint(*halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    nodes = prefixes.groupBy("node", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    children = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return nodes.join(children, "node", "left").fillna({"n_children": 0})


def _subtree_totals(
    nodes: DataFrame,
    prefixes: DataFrame,
    stride: int,
    height: int,
    max_depth: int,
    checkpoint: Store,
) -> DataFrame:
    """Sum values over each subtree of the tree formed by the nodes at every ``stride``-th depth."""
    band_span = stride * height
    band = F.expr(f"depth div {band_span}").alias("band")
    strided_prefixes = prefixes.filter(col("depth") % stride == 0)
    paths = strided_prefixes.groupBy("conv_id", band).agg(
        collect_list(struct("node", "depth")).alias("path")
    )

    def explode_to_ancestors(values: DataFrame) -> DataFrame:
        """Copy each row's values to every node on the path from its band's root to its depth."""
        return (
            values.withColumn("band", band)
            .join(paths, ["conv_id", "band"])
            .withColumn("ancestor", explode("path"))
            .filter(col("ancestor.depth") <= col("depth"))
            .select("ancestor.node", "ancestor.depth", "conv_id", *_TOTAL_COLUMNS)
        )

    def sum_by_node(values: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        return values.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), *sums
        )

    band_totals = sum_by_node(explode_to_ancestors(nodes))
    if max_depth < band_span:
        return band_totals
    band_totals = checkpoint(band_totals)
    band_roots = band_totals.filter(col("depth") % band_span == 0).drop("node")
    root_totals = _subtree_totals(
        band_roots, prefixes, band_span, height, max_depth, checkpoint
    )
    parent_values = root_totals.filter("depth > 0").withColumn(
        "depth", col("depth") - stride
    )
    return sum_by_node(
        band_totals.unionByName(explode_to_ancestors(parent_values.drop("node")))
    )
