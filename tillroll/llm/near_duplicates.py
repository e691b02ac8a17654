"""Near-duplicate document clustering with HyperMinHash sketches and locality-sensitive hashing.

Documents whose sketches match in an LSH band share a bucket. Comparing all pairs in a bucket would
be quadratic in the size of a duplicate group, and a group only needs enough edges to be connected:

1. Identical shingle sets are deduplicated by digest, leaving one representative each.
2. Each bucket member is compared with the bucket's hub, its highest-degree member. This connects
   most groups with one comparison per member.
3. Members still outside their hub's group are compared with all other members of the bucket,
   in tiles of bounded size, so no edge between two groups is missed.

Candidate pairs are screened on their sketches and then verified on the full shingle sets. For
verification, texts are shuffled in blocks of related documents rather than once per pair, and only
a spanning forest of each tile's edges is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm import hyperminhash
from tillroll.llm.arrays import (
    make_record_batch,
    to_binary_array,
    flatten_bytes,
    segment_ids,
    find_runs,
    iter_text_batches,
)
from tillroll.llm.hyperminhash import NUM_BUCKETS, ShingleSets, Sketches
from tillroll.llm.keyed import KeyedRows, add_unique_key
from tillroll.llm.packets import Columns, filter_by_fingerprint_frequency
from tillroll.llm.steps import Store, passing_steps, store
from tillroll.operators.components import connected_components
from tillroll.operators.joins import skew_safe_join

_SKETCH_SCHEMA = "key long, size long, digest binary, registers binary"

# A tile compares two chunks of a bucket's sketches, or two blocks of texts.
_CHUNK_SKETCHES = 512
_BLOCK_SHINGLES = 250_000
_BLOCK_TEXTS = 250


@dataclass(frozen=True)
class SimilarityRule:
    """The Jaccard threshold and shingle size that decide whether two documents match."""

    threshold: Fraction
    shingle_words: int


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Each document is represented by its set of word shingles, with A to Z lower-cased. A document
    shorter than one shingle uses its whole word sequence; one without words has an empty set and
    matches nothing. Every match is verified on the full sets. The false negative rate is about one
    in a million at the threshold, and far lower for more similar pairs. Texts are never split, so
    a task needs memory of up to fifty times the size of its longest text.

    Returns:
        The documents with ``n_shingles``, ``component_id`` (the smallest id in the group) and
        ``kept``, which is true for exactly one row of each group, the earliest.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1] and shingle_words be positive")
    rule = SimilarityRule(Fraction(threshold).limit_denominator(10**6), shingle_words)
    corpus = add_unique_key(docs)
    with passing_steps(docs.sparkSession) as keep:
        sketches = keep(
            corpus.texts.mapInArrow(partial(_sketch_batches, rule=rule), _SKETCH_SCHEMA)
        )
        first_keys = sketches.groupBy("digest").agg(F.min("key").alias("first"))
        representative_key = when(col("size") > 0, col("first")).otherwise(col("key"))
        doc_sets = keep(
            skew_safe_join(sketches.drop("registers"), first_keys, "digest").select(
                "key", "size", representative_key.alias("first")
            )
        )
        # A set below this size cannot reach the threshold with any different set.
        is_linkable = col("size") >= _min_linkable_size(rule.threshold)
        representatives = doc_sets.filter((col("key") == col("first")) & is_linkable)
        roots = _find_component_roots(
            corpus, sketches.join(representatives, "key", "semi"), rule, keep
        )
        groups = skew_safe_join(
            doc_sets, roots.toDF("first", "root"), "first", "left"
        ).select("key", "size", coalesce("root", "first").alias("root"))
        groups = store(corpus.with_ids(groups, "root", "root_id"))
    return corpus.output(
        corpus.rows.join(groups, "key"),
        n_shingles=col("size"),
        component_id=col("root_id"),
        kept=col("key") == col("root"),
    )


def _min_linkable_size(threshold: Fraction) -> float:
    return (
        float("inf") if threshold == 1 else max(float(threshold / (1 - threshold)), 1)
    )


def _find_component_roots(
    corpus: KeyedRows, sketches: DataFrame, rule: SimilarityRule, keep: Store
) -> DataFrame:
    """Map each distinct set to its root, the smallest key in its component. Roots are omitted."""
    members = keep(_bucket_members(sketches, corpus.count, rule, keep))
    candidates = keep(_assign_blocks(members, sketches, keep).join(corpus.texts, "key"))
    hub_edges = keep(
        _verify_links(
            _hub_verification_requests(members, candidates, rule), candidates, rule
        )
    )
    roots = connected_components(hub_edges)
    requests = _cross_group_verification_requests(
        members, roots, candidates, rule, keep
    )
    extra_edges = keep(_verify_links(requests, candidates, rule))
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots))
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        shingle_sets = hyperminhash.build_shingle_sets(
            batch["text"], rule.shingle_words
        )
        yield make_record_batch(
            key=batch["key"],
            size=shingle_sets.sizes,
            digest=_to_binary(hyperminhash.set_digests(shingle_sets)),
            registers=_to_binary(hyperminhash.build_sketches(shingle_sets).registers),
        )


def _to_binary(rows: np.ndarray) -> pa.Array:
    data = rows.view(np.uint8)
    return to_binary_array(data, np.arange(len(data) + 1) * data.shape[1])


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_bytes(column)[0].view("<u2").reshape(-1, NUM_BUCKETS)


def _decode_sketches(rows: pa.StructArray) -> Sketches:
    return Sketches(
        _decode_registers(rows.field("registers")), rows.field("size").to_numpy()
    )


def _bucket_members(
    sketches: DataFrame, count: int, rule: SimilarityRule, keep: Store
) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, each with its bucket's hub and size."""
    num_bands, band_width = hyperminhash.choose_lsh_bands(float(rule.threshold))

    def extract_band_hashes(batch: pa.RecordBatch) -> Columns:
        hashes = hyperminhash.band_hashes(
            _decode_registers(batch["text"]), num_bands, band_width
        )
        return [hashes.ravel(), np.repeat(batch["key"].to_numpy(), num_bands)]

    registers = sketches.select("key", col("registers").alias("text"))
    members = filter_by_fingerprint_frequency(
        registers, extract_band_hashes, ["bucket", "key"], count * num_bands, True
    )
    members = keep(
        members.withColumn("degree", F.count("*").over(Window.partitionBy("key")))
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("degree", "key")).alias("hub"), F.count("*").alias("members")
    )
    return skew_safe_join(members.drop("degree"), hubs, "bucket")


def _assign_blocks(members: DataFrame, sketches: DataFrame, keep: Store) -> DataFrame:
    """Assign sketches to task-sized blocks of documents that share their highest-degree hub."""
    best_hubs = members.groupBy("key").agg(F.max("hub")["key"].alias("family"))
    sketches_with_hub = keep(sketches.drop("digest").join(best_hubs, "key"))
    weight = greatest("size", lit(_BLOCK_SHINGLES // _BLOCK_TEXTS))
    block_counts = sketches_with_hub.groupBy("family").agg(
        ceil(F.sum(weight) / _BLOCK_SHINGLES).alias("parts")
    )
    block_id = xxhash64("family", pmod(xxhash64("key"), "parts"))
    return skew_safe_join(sketches_with_hub, block_counts, "family").select(
        "key", "size", "registers", block_id.alias("block")
    )


def _hub_verification_requests(
    members: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Request verification of each member-hub pair, unless their sketches rule out a match."""

    @arrow_udf("boolean")
    def may_match(member: pa.Array, hub: pa.Array) -> pa.Array:
        threshold = float(rule.threshold)
        return pa.array(
            hyperminhash.may_reach_threshold(
                _decode_sketches(member), _decode_sketches(hub), threshold
            )
        )

    def alias_candidates(key_col: str, struct_col: str) -> DataFrame:
        return candidates.select(
            col("key").alias(key_col), _candidate_struct().alias(struct_col)
        )

    pairs = (
        members.select("key", col("hub.key").alias("hub"))
        .filter("key != hub")
        .distinct()
    )
    pairs = skew_safe_join(
        pairs.join(alias_candidates("key", "one"), "key"),
        alias_candidates("hub", "other"),
        "hub",
    )
    return pairs.filter(may_match("one", "other")).select(
        explode(array("key", "hub")).alias("key"),
        least("one.block", "other.block").alias("low"),
        greatest("one.block", "other.block").alias("high"),
    )


def _candidate_struct(*extra_cols: str) -> Column:
    return struct("size", "registers", "block", *extra_cols)


def _cross_group_verification_requests(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    rule: SimilarityRule,
    keep: Store,
) -> DataFrame:
    """Request verification of two whole blocks if a cross-group pair between them may match."""
    non_hubs = members.filter((col("members") > 2) & (col("key") != col("hub.key")))
    non_hubs = non_hubs.select("bucket", "key", col("hub.key").alias("hub"))
    non_hubs = non_hubs.join(roots.toDF("key", "root"), "key", "left")
    non_hubs = skew_safe_join(non_hubs, roots.toDF("hub", "hub_root"), "hub", "left")
    root = coalesce("root", "key")
    is_outside = root != coalesce("hub_root", "hub")
    non_hubs = keep(
        non_hubs.select(
            "bucket", "key", root.alias("root"), is_outside.alias("outside")
        )
    )

    def count_chunks(condition: Column) -> Column:
        return ceil(count_if(condition) / _CHUNK_SKETCHES)

    unresolved_buckets = (
        non_hubs.groupBy("bucket")
        .agg(
            count_chunks(col("outside")).alias("outer"),
            count_chunks(~col("outside")).alias("inner"),
            (F.min("root") != F.max("root")).alias("divided"),
        )
        .filter("divided")
    )
    # Members outside the hub's group fill the first chunks, which are compared with every chunk.
    # The remaining chunks are compared only with those.
    num_outer = col("outer")
    num_inner = col("inner")
    key_hash = xxhash64("key")
    chunk = when(col("outside"), pmod(key_hash, num_outer)).otherwise(
        num_outer + pmod(key_hash, num_inner)
    )
    last_partner = when(col("outside"), num_outer + num_inner).otherwise(num_outer) - 1
    tiles = (
        skew_safe_join(non_hubs, unresolved_buckets, "bucket")
        .join(candidates.drop("text"), "key")
        .withColumns(
            {"chunk": chunk, "partner": explode(sequence(lit(0), last_partner))}
        )
        .groupBy("bucket", least("chunk", "partner"), greatest("chunk", "partner"))
        .agg(collect_list(_candidate_struct("root", "chunk")).alias("members"))
    )
    screen = partial(_screen_tiles, threshold=float(rule.threshold))
    block_pairs = (
        tiles.select("members").mapInArrow(screen, "low long, high long").distinct()
    )
    requested_blocks = block_pairs.withColumn("block", explode(array("low", "high")))
    return skew_safe_join(
        requested_blocks, candidates.select("key", "block"), "block"
    ).drop("block")


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the block pairs to verify, skipping similarity estimates for pairs already selected."""
    for batch in batches:
        members = batch["members"].flatten()
        sketches = _decode_sketches(members)
        root, chunk = (members.field(name).to_numpy() for name in ("root", "chunk"))
        blocks, block_idx = np.unique(
            members.field("block").to_numpy(), return_inverse=True
        )
        selected = np.empty(0, np.int64)
        for left, right in _iter_cross_group_pairs(batch["members"], root, chunk):
            low = np.minimum(block_idx[left], block_idx[right])
            high = np.maximum(block_idx[left], block_idx[right])
            pair_ids = low * len(blocks) + high
            is_new = ~np.isin(pair_ids, selected)
            may_match = hyperminhash.may_reach_threshold(
                sketches[left[is_new]], sketches[right[is_new]], threshold
            )
            selected = np.union1d(selected, pair_ids[is_new][may_match])
        yield make_record_batch(
            low=blocks[selected // len(blocks)], high=blocks[selected % len(blocks)]
        )


def _iter_cross_group_pairs(
    tiles: pa.Array, root: np.ndarray, chunk: np.ndarray, batch_size: int = 2000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for members of the same tile that are in different groups."""
    pending, num_pairs = [], 0
    bounds = tiles.offsets.to_numpy() - tiles.offsets[0].as_py()
    for start, end in zip(bounds[:-1], bounds[1:]):
        roots, chunks = root[start:end], chunk[start:end]
        order_key = roots if chunks.min() == chunks.max() else chunks
        pairs = start + np.argwhere(
            (order_key[:, None] < order_key) & (roots[:, None] != roots)
        )
        for offset in range(0, len(pairs), batch_size):
            pending.append(pairs[offset : offset + batch_size])
            num_pairs += len(pending[-1])
            if num_pairs >= batch_size:
                yield tuple(np.concatenate(pending).T)
                pending, num_pairs = [], 0
    if pending:
        yield tuple(np.concatenate(pending).T)


def _verify_links(
    requests: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare each tile's texts exactly and return a spanning forest of edges ``(a, b)``."""
    tiles = (
        skew_safe_join(requests.distinct(), candidates.select("key", "text"), "key")
        .groupBy("low", "high")
        .agg(sort_array(collect_list(struct("key", "text"))).alias("texts"))
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in batch["texts"]:
                texts = tile.values.field("text")
                keys = tile.values.field("key").to_numpy()
                shingle_sets = hyperminhash.build_shingle_sets(
                    texts, rule.shingle_words
                )
                labels = _label_components(
                    exact_jaccard_adjacency(shingle_sets, rule.threshold)
                )
                edges.append(np.stack([keys, keys[labels]])[:, keys != keys[labels]])
            yield make_record_batch(**dict(zip("ab", np.concatenate(edges, axis=1))))

    return tiles.select("texts").mapInArrow(verify_tiles, "a long, b long")


def exact_jaccard_adjacency(
    sets: ShingleSets, threshold: Fraction, batch_size: int = 4096
) -> np.ndarray:
    """Return the adjacency matrix of sets whose exact Jaccard similarity reaches the threshold.

    Intersection sizes come from multiplying the set-shingle incidence matrix by its transpose.
    """
    order = np.argsort(sets.hashes)
    _, doc_freq = find_runs(sets.hashes[order])
    set_idx = segment_ids(sets.sizes)[order[np.repeat(doc_freq > 1, doc_freq)]]
    shingle_idx = segment_ids(doc_freq[doc_freq > 1])
    num_sets = len(sets.sizes)
    intersection = np.zeros((num_sets, num_sets), np.int64)
    for start, length in zip(*find_runs(shingle_idx // batch_size)):
        incidence = np.zeros((num_sets, batch_size), np.float32)
        incidence[
            set_idx[start : start + length],
            shingle_idx[start : start + length] % batch_size,
        ] = 1
        incidence = incidence[:, : shingle_idx[start + length - 1] % batch_size + 1]
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sets.sizes[:, None] + sets.sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels[min_labels], labels):
            return labels
        labels = min_labels[min_labels]
