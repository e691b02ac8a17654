"""Queries that run each operator on a full table, with text reduced to digests to compare runs.

Every query takes ``(spark, tables_dir)``, where the directory contains ``<table>.parquet``.
"""

from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    forall,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from tillroll.llm import warc
from tillroll.llm.content_archive import ContentArchive
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.keyed import to_utf8_bytes
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.language_model import train_and_score
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.neighbours import build_index, nearest_neighbours
from tillroll.llm.packing import assign_sequences
from tillroll.llm.prefix_trie import build_prefix_trie, compute_ending_digests
from tillroll.llm.sharding import assign_shards
from tillroll.llm.steps import passing_steps, store
from tillroll.llm.substrings import remove_repeated_windows
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.llm.token_archive import TokenArchive
from tillroll.llm.tokens import tokenize_into_pieces, tokenizer_path
from tillroll.llm.whitening import (
    most_common_length,
    compute_covariance,
    fit_whitening,
    whiten,
)
from tillroll.sources.storage import temporary_folder
from tillroll.sources.tables import TableCatalog

SEQUENCE_LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"
LOSSLESS_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``."""
    return spark.read.parquet(TableCatalog(spark, tables_dir).path(name))


def expected_sql(name: str) -> str:
    """Return the reference DuckDB SQL for a query. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum."""
    pieces = document_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return assign_sequences(pieces, SEQUENCE_LENGTH)


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append end token 0, and split it into pieces that fit a sequence."""
    return tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, 0, by_words=True
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, along with the best-matching item for each."""
    docs, items = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        *("doc_id", "contaminated", "item_id", "score"),
        *("match_start", "match_end", "n_items", "n_overlaps"),
    )


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated spans of 35 or more words from each document and hash the remaining text."""
    deduped = remove_repeated_windows(
        read_table(spark, tables_dir, "documents"), window=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def trigram_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's log probability, holding out a seventh of them from training."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=7)
    )
    with temporary_folder(spark) as folder:
        model, scored = train_and_score(docs, "held_out", f"{folder}/model")
    total = lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        total,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, searching all vectors."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return nearest_neighbours(build_index(embeddings), queries, k=10)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    groups = near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings from each document and hash what remains."""
    deduped = remove_repeated_bytes(
        read_table(spark, tables_dir, "documents"), length=100
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards with equal row counts, stratified by source."""
    text_bytes = to_utf8_bytes(col("text"))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return assign_shards(docs, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip each page through a content archive and the WARC files rebuilt from it."""
    records = warc.build_page_records(
        read_table(spark, tables_dir, "pages"), revisit_from=1000
    )
    with temporary_folder(spark) as folder:
        archive = ContentArchive(spark, f"{folder}/archive")
        archive.write(records)
        manifest = warc.write_warc(archive.records(), f"{folder}/warc")
        pages = warc.resolve_revisits(warc.read_warc(manifest))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shared_beginnings(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every prefix trie node with a digest of the conversation ids that end there."""
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes.join(compute_ending_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip each document through range-coded token files and checksum its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    with temporary_folder(spark) as folder:
        archive = TokenArchive(spark, f"{folder}/tokens")
        archive.write(docs, tokenizer_path(LOSSLESS_TOKENIZER), end_id=0)
        return store(archive.read().withColumn("ids_crc32", crc32("ids")).drop("ids"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's first four whitened coordinates and their covariance error.

    Values are quantized to multiples of 1/256, and the quantized vectors are deduplicated for the
    fit. ``identity_error`` is the largest absolute difference between the whitened covariance and
    the identity matrix. ``deviation`` is the exact squared distance from the mean, times ``n``
    squared; it is null on 64-bit overflow. Invalid vectors and zero-variance components are
    omitted.
    """
    embedding = col("embedding").cast("array<double>")
    finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    quantized = transform(embedding, lambda x: floor(256 * x)).alias("x")
    vectors = (
        read_table(spark, tables_dir, "embeddings")
        .filter(finite)
        .select("vec_id", quantized)
    )
    with passing_steps(spark) as checkpoint:
        vectors = checkpoint(vectors)
        dimensions = most_common_length(vectors, "x")
        vectors = vectors.filter(size("x") == dimensions)
        train_df = checkpoint(vectors.select("x").distinct())
        model = fit_whitening(train_df, "x", dimensions)
        count = min(4, len(model.components))
        covariance = compute_covariance(
            whiten(train_df, model, count, "x"), "whitened", count
        )
        identity_error = np.abs(covariance - np.eye(count)).max(initial=0)
        deviation = _exact_squared_deviation(train_df, model.count).alias("deviation")
        whitened = store(
            whiten(vectors, model, count, "x").select("vec_id", deviation, "whitened")
        )
    explained = lit(model.explained[:count].tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(float(identity_error)).alias("identity_error"),
    )


def _exact_squared_deviation(train_df: DataFrame, count: int) -> Column:
    """Sum ``(n * x - S) ** 2`` in integer arithmetic, where ``S`` sums the training vectors."""
    by_position = train_df.select(posexplode("x")).groupBy("pos").agg(try_sum("col"))
    sums = lit([total for _, total in sorted(by_position.collect())]).cast(
        "array<long>"
    )
    diffs = zip_with(
        "x", sums, lambda x, s: try_subtract(try_multiply(x, lit(count)), s)
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given holdout fold. False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
