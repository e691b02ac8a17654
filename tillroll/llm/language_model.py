"""Train an n-gram language model stored in sharded Elias-Fano tries, and score documents with it.

The model uses interpolated absolute discounting over an add-one unigram model::

    P(word | context) = discounted(context, word) + backoff(context) * P(word | shorter context)

The vocabulary and each higher order are stored as trie files, hash-partitioned by context.
The number of shards grows with the corpus, and a task never holds more than one. For scoring, texts
are split into blocks of token ids; each block sends its lookup keys to the shards that own them and
combines the responses. The model is never broadcast or collected.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillroll.llm import files
from tillroll.llm.arrays import (
    make_record_batch,
    lengths_to_bounds,
    run_start_mask,
    invert_permutation,
    segment_sums,
    find_runs,
    iter_rows,
    radix_argsort,
    iter_text_batches,
)
from tillroll.llm.keyed import KeyedRows, add_unique_key
from tillroll.llm.lookups import ShardedLookup
from tillroll.llm.packets import (
    PACKET_SCHEMA,
    TASK_RECORDS,
    Columns,
    assign_buckets,
    dispatch,
    gather,
    pack,
    unpack,
)
from tillroll.llm.steps import Store, passing_steps, store, task_count
from tillroll.llm.trie import NOT_FOUND, Trie
from tillroll.llm.words import split_words
from tillroll.sources.storage import exists, create_scratch_folder

DISCOUNTS = (0.9, 1.0)

_BLOCK_BYTES = 3 * 2**20
_SCORES_SCHEMA = (
    "key long, n_tokens long, n_known long, base_score double, score double"
)

# Fingerprint of the end-of-text token, which also pads contexts at the start of a text.
_END_TOKEN_ID = 1

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Probabilities are quantised to one byte, with the finest log steps near 1. The last code means 0.
_QUANTISATION_SCALE = 72
_ZERO_PROBABILITY_CODE = 255
_PROBABILITIES = np.append(
    10 ** -((np.arange(_ZERO_PROBABILITY_CODE) / _QUANTISATION_SCALE) ** 2), 0
)


@dataclass(frozen=True)
class NgramModel:
    """The storage location and summary statistics of a trained model.

    Attributes:
        shards: The number of shard files for each order, starting with unigrams.
        tokens: The number of training tokens, including one end-of-text token per text.
        vocabulary: The number of distinct training tokens.
    """

    folder: str
    shards: list[int]
    tokens: int
    vocabulary: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the metadata of a fully trained model from ``folder``."""
        folder = files.qualify_path(spark, folder)
        with files.open_input_stream(f"{folder}/model.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})


@dataclass(frozen=True)
class _TokenBlock:
    """A batch of tokenized texts, dictionary-encoded per block. Index 0 is the end-of-text token.

    ``ids`` and ``counts`` hold the model's id and count for each dictionary entry, or 0 for
    out-of-vocabulary words.
    """

    keys: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def ngrams(self, order: int) -> Columns:
        """Return the n-gram ending at each token as columns: the context ids, then the token id."""
        columns = [self.tokens]
        for lag in range(1, order):
            lagged = np.roll(self.tokens, lag)
            columns.insert(
                0, lagged if lag == 1 else np.where(columns[0] == 0, 0, lagged)
            )
        return [self.ids[column] for column in columns]


def train_ngram_model(
    docs: DataFrame, folder: str | None = None, discounts: Sequence[float] = DISCOUNTS
) -> NgramModel:
    """Count the n-grams in the full text of every document and write the smoothed model.

    Texts are tokenized into words, with A-Z lower-cased, followed by an end-of-text token, so a
    null or empty text has one token. Duplicate rows are all counted. Empty input produces a model
    with an empty vocabulary.

    Args:
        folder: A new folder on shared storage. Defaults to a session-scoped temporary folder.
        discounts: The amount subtracted from each n-gram count, at most 1, for each order from 2.
            With 1, a singleton n-gram only adds to its context's backoff weight and needs no node.
    """
    folder = _resolve_model_folder(docs.sparkSession, folder, discounts)
    with passing_steps(docs.sparkSession) as persist:
        return _train_model(add_unique_key(docs), True, folder, discounts, persist)[0]


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score the full text of each document.

    Texts are never split, so a task needs memory of fifty times the size of its longest text.

    Returns:
        The documents with ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the
        model's log10 probability), ``base_score`` (that of the add-one unigram model alone) and
        ``perplexity``.
    """
    corpus = add_unique_key(docs)
    with passing_steps(docs.sparkSession) as persist:
        with passing_steps(docs.sparkSession) as persist_temp:
            blocks = persist(
                _assign_word_ids(
                    _tokenize_corpus(corpus, True, persist_temp), model, persist_temp
                )
            )
        return _score_corpus(corpus, blocks, model, persist)


def train_and_score(
    docs: DataFrame,
    held_out_col: str,
    folder: str | None = None,
    discounts: Sequence[float] = DISCOUNTS,
) -> tuple[NgramModel, DataFrame]:
    """Train on a subset of the documents and score all of them, tokenizing each text only once.

    The model is trained on the rows where ``held_out_col`` is false or null. See
    ``train_ngram_model`` and ``score_documents`` for the other arguments and the output columns.
    """
    folder = _resolve_model_folder(docs.sparkSession, folder, discounts)
    corpus = add_unique_key(docs)
    with passing_steps(docs.sparkSession) as persist:
        training_filter = ~corpus[held_out_col].eqNullSafe(True)
        model, blocks = _train_model(
            corpus, training_filter, folder, discounts, persist
        )
        return model, _score_corpus(corpus, blocks, model, persist)


def _resolve_model_folder(
    spark: SparkSession, folder: str | None, discounts: Sequence[float]
) -> str:
    if not all(0 < discount <= 1 for discount in discounts):
        raise ValueError("discounts must lie in (0, 1]")
    if folder and exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return files.qualify_path(spark, folder or create_scratch_folder(spark, "ngrams"))


def _train_model(
    corpus: KeyedRows,
    training_filter: Column | bool,
    folder: str,
    discounts: Sequence[float],
    keep: Store,
) -> tuple[NgramModel, DataFrame]:
    """Write a model of the training rows and return it with the token blocks for all rows."""
    spark = corpus.rows.sparkSession
    with passing_steps(spark) as persist_temp:
        raw_blocks = _tokenize_corpus(corpus, training_filter, persist_temp)
        training_blocks = raw_blocks.filter("training")
        num_tokens, num_words = training_blocks.agg(
            F.sum("n_tokens"), F.sum("n_words")
        ).first()
        shards = [
            task_count(spark, size or 0, TASK_RECORDS)
            for size in (num_words, num_tokens)
        ]
        shards = shards[:1] + shards[1:] * len(discounts)
        vocabulary_size = _write_vocabulary(training_blocks, folder, shards[0], keep)
        model = NgramModel(folder, shards, num_tokens or 0, vocabulary_size)
        blocks = keep(_assign_word_ids(raw_blocks, model, persist_temp))
    for order, discount in reversed(list(enumerate(discounts, 2))):
        keep(_write_ngram_order(blocks.filter("training"), model, order, discount))
    with files.created(f"{folder}/model.json") as file:
        file.write(json.dumps(asdict(model)).encode())
    return model, blocks


def _score_corpus(
    corpus: KeyedRows, blocks: DataFrame, model: NgramModel, keep: Store
) -> DataFrame:
    joined_df = blocks
    for order in range(len(model.shards), 1, -1):
        get_lookup_keys = partial(_ngram_lookup_keys, order=order)
        responses_df = _create_lookup(model, order).ask(blocks, get_lookup_keys, keep)
        joined_df = joined_df.join(
            responses_df.toDF("block", f"order_{order}"), "block"
        )
    scores_df = store(
        joined_df.mapInArrow(partial(_score_blocks, model=model), _SCORES_SCHEMA)
    )
    return corpus.output(
        corpus.rows.join(scores_df, "key"),
        **{name: col(name) for name in scores_df.columns[1:]},
        perplexity=F.pow(10, -col("score") / col("n_tokens")),
    )


def _tokenize_corpus(
    corpus: KeyedRows, training_filter: Column | bool, keep: Store
) -> DataFrame:
    """Tokenize the corpus into persisted blocks.

    Each block packs ``texts`` (keys, lengths and tokens) and ``words`` (fingerprints and counts).
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BLOCK_BYTES):
            words = split_words(batch["text"], lower=True)
            fingerprints = (
                (words.hashes() >> np.uint64(2)).view(np.int64) + _END_TOKEN_ID + 1
            )
            encoded = pa.array(
                np.insert(fingerprints, words.bounds[1:], _END_TOKEN_ID)
            ).dictionary_encode()
            fingerprints = encoded.dictionary.to_numpy()
            tokens = encoded.indices.to_numpy()
            # Put the end token first, then sort by descending frequency: small indices pack well.
            counts = np.bincount(tokens)
            sort_order = np.argsort(
                np.where(fingerprints == _END_TOKEN_ID, -len(tokens) - 1, -counts)
            )
            texts = [
                batch["key"].to_numpy(),
                words.counts + 1,
                invert_permutation(sort_order)[tokens],
            ]
            yield make_record_batch(
                n_tokens=[len(tokens)],
                n_words=[len(fingerprints)],
                texts=[pack(texts)],
                words=[pack([fingerprints[sort_order], counts[sort_order]])],
            )

    def tokenize_split(is_training: bool) -> DataFrame:
        split_df = corpus.rows.filter(lit(training_filter) == is_training)
        blocks = split_df.select("key", corpus.text.alias("text")).mapInArrow(
            tokenize, "n_tokens long, n_words long, texts binary, words binary"
        )
        return blocks.withColumn("training", lit(is_training))

    blocks = tokenize_split(True).union(tokenize_split(False))
    return keep(blocks.withColumn("block", monotonically_increasing_id()))


def _block(row: dict) -> _TokenBlock:
    return _TokenBlock(*unpack(row["texts"]), *unpack(row["known"]))


def _shard_path(folder: str, order: int, shard: int) -> str:
    return f"{folder}/order-{order}/{shard}.trie"


def _assign_shards(gram: Columns, shards: int) -> np.ndarray:
    """Assign each n-gram to a shard by its context, or by the word itself for unigrams."""
    return _hash_partition(gram[:-1] or gram, shards)


def _hash_partition(gram: Columns, buckets: int) -> np.ndarray:
    """Hash n-grams evenly into buckets. Collisions are harmless, as n-grams are compared by id."""
    hashes = np.zeros(len(gram[0]), np.uint64)
    for column in gram:
        hashes += column.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return assign_buckets(hashes, buckets)


def _aggregate_counts(gram: Columns, counts: np.ndarray) -> Columns:
    """Return the sorted distinct n-grams, followed by a column of their summed counts."""
    sort_order = radix_argsort(*gram)
    return _aggregate_sorted_counts(
        [column.take(sort_order) for column in gram], counts.take(sort_order)
    )


def _aggregate_sorted_counts(gram: Columns, counts: np.ndarray) -> Columns:
    starts = np.flatnonzero(run_start_mask(*gram))
    sums = np.diff(lengths_to_bounds(counts)[np.append(starts, len(counts))])
    return [*(column.take(starts) for column in gram), sums]


def _write_shards(
    packets: DataFrame,
    folder: str,
    order: int,
    shards: int,
    encode: Callable[[int, Columns], tuple[bytes, int]],
) -> DataFrame:
    """Write every shard, including empty ones. Writes are idempotent, so task retries are safe."""

    def write_shard(shard: int, records: Columns) -> pa.RecordBatch:
        trie_bytes, num_entries = encode(shard, records)
        with files.created(_shard_path(folder, order, shard)) as file:
            file.write(trie_bytes)
        return make_record_batch(entries=[num_entries])

    return gather(
        packets, shards, write_shard, "entries long", [np.empty(0)] * (order + 1)
    )


def _write_vocabulary(blocks: DataFrame, folder: str, shards: int, keep: Store) -> int:
    """Write the vocabulary and return its size. Ids start at 1, most frequent first per shard."""

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            records = unpack(row["words"])
            yield dispatch(_assign_shards(records[:1], shards), records, shards)

    def encode(shard: int, records: Columns) -> tuple[bytes, int]:
        fingerprints, counts = _aggregate_counts(records[:1], records[1])
        ids = (
            invert_permutation(radix_argsort(counts.max(initial=0) - counts)) * shards
            + shard
            + 1
        )
        return Trie.encode([fingerprints], [ids, counts]), len(fingerprints)

    packets = blocks.select("words").mapInArrow(partition_words, PACKET_SCHEMA)
    shard_sizes_df = keep(_write_shards(packets, folder, 1, shards, encode))
    return shard_sizes_df.agg(F.sum("entries")).first()[0]


def _write_ngram_order(
    blocks: DataFrame, model: NgramModel, order: int, discount: float
) -> DataFrame:
    """Write one order's shards, pre-aggregating by full n-gram to limit skew from hot contexts."""
    shards = model.shards[order - 1]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            gram = _block(row).ngrams(order)
            records = _aggregate_counts(gram, np.ones(len(gram[0]), np.int64))
            yield dispatch(_hash_partition(records[:-1], shards), records, shards)

    def merge_counts(_: int, records: Columns) -> pa.RecordBatch:
        *context, word, counts = _aggregate_counts(records[:-1], records[-1])
        # N-grams discounted to zero only count toward their context's total, under word id 0.
        records = _aggregate_sorted_counts(
            [*context, word * (counts > discount)], counts
        )
        return dispatch(_assign_shards(records[:-1], shards), records, shards)

    packets = gather(
        blocks.mapInArrow(count_ngrams, PACKET_SCHEMA),
        shards,
        merge_counts,
        PACKET_SCHEMA,
    )
    return _write_shards(
        packets,
        model.folder,
        order,
        shards,
        lambda _, records: _build_smoothed_trie(records, discount),
    )


def _build_smoothed_trie(records: Columns, discount: float) -> tuple[bytes, int]:
    """Build a shard's trie of context backoff weights and discounted n-gram probabilities."""
    *gram, counts = _aggregate_counts(records[:-1], records[-1])
    starts, lengths = find_runs(*gram[:-1])
    context_totals = np.repeat(
        segment_sums(counts, np.append(starts, len(counts))), lengths
    )
    retained = np.flatnonzero(gram[-1])
    gram, discounted = [column[retained] for column in gram], (
        counts[retained] - discount
    ) / context_totals[retained]
    backoff = 1 - segment_sums(
        discounted,
        np.append(np.flatnonzero(run_start_mask(*gram[:-1])), len(discounted)),
    )
    return Trie.encode(gram, [_quantise(backoff), _quantise(discounted)]), len(retained)


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.sqrt(-np.log10(np.clip(probabilities, 1e-300, 1))) * _QUANTISATION_SCALE
    return np.minimum(codes.round(), _ZERO_PROBABILITY_CODE - 1).astype(np.uint8)


def _create_lookup(model: NgramModel, order: int) -> ShardedLookup:
    shards = model.shards[order - 1]
    lookup_fn = _lookup_ngrams if order > 1 else _lookup_words

    def open_shard(shard: int) -> Callable[[Columns], Columns]:
        return partial(
            lookup_fn, Trie(files.read_buffer(_shard_path(model.folder, order, shard)))
        )

    return ShardedLookup(shards, partial(_assign_shards, shards=shards), open_shard)


def _word_lookup_keys(row: dict) -> Columns:
    return unpack(row["words"])[:1]


def _lookup_words(trie: Trie, prints: Columns) -> Columns:
    (nodes,) = trie.walk(prints)
    return [_values_at(values.view(np.int64), nodes, 0) for values in trie.values]


def _ngram_lookup_keys(row: dict, order: int) -> Columns:
    return _block(row).ngrams(order)


def _lookup_ngrams(trie: Trie, gram: Columns) -> Columns:
    *_, contexts, leaves = trie.walk(gram)
    backoff, discounted = trie.values
    return [
        _values_at(backoff, contexts, 0),
        _values_at(discounted, leaves, _ZERO_PROBABILITY_CODE),
    ]


def _values_at(values: np.ndarray, nodes: np.ndarray, default: int) -> np.ndarray:
    result = np.full(len(nodes), default)
    result[nodes != NOT_FOUND] = values[nodes[nodes != NOT_FOUND]]
    return result


def _assign_word_ids(blocks: DataFrame, model: NgramModel, keep: Store) -> DataFrame:
    """Replace each block's word fingerprints with their vocabulary ids and counts."""

    def resolve_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            ids_and_counts = _create_lookup(model, 1).answers(
                _word_lookup_keys(row), row["replies"]
            )
            passthrough_cols = {
                name: [row[name]] for name in ("block", "training", "texts")
            }
            yield make_record_batch(**passthrough_cols, known=[pack(ids_and_counts)])

    responses_df = _create_lookup(model, 1).ask(
        blocks.select("block", "words"), _word_lookup_keys, keep
    )
    return blocks.join(responses_df, "block").mapInArrow(
        resolve_ids, "block long, training boolean, texts binary, known binary"
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        block = _block(row)
        counts = block.counts[block.tokens]
        bounds = lengths_to_bounds(block.lengths)
        probability = unigram_probability = (counts + 1) / (
            model.tokens + model.vocabulary + 1
        )
        for order in range(2, len(model.shards) + 1):
            backoff, discounted = _create_lookup(model, order).answers(
                block.ngrams(order), row[f"order_{order}"]
            )
            probability = (
                _PROBABILITIES[discounted] + _PROBABILITIES[backoff] * probability
            )
        yield make_record_batch(
            key=block.keys,
            n_tokens=block.lengths,
            n_known=segment_sums(counts > 0, bounds, np.int64),
            base_score=segment_sums(np.log10(unigram_probability), bounds),
            score=segment_sums(np.log10(np.minimum(probability, 1)), bounds),
        )
