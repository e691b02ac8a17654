"""Tokenize texts and split the token ids into pieces that fit a maximum sequence length."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    make_record_batch,
    to_binary_array,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    find_runs,
    iter_text_batches,
)
from tillroll.llm.keyed import to_utf8_bytes
from tillroll.llm.steps import share
from tillroll.llm.words import split_words

# Each worker clears its token id cache once it exceeds this many words.
_WORD_CACHE_SIZE = 2_500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_length`` tokens.

    A null or empty text yields one piece containing only ``end_id``. Each row is a separate
    document, regardless of its id. Other input columns are dropped. Texts are encoded in full, so
    a task needs memory of up to 50 times its longest text.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library file. Read only on the driver.
        by_words: Encode each distinct word once. This is many times faster, and produces the same
            ids for tokenizers that split on whitespace and discard it.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
        document), ``length`` and ``ids`` (packed as little-endian uint32).
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (
            broadcast_encoder.value.encode_by_words
            if by_words
            else broadcast_encoder.value.encode
        )
        for batch in iter_text_batches(batches, 2**21):
            ids, bounds = encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // max_length)
            row_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[row_idx] - piece_idx * max_length, max_length
            )
            yield make_record_batch(
                doc_id=batch["doc_id"].take(row_idx),
                piece=piece_idx.astype(np.int32),
                start=piece_idx * max_length,
                length=lengths,
                ids=to_binary_array(ids.view(np.uint8), 4 * lengths_to_bounds(lengths)),
            )

    texts = docs.select("doc_id", to_utf8_bytes(col("text")).alias("text"))
    doc_id_ddl = f"doc_id {texts.schema[0].dataType.simpleString()}"
    return texts.mapInArrow(
        tokenize_batches,
        f"{doc_id_ddl}, piece int, start long, length long, ids binary",
    )


class Encoder:
    """A lazily loaded tokenizer that returns a flat array of token ids and each text's bounds."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None
        self._forget()

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text as a whole."""
        texts = texts.cast(pa.string()).to_pylist()
        encodings = (
            self.tokenizer.encode_batch_fast(
                texts[start : start + 500], add_special_tokens=False
            )
            for start in range(0, len(texts), 500)
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encodings)]
        bounds = lengths_to_bounds(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), "<u4", bounds[-1]), bounds

    def encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode only uncached words, then assemble each text's token ids from the cache."""
        if len(self._prints) > _WORD_CACHE_SIZE:
            self._forget()
        words = split_words(texts)
        hashes = words.hashes()
        sort_order = np.argsort(hashes)
        run_starts, run_lengths = find_runs(hashes[sort_order])
        distinct_hashes = hashes[sort_order[run_starts]]
        positions = np.searchsorted(self._prints, distinct_hashes)
        is_new = self._prints.take(positions, mode="clip") != distinct_hashes
        ids, bounds = self.encode(words.take(sort_order[run_starts[is_new]]))
        new_slots = len(self._prints) + np.arange(len(bounds) - 1)
        self._prints = np.insert(
            self._prints, positions[is_new], distinct_hashes[is_new]
        )
        self._numbers = np.insert(self._numbers, positions[is_new], new_slots)
        self._bounds = np.append(self._bounds, len(self._ids) + bounds[1:])
        self._ids = np.append(self._ids, ids)

        slots = self._numbers[positions + np.cumsum(is_new) - is_new]
        token_starts, token_counts = np.empty((2, len(hashes)), np.int64)
        token_starts[sort_order] = np.repeat(self._bounds[slots], run_lengths)
        token_counts[sort_order] = np.repeat(
            self._bounds[slots + 1] - self._bounds[slots], run_lengths
        )
        return (
            self._ids[concat_ranges(token_starts, token_counts)],
            lengths_to_bounds(token_counts)[words.bounds],
        )

    def _forget(self) -> None:
        """Reset the cache to just the empty word. Sorted fingerprints map to slots, and slots to ids."""
        self._prints, self._numbers = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._bounds, self._ids = np.zeros(2, np.int64), np.empty(0, "<u4")
