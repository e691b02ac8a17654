"""Encode texts with a byte-level tokenizer, tokenizing each distinct word only once.

A byte-level pre-tokenizer splits text into runs of letters, digits, other symbols and whitespace,
and no token crosses a run boundary. Most boundaries can be detected from two adjacent bytes. Texts
are split at those boundaries, and each piece has the same token IDs in isolation as in any context.
"""

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes
from tillroll.llm.tokens import Encoder

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BEFORE, _BETWEEN = 1, 2

# Approximate per-worker size limit for cached pieces and IDs. The cache is cleared once exceeded.
_MAX_CACHE_BYTES = 160 * 2**20
_CACHE_ENTRY_BYTES = 140

# Matches pieces guaranteed to be a single run: Latin letters with an optional leading space.
_SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"


def create_encoder(definition: str) -> Encoder:
    """Return the fastest encoder that exactly reproduces the tokenizer in this JSON definition."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_into_runs = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )
    added_tokens = [token["content"] for token in config.get("added_tokens") or []]
    return (
        ByteLevelEncoder(definition, added_tokens)
        if splits_into_runs
        else Encoder(definition)
    )


class ByteLevelEncoder(Encoder):
    """An encoder that caches the token IDs of each piece, keyed by the piece's bytes.

    A text containing any of ``added_tokens``, such as an end-of-text token, is encoded unsplit.
    """

    def __init__(self, definition: str, added_tokens: list[str]):
        super().__init__(definition)
        self._added = "|".join(map(re.escape, added_tokens))
        self._borders = _borders().ravel()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into pieces, encode the uncached ones and concatenate all token IDs."""
        data, bounds = flatten_bytes(texts)
        boundary_flags = self._borders.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        boundary_flags[bounds[(bounds > 0) & (bounds < len(data))] - 1] = 0
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = boundary_flags & _BEFORE
        split_mask[1:-1] |= boundary_flags >= _BETWEEN
        if self._added:
            has_added_token = pc.match_substring_regex(
                texts.cast("string"), self._added
            )
            for row in np.flatnonzero(has_added_token):
                split_mask[bounds[row] : bounds[row + 1]] = False
        split_mask[bounds] = True
        piece_bounds = np.flatnonzero(split_mask)
        pieces = to_binary_array(data, piece_bounds).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return ids.view("<u4"), id_bounds[np.searchsorted(piece_bounds, bounds)] // 4

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_keys = pieces.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, cache_keys), object, len(cache_keys))
        misses = np.flatnonzero(~ids.astype(bool))
        is_word = np.array(
            pc.match_substring_regex(
                pieces.take(misses).cast("string"), _SINGLE_WORD_PATTERN
            )
        )
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], super().encode),
        ):
            new_ids, bounds = encode(pieces.take(indices))
            ids[indices] = to_binary_array(new_ids.view(np.uint8), 4 * bounds).to_numpy(
                False
            )
            self._known_bytes += 2 * new_ids.nbytes + _CACHE_ENTRY_BYTES * len(indices)
        self._known.update(zip(cache_keys[misses], ids[misses]))
        return pa.array(ids, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode single runs directly with the tokenizer's model, which is three times faster."""
        tokenize = self.tokenizer.model.tokenize
        alphabet = _byte_level_alphabet()
        mapped_words = (
            word.decode("latin-1").translate(alphabet) for word in words.to_numpy(False)
        )
        ids = [[token.id for token in tokenize(word)] for word in mapped_words]
        bounds = lengths_to_bounds(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), "<u4", bounds[-1]), bounds


def _borders() -> np.ndarray:
    """Build a byte-pair lookup table flagging where a run always starts: before or between them."""
    alnum_classes = [
        list(chars.encode()) for chars in (string.ascii_letters, string.digits)
    ]
    punctuation = list(string.punctuation.encode())
    whitespace = list(string.whitespace.encode())
    non_whitespace = [
        byte for byte in range(0x21, 0x100) if byte not in _WHITESPACE_LEAD_BYTES
    ]
    boundary_flags = np.zeros((256, 256), np.uint8)
    for char_class in (*alnum_classes, punctuation):
        other_bytes = [
            byte
            for byte in chain(*alnum_classes, punctuation, whitespace)
            if byte not in char_class
        ]
        boundary_flags[np.ix_(char_class, other_bytes)] = _BETWEEN
    # An apostrophe may start a contraction, and a space belongs to the run that follows it.
    boundary_flags[ord("'")] = 0
    boundary_flags[np.ix_(whitespace, non_whitespace)] = _BEFORE | _BETWEEN
    boundary_flags[ord(" "), non_whitespace] = _BEFORE
    return boundary_flags


def _byte_level_alphabet() -> dict[int, int]:
    """Map space and non-printable bytes to their placeholder code points."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(non_printable)}
