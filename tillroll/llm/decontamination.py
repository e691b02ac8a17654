"""Detect benchmark items in training documents, including edited or paraphrased copies.

Seeds are an item's shortest rare n-grams. Documents are joined to items on these seeds, and the
passage around each hit is aligned with the item using Smith-Waterman, which penalizes word
substitutions, deletions and insertions instead of ending the match at them.

Rarity is estimated from the corpus frequencies of a seed's words rather than the frequency of the
seed itself, because an item that has leaked thousands of times must still be detected.

Seeds are also retained however many items share them. The set of items sharing a seed is called
its family. Each passage is extracted once per family and joined to that family's items, so
document-item pairs are expanded only within a task.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    make_record_batch,
    lengths_to_bounds,
    byte_slices,
    flatten_bytes,
    flatten_lists,
    segment_ids,
    concat_ranges,
    find_runs,
    iter_text_batches,
)
from tillroll.llm.keyed import add_unique_key, to_utf8_bytes
from tillroll.llm.packets import assign_buckets
from tillroll.llm.steps import Store, passing_steps, store
from tillroll.llm.words import Words, window_hashes, split_words_from_bytes
from tillroll.operators.joins import skew_safe_join, lookup_join

MATCH, MISMATCH, GAP = 2, -1, -1

# A unigram is used as a seed only when it is the entire item.
_SEED_LENGTHS = (1, 2, 3, 4, 6)

# Minimum item length in words for fuzzy matching. Shorter items are unrecognisable once edited.
_EDITABLE_WORDS = 5

# Larger families are split into rows of about this many items. A passage joins to all such rows.
_BLOCK_ITEMS = 256

# Approximate number of words per output batch of passages.
_BATCH_WORDS = 2**18

# The two broadcast tables have a fixed size, independent of the corpus and benchmark.
# Hash collisions admit more candidates as they fill up; the join and alignment filter those out.
_WORD_SLOTS = 2**20
_SEED_SLOTS = 2**24

# Half-open code point ranges of scripts written without spaces, including their punctuation.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai Le, New Tai Lue, Buginese, Tai Tham
    (0x1B00, 0x1B80),  # Balinese
    (0x3000, 0x3130),  # CJK punctuation, kana, Bopomofo
    (0x3190, 0xA4D0),  # Han, Yi
    (0xA980, 0xAA00),  # Javanese, Myanmar Extended-B
    (0xAA60, 0xAAE0),  # Myanmar Extended-A, Tai Viet
    (0xF900, 0xFB00),  # compatibility Han
    (0xFE10, 0xFE20),  # vertical punctuation
    (0xFE30, 0xFE70),  # compatibility and small punctuation
    (0xFF01, 0xFF10),  # full-width punctuation, excluding digits and letters
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFFA0),  # remaining full-width punctuation, half-width kana
    (0x1AFF0, 0x1B300),  # historic kana, Nushu
    (0x20000, 0x40000),  # rare Han
)

_MATCH_COLUMNS = ("key", "item", "points", "perfect", "start", "end")


@dataclass(frozen=True)
class Alignment:
    """The score and passage word span of the best local alignment.

    Attributes:
        row: The last dynamic programming (DP) row, used to resume alignment for a longer item.
    """

    points: int
    start: int
    end: int
    row: np.ndarray = field(compare=False, repr=False)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    enough_words: int = 13,
    min_item_words: int = 3,
    seed_odds: float = 1e-8,
    min_share: float = 0.2,
) -> DataFrame:
    """Flag documents that contain a copy of an item from ``benchmark`` (``item_id``, ``text``).

    Word comparison ignores case and punctuation. An alignment scores +2 per matching word and -1
    per mismatch or gap. A match requires one intact seed and must reach either ``threshold`` times
    the item's maximum score or the score of ``enough_words`` matching words, whichever is lower, so
    partial matches of long items count. Items of up to four words must match exactly, and items
    with no words never match. Text shared by several items counts as a match for each of them.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word
    in both the arguments and the results. Texts are never split, so a task needs up to 50 times
    the size of its longest text in memory.

    Every match is reported, either as a copy or, if the evidence is too weak, as an overlap.

    Args:
        min_item_words: Matches of shorter items, such as the answer "yes", count as overlaps.
        min_share: Matches below this fraction of the item's maximum score, such as a match of only
            its instruction, also count as overlaps.
        seed_odds: An n-gram is rare if the probability of its words co-occurring by chance is at
            most this value. 6-grams and entire shorter items always count as rare.

    Returns:
        The documents with a ``contaminated`` flag and, for the best copy, ``item_id``, ``score``
        (as a fraction of the item's maximum), and the word offsets ``match_start`` and
        ``match_end``. ``n_items`` counts the distinct items copied, and ``n_overlaps`` counts those
        that only overlap. Ties are broken by the smallest item ID. Clean documents have a score of
        0 and a null ``item_id``.
    """
    corpus = add_unique_key(docs)
    with passing_steps(docs.sparkSession) as materialize:
        items = benchmark.groupBy(to_utf8_bytes(col("text")).alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        items = materialize(items.withColumn("item", monotonically_increasing_id()))
        log_probs = _broadcast_word_log_probs(corpus.texts)
        seeds = materialize(_select_seeds(items, log_probs, seed_odds))
        families = materialize(_group_seed_families(seeds))
        passages = materialize(
            _find_candidate_passages(
                _hits(corpus.texts, families, materialize), corpus.texts
            )
        )
        aligned = lookup_join(
            passages, materialize(_build_item_blocks(families, seeds, items)), "family"
        ).mapInArrow(
            partial(_find_matches, threshold=threshold, enough_words=enough_words),
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
        matches = skew_safe_join(aligned, items.drop("text"), "item")
        score = col("points") / col("perfect")
        is_copy = score >= min(min_share, threshold)
        is_copy &= col("perfect") >= MATCH * min_item_words
        match = when(is_copy, struct((-score).alias("loss"), "item_id", "start", "end"))
        best_per_item = matches.groupBy("key", "item").agg(F.min(match).alias("best"))
        counts = F.count("best").alias("n_items"), count_if(isnull("best")).alias(
            "n_overlaps"
        )
        best_per_doc = store(
            best_per_item.groupBy("key").agg(F.min("best").alias("best"), *counts)
        )
    return corpus.output(
        corpus.rows.join(best_per_doc, "key", "left"),
        contaminated=col("best").isNotNull(),
        item_id=col("best.item_id"),
        score=coalesce(-col("best.loss"), lit(0.0)),
        match_start=col("best.start"),
        match_end=col("best.end"),
        n_items=coalesce("n_items", lit(0)),
        n_overlaps=coalesce("n_overlaps", lit(0)),
    )


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, prefix_alignment: Alignment | None = None
) -> Alignment:
    """Compute the best local alignment, one item word at a time. Ties go to the first alignment.

    Each DP cell is encoded as ``score * scale + start``, so a single maximum tracks both values.

    Args:
        prefix_alignment: The alignment of the words preceding ``item`` against the same passage.
    """
    scale = len(passage) + 1
    positions = np.arange(scale)
    gap_penalties = positions * GAP * scale
    prefix_alignment = prefix_alignment or Alignment(0, 0, 0, positions)
    row = prefix_alignment.row
    best = prefix_alignment.points * scale + prefix_alignment.start
    end = prefix_alignment.end
    for word in item:
        substitution_scores = np.where(passage == word, MATCH * scale, MISMATCH * scale)
        cells = np.maximum(row + GAP * scale, positions)
        np.maximum(cells[1:], row[:-1] + substitution_scores, out=cells[1:])
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        if row.max() // scale > best // scale:
            end = int((row // scale).argmax())
            best = int(row[end])
    return Alignment(best // scale, best % scale, end, row)


def align_items(
    words: np.ndarray, bounds: np.ndarray, min_scores: np.ndarray, passage: np.ndarray
) -> dict[int, Alignment]:
    """Return the alignments that reach ``min_scores``, keyed by item index.

    ``words`` holds the concatenated items, delimited by ``bounds``. The result is equivalent to
    aligning each item independently. Words absent from the passage are interchangeable, so items
    that differ only in those words are aligned once, as is the prefix common to all items.
    """
    vocabulary, passage = np.unique(passage, return_inverse=True)
    vocab_index = np.searchsorted(vocabulary, words)
    in_passage = vocabulary.take(vocab_index, mode="clip") == words
    codes, passage = np.where(in_passage, vocab_index + 1, 0), passage + 1
    items = {
        i: tuple(np.trim_zeros(codes[bounds[i] : bounds[i + 1]]).tolist())
        for i in np.flatnonzero(
            _score_upper_bounds(in_passage, bounds) >= min_scores
        ).tolist()
    }
    if not items:
        return {}
    distinct_items = list(set(items.values()))
    prefix = commonprefix(distinct_items)
    prefix_alignment = smith_waterman(prefix, passage)
    alignments = {
        item: smith_waterman(item[len(prefix) :], passage, prefix_alignment)
        for item in distinct_items
    }
    return {
        i: alignments[item]
        for i, item in items.items()
        if alignments[item].points >= min_scores[i]
    }


def _score_upper_bounds(in_passage: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bound each item's score by assuming its shared words appear in the passage in ideal order."""
    prefix_sums = lengths_to_bounds(np.where(in_passage, MATCH, max(MISMATCH, GAP)))
    # Shift each item below all previous ones so the running minimum resets at item boundaries.
    shifts = segment_ids(np.diff(bounds)) * MATCH * len(in_passage)
    running_min = np.minimum.accumulate(prefix_sums[:-1] - shifts) + shifts
    return np.maximum.reduceat(prefix_sums[1:] - running_min, bounds[:-1])


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating ASCII, Latin-1 and general punctuation as spaces.

    In scripts without spaces, each character and its combining marks form one word.
    """
    data, bounds = flatten_bytes(pc.utf8_lower(texts.cast(pa.string())))
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = [ord(c) if c.isalnum() else ord(" ") for c in map(chr, range(128))]
    data = byte_map[data]
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero(data == 0xE2)
    general_punct = general_punct[data[general_punct + 1] == 0x80]
    data[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = ord(" ")
    return split_words_from_bytes(*_pad_unspaced_scripts(data, bounds))


def _pad_unspaced_scripts(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad unspaced-script UTF-8 characters with spaces and blank out their punctuation and symbols."""
    starts = np.flatnonzero(data >= 0xE0)
    lead, *continuation = (
        data.take(starts + i, mode="clip").astype(np.int32) & 0x3F for i in range(4)
    )
    sizes = np.where(data[starts] >= 0xF0, 4, 3)
    code_points = (lead & 0x0F) << 12 | continuation[0] << 6 | continuation[1]
    code_points = np.where(sizes == 4, code_points << 6 | continuation[2], code_points)
    is_unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), code_points, "right") % 2
        == 1
    )
    if not is_unspaced.any():
        return data, bounds
    starts, sizes, code_points = (
        starts[is_unspaced],
        sizes[is_unspaced],
        code_points[is_unspaced],
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    categories = np.zeros(distinct_code_points[-1] + 1, "U1")
    categories[distinct_code_points] = [
        unicodedata.category(chr(cp))[0] for cp in distinct_code_points
    ]
    is_mark = (categories == "M")[code_points]
    is_separator = np.isin(categories, list("PSZ"))[code_points]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[starts + sizes] = True
    split_mask[starts] = ~is_mark
    split_offsets = np.flatnonzero(split_mask)
    data = data.copy()
    data[concat_ranges(starts[is_separator], sizes[is_separator])] = ord(" ")
    return np.insert(data, split_offsets, ord(" ")), bounds + np.searchsorted(
        split_offsets, bounds
    )


def _broadcast_word_log_probs(texts: DataFrame) -> Broadcast:
    """Broadcast the log of each word hash bucket's relative frequency in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_SLOTS, np.int64)
        for batch in iter_text_batches(batches):
            np.add.at(
                counts,
                assign_buckets(
                    tokenize_normalized(batch["text"]).hashes(), _WORD_SLOTS
                ),
                1,
            )
        yield make_record_batch(slot=np.flatnonzero(counts), n=counts[counts > 0])

    partition_counts = texts.select("text").mapInArrow(count_words, "slot long, n long")
    slots, totals = partition_counts.groupBy("slot").agg(F.sum("n")).toArrow().columns
    counts = np.zeros(_WORD_SLOTS)
    counts[slots.to_numpy()] = totals.to_numpy()
    log_probs = np.log(np.maximum(counts, 0.5) / max(counts.sum(), 1)).astype(
        np.float32
    )
    return texts.sparkSession.sparkContext.broadcast(log_probs)


def _select_seeds(
    items: DataFrame, log_probs: Broadcast, seed_odds: float
) -> DataFrame:
    """Select the shortest rare n-gram starting at each position of each item."""

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.hashes()
            row_ids = segment_ids(words.counts)
            word_log_probs = log_probs.value[assign_buckets(hashes, _WORD_SLOTS)]
            prefix_sums = np.append(0, np.cumsum(word_log_probs, dtype=float))
            item_sizes = words.counts[row_ids]
            positions = np.arange(len(row_ids)) - words.bounds[row_ids]
            unseeded = np.ones(len(row_ids), bool)
            for length, next_length in zip(_SEED_LENGTHS, (*_SEED_LENGTHS[1:], np.inf)):
                starts = np.flatnonzero(unseeded & (positions + length <= item_sizes))
                is_rare = prefix_sums[starts + length] - prefix_sums[starts] <= np.log(
                    seed_odds
                )
                starts = starts[
                    is_rare & (length > 1) | (item_sizes[starts] < next_length)
                ]
                unseeded[starts] = False
                yield make_record_batch(
                    seed=window_hashes(hashes, length)[starts].view(np.int64),
                    item=batch["item"].to_numpy()[row_ids[starts]],
                    before=positions[starts],
                    size=item_sizes[starts],
                )

    seeds = items.mapInArrow(
        generate_seeds, "seed long, item long, before long, size long"
    )
    # Deduplicate seeds that repeat within an item, keeping their first and last positions.
    return seeds.groupBy("seed", "item", "size").agg(
        F.min("before").alias("earliest"), F.max("before").alias("latest")
    )


def _group_seed_families(seeds: DataFrame) -> DataFrame:
    """Aggregate to one row per seed, with a hash of its item set and its min and max positions."""
    return seeds.groupBy("seed").agg(
        bit_xor(xxhash64("item")).alias("family"),
        F.count("*").alias("n_items"),
        F.max("size").alias("size"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def _build_item_blocks(
    families: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Group each family's items and their word hashes into blocks."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            packed = _pack_hashes(words.hashes(), words.bounds[:-1], words.bounds[1:])
            yield make_record_batch(item=batch["item"], words=packed)

    representative_seeds = families.groupBy("family", "n_items").agg(
        F.min("seed").alias("seed")
    )
    members = skew_safe_join(seeds.select("seed", "item"), representative_seeds, "seed")
    members = skew_safe_join(
        members, items.mapInArrow(hash_words, "item long, words binary"), "item"
    )
    block_id = pmod(xxhash64("item"), ceil(col("n_items") / _BLOCK_ITEMS))
    blocks = members.groupBy("family", block_id.alias("block"))
    return blocks.agg(collect_list(struct("item", "words")).alias("members")).drop(
        "block"
    )


def _hits(texts: DataFrame, seeds: DataFrame, materialize: Store) -> DataFrame:
    """Find every seed occurrence in the documents. A bitmap filters most n-grams before the join."""
    slot = pmod("seed", lit(_SEED_SLOTS))
    bit = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    indices, bits = (
        seeds.groupBy(shiftright(slot, 6)).agg(bit_or(bit)).toArrow().columns
    )
    bitmap = np.zeros(_SEED_SLOTS // 64, "<i8")
    bitmap[indices.to_numpy()] = bits.to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
    probes = materialize(
        texts.mapInArrow(
            partial(_generate_probes, shared=broadcast_bitmap),
            "key long, at long, seed long",
        )
    )
    return skew_safe_join(probes, seeds, "seed")


def _generate_probes(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        words = tokenize_normalized(batch["text"])
        hashes = words.hashes()
        for length in _SEED_LENGTHS:
            ngrams = window_hashes(hashes, length).view(np.int64)
            flags = shared.value.take((ngrams & (_SEED_SLOTS - 1)) >> 3)
            starts = np.flatnonzero(flags)
            starts = starts[flags[starts] >> (ngrams[starts] & 7) & 1 == 1]
            row_ids = np.searchsorted(words.bounds, starts, "right") - 1
            starts, row_ids = (
                array[starts + length <= words.bounds[row_ids + 1]]
                for array in (starts, row_ids)
            )
            keys = batch["key"].to_numpy()[row_ids]
            yield make_record_batch(
                key=keys, at=starts - words.bounds[row_ids], seed=ngrams[starts]
            )


def _find_candidate_passages(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the document spans that could contain a family's items, padded for insertions."""
    position, item_size = col("at"), col("size")
    # A match offsets MATCH // -GAP insertions, which bounds how far an alignment extends from a seed.
    max_expansion = 1 + MATCH // -GAP
    spans = hits.groupBy(
        "key", "family", floor((position - col("earliest")) / item_size)
    ).agg(
        F.min(position - max_expansion * col("latest") - 4).alias("start"),
        F.max(position + max_expansion * (item_size - col("earliest")) + 4).alias(
            "end"
        ),
    )
    span = struct("family", "start", "end")
    spans_per_doc = spans.groupBy("key").agg(collect_list(span).alias("stretches"))
    return texts.join(spans_per_doc, "key").mapInArrow(
        _extract_passages, "key long, family long, start long, words binary"
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        row_ids, spans = flatten_lists(batch["stretches"])
        words = tokenize_normalized(batch["text"])
        hashes = words.hashes()
        doc_starts = words.bounds[row_ids]
        starts, ends = (
            np.clip(spans.field(name).to_numpy(), 0, words.counts[row_ids])
            for name in ("start", "end")
        )
        for offset, count in zip(
            *find_runs(lengths_to_bounds(ends - starts)[:-1] // _BATCH_WORDS)
        ):
            chunk = slice(offset, offset + count)
            yield make_record_batch(
                key=batch["key"].take(row_ids[chunk]),
                family=spans.field("family")[chunk],
                start=starts[chunk],
                words=_pack_hashes(
                    hashes,
                    doc_starts[chunk] + starts[chunk],
                    doc_starts[chunk] + ends[chunk],
                ),
            )


def _find_matches(
    batches: Iterator[pa.RecordBatch], threshold: float, enough_words: int
) -> Iterator[pa.RecordBatch]:
    """Align each passage with a block of items and yield alignments that reach the minimum score."""
    for batch in batches:
        row_ids, members = flatten_lists(batch["members"])
        passages, passage_bounds = _unpack_hashes(batch["words"])
        words, bounds = _unpack_hashes(members.field("words"))
        items = members.field("item").to_numpy()
        max_scores = MATCH * np.diff(bounds)
        min_scores = np.minimum(max_scores * threshold, MATCH * enough_words)
        min_scores = np.where(
            max_scores < MATCH * _EDITABLE_WORDS, max_scores, min_scores
        )
        keys = batch["key"].to_numpy()
        starts = batch["start"].to_numpy()
        matches = []
        for run_start, count in zip(*find_runs(row_ids)):
            row = row_ids[run_start]
            run_end = run_start + count
            alignments = align_items(
                words[bounds[run_start] : bounds[run_end]],
                bounds[run_start : run_end + 1] - bounds[run_start],
                min_scores[run_start:run_end],
                passages[passage_bounds[row] : passage_bounds[row + 1]],
            )
            for i, alignment in alignments.items():
                span = starts[row] + alignment.start, starts[row] + alignment.end
                matches.append(
                    (
                        keys[row],
                        items[run_start + i],
                        alignment.points,
                        max_scores[run_start + i],
                        *span,
                    )
                )
        if matches:
            yield make_record_batch(
                **dict(zip(_MATCH_COLUMNS, np.array(matches, np.int64).T))
            )


def _pack_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pack slices of word hashes into binary values."""
    return byte_slices(
        hashes.view(np.uint8), starts * hashes.itemsize, ends * hashes.itemsize
    )


def _unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of word hashes and the bounds of each value."""
    data, bounds = flatten_bytes(packed)
    hashes = data.view(np.uint64)
    return hashes, bounds // hashes.itemsize
