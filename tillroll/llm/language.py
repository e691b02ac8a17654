"""Language identification with error-correcting output codes.

Each language has a codeword, and each codeword bit splits the languages into two classes. A binary
classifier on byte n-grams predicts each bit. Decoding picks the codeword with the lowest loss,
weighting each bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva,
"On the decoding process in ternary error-correcting output codes", 2010). Codewords are far apart
in Hamming distance, so a few bit errors are tolerated. A text that falls between two codewords is
flagged as ambiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    make_record_batch,
    flatten_bytes,
    segment_sums,
    find_runs,
    split_batch,
    iter_text_batches,
)
from tillroll.llm.keyed import to_utf8_bytes
from tillroll.llm.steps import passing_steps, share
from tillroll.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 255

_NGRAM_ORDERS = (2, 4)
_FEATURE_BITS = 16
_SMOOTHING = 1e-7
_PREDICTION_SCHEMA = "struct<lang: string, score: double, second: string, lead: double>"

# Long texts are processed in chunks of this many bytes to bound the size of intermediate arrays.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """One linear classifier per codeword bit. ``MAX_LANGUAGES`` caps the model size at 64 MB.

    Attributes:
        codes: A codeword of -1 and 1 values for each language.
        weights: For each hashed n-gram and bit, the log odds that the bit is 1.
        scales: For each bit, the calibration factor that converts a raw score to log odds.
        trust: For each language and bit, the weight of that bit's loss. Rows sum to 1.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    trust: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's raw score for each bit.

        Summed weights are divided by the square root of the length because n-grams are correlated.
        """
        data, bounds = _normalize_texts(texts)
        sums = np.zeros((len(texts), self.weights.shape[1]))
        for start in range(0, bounds[-1], _CHUNK_SIZE):
            chunk_bounds = np.clip(bounds - start, 0, _CHUNK_SIZE)
            for features in _extract_features(data, bounds, start):
                sums += segment_sums(self.weights.take(features, axis=0), chunk_bounds)
        return sums / np.sqrt(np.diff(bounds))[:, None]

    def decode(self, raw_scores: np.ndarray) -> np.ndarray:
        """Return language probabilities per text, from each codeword's weighted logistic loss."""
        log_odds = raw_scores * self.scales
        positive_weights = self.trust * (self.codes > 0)
        negative_weights = self.trust * (self.codes < 0)
        loss = (
            np.logaddexp(0, -log_odds) @ positive_weights.T
            + np.logaddexp(0, log_odds) @ negative_weights.T
        )
        likelihoods = np.exp((loss.min(axis=1, keepdims=True) - loss) * 2)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or a Hadamard code for more."""
    labels = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = np.arange(1, max(2 ** (num_languages - 1), 2)) >> labels & 1
    else:
        bits = (
            np.bitwise_count(
                labels & np.arange(1, 2 ** (num_languages - 1).bit_length())
            )
            & 1
        )
    return bits.astype(np.int64) * 2 - 1


def train_language_model(
    docs: DataFrame, max_docs_per_language: int = 2000
) -> LanguageModel | None:
    """Train on ``text`` and ``lang``. Return None if no labelled row contains a letter.

    Args:
        max_docs_per_language: The maximum sample size per language. Documents are sampled by text
            hash and deduplicated, and are never truncated.
    """
    labelled_df = docs.filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    ).select(
        col("lang").cast("string").alias("lang"), "text", xxhash64("text").alias("draw")
    )
    with passing_steps(docs.sparkSession) as persist:
        hashes_df = labelled_df.select("lang", "draw").distinct()
        hashes_by_lang = top_per_group(
            hashes_df, ["lang"], ["draw"], max_docs_per_language
        ).groupBy("lang")
        cutoffs = (
            hashes_by_lang.agg(F.max("draw"))
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(cutoffs) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not cutoffs:
            return None
        languages = [lang for lang, _ in cutoffs]
        label = array_position(lit(languages), col("lang")).cast("int") - 1
        cutoff = array(*(lit(max_hash).cast("long") for _, max_hash in cutoffs))[label]
        sample_df = labelled_df.filter(col("draw") <= cutoff).dropDuplicates(
            ["lang", "draw"]
        )
        sample_df = persist(
            sample_df.select(
                label.alias("label"), to_utf8_bytes(col("text")).alias("text")
            )
        )
        return _calibrate(_fit_bit_classifiers(sample_df, languages), sample_df)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_margin: float = 0.2
) -> DataFrame:
    """Predict each document's language from its full ``text``, using no other column.

    Long texts are processed in chunks, so a task's memory use is only a few times the size of its
    longest text.

    Returns:
        The documents with ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` and
        ``ambiguous``, which is true if the top two scores differ by less than ``min_margin``. Ties
        are broken by language name. Texts without letters, or all texts if ``model`` is None, get
        ``und`` with score 0 and are marked ambiguous.
    """
    if model is None:
        prediction = lit(None).cast(_PREDICTION_SCHEMA)
    else:
        shared_model = share(docs.sparkSession, model)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = split_batch(make_record_batch(text=texts), 2**20)
            return pa.concat_arrays(
                [_predict_batch(shared_model.value, batch["text"]) for batch in batches]
            )

        prediction = when(
            _has_letter(col("text")), predict_language(to_utf8_bytes(col("text")))
        )
    return docs.withColumns(
        {
            "lang_pred": coalesce(prediction["lang"], lit(UNDETERMINED)),
            "score": coalesce(prediction["score"], lit(0.0)),
            "runner_up": prediction["second"],
            "ambiguous": coalesce(prediction["lead"] < min_margin, lit(True)),
        }
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    probabilities = np.pad(model.decode(model.evidence(texts)), [(0, 0), (0, 1)])
    top_two = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
    best_score, second_score = np.take_along_axis(probabilities, top_two, axis=1).T
    names = pa.array([*model.languages, None], pa.string())
    return make_record_batch(
        lang=names.take(top_two[:, 0]),
        score=best_score,
        second=names.take(top_two[:, 1]),
        lead=best_score - second_score,
    ).to_struct_array()


def _has_letter(text: Column) -> Column:
    return text.cast("string").rlike(r"\p{L}")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space, lower-case A-Z and replace ASCII non-letters with spaces."""
    data, bounds = flatten_bytes(texts)
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[:128] = [
        ord(c.lower()) if c.isalpha() else ord(" ") for c in map(chr, range(128))
    ]
    data = np.insert(
        translation_table[data],
        np.append(bounds, [bounds[-1]] * max(_NGRAM_ORDERS)),
        ord(" "),
    )
    return data, bounds + np.arange(len(bounds))


def _extract_features(
    data: np.ndarray, bounds: np.ndarray, start: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hashed feature index at every position in a chunk.

    Feature 0 has zero weight. It is used for n-grams that are all spaces or cross a text boundary.
    """
    size = min(_CHUNK_SIZE, bounds[-1] - start)
    windows = np.ndarray(size, "<u4", data, offset=start, strides=(1,))
    for order in _NGRAM_ORDERS:
        mask = np.uint32(256**order - 1)
        ngrams = windows & mask
        features = (ngrams + np.uint32(order)) * np.uint32(0x9E3779B1) >> (
            32 - _FEATURE_BITS
        )
        features[ngrams == mask & np.uint32(0x20202020)] = 0
        boundary_positions = (
            bounds[1:, None] - start - np.arange(1, order - 1)
        ).ravel()
        features[
            boundary_positions[(boundary_positions >= 0) & (boundary_positions < size)]
        ] = 0
        yield features


def _fit_bit_classifiers(sample_df: DataFrame, languages: list[str]) -> LanguageModel:
    """Fit a naive Bayes classifier per bit, weighting the languages in each class equally."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, 2**23):
            batch = batch.sort_by("label")
            labels = batch["label"].to_numpy()
            for run_start, run_length in zip(*find_runs(labels)):
                data, bounds = _normalize_texts(
                    batch["text"].slice(run_start, run_length)
                )
                counts = sum(
                    np.bincount(features, minlength=2**_FEATURE_BITS)
                    for start in range(0, bounds[-1], _CHUNK_SIZE)
                    for features in _extract_features(data, bounds, start)
                )
                observed_features = np.flatnonzero(counts)
                label = np.full(len(observed_features), labels[run_start])
                yield make_record_batch(
                    label=label, feature=observed_features, n=counts[observed_features]
                )

    counts_df = sample_df.mapInArrow(count_features, "label int, feature long, n long")
    label, feature, n = (
        counts_df.groupBy("label", "feature").agg(F.sum("n")).toArrow().columns
    )
    frequencies = np.zeros((2**_FEATURE_BITS, len(languages)), np.float32)
    frequencies[feature.to_numpy(), label.to_numpy()] = n.to_numpy()
    frequencies[0] = 0
    frequencies /= np.maximum(frequencies.sum(axis=0), 1)
    codes = build_codewords(len(languages))

    def log_likelihoods(class_mask: np.ndarray) -> np.ndarray:
        language_weights = class_mask / np.maximum(class_mask.sum(axis=0), 1)
        return np.log(
            frequencies @ language_weights.astype(np.float32) + np.float32(_SMOOTHING)
        )

    weights = log_likelihoods(codes > 0) - log_likelihoods(codes < 0)
    return LanguageModel(
        languages, codes, weights, np.ones(codes.shape[1]), np.ones(codes.shape)
    )


def _calibrate(model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    """Calibrate each bit's raw score to log odds and weight it by its per-language accuracy."""
    shared_model = share(sample_df.sparkSession, model)
    candidate_scales = 2.0 ** np.arange(-6, 2, 0.5)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            labels = batch["label"].to_numpy()
            margins = (
                shared_model.value.evidence(batch["text"])
                * shared_model.value.codes[labels]
            )
            for label in np.unique(labels):
                label_margins = margins[labels == label]
                losses = np.logaddexp(
                    0, -label_margins[:, :, None] * candidate_scales
                ).sum(axis=0)
                stats = np.column_stack(
                    [
                        np.full(len(losses), len(label_margins)),
                        (label_margins > 0).sum(0),
                        losses,
                    ]
                )
                flat_indices = label * stats.size + np.arange(stats.size)
                yield make_record_batch(
                    place=flat_indices.astype(np.int64), value=stats.ravel()
                )

    stats_df = sample_df.mapInArrow(compute_stats, "place long, value double")
    flat_indices, values = (
        stats_df.groupBy("place").agg(F.sum("value")).toArrow().columns
    )
    stats = np.zeros((*model.codes.shape, 2 + len(candidate_scales)))
    stats.flat[flat_indices.to_numpy()] = values.to_numpy()
    accuracy = (stats[..., 1] + 1) / (stats[..., 0] + 2)
    return replace(
        model,
        scales=candidate_scales[stats[..., 2:].sum(axis=0).round(6).argmin(axis=1)],
        trust=accuracy / accuracy.sum(axis=1, keepdims=True),
    )
