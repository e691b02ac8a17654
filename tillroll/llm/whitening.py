"""PCA whitening of embeddings using shifted CholeskyQR.

Forming a covariance matrix squares the condition number, so its eigenvectors lose half their
precision. Instead, the centred data ``X`` is factorised as ``Q R``, following Fukaya et al.,
"Shifted Cholesky QR for computing the QR factorization of ill-conditioned matrices" (2020).

Each pass applies a triangular solve with the factors found so far, computes the Gram matrix of the
result, and takes its Cholesky factor. A small diagonal shift keeps the Gram matrix positive
definite while the data is far from orthogonal. ``R`` is the product of the factors, and its
singular vectors are the principal components. ``Q`` is never materialized, and only square
matrices are shuffled or collected.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, struct

from tillroll.llm.arrays import make_record_batch
from tillroll.operators.explore import named_column

_UNIT_ROUNDOFF = 2.0**-53

# Three passes suffice up to a condition number of about 1e12. Rank-deficient data never becomes
# orthonormal, but one more pass is enough for all the directions it spans to converge.
_MAX_PASSES = 4

# Number of columns per panel in the blocked triangular solve.
_PANEL_SIZE = 32


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    Attributes:
        count: The number of vectors used to fit the model.
        components: Unit eigenvectors of the covariance matrix, one per row, by descending variance.
            The largest-magnitude entry of each is positive. Zero-variance directions are omitted.
        variances: The eigenvalue of each component, with ``count`` as the divisor.
        total_variance: The trace of the covariance matrix.
        passes: The number of Gram matrix passes over the data.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    rows: DataFrame, vector_col: str = "embedding", dimensions: int | None = None
) -> WhiteningModel:
    """Fit a whitening model by computing the principal components of all valid vectors.

    A vector is valid if it has ``dimensions`` entries and none of them is null, infinite or NaN.
    ``dimensions`` defaults to the most common length, with ties going to the longer one. Rows are
    not deduplicated. Fewer than two distinct vectors yield no components. Components with equal
    variance form an arbitrary orthonormal basis of their subspace. Each task holds a few
    ``dimensions`` x ``dimensions`` matrices in memory.
    """
    vectors = _select_vectors(rows, vector_col)
    dimensions = dimensions or most_common_length(rows, vector_col)
    count, mean = _compute_mean(vectors, dimensions)
    gram, mean = _centred_gram(vectors, mean, count)
    if not gram.trace() > 0:
        return WhiteningModel(
            count, mean, np.empty((0, dimensions)), np.empty(0), 0.0, 0
        )
    factors = [_shifted_cholesky(gram, always=True)]
    while len(factors) < _MAX_PASSES:
        gram, _ = _compute_gram(vectors, mean, factors)
        factors.append(_shifted_cholesky(gram, always=False))
        if np.linalg.norm(gram - np.eye(dimensions)) < 1e-3:
            break
    _, sigma, components = np.linalg.svd(
        reduce(lambda acc, factor: factor @ acc, factors)
    )
    max_abs_idx = np.abs(components).argmax(axis=1, keepdims=True)
    components *= np.sign(np.take_along_axis(components, max_abs_idx, axis=1))
    # Centring introduces rounding error proportional to the magnitude of the mean.
    tolerance = (
        8
        * dimensions
        * _UNIT_ROUNDOFF
        * max(sigma[0], np.sqrt(count) * np.abs(mean).max())
    )
    variances = sigma**2 / count
    keep = sigma > tolerance
    return WhiteningModel(
        count, mean, components[keep], variances[keep], variances.sum(), len(factors)
    )


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    num_components: int | None = None,
    vector_col: str = "embedding",
) -> DataFrame:
    """Add ``whitened``: each vector projected onto the top components and scaled to unit variance.

    All rows and columns are preserved, except that an existing ``whitened`` column is replaced.
    Invalid vectors yield null. No shuffle is required.
    """
    projection = (model.components / np.sqrt(model.variances)[:, None])[
        :num_components
    ].T
    broadcast_params = rows.sparkSession.sparkContext.broadcast(
        (model.mean, projection)
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_params.value
        is_valid, valid_vectors = _filter_valid_vectors(vectors, len(mean))
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return _to_list_array((valid_vectors - mean) @ matrix).take(indices)

    as_doubles = named_column(vector_col).cast("array<double>")
    return rows.withColumn("whitened", arrow_udf(project, "array<double>")(as_doubles))


def compute_covariance(rows: DataFrame, vector_col: str, dimensions: int) -> np.ndarray:
    """Compute the covariance of the valid vectors, centring first. All zeros if there are none."""
    vectors = _select_vectors(rows, vector_col)
    count, mean = _compute_mean(vectors, dimensions)
    return _centred_gram(vectors, mean, count)[0] / max(count, 1)


def most_common_length(rows: DataFrame, vector_col: str = "embedding") -> int:
    """Return the most common non-zero vector length (the longer on ties), or 0 if there is none."""
    lengths = rows.select(array_size(named_column(vector_col)).alias("length")).filter(
        "length > 0"
    )
    mode = F.max(struct("count", "length"))["length"]
    return lengths.groupBy("length").count().agg(mode).first()[0] or 0


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``Q @ factor == rows`` for ``Q`` by substitution. ``factor`` is upper triangular."""
    columns = np.array(rows.T, order="C")
    lower = np.ascontiguousarray(factor.T)
    for start in range(0, len(lower), _PANEL_SIZE):
        end = min(start + _PANEL_SIZE, len(lower))
        columns[start:end] -= lower[start:end, :start] @ columns[:start]
        for i in range(start, end):
            columns[i] = (columns[i] - lower[i, start:i] @ columns[start:i]) / lower[
                i, i
            ]
    return columns.T


def _select_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    return rows.select(named_column(vector_col).cast("array<double>").alias("vector"))


def _compute_mean(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    if not dimensions:
        return 0, np.zeros(0)
    totals = _sum_over_batches(
        vectors, dimensions, lambda rows: np.append(len(rows), rows.sum(0))[None]
    )
    count = int(totals[0, 0])
    return count, totals[0, 1:] / max(count, 1)


def _centred_gram(
    vectors: DataFrame, mean: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred Gram matrix and the mean, both corrected for rounding error in ``mean``."""
    if not count:
        return np.zeros((len(mean), len(mean))), mean
    gram, sums = _compute_gram(vectors, mean, [])
    return gram - np.outer(sums, sums / count), mean + sums / count


def _compute_gram(
    vectors: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and column sums after centring and solving against ``factors``."""
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (mean, list(factors))
    )

    def compute_partial_gram(rows: np.ndarray) -> np.ndarray:
        centre, cholesky_factors = broadcast_params.value
        transformed = reduce(solve_triangular, cholesky_factors, rows - centre)
        return np.vstack([transformed.T @ transformed, transformed.sum(axis=0)])

    totals = _sum_over_batches(vectors, len(mean), compute_partial_gram)
    broadcast_params.destroy()
    if not np.isfinite(totals).all():
        raise OverflowError(
            "the vectors' squares exceed double precision; scale them down"
        )
    return totals[:-1], totals[-1]


def _shifted_cholesky(gram: np.ndarray, always: bool) -> np.ndarray:
    """Return the upper Cholesky factor, shifting the diagonal if needed or if ``always`` is set.

    The shift is large enough to dominate rounding error.
    """
    shift = 11 * (len(gram) + 1) * _UNIT_ROUNDOFF * gram.trace()
    min_eigenvalue = np.linalg.eigvalsh(gram)[0]
    if always or min_eigenvalue < shift:
        gram = gram + (shift - min(min_eigenvalue, 0)) * np.eye(len(gram))
    return np.linalg.cholesky(gram).T


def _sum_over_batches(
    vectors: DataFrame, dimensions: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches: within each partition, then by matrix row across them."""
    shape = batch_fn(np.empty((0, dimensions))).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            batch_fn(_filter_valid_vectors(batch["vector"], dimensions)[1])
            for batch in batches
        )
        yield _nonzero_rows_to_batch(sum(terms, np.zeros(shape)))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _nonzero_rows_to_batch(_added(batches, shape))

    schema = "row long, entries array<double>"
    partials = vectors.mapInArrow(sum_partition, schema).repartition("row")
    return _added(
        partials.mapInArrow(merge_partials, schema).toArrow().to_batches(), shape
    )


def _nonzero_rows_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    return make_record_batch(
        row=nonzero_rows, entries=_to_list_array(matrix[nonzero_rows])
    )


def _added(batches: Iterator[pa.RecordBatch], shape: tuple[int, int]) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        entries = batch["entries"].flatten().to_numpy().reshape(-1, shape[1])
        np.add.at(total, batch["row"].to_numpy(), entries)
    return total


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    is_valid = (lengths == dimensions) & (lengths > 0)
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    entries = entries.reshape(np.count_nonzero(is_valid), dimensions)
    is_valid[is_valid] = is_finite = np.isfinite(entries).all(axis=1)
    return is_valid, entries[is_finite]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
