"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, sqrt, xxhash64

from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ranking import running_totals
from tillroll.operators.sizing import repeat_rows
from tillroll.sources.storage import materialize

# The probability of too few candidate rows is below exp(-_OVERSAMPLING_MARGIN), about 1e-26.
_OVERSAMPLING_MARGIN = 60


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample one in ``one_in`` rows from each stratum, rounded up, and add ``stratum_rows``.

    Each row gets a pseudo-random score by hashing its values, its index among duplicates and the
    seed, and the lowest scores are selected. All rows are therefore equally likely, regardless of
    row order or partitioning. Only a candidate set slightly larger than the sample is ranked, as
    in Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013). Strata must not be
    null.
    """
    stratum_sizes = materialize(
        df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    sample_size = ceil(col("stratum_rows") / one_in)
    oversample_size = (
        sample_size
        + _OVERSAMPLING_MARGIN
        + sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * sample_size)
    )
    # The hash skips nulls, so the flags distinguish rows that differ only in their null positions.
    null_flags = [col(name).isNull() for name in df.columns]
    row_hash = xxhash64(lit(seed), *df.columns, *null_flags, "_copy")
    duplicate_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    scored = repeat_rows(duplicate_counts, col("_copies"), "_copy").withColumn(
        "_lot", row_hash / 2.0**64 + 0.5
    )
    candidates = skew_safe_join(scored, stratum_sizes, list(strata)).filter(
        col("_lot") * col("stratum_rows") <= oversample_size
    )
    order = ["_lot", *(name for name in df.columns if name not in strata)]
    return (
        running_totals(candidates, strata, order, {"_place": lit(1)})
        .filter(col("_place") <= sample_size)
        .select(*df.columns, "stratum_rows")
    )
