"""Joins that handle data skew, where one key accounts for a large share of the rows.

Broadcasts are never forced; Spark broadcasts a side when it finds it small enough. Null keys
never match, and the left side's column order is preserved.
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.operators.sizing import (
    get_broadcast_threshold,
    estimated_bytes,
    get_shuffle_partitions,
)

_RIGHT_KEY, _LANE = "_right_key", "_lane"

# Fraction of rows sampled to detect hot keys. At most _MAX_HOT_KEYS are detected, and keys
# sampled fewer than _MIN_SAMPLE_COUNT times are too small to cause skew.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000
_MIN_SAMPLE_COUNT = 20

# Maximum stored bytes per partition for a table with unique keys to use a shuffle hash join.
_HASH_JOIN_MAX_BYTES = 8 * 2**20


class HotKeySampler:
    """Detects hot values for several join keys of a DataFrame from one lazily drawn sample."""

    def __init__(self, df: DataFrame, *keys: str | list[str]):
        self._rows = df
        self._keys = [_as_list(key) for key in keys]

    def hot(self, keys: list[str]) -> tuple[list[int], int]:
        """Return the hashes of keys that exceed a partition, and the salt count for the hottest."""
        hot_keys = [
            row for row in self._hot_values if row.pos == self._keys.index(keys)
        ]
        max_share = max((row.share for row in hot_keys), default=0)
        num_salts = math.ceil(
            4 * max_share * get_shuffle_partitions(self._rows.sparkSession)
        )
        return [row.col for row in hot_keys], num_salts

    @cached_property
    def _hot_values(self) -> list[Row]:
        min_share = 1 / min(
            get_shuffle_partitions(self._rows.sparkSession), _MAX_HOT_KEYS
        )
        key_hashes = self._rows.select(
            array(*(xxhash64(*key) for key in self._keys)).alias("all")
        )
        # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
        sample = key_hashes.sample(fraction=_SAMPLE_FRACTION, seed=0).select(
            posexplode("all")
        )
        counts = sample.groupBy("pos", "col").count()
        sample_size = counts.agg(F.sum("count")).scalar() / len(self._keys)
        return (
            counts.filter(col("count") >= _MIN_SAMPLE_COUNT)
            .withColumn("share", col("count") / sample_size)
            .filter(col("share") > min_share)
            .collect()
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    like: DataFrame | HotKeySampler | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join raw rows, which may contain many duplicates, to a lookup table, salting hot keys.

    Unless the lookup table is small enough to broadcast, a sample is used to detect keys that
    would fill more than one partition. Their rows are salted, and the matching lookup rows are
    replicated for each salt. Adaptive query execution (AQE) alone would miss skew caused by
    duplicate rows, because it measures compressed partition sizes.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        like: A DataFrame with a similar key distribution that is cheaper to sample, such as a
            join's input, or a ``HotKeySampler`` shared by several lookups.
        unique: Whether the lookup table has one row per key, making its partitions balanced. If
            they are also small, a shuffle hash join is used, which avoids sorting ``df``.
    """
    keys = _as_list(keys)
    lookup_bytes = estimated_bytes(lookup_df)
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        return skew_safe_join(df, lookup_df, keys, how)
    if unique and lookup_bytes <= _HASH_JOIN_MAX_BYTES * get_shuffle_partitions(
        df.sparkSession
    ):
        lookup_df = lookup_df.hint("shuffle_hash")
    like = df if like is None else like
    hot_hashes, num_salts = (
        like if isinstance(like, HotKeySampler) else HotKeySampler(like, keys)
    ).hot(keys)
    if not hot_hashes:
        return skew_safe_join(df, lookup_df, keys, how)
    salts_per_key = when(xxhash64(*keys).isin(hot_hashes), num_salts).otherwise(1)
    # Unlike a random salt, this one is stable across task retries. The partition id spreads
    # duplicate rows, and the hash of a non-key column spreads rows from the same partition.
    non_key_cols = [f"`{name}`" for name in df.columns if name not in keys]
    salt = spark_partition_id().cast("long") + F.hash(*non_key_cols[:1], lit(0))
    salted = df.withColumn(_LANE, pmod(salt, salts_per_key).cast("int"))
    replicated = lookup_df.withColumn(
        _LANE, explode(sequence(lit(0), salts_per_key - 1))
    )
    return skew_safe_join(salted, replicated, [*keys, _LANE], how).drop(_LANE)


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution can always split.

    Spark splits a skewed partition only when both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or after
    the join silently disables this. Joining on a hash of the key as well as the key itself gives
    the join its own partitioning and a cheap leading sort column. The hash compresses poorly, so
    it is computed in the join condition and never shuffled.
    """
    keys = _as_list(keys)
    right_keys = {key: f"{_RIGHT_KEY}_{i}" for i, key in enumerate(keys)}
    key_hashes = [
        xxhash64(*names).bitwiseAND(0xFFFF) for names in (keys, right_keys.values())
    ]
    conditions = [
        key_hashes[0] == key_hashes[1],
        *(col(key) == col(right_keys[key]) for key in keys),
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how.lower().startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    right_cols = (
        [] if how in ("semi", "anti") else [c for c in right.columns if c not in keys]
    )
    return joined.select(*left.columns, *right_cols)


def filter_by_keys(summary: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a summary with one row per key to the keys present in ``keys_df``.

    Both sides of the semi join have unique keys, so there is no skew and their partitioning is
    reused. When ``keys_df`` is small, Spark pushes the filter below the summary's aggregation.
    """
    return summary.join(keys_df.select(key).distinct(), key, "semi")


def _as_list(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else keys
