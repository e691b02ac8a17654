"""Stratified sharding: shuffled shards that each preserve the corpus's source distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.keyed import add_unique_key, add_row_number
from tillroll.llm.steps import passing_steps, store
from tillroll.operators.joins import skew_safe_join


def assign_shards(
    docs: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Interleave the strata proportionally and split the result into shards of equal row counts.

    The rows of each stratum are ranked in a seeded random order, and row ``i`` of ``n`` gets the
    sort key ``(i + 1/2) / n``. Every contiguous range in that order, and so every shard or part of
    one, preserves the overall stratum proportions up to rounding. Only keys are sorted, using
    range partitioning, so no task has to hold an entire stratum.

    Null is treated as its own stratum. Shard row counts differ by at most one; with fewer rows
    than shards, the last shards are empty. Ties between strata are broken by the seeded hash. The
    result is independent of input partitioning and text length.

    Returns:
        The documents with ``shard`` and ``slot`` (the position in the shard), both zero-based.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    corpus = add_unique_key(docs, text_name="text" if "text" in docs.columns else None)
    # Wrap the stratum in a struct to make the join key null-safe.
    rows = corpus.rows.select(
        "key", struct(corpus[stratum_col].alias("name")).alias("stratum")
    )
    with passing_steps(docs.sparkSession) as checkpoint:
        key_hash = xxhash64(lit(seed), "key")
        ranked = add_row_number(rows, ["stratum", key_hash, "key"], "rank", checkpoint)
        strata = ranked.groupBy("stratum").agg(
            F.min("rank").alias("first"), count("*").alias("rows")
        )
        fraction = (col("rank") - col("first") + 0.5) / col("rows")
        sort_keys = skew_safe_join(ranked, strata, "stratum").select(
            "key", fraction.alias("fraction")
        )
        positions = add_row_number(
            checkpoint(sort_keys), ["fraction", key_hash, "key"], "place", checkpoint
        )
        positions = store(positions.select("key", "place"))

    base_size, remainder = divmod(corpus.count, shards)
    pos = col("place")
    shard = when(
        pos < remainder * (base_size + 1), _int_div(pos, base_size + 1)
    ).otherwise(_int_div(pos - remainder, max(base_size, 1)))
    return corpus.output(
        corpus.rows.join(positions, "key"),
        shard=shard.cast("int"),
        slot=pos - shard * base_size - least(shard, lit(remainder)),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by ``shard``. File names sort in slot order."""
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
