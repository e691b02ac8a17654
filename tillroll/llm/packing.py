"""Bin-pack document pieces into as few training sequences as possible.

The packing plan is computed once for the whole corpus from its length histogram, which has at most
``capacity`` rows. Each piece is then matched to a slot in the plan by its rank.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)

from tillroll.llm.keyed import add_row_number
from tillroll.llm.packing_plan import Placement, plan_packing
from tillroll.llm.steps import passing_steps, store
from tillroll.operators.joins import skew_safe_join


def assign_sequences(
    pieces: DataFrame, capacity: int, large_share: float = 1 / 3, groups: int = 100
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces need ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``, as produced by
    ``tokens.tokenize_into_pieces``; any other length is an error. Pieces of equal length are
    assigned in ``doc_id`` and ``piece`` order, and duplicate rows each get their own slot.
    See ``packing_plan.plan_packing`` for the algorithm and its parameters.
    """
    spark = pieces.sparkSession
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    input_struct = struct(*(col(f"`{name}`") for name in passthrough_cols)).alias(
        "given"
    )
    with passing_steps(spark) as materialize:
        length = coalesce(col("length").cast("long"), lit(0))
        df = materialize(pieces.select(length.alias("length"), input_struct))
        histogram = df.groupBy("length").count().limit(capacity + 1).collect()
        placements = plan_packing(dict(histogram), capacity, large_share, groups)
        order_by = [desc("length"), "given.doc_id", "given.piece"]
        df = add_row_number(df, order_by, "rank", materialize)

        plan = {
            name: [row[i] for row in placements]
            for i, name in enumerate(Placement._fields)
        }
        schema = pa.schema([(name, pa.int64()) for name in plan])
        joined = skew_safe_join(
            df, spark.createDataFrame(pa.table(plan, schema)), "length"
        )
        relative_rank = col("rank") - col("first_rank")
        slot = relative_rank % col("per_sequence")
        sequence_id = col("first_sequence") + call_function(
            "div", relative_rank, "per_sequence"
        )
        return store(
            joined.filter(
                (relative_rank >= 0) & (relative_rank < col("pieces"))
            ).select(
                "given.*",
                sequence_id.alias("sequence_id"),
                (col("offset") + slot * col("length")).alias("offset"),
            )
        )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )
