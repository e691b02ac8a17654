"""Assign a unique key to every input row and alias input columns to avoid name collisions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    from_json,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)
from pyspark.sql.types import IntegralType

from tillroll.llm.steps import Store, with_deterministic_order, store
from tillroll.operators.joins import skew_safe_join

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class KeyedRows:
    """Input rows with a unique ``key`` that sorts in the same order as their ids.

    Attributes:
        rows: ``key`` and the input columns, aliased by position.
        size: The total text size in bytes.
        by_id: Whether the ids are used as keys. If not, the rows were numbered and materialized.
    """

    rows: DataFrame
    names: list[str]
    id_name: str
    text_name: str | None
    count: int
    size: int
    by_id: bool

    def __getitem__(self, name: str) -> Column:
        """Return an input column by its original name, for use on ``rows`` or a join with it."""
        return col(_positional_column_name(self.names, name))

    @property
    def text(self) -> Column:
        """The text column as UTF-8 bytes, with null treated as empty."""
        return to_utf8_bytes(self[self.text_name])

    @property
    def texts(self) -> DataFrame:
        """A DataFrame of ``key`` and ``text``, with the text as UTF-8 bytes."""
        return self.rows.select("key", self.text.alias("text"))

    def with_ids(self, df: DataFrame, key_col: str, name: str) -> DataFrame:
        """Look up the original id for each key in ``key_col`` and add it as column ``name``."""
        if self.by_id:
            return df.withColumn(name, col(key_col))
        ids_df = self.rows.select(
            col("key").alias(key_col), self[self.id_name].alias(name)
        )
        return skew_safe_join(df, ids_df, key_col, "left")

    def output(self, df: DataFrame, **result_cols: Column) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns."""
        input_cols = [
            col(f"given_{position}").alias(name)
            for position, name in enumerate(self.names)
            if name.lower() not in result_cols
        ]
        return df.select(
            *input_cols, *(column.alias(name) for name, column in result_cols.items())
        )


def add_unique_key(
    df: DataFrame, id_name: str = "doc_id", text_name: str | None = "text"
) -> KeyedRows:
    """Key rows by id, or by row number if the ids are null, duplicated or not integers.

    Some operators partition records by position. Input that comes from a shuffle is therefore
    materialized first; otherwise a task retry could drop or duplicate those records.
    """
    names = df.columns
    aliased_df = with_deterministic_order(
        df.toDF(*(f"given_{position}" for position in range(len(names))))
    )
    id_col = _positional_column_name(names, id_name)
    text = col(_positional_column_name(names, text_name)) if text_name else lit("")
    row_count, distinct_count, total_bytes = (
        aliased_df.select(id_col, octet_length(text).alias("size"))
        .agg(F.count("*"), count_distinct(id_col), F.sum("size"))
        .first()
    )
    by_id = row_count == distinct_count and isinstance(
        aliased_df.schema[id_col].dataType, IntegralType
    )
    if by_id:
        aliased_df = aliased_df.withColumn("key", col(id_col).cast("long"))
    else:
        aliased_df = add_row_number(
            aliased_df, [col(id_col).asc_nulls_last(), text], "key", store
        )
    return KeyedRows(
        aliased_df, names, id_name, text_name, row_count, total_bytes or 0, by_id
    )


def add_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, persist: Store
) -> DataFrame:
    """Add consecutive zero-based row numbers in ``order``, without a single-partition shuffle.

    Large groups of ties are spread over several range partitions. Only the partition sizes are
    collected to the driver.
    """
    order = [*order, name]
    numbered_df = df.withColumn(name, monotonically_increasing_id())
    sorted_df = numbered_df.repartitionByRange(*order).sortWithinPartitions(*order)
    persisted_df = persist(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS)
    partition_sizes = dict(persisted_df.groupBy(partition_id).count().collect())
    cumulative_sizes = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    offsets = from_json(lit(str(cumulative_sizes)), "array<long>")
    return persisted_df.withColumn(
        name, offsets[partition_id.cast("int")] + col(name) % 2**_ROW_BITS
    )


def to_utf8_bytes(text: Column) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(text.cast("string")), lit("")).cast("binary")


def _positional_column_name(names: list[str], name: str) -> str:
    lowercase_names = [column_name.lower() for column_name in names]
    if name.lower() not in lowercase_names:
        raise ValueError(f"the column {name} is missing from {names}")
    return f"given_{lowercase_names.index(name.lower())}"
