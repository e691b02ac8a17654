"""Profile a folder of CSV files with an unknown schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.fields import strict_cast
from tillroll.operators.explore import count_by, named_column, preview
from tillroll.plans.exports import read_export

# Inferable types, most specific first. Each has one bit in the bitmask of compatible types.
_CANDIDATE_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


@dataclass(frozen=True)
class CsvProfile:
    """The profile of a folder of CSV files.

    Attributes:
        counts: ``row_count`` per raw string value of the grouping column, and ``total_rows``.
        schema: The header's column names with their inferred types.
        preview: Twenty rows cast to the inferred types.
    """

    counts: DataFrame
    schema: StructType
    preview: DataFrame


def read_csv_text(spark: SparkSession, folder: str, **options: str | bool) -> DataFrame:
    """Read RFC 4180 files as string columns named from the header. Empty fields are null.

    Quoted fields may contain line breaks, and large files are still read in parallel splits. If any
    ``options`` are given, Spark's CSV reader is used with them instead. For files known to have one
    record per line, passing just ``multiLine=False`` skips the initial scan for multiline records.
    """
    if not options:
        return read_export(spark, folder)
    options = {"header": True, "escape": '"', "multiLine": True, **options}
    return spark.read.options(**options).csv(folder)


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer the most specific type compatible with all values of each column, in a single pass.

    Spark's own inference accepts Java number syntax, so a house number like ``12D`` would be
    inferred as a double. Here any such value makes the column a string, as does being all null.
    """
    values = raw_df.select(
        posexplode(array(*map(named_column, raw_df.columns))).alias("position", "value")
    )
    all_positions = raw_df.sparkSession.range(
        len(raw_df.columns), numPartitions=1
    ).toDF("position")
    compatible_types = [
        when(col("mask").bitwiseAND(_mask(name)) != 0, name)
        for name in _CANDIDATE_TYPES
    ]
    position = col("position").cast("int")
    return (
        values.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(bit_and(_compatible_types_mask(col("value"))).alias("mask"))
        .select(
            (position + 1).alias("column_no"),
            get(lit(raw_df.columns), position).alias("column_name"),
            coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        )
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types, using ``timestamp_ntz`` for timestamps."""
    inferred_types = [
        row.inferred_type for row in infer_types(raw_df).orderBy("column_no").collect()
    ]
    cast_types = [
        "timestamp_ntz" if dtype == "timestamp" else dtype for dtype in inferred_types
    ]
    return raw_df.select(
        [
            named_column(name).cast(dtype).alias(name)
            for name, dtype in zip(raw_df.columns, cast_types)
        ]
    )


def profile_csv(
    spark: SparkSession, folder: str, group_by: str, **options: str | bool
) -> CsvProfile:
    """Count the rows per value of one column, infer the schema and preview the data."""
    raw_df = read_csv_text(spark, folder, **options)
    typed_df = with_inferred_types(raw_df)
    counts = count_by(raw_df, group_by)
    total = counts.agg(F.sum("row_count")).scalar()
    return CsvProfile(
        counts.withColumn("total_rows", total), typed_df.schema, preview(typed_df)
    )


def _mask(*type_names: str) -> int:
    return sum(1 << _CANDIDATE_TYPES.index(name) for name in type_names)


def _compatible_types_mask(value: Column) -> Column:
    """Return a value's bitmask of compatible types; null for an empty field, which fits any."""
    long_value = strict_cast(value, LongType())
    return (
        when(value.isNull(), lit(None))
        .when(~lit("0123456789+-.tTfF").contains(value.substr(1, 1)), 0)
        .when(long_value.between(-(2**31), 2**31 - 1), _mask("int", "bigint", "double"))
        .when(long_value.isNotNull(), _mask("bigint", "double"))
        .when(strict_cast(value, DoubleType()).isNotNull(), _mask("double"))
        .when(strict_cast(value, DateType()).isNotNull(), _mask("date", "timestamp"))
        .when(strict_cast(value, TimestampNTZType()).isNotNull(), _mask("timestamp"))
        .when(strict_cast(value, BooleanType()).isNotNull(), _mask("boolean"))
        .otherwise(0)
    )
