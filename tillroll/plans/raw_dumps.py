"""Strict parsing and quarantine jobs for the landing zone's raw lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.operators.parsing import validate_lines, parse_lines
from tillroll.schemas import schema_from_text
from tillroll.settings import Settings
from tillroll.sources.formats import ParquetFormat
from tillroll.sources.layout import Inputs
from tillroll.sources.zones import Zone


def parse_dumps(
    spark: SparkSession,
    input_root: str,
    run_dates: Sequence[date],
    settings: Settings = Settings(),
) -> DataFrame:
    """Parse dumps strictly against the configured schema, keeping bad lines' parsable fields."""
    lines = Inputs(spark, input_root, settings).raw_landing.read(run_dates)
    return parse_lines(lines, schema_from_text(settings.landing_schema))


def quarantine_lines(
    lines: DataFrame,
    output_root: str,
    run_dates: Sequence[date],
    settings: Settings = Settings(),
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed rows and quarantine malformed ones; return both.

    Quarantined lines are stored unchanged, along with their ``fault``. A permissive read would turn
    a malformed quantity into a null and hold the sale for the wrong reason. Every non-blank line is
    written to exactly one of the two zones.
    """
    spark = lines.sparkSession
    schema = schema_from_text(settings.landing_schema)
    quarantine_schema = StructType.fromDDL("line string, fault string")
    parsed_zone = Zone(
        spark, f"{output_root}/Parsed", "ParsedDump", ParquetFormat(schema)
    )
    quarantine_zone = Zone(
        spark,
        f"{output_root}/Quarantine",
        "Quarantine",
        ParquetFormat(quarantine_schema),
    )
    validated = validate_lines(lines, schema).persist()
    try:
        parsed_zone.write(validated.filter(col("fault").isNull()), run_dates)
        quarantine_zone.write(validated.filter(col("fault").isNotNull()), run_dates)
    finally:
        validated.unpersist()
    return parsed_zone.read(run_dates), quarantine_zone.read(run_dates).select(
        "line", "arrival_date", "fault"
    )
