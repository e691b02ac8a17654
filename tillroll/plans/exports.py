"""Read and load CSV exports whose quoted fields may contain line breaks.

Files are read in parallel splits by ``sources.records``. All columns are strings, named from the
header.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, size, substring_index, when

from tillroll.functions.quoting import COMMA_DIALECT
from tillroll.sources import records, storage
from tillroll.sources.deliveries import Tally, UnaccountedError
from tillroll.sources.manifests import Manifest
from tillroll.sources.snapshots import SnapshotTable

POSITION_COLUMNS = ("first_line", "line_count", "file_name")

# A header with an unclosed quote is rejected after this many characters.
_MAX_NAME_LENGTH = 2**16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedExport:
    """The stored result of loading an export.

    Attributes:
        rows: The header's columns, plus ``first_line``, ``line_count`` and ``file_name``.
        rejected: The ``raw_text`` of malformed lines and of records with too many fields.
    """

    rows: DataFrame
    rejected: DataFrame
    tally: Tally


def read_export(
    spark: SparkSession, path: str, max_record_lines: int = 100_000
) -> DataFrame:
    """Read the records of a CSV file or folder. Empty fields are null, whether quoted or not.

    If there are no multiline records, Spark's CSV reader splits the files and prunes unused
    columns. Otherwise the files are parsed once into temporary storage, and malformed lines are
    dropped and logged as a warning.
    """
    lines = records.scan_lines(spark.read, path)
    line_stats = records.collect_line_stats(lines, COMMA_DIALECT)
    if not any(stats.irregular for stats in line_stats.values()):
        return spark.read.csv(path, header=True, escape='"')
    names = _read_column_names(spark, path)
    fields = (get("fields", i) for i in range(len(names)))
    field_cols = {
        f"field_{i}": when(field != "", field) for i, field in enumerate(fields)
    }
    with storage.temporary_folder(spark) as temp_dir:
        parsed = _split_records(
            lines, line_stats, len(names), max_record_lines, temp_dir
        )
        parsed = storage.materialize(
            parsed.withColumns(field_cols).drop("text", "fields")
        )
    records.log_malformed_lines(parsed)
    return parsed.filter(col("kind") == records.SOUND).select(*field_cols).toDF(*names)


def load_export(
    spark: SparkSession, path: str, folder: str, max_record_lines: int = 100_000
) -> LoadedExport:
    """Write an export as the next version of the table ``<folder>/rows``.

    Values are not trimmed. Empty and missing fields are null, while ``""`` is an empty string.
    Blank or conflicting column names are suffixed with their position. A multiline record must have
    all its fields, since a truncated quoted field could otherwise be closed by an unrelated later
    quote. The version is published only after the line counts reconcile.
    """
    lines = records.scan_lines(spark.read, path)
    line_stats = records.collect_line_stats(lines, COMMA_DIALECT)
    header = enumerate(_read_column_names(spark, path))
    names = [
        f"{name}{i}" if name.lower() in POSITION_COLUMNS else name for i, name in header
    ]
    with storage.temporary_folder(spark) as temp_dir:
        parsed = _split_records(
            lines, line_stats, len(names), max_record_lines, temp_dir
        )
        parsed = parsed.withColumn("file_name", substring_index("file", "/", -1))
        is_skipped = col("kind").isin(records.HEADER, records.BLANK)
        is_valid = (col("kind") == records.SOUND) & (size("fields") <= len(names))
        observation = Observation()
        conditions = {
            "record_lines": is_valid,
            "rejected": ~is_valid & ~is_skipped,
            "skipped": is_skipped,
        }
        line_counts = (
            F.sum(when(c, col("line_count"))).alias(name)
            for name, c in conditions.items()
        )
        observed = parsed.observe(
            observation, count_if(is_valid).alias("records"), *line_counts
        )
        fields = (
            COMMA_DIALECT.field(col("text"), col("fields"), i)
            for i in range(len(names))
        )
        valid_df = (
            observed.filter(is_valid)
            .select(*fields, *POSITION_COLUMNS)
            .toDF(*names, *POSITION_COLUMNS)
        )
        table = SnapshotTable(spark, f"{folder}/rows")
        with table.staged(valid_df) as publish:
            total_lines = sum(stats.lines for stats in line_stats.values())
            tally = Tally(
                total_lines,
                **{name: count or 0 for name, count in observation.get.items()},
            )
            if not tally.reconciles:
                raise UnaccountedError(f"the lines of {path} do not add up: {tally}")
            rejected_df = parsed.filter(
                conditions["rejected"] & lit(tally.rejected > 0)
            )
            rejected_df = rejected_df.select(
                *POSITION_COLUMNS, col("text").alias("raw_text")
            )
            rejected_df = SnapshotTable(spark, f"{folder}/rejected").write(rejected_df)
            valid_df = publish(Manifest(tally.records, account=asdict(tally)))
    if tally.rejected:
        _log.warning("%s: %d lines were rejected", path, tally.rejected)
    return LoadedExport(valid_df, rejected_df, tally)


def _read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from Spark's CSV reader, reading only the header."""
    options = {"escape": '"', "multiLine": True, "maxCharsPerColumn": _MAX_NAME_LENGTH}
    return spark.read.csv(path, header=True, **options).columns


def _split_records(
    lines: DataFrame,
    line_stats: Mapping[str, records.FileLineStats],
    num_columns: int,
    max_lines: int,
    temp_dir: str,
) -> DataFrame:
    framing = records.FramingRules(
        COMMA_DIALECT, header=True, fields=num_columns, max_lines=max_lines
    )
    records_df = records.find_records(lines, framing, line_stats, temp_dir)
    return records_df.withColumn("fields", COMMA_DIALECT.split(col("text")))
