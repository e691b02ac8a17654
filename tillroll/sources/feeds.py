"""Readers for external pipe-delimited files, which may be of any size and malformed anywhere."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, size, struct, substring_index, when
from pyspark.sql.types import StringType, StructField

from tillroll.functions.fields import matches_type_format
from tillroll.functions.quoting import PIPE_DIALECT
from tillroll.sources import storage
from tillroll.sources.deliveries import ParsedDelivery, Tally, UnaccountedError
from tillroll.sources.formats import DelimitedFormat
from tillroll.sources.records import (
    DAMAGED,
    SOUND,
    FramingRules,
    find_records,
    scan_lines,
    collect_line_stats,
    log_malformed_lines,
)

_log = logging.getLogger(__name__)


class DamagedListError(RuntimeError):
    """Raised when a reference list has too many malformed records for the rest to be trusted."""


@dataclass(frozen=True)
class FeedFormat(DelimitedFormat):
    """A format read in splits by ``sources.records``, so a malformed line affects no other record.

    Fields map to columns by position. Values must match the formats in ``functions.fields``; any
    other value becomes null without affecting the rest of the record.

    Attributes:
        verbatim: Keep line breaks in quoted fields, and read ``""`` as an empty string, not null.
        max_record_lines: The maximum number of lines that one record may span.
        exact_fields: Also treat a record with too few or too many fields as malformed. Otherwise
            missing fields are null and extra fields are dropped.
    """

    verbatim: bool = True
    max_record_lines: int = 1000
    exact_fields: bool = False

    def read(
        self, spark: SparkSession, folders: str | Sequence[str], *extra: Column
    ) -> DataFrame:
        """Read well-formed records and warn about malformed lines. Use ``receive`` to get both."""
        lines = scan_lines(spark.read, folders)
        file_stats = collect_line_stats(lines, PIPE_DIALECT) if folders else {}
        records = find_records(lines, self._framing, file_stats)
        if any(stats.irregular for stats in file_stats.values()):
            log_malformed_lines(records)
        return _select_valid_records(self._typed(records, extra))

    def receive(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        scratch: str | None,
        *extra: Column,
    ) -> ParsedDelivery:
        return self.receive_lines(scan_lines(spark.read, folders), scratch, *extra)

    def receive_lines(
        self, lines: DataFrame, scratch: str | None, *extra: Column
    ) -> ParsedDelivery:
        """Parse scanned lines, materialize them in ``scratch``, and count the materialized rows."""
        file_stats = collect_line_stats(lines, PIPE_DIALECT)
        records = find_records(lines, self._framing, file_stats, scratch)
        parsed_df = storage.materialize(self._typed(records, extra), scratch)
        tallies = {path: Tally(lines=stats.lines) for path, stats in file_stats.items()}
        counts = parsed_df.groupBy("_file", "_kind").agg(
            F.count("*"), F.sum("_line_count")
        )
        for path, kind, count, line_count in counts.collect():
            tally_by_kind = {
                SOUND: Tally(records=count, record_lines=line_count),
                DAMAGED: Tally(rejected=count),
            }
            tallies[path] = tallies.get(path, Tally()) + tally_by_kind.get(
                kind, Tally(skipped=line_count)
            )
        valid_df = _select_valid_records(parsed_df)
        rejected_df = parsed_df.filter(col("_kind") == DAMAGED)
        rejected_df = rejected_df.select(
            "_damage.*", *valid_df.columns[len(self.schema) :]
        )
        return ParsedDelivery(valid_df, rejected_df, tallies)

    def stream(self, spark: SparkSession, pattern: str, *extra: Column) -> "FeedStream":
        return FeedStream(scan_lines(spark.readStream, pattern), self, extra)

    @property
    def _framing(self) -> FramingRules:
        max_lines = self.max_record_lines if self.verbatim else 1
        return FramingRules(
            PIPE_DIALECT, self.header, len(self.schema), max_lines, wary=True
        )

    def _typed(self, records: DataFrame, extra: Sequence[Column]) -> DataFrame:
        """Parse records into typed schema columns, plus the extra columns and parse metadata."""
        records = records.withColumn("fields", PIPE_DIALECT.split(col("text")))
        if self.exact_fields:
            has_wrong_field_count = (col("kind") == SOUND) & (
                size("fields") != len(self.schema)
            )
            records = records.withColumn(
                "kind", when(has_wrong_field_count, DAMAGED).otherwise(col("kind"))
            )
        file_name = substring_index("file", "/", -1).alias("file_name")
        rejected_line = struct(
            file_name, expr("first_line AS line_no"), expr("text AS raw_line")
        )
        # Recreate the file source's ``_metadata`` column so the extra columns can reference it.
        return records.withColumn(
            "_metadata", struct(expr("file AS file_path"), file_name)
        ).select(
            *(
                self._value(position, column)
                for position, column in enumerate(self.schema)
            ),
            *extra,
            *(col(name).alias(f"_{name}") for name in ("file", "kind", "line_count")),
            when(col("kind") == DAMAGED, rejected_line).alias("_damage"),
        )

    def _value(self, position: int, column: StructField) -> Column:
        raw_value = get("fields", position)
        if not isinstance(column.dataType, StringType):
            is_valid = (raw_value != "") & matches_type_format(
                raw_value, column.dataType, or_as_written=True
            )
            value = self._converted(when(is_valid, raw_value), column)
        elif self.verbatim:
            value = PIPE_DIALECT.field(col("text"), col("fields"), position)
        else:
            value = when(raw_value != "", raw_value)
        return value.alias(column.name.lower())


@dataclass(frozen=True)
class FeedStream:
    """A stream of raw lines from new files, parsed into records one micro-batch at a time."""

    lines: DataFrame
    format: FeedFormat
    extra: Sequence[Column]

    def receive(self, batch_df: DataFrame, scratch: str) -> ParsedDelivery:
        """Parse one micro-batch of lines. A micro-batch always contains whole files."""
        return self.format.receive_lines(batch_df, scratch, *self.extra)


@dataclass(frozen=True)
class Feed:
    """An unpartitioned folder containing a reference list, or updates to one.

    Attributes:
        max_damaged_share: The maximum allowed fraction of malformed records.
    """

    spark: SparkSession
    folder: str
    format: FeedFormat
    max_damaged_share: float = 0.05

    def check(self, tally: Tally) -> None:
        """Raise if the line counts do not reconcile or too many records are malformed."""
        if not tally.reconciles:
            raise UnaccountedError(f"the lines of {self.folder} do not add up: {tally}")
        total_records = tally.records + tally.rejected
        if tally.rejected > Fraction(str(self.max_damaged_share)) * total_records:
            raise DamagedListError(
                f"{self.folder}: {tally.rejected} of {total_records} are damaged"
            )

    def read(self) -> DataFrame:
        """Validate the feed with ``check`` and return its well-formed rows."""
        delivery = self.format.receive(self.spark, [self.folder], None)
        self.check(delivery.tally())
        if rejected_count := delivery.tally().rejected:
            _log.warning(
                "%s: %d damaged lines are left out", self.folder, rejected_count
            )
        return delivery.rows

    def read_if_present(self) -> DataFrame:
        """Read the feed, or return an empty DataFrame if its folder does not exist."""
        folder_exists = storage.exists(self.spark, self.folder)
        return self.read() if folder_exists else self.format.empty(self.spark)

    def stream(self) -> FeedStream:
        """Return a stream of the files arriving in the folder."""
        return self.format.stream(self.spark, self.folder)

    def write(self, df: DataFrame) -> None:
        """Overwrite the feed with the given rows."""
        self.format.write(df, self.folder)


def _select_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("_kind") == SOUND).drop(
        "_file", "_kind", "_line_count", "_damage"
    )
