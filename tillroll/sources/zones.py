"""Date-partitioned data zones with one folder per run date, named ``<prefix>_ddMMyyyy``."""

import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, make_date, substring_index
from pyspark.sql.types import StringType

from tillroll.functions.quoting import PIPE_DIALECT
from tillroll.sources import records, storage
from tillroll.sources.deliveries import ParsedDelivery
from tillroll.sources.feeds import FeedStream
from tillroll.sources.formats import FileFormat, ParquetFormat
from tillroll.sources.manifests import (
    Manifest,
    SourceVersions,
    compute_folder_version,
    compute_version,
)
from tillroll.sources.tasks import tasks_sized_for, unsorted_writes

STALE_MARKER = "_STALE"
REPLACED_FOLDER = "_replaced"
RETIRED_FOLDER = "_retired"
_RETIRED_MARKERS_FOLDER = "_retired_days"
_MAX_CONCURRENT_STEPS = 8

T = TypeVar("T")

# Called for each partition a date-range job publishes. Passing one makes publishing sequential.
ProgressCallback = Callable[["Zone", date], None]


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def collect_arrival_dates(df: DataFrame) -> list[date]:
    """Return the distinct ``arrival_date`` values in ascending order."""
    return sorted(
        row.arrival_date for row in df.select("arrival_date").distinct().collect()
    )


def _extract_partition_date(path_col: str = "_metadata.file_path") -> Column:
    """Parse ``arrival_date`` from the name of the folder containing each row's source file."""
    folder = substring_index(substring_index(path_col, "/", -2), "/", 1)
    date_int = folder.substr(-8, 8).cast("int")
    day, month = (
        (date_int / divisor).cast("int") % 100 for divisor in (1_000_000, 10_000)
    )
    return make_date(date_int % 10_000, month, day).alias("arrival_date")


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_STEPS,
) -> list[T]:
    """Run independent steps in a thread pool. Pending steps are cancelled after a failure.

    Each step inherits the caller's Spark job group, so cancelling the group also cancels the step.
    """
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, wrapped_steps))


@contextmanager
def entered_together(
    spark: SparkSession, *blocks: AbstractContextManager[T]
) -> Iterator[list[T]]:
    """Enter independent context managers concurrently, for example to stage several zones."""
    with ExitStack() as stack:
        yield run_concurrently(
            spark, (partial(stack.enter_context, block) for block in blocks)
        )


class DailyRowCounter:
    """Counts rows per run date during a write, avoiding a second scan.

    Attributes:
        rows: The observed DataFrame. Counts are available once it has been written.
    """

    def __init__(self, df: DataFrame, days: Sequence[date], date_col: Column):
        self._observation = Observation()
        count_exprs = [
            count_if(date_col == day).alias(day.isoformat()) for day in set(days)
        ]
        self.rows = df.observe(self._observation, *count_exprs) if count_exprs else df

    def result(self) -> dict[date, int]:
        """Return the row count per date, blocking until the write completes."""
        return {
            date.fromisoformat(day): count
            for day, count in self._observation.get.items()
        }


@dataclass(frozen=True)
class StagedPartitions:
    """Zone partitions that have been written to staging and counted, but not yet published."""

    zone: "Zone"
    counts: Mapping[date, int]
    folders: Mapping[date, str]

    def publish(
        self,
        day: date,
        source_versions: SourceVersions | None = None,
        metrics: Mapping[str, int] | None = None,
    ) -> None:
        """Write a staged partition's manifest and move the partition into the zone."""
        zone, folder = self.zone, self.folders[day]
        if not storage.exists(zone.spark, folder):
            empty_writer = zone.format.writer(zone.format.empty(zone.spark))
            empty_writer.option(storage.MARK_SUCCESS_KEY, "false").save(folder)
        Manifest(self.counts[day], source_versions or {}, metrics or {}).write(
            zone.spark, folder
        )
        zone.swap_in(folder, day)


@dataclass(frozen=True)
class Zone:
    """A dataset partitioned as ``<parent>/<name>_ddMMyyyy``. The date is not stored in the files.

    A partition is finished if it has Spark's success marker and has not been marked stale.
    Partitions are staged and then moved into place, so a failed write leaves the zone unchanged.
    Replaced partitions move to ``<parent>/_replaced``, where the storage retention policy applies.
    """

    spark: SparkSession
    parent: str
    name: str
    format: FileFormat

    def folder_name(self, day: date) -> str:
        """Return the partition folder name for a date."""
        return f"{self.name}_{day.day:02}{day.month:02}{day.year:04}"

    def folder(self, day: date) -> str:
        """Return the partition path for a date."""
        return f"{self.parent}/{self.folder_name(day)}"

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """List partition dates in chronological order, which differs from folder name order."""
        pattern = re.compile(re.escape(self.name) + r"_(\d\d)(\d\d)(\d{4})")
        matches = map(
            pattern.fullmatch, storage.list_child_names(self.spark, self.parent)
        )
        partition_dates = (date(int(m[3]), int(m[2]), int(m[1])) for m in matches if m)
        return sorted(day for day in partition_dates if first <= day <= last)

    def has(self, day: date) -> bool:
        """Return whether the partition exists, even if it is unfinished."""
        return storage.exists(self.spark, self.folder(day))

    def is_finished(self, day: date) -> bool:
        """Return whether the partition is fully written and not stale."""
        is_written, is_stale = (
            storage.exists(self.spark, f"{self.folder(day)}/{marker}")
            for marker in (storage.SUCCESS_MARKER, STALE_MARKER)
        )
        return is_written and not is_stale

    def was_retired(self, day: date) -> bool:
        """Return whether a partition for this date has ever been retired."""
        return storage.exists(self.spark, self._retired_marker(day))

    def manifest(self, day: date) -> Manifest | None:
        """Return the partition's manifest, or None if this library did not write the partition."""
        return Manifest.read(self.spark, self.folder(day))

    def version(self, day: date) -> str:
        """Compute the partition's version from its source versions, falling back to its files."""
        manifest = self.manifest(day)
        if manifest and manifest.made_from:
            return compute_version(manifest.made_from)
        return compute_folder_version(self.spark, self.folder(day))

    def mark_stale(self, days: Iterable[date]) -> None:
        """Mark the existing partitions for these dates as stale until they are rewritten."""
        for day in sorted(set(days).intersection(self.days())):
            storage.touch(self.spark, f"{self.folder(day)}/{STALE_MARKER}")

    def read_day(self, day: date) -> DataFrame:
        """Read a single partition."""
        return self.format.read(self.spark, self.folder(day))

    def read(self, days: Sequence[date], *extra_cols: Column) -> DataFrame:
        """Read the given partitions and add ``arrival_date``. No other partition is scanned.

        ``extra_cols`` may reference the file's ``_metadata`` column.
        """
        folders = [self.folder(day) for day in days]
        return self.format.read(
            self.spark, folders, _extract_partition_date(), *extra_cols
        )

    def receive(
        self, days: Sequence[date], temp_dir: str | None = None
    ) -> ParsedDelivery:
        """Like ``read``, but also return malformed lines and line counts for reconciliation."""
        folders = [self.folder(day) for day in days]
        return self.format.receive(
            self.spark, folders, temp_dir, _extract_partition_date()
        )

    def stored_records(self, days: Sequence[date]) -> DataFrame:
        """Read a text zone's raw records into a ``line`` column, with their ``arrival_date``."""
        lines_df = records.scan_lines(
            self.spark.read, [self.folder(day) for day in days]
        )
        file_stats = records.collect_line_stats(lines_df, PIPE_DIALECT)
        header = "|".join(self.format.schema.names)
        # If any field is not a string, no data record can equal the header. Headers can then be
        # filtered by value, without materializing and numbering lines to find each file's first.
        filter_by_value = self.format.header and any(
            f.dataType != StringType() for f in self.format.schema
        )
        if filter_by_value:
            header_counts = (
                lines_df.filter(col("line") == header).groupBy("file").count().collect()
            )
            filter_by_value = dict(header_counts) == dict.fromkeys(file_stats, 1)
        framing = records.FramingRules(
            PIPE_DIALECT, self.format.header and not filter_by_value
        )
        valid_df = records.find_records(lines_df, framing, file_stats).filter(
            col("kind") == records.SOUND
        )
        if filter_by_value:
            valid_df = valid_df.filter(col("text") != header)
        return valid_df.select(
            col("text").alias("line"), _extract_partition_date("file")
        )

    def read_finished(self, days: Sequence[date]) -> DataFrame:
        """Like ``read``, but raise if any partition is missing, partially written or stale."""
        for day in days:
            if not self.is_finished(day):
                raise FileNotFoundError(
                    f"{self.folder(day)} is missing, unfinished or stale"
                )
        return self.read(days)

    def read_back(self, run_date: date, days_back: Iterable[int] = (0, 1)) -> DataFrame:
        """Read partitions at day offsets before a run date, adding ``days_back`` and ``zone_name``.

        Missing partitions contribute no rows.
        """

        def read_at_offset(offset: int) -> DataFrame:
            day = run_date - timedelta(days=offset)
            df = self.read_day(day) if self.has(day) else self.format.empty(self.spark)
            return df.withColumns(
                {"days_back": lit(offset), "zone_name": lit(self.folder_name(day))}
            )

        return reduce(DataFrame.unionByName, map(read_at_offset, days_back))

    def stream(self) -> DataFrame | FeedStream:
        """Stream rows from all partitions as they appear, adding ``arrival_date``."""
        return self.format.stream(
            self.spark, f"{self.parent}/{self.name}_*", _extract_partition_date()
        )

    def write_day(self, df: DataFrame, day: date) -> None:
        """Overwrite a single partition, even if the DataFrame is empty."""
        with self.staged_day(df, day) as staged:
            staged.publish(day)

    def write(
        self,
        df: DataFrame,
        days: Sequence[date],
        on_progress: ProgressCallback | None = None,
        source_versions: Mapping[date, SourceVersions] | None = None,
    ) -> None:
        """Overwrite the given partitions in a single pass, splitting rows by ``arrival_date``.

        A listed date with no rows gets an empty partition. Other partitions are unchanged.
        """
        with self.staged(df, days) as staged:
            steps = [
                partial(staged.publish, day, source_versions and source_versions[day])
                for day in days
            ]
            if on_progress:
                for day, publish in zip(days, steps):
                    publish()
                    on_progress(self, day)
            else:
                run_concurrently(self.spark, steps)

    def retire(self, day: date) -> None:
        """Remove a partition from the zone, archiving its files under ``<parent>/_retired``."""
        storage.touch(self.spark, self._retired_marker(day))
        storage.move(self.spark, self.folder(day), self._aside(RETIRED_FOLDER, day))

    @contextmanager
    def staged(self, df: DataFrame, days: Sequence[date]) -> Iterator[StagedPartitions]:
        """Write the given partitions to staging. Unpublished partitions are discarded on exit."""
        if not days:
            yield StagedPartitions(self, {}, {})
            return
        date_col = col("arrival_date")
        counter = DailyRowCounter(df.filter(date_col.isin(list(days))), days, date_col)
        writer = self.format.writer(counter.rows, "arrival_date")
        conf_overrides = [tasks_sized_for(df)]
        if not isinstance(self.format, ParquetFormat):
            conf_overrides.append(unsorted_writes(df.sparkSession))
        with self._staging(writer, *conf_overrides) as staged_path:
            folders = {
                day: f"{staged_path}/arrival_date={day.isoformat()}" for day in days
            }
            yield StagedPartitions(self, counter.result(), folders)

    @contextmanager
    def staged_day(self, df: DataFrame, day: date) -> Iterator[StagedPartitions]:
        """Like ``staged``, but write all rows to a single partition."""
        counter = DailyRowCounter(df, [day], lit(day))
        with self._staging(
            self.format.writer(counter.rows), tasks_sized_for(df)
        ) as staged_path:
            yield StagedPartitions(self, counter.result(), {day: staged_path})

    def swap_in(self, staged_path: str, day: date) -> None:
        """Move a staged folder into place, marking success last as the move may not be atomic."""
        folder = self.folder(day)
        backup_path = self._aside(REPLACED_FOLDER, day)
        if existed := self.has(day):
            storage.move(self.spark, folder, backup_path)
        try:
            storage.move(self.spark, staged_path, folder)
        except Exception:
            if existed and not self.has(day):
                storage.move(self.spark, backup_path, folder)
            raise
        storage.touch(self.spark, f"{folder}/{storage.SUCCESS_MARKER}")

    @contextmanager
    def _staging(
        self, writer: DataFrameWriter, *conf_overrides: AbstractContextManager
    ) -> Iterator[str]:
        with storage.temporary_folder(self.spark, self.parent) as staging_dir:
            with ExitStack() as stack:
                for override in conf_overrides:
                    stack.enter_context(override)
                writer.option(storage.MARK_SUCCESS_KEY, "false").save(
                    f"{staging_dir}/rows"
                )
            yield f"{staging_dir}/rows"

    def _retired_marker(self, day: date) -> str:
        return f"{self.parent}/{_RETIRED_MARKERS_FOLDER}/{self.folder_name(day)}"

    def _aside(self, archive_folder: str, day: date) -> str:
        return (
            f"{self.parent}/{archive_folder}/{self.folder_name(day)}-{uuid.uuid4().hex}"
        )
