"""Shared building blocks for streaming jobs: per-batch outputs and ordering by arrival date.

Stateful jobs store their state in Parquet and update it with batch joins. A state store would pin
each sale id to one task, whereas a batch join can pre-aggregate or split a skewed key. Writes are
keyed by batch id and therefore idempotent: a batch replayed after a failure starts from the same
state and overwrites its own output.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import storage
from tillroll.sources.deliveries import UnaccountedError
from tillroll.sources.feeds import FeedStream
from tillroll.sources.snapshots import SnapshotTable

# Arguments for DataStreamWriter.trigger. AVAILABLE_NOW processes all available data, then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# A typed streaming DataFrame, or a stream of external files that still need parsing.
Source = DataFrame | FeedStream

# Used as ``last_day`` when the first batch is empty.
_SENTINEL_DATE = date(1970, 1, 1)

_log = logging.getLogger(__name__)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class BatchOutput:
    """An append-only table with one Parquet folder per batch."""

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any previous attempt."""
        self._parts.write(df, batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all fully written batches by default."""
        selected_ids = self._parts.versions() if batch_ids is None else batch_ids
        paths = [self._parts.path(batch_id) for batch_id in selected_ids]
        if not paths:
            raise FileNotFoundError(f"no batch has been written to {self.folder}")
        return self.spark.read.parquet(*paths)

    @property
    def _parts(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.folder)


class StreamJob:
    """Base class for a streaming job that owns a folder for its checkpoint, state and outputs.

    Attributes:
        rejected: Malformed lines from the input files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rejected = self._output("rejected")

    def _output(self, name: str) -> BatchOutput:
        return BatchOutput(self.spark, f"{self.folder}/{name}")

    def _state(
        self, name: str, bucket_by: tuple[str, int] | None = None
    ) -> SnapshotTable:
        """Return a state table versioned by batch. A replay needs only the previous version."""
        return SnapshotTable(
            self.spark, f"{self.folder}/{name}", keep=2, bucket_by=bucket_by
        )

    def _follow(
        self,
        source: Source,
        name: str,
        trigger: Trigger,
        handler: Callable[[DataFrame, int], None],
    ) -> list[StreamingQuery]:
        """Start a query that calls ``handler`` with each micro-batch's typed rows and batch id."""

        def parse_and_handle(lines_df: DataFrame, batch_id: int) -> None:
            with storage.temporary_folder(self.spark) as temp_dir:
                delivery = source.receive(lines_df, temp_dir)
                if not (counts := delivery.tally()).reconciles:
                    raise UnaccountedError(
                        f"the lines of batch {batch_id} do not add up: {counts}"
                    )
                if counts.rejected:
                    self.rejected.write(delivery.rejected, batch_id)
                    _log.warning(
                        "%d lines were put in %s", counts.rejected, self.rejected.folder
                    )
                handler(delivery.rows, batch_id)

        is_typed = isinstance(source, DataFrame)
        stream_df, on_batch = (
            (source, handler) if is_typed else (source.lines, parse_and_handle)
        )
        checkpoint = f"{self.folder}/_checkpoints/{name}"
        writer = stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )
        return [writer.foreachBatch(on_batch).start()]


@dataclass(frozen=True)
class DayBatch:
    """A batch covering whole arrival dates. If it is empty, ``first_day`` is after ``last_day``.

    Attributes:
        earlier: The last arrival date of each previous batch, keyed by batch id.
        scratch: A temporary folder for intermediate tables, deleted after the batch.
    """

    id: int
    rows: DataFrame
    first_day: date
    last_day: date
    earlier: Mapping[int, date]
    scratch: str

    def batches_within(self, days: int) -> list[int]:
        """Return the ids of previous batches with rows at most ``days`` days before this batch."""
        return [
            id_
            for id_, last_day in self.earlier.items()
            if (self.first_day - last_day).days <= days
        ]


class DayOrderedJob(StreamJob, ABC):
    """Base class for jobs that must process data in arrival date order.

    A batch may span any number of days. The latest batch stays open: if more rows arrive for its
    dates, such as when a dump's files span two triggers, it is reprocessed with them. Rows for the
    dates of closed batches can no longer be processed correctly. They are quarantined with a
    warning, to be backfilled with ``plans.refine.rerun_from``, and the stream continues.

    Attributes:
        late: The quarantined late rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late = self._output("late")
        self._arrivals = SnapshotTable(spark, f"{self.folder}/_arrivals")

    def start(
        self, source: Source, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start consuming a sales stream that has an ``arrival_date`` column."""
        return self._follow(source, "dumps", trigger, self._on_batch)

    @abstractmethod
    def process(self, batch: DayBatch) -> None:
        """Write the batch's outputs and state, keyed by its batch id."""

    def _on_batch(self, df: DataFrame, trigger_id: int) -> None:
        triggers = self._processed(before=trigger_id)
        prior_batches = dict(triggers.values())
        open_id = max(prior_batches, default=0)
        last_closed_day = max(
            (day for id_, day in prior_batches.items() if id_ != open_id), default=None
        )
        date_col = col("arrival_date")
        observation = Observation()
        is_on_time = date_col > last_closed_day if last_closed_day else lit(True)
        observed_df = df.observe(
            observation,
            F.min(when(is_on_time, date_col)).alias("first"),
            F.max(when(is_on_time, date_col)).alias("last"),
            count_if(~is_on_time).alias("late"),
        )
        # Write each trigger's input once. A reopened batch reads the input of all its triggers.
        df = self._arrivals.write(observed_df, trigger_id)
        self._arrivals.release(before=open_id)
        first_day, last_day, late_count = (
            observation.get[name] for name in ("first", "last", "late")
        )
        if late_count:
            self.late.write(df.filter(~is_on_time), trigger_id)
            _log.warning(
                "%d rows came too late and were put in %s", late_count, self.late.folder
            )
        if first_day is None:
            if prior_batches:
                return
            first_day = _SENTINEL_DATE + timedelta(days=1)
            last_day = _SENTINEL_DATE
        batch_id, df = trigger_id, df.filter(is_on_time)
        if prior_batches and first_day <= prior_batches[open_id]:
            trigger_ids = [id_ for id_ in (*triggers, trigger_id) if id_ >= open_id]
            df = self.spark.read.parquet(*map(self._arrivals.path, trigger_ids)).filter(
                is_on_time
            )
            batch_id, (first_day, last_day) = (
                open_id,
                df.agg(F.min(date_col), F.max(date_col)).first(),
            )
            del prior_batches[open_id]
        with storage.temporary_folder(self.spark) as temp_dir:
            self.process(
                DayBatch(batch_id, df, first_day, last_day, prior_batches, temp_dir)
            )
        storage.touch(
            self.spark, f"{self.folder}/_days/{trigger_id:08}_{batch_id}_{last_day}"
        )

    def _processed(self, before: int) -> dict[int, tuple[int, date]]:
        """Map each previous trigger id, in order, to its batch id and that batch's last date."""
        marker_names = storage.list_child_names(self.spark, f"{self.folder}/_days")
        return {
            int(trigger_id): (int(batch_id), date.fromisoformat(last_day))
            for trigger_id, batch_id, last_day in (
                name.split("_") for name in marker_names
            )
            if int(trigger_id) < before
        }
