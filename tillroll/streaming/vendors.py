"""Streaming upserts into the vendor table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.merging import current_vendors
from tillroll.streaming.base import AVAILABLE_NOW, Source, StreamJob, Trigger


class VendorListUpserter(StreamJob):
    """Upserts records into the vendor table. An older update never overwrites a newer row."""

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self._initial = initial
        self._versions = self._state("vendors")

    def start(
        self, source: Source, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start consuming full vendor records, which may arrive out of order."""
        return self._follow(source, "updates", trigger, self.merge)

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch and write the resulting snapshot. This operation is idempotent."""
        self._versions.write(
            current_vendors(self.vendors(batch_id), updates_df), batch_id
        )

    def vendors(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest snapshot, with one row per vendor."""
        stored_df = self._versions.read(before_batch)
        if stored_df is None:
            return current_vendors(self._initial, self._initial.limit(0))
        return stored_df
