"""Deduplication of unchanged resends in the stream of valid sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, datediff, lag, lit

from tillroll.operators.validation import filter_valid_sales
from tillroll.streaming.base import DayBatch, DayOrderedJob


class ResendDeduplicator(DayOrderedJob):
    """Drops valid sales that duplicate one from the same day or the previous ``days`` days.

    Unlike Spark's built-in streaming deduplication, the window slides: a dropped duplicate still
    suppresses later ones. Sales with a null id are always kept.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self.days = days
        self._seen = self._output("seen")

    def passed(self) -> DataFrame:
        """Return the deduplicated rows written so far."""
        return self._seen.read().filter("passed").drop("passed")

    def process(self, batch: DayBatch) -> None:
        """Append each distinct sale and date with a ``passed`` flag, as both output and state."""
        valid_df = filter_valid_sales(batch.rows)
        has_sale_id = col("sale_id").isNotNull()
        combined_df = valid_df
        if recent_batch_ids := batch.batches_within(self.days):
            window_start = batch.first_day - timedelta(days=self.days)
            history_df = self._seen.read(recent_batch_ids).filter(
                col("arrival_date") >= window_start
            )
            combined_df = valid_df.unionByName(history_df.drop("passed"))
        # After distinct(), each group of duplicates has at most one row per day.
        dedup_cols = [name for name in valid_df.columns if name != "arrival_date"]
        last_seen = lag("arrival_date").over(
            Window.partitionBy(*dedup_cols).orderBy("arrival_date")
        )
        is_new = coalesce(datediff("arrival_date", last_seen) > self.days, lit(True))
        flagged_df = (
            combined_df.filter(has_sale_id)
            .distinct()
            .withColumn("passed", is_new)
            .filter(col("arrival_date") >= batch.first_day)
        )
        null_id_df = valid_df.filter(~has_sale_id).withColumn("passed", lit(True))
        self._seen.write(flagged_df.unionByName(null_id_df), batch.id)
