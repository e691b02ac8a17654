"""Streaming aggregation of sales totals by vendor and sale date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import arrival_lag_days, sale_day
from tillroll.operators.validation import filter_valid_sales
from tillroll.streaming.base import AVAILABLE_NOW, Source, StreamJob, Trigger

# Large enough to keep bucket collisions rare across a few years of dates.
_DAY_BUCKETS = 2048


class VendorTotals(StreamJob):
    """Aggregates valid sales and units by vendor and day, accepting sales up to ``late_days`` late.

    Lateness is measured against each row's own arrival date. Sales that are too late, future-dated
    or undated are quarantined. Totals are bucketed by sale date, and each batch rewrites only the
    affected buckets. There is no watermark, so dumps can arrive out of order or after a long
    delay without data loss.
    """

    def __init__(self, spark: SparkSession, folder: str, late_days: int = 7):
        super().__init__(spark, folder)
        self.late_days = late_days
        self._totals = self._state("daily_totals", ("sale_day", _DAY_BUCKETS))
        self._set_aside = self._output("set_aside")

    def start(
        self, source: Source, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start consuming a sales stream that has an ``arrival_date`` column."""
        return self._follow(source, "totals", trigger, self._add)

    def totals(self) -> DataFrame:
        """Return the current totals."""
        if (stored_df := self._totals.read()) is None:
            raise FileNotFoundError(f"no batch has been added to {self._totals.folder}")
        return stored_df

    def set_aside(self) -> DataFrame:
        """Return the valid sales that were quarantined and excluded from the totals."""
        return self._set_aside.read()

    def _add(self, sales_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_sales(sales_df)
        is_on_time = coalesce(arrival_lag_days().between(0, self.late_days), lit(False))
        valid_df.persist()
        try:
            self._set_aside.write(valid_df.filter(~is_on_time), batch_id)
            grouped = valid_df.filter(is_on_time).groupBy(
                "vendor_id", sale_day().alias("sale_day")
            )
            delta_df = grouped.agg(
                count("*").alias("row_count"), F.sum("quantity_sold").alias("units")
            )
            self._totals.update(
                delta_df, lambda stored_df: _merge_totals(delta_df, stored_df), batch_id
            )
        finally:
            valid_df.unpersist()


def _merge_totals(delta_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    if stored_df is None:
        return delta_df
    grouped = delta_df.unionByName(stored_df).groupBy("vendor_id", "sale_day")
    return grouped.agg(
        F.sum("row_count").alias("row_count"), F.sum("units").alias("units")
    )
