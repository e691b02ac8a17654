"""Streaming jobs for held sales: ledger maintenance, correction matching and overdue alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from tillroll.operators import replay
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import get_shuffle_partitions
from tillroll.operators.validation import get_held_sales, filter_valid_sales
from tillroll.settings import HoldReasons
from tillroll.sources.storage import materialize
from tillroll.streaming.base import DayBatch, DayOrderedJob


class StreamingHoldLedger(DayOrderedJob):
    """Maintains the hold ledger, repairing and releasing sales as corrections arrive.

    The ledger is bucketed by sale id, and ``buckets`` defaults to the shuffle partition count.
    Each batch reads and rewrites only the buckets containing its sale ids.

    Attributes:
        valid: All valid rows so far, including repaired rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_ledger_df: DataFrame,
        reasons: HoldReasons = HoldReasons(),
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self.reasons = reasons
        self.valid = self._output("valid")
        self._ledgers = self._state(
            "ledger", ("sale_id", buckets or get_shuffle_partitions(spark))
        )
        self._opening = initial_ledger_df.withColumn(
            "held_from", lit(None).cast("date")
        )

    def ledger(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest ledger, including each row's hold start date."""
        stored_df = self._ledgers.read(before_batch)
        return self._opening if stored_df is None else stored_df

    def process(self, batch: DayBatch) -> None:
        def update_ledger(held_df: DataFrame | None) -> DataFrame:
            held_df = self._opening if held_df is None else held_df
            hold_periods = replay.spells_with_repair(
                batch.rows, held_df, self.reasons, batch.scratch
            )
            self.valid.write(
                replay.get_accepted_sales(batch.rows, hold_periods), batch.id
            )
            return replay.get_final_ledger(hold_periods)

        self._ledgers.update(batch.rows, update_ledger, batch.id)


class CorrectionMatcher(DayOrderedJob):
    """Joins each held row to every valid row with the same sale id in the next ``days`` days.

    A correction always arrives after its hold, so only holds need to be kept in state.

    Attributes:
        pairs: All hold and correction pairs matched so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = 7,
        reasons: HoldReasons = HoldReasons(),
    ):
        super().__init__(spark, folder)
        self.days = days
        self.reasons = reasons
        self.pairs = self._output("pairs")
        self._holds = self._output("holds")

    def process(self, batch: DayBatch) -> None:
        new_holds_df = get_held_sales(batch.rows, self.reasons).filter(
            col("sale_id").isNotNull()
        )
        self._holds.write(
            new_holds_df.select(
                "sale_id",
                col("arrival_date").alias("held_on"),
                "hold_reason",
                col("product_id").alias("held_product"),
            ),
            batch.id,
        )
        # Include the date in the join key so that rows outside the window are never compared.
        window_dates = sequence(date_add("held_on", 1), date_add("held_on", self.days))
        hold_dates_df = (
            self._holds.read([*batch.batches_within(self.days), batch.id])
            .withColumn("arrival_date", explode(window_dates))
            .filter(col("arrival_date").between(batch.first_day, batch.last_day))
        )
        # Materialize so that Spark bases its broadcast decision on the size after the explode.
        hold_dates_df = materialize(hold_dates_df, batch.scratch)
        pairs_df = lookup_join(
            filter_valid_sales(batch.rows), hold_dates_df, ["sale_id", "arrival_date"]
        ).select(
            "sale_id",
            "held_on",
            col("arrival_date").alias("corrected_on"),
            "hold_reason",
            "quantity_sold",
            "vendor_id",
            (~col("product_id").eqNullSafe(col("held_product"))).alias(
                "product_changed"
            ),
        )
        self.pairs.write(pairs_df, batch.id)


class OverdueAlerter(DayOrderedJob):
    """Emits one alert for each held row that is not corrected by its due date.

    A hold becomes overdue once a dump dated after its due date has arrived.

    Attributes:
        alerts: All alerts emitted so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = 7,
        reasons: HoldReasons = HoldReasons(),
    ):
        super().__init__(spark, folder)
        self.days = days
        self.reasons = reasons
        self.alerts = self._output("alerts")
        self._waiting = self._state("waiting")

    def process(self, batch: DayBatch) -> None:
        holds_df = get_held_sales(batch.rows, self.reasons).select(
            "sale_id",
            "vendor_id",
            "hold_reason",
            col("arrival_date").alias("held_on"),
            date_add("arrival_date", self.days).alias("due_on"),
        )
        if (pending_df := self._waiting.read(batch.id)) is not None:
            holds_df = holds_df.unionByName(pending_df)
        uncorrected_df = (
            replay.with_first_correction(
                holds_df, batch.rows, "held_on", "corrected_on"
            )
            .filter(
                col("corrected_on").isNull() | (col("corrected_on") > col("due_on"))
            )
            .drop("corrected_on")
        )
        is_overdue = col("due_on") < batch.last_day
        uncorrected_df = materialize(uncorrected_df, batch.scratch)
        self.alerts.write(uncorrected_df.filter(is_overdue), batch.id)
        self._waiting.write(uncorrected_df.filter(~is_overdue), batch.id)
