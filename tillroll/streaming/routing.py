"""Stateless streaming jobs, whose results do not depend on row order or batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.enrichment import build_sales_report
from tillroll.operators.parsing import parse_lines
from tillroll.operators.validation import get_held_sales, filter_valid_sales
from tillroll.schemas import schema_from_text
from tillroll.settings import Settings
from tillroll.streaming.base import AVAILABLE_NOW, Source, StreamJob, Trigger


class DumpRouter(StreamJob):
    """Parses raw dump lines as files arrive and routes each row to the valid or held output."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.valid = self._output("valid")
        self.held = self._output("held")

    def start(
        self, lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        """Start consuming a stream with the columns ``line`` and ``arrival_date``."""
        sales_df = parse_lines(lines_df, schema_from_text(self.settings.landing_schema))
        return self._follow(sales_df, "lines", trigger, self._route)

    def routed(self) -> DataFrame:
        """Return the union of both outputs, with ``status`` and ``hold_reason`` columns."""
        valid_df = self.valid.read().withColumn("status", lit("valid"))
        held_df = self.held.read().withColumn("status", lit("held"))
        return valid_df.unionByName(held_df, allowMissingColumns=True)

    def _route(self, sales_df: DataFrame, batch_id: int) -> None:
        sales_df.persist()
        try:
            self.valid.write(filter_valid_sales(sales_df), batch_id)
            self.held.write(
                get_held_sales(sales_df, self.settings.hold_reasons), batch_id
            )
        finally:
            sales_df.unpersist()


class UsdReporter(StreamJob):
    """Validates and prices incoming sales, converts them to USD and appends them to the report."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._report = self._output("report")

    def start(
        self,
        source: Source,
        products_df: DataFrame,
        vendors_df: DataFrame,
        rates_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> list[StreamingQuery]:
        """Start joining a sales stream with three lookup tables that are static for the run.

        Each micro-batch uses batch joins, so the usual skew detection and handling apply.
        """

        def append_batch(sales_df: DataFrame, batch_id: int) -> None:
            self._report.write(
                build_sales_report(sales_df, products_df, vendors_df, rates_df),
                batch_id,
            )

        return self._follow(source, "report", trigger, append_batch)

    def report(self) -> DataFrame:
        """Return the report rows written so far."""
        return self._report.read()
