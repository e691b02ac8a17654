"""A Parquet archive of sales, partitioned by sale month and arrival date."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit
from pyspark.sql.types import StructField, StructType

from tillroll.schemas import REJECTED_SCHEMA_TEXT
from tillroll.sources import storage
from tillroll.sources.formats import ParquetFormat
from tillroll.sources.tasks import small_tasks
from tillroll.sources.zones import REPLACED_FOLDER, Zone

UNKNOWN_MONTH = "unknown"
_MONTH, _DAY = "sale_month=", "arrival_date="
_MARKERS_FOLDER = "_days"


@dataclass(frozen=True)
class MonthlyArchive:
    """A single-writer archive stored as ``<folder>/sale_month=yyyy-MM/arrival_date=yyyy-MM-dd``.

    A run date can span several month partitions, so it is committed only once it has a marker in
    ``_days``. Partial output from an interrupted run is never read. Rows with a null ``sale_date``
    go to the ``unknown`` month partition.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def rejected(self) -> Zone:
        """The zone of malformed lines, for archived dates that had any. They have no sale month."""
        file_format = ParquetFormat(StructType.fromDDL(REJECTED_SCHEMA_TEXT))
        return Zone(
            self.spark, f"{self.folder}/_rejected", "RejectedLines", file_format
        )

    def days(self) -> list[date]:
        """Return the run dates that have a commit marker."""
        names = storage.list_child_names(self.spark, f"{self.folder}/{_MARKERS_FOLDER}")
        return [date.fromisoformat(name) for name in names]

    def months(self) -> list[str]:
        """Return the sale months that have a partition."""
        return self._months_in(self.folder)

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read committed rows with ``sale_month`` and ``arrival_date``, optionally for some months.

        Partitions of other months are pruned before file listing.
        """
        selected_months = [
            month for month in self.months() if months is None or month in months
        ]
        fields = [
            StructField(field.name.lower(), field.dataType) for field in self.schema
        ]
        read_schema = (
            StructType(fields).add("sale_month", "string").add("arrival_date", "date")
        )
        reader = self.spark.read.format("parquet").schema(read_schema)
        if selected_months:
            reader = reader.option("basePath", self.folder)
        df = reader.load(
            [f"{self.folder}/{_MONTH}{month}" for month in selected_months]
        )
        return df.filter(col("arrival_date").isin(self.days()))

    def add(self, df: DataFrame, run_dates: Sequence[date]) -> None:
        """Append rows for the given run dates without a shuffle, skipping dates already archived."""
        new_dates = sorted(set(run_dates).difference(self.days()))
        if not new_dates:
            return
        month = date_format(col("sale_date").cast("date"), "yyyy-MM")
        df = df.filter(col("arrival_date").isin(new_dates)).withColumn(
            "sale_month", coalesce(month, lit(UNKNOWN_MONTH))
        )
        with storage.temporary_folder(self.spark, self.folder) as staging:
            with small_tasks(df.sparkSession):
                df.write.partitionBy("sale_month", "arrival_date").parquet(
                    f"{staging}/rows"
                )
            replaced_path = f"{self.folder}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
            self._move_days(self.folder, replaced_path, new_dates)
            self._move_days(f"{staging}/rows", self.folder, new_dates)
        for run_date in new_dates:
            storage.touch(
                self.spark, f"{self.folder}/{_MARKERS_FOLDER}/{run_date.isoformat()}"
            )

    def _move_days(self, source: str, target: str, run_dates: Sequence[date]) -> None:
        date_partitions = {f"{_DAY}{run_date.isoformat()}" for run_date in run_dates}
        for month in self._months_in(source):
            names = storage.list_child_names(self.spark, f"{source}/{_MONTH}{month}")
            for name in date_partitions.intersection(names):
                partition = f"{_MONTH}{month}/{name}"
                storage.move(
                    self.spark, f"{source}/{partition}", f"{target}/{partition}"
                )

    def _months_in(self, folder: str) -> list[str]:
        names = storage.list_child_names(self.spark, folder)
        return [name.removeprefix(_MONTH) for name in names if name.startswith(_MONTH)]
