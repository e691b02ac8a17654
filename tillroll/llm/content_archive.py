"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by SHA-256 digest. Each record's raw headers are stored in a
separate table with that digest. Joining the tables reconstructs the records byte for byte, and
headers can be queried without reading any payloads.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from tillroll.llm.steps import passing_steps, materialize_table
from tillroll.operators.joins import skew_safe_join
from tillroll.sources.storage import SUCCESS_MARKER, exists, touch

# Payloads are written once and retained long term, so a high compression level is worth the cost.
_PAYLOAD_COMPRESSION_LEVEL = 7


@dataclass(frozen=True)
class ContentArchive:
    """A directory containing the Parquet tables ``heads`` and ``payloads``."""

    spark: SparkSession
    folder: str

    def write(self, records: DataFrame) -> None:
        """Write the ``head`` and ``payload`` columns to a directory that must not already exist.

        Payloads are deduplicated by their bytes, and the success marker is written only if there
        are no digest collisions. Null payloads are stored as empty. Duplicate records are
        preserved, and all other columns are dropped.
        """
        if exists(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        payload = coalesce("payload", lit(b""))
        with passing_steps(self.spark) as materialize:
            records = materialize(
                records.select(
                    "head", _digest(payload).alias("digest"), payload.alias("payload")
                )
            )
            materialize_table(records.select("head", "digest"), f"{self.folder}/heads")
            distinct_payloads = records.select("digest", "payload").distinct()
            payloads = materialize_table(
                distinct_payloads, f"{self.folder}/payloads", _PAYLOAD_COMPRESSION_LEVEL
            )
        if not payloads.groupBy("digest").count().filter(col("count") > 1).isEmpty():
            raise ValueError("different payloads have the same digest")
        touch(self.spark, f"{self.folder}/{SUCCESS_MARKER}")

    @property
    def heads(self) -> DataFrame:
        """One row per record, with its ``head`` and payload ``digest``."""
        return self._table("heads", "head binary, digest binary")

    @property
    def payloads(self) -> DataFrame:
        """One row per distinct ``payload``, keyed by ``digest``."""
        return self._table("payloads", "digest binary, payload binary")

    def records(self) -> DataFrame:
        """Reconstruct the original records. A missing or corrupt payload fails the job."""
        error_message = concat(
            lit("the archive has lost or altered the payload "), F.hex("digest")
        )
        verified_payload = when(
            _digest(col("payload")) == col("digest"), col("payload")
        )
        return skew_safe_join(self.heads, self.payloads, "digest", "left").select(
            "head",
            verified_payload.otherwise(raise_error(error_message)).alias("payload"),
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/{SUCCESS_MARKER}"):
            raise FileNotFoundError(f"{self.folder} is not a finished archive")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))
