"""File formats with an explicit schema: pipe-delimited text and Parquet."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, substring_index
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tillroll.functions.dates import format_timestamp
from tillroll.operators.sizing import source_bytes
from tillroll.schemas import REJECTED_SCHEMA_TEXT
from tillroll.sources.deliveries import ParsedDelivery
from tillroll.sources.storage import PARQUET_CODEC

# Passed as the CSV reader's ``nullValue``, so that a quoted empty field is not read as null.
_NULL_SENTINEL = "\0null\0"

# By default Spark's writer trims surrounding spaces and quotes a first field starting with "#".
_WRITE_OPTIONS = {
    "sep": "|",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "comment": "\0",
}

# Level 4 compresses nearly as well as the default level, in half the time.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# With ``auto`` compression, output is uncompressed when its source data is smaller than this.
_PLAIN_BYTES = 2**20


@dataclass(frozen=True)
class FileFormat(ABC):
    """Base class for file formats with an explicit schema. DataFrame column names are lowercase."""

    schema: StructType

    def read(
        self, spark: SparkSession, folders: str | Sequence[str], *extra: Column
    ) -> DataFrame:
        """Read one or more folders. ``extra`` columns may reference the file's ``_metadata``."""
        paths = [folders] if isinstance(folders, str) else list(folders)
        raw_df = self._configure(spark.read).load(paths)
        return raw_df.select(*map(self._decoded, self.schema), *extra)

    def receive(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        scratch: str | None,
        *extra: Column,
    ) -> ParsedDelivery:
        """Return rows, malformed lines and counts. Files written by this library yield only rows."""
        df = self.read(spark, folders, *extra)
        rejected_df = ParquetFormat(StructType.fromDDL(REJECTED_SCHEMA_TEXT)).read(
            spark, [], *extra
        )
        return ParsedDelivery(df, rejected_df, {})

    def stream(self, spark: SparkSession, pattern: str, *extra: Column) -> DataFrame:
        """Stream the files arriving in the folders that match a glob pattern."""
        raw_df = self._configure(spark.readStream).load(pattern)
        return raw_df.select(*map(self._decoded, self.schema), *extra)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        return self.read(spark, [])

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite a folder with the DataFrame, even if it is empty."""
        self.writer(df).mode("overwrite").save(folder)

    @abstractmethod
    def writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        """Return a writer for the schema's columns, partitioned by the given additional columns."""

    @abstractmethod
    def _configure(self, reader: DataFrameReader | DataStreamReader):
        """Apply this format's schema and options to a batch or streaming reader."""

    def _decoded(self, column: StructField) -> Column:
        return col(column.name).alias(column.name.lower())


@dataclass(frozen=True)
class ParquetFormat(FileFormat):
    """Parquet files, for zones that no external consumer needs as text."""

    def writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        typed_cols = [
            col(f.name.lower()).cast(f.dataType).alias(f.name) for f in self.schema
        ]
        writer = df.select(*typed_cols, *partition_by).write.format("parquet")
        return writer.option("compression", PARQUET_CODEC).partitionBy(*partition_by)

    def _configure(self, reader):
        return reader.format("parquet").schema(self.schema)


@dataclass(frozen=True)
class LineFormat(FileFormat):
    """Raw text files, with one unparsed line per row in a ``line`` column."""

    schema: StructType = field(
        default_factory=lambda: StructType().add("line", StringType())
    )
    compression: str = "none"

    def writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        writer = df.select("line", *partition_by).write.format("text")
        return writer.options(
            **_get_compression_options(self.compression, df)
        ).partitionBy(*partition_by)

    def _configure(self, reader):
        return reader.format("text").schema(self.schema)


@dataclass(frozen=True)
class DelimitedFormat(FileFormat):
    """Pipe-delimited UTF-8 text that round-trips losslessly.

    The reader assumes well-formed quoting. Use ``feeds.FeedFormat`` for external files.

    Attributes:
        header: Whether every file starts with a header row.
        utc_offset: The offset appended to timestamps on write. On read, any offset is ignored and
            the wall-clock time is kept.
        file_records: The maximum number of records per file, since files are not splittable.
        compression: ``gzip``, ``none``, or ``auto`` to use gzip unless the write is small. Both
            compressed and uncompressed files can be read regardless of this setting.
    """

    header: bool = True
    utc_offset: str = "Z"
    file_records: int = 1_000_000
    compression: str = "none"

    def writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        encoded_df = df.select(*map(self._encoded, self.schema), *partition_by)
        writer = encoded_df.write.format("csv").options(
            header=self.header, **_WRITE_OPTIONS
        )
        writer = writer.options(**_get_compression_options(self.compression, df))
        return writer.option("maxRecordsPerFile", self.file_records).partitionBy(
            *partition_by
        )

    def _configure(self, reader):
        read_schema = StructType(
            [
                StructField(f.name, StringType()) if _is_timestamp(f) else f
                for f in self.schema
            ]
        )
        read_options = {"multiLine": True, "nullValue": _NULL_SENTINEL}
        return (
            reader.format("csv")
            .schema(read_schema)
            .options(sep="|", header=self.header, **read_options)
        )

    def _decoded(self, column: StructField) -> Column:
        return self._converted(col(column.name), column).alias(column.name.lower())

    def _converted(self, raw_value: Column, column: StructField) -> Column:
        if _is_timestamp(column):
            # The cast ignores any offset, but is twice as fast when the offset is stripped first.
            raw_value = substring_index(raw_value, self.utc_offset, 1)
        return raw_value.try_cast(column.dataType)

    def _encoded(self, column: StructField) -> Column:
        value = col(column.name.lower()).cast(column.dataType)
        encoded = (
            format_timestamp(value, self.utc_offset) if _is_timestamp(column) else value
        )
        return encoded.alias(column.name)


def _get_compression_options(compression: str, df: DataFrame) -> dict[str, str]:
    if compression == "auto":
        return _GZIP_OPTIONS if source_bytes(df) >= _PLAIN_BYTES else {}
    return _GZIP_OPTIONS if compression == "gzip" else {}


def _is_timestamp(column: StructField) -> bool:
    return isinstance(column.dataType, TimestampNTZType)
