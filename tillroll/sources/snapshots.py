"""A versioned Parquet table in which each write creates a new numbered snapshot."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillroll.sources import storage
from tillroll.sources.manifests import Manifest
from tillroll.sources.tasks import tasks_sized_for

_VERSION_PREFIX = "version-"

# Marker file prefix, followed by the bucket count. The file lists data files shared with earlier versions.
_BUCKETS_MARKER = "_buckets-"

# Extracts the bucket ID that Spark embeds in a file name.
_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.[^/]*$")


class SnapshotTable:
    """A single-writer table stored as ``<folder>/version-N`` snapshots.

    A version is committed only once it has Spark's success marker, so a failed write leaves the
    table unchanged.

    Args:
        keep: Number of committed versions to retain. Older versions are deleted if this instance
            wrote them; those from earlier runs are listed by ``expired``. Defaults to keeping all.
        bucket_by: Bucket column and bucket count. A join on that column then shuffles only the
            other side, and ``update`` rewrites only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keep: int | None = None,
        bucket_by: tuple[str, int] | None = None,
    ):
        if keep is not None and keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark = spark
        self.folder = folder
        self.keep = keep
        self.bucket_by = bucket_by
        self._own = storage.TempFolderRegistry(spark)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [version for version in self._started() if self._is_complete(version)]

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the latest below ``before``. Return None if there is none."""
        version = self._newest(before)
        return None if version is None else self._read(version)

    def manifest(self, version: int | None = None) -> Manifest | None:
        """Return the manifest of a version (the latest by default), or None if it has none."""
        version = self._newest() if version is None else version
        return (
            None if version is None else Manifest.read(self.spark, self.path(version))
        )

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version (the next by default) and return the stored data."""
        path = self._claim(version)
        if self.bucket_by:
            return self._write_buckets(df, path, [])
        df.write.mode("overwrite").parquet(path)
        return self._written(df, path)

    def update(
        self,
        keys_df: DataFrame,
        merge: Callable[[DataFrame | None], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Write a new version, rewriting only the buckets that the given keys hash to.

        ``merge`` receives the existing rows of those buckets, or None if there is no version yet,
        and returns their new rows. Files in all other buckets are neither read nor copied.
        """
        (bucket_column, num_buckets), base_version = self.bucket_by, self._newest(
            version
        )
        if base_version is None or self._stored_buckets(base_version) != num_buckets:
            return self.write(merge(self.read(version)), version)
        bucket_ids_df = keys_df.select(
            pmod(F.hash(bucket_column), lit(num_buckets))
        ).distinct()
        affected_buckets = {bucket_id for (bucket_id,) in bucket_ids_df.collect()}
        base_files = (
            f"{_format_version_name(base_version)}/{f.name}"
            for f in storage.list_data_files(self.spark, self.path(base_version))
        )
        files = [*base_files, *self._shared_files(base_version)]
        shared = [
            file
            for file in files
            if int(_BUCKET_ID_PATTERN.search(file)[1]) not in affected_buckets
        ]
        existing_df = self._read(base_version)
        if shared:
            affected_paths = [
                f"{self.folder}/{file}" for file in set(files).difference(shared)
            ]
            existing_df = self.spark.read.schema(existing_df.schema).parquet(
                *affected_paths
            )
        return self._write_buckets(merge(existing_df), self._claim(version), shared)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[Callable[[Manifest], DataFrame]]:
        """Write ``df`` to a staging folder and yield a function to publish it as the next version."""
        with storage.temporary_folder(self.spark, self.folder) as staging_folder:
            with tasks_sized_for(df):
                df.write.option(storage.MARK_SUCCESS_KEY, "false").parquet(
                    f"{staging_folder}/rows"
                )

            def publish(manifest: Manifest) -> DataFrame:
                manifest.write(self.spark, f"{staging_folder}/rows")
                storage.move(
                    self.spark, f"{staging_folder}/rows", path := self._claim(None)
                )
                storage.touch(self.spark, f"{path}/{storage.SUCCESS_MARKER}")
                return self._written(df, path)

            yield publish

    def expired(self) -> list[str]:
        """Return the folders of old versions that no retained version references."""
        retained_versions = self.versions()[-self.keep :] if self.keep else []
        return self._unneeded(retained_versions[0]) if retained_versions else []

    def release(self, before: int) -> None:
        """Delete this instance's versions below ``before``, unless a retained one references them."""
        for expired_path in self._unneeded(before):
            self._own.release(expired_path)

    def path(self, version: int) -> str:
        """Return the folder path of a version."""
        return f"{self.folder}/{_format_version_name(version)}"

    def _unneeded(self, before: int) -> list[str]:
        all_versions = self._started()
        retained_versions = (
            version
            for version in all_versions
            if version >= before and self._is_complete(version)
        )
        referenced_folders = {
            file.split("/")[0]
            for version in retained_versions
            for file in self._shared_files(version)
        }
        return [
            self.path(v)
            for v in all_versions
            if v < before and _format_version_name(v) not in referenced_folders
        ]

    def _claim(self, version: int | None) -> str:
        path = self.path(
            max(self._started(), default=-1) + 1 if version is None else version
        )
        self._own.claim(path)
        return path

    def _written(self, df: DataFrame, *paths: str) -> DataFrame:
        for expired_path in self.expired():
            self._own.release(expired_path)
        return self.spark.read.schema(df.schema).parquet(*paths)

    def _write_buckets(
        self, df: DataFrame, path: str, shared: Sequence[str]
    ) -> DataFrame:
        """Write bucketed files through a temporary table, since bucketing requires the catalog."""
        (bucket_column, num_buckets), table_name = (
            self.bucket_by,
            f"snapshot_{uuid.uuid4().hex}",
        )
        # Unlike a repartition, a rebalance lets several tasks write the bucket of a hot key.
        writer = df.hint("rebalance", num_buckets, bucket_column).write.bucketBy(
            num_buckets, bucket_column
        )
        writer = writer.sortBy(bucket_column).option(storage.MARK_SUCCESS_KEY, "false")
        writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
        self.spark.sql(f"DROP TABLE {table_name}")
        if shared or storage.list_data_files(self.spark, path):
            storage.write_text(
                self.spark, f"{path}/{_BUCKETS_MARKER}{num_buckets}", "\n".join(shared)
            )
            storage.touch(self.spark, f"{path}/{storage.SUCCESS_MARKER}")
        else:
            # Empty buckets produce no files, so write an empty file to preserve the schema.
            df.limit(0).write.mode("append").parquet(path)
        return self._written(df, path, *(f"{self.folder}/{file}" for file in shared))

    def _read(self, version: int) -> DataFrame:
        path = self.path(version)
        shared = self._shared_files(version)
        df = self.spark.read.parquet(
            path, *(f"{self.folder}/{file}" for file in shared)
        )
        if (
            shared
            or not self.bucket_by
            or not (num_buckets := self._stored_buckets(version))
        ):
            return df
        table_name = f"snapshot_{uuid.uuid4().hex}"
        location = path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.bucket_by[0]}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return df

    def _stored_buckets(self, version: int) -> int | None:
        names = storage.list_child_names(self.spark, self.path(version))
        markers = (name for name in names if name.startswith(_BUCKETS_MARKER))
        return next(
            (int(marker.removeprefix(_BUCKETS_MARKER)) for marker in markers), None
        )

    def _shared_files(self, version: int) -> list[str]:
        marker_path = (
            f"{self.path(version)}/{_BUCKETS_MARKER}{self._stored_buckets(version)}"
        )
        return (storage.read_text(self.spark, marker_path) or "").split()

    def _newest(self, before: int | None = None) -> int | None:
        candidates = (
            v for v in reversed(self._started()) if before is None or v < before
        )
        return next(filter(self._is_complete, candidates), None)

    def _started(self) -> list[int]:
        names = storage.list_child_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _is_complete(self, version: int) -> bool:
        return storage.exists(
            self.spark, f"{self.path(version)}/{storage.SUCCESS_MARKER}"
        )


def _format_version_name(version: int) -> str:
    return f"{_VERSION_PREFIX}{version:08}"
