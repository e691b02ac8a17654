"""Compact each day's landing files into a few files of roughly equal size.

The work is planned from file sizes. Each output file is written by one task, which copies its share
of the input line by line. Rows are never parsed, materialized or shuffled, and malformed lines are
copied unchanged.

Each day is written separately. A write partitioned by date sorts its rows, and a sort that spills
reorders the lines of a multiline record.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from tillroll.functions.quoting import PIPE_DIALECT
from tillroll.operators.explore import limit_partitions
from tillroll.settings import Settings
from tillroll.sources import records, storage
from tillroll.sources.deliveries import UnaccountedError
from tillroll.sources.formats import LineFormat
from tillroll.sources.layout import Inputs
from tillroll.sources.records import FileQuoteBoundaries
from tillroll.sources.zones import Zone, run_concurrently

# Input splits per output file. Using several keeps a day's output files evenly sized.
_SPLITS_PER_FILE = 16

# Minimum size of an input split.
_MIN_SPLIT_BYTES = 4096

T = TypeVar("T")


def compact_landing(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    max_files: int = 4,
    settings: Settings = Settings(),
) -> DataFrame:
    """Copy the landing zone into at most ``max_files`` files per day; return it with ``file_name``.

    A day with only single-line records can be split at any line, so even one large file is
    distributed evenly. If any line ends inside an open quote, that day's files are bin-packed whole
    and ordered so that no file completes a truncated line from another. A day delivered as gzip
    files, which are not splittable, is written as gzip again.

    Raises:
        UnaccountedError: If a day's copy is missing lines, or parses into different records
            because no safe file order exists. That day is not published.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    if source_root.rstrip("/") == target_root.rstrip("/"):
        raise ValueError("the compacted zone needs a root of its own")
    source, target = (
        Inputs(spark, root, settings) for root in (source_root, target_root)
    )
    zone, days = source.landing, source.landing.days()
    line_stats = _group_by_day(
        zone, records.collect_line_stats(_scan_days(zone, days), PIPE_DIALECT)
    )
    unsplittable_days = {
        day
        for day in days
        if any(stats.irregular for stats in line_stats[day].values())
    }
    boundaries = _group_by_day(
        zone,
        (
            records.collect_quote_boundaries(
                _scan_days(zone, unsplittable_days), PIPE_DIALECT
            )
            if unsplittable_days
            else {}
        ),
    )
    split_zone, unsplit_zone = (
        replace(zone, spark=_session_with_scan_splits(spark, num_splits))
        for num_splits in (_SPLITS_PER_FILE * max_files, 1)
    )

    def compact_day(day: date) -> None:
        if day in unsplittable_days:
            lines, needs_checksum = _read_packed_files(
                unsplit_zone, day, boundaries[day], max_files
            )
        else:
            lines = limit_partitions(_scan_days(split_zone, [day]), max_files)
            needs_checksum = False
        gzipped = line_stats[day] and all(
            name.endswith(".gz") for name in line_stats[day]
        )
        output_format = LineFormat(compression="gzip" if gzipped else "none")
        target_zone = replace(target.raw_landing, format=output_format)
        with target_zone.staged_day(lines.select("line"), day) as staged:
            copied = staged.counts[day]
            expected = sum(stats.lines for stats in line_stats[day].values())
            if copied != expected:
                raise UnaccountedError(
                    f"{zone.folder(day)}: {copied} of {expected} lines arrived"
                )
            if needs_checksum and _digest(zone, staged.folders[day]) != _digest(
                zone, zone.folder(day)
            ):
                raise UnaccountedError(
                    f"{zone.folder(day)}: joined files would continue each other; allow more files"
                )
            staged.publish(day)

    run_concurrently(
        spark, (partial(compact_day, day) for day in days), settings.days_per_pass
    )
    return target.landing.read(days, col("_metadata.file_name").alias("file_name"))


def pack_by_size(
    files: Iterable[storage.DataFile], num_bins: int
) -> list[list[storage.DataFile]]:
    """Bin-pack files greedily, largest first, adding each to the bin with the least total size."""
    heap = [(0, bin_index, []) for bin_index in range(num_bins)]
    for file in sorted(files, key=lambda file: -file.size):
        bin_size, bin_index, bin_files = heap[0]
        bin_files.append(file)
        heapq.heapreplace(heap, (bin_size + file.size, bin_index, bin_files))
    return [bin_files for _, _, bin_files in heap if bin_files]


def _scan_days(zone: Zone, days: Iterable[date]) -> DataFrame:
    return records.scan_lines(zone.spark.read, map(zone.folder, days))


def _group_by_day(
    zone: Zone, stats_by_uri: Mapping[str, T]
) -> Mapping[date, dict[str, T]]:
    """Regroup per-file statistics, keyed by URI, by day and then by file name."""
    day_by_folder = {zone.folder_name(day): day for day in zone.days()}
    grouped = defaultdict(dict)
    for uri, stats in stats_by_uri.items():
        folder, file_name = map(unquote, uri.split("/")[-2:])
        grouped[day_by_folder[folder]][file_name] = stats
    return grouped


def _read_packed_files(
    zone: Zone, day: date, boundaries: Mapping[str, FileQuoteBoundaries], max_files: int
) -> tuple[DataFrame, bool]:
    """Read a day's files unsplit, with one partition per bin.

    Return the lines and whether they need checksum verification, which is the case when a file that
    may close a quote follows one that leaves a quote open.
    """
    boundaries = defaultdict(FileQuoteBoundaries, boundaries)
    bin_dfs = []
    needs_checksum = False
    for files in pack_by_size(
        storage.list_data_files(zone.spark, zone.folder(day)), max_files
    ):
        # A scan orders its files by size, so scan each boundary type separately to control order.
        paths_by_boundary = defaultdict(list)
        for file in files:
            paths_by_boundary[boundaries[file.name]].append(
                f"{zone.folder(day)}/{storage.escape_glob(file.name)}"
            )
        scan_order = sorted(
            paths_by_boundary,
            key=lambda boundary: (not boundary.closes, boundary.opens),
        )
        scans = [
            records.scan_lines(zone.spark.read, paths_by_boundary[boundary])
            for boundary in scan_order
        ]
        bin_dfs.append(limit_partitions(_balanced_union(scans), 1))
        needs_checksum |= (
            len(paths_by_boundary[FileQuoteBoundaries(closes=True, opens=True)]) > 1
        )
    return _balanced_union(bin_dfs), needs_checksum


def _digest(zone: Zone, folder: str) -> tuple:
    """Return the counts and a checksum of the records parsed from a folder."""
    with storage.temporary_folder(zone.spark) as temp_dir:
        delivery = zone.format.receive(zone.spark, [folder], temp_dir)
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
        return delivery.tally(), delivery.rows.agg(checksum).first()[0]


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced tree, preserving partitions and limiting repeated plan analysis."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _session_with_scan_splits(spark: SparkSession, num_splits: int) -> SparkSession:
    """Create a session that splits a scan of any size into about ``num_splits`` even partitions."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    overrides = {
        "spark.sql.files.minPartitionNum": num_splits,
        "spark.sql.files.maxPartitionBytes": 2**62,
        "spark.sql.files.openCostInBytes": _MIN_SPLIT_BYTES,
        # A union would otherwise merge single-partition inputs into one task.
        "spark.sql.unionOutputPartitioning": False,
    }
    for key, value in (*inherited, *overrides.items()):
        session.conf.set(key, value)
    return session
