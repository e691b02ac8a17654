"""Zone retention: move expired daily folders to an archive partitioned by sale month."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from tillroll.sources.archive import MonthlyArchive
from tillroll.sources.storage import temporary_folder
from tillroll.sources.zones import Zone


class UnconfirmedArchiveError(RuntimeError):
    """The archived rows do not match a source folder, so the folder is left in its zone."""


def archive_old_days(
    zone: Zone, archive: MonthlyArchive, run_date: date, retention_days: int = 14
) -> list[date]:
    """Archive folders dated more than ``retention_days`` before ``run_date``; return their dates.

    A folder is removed from the zone only after the archive has been read back and verified: the
    rows must match and, together with the malformed lines (which are also archived), account for
    every line in its files. The job is safe to rerun after an interruption, since archived data is
    not written twice. A folder redelivered after its date was archived stays in the zone, and is
    reported after the other folders have been removed.
    """
    if retention_days < 0:
        raise ValueError("the retention cannot be negative")
    expired_days = zone.days(last=run_date - timedelta(days=retention_days + 1))
    if not expired_days:
        return []
    with temporary_folder(zone.spark) as temp_dir:
        delivery = zone.receive(expired_days, temp_dir)
        tallies = {day: delivery.tally(zone.folder_name(day)) for day in expired_days}
        mismatched_days = {day for day in expired_days if not tallies[day].reconciles}
        days_with_rejects = {
            day for day in expired_days if tallies[day].rejected
        } - mismatched_days
        archive.rejected.write(
            delivery.rejected, sorted(days_with_rejects.difference(archive.days()))
        )
        archive.add(
            delivery.rows, [day for day in expired_days if day not in mismatched_days]
        )
        archived_df = archive.read().filter(col("arrival_date").isin(expired_days))
        mismatched_days |= _find_mismatched_days(
            delivery.rows, archived_df.select(delivery.rows.columns)
        )
        if days_with_rejects:
            archived_rejects = archive.rejected.read(
                sorted(days_with_rejects.intersection(archive.rejected.days()))
            )
            mismatched_days |= _find_mismatched_days(
                delivery.rejected, archived_rejects
            )
    for day in expired_days:
        if day not in mismatched_days:
            zone.retire(day)
    if mismatched_days:
        folders = ", ".join(map(zone.folder, sorted(mismatched_days)))
        raise UnconfirmedArchiveError(
            f"the archive's rows differ from those of {folders}"
        )
    return expired_days


def read_zone_with_archive(zone: Zone, archive: MonthlyArchive) -> DataFrame:
    """Union the zone and its archive, with ``stored_in`` and, for archived rows, ``sale_month``.

    Each row is returned once: a date that an interrupted run left in both is read from the zone.
    """
    days = zone.days()
    zone_df = zone.read(days).withColumn("stored_in", lit("zone"))
    archived_df = archive.read().filter(~col("arrival_date").isin(days))
    return zone_df.unionByName(
        archived_df.withColumn("stored_in", lit("archive")), allowMissingColumns=True
    )


def _find_mismatched_days(source_df: DataFrame, target_df: DataFrame) -> set[date]:
    """Return the days whose row count or checksum differs. Only these aggregates are shuffled."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    checksum = xxhash64(*source_df.columns, *map(isnull, source_df.columns)).cast(
        "decimal(20, 0)"
    )
    signed = source_df.withColumn("_sign", lit(1)).unionByName(
        target_df.withColumn("_sign", lit(-1))
    )
    daily_diffs = signed.groupBy("arrival_date").agg(
        F.sum("_sign").alias("rows"), F.sum(checksum * col("_sign")).alias("checksum")
    )
    mismatches = daily_diffs.filter((col("rows") != 0) | (col("checksum") != 0))
    return {row.arrival_date for row in mismatches.collect()}
