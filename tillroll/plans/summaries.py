"""Persisted sketches for querying historical dumps without rescanning them."""

from pyspark.sql import DataFrame

from tillroll.reports.estimates import build_accepted_ids_filter, build_daily_sketches
from tillroll.sources.snapshots import SnapshotTable


def update_daily_sketches(dumps: DataFrame, folder: str) -> DataFrame:
    """Upsert the sketches for each arrival date in ``dumps``, and return all stored sketches.

    ``dumps`` must contain complete days, because reprocessing a day replaces its earlier sketches.
    """
    table = SnapshotTable(dumps.sparkSession, folder)
    sketches = build_daily_sketches(dumps)
    if (existing := table.read()) is not None:
        unchanged = existing.join(
            dumps.select("arrival_date").distinct(), "arrival_date", "anti"
        )
        sketches = sketches.unionByName(unchanged)
    return table.write(sketches)


def store_accepted_ids(dumps: DataFrame, folder: str) -> DataFrame:
    """Store a Bloom filter of the ids of all valid sales in the dumps, and return it."""
    return SnapshotTable(dumps.sparkSession, folder).write(
        build_accepted_ids_filter(dumps)
    )
