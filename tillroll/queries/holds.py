"""Queries about the hold backlog."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import holds
from tillroll.sources.tables import TableCatalog


def hold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every hold with its start and release dates."""
    tables = TableCatalog(spark, tables_dir)
    return holds.history(tables.sales, tables.opening_hold)


def hold_history_with_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every hold under the repair rules, marked open, released, repaired or replaced."""
    tables = TableCatalog(spark, tables_dir)
    return holds.history_with_repair(tables.sales, tables.opening_hold)


def hold_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the backlog's opening, added, released and closing row counts per day."""
    tables = TableCatalog(spark, tables_dir)
    return holds.daily_balance(tables.sales, tables.opening_hold)


def repair_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare daily valid sale counts and hold ledger sizes with and without repair."""
    tables = TableCatalog(spark, tables_dir)
    return holds.repair_impact(tables.sales, tables.opening_hold)


def hold_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count open holds by reason and age band."""
    tables = TableCatalog(spark, tables_dir)
    return holds.ageing(tables.sales, tables.opening_hold)


def hold_release_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return release counts and time to release by hold reason and week."""
    return holds.release_times(TableCatalog(spark, tables_dir).sales)


def held_value_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the revenue still held in the opening ledger per vendor, to prioritize follow-up."""
    tables = TableCatalog(spark, tables_dir)
    return holds.value_at_stake(
        tables.opening_hold, tables.sales, tables.products, tables.rates
    )


def correction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the fields that corrections fill, change or clear, relative to the opening ledger."""
    tables = TableCatalog(spark, tables_dir)
    return holds.correction_changes(tables.opening_hold, tables.sales)


def repairable_holds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales that never arrived complete but can be repaired by merging partial records."""
    tables = TableCatalog(spark, tables_dir)
    return holds.repairable(tables.opening_hold, tables.sales)
