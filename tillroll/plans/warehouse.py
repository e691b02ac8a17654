"""Expose feeds and zones for analysis, as named DataFrames for SQL or as Parquet tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.refine import previous_ledger
from tillroll.settings import Settings
from tillroll.sources.layout import Inputs, OutputDatasets
from tillroll.sources.tables import TableCatalog


def load_zone_tables(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    start_date: date,
    end_date: date,
    settings: Settings = Settings(),
    sql_text: str | None = None,
) -> dict[str, DataFrame]:
    """Load the reference lists and a date range of each zone, for ``explore.run_statements``.

    Opening externally delivered files requires a scan. If ``sql_text`` is given, tables whose names
    do not appear in it are skipped.
    """
    inputs = Inputs(spark, input_root, settings)
    outputs = OutputDatasets(spark, output_root, settings)
    zones = {
        "landing": inputs.landing,
        "valid": outputs.valid,
        "hold": outputs.hold,
        "priced": outputs.priced,
        "usd": outputs.usd,
        "rejected": outputs.rejected,
    }
    reference_feeds = {
        "products": inputs.products,
        "vendors": inputs.vendors,
        "rates": inputs.rates,
    }
    readers = {
        name: partial(zone.read, zone.days(start_date, end_date))
        for name, zone in zones.items()
    }
    readers |= {name: feed.read_if_present for name, feed in reference_feeds.items()}
    return {
        name: read()
        for name, read in readers.items()
        if name in (sql_text or name).lower()
    }


def export_tables(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    tables_dir: str,
    start_date: date,
    end_date: date,
    settings: Settings = Settings(),
) -> TableCatalog:
    """Export a date range's dumps, its opening hold ledger, and the reference lists and updates.

    The text files are parsed once and written as Parquet, so later queries benefit from column
    pruning and from partition pruning on arrival date.
    """
    inputs = Inputs(spark, input_root, settings)
    catalog = TableCatalog(spark, tables_dir)
    days = inputs.landing.days(start_date, end_date)
    partitioned_tables = {
        "sales_landing": inputs.landing,
        "landing_lines": inputs.raw_landing,
    }
    for name, zone in partitioned_tables.items():
        zone.read(days).write.parquet(
            catalog.path(name), "overwrite", partitionBy="arrival_date"
        )
    unpartitioned_tables = {
        "opening_hold": previous_ledger(
            OutputDatasets(spark, output_root, settings), start_date
        ),
        "product_list": inputs.products.read(),
        "vendor_list": inputs.vendors.read(),
        "usd_rates": inputs.rates.read(),
        "product_updates": inputs.product_updates.read_if_present(),
        "vendor_updates": inputs.vendor_updates.read_if_present(),
        "rate_history": inputs.rate_history.read_if_present(),
    }
    for name, df in unpartitioned_tables.items():
        df.write.parquet(catalog.path(name), "overwrite")
    return catalog
