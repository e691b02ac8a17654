"""Paths and file formats of the feeds and zones under the input and output roots."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from tillroll import schemas
from tillroll.settings import Settings
from tillroll.sources.feeds import Feed, FeedFormat
from tillroll.sources.formats import DelimitedFormat, LineFormat, ParquetFormat
from tillroll.sources.snapshots import SnapshotTable
from tillroll.sources.zones import Zone

LIST_NAMES = PRODUCT_LIST, VENDOR_LIST, USD_RATES = (
    "product_list",
    "vendor_list",
    "usd_rates",
)


class Inputs:
    """External inputs: daily sales dumps and the product, vendor and rate reference lists."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()):
        def build_format(schema: StructType, header: bool) -> FeedFormat:
            return FeedFormat(
                schema,
                header,
                settings.utc_offset,
                verbatim=settings.verbatim_inputs,
                max_record_lines=settings.max_record_lines,
            )

        def build_feed(name: str, ddl: str, header: bool) -> Feed:
            file_format = build_format(StructType.fromDDL(ddl), header)
            return Feed(
                spark, f"{root}/{name}", file_format, settings.max_damaged_share
            )

        root = root.rstrip("/")
        sales_schema = schemas.schema_from_text(settings.landing_schema)
        # The folder names below must match where upstream systems deliver the feeds.
        landing_format = replace(
            build_format(sales_schema, False), compression=settings.text_compression
        )
        self.landing = Zone(spark, f"{root}/Sales_Landing", "SalesDump", landing_format)
        self.raw_landing = replace(self.landing, format=LineFormat())
        self.products = build_feed("Products", schemas.PRODUCTS_SCHEMA, True)
        self.vendors = build_feed("Vendors", schemas.VENDORS_SCHEMA, False)
        self.rates = build_feed("USD_Rates", schemas.RATES_SCHEMA_TEXT, False)
        self.lists = dict(zip(LIST_NAMES, (self.products, self.vendors, self.rates)))
        # Optional feeds, each in the same format as its reference list.
        self.product_updates = replace(self.products, folder=f"{root}/Product_Updates")
        self.vendor_updates = replace(self.vendors, folder=f"{root}/Vendor_Updates")
        self.rate_history = replace(self.rates, folder=f"{root}/Rate_History")


class OutputDatasets:
    """Outputs of the daily jobs: the four zones, the report, and accepted and rejected input."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()):
        def build_zone(parent: str, name: str, schema: StructType) -> Zone:
            text_format = DelimitedFormat(
                schema,
                utc_offset=settings.utc_offset,
                file_records=settings.file_records,
                compression=settings.text_compression,
            )
            file_format = (
                text_format if settings.zone_format == "text" else ParquetFormat(schema)
            )
            return Zone(spark, f"{root}/{parent}", name, file_format)

        root = root.rstrip("/")
        sales_schema = schemas.schema_from_text(settings.landing_schema)
        hold_schema = StructType(list(sales_schema.fields)).add(
            "Hold_Reason", StringType()
        )
        from_ddl = StructType.fromDDL
        # Downstream consumers depend on these folder names.
        self.valid = build_zone("Valid", "ValidData", sales_schema)
        self.hold = build_zone("Hold", "HoldData", hold_schema)
        self.priced = build_zone(
            "Enriched/SaleAmountEnrichment",
            "SaleAmountEnriched",
            from_ddl(schemas.PRICED_SCHEMA_TEXT),
        )
        self.usd = build_zone(
            "Enriched/Vendor_USD_Enriched", "Vendor_USD_Enriched", from_ddl(schemas.USD)
        )
        self.report = Zone(
            spark,
            f"{root}/Report",
            "Report",
            ParquetFormat(from_ddl(schemas.REPORT_SCHEMA_TEXT)),
        )
        self.rejected = build_zone(
            "Rejected", "RejectedLines", from_ddl(schemas.REJECTED_SCHEMA_TEXT)
        )
        # Outputs of dump screening, which does not use the hold ledger.
        self.screened = {
            "valid": build_zone("Screened/Valid", "ValidData", sales_schema),
            "held": build_zone("Screened/Held", "HeldData", hold_schema),
            "rejected": build_zone(
                "Screened/Rejected",
                "RejectedLines",
                from_ddl(schemas.REJECTED_SCHEMA_TEXT),
            ),
        }
        self.accepted_lists, self.rejected_list_lines = (
            {
                name: SnapshotTable(spark, f"{root}/Lists/{name}/{status}")
                for name in LIST_NAMES
            }
            for status in ("accepted", "rejected")
        )
