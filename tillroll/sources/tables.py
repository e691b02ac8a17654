"""Catalog of the input tables for reports and models, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas

_SALE_SCHEMA_TEXT = (
    "sale_id string, product_id string, quantity_sold int, vendor_id string, "
    "sale_date timestamp_ntz, sale_amount double, sale_currency string"
)


@dataclass(frozen=True)
class TableCatalog:
    """The tables in one folder. Keys are not unique, and all sales and reference fields are nullable."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def sales(self) -> DataFrame:
        """Raw sales rows from all dumps, with their ``arrival_date``."""
        return self._read("sales_landing", f"{_SALE_SCHEMA_TEXT}, arrival_date date")

    @property
    def lines(self) -> DataFrame:
        """Unparsed dump lines with their ``arrival_date``."""
        return self._read("landing_lines", "line string, arrival_date date")

    @property
    def opening_hold(self) -> DataFrame:
        """The initial state of the hold ledger, before the first dump."""
        return self._read("opening_hold", f"{_SALE_SCHEMA_TEXT}, hold_reason string")

    @property
    def products(self) -> DataFrame:
        """The product price list."""
        return self._read("product_list", schemas.PRODUCTS_SCHEMA)

    @property
    def product_updates(self) -> DataFrame:
        """Unordered updates to the product price list."""
        return self._read("product_updates", schemas.PRODUCTS_SCHEMA)

    @property
    def vendors(self) -> DataFrame:
        """The vendor list."""
        return self._read("vendor_list", schemas.VENDORS_SCHEMA)

    @property
    def vendor_updates(self) -> DataFrame:
        """Unordered updates to the vendor list."""
        return self._read("vendor_updates", schemas.VENDORS_SCHEMA)

    @property
    def rates(self) -> DataFrame:
        """The current exchange rates, in units per US dollar."""
        return self._read("usd_rates", schemas.RATES_SCHEMA_TEXT)

    @property
    def rate_history(self) -> DataFrame:
        """Historical exchange rates with their effective dates."""
        return self._read("rate_history", schemas.RATES_SCHEMA_TEXT)

    @property
    def sales_and_lists(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Sales and their reference tables, as ``(sales, products, vendors, rates)``."""
        return self.sales, self.products, self.vendors, self.rates

    def _read(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl.lower()).parquet(self.path(name))
