"""Daily hold ledger update: validate a dump against the previous day's held rows.

Rows are matched on exact ``sale_id``, and null ids never match. ``operators.replay`` computes the
same results for many days at once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillroll.operators.joins import lookup_join, filter_by_keys
from tillroll.operators.validation import (
    REQUIRED_FIELDS,
    get_held_sales,
    filter_incomplete_sales,
    filter_valid_sales,
)
from tillroll.settings import HoldReasons


@dataclass(frozen=True)
class RefinedDay:
    """The result of validating one day's dump against the previous ledger.

    Attributes:
        valid: Dump rows that proceed to pricing.
        held: Dump rows placed on hold, with their hold reason.
        carried: Rows carried over unchanged from the previous ledger.
    """

    valid: DataFrame
    held: DataFrame
    carried: DataFrame

    @property
    def ledger(self) -> DataFrame:
        """The updated ledger. Duplicate rows are kept."""
        return self.held.unionByName(self.carried)

    def outcome(self, previous_ledger: DataFrame | None = None) -> DataFrame:
        """Union all rows with a ``status`` column: valid, held or carried.

        If ``previous_ledger`` is given, valid rows whose sale appears in it are marked ``released``.
        """
        valid = self.valid.withColumn("status", lit("valid"))
        if previous_ledger is not None:
            previously_held = previous_ledger.select(
                "sale_id", lit("released").alias("status")
            ).distinct()
            with_status = lookup_join(
                self.valid, previously_held, "sale_id", "left", unique=True
            )
            valid = with_status.fillna({"status": "valid"})
        return (
            valid.withColumn("hold_reason", lit(None).cast("string"))
            .unionByName(self.held.withColumn("status", lit("held")))
            .unionByName(self.carried.withColumn("status", lit("carried")))
        )


def refine(
    dump: DataFrame, ledger: DataFrame, reasons: HoldReasons = HoldReasons()
) -> RefinedDay:
    """Validate rows as received, without backfilling. Only a complete row releases a hold.

    A held sale that is resent incomplete appears twice in the new ledger.
    """
    valid = filter_valid_sales(dump)
    carried = get_remaining_holds(ledger, _get_common_sale_ids(valid, ledger))
    return RefinedDay(valid, get_held_sales(dump, reasons), carried)


def repair(
    dump: DataFrame, ledger: DataFrame, reasons: HoldReasons = HoldReasons()
) -> RefinedDay:
    """Backfill a resent sale's missing fields from its held rows, then validate it.

    The new rows replace the held ones. If held rows conflict, the maximum value is used, so the
    join never duplicates a sale. Complete rows need no backfill and are not shuffled.
    """
    held_values = ledger.groupBy("sale_id").agg(
        *(F.max(name).alias(name) for name in REQUIRED_FIELDS)
    )
    backfilled = backfill(filter_incomplete_sales(dump), held_values)
    return RefinedDay(
        valid=filter_valid_sales(dump).unionByName(filter_valid_sales(backfilled)),
        held=get_held_sales(backfilled, reasons),
        carried=lookup_join(
            ledger, _get_common_sale_ids(dump, ledger), "sale_id", "anti"
        ),
    )


def backfill(dump: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fill null quantities and vendors in the dump from held rows of the same sale.

    Non-null dump values take precedence. A dump row appears once per matching held row.
    """
    held_values = ledger.select("sale_id", struct(*REQUIRED_FIELDS).alias("held"))
    return (
        lookup_join(dump, held_values, "sale_id", "left")
        .withColumns({name: coalesce(name, f"held.{name}") for name in REQUIRED_FIELDS})
        .select(*dump.columns)
    )


def get_released_ids(dump: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``sale_id`` of each held row, once per complete dump row that releases it."""
    return lookup_join(
        filter_valid_sales(dump).select("sale_id"), ledger.select("sale_id"), "sale_id"
    )


def get_remaining_holds(ledger: DataFrame, released_ids: DataFrame) -> DataFrame:
    """Return the ledger rows whose id is ``NOT IN`` the released ids.

    As in SQL, rows with a null id are kept only when ``released_ids`` is empty. Spark's native
    ``NOT IN`` would broadcast every released id; this anti join can be shuffled instead.
    """
    remaining = lookup_join(ledger, released_ids.select("sale_id"), "sale_id", "anti")
    return remaining.filter(col("sale_id").isNotNull() | ~released_ids.exists())


def _get_common_sale_ids(df: DataFrame, ledger: DataFrame) -> DataFrame:
    return filter_by_keys(df.select("sale_id").distinct(), ledger, "sale_id")
