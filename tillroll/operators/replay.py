"""Replay the hold ledger over many days in a single pass instead of one job per day.

Sales are independent, so each sale id's history can be processed separately. Rows are first
aggregated per id and day, so each id's window has at most one row per day, however often the sale
is resent.

The result is a table of *hold intervals* (spells): one row per ledger row, with ``held_from``, the
date it entered the ledger (null for the opening ledger), and ``held_until``, the date it left
(null while open).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.operators.joins import lookup_join, filter_by_keys
from tillroll.operators.sizing import repartition_for_fanout
from tillroll.operators.validation import (
    REQUIRED_FIELDS,
    get_held_sales,
    hold_reason,
    is_complete,
    filter_valid_sales,
)
from tillroll.settings import HoldReasons
from tillroll.sources.storage import materialize
from tillroll.sources.tasks import estimate_partition_count


def build_hold_intervals(
    dumps: DataFrame,
    ledger: DataFrame | None = None,
    reasons: HoldReasons = HoldReasons(),
) -> DataFrame:
    """Return one interval per hold, ending on the first later date its sale arrives complete.

    No fields are backfilled, and holds with a null id stay open.
    """
    holds = _holds(dumps, ledger, reasons)
    return with_first_correction(holds, dumps, "_day", "held_until").drop("_day")


def spells_as_sent(
    dumps: DataFrame,
    ledger: DataFrame,
    reasons: HoldReasons = HoldReasons(),
    scratch: str | None = None,
) -> DataFrame:
    """Build the hold intervals that daily ``ledger.refine`` runs produce; none is ``repaired``.

    Same as ``build_hold_intervals``, except that rows with a null id leave the ledger on the next
    day that releases any hold. The intervals are materialized in the ``scratch`` folder.
    """
    holds = materialize(_holds(dumps, ledger, reasons), scratch)
    intervals = materialize(
        with_first_correction(holds, dumps, "_day", "held_until"), scratch
    )
    next_release = _first_date_after(col("_release_days"), col("_day"))
    held_until = when(col("sale_id").isNull(), next_release).otherwise(
        col("held_until")
    )
    return (
        intervals.withColumn(
            "_release_days", intervals.agg(collect_set("held_until")).scalar()
        )
        .withColumns({"held_until": held_until, "repaired": lit(False)})
        .drop("_day", "_release_days")
    )


def spells_with_repair(
    dumps: DataFrame,
    ledger: DataFrame,
    reasons: HoldReasons = HoldReasons(),
    scratch: str | None = None,
) -> DataFrame:
    """Build the hold intervals that daily ``ledger.repair`` runs produce, with fields backfilled.

    Rows completed by the backfill on arrival are included and marked ``repaired``; they never
    enter the ledger. The opening ledger may provide its own ``held_from``. The result is
    materialized in the ``scratch`` folder.
    """
    holds = materialize(_holds(dumps, ledger, reasons), scratch)
    is_from_dump = col("_day") != _opening_ledger_date()
    reason = when(is_from_dump, hold_reason(reasons)).otherwise(col("hold_reason"))
    intervals = (
        lookup_join(
            holds,
            _ledger_state_before_arrivals(holds, dumps),
            ["sale_id", "_day"],
            "left",
        )
        .withColumns(
            {name: coalesce(name, col("_known")[name]) for name in REQUIRED_FIELDS}
        )
        .withColumns({"hold_reason": reason, "repaired": is_from_dump & is_complete()})
        .drop("_day", "_known")
    )
    return materialize(intervals, scratch)


def get_accepted_sales(dumps: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the valid rows for all days: those that arrived complete and those repaired."""
    repaired = intervals.filter("repaired").withColumnRenamed(
        "held_from", "arrival_date"
    )
    return filter_valid_sales(dumps).unionByName(repaired.select(*dumps.columns))


def get_final_ledger(intervals: DataFrame) -> DataFrame:
    """Return the ledger after the last day, including each row's ``held_from``."""
    is_open = ~col("repaired") & col("held_until").isNull()
    return intervals.filter(is_open).drop("held_until", "repaired")


def build_daily_ledgers(
    intervals: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build an end-of-day ledger snapshot for each date in the range, given as ``arrival_date``.

    Each interval explodes into one row per day, so the intervals are repartitioned evenly first.
    They are also sorted before the explode: one small sort improves every snapshot's compression.
    """
    start = greatest("held_from", lit(start_date))
    end = least(date_sub("held_until", 1), lit(end_date))
    in_range = intervals.filter(~col("repaired") & (start <= end))
    return (
        repartition_for_fanout(
            in_range,
            (end_date - start_date).days + 1,
            at_least=estimate_partition_count(intervals),
        )
        .sortWithinPartitions(
            "hold_reason", "sale_currency", "vendor_id", "product_id", "sale_id"
        )
        .withColumn("arrival_date", explode(sequence(start, end)))
        .drop("held_from", "held_until", "repaired")
    )


def with_first_correction(
    holds: DataFrame, dumps: DataFrame, hold_date_col: str, output_col: str
) -> DataFrame:
    """Add the first date after ``hold_date_col`` on which the sale arrives complete."""
    return (
        lookup_join(holds, _get_complete_dates(dumps, holds), "sale_id", "left")
        .withColumn(
            output_col, _first_date_after(col("_complete_days"), col(hold_date_col))
        )
        .drop("_complete_days")
    )


def _holds(
    dumps: DataFrame, ledger: DataFrame | None, reasons: HoldReasons
) -> DataFrame:
    """Union the incomplete dump rows and the opening ledger, with their entry date as ``_day``."""
    new_holds = (
        get_held_sales(dumps, reasons)
        .withColumns({"held_from": col("arrival_date"), "_day": col("arrival_date")})
        .drop("arrival_date")
    )
    if ledger is None:
        return new_holds
    return new_holds.unionByName(
        ledger.withColumn("_day", _opening_ledger_date()), allowMissingColumns=True
    )


def _get_complete_dates(dumps: DataFrame, holds: DataFrame) -> DataFrame:
    """For each sale that is ever held, collect the dates on which it arrives complete."""
    complete_dates = collect_set("arrival_date").alias("_complete_days")
    return filter_by_keys(
        filter_valid_sales(dumps).groupBy("sale_id").agg(complete_dates),
        holds,
        "sale_id",
    )


def _ledger_state_before_arrivals(holds: DataFrame, dumps: DataFrame) -> DataFrame:
    """For each day a sale arrives incomplete, return its prior ledger state and next arrival date."""
    complete_arrivals = _get_complete_dates(dumps, holds).select(
        "sale_id", explode("_complete_days").alias("_day")
    )
    is_missing_both = col("quantity_sold").isNull() & col("vendor_id").isNull()
    daily_arrivals = (
        holds.filter(col("sale_id").isNotNull())
        .select("sale_id", "_day", *REQUIRED_FIELDS, is_missing_both.alias("bare"))
        .unionByName(complete_arrivals, allowMissingColumns=True)
        .groupBy("sale_id", "_day")
        .agg(*(F.max(name).alias(name) for name in (*REQUIRED_FIELDS, "bare")))
    )
    sale_window = Window.partitionBy("sale_id").orderBy("_day")
    prior_arrivals = collect_list(struct(*REQUIRED_FIELDS, "bare")).over(
        sale_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_state = struct(
        *(
            lit(None).cast(holds.schema[name].dataType).alias(name)
            for name in REQUIRED_FIELDS
        )
    )
    return (
        daily_arrivals.withColumns(
            {"held_until": lead("_day").over(sale_window), "earlier": prior_arrivals}
        )
        .filter(col("bare").isNotNull())
        .withColumn("_known", aggregate("earlier", initial_state, _next_ledger_state))
        .select("sale_id", "_day", "held_until", "_known")
    )


def _next_ledger_state(known: Column, visit: Column) -> Column:
    """Return a sale's maximum held quantity and vendor after applying one day's arrivals.

    ``known`` is the current ledger state and ``visit`` is the day's aggregated rows. The day's
    incomplete rows replace the held ones. A row with only a quantity stays held unless the ledger
    has a vendor, and vice versa. A row missing both fields (``bare``) inherits the ledger's
    values. A day with only complete rows therefore clears the state.
    """

    def next_value(field: str, other_field: str) -> Column:
        inherited = when(visit["bare"], known[field])
        return when(
            known[other_field].isNull(), greatest(visit[field], inherited)
        ).alias(field)

    quantity_col, vendor_col = REQUIRED_FIELDS
    return struct(
        next_value(quantity_col, vendor_col), next_value(vendor_col, quantity_col)
    )


def _opening_ledger_date() -> Column:
    """Return a sentinel date that sorts the opening ledger before every dump."""
    return lit("1600-01-01").cast("date")


def _first_date_after(dates: Column, cutoff_date: Column) -> Column:
    return array_min(F.filter(dates, lambda candidate: candidate > cutoff_date))
