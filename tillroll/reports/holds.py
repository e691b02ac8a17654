"""Reports on the hold backlog: size, age, time to release and value.

Unless stated otherwise, a hold lasts until a complete row for its sale arrives on a later day.
Missing values are not filled, holds never expire, and duplicate rows are counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll import schemas
from tillroll.functions.dates import sale_day, week_start
from tillroll.operators.enrichment import get_best_rates
from tillroll.operators.joins import skew_safe_join, lookup_join, filter_by_keys
from tillroll.operators.ranking import quantiles
from tillroll.operators.replay import (
    build_hold_intervals,
    spells_as_sent,
    spells_with_repair,
)
from tillroll.operators.validation import (
    filter_incomplete_sales,
    is_complete,
    filter_valid_sales,
)
from tillroll.sources.storage import materialize


def history(sales: DataFrame, opening_ledger: DataFrame) -> DataFrame:
    """Return one row per hold with its start and release dates, for point-in-time ledger reads."""
    return build_hold_intervals(sales, opening_ledger).select(
        "sale_id",
        "product_id",
        "hold_reason",
        "held_from",
        col("held_until").alias("released_on"),
        _days_held().alias("days_held"),
    )


def history_with_repair(sales: DataFrame, opening_ledger: DataFrame) -> DataFrame:
    """Return one row per hold under the repair rules, with filled values, dates and ``outcome``.

    A hold ends when its sale is resent. The outcome is ``released`` if a complete row arrived that
    day, ``repaired`` if a row was complete only after filling, and ``replaced`` otherwise. Holds
    that have not ended are ``open``.
    """
    intervals = spells_with_repair(sales, opening_ledger)
    holds = intervals.filter(~col("repaired"))

    def to_release_events(
        df: DataFrame, date_column: str, arrived_complete: bool
    ) -> DataFrame:
        held_until = col(date_column).alias("held_until")
        return df.select("sale_id", held_until, lit(arrived_complete).alias("as_sent"))

    release_events = (
        to_release_events(filter_valid_sales(sales), "arrival_date", True)
        .unionByName(
            to_release_events(intervals.filter("repaired"), "held_from", False)
        )
        .groupBy("sale_id", "held_until")
        .agg(bool_or("as_sent").alias("as_sent"))
    )
    outcome = (
        when(col("held_until").isNull(), "open")
        .when(col("as_sent"), "released")
        .when(~col("as_sent"), "repaired")
        .otherwise("replaced")
    )
    release_events = filter_by_keys(release_events, holds, "sale_id")
    return lookup_join(holds, release_events, ["sale_id", "held_until"], "left").select(
        "sale_id",
        "product_id",
        "quantity_sold",
        "vendor_id",
        "hold_reason",
        "held_from",
        col("held_until").alias("ended_on"),
        outcome.alias("outcome"),
        _days_held().alias("days_held"),
    )


def daily_balance(sales: DataFrame, opening_ledger: DataFrame) -> DataFrame:
    """Return the backlog balance per arrival date: ``closing = opening + added - released``."""
    return _compute_balance(build_hold_intervals(sales, opening_ledger), sales)


def repair_impact(sales: DataFrame, opening_ledger: DataFrame) -> DataFrame:
    """Compare results with and without ``repair`` per arrival date, to help evaluate the setting.

    ``complete`` rows are valid either way, and ``repaired`` rows only with repair. The two ledger
    columns give the size of the ledger that each daily run would have written.
    """
    repair_intervals = spells_with_repair(sales, opening_ledger)
    repaired_by_date = repair_intervals.filter("repaired").groupBy(
        col("held_from").alias("arrival_date")
    )
    impact = (
        sales.groupBy("arrival_date")
        .agg(count_if(is_complete()).alias("complete"))
        .join(
            repaired_by_date.agg(count("*").alias("repaired")), "arrival_date", "left"
        )
        .fillna(0)
    )
    intervals_by_ledger = {
        "ledger_as_sent": spells_as_sent(sales, opening_ledger),
        "ledger_with_repair": repair_intervals.filter(~col("repaired")),
    }
    for name, intervals in intervals_by_ledger.items():
        ledger_sizes = _compute_balance(intervals, sales).select(
            "arrival_date", col("closing").alias(name)
        )
        impact = impact.join(ledger_sizes, "arrival_date")
    return impact


def ageing(sales: DataFrame, opening_ledger: DataFrame) -> DataFrame:
    """Count open holds by reason and age band, measured from sale date to latest arrival date."""
    age = col("age")
    age_band = (
        when(age.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("over 90")
    )
    return (
        build_hold_intervals(sales, opening_ledger)
        .filter(col("held_until").isNull())
        .withColumn(
            "age", datediff(sales.agg(F.max("arrival_date")).scalar(), sale_day())
        )
        .groupBy("hold_reason", age_band.alias("age_band"))
        .agg(count("*").alias("holds"), count_distinct("sale_id").alias("sale_ids"))
    )


def release_times(sales: DataFrame) -> DataFrame:
    """Return release counts and time-to-release statistics by hold reason and arrival week."""
    group_columns = ["hold_reason", "week_start"]
    hold_durations = build_hold_intervals(sales).withColumns(
        {"week_start": week_start(col("held_from")), "wait": _days_held()}
    )
    released_count = F.sum(when(col("wait").isNotNull(), col("rows")).otherwise(0))
    return quantiles(
        hold_durations,
        group_columns,
        "wait",
        {"median_days": 50, "p90_days": 90},
        F.sum("rows").alias("holds"),
        released_count.alias("released"),
        try_divide(F.sum(col("wait") * col("rows")), released_count).alias("mean_days"),
    ).select(
        *group_columns, "holds", "released", "mean_days", "median_days", "p90_days"
    )


def value_at_stake(
    ledger: DataFrame, sales: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the USD value per vendor of ledger rows that no valid sale has corrected.

    A missing quantity is imputed with the product's mean. A hold that still lacks a quantity, price
    or rate is counted but not valued.
    """
    valid_sales = filter_valid_sales(sales)
    corrected_ids = filter_by_keys(
        valid_sales.select("sale_id").distinct(), ledger, "sale_id"
    )
    mean_quantities = valid_sales.groupBy("product_id").agg(
        avg("quantity_sold").alias("usual_quantity")
    )
    prices = products.groupBy("product_id").agg(F.max("product_price").alias("price"))
    holds = lookup_join(ledger, corrected_ids, "sale_id", "anti")
    for product_lookup in (mean_quantities, prices):
        holds = lookup_join(holds, product_lookup, "product_id", "left", like=ledger)
    holds = lookup_join(
        holds, get_best_rates(rates, "sale_currency"), "sale_currency", "left"
    )
    value_usd = (
        coalesce("quantity_sold", "usual_quantity") * col("price") / col("best_rate")
    )
    return holds.groupBy("vendor_id").agg(
        count("*").alias("open_holds"),
        count(value_usd).alias("valued_holds"),
        coalesce(F.sum(value_usd), lit(0.0)).alias("value_usd"),
    )


def correction_changes(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Count differences between held rows and their corrections, by hold reason and field.

    Every pair of a held row and a valid row with the same sale ID is counted. To avoid a
    many-to-many join, both sides are pre-aggregated by value and their counts are multiplied.
    """
    corrections = lookup_join(
        filter_valid_sales(sales),
        ledger.select("sale_id").distinct(),
        "sale_id",
        "semi",
    )
    join_keys = ["sale_id", "field_name"]
    correction_counts = (
        _unpivot_fields(corrections)
        .groupBy(*join_keys, "value")
        .agg(count("*").alias("same"))
    )
    totals = correction_counts.groupBy(*join_keys).agg(
        F.sum(when(col("value").isNull(), col("same")).otherwise(0)).alias("nulls"),
        F.sum(when(col("value").isNotNull(), col("same")).otherwise(0)).alias("values"),
    )
    held_counts = (
        _unpivot_fields(ledger, "hold_reason")
        .groupBy("hold_reason", *join_keys, "value")
        .count()
    )
    joined = skew_safe_join(
        skew_safe_join(held_counts, totals, join_keys),
        correction_counts,
        [*join_keys, "value"],
        "left",
    )

    def count_pairs(when_null: Column | int, when_not_null: Column | int) -> Column:
        pairs_per_row = when(col("value").isNull(), when_null).otherwise(when_not_null)
        return F.sum(col("count") * pairs_per_row)

    same_value_count = coalesce("same", lit(0))
    return joined.groupBy("hold_reason", "field_name").agg(
        count_pairs(col("values"), 0).alias("filled"),
        count_pairs(0, col("nulls")).alias("cleared"),
        count_pairs(0, col("values") - same_value_count).alias("changed"),
        count_pairs(col("nulls"), same_value_count).alias("unchanged"),
    )


def repairable(opening_ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sales that never arrived complete but whose partial rows supply quantity and vendor.

    Each field takes its latest non-null value. ``conflicting`` flags sales whose rows disagree.
    """
    all_sales = sales.unionByName(opening_ledger, allowMissingColumns=True).filter(
        col("sale_id").isNotNull()
    )

    def get_latest_non_null(column: str) -> Column:
        dated_value = when(col(column).isNotNull(), struct("arrival_date", column))
        return F.max(dated_value)[column].alias(column)

    def has_conflict(column: str) -> Column:
        return F.min(column) != F.max(column)

    merged_sales = (
        filter_incomplete_sales(all_sales)
        .groupBy("sale_id")
        .agg(
            get_latest_non_null("quantity_sold"),
            get_latest_non_null("vendor_id"),
            count("*").alias("row_count"),
            (has_conflict("quantity_sold") | has_conflict("vendor_id")).alias(
                "conflicting"
            ),
        )
        .filter(is_complete())
    )
    # Materialize the result so that deduplicating all valid sale IDs runs in small tasks.
    valid_ids = filter_valid_sales(all_sales).select("sale_id").distinct()
    return materialize(merged_sales.join(valid_ids, "sale_id", "anti"))


def _compute_balance(intervals: DataFrame, sales: DataFrame) -> DataFrame:
    interval_counts = materialize(intervals.groupBy("held_from", "held_until").count())
    added = interval_counts.select(
        col("held_from").alias("arrival_date"), col("count").alias("added")
    )
    released = interval_counts.dropna(subset="held_until").select(
        col("held_until").alias("arrival_date"), col("count").alias("released")
    )
    # One row per day. Opening ledger rows are added under a null date, which sorts first.
    daily_counts = (
        sales.select("arrival_date")
        .unionByName(added, allowMissingColumns=True)
        .unionByName(released, allowMissingColumns=True)
        .groupBy("arrival_date")
        .agg(F.sum("added").alias("added"), F.sum("released").alias("released"))
        .fillna(0)
    )
    net_change = col("added") - col("released")
    closing_balance = F.sum(net_change).over(Window.orderBy("arrival_date"))
    return daily_counts.select(
        "arrival_date",
        (closing_balance - net_change).alias("opening"),
        "added",
        "released",
        closing_balance.alias("closing"),
    ).filter(col("arrival_date").isNotNull())


def _days_held() -> Column:
    return datediff("held_until", "held_from")


def _unpivot_fields(df: DataFrame, *extra_id_columns: str) -> DataFrame:
    """Unpivot all sale fields except ``sale_id`` into rows, casting the values to strings."""
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    df = df.dropna(subset="sale_id").withColumn("sale_amount", col("sale_amount") + 0)
    value_columns = [
        col(name).cast("string").alias(name) for name in schemas.SALE_COLUMNS[1:]
    ]
    return df.unpivot(
        ["sale_id", *extra_id_columns], value_columns, "field_name", "value"
    )
