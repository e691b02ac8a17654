"""Test report boundary conditions on inputs small enough to verify by hand."""

from collections import Counter
from datetime import date, datetime, time, timedelta

from tests.awkward_tables import DAYS
from tests.ledger_model import simulate_days
from tests.rows import (
    DUMP_SCHEMA,
    HOLD_SCHEMA,
    PRODUCTS,
    RATES,
    DEFAULT_SALE_DATE,
    VENDORS,
    count_by_value,
    to_dump_rows,
    march,
    make_sale,
    table,
)
from tillroll.reports import feed, holds, matching, prices, revenue, vendors
from tillroll.sources.tables import TableCatalog

REPORT_SCHEMA = (
    "product_id string, vendor_id string, sale_date timestamp_ntz, amount_usd double"
)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def make_dumps_df(spark, *rows_and_days):
    return table(spark, DUMP_SCHEMA, [(*row, march(day)) for row, day in rows_and_days])


def vendor(vendor_id, name, street=None, zip_code="1", updated=DEFAULT_SALE_DATE):
    return (vendor_id, name, street, None, None, None, zip_code, updated)


def test_hold_is_released_only_by_later_complete_row(spark):
    sales_df = make_dumps_df(
        spark,
        (make_sale("s"), 1),
        (make_sale("s", None), 2),
        (make_sale("s"), 2),
        (make_sale("s"), 5),
    )
    opening_hold_df = table(
        spark,
        HOLD_SCHEMA,
        [(*make_sale("s", None), "old"), (*make_sale(None, None), "old")],
    )
    assert count_by_value(
        holds.history(sales_df, opening_hold_df),
        "held_from",
        "released_on",
        "days_held",
    ) == count_by_value(
        [(None, march(1), None), (None, None, None), (march(2), march(5), 3)]
    )
    assert count_by_value(
        holds.daily_balance(sales_df, opening_hold_df)
    ) == count_by_value(
        [(march(1), 2, 0, 1, 1), (march(2), 1, 1, 0, 2), (march(5), 2, 0, 1, 1)]
    )


def test_repair_impact_matches_simulation_with_and_without_repair(spark, odd_tables):
    tables = TableCatalog(spark, odd_tables)
    simulation_inputs = to_dump_rows(tables.sales), list(
        count_by_value(tables.opening_hold).elements()
    )
    valid_without_repair, held_without_repair, valid_with_repair, held_with_repair = (
        Counter(row[-1] for row in rows)
        for repair in (False, True)
        for rows in simulate_days(*simulation_inputs, DAYS, repair)
    )
    assert count_by_value(
        holds.repair_impact(tables.sales, tables.opening_hold)
    ) == count_by_value(
        (
            day,
            valid_without_repair[day],
            valid_with_repair[day] - valid_without_repair[day],
            held_without_repair[day],
            held_with_repair[day],
        )
        for day in DAYS
    )


def test_age_bands_include_upper_bound(spark):
    ages = [-1, 0, 7, 8, 30, 31, 90, 91]
    held_rows = [
        make_sale(f"s{age}", None, sold=start_of_day(march(1) - timedelta(days=age)))
        for age in ages
    ]
    sales_df = make_dumps_df(
        spark, *((row, 1) for row in [*held_rows, make_sale(None, None, sold=None)])
    )
    result_df = holds.ageing(sales_df, table(spark, HOLD_SCHEMA, []))
    assert count_by_value(result_df, "age_band", "holds", "sale_ids") == count_by_value(
        [
            ("future", 1, 1),
            ("0-7", 2, 2),
            ("8-30", 2, 2),
            ("31-90", 2, 2),
            ("over 90", 1, 1),
        ]
        + [("unknown", 1, 0)]
    )


def test_correction_changes_counts_all_pairs_without_join_explosion(spark):
    ledger_df = table(
        spark,
        HOLD_SCHEMA,
        [(*make_sale("s", None), "r")] * 3000 + [(*make_sale("s", 2), "r")],
    )
    sales_df = make_dumps_df(
        spark, *[(make_sale("s", 2), 1)] * 4000, (make_sale("s", 3), 1)
    )
    result_df = holds.correction_changes(ledger_df, sales_df).filter(
        "field_name = 'quantity_sold'"
    )
    assert count_by_value(
        result_df, "filled", "cleared", "changed", "unchanged"
    ) == count_by_value([(3000 * 4001, 0, 1, 4000)])


def test_quantity_at_threshold_is_not_an_outlier(spark):
    quantities = {"P1": [5] * 16 + [1, 2, 8, 9], "too few": [5] * 18 + [900]}
    rows = [
        (make_sale("s", q, product=product_id), 1)
        for product_id, values in quantities.items()
        for q in values
    ]
    result_df = feed.quantity_outliers(make_dumps_df(spark, *rows))
    assert count_by_value(result_df, "quantity_sold", "q1", "q3") == count_by_value(
        [(1, 5, 5), (9, 5, 5)]
    )


def test_dump_alert_thresholds_are_exclusive(spark):
    def make_dump_rows(day, row_count, held_count):
        return [
            (make_sale("s", None if n < held_count else 1), day)
            for n in range(row_count)
        ]

    sales_df = make_dumps_df(
        spark,
        *make_dump_rows(1, 40, 4),
        *make_dump_rows(8, 20, 3),
        *make_dump_rows(15, 9, 3),
        *make_dump_rows(23, 1, 1),
    )
    assert count_by_value(
        feed.dump_alerts(sales_df), "arrival_date", "too_small", "too_incomplete"
    ) == count_by_value([(march(day), day == 15, day == 15) for day in (1, 8, 15, 23)])


def test_vendor_gaps_require_three_missing_days_and_include_trailing_gaps(spark):
    arrivals = [(make_sale("s"), day) for day in (1, 4, 8, 8)] + [
        (make_sale("s", vendor=None), 11)
    ]
    assert count_by_value(
        feed.vendor_gaps(make_dumps_df(spark, *arrivals))
    ) == count_by_value(
        [("V1", march(5), march(7), 3, 2), ("V1", march(9), march(11), 3, None)]
    )


def test_reconciliation_accounts_for_dropped_and_duplicated_rows(spark):
    products_df = table(spark, PRODUCTS, [("P1", "a", 1, "USD", DEFAULT_SALE_DATE)] * 2)
    vendors_df = table(spark, VENDORS, [vendor("V1", "a")] * 3)
    rates_df = table(spark, RATES, [("Dollar", "USD", None, DEFAULT_SALE_DATE)])
    sales_df = make_dumps_df(
        spark,
        (make_sale("a"), 1),
        (make_sale("b", currency="usd"), 1),
        (make_sale("c", None), 1),
    )
    assert count_by_value(
        matching.stage_reconciliation(sales_df, products_df, vendors_df, rates_df)
    ) == count_by_value([(march(1), 3, 2, 1, 4, 12, 6, 1, 5)])
    assert count_by_value(
        matching.near_miss_keys(sales_df, products_df, vendors_df, rates_df)
    ) == count_by_value([("sale_currency", "usd", "USD", 1)])


def test_price_effective_timestamp_is_inclusive(spark):
    changed_at = datetime(2024, 2, 10, 12)
    products_df = table(spark, PRODUCTS, [("P1", "a", 10, "USD", DEFAULT_SALE_DATE)])
    updates_df = table(
        spark,
        PRODUCTS,
        [("P1", "a", price, "USD", changed_at) for price in (7, 8, None)],
    )
    sale_times = [
        DEFAULT_SALE_DATE - timedelta(microseconds=1),
        changed_at - timedelta(microseconds=1),
        changed_at,
        None,
    ]
    sales_df = make_dumps_df(
        spark,
        *((make_sale(str(n), sold=sold_at), 1) for n, sold_at in enumerate(sale_times)),
    )
    assert count_by_value(
        prices.priced_as_of_sale(sales_df, products_df, updates_df),
        "sale_id",
        "product_price",
    ) == count_by_value([("0", None), ("1", 10), ("2", 8), ("3", None)])


def test_address_history_collapses_only_consecutive_duplicates(spark):
    streets = ["Quay", "Quay", "Rise", "Quay"]
    vendor_rows = [
        vendor("V1", "a", street, updated=start_of_day(march(day)))
        for day, street in enumerate(streets, 1)
    ]
    result_df = vendors.address_history(
        table(spark, VENDORS, vendor_rows), table(spark, VENDORS, [])
    )
    assert count_by_value(
        result_df, "vendor_add_street", "valid_from", "valid_to"
    ) == count_by_value(
        [
            ("Quay", start_of_day(march(1)), start_of_day(march(3))),
            ("Rise", start_of_day(march(3)), start_of_day(march(4))),
        ]
        + [("Quay", start_of_day(march(4)), None)]
    )


def test_duplicate_vendors_match_transitively_by_name_or_street_within_zip(spark):
    vendor_rows = [
        vendor("C", "Hill  Market", "1 Quay"),
        vendor("B", " hill market", "2 Rise"),
        vendor("A", "Other", "2 RISE"),
        vendor("elsewhere", "Hill Market", "1 Quay", zip_code="2"),
        vendor("named like a street", "1 Quay"),
        vendor("blank", " "),
        vendor("blank too", ""),
    ]
    result_df = vendors.duplicate_groups(table(spark, VENDORS, vendor_rows))
    assert count_by_value(result_df) == count_by_value(
        (vendor_id, "A", 3) if vendor_id in "ABC" else (vendor_id, vendor_id, 1)
        for vendor_id, *_ in vendor_rows
    )


def test_product_starting_at_abc_threshold_falls_into_next_class(spark):
    amounts = {
        "a": 40.0,
        "b": 40.0,
        "c": 15.0,
        "d": 5.0,
        "refunded": -3.0,
        "unpriced": None,
    }
    report_df = table(
        spark,
        REPORT_SCHEMA,
        [
            (product_id, "V1", DEFAULT_SALE_DATE, usd)
            for product_id, usd in amounts.items()
        ],
    )
    assert count_by_value(
        revenue.abc_classes(report_df), "product_id", "rank_no", "abc_class"
    ) == count_by_value([("a", 1, "A"), ("b", 2, "A"), ("c", 3, "B"), ("d", 4, "C")])


def test_trailing_window_spans_seven_calendar_days(spark):
    rows = [
        ("P1", "V1", start_of_day(march(day)), usd)
        for day, usd in ((1, 0.1), (7, 0.2), (8, 1.0))
    ]
    result_df = revenue.vendor_trailing(table(spark, REPORT_SCHEMA, rows))
    assert count_by_value(
        result_df, "sale_day", "trailing_usd", "running_usd"
    ) == count_by_value(
        [(march(1), 0.1, 0.1), (march(7), 0.3, 0.3), (march(8), 1.2, 1.3)]
    )
