"""Tests for validation and the hold ledger, covering single-day runs and multi-day replay."""

import pytest

from tests import ledger_model
from tests.rows import (
    DUMP_SCHEMA,
    HOLD_SCHEMA,
    SALE_SCHEMA,
    count_by_value,
    march,
    make_sale,
    table,
)
from tillroll.operators import ledger, replay, validation
from tillroll.settings import HoldReasons

RULES = {
    False: (ledger.refine, replay.spells_as_sent),
    True: (ledger.repair, replay.spells_with_repair),
}


def test_holds_only_sales_with_null_quantity_or_vendor(spark):
    valid_rows = [
        make_sale("a", 0),
        make_sale("b", -1),
        make_sale("c", vendor=" "),
        make_sale("d", vendor=""),
        make_sale(None),
    ]
    invalid_rows = [
        make_sale("e", None),
        make_sale("f", vendor=None),
        make_sale("g", None, None),
    ]
    sales_df = table(spark, SALE_SCHEMA, valid_rows + invalid_rows)
    assert count_by_value(validation.filter_valid_sales(sales_df)) == count_by_value(
        valid_rows
    )
    assert count_by_value(
        validation.get_held_sales(sales_df), "sale_id", "hold_reason"
    ) == count_by_value(
        [
            ("e", "Qty_Sold Missing"),
            ("f", "Vendor_ID Missing"),
            ("g", "Qty_Sold Missing"),
        ]
    )


def test_custom_hold_reasons_apply_only_to_newly_held_rows(spark):
    dump_df = table(spark, SALE_SCHEMA, [make_sale("new", None)])
    previous_ledger_df = table(
        spark, HOLD_SCHEMA, [(*make_sale("old", None), "Qty_Sold Missing")]
    )
    result = ledger.repair(
        dump_df, previous_ledger_df, HoldReasons("no quantity", "no vendor")
    )
    assert count_by_value(result.ledger, "sale_id", "hold_reason") == count_by_value(
        [("new", "no quantity"), ("old", "Qty_Sold Missing")]
    )


def test_partial_correction_releases_sale_only_with_repair(spark):
    previous_ledger_df = table(
        spark, HOLD_SCHEMA, [(*make_sale("s", None, "V7", "P3"), "Qty_Sold Missing")]
    )
    dump_df = table(spark, SALE_SCHEMA, [make_sale("s", 4, None, "P5")])
    columns = ("status", "product_id", "quantity_sold", "vendor_id")
    assert count_by_value(
        ledger.refine(dump_df, previous_ledger_df).outcome(), *columns
    ) == count_by_value([("held", "P5", 4, None), ("carried", "P3", None, "V7")])
    assert count_by_value(
        ledger.repair(dump_df, previous_ledger_df).outcome(previous_ledger_df), *columns
    ) == count_by_value([("released", "P5", 4, "V7")])


@pytest.mark.parametrize(
    "sent, unidentified_stay", [("held", False), ("other", True), (None, True)]
)
def test_any_release_drops_null_id_holds_unless_repair_is_enabled(
    spark, sent, unidentified_stay
):
    previous_ledger_df = table(
        spark,
        HOLD_SCHEMA,
        [(*make_sale(None, None), "r"), (*make_sale("held", None), "r")],
    )
    dump_df = table(spark, SALE_SCHEMA, [make_sale(sent)])
    assert (
        (None,)
        in count_by_value(ledger.refine(dump_df, previous_ledger_df).carried, "sale_id")
    ) == unidentified_stay
    assert (None,) in count_by_value(
        ledger.repair(dump_df, previous_ledger_df).carried, "sale_id"
    )


def test_backfill_and_released_ids_return_one_row_per_join_match(spark):
    previous_ledger_df = table(
        spark,
        HOLD_SCHEMA,
        [(*make_sale("s", 2, None), "r"), (*make_sale("s", None, "V2"), "r")],
    )
    dump_df = table(
        spark,
        SALE_SCHEMA,
        [make_sale("s", None, None), make_sale("s", 0, ""), make_sale("t", None)],
    )
    assert count_by_value(
        ledger.backfill(dump_df, previous_ledger_df),
        "sale_id",
        "quantity_sold",
        "vendor_id",
    ) == count_by_value(
        [
            ("s", 2, None),
            ("s", None, "V2"),
            ("s", 0, ""),
            ("s", 0, ""),
            ("t", None, "V1"),
        ]
    )
    assert count_by_value(
        ledger.get_released_ids(dump_df, previous_ledger_df)
    ) == count_by_value([("s",), ("s",)])


@pytest.mark.parametrize("repair", RULES)
def test_daily_run_matches_reference_model_for_all_row_combinations(spark, repair):
    dumps, initial_ledger = ledger_model.generate_all_histories([march(1)])
    dump_rows = [row[:-1] for row in dumps]
    result = RULES[repair][0](
        table(spark, SALE_SCHEMA, dump_rows), table(spark, HOLD_SCHEMA, initial_ledger)
    )
    expected_valid, expected_ledger = ledger_model.simulate_day(
        dump_rows, initial_ledger, repair
    )
    assert count_by_value(result.valid) == count_by_value(expected_valid)
    assert count_by_value(result.ledger) == count_by_value(expected_ledger)


@pytest.mark.parametrize("repair", RULES)
def test_replay_matches_daily_runs_for_all_three_day_histories(spark, repair):
    dumps, initial_ledger = ledger_model.generate_all_histories(
        [march(1), march(2), march(4)]
    )
    days = [march(day) for day in range(1, 6)]
    expected_valid, expected_ledgers = ledger_model.simulate_days(
        dumps, initial_ledger, days, repair
    )

    dumps_df = table(spark, DUMP_SCHEMA, dumps)
    hold_intervals = RULES[repair][1](
        dumps_df, table(spark, HOLD_SCHEMA, initial_ledger)
    )
    assert count_by_value(
        replay.get_accepted_sales(dumps_df, hold_intervals)
    ) == count_by_value(expected_valid)
    assert count_by_value(
        replay.build_daily_ledgers(hold_intervals, days[0], days[-1])
    ) == count_by_value(expected_ledgers)
    assert count_by_value(
        replay.get_final_ledger(hold_intervals).drop("held_from")
    ) == count_by_value(row[:-1] for row in expected_ledgers if row[-1] == days[-1])


def test_sale_is_released_once_partial_records_supply_all_fields(spark):
    partial_records = [
        make_sale("s", None, None),
        make_sale("s", 5, None),
        make_sale("s", None, None),
        make_sale("s", None, "V9"),
    ]
    dumps_df = table(
        spark,
        DUMP_SCHEMA,
        [(*row, march(day)) for day, row in enumerate(partial_records, 1)],
    )
    hold_intervals = replay.spells_with_repair(dumps_df, table(spark, HOLD_SCHEMA, []))
    assert count_by_value(
        replay.get_accepted_sales(dumps_df, hold_intervals)
    ) == count_by_value([(*make_sale("s", 5, "V9"), march(4))])
    assert replay.get_final_ledger(hold_intervals).isEmpty()
