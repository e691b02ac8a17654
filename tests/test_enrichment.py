"""Tests for enriching sales with prices, vendor names and USD amounts."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.rows import (
    PRODUCTS,
    RATES,
    SALE_SCHEMA,
    DEFAULT_SALE_DATE,
    VENDORS,
    count_by_value,
    make_sale,
    table,
)
from tillroll import schemas
from tillroll.functions.money import sum_usd, to_usd
from tillroll.operators import enrichment


@pytest.fixture
def lists(spark):
    products = [
        ("P1", "Kettle", 300_000, "EUR", DEFAULT_SALE_DATE),
        ("P2", "Mug", None, "USD", None),
    ]
    products += [
        ("twice", "Old", 1, "USD", DEFAULT_SALE_DATE),
        ("twice", "New", 2, "USD", DEFAULT_SALE_DATE),
    ]
    vendors = [("V1", "Corner Shop", None, None, None, None, "007", DEFAULT_SALE_DATE)]
    rates = [
        ("Dollar", "USD", 1.0, DEFAULT_SALE_DATE),
        ("Eighth", "OCT", 8.0, DEFAULT_SALE_DATE),
    ]
    rates += [
        ("Zero", "ZER", 0.0, DEFAULT_SALE_DATE),
        ("Unset", "NUL", None, DEFAULT_SALE_DATE),
        ("Nameless", None, 1.0, DEFAULT_SALE_DATE),
    ]
    rows_by_schema = {PRODUCTS: products, VENDORS: vendors, RATES: rates}
    return [table(spark, ddl, rows) for ddl, rows in rows_by_schema.items()]


def report(spark, lookup_dfs, *sales):
    report_df = enrichment.build_sales_report(
        table(spark, SALE_SCHEMA, sales), *lookup_dfs
    )
    return count_by_value(report_df, "sale_id", "sale_amount", "amount_usd")


def test_sale_amount_is_recomputed_from_list_price_without_overflow(spark, lists):
    assert report(spark, lists, make_sale("s", 10_000, amount=1.0)) == count_by_value(
        [("s", 3e9, 3e9)]
    )


def test_unmatched_join_keys_drop_rows_and_duplicate_keys_fan_out(spark, lists):
    unmatched_sales = [
        make_sale("a", product="p1"),
        make_sale("b", vendor="V1 "),
        make_sale("c", currency=None),
    ]
    assert report(
        spark, lists, *unmatched_sales, make_sale("d", product="twice")
    ) == count_by_value([("d", 1.0, 1.0), ("d", 2.0, 2.0)])


def test_keeps_rows_with_missing_price_or_rate(spark, lists):
    sales = [
        make_sale("a", product="P2"),
        make_sale("b", currency="ZER"),
        make_sale("c", currency="NUL"),
    ]
    assert report(spark, lists, *sales) == count_by_value(
        [("a", None, None), ("b", 3e5, None), ("c", 3e5, None)]
    )


def test_stage_columns_match_zone_schemas(spark, lists):
    products_df, vendors_df, rates_df = lists
    priced_df = enrichment.price_sales(table(spark, SALE_SCHEMA, []), products_df)
    usd_df = enrichment.enrich_priced(priced_df, vendors_df, rates_df)
    assert priced_df.columns == schemas.PRICED_COLUMNS
    assert usd_df.columns == schemas.USD_COLUMNS
    assert enrichment.select_report_columns(usd_df).columns == schemas.REPORT_COLUMNS


def collect_usd_amounts(spark, pairs):
    amounts_df = table(spark, "amount long, rate double", pairs)
    return [
        row[0]
        for row in amounts_df.select(to_usd(col("amount"), col("rate"))).collect()
    ]


def test_conversion_rounds_half_away_from_zero(spark):
    pairs = [(1, 8.0), (-1, 8.0), (201, 200.0), (2500, 76.31517), (-1, 1000.0)]
    assert list(map(str, collect_usd_amounts(spark, pairs))) == [
        "0.13",
        "-0.13",
        "1.01",
        "32.76",
        "0.0",
    ]


EXCHANGE_RATES = st.sampled_from([8.0, 200.0, 1000.0, 0.4]) | st.floats(1e-3, 1e5)


@settings(max_examples=15, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**11), 10**11), EXCHANGE_RATES),
        min_size=100,
        max_size=300,
    )
)
def test_conversion_matches_decimal_rounding(spark, pairs):
    cent = Decimal("0.01")
    expected = [
        float(Decimal(repr(amount / rate)).quantize(cent, ROUND_HALF_UP))
        for amount, rate in pairs
    ]
    assert collect_usd_amounts(spark, pairs) == expected


def test_totals_are_exact_to_the_cent(spark):
    amounts_df = spark.range(100_000).select(lit(0.07).alias("amount_usd"))
    assert amounts_df.agg(sum_usd()).first()[0] == 7000.0
    assert amounts_df.limit(0).agg(sum_usd()).first()[0] == 0.0
