"""Tests for model accuracy on holdout dates, data leakage and edge-case handling."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.rows import (
    DUMP_SCHEMA,
    PRODUCTS,
    VENDORS,
    count_by_value,
    march,
    make_sale,
    table,
)
from tillroll.models import anomalies, demand, holds, recommendations, segments
from tillroll.sources.tables import TableCatalog

CUTOFF_DATE = march(11)


@pytest.fixture(scope="module")
def tables(spark, medium_tables):
    return TableCatalog(spark, medium_tables)


@pytest.fixture(scope="module")
def odd(spark, odd_tables):
    return TableCatalog(spark, odd_tables)


@pytest.fixture(scope="module")
def valid(tables):
    return to_pandas(tables.sales).dropna(subset=["quantity_sold", "vendor_id"])


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_release_probabilities_are_discriminative_and_calibrated(tables, valid):
    predictions = to_pandas(
        holds.predict_release_probabilities(tables.sales, march(1), march(10))
    )
    arrivals = set(zip(valid.sale_id, valid.arrival_date))
    is_released = pd.Series(
        any(
            (row.sale_id, row.held_on + timedelta(days=n)) in arrivals
            for n in range(1, 8)
        )
        for row in predictions.itertuples()
    )
    assert area_under_curve(predictions.release_probability, is_released) > 0.64
    assert predictions.release_probability.mean() == pytest.approx(
        is_released.mean(), abs=0.05
    )


def test_release_probabilities_do_not_leak_future_arrivals(odd):
    full_predictions = to_pandas(
        holds.predict_release_probabilities(odd.sales, march(1), march(3)).orderBy(
            "sale_id", "held_on"
        )
    )
    truncated_df = odd.sales.where(col("arrival_date") <= march(3))
    truncated_predictions = to_pandas(
        holds.predict_release_probabilities(truncated_df, march(1), march(3)).orderBy(
            "sale_id", "held_on"
        )
    )
    pd.testing.assert_frame_equal(full_predictions, truncated_predictions)
    assert (
        len(full_predictions)
        and full_predictions.release_probability.between(0, 1).all()
    )


def test_quantity_estimates_beat_median_baseline(tables, valid):
    examples = valid[(valid.quantity_sold > 0) & valid.product_id.notna()]
    holdout = examples[examples.arrival_date >= CUTOFF_DATE].merge(
        to_pandas(holds.estimate_quantities(tables.sales, CUTOFF_DATE))
    )
    median = examples[examples.arrival_date < CUTOFF_DATE].quantity_sold.median()
    assert len(holdout) == (examples.arrival_date >= CUTOFF_DATE).sum()
    mean_abs_log_error = np.abs(
        np.log(holdout.estimated_quantity / holdout.quantity_sold)
    ).mean()
    assert (
        mean_abs_log_error
        < 0.55 * np.abs(np.log(median / holdout.quantity_sold)).mean()
    )


def test_quantity_estimates_do_not_leak_future_quantities(odd):
    estimates = count_by_value(holds.estimate_quantities(odd.sales, CUTOFF_DATE))
    perturbed_quantity = when(col("arrival_date") >= CUTOFF_DATE, 50).otherwise(
        col("quantity_sold")
    )
    perturbed_df = odd.sales.withColumn("quantity_sold", perturbed_quantity)
    assert (
        count_by_value(holds.estimate_quantities(perturbed_df, CUTOFF_DATE))
        == estimates
    )
    assert estimates and all(1 <= quantity < float("inf") for *_, quantity in estimates)


def test_vendor_ranking_beats_most_frequent_vendors_baseline(tables, valid):
    examples = valid[valid.product_id.notna()]
    holdout = examples[examples.arrival_date >= CUTOFF_DATE]
    top_vendors = (
        examples[examples.arrival_date < CUTOFF_DATE].vendor_id.value_counts().index[:3]
    )
    hits = len(
        holdout.merge(to_pandas(holds.rank_likely_vendors(tables.sales, CUTOFF_DATE)))
    )
    assert hits > 1.6 * holdout.vendor_id.isin(top_vendors).sum()


def test_unseen_product_falls_back_to_most_frequent_vendors(spark):
    training_pairs = (
        [("P1", "rare")]
        + [("P2", "busy")] * 3
        + [("P2", "second")] * 2
        + [("P3", "tied")]
    )
    rows = [
        (*make_sale("s", 1, vendor, product), march(1))
        for product, vendor in training_pairs
    ]
    rows += [
        (*make_sale("s", 1, "later", product), CUTOFF_DATE)
        for product in ("P1", "new", None)
    ]
    assert count_by_value(
        holds.rank_likely_vendors(table(spark, DUMP_SCHEMA, rows), CUTOFF_DATE)
    ) == count_by_value(
        [("P1", 1, "rare"), ("P1", 2, "busy"), ("P1", 3, "second")]
        + [("new", 1, "busy"), ("new", 2, "second"), ("new", 3, "rare")]
    )


def test_forecast_beats_naive_last_week_baseline(tables, valid):
    positive_sales = valid[valid.quantity_sold > 0]

    def sum_weekly_units(sales, week_start):
        in_week = sales.sale_date.between(
            week_start, week_start + timedelta(days=7), inclusive="left"
        )
        totals = sales[in_week].groupby("product_id").quantity_sold.sum()
        return totals.reindex(forecast.index, fill_value=0)

    forecast = to_pandas(demand.forecast_units(tables.sales, CUTOFF_DATE)).set_index(
        "product_id"
    )
    last_week = sum_weekly_units(
        positive_sales[positive_sales.arrival_date < CUTOFF_DATE], datetime(2024, 3, 4)
    )
    actual = sum_weekly_units(positive_sales, datetime(2024, 3, 11))
    assert (forecast.last_week_units == last_week).all()
    assert (forecast.forecast_units - actual).abs().sum() < 0.8 * (
        last_week - actual
    ).abs().sum()


@pytest.mark.parametrize("days", [3, 10, 70])
def test_forecast_matches_constant_demand_for_any_history_length(spark, days):
    dates = [CUTOFF_DATE - timedelta(days=n) for n in range(1, days + 1)]
    rows = [
        (*make_sale("s", 2, sold=datetime.combine(day, datetime.min.time())), day)
        for day in dates
    ]
    rows += [
        (*make_sale("ahead", 9, product="P2", sold=datetime(2025, 1, 1)), dates[0]),
        (*make_sale("late", 9), CUTOFF_DATE),
    ]
    forecasts = {
        row[0]: row[2]
        for row in count_by_value(
            demand.forecast_units(table(spark, DUMP_SCHEMA, rows), CUTOFF_DATE)
        )
    }
    assert forecasts == pytest.approx({"P1": 14, "P2": 0})


def test_segments_explain_most_of_the_variance(tables):
    segmented = to_pandas(
        segments.segment_vendors(tables.sales, tables.vendors)
    ).set_index("vendor_id")
    sales_by_vendor = to_pandas(tables.sales).groupby("vendor_id")
    assert (segmented.row_count == sales_by_vendor.size()[segmented.index]).all()
    assert (
        segmented.product_count == sales_by_vendor.product_id.nunique()[segmented.index]
    ).all()
    assert (
        segmented.active_days == sales_by_vendor.arrival_date.nunique()[segmented.index]
    ).all()
    features = pd.concat(
        [np.log1p(segmented.iloc[:, :2]), segmented.iloc[:, 2:4]], axis=1
    )
    features = (features - features.mean()) / features.std()
    squared_residuals = (
        features - features.groupby(segmented.segment).transform("mean")
    ) ** 2
    assert set(segmented.segment) == set(range(5))
    assert squared_residuals.sum().sum() < 0.3 * (features**2).sum().sum()


def test_identical_vendors_share_a_segment(spark):
    vendors_df = table(
        spark,
        VENDORS,
        [(vendor_id, *[None] * 7) for vendor_id in ("V1", "V2", "V2", None)],
    )
    sales_df = table(
        spark,
        DUMP_SCHEMA,
        [
            (*make_sale("s", vendor=vendor_id), march(1))
            for vendor_id in ("V1", "V2", "V3", None)
        ],
    )
    assert count_by_value(
        segments.segment_vendors(sales_df, vendors_df), "vendor_id", "segment"
    ) == count_by_value([("V1", 0), ("V2", 0)])


@pytest.mark.parametrize("source", ["tables", "odd"])
def test_recommendations_are_novel_complete_and_beat_popularity_baseline(
    request, source
):
    tables = request.getfixturevalue(source)
    cutoff_date = march(4)
    sales = to_pandas(tables.sales).dropna(subset=["product_id", "vendor_id"])
    has_known_keys = sales.product_id.isin(to_pandas(tables.products).product_id)
    has_known_keys &= sales.vendor_id.isin(to_pandas(tables.vendors).vendor_id)
    sales = sales[has_known_keys & (sales.quantity_sold > 0)]
    history = sales[sales.arrival_date < cutoff_date]
    vendor_counts = history.groupby("product_id").vendor_id.nunique()
    products_by_popularity = vendor_counts.sort_values(
        ascending=False, kind="stable"
    ).index
    holdout_pairs = set(
        zip(
            *(
                sales[sales.arrival_date >= cutoff_date][key]
                for key in ("vendor_id", "product_id")
            )
        )
    )
    recommended = to_pandas(
        recommendations.recommend_products(
            tables.sales, tables.products, tables.vendors, cutoff_date
        )
    )

    baseline_hits = 0
    for vendor, sold_products in (
        history.groupby("vendor_id").product_id.agg(set).items()
    ):
        candidates = [
            product
            for product in products_by_popularity
            if product not in sold_products
        ]
        vendor_recs = recommended[recommended.vendor_id == vendor]
        assert sorted(vendor_recs.rank_no) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert vendor_recs.product_id.is_unique and set(vendor_recs.product_id) <= set(
            candidates
        )
        baseline_hits += sum(
            (vendor, product) in holdout_pairs for product in candidates[:5]
        )
    if source == "tables":
        assert (
            len(holdout_pairs & set(zip(recommended.vendor_id, recommended.product_id)))
            > 2 * baseline_hits
        )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    pair_counts = Counter(
        (f"V{rng.randrange(30)}", f"P{int(rng.expovariate(0.05))}") for _ in range(600)
    )
    pair_counts.update(
        ("sells most", product) for product in sorted({p for _, p in pair_counts})[2:]
    )
    products_by_vendor = {
        vendor: {p for v, p in pair_counts if v == vendor} for vendor, _ in pair_counts
    }
    vendor_counts = Counter(product for _, product in pair_counts)

    def tf_idf(vendor, product):
        return pair_counts[vendor, product] * math.log(
            (len(products_by_vendor) + 1) / vendor_counts[product]
        )

    peer_groups = {
        v: {
            "everyone",
            *sorted(products_by_vendor[v], key=lambda p: (-tf_idf(v, p), p))[:2],
        }
        for v in products_by_vendor
    }

    def score(vendor, product):
        peer_lists = (
            [v for v in products_by_vendor if group in peer_groups[v]]
            for group in peer_groups[vendor]
        )
        return max(
            sum(product in products_by_vendor[v] for v in peers) / (len(peers) + 3)
            for peers in peer_lists
        )

    expected = []
    for vendor, sold_products in products_by_vendor.items():
        ranked = sorted(
            vendor_counts.keys() - sold_products,
            key=lambda product: (-score(vendor, product), product),
        )
        expected += [
            (vendor, rank, product) for rank, product in enumerate(ranked[:5], 1)
        ]

    sales_df = table(
        spark,
        DUMP_SCHEMA,
        [(*make_sale("s", 1, *pair), march(1)) for pair in pair_counts.elements()],
    )
    products_df = table(
        spark, PRODUCTS, [(product, *[None] * 4) for product in vendor_counts]
    )
    vendors_df = table(
        spark, VENDORS, [(vendor, *[None] * 7) for vendor in products_by_vendor]
    )
    recommended_df = recommendations.recommend_products(
        sales_df, products_df, vendors_df, CUTOFF_DATE, signatures=2
    )
    assert count_by_value(recommended_df) == count_by_value(expected)


def test_injected_anomalies_score_high_with_correct_reason(tables):
    sales_df, *lookup_dfs = tables.sales_and_lists
    normal_df = (
        sales_df.dropna(subset=sales_df.columns[:5])
        .orderBy(xxhash64("sale_id"))
        .limit(20)
    )
    anomaly_overrides = {
        "quantity": ("quantity_sold", col("quantity_sold") * 200),
        "currency": ("sale_currency", lit("???")),
        "delay": ("sale_date", lit("2031-01-01").cast("timestamp_ntz")),
        "vendor": ("vendor_id", lit("nobody")),
    }
    for reason, (column, value) in anomaly_overrides.items():
        sales_df = sales_df.union(
            normal_df.withColumns({"sale_id": lit(reason), column: value})
        )
    scored = to_pandas(anomalies.score_sales(sales_df, *lookup_dfs))
    is_injected = scored.sale_id.isin(anomaly_overrides)
    assert area_under_curve(scored.score, is_injected) > 0.9
    assert (scored.main_reason == scored.sale_id)[is_injected].mean() > 0.8
    assert 0 < scored.needs_review.mean() < 0.05


def test_every_valid_sale_gets_one_finite_score(odd):
    scored_df = anomalies.score_sales(*odd.sales_and_lists)
    assert count_by_value(scored_df, *odd.sales.columns) == count_by_value(
        odd.sales.dropna(subset=["quantity_sold", "vendor_id"])
    )
    assert all(
        0 <= score < float("inf") for (score,) in count_by_value(scored_df, "score")
    )
