"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from tests.rows import count_by_value, table
from tillroll.operators.bloom import build_filter, probe_filter
from tillroll.operators.components import connected_components
from tillroll.operators.ranking import max_row_per_key, quantiles, running_totals
from tillroll.operators.sampling import stratified_sample
from tillroll.operators.sizing import repeat_rows
from tillroll.operators.timeline import as_of_join, with_nearest_non_null

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rng():
    return random.Random(11)


def random_timestamp(rng) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=rng.randrange(0, 500, 3))


def test_quantiles_use_nearest_rank_per_group(spark, rng):
    rows = [
        (f"k{rng.randrange(40)}", rng.choice([None, *range(-5, 9)])) for _ in range(500)
    ]
    percentiles = {"p25": 25, "p90": 90, "p100": 100}
    result_df = quantiles(
        table(spark, "k string, v int", [*rows, ("none", None)]),
        ["k"],
        "v",
        percentiles,
    )
    expected = [("none", None, None, None)]
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        expected.append(
            (
                key,
                *(values[-(-p * len(values) // 100) - 1] for p in percentiles.values()),
            )
        )
    assert count_by_value(result_df) == count_by_value(expected)


def test_max_row_per_key_orders_nulls_lowest_and_strings_by_code_point(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, None),
        ("a", 1, "B"),
        ("b", 1, "￮"),
        ("b", 1, "\U0001f9fe"),
    ]
    result_df = max_row_per_key(
        table(spark, "k string, n int, t string", rows), ["k"], ["n", "t"]
    )
    assert count_by_value(result_df) == count_by_value(
        [("a", 1, "B"), ("b", 1, "\U0001f9fe")]
    )


def test_running_totals_accumulate_across_blocks(spark, rng, configured):
    rows = [
        (rng.choice("aaab"), position, rng.randrange(100)) for position in range(600)
    ]
    input_df = table(spark, "k string, position int, v long", rows)
    with configured(NO_COALESCE_CONF):
        result_df = running_totals(input_df, ["k"], [desc("position")], {"s": col("v")})
    expected = []
    for key in "ab":
        group = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]
    assert count_by_value(result_df) == count_by_value(expected)


@pytest.mark.parametrize("ahead", [False, True])
def test_finds_nearest_non_null_within_and_across_blocks(spark, rng, configured, ahead):
    values = {
        (rng.choice("ab"), random_timestamp(rng)): rng.choice(
            [None, None, None, rng.random()]
        )
        for _ in range(150)
    }
    rows = [(*key, value) for key, value in values.items()]
    history_df = table(spark, "k string, at timestamp_ntz, v double", rows)
    with configured(NO_COALESCE_CONF):
        result_df = with_nearest_non_null(
            history_df, "k", "at", col("v"), "near", ahead=ahead
        )

    def find_nearest(key, timestamp):
        candidates = [
            (t, v)
            for k, t, v in rows
            if k == key
            and v is not None
            and t != timestamp
            and (t > timestamp) == ahead
        ]
        return (min if ahead else max)(candidates, default=(None, None))[1]

    assert count_by_value(result_df) == count_by_value(
        (*row, find_nearest(*row[:2])) for row in rows
    )


def test_as_of_join_handles_short_and_long_histories(spark, rng):
    keys = ["long"] * 12 + ["short", "brief", None]
    records = [
        (
            rng.choice(keys),
            rng.choice([None, *[random_timestamp(rng)] * 9]),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(200)
    ]
    facts = [
        (
            rng.choice([*keys, "unknown"]),
            rng.choice([None, *[random_timestamp(rng)] * 9]),
        )
        for _ in range(500)
    ]
    result_df = as_of_join(
        table(spark, "k string, at timestamp_ntz", facts),
        table(spark, "k string, since timestamp_ntz, v int", records),
        "k",
        "at",
        "since",
        "v",
    )

    def lookup_as_of(key, timestamp):
        candidates = [
            r[1:]
            for r in records
            if None not in (*r, timestamp) and r[0] == key and r[1] <= timestamp
        ]
        return max(candidates, default=(None, None))

    assert count_by_value(result_df) == count_by_value(
        (*fact, *lookup_as_of(*fact)) for fact in facts
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain = [f"c{n:03}" for n in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"a{n}") for n in range(200)),
        ("alone", "alone"),
    ]
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(100)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert count_by_value(
        connected_components(table(spark, "a string, b string", edges))
    ) == count_by_value(expected)


def test_repeat_rows_numbers_copies_across_partitions(spark):
    counts_df = table(
        spark, "k string, n long", [("once", 1), ("edge", 10_000), ("many", 45_001)]
    )
    repeated_df = repeat_rows(counts_df, col("n"), "number").withColumn(
        "task", spark_partition_id()
    )
    assert count_by_value(repeated_df, "k", "number") == count_by_value(
        (key, number)
        for key, n in count_by_value(counts_df)
        for number in range(1, n + 1)
    )
    assert len(count_by_value(repeated_df.filter("k = 'many'"), "task")) > 1


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, rng, configured
):
    stratum_sizes = {"one": 1, "exact": 200, "over": 201, "large": 6000}
    rows = [
        (name, rng.choice([None, rng.randrange(3000)]))
        for name, n in stratum_sizes.items()
        for _ in range(n)
    ]
    population_df = table(spark, "stratum string, v int", rows)
    sample_counts = count_by_value(
        stratified_sample(population_df, ["stratum"], 100, seed=1)
    )
    assert Counter((s, n) for s, _, n in sample_counts.elements()) == {
        (s, n): math.ceil(n / 100) for s, n in stratum_sizes.items()
    }
    assert not Counter(row[:2] for row in sample_counts.elements()) - count_by_value(
        rows
    )
    with configured(NO_COALESCE_CONF):
        assert (
            count_by_value(
                stratified_sample(
                    population_df.repartition(5), ["stratum"], 100, seed=1
                )
            )
            == sample_counts
        )
    assert (
        count_by_value(stratified_sample(population_df, ["stratum"], 100, seed=2))
        != sample_counts
    )


def test_duplicate_rows_are_sampled_individually(spark):
    value = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    population_df = spark.range(90_000).select(
        lit("all").alias("stratum"), value.alias("v")
    )
    sample_counts = count_by_value(
        stratified_sample(population_df, ["stratum"], 10, seed=1), "v"
    )
    assert sample_counts.total() == 9000
    assert abs(sample_counts[(-1,)] - 3000) < 5 * math.sqrt(3000)


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    ids_df = spark.range(100_000).select(
        "id", format_string("SALE%08d", "id").alias("key")
    )
    bloom_df = build_filter(ids_df.filter("id < 50000"), "key").cache()
    hit_counts = count_by_value(
        probe_filter(ids_df, "key", bloom_df, "hit").select(col("id") < 50_000, "hit")
    )
    assert hit_counts[True, False] == 0
    assert hit_counts[False, True] < 0.01 * 50_000
    assert bloom_df.count() * 64 < 2 * 50_000
    bloom_df.unpersist()


def test_empty_bloom_filter_matches_no_keys(spark):
    ids_df = table(spark, "key string", [("a",), ("",), (None,)])
    probed_df = probe_filter(ids_df, "key", build_filter(ids_df.limit(0), "key"), "hit")
    assert count_by_value(probed_df, "hit") == {(False,): 3}
