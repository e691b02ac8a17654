"""Tests that shuffle task count, not task size, grows with the input. All data is synthetic."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.folders import write_lines
from tests.rows import (
    DUMP_SCHEMA,
    HOLD_SCHEMA,
    SALE_SCHEMA,
    count_by_value,
    march,
    make_sale,
    table,
)
from tillroll.operators import ledger, replay
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.sizing import get_shuffle_partitions, source_bytes
from tillroll.plans import exports
from tillroll.reports import feed
from tillroll.sources import tasks
from tillroll.sources.layout import OutputDatasets
from tillroll.sources.storage import materialize


@pytest.fixture
def as_if_large(spark, monkeypatch, configured):
    """Context manager that simulates large inputs and records each write's shuffle partitions."""

    @contextmanager
    def simulate_large_input(method: str, task_bytes: int = 200):
        partition_counts = []
        original_write = getattr(DataFrameWriter, method)

        def write_spy(*args, **kwargs):
            partition_counts.append(get_shuffle_partitions(spark))
            original_write(*args, **kwargs)

        with monkeypatch.context() as patch, configured(
            {"spark.sql.shuffle.partitions": "1"}
        ):
            patch.setattr(tasks, "TASK_BYTES", task_bytes)
            patch.setattr(DataFrameWriter, method, write_spy)
            yield partition_counts
            assert get_shuffle_partitions(spark) == 1

    return simulate_large_input


def test_overlapping_contexts_use_max_partition_count(spark):
    initial_partitions = get_shuffle_partitions(spark)
    small, large, larger = (
        tasks.tasks_sized_for(spark.range(num_tasks * tasks.TASK_BYTES // 16))
        for num_tasks in (1, 50, 90)
    )
    large.__enter__()
    assert get_shuffle_partitions(spark) == 50
    with small:
        assert get_shuffle_partitions(spark) == 50
        with larger:
            large.__exit__(None, None, None)
        assert get_shuffle_partitions(spark) == 90
    assert get_shuffle_partitions(spark) == initial_partitions


def test_ledger_sort_partitions_scale_with_hold_count(spark, tmp_path, monkeypatch):
    dumps = table(
        spark, DUMP_SCHEMA, [(*make_sale(f"T{n}", None), march(1)) for n in range(50)]
    )
    hold_intervals = replay.spells_with_repair(
        dumps, table(spark, HOLD_SCHEMA, []), scratch=str(tmp_path)
    )
    expected = count_by_value(
        replay.build_daily_ledgers(hold_intervals, march(1), march(2))
    )
    min_partitions = spark.sparkContext.defaultParallelism + 10
    monkeypatch.setattr(
        tasks, "TASK_BYTES", 2 * source_bytes(hold_intervals) // min_partitions
    )
    ledgers = replay.build_daily_ledgers(hold_intervals, march(1), march(2))
    assert ledgers.rdd.getNumPartitions() >= min_partitions
    assert count_by_value(ledgers) == expected and expected.total() == 100


def test_audit_sample_partitions_scale_with_input_size(spark, tmp_path, as_if_large):
    rows = [(*make_sale(f"T{n % 250}"), march(1)) for n in range(300)]
    sales = materialize(table(spark, DUMP_SCHEMA, rows).coalesce(1), str(tmp_path))
    expected = count_by_value(feed.audit_sample(sales))
    with as_if_large("parquet", task_bytes=1000) as partition_counts:
        assert count_by_value(feed.audit_sample(sales)) == expected
    assert min(partition_counts[:2]) > 1 and expected.total() == 3


def test_write_day_partitions_scale_with_input_size(spark, tmp_path, as_if_large):
    sales = materialize(
        table(spark, SALE_SCHEMA, [make_sale("a"), make_sale("b")]).coalesce(1),
        str(tmp_path),
    )
    zone = OutputDatasets(spark, f"{tmp_path}/out").valid
    with as_if_large("save", task_bytes=1000) as partition_counts:
        zone.write_day(sales.distinct(), march(1))
    assert partition_counts[0] > 1
    assert count_by_value(zone.read_day(march(1))) == count_by_value(sales)


def test_marks_released_sales_without_sorting(spark, configured):
    valid_df = table(
        spark,
        SALE_SCHEMA,
        [make_sale("a"), make_sale("a"), make_sale("b"), make_sale(None)],
    )
    previous_ledger = table(
        spark,
        HOLD_SCHEMA,
        [(*make_sale(key, None), "no quantity") for key in ("a", "a", None)],
    )
    refined_day = ledger.RefinedDay(
        valid_df, previous_ledger.limit(0), previous_ledger.limit(0)
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcome = refined_day.outcome(previous_ledger)
        assert "Sort" not in outcome._jdf.queryExecution().executedPlan().toString()
        assert count_by_value(outcome, "sale_id", "status") == count_by_value(
            [("a", "released"), ("a", "released"), ("b", "valid"), (None, "valid")]
        )


def test_load_export_partitions_scale_with_input_size(spark, tmp_path, as_if_large):
    write_lines(
        str(tmp_path), "in/export.csv", ["id,note", *(f'{n},"a\nb"' for n in range(20))]
    )
    with as_if_large("parquet", task_bytes=1000) as partition_counts:
        loaded = exports.load_export(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    # The first write stages the lines. The next three read them, and the last writes the records.
    assert min(partition_counts[1:4]) > 1
    assert count_by_value(
        loaded.rows.select(col("id").cast("int"), "note", "first_line")
    ) == count_by_value((n, "a\nb", 2 + 2 * n) for n in range(20))


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_skew_safe_join_shuffles_no_extra_columns(spark, configured, how):
    sales = table(
        spark, "product_id string, units int", [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    prices = table(
        spark, "product_id string, price int", [("a", 5), ("a", 6), ("c", 7), (None, 8)]
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(shuffle_join_conf):
        joined = skew_safe_join(sales, prices, "product_id", how)
        plan_nodes = [joined._jdf.queryExecution().executedPlan()]
        column_counts = []
        for node in plan_nodes:
            plan_nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
            if node.nodeName() == "Exchange":
                column_counts.append(node.output().size())
        assert len(column_counts) == 2 and max(column_counts) == 2
        assert count_by_value(joined) == count_by_value(
            sales.join(prices, "product_id", how)
        )
