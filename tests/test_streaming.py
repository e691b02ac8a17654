"""Test the streaming jobs with restarts between micro-batches and a forced batch replay."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import filterfalse
from pathlib import Path

import pytest
from pyspark.sql.functions import col, datediff, lit, pmod, xxhash64

from tests.awkward_tables import DAYS
from tests.ledger_model import is_complete, simulate_days, with_reason
from tests.rows import (
    DUMP_SCHEMA,
    HOLD_SCHEMA,
    Landed,
    count_by_value,
    to_dump_rows,
    march,
    make_sale,
    table,
)
from tillroll.operators.enrichment import build_sales_report
from tillroll.plans.raw_dumps import parse_dumps
from tillroll.sources.layout import Inputs
from tillroll.sources.tables import TableCatalog
from tillroll.streaming.base import await_queries
from tillroll.streaming.holds import (
    CorrectionMatcher,
    StreamingHoldLedger,
    OverdueAlerter,
)
from tillroll.streaming.resends import ResendDeduplicator
from tillroll.streaming.routing import DumpRouter, UsdReporter
from tillroll.streaming.totals import VendorTotals

# Single-day, multi-day and empty micro-batches. One week of state spans up to four of them.
MICRO_BATCH_DAYS = [DAYS[:5], DAYS[5:6], [], DAYS[6:7], DAYS[7:12], DAYS[12:]]
WEEK = timedelta(days=7)


@pytest.fixture
def tables(spark, odd_tables):
    return TableCatalog(spark, odd_tables)


@pytest.fixture
def sales(tables):
    return to_dump_rows(tables.sales)


def run_micro_batches(
    folder: Path, start_job, batches, replay_after: int | None = 3
) -> None:
    """Run a job once per batch, simulating a crash before the commit of batch `replay_after`."""
    for batch_index, batch_df in enumerate(batches):
        batch_df.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream_df = batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
            f"{folder}/in"
        )
        await_queries(*start_job(stream_df))
        if batch_index == replay_after:
            delete_last_commits(folder)
            await_queries(*start_job(stream_df))


def delete_last_commits(folder: Path) -> None:
    commit_dirs = list(folder.glob("job/_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def split_into_micro_batches(df):
    return [df.filter(col("arrival_date").isin(days)) for days in MICRO_BATCH_DAYS]


def expected_corrections(sales, held_row):
    """Return the complete rows with the held row's sale ID that arrive one to seven days after it."""
    matching_rows = [
        row
        for row in sales
        if row.sale_id is not None and row.sale_id == held_row.sale_id
    ]
    return [
        row
        for row in filter(is_complete, matching_rows)
        if held_row.arrival_date < row.arrival_date <= held_row.arrival_date + WEEK
    ]


def test_streaming_ledger_matches_daily_batch_runs(spark, tables, sales, tmp_path):
    job = StreamingHoldLedger(spark, f"{tmp_path}/job", tables.opening_hold)
    run_micro_batches(tmp_path, job.start, split_into_micro_batches(tables.sales))
    valid_rows, ledger_rows = simulate_days(
        sales, list(count_by_value(tables.opening_hold).elements()), DAYS, True
    )
    final_ledger = [row[:-1] for row in ledger_rows if row[-1] == DAYS[-1]]
    assert count_by_value(job.valid.read()) == count_by_value(valid_rows)
    assert count_by_value(job.ledger().drop("held_from")) == count_by_value(
        final_ledger
    )


def test_corrections_are_matched_to_holds(spark, tables, sales, tmp_path):
    job = CorrectionMatcher(spark, f"{tmp_path}/job")
    run_micro_batches(tmp_path, job.start, split_into_micro_batches(tables.sales))
    assert count_by_value(job.pairs.read()) == count_by_value(
        (
            held_row.sale_id,
            held_row.arrival_date,
            correction.arrival_date,
            with_reason(held_row)[-1],
        )
        + (
            correction.quantity_sold,
            correction.vendor_id,
            correction.product_id != held_row.product_id,
        )
        for held_row in filterfalse(is_complete, sales)
        for correction in expected_corrections(sales, held_row)
    )


def test_each_overdue_hold_emits_one_alert(spark, tables, sales, tmp_path):
    job = OverdueAlerter(spark, f"{tmp_path}/job")
    run_micro_batches(tmp_path, job.start, split_into_micro_batches(tables.sales))
    assert count_by_value(job.alerts.read()) == count_by_value(
        (
            held_row.sale_id,
            held_row.vendor_id,
            with_reason(held_row)[-1],
            held_row.arrival_date,
            due_date,
        )
        for held_row in filterfalse(is_complete, sales)
        if (due_date := held_row.arrival_date + WEEK) < DAYS[-1]
        and not expected_corrections(sales, held_row)
    )


def test_deduplicates_resends_within_one_week(spark, tables, sales, tmp_path):
    job = ResendDeduplicator(spark, f"{tmp_path}/job")
    run_micro_batches(tmp_path, job.start, split_into_micro_batches(tables.sales))
    valid_rows = list(filter(is_complete, sales))
    rows_with_id = {row for row in valid_rows if row.sale_id is not None}
    possible_resends = {
        row._replace(arrival_date=row.arrival_date + timedelta(days=offset))
        for row in rows_with_id
        for offset in range(1, 8)
    }
    rows_without_id = [row for row in valid_rows if row.sale_id is None]
    assert count_by_value(job.passed()) == count_by_value(
        [*(rows_with_id - possible_resends), *rows_without_id]
    )


def test_dropped_duplicate_extends_deduplication_window(spark, tmp_path):
    job = ResendDeduplicator(spark, f"{tmp_path}/job")
    batches = [
        table(spark, DUMP_SCHEMA, [(*make_sale("s"), march(day))])
        for day in (1, 8, 15, 23)
    ]
    run_micro_batches(tmp_path, job.start, batches, replay_after=None)
    assert count_by_value(job.passed(), "arrival_date") == count_by_value(
        [(march(1),), (march(23),)]
    )


def test_ledger_handles_days_split_across_micro_batches(spark, tables, sales, tmp_path):
    job = StreamingHoldLedger(spark, f"{tmp_path}/job", tables.opening_hold)
    is_second_half = pmod(xxhash64("sale_date", "product_id"), lit(2)) == 0
    half_day_index = datediff("arrival_date", lit(DAYS[0])) * 2 + is_second_half.cast(
        "int"
    )
    batches = [
        tables.sales.filter(half_day_index.between(*bounds))
        for bounds in ((0, 7), (8, 12), (13, 999))
    ]
    run_micro_batches(tmp_path, job.start, batches, replay_after=2)
    valid_rows, ledger_rows = simulate_days(
        sales, list(count_by_value(tables.opening_hold).elements()), DAYS, True
    )
    assert count_by_value(job.valid.read()) == count_by_value(valid_rows)
    assert count_by_value(job.ledger().drop("held_from")) == count_by_value(
        r[:-1] for r in ledger_rows if r[-1] == DAYS[-1]
    )


def test_arrivals_are_stored_once_and_retained_only_while_batch_is_open(
    spark, tmp_path
):
    job = ResendDeduplicator(spark, f"{tmp_path}/job")
    days = [1, 2, 2, 2]
    batches = [
        table(spark, DUMP_SCHEMA, [(*make_sale(f"S{n}"), march(day))])
        for n, day in enumerate(days)
    ]
    run_micro_batches(tmp_path, job.start, batches)
    arrivals_df = spark.read.parquet(
        *map(str, tmp_path.glob("job/_arrivals/version-*"))
    )
    assert count_by_value(arrivals_df, "sale_id") == count_by_value(
        [("S1",), ("S2",), ("S3",)]
    )


def test_running_stream_quarantines_late_rows_and_continues(spark, tmp_path):
    job = ResendDeduplicator(spark, f"{tmp_path}/job")
    rows = [
        (*make_sale(sale_id), march(day))
        for sale_id, day in zip("abbcd", (1, 2, 2, 1, 3))
    ]
    (tmp_path / "in").mkdir()
    stream_df = spark.readStream.schema(DUMP_SCHEMA).parquet(f"{tmp_path}/in")
    [query] = job.start(stream_df, {"processingTime": "100 milliseconds"})
    try:
        for row in rows:
            table(spark, DUMP_SCHEMA, [row]).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert count_by_value(job.passed(), "sale_id") == count_by_value(
        [("a",), ("b",), ("d",)]
    )
    assert count_by_value(job.late.read()) == count_by_value([rows[3]])


def test_totals_include_late_sales_and_exclude_future_dated_sales(
    spark, tables, sales, tmp_path
):
    future_sale = Landed(*make_sale("s", sold=datetime(2090, 1, 1)), DAYS[0])
    job = VendorTotals(spark, f"{tmp_path}/job")
    run_micro_batches(
        tmp_path,
        job.start,
        split_into_micro_batches(
            tables.sales.union(table(spark, DUMP_SCHEMA, [future_sale]))
        ),
    )
    valid_rows = list(filter(is_complete, [*sales, future_sale]))
    dated_rows = [row for row in valid_rows if row.sale_date is not None]
    on_time_rows = [
        row
        for row in dated_rows
        if 0 <= (row.arrival_date - row.sale_date.date()).days <= 7
    ]
    counts, units = Counter(), Counter()
    for row in on_time_rows:
        counts[row.vendor_id, row.sale_date.date()] += 1
        units[row.vendor_id, row.sale_date.date()] += row.quantity_sold
    assert count_by_value(job.totals()) == count_by_value(
        (*key, counts[key], units[key]) for key in counts
    )
    assert count_by_value(job.set_aside()) == count_by_value(
        valid_rows
    ) - count_by_value(on_time_rows)


def test_totals_include_dump_delivered_weeks_late(spark, tmp_path):
    job = VendorTotals(spark, f"{tmp_path}/job")
    rows = [
        (*make_sale("s", sold=datetime(2024, 3, day)), march(day)) for day in (1, 21, 1)
    ]
    run_micro_batches(
        tmp_path, job.start, [table(spark, DUMP_SCHEMA, [row]) for row in rows]
    )
    assert count_by_value(job.totals()) == count_by_value(
        [("V1", march(1), 2, 2), ("V1", march(21), 1, 1)]
    )
    rewritten_df = spark.read.parquet(f"{job.folder}/daily_totals/version-00000002")
    assert count_by_value(rewritten_df) == count_by_value([("V1", march(1), 2, 2)])


def test_small_batch_rewrites_only_affected_ledger_bucket(spark, tmp_path):
    opening_hold_df = table(
        spark, HOLD_SCHEMA, [(*make_sale(f"S{n}", None), "old") for n in range(100)]
    )
    job = StreamingHoldLedger(spark, f"{tmp_path}/job", opening_hold_df, buckets=8)
    batches = [
        table(spark, DUMP_SCHEMA, [(*make_sale(f"S{day}"), march(day))])
        for day in (1, 2, 3)
    ]
    run_micro_batches(tmp_path, job.start, batches, replay_after=1)
    assert count_by_value(job.ledger(), "sale_id") == count_by_value(
        (f"S{n}",) for n in (0, *range(4, 100))
    )
    assert len(list(tmp_path.glob("job/ledger/version-*2/*.parquet"))) == 1


def test_streaming_report_matches_batch_report_for_out_of_order_input(
    spark, tables, tmp_path
):
    sales_df, *lookup_dfs = tables.sales_and_lists
    job = UsdReporter(spark, f"{tmp_path}/job")
    run_micro_batches(
        tmp_path,
        lambda stream_df: job.start(stream_df, *lookup_dfs),
        split_into_micro_batches(sales_df)[::-1],
    )
    assert count_by_value(job.report()) == count_by_value(
        build_sales_report(sales_df, *lookup_dfs)
    )


def test_landing_files_are_routed_exactly_once(spark, tables, tmp_path):
    landing = Inputs(spark, f"{tmp_path}/in").raw_landing
    job = DumpRouter(spark, f"{tmp_path}/job")
    for days in (DAYS[:3], DAYS[3:]):
        landing.write(tables.lines, days)
        await_queries(*job.start(landing.stream()))
    delete_last_commits(tmp_path)
    await_queries(*job.start(landing.stream()))
    parsed_rows = to_dump_rows(parse_dumps(spark, f"{tmp_path}/in", DAYS))
    assert count_by_value(job.valid.read()) == count_by_value(
        filter(is_complete, parsed_rows)
    )
    assert count_by_value(job.held.read()) == count_by_value(
        map(with_reason, filterfalse(is_complete, parsed_rows))
    )
