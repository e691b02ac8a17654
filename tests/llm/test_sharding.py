"""Test that shards are balanced, contiguous, stratified by source and deterministic."""

from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm.sharding import assign_shards, write_shards

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCE_COUNTS = {"hot": 1000, "big": 700, None: 290, "small": 31, "one": 1}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, "text", source)
        for n, source in enumerate(Counter(SOURCE_COUNTS).elements())
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def test_shards_are_balanced_and_stratified_by_source(docs, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(docs, 24)
    base_size, remainder = divmod(sum(SOURCE_COUNTS.values()), 24)
    slots = [
        (shard, slot)
        for shard in range(24)
        for slot in range(base_size + (shard < remainder))
    ]
    assert count_by_value(assigned_df, "shard", "slot") == Counter(slots)
    counts = count_by_value(assigned_df, "shard", "source")
    assert all(
        abs(counts[s, source] - n / 24) < 2
        for s in range(24)
        for source, n in SOURCE_COUNTS.items()
    )


def test_rows_are_ordered_by_fractional_rank_then_seeded_hash(docs):
    hashed_rows = sorted(
        count_by_value(docs.selectExpr("xxhash64(0, doc_id)", "doc_id", "source"))
    )
    ranks, sort_keys = Counter(), []
    for doc_hash, doc_id, source in hashed_rows:
        sort_keys.append(
            (
                Fraction(2 * ranks[source] + 1, 2 * SOURCE_COUNTS[source]),
                doc_hash,
                doc_id,
            )
        )
        ranks[source] += 1
    assert len({fraction for fraction, _, _ in sort_keys}) < len(sort_keys)
    sorted_rows = sorted(
        count_by_value(assign_shards(docs, 7), "shard", "slot", "doc_id")
    )
    assert [row[-1] for row in sorted_rows] == [key[-1] for key in sorted(sort_keys)]


def test_assignment_depends_on_seed_but_not_partitioning(docs):
    baseline = count_by_value(assign_shards(docs, 5))
    assert baseline == count_by_value(assign_shards(docs.repartition(3), 5))
    assert (
        sum((baseline & count_by_value(assign_shards(docs, 5, seed=1))).values()) < 20
    )


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert slots == list(range(674))


def test_handles_null_ids_duplicate_rows_clashing_columns_and_fewer_rows_than_shards(
    spark,
):
    rows = [(*row, None) for row in corpora.make_edge_case_rows()]
    docs = corpora.with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "shard", "rank"
    )
    assigned_df = assign_shards(docs, 24)
    assert count_by_value(assigned_df, "doc_id", "text", "source") == Counter(rows)
    assert count_by_value(assigned_df, "shard", "slot") == Counter(
        (shard, 0) for shard in range(len(rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], DOCUMENTS_SCHEMA), 3).collect() == []
