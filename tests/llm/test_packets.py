"""Tests for packet routing through multi-stage shuffles and for deterministic task retries."""

from collections import Counter

import numpy as np
import pytest

from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm import packets
from tillroll.llm.keyed import add_unique_key


@pytest.mark.parametrize("buckets", [100, 1000, 100_000, 10_000_000])
def test_packet_count_is_bounded_by_fan_out(buckets):
    bucket_ids = np.random.default_rng(0).integers(buckets, size=50_000)
    packet_batch = packets.dispatch(bucket_ids, [np.arange(50_000)], buckets)
    assert len(packet_batch) <= packets.FAN_OUT
    unpacked_columns = packets.concat_columns(
        map(packets.unpack, packet_batch["packet"].to_pylist())
    )
    assert np.array_equal(np.sort(unpacked_columns[0]), np.arange(50_000))


def test_multi_stage_shuffle_colocates_equal_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(packets, "FAN_OUT", 3)
    monkeypatch.setattr(packets, "TASK_RECORDS", 200)

    def extract_fingerprints(batch):
        keys = batch["key"].to_numpy()
        return [(keys % 1500 * (keys % 3 > 0)) << 52, keys]

    texts_df = spark.range(2000).selectExpr("id AS key", "X'00' AS text")
    counts = Counter(key % 1500 * (key % 3 > 0) for key in range(2000))
    expected = [(key,) for key in range(2000) if counts[key % 1500 * (key % 3 > 0)] > 1]
    duplicates_df = packets.filter_by_fingerprint_frequency(
        texts_df, extract_fingerprints, ["print", "key"], 2000, repeated=True
    )
    assert count_by_value(duplicates_df, "key") == count_by_value(expected)


def test_add_unique_key_materializes_only_shuffled_input(spark):
    docs = corpora.make_documents_df(spark, [(1, "a"), (2, "b")])
    assert add_unique_key(docs).rows.inputFiles() == []
    materialized_df = add_unique_key(docs.repartition(2)).rows
    assert materialized_df.inputFiles() and count_by_value(
        materialized_df
    ) == count_by_value([(1, "a", 1), (2, "b", 2)])
