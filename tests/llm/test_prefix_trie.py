"""Test the prefix trie against an in-memory reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.rows import count_by_value, table
from tillroll.llm.prefix_trie import build_prefix_trie, number_turns
from tillroll.llm.queries import shared_beginnings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_trie(rows, turnless=()) -> list[tuple]:
    """Compute each node's counts and digest by grouping conversations by every prefix."""
    turns = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(turns):
        path = tuple(turn[2:] for turn in sorted(turns[conv_id]))
        for depth in range(len(path) + 1):
            conv_ids[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    totals, nodes = {}, []
    for node in sorted(conv_ids, key=len, reverse=True):
        child_totals = [totals[(*node, child)] for child in children[node]]
        saved_tokens = (len(conv_ids[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(t[0] for t in child_totals) or 1, saved_tokens + sum(
            t[1] for t in child_totals
        )
        terminal_ids = ",".join(
            str(c) for c in conv_ids[node] if len(turns[c]) == len(node)
        )
        node_fields = (
            conv_ids[node][0],
            len(node),
            conv_ids[node[:-1]][0] if node else None,
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                *node_fields,
                len(conv_ids[node]),
                len(child_totals),
                *totals[node],
                digest,
            )
        )
    return nodes


def make_branching_conversations(seed: int) -> list[tuple]:
    """Generate conversations that share a prefix with an earlier one, then branch off or end."""
    rng, paths = random.Random(seed), [[]]
    for _ in range(60):
        base_path = rng.choice(paths[-8:])
        new_turns = [
            (rng.choice("uv"), "é" * rng.randrange(3)) for _ in range(rng.randrange(9))
        ]
        paths.append(base_path[: len(base_path) - rng.randrange(3)] + new_turns)
    ids = rng.sample(range(-(10**5), 10**5), len(paths))
    rows = [
        (c, 3 * n, *turn) for c, path in zip(ids, paths) for n, turn in enumerate(path)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("band_height", [3, 8, 1000])
def test_result_is_independent_of_band_height(spark, band_height):
    rows = make_branching_conversations(0)
    expected = reference_trie(rows)
    assert max(node[1] for node in expected) >= 27
    trie = build_prefix_trie(table(spark, TURNS_SCHEMA, rows), band_height=band_height)
    assert count_by_value(trie.nodes, *COUNT_COLUMNS) == count_by_value(
        node[:-1] for node in expected
    )
    assert count_by_value(trie.nodes.filter("depth = 0"), "n_nodes") == count_by_value(
        [(len(expected),)]
    )


def test_handles_nulls_ties_duplicates_long_texts_and_clashing_columns(spark):
    long_text = "😀" * 500_000
    rows = [
        *[(1, None, None, None), (1, 0, "a", "b"), (1, 0, "a", "b"), (1, 0, "a", "a")],
        *[(2, 5, "", ""), (2, 6, "a", "a"), (2, 7, "a", "b")],
        *[
            (3, 0, "a:", "b"),
            (4, 0, "a", ":b"),
            (5, 0, "u", long_text),
            (6, 9, "u", long_text),
        ],
        *[(7, 0, "u", "x"), (7, 1, "u", "y"), (8, 0, "u", "y"), (8, 1, "u", "x")],
        (None, 0, "u", "nobody's"),
    ]
    clashing_columns = {
        name: lit("extra") for name in ("depth", "node", "block", "place", "copy")
    }
    turns_df = table(spark, TURNS_SCHEMA, rows).withColumns(clashing_columns)
    conversations_df = table(spark, "conv_id long", zip([0, 1, 9, 9, None]))
    assert count_by_value(
        shared_beginnings(turns_df, conversations_df)
    ) == count_by_value(reference_trie(rows, turnless=[0, 9]))
    assert count_by_value(
        number_turns(turns_df).filter("conv_id = 1"), "depth", "text"
    ) == count_by_value(enumerate(["", "a", "b", "b"], 1))


def test_handles_long_and_heavily_duplicated_conversations_across_tasks(
    spark, configured
):
    rows = [(0, turn, "u", str(turn % 3)) for turn in range(900)]
    rows += [(1, turn, "u", str(turn % 3)) for turn in range(700)]
    rows += [
        (copy * 97, turn, "u", str(turn)) for copy in range(1, 600) for turn in range(2)
    ]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with configured(spark_conf):
        assert count_by_value(
            shared_beginnings(table(spark, TURNS_SCHEMA, rows))
        ) == count_by_value(reference_trie(rows))


def test_empty_input_returns_no_nodes_and_invalid_band_height_raises(spark):
    assert shared_beginnings(table(spark, TURNS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="two levels"):
        build_prefix_trie(table(spark, TURNS_SCHEMA, []), band_height=1)
