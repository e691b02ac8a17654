"""Test parallel parsing of multiline records. All files, including malformed ones, are synthetic."""

import csv
import random
from itertools import product

import pytest
from pyspark.sql.functions import array, col, spark_partition_id, substring_index, when
from pyspark.sql.types import StructType

from tests.record_model import record_lengths
from tests.rows import count_by_value, table
from tillroll.functions.quoting import COMMA_DIALECT, PIPE_DIALECT
from tillroll.plans import exports, profile
from tillroll.sources import records
from tillroll.sources.deliveries import Tally, UnaccountedError
from tillroll.sources.feeds import FeedFormat
from tillroll.sources.records import FramingRules
from tillroll.sources.snapshots import SnapshotTable


def split_size_conf(size: int) -> dict[str, str]:
    return {"spark.sql.files.maxPartitionBytes": str(size)}


def scan_folder_records(spark, folder, framing: FramingRules):
    lines_df = records.scan_lines(spark.read, str(folder))
    records_df = records.find_records(
        lines_df, framing, records.collect_line_stats(lines_df, framing.dialect)
    )
    return records_df.withColumn("file", substring_index("file", "/", -1))


def test_dialect_detects_single_line_records_and_parses_fields(spark):
    expected = {
        "a||b\\": ["a", None, "b\\"],
        '"a|b"|""|': ["a|b", "", None],
        r'"say \"hi\""|"say ""hi"""|"\\ \n"': ['say "hi"', 'say "hi"', r"\ \n"],
        '12" tray|"Big" pot| "x"': ['12" tray', '"Big" pot', ' "x"'],
        '"' + '\\"' * 50_000 + '"': ['"' * 50_000, None, None],
        'a|"cut': None,
        'a|"cut|""|c': None,
        'a|"cut|"b"|c': None,
        'a|"ends\\"': None,
        "old\rline\rends": None,
    }
    line, fields = col("line"), col("fields")
    lines_df = table(spark, "line string", zip(expected)).withColumn(
        "fields", PIPE_DIALECT.split(line)
    )
    values = array(
        *(PIPE_DIALECT.field(line, fields, position) for position in range(3))
    )
    assert (
        dict(
            lines_df.select(
                line, when(PIPE_DIALECT.stands_alone(line), values)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("framing", "split_bytes"),
    [
        (FramingRules(PIPE_DIALECT, fields=2, max_lines=4, wary=True), 997),
        (FramingRules(PIPE_DIALECT, fields=3, max_lines=50), 10**6),
        (FramingRules(COMMA_DIALECT, max_lines=2), 1500),
    ],
)
def test_parallel_parsing_matches_sequential_parsing(
    spark, tmp_path, configured, monkeypatch, framing, split_bytes
):
    rng = random.Random(split_bytes)
    sep = framing.dialect.separator
    tokens = ['"', f'"{sep}', f'{sep}"', f'"{sep}"', sep, "a", "a", "\\", "\r"]
    files = {
        "noise": [
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(4000)
        ],
        # Each line can open or close a record, depending on the quote state from the start of the file.
        "even": [f'a{sep}"', *[f'"{sep}"{sep}"', '"', '"'] * 40],
        "odd": [f'"{sep}'] * 201 + ["x"] * 30 + [f'"{sep}'] * 100,
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (
            name,
            first_line,
            line_count,
            "\n".join(lines[first_line - 1 : first_line - 1 + line_count]).removesuffix(
                "\r"
            ),
        )
        for name, lines in files.items()
        for first_line, line_count in record_lengths(lines, framing).items()
    ]
    assert sum(line_count > 1 for _, _, line_count, _ in expected) > 20
    monkeypatch.setattr(records, "_BLOCK_LINES", 7)
    with configured(split_size_conf(split_bytes)):
        assert count_by_value(
            scan_folder_records(spark, tmp_path, framing).drop("kind")
        ) == count_by_value(expected)


def test_single_line_records_are_read_in_splits_without_materialization(
    spark, tmp_path, configured, stored_steps
):
    (tmp_path / "large").write_text('a|"b|c"|12" tray\r\n' * 2000)
    with configured(split_size_conf(5000)):
        records_df = scan_folder_records(spark, tmp_path, FramingRules(PIPE_DIALECT))
        assert len(count_by_value(records_df.select(spark_partition_id()))) > 4
        assert count_by_value(records_df, "text", "kind") == {
            ('a|"b|c"|12" tray', "sound"): 2000
        }
    assert stored_steps == []


def test_feed_round_trips_special_characters_across_splits(spark, tmp_path, configured):
    alphabet = ["a", " ", '"', "\\", "|", "\n", "\r", "é"]
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(5)
            for chars in product(alphabet, repeat=size)
        ),
    ]
    rows = [(text, number, text, None, "x", text) for number, text in enumerate(texts)]
    ddl = "first string, number int, middle string, unused double, mark string, last string"
    feed = FeedFormat(StructType.fromDDL(ddl))
    feed.write(table(spark, ddl, rows).coalesce(1), str(tmp_path))
    with configured(
        split_size_conf(9001) | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        delivery = feed.receive(spark, [str(tmp_path)], None)
    assert count_by_value(delivery.rows) == count_by_value(rows)
    assert delivery.tally().reconciles and delivery.tally().skipped == 1


@pytest.mark.parametrize("split_bytes", [1201, 10**6])
def test_load_export_matches_csv_module(spark, tmp_path, configured, split_bytes):
    rng = random.Random(5)
    tokens = ["\n", "\n", '"', ",", "\r\n", " ", "é\\", "No.,Issue Date,note\n"]
    rows = [
        [
            str(number),
            *("".join(rng.choices(tokens, k=size)) or None for size in (2, number % 9)),
        ]
        for number in range(300)
    ]
    rows[7][2] = "a note that is longer than a split\n" * 100
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [["No.", "Issue Date", "note"], *rows]
        )
    expected, line_number = [], 2
    for row in rows:
        expected.append(
            (*row, line_number, 1 + sum(text.count("\n") for text in row if text))
        )
        line_number += expected[-1][-1]

    with configured(split_size_conf(split_bytes)):
        loaded = exports.load_export(
            spark, f"{tmp_path}/export.csv", f"{tmp_path}/table"
        )
        csv_profile = profile.profile_csv(spark, f"{tmp_path}/export.csv", "Issue Date")
    assert loaded.rows.columns[:3] == ["No.", "Issue Date", "note"]
    assert count_by_value(loaded.rows.drop("file_name")) == count_by_value(expected)
    assert (
        loaded.tally == Tally(line_number - 1, 300, line_number - 2, 0, 1)
        and loaded.rejected.isEmpty()
    )
    assert dict(
        count_by_value(csv_profile.counts.drop("total_rows")).keys()
    ) == count_by_value(row[1] for row in rows)
    assert (
        csv_profile.schema.simpleString()
        == "struct<No.:int,Issue Date:string,note:string>"
    )


def test_load_export_rejects_malformed_records_and_fails_on_count_mismatch(
    spark, tmp_path, monkeypatch
):
    lines = ["", "a,A,,first_line", '1,"cut', '2,"",3', "1,2,3,4,5", '4,"', 'lines",,']
    (tmp_path / "export.csv").write_text("\n".join(lines))
    load_args = (spark, f"{tmp_path}/export.csv", f"{tmp_path}/table")
    loaded = exports.load_export(*load_args)
    assert loaded.rows.columns[:5] == ["a0", "A1", "_c2", "first_line3", "first_line"]
    assert count_by_value(loaded.rows.drop("file_name")) == count_by_value(
        [("2", "", "3", None, 4, 1), ("4", "\nlines", None, None, 6, 2)]
    )
    assert count_by_value(loaded.rejected, "first_line", "raw_text") == count_by_value(
        [(3, lines[2]), (5, lines[4])]
    )

    original_find_records = records.find_records
    monkeypatch.setattr(
        records,
        "find_records",
        lambda *args: original_find_records(*args).filter("first_line != 4"),
    )
    with pytest.raises(UnaccountedError):
        exports.load_export(*load_args)
    assert SnapshotTable(spark, f"{tmp_path}/table/rows").versions() == [0]
