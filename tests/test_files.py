"""Tests for settings, file formats, date-partitioned zones, snapshots and temporary storage."""

from dataclasses import replace
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from tests.folders import write_lines, get_partition_mtimes
from tests.rows import DUMP_SCHEMA, SALE_SCHEMA, count_by_value, march, make_sale, table
from tillroll.plans.raw_dumps import parse_dumps
from tillroll.schemas import schema_from_text
from tillroll.settings import HoldReasons, Settings
from tillroll.sources import storage
from tillroll.sources.formats import DelimitedFormat, ParquetFormat
from tillroll.sources.layout import Inputs
from tillroll.sources.snapshots import SnapshotTable
from tillroll.sources.zones import REPLACED_FOLDER, Zone

SPLITTABLE_SETTINGS = Settings(verbatim_inputs=False)


@pytest.fixture(params=[DelimitedFormat, ParquetFormat])
def zone(request, spark, tmp_path):
    return Zone(
        spark,
        str(tmp_path / "a zone"),
        "Sales_Dump",
        request.param(StructType.fromDDL(SALE_SCHEMA)),
    )


def test_schema_from_text_returns_nullable_columns():
    schema = schema_from_text(
        "A StringType,B IntegerType, C TimestampType,D DoubleType"
    )
    assert schema.simpleString() == "struct<A:string,B:int,C:timestamp_ntz,D:double>"
    assert all(column.nullable for column in schema)


@pytest.mark.parametrize(
    "text, message", [("Price FloatType", "'Price'"), ("Price", "name Type")]
)
def test_rejects_invalid_schema_text(text, message):
    with pytest.raises(ValueError, match=message):
        schema_from_text(f"Id StringType,{text}")


def test_loads_settings_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'repair = false\nutc_offset = "+05:30"\n[hold_reasons]\nvendor = "no vendor"\n'
    )
    assert Settings.from_toml(path) == Settings(
        repair=False, utc_offset="+05:30", hold_reasons=HoldReasons(vendor="no vendor")
    )


@pytest.mark.parametrize(
    "values",
    [
        {"utc_offset": "IST"},
        {"zone_format": "orc"},
        {"days_per_pass": 0},
        {"landing_schema": "A StringType"},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_delimited_format_round_trips_arbitrary_text(spark, tmp_path):
    alphabet = ["a", " ", '"', "\\", "|", "\n", "\r", "#", "é"]
    texts = [
        None,
        "x" * 10_000,
        *("".join(chars) for n in range(5) for chars in product(alphabet, repeat=n)),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    ddl = "first string, number int, last string"
    file_format = DelimitedFormat(StructType.fromDDL(ddl))
    file_format.write(table(spark, ddl, rows), str(tmp_path))
    assert count_by_value(file_format.read(spark, str(tmp_path))) == count_by_value(
        rows
    )


def test_timestamps_preserve_wall_clock_time_and_precision(spark, tmp_path):
    # The first timestamp does not exist in the session time zone (DST gap).
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 2, 3, 4, 5, 600_000),
        datetime(999, 1, 1, 0, 0, 0, 1),
    ]
    file_format = DelimitedFormat(
        StructType.fromDDL("At timestamp_ntz"), utc_offset="+05:30"
    )
    file_format.write(
        table(spark, "at timestamp_ntz", zip(timestamps)).coalesce(1), str(tmp_path)
    )
    [output_file] = tmp_path.glob("*.csv")
    assert output_file.read_text().splitlines() == [
        "At",
        "2024-03-10T02:30:00.000+05:30",
        "2024-01-02T03:04:05.600+05:30",
        "0999-01-01T00:00:00.000001+05:30",
    ]
    for offset in ("+05:30", "-08:00", "Z"):
        reader = replace(file_format, utc_offset=offset)
        assert count_by_value(reader.read(spark, str(tmp_path))) == count_by_value(
            zip(timestamps)
        )


@pytest.mark.parametrize(
    ("settings", "empty"), [(Settings(), ""), (SPLITTABLE_SETTINGS, None)]
)
def test_malformed_dump_line_nulls_only_invalid_fields(
    spark, tmp_path, settings, empty
):
    landing = Inputs(spark, str(tmp_path), settings).landing
    folder = Path(landing.folder(march(1)))
    folder.mkdir(parents=True)
    # Synthetic lines, intentionally malformed.
    lines = [
        "a|P1|x|V1|2024-02-01||USD",
        'b|P1|1|""|soon||USD',
        "c|P1|1",
        "d|P1|1|V1|2024-02-01||USD|more",
    ]
    (folder / "dump.dat").write_text("\n".join(lines))
    assert count_by_value(landing.read_day(march(1))) == count_by_value(
        [
            make_sale("a", None),
            make_sale("b", 1, empty, sold=None),
            make_sale("c", 1, None, sold=None, currency=None),
            make_sale("d"),
        ]
    )


def test_batch_and_line_readers_parse_value_formats_identically(spark, tmp_path):
    # Synthetic lines, most of them intentionally malformed.
    field_combinations = product(
        ["7", " 7", "7.0", "+7", "1,000"],
        [
            "2024",
            "2024-2-1",
            "2024-02-30",
            "2024-02-01",
            "2024-02-01 10:00",
            "2024-02-01 10:00:00",
        ],
        ["1.5", "12D", "1e3", "1.5 "],
    )
    lines = [
        f"s|P1|{quantity}|V1|{sale_date}|{amount}|USD"
        for quantity, sale_date, amount in field_combinations
    ]
    write_lines(str(tmp_path), "Sales_Landing/SalesDump_01032024/dump.dat", lines)
    batch_df = Inputs(spark, str(tmp_path)).landing.read([march(1)])
    assert count_by_value(batch_df) == count_by_value(
        parse_dumps(spark, str(tmp_path), [march(1)])
    )
    assert batch_df.dropna().count() == 2 * 2 * 1


def test_stored_records_match_file_bytes_with_max_records_per_file(spark, tmp_path):
    texts = [
        "plain",
        None,
        "",
        'a"b',
        "a|b\\",
        "ends\\",
        "a\nb",
        '"\n\n"\r\n',
        "\nName|N\n",
    ]
    file_format = DelimitedFormat(
        StructType.fromDDL("Name string, N int"), file_records=2
    )
    zone = Zone(spark, str(tmp_path), "Zone", file_format)
    rows = [(text, number, march(1)) for number, text in enumerate(texts)]
    zone.write(
        table(spark, "name string, n int, arrival_date date", rows).coalesce(1),
        [march(1)],
    )
    records = [
        line for line, _ in count_by_value(zone.stored_records([march(1)])).elements()
    ]
    records.sort(key=lambda record: record[-1])
    file_contents = [
        path.read_bytes() for path in sorted(Path(zone.folder(march(1))).glob("part-*"))
    ]
    expected_files = (
        ["Name|N", *records[start : start + 2], ""] for start in range(0, len(texts), 2)
    )
    assert file_contents == ["\n".join(lines).encode() for lines in expected_files]


def test_write_overwrites_only_specified_partitions(spark, zone):
    initial_rows = [
        (*make_sale(sale_id), march(day))
        for sale_id, day in (("a", 1), ("b", 2), ("c", 3))
    ]
    zone.write(table(spark, DUMP_SCHEMA, initial_rows), [march(1), march(2), march(3)])
    mtimes_before = get_partition_mtimes(zone, [march(1)])

    new_rows = [
        (*make_sale(sale_id), march(day))
        for sale_id, day in (("x", 1), ("y", 2), ("z", 4))
    ]
    zone.write(
        table(spark, DUMP_SCHEMA, new_rows), [march(2), march(3), march(4), march(5)]
    )
    assert count_by_value(zone.read_finished(zone.days())) == count_by_value(
        [initial_rows[0], *new_rows[1:]]
    )
    assert get_partition_mtimes(zone, [march(1)]) == mtimes_before
    assert sorted(path.name for path in Path(zone.parent).iterdir()) == [
        *(f"Sales_Dump_0{day}032024" for day in range(1, 6)),
        REPLACED_FOLDER,
    ]
    replaced_paths = [
        str(path) for path in Path(zone.parent, REPLACED_FOLDER).iterdir()
    ]
    assert count_by_value(
        zone.format.read(spark, replaced_paths), "sale_id"
    ) == count_by_value([("b",), ("c",)])


def test_partitions_are_chronological_across_years_and_leap_days(spark, zone):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), march(1)]
    zone.write(
        table(spark, DUMP_SCHEMA, [(*make_sale(str(day)), day) for day in days]), days
    )
    assert zone.days() == days
    assert count_by_value(
        zone.read_back(march(1), (0, 1, 2)), "sale_id", "days_back", "zone_name"
    ) == count_by_value(
        [
            ("2024-03-01", 0, "Sales_Dump_01032024"),
            ("2024-02-29", 1, "Sales_Dump_29022024"),
        ]
    )
    scanned_partitions = {
        Path(path).parent.name for path in zone.read_back(date(2024, 1, 1)).inputFiles()
    }
    assert scanned_partitions == {"Sales_Dump_31122023", "Sales_Dump_01012024"}


def test_reading_stale_partition_fails_until_rewritten(spark, zone):
    zone.write_day(table(spark, SALE_SCHEMA, [make_sale("a")]), march(1))
    zone.mark_stale([march(1), march(2)])
    assert zone.days() == [march(1)]
    with pytest.raises(FileNotFoundError, match="stale"):
        zone.read_finished([march(1)])
    zone.write_day(table(spark, SALE_SCHEMA, []), march(1))
    assert zone.read_finished([march(1)]).isEmpty()


def test_failed_multi_partition_write_leaves_zone_unchanged(spark, zone):
    sales_df = table(
        spark, DUMP_SCHEMA, [(*make_sale("a"), march(1)), (*make_sale("b"), march(2))]
    )
    zone.write(sales_df, [march(1), march(2)])
    failing_df = sales_df.repartition(2).withColumn(
        "sale_id", raise_error("made to fail")
    )
    with pytest.raises(Exception, match="made to fail"):
        zone.write(failing_df, [march(1), march(2)])
    assert count_by_value(zone.read_finished(zone.days())) == count_by_value(sales_df)
    assert len(list(Path(zone.parent).iterdir())) == 2


def test_failed_partition_overwrite_preserves_existing_data(spark, zone, monkeypatch):
    sales_df = table(
        spark, DUMP_SCHEMA, [(*make_sale("a"), march(1)), (*make_sale("b"), march(1))]
    )
    zone.write(sales_df, [march(1)])
    failing_expr = when(col("sale_id") == "b", raise_error("made to fail")).otherwise(
        "c"
    )
    with pytest.raises(Exception, match="made to fail"):
        zone.write_day(
            sales_df.repartition(2).withColumn("sale_id", failing_expr), march(1)
        )
    assert count_by_value(zone.read_finished([march(1)])) == count_by_value(sales_df)

    def fail_on_staging_move(spark, source, target, original_move=storage.move):
        if "_staging" in source:
            raise OSError("made to fail")
        original_move(spark, source, target)

    monkeypatch.setattr(storage, "move", fail_on_staging_move)
    with pytest.raises(OSError, match="made to fail"):
        zone.write(sales_df.limit(1), [march(1)])
    assert count_by_value(zone.read_finished([march(1)])) == count_by_value(sales_df)


def test_run_expires_only_its_own_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).write(spark.range(1))
    snapshots = SnapshotTable(spark, str(tmp_path), keep=2)
    for row_count in (2, 3, 4):
        snapshots.write(spark.range(row_count))
    assert snapshots.versions() == [0, 2, 3]
    assert snapshots.expired() == [snapshots.path(0)]


def test_failed_snapshot_write_keeps_previous_version_current(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    assert snapshots.read() is None
    snapshots.write(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        snapshots.write(
            spark.range(3).select(raise_error("made to fail").cast("long").alias("id"))
        )
    assert snapshots.read().count() == 3
    snapshots.write(spark.range(5))
    assert (snapshots.read().count(), snapshots.read(before=1).count()) == (5, 3)


def test_temporary_folder_is_under_shared_checkpoint_dir(spark):
    with storage.temporary_folder(spark) as folder:
        materialized_df = storage.materialize(spark.range(4), folder)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert folder.startswith(checkpoint_dir) and materialized_df.count() == 4
    assert not storage.exists(spark, folder)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
