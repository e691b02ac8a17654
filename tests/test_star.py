"""Test the star schema: stable surrogate keys, late-arriving dimensions, and rerun or failed loads."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.folders import write_sample_files
from tests.rows import (
    DUMP_SCHEMA,
    PRODUCTS,
    VENDORS,
    count_by_value,
    march,
    make_sale,
    table,
)
from tillroll.cli import main
from tillroll.plans.star import SalesStarSchema
from tillroll.sources.snapshots import SnapshotTable


def load(spark, sales, products=(), vendors=()):
    """Build load inputs from (product, vendor) sales and (id, name, day of January) dimension rows."""

    def to_timestamp(day):
        return day and datetime(2024, 1, day)

    return (
        table(
            spark,
            DUMP_SCHEMA,
            [
                (*make_sale("S", 1, vendor_id, product_id), march(1))
                for product_id, vendor_id in sales
            ],
        ),
        table(
            spark,
            PRODUCTS,
            [(id_, name, 1, "USD", to_timestamp(day)) for id_, name, day in products],
        ),
        table(
            spark,
            VENDORS,
            [(id_, name, *[None] * 5, to_timestamp(day)) for id_, name, day in vendors],
        ),
    )


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_surrogate_keys_are_stable_across_renames_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    star = SalesStarSchema(spark, str(tmp_path))
    sales = [("late", "V"), ("old", "V"), ("old", "V"), (None, "never"), ("held", None)]
    assert star.load(
        "first", *load(spark, sales, [("old", "Pot", 5), (None, "No id", 5)])
    )
    initial_fact_mtimes = get_file_mtimes(tmp_path / "facts")

    product_updates = [
        ("late", None, None),
        ("old", "Pan", 6),
        ("old", "Wok", 4),
        ("a new one", "Cup", 1),
    ]
    second_load = load(
        spark, [("a new one", "V")], product_updates, [("V", "Ann", 1), ("V", "Bo", 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "staged", lambda *_: 1 / 0)
        star.load("second", *second_load)
    assert star.described_facts().count() == 4
    assert star.load("second", *second_load) and star.load_ids() == ["first", "second"]
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert not star.load("second", *second_load)
    assert (
        get_file_mtimes(tmp_path) == mtimes_before_rerun
        and initial_fact_mtimes.items() < mtimes_before_rerun.items()
    )

    assert star.facts().columns[5:] == ["product_key", "vendor_key"]
    denormalized_df = star.described_facts()
    expected_vendor = (1, "V", "Bo", True)
    assert count_by_value(denormalized_df, *denormalized_df.columns[5:]) == {
        (1, "late", None, True, *expected_vendor): 1,
        (2, "old", "Pan", True, *expected_vendor): 2,
        (0, None, None, False, 2, "never", None, False): 1,
        (3, "a new one", "Cup", True, *expected_vendor): 1,
    }


def test_overlapping_valid_zone_date_ranges_are_loaded_once(spark, tmp_path):
    write_sample_files(f"{tmp_path}/in")
    common_args = [
        f"--input={tmp_path}/in",
        f"--output={tmp_path}/out",
        "--first=2024-03-01",
    ]
    main(["refine", *common_args, "--last=2024-03-02"])
    main(["star", *common_args])
    main(["star", *common_args, "--last=2024-03-02"])
    facts_df = SalesStarSchema(spark, f"{tmp_path}/out/Star").described_facts()
    assert count_by_value(facts_df, "sale_id", "product_name") == count_by_value(
        [("T1", "Kettle | 2 l"), ("T2", "Baker's Tray"), ("T3", "Baker's Tray")]
    )
