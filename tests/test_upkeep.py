"""Tests for zone maintenance: pipeline restarts, restatement and archiving."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.folders import write_sample_files, get_partition_mtimes
from tests.rows import DUMP_SCHEMA, HOLD_SCHEMA, count_by_value, march, make_sale, table
from tillroll.cli import main
from tillroll.plans import retention
from tillroll.reports.holds import history_with_repair
from tillroll.sources.archive import MonthlyArchive
from tillroll.sources.layout import Inputs
from tillroll.sources.zones import Zone

BOTH_DAYS = [march(1), march(2)]
DUMPS = [
    (*make_sale("A", sold=datetime(2024, 1, 31, 23, 59, 59)), march(1)),
    (*make_sale("A", sold=datetime(2024, 1, 31, 23, 59, 59)), march(1)),
    (*make_sale(None, None, None, sold=None), march(1)),
    (*make_sale('"B|', vendor=""), march(2)),
    (*make_sale("C", sold=datetime(2023, 1, 1)), march(3)),
]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def shop(tmp_path):
    write_sample_files(str(tmp_path / "in"))
    return str(tmp_path / "in"), str(tmp_path / "out")


@pytest.fixture
def stores(spark, tmp_path):
    zone = Inputs(spark, str(tmp_path / "in")).landing
    zone.write(table(spark, DUMP_SCHEMA, DUMPS).coalesce(1), [*BOTH_DAYS, march(3)])
    return zone, MonthlyArchive(spark, str(tmp_path / "archive"), zone.format.schema)


def test_archiving_recovers_from_crash_without_losing_or_duplicating_rows(
    stores, monkeypatch, tmp_path
):
    zone, archive = stores
    recent_mtimes = get_partition_mtimes(zone, [march(3)])
    assert retention.archive_old_days(zone, archive, march(15)) == []
    assert retention.archive_old_days(zone, archive, march(16)) == [march(1)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Zone, "retire", stop)
        retention.archive_old_days(zone, archive, march(17))
    combined_df = retention.read_zone_with_archive(zone, archive)
    assert count_by_value(
        combined_df.drop("stored_in", "sale_month")
    ) == count_by_value(DUMPS)

    main(
        [
            "archive",
            f"--input={tmp_path}/in",
            f"--archive={archive.folder}",
            "--date=2024-03-17",
        ]
    )
    assert (zone.days(), archive.days()) == ([march(3)], BOTH_DAYS)
    assert get_partition_mtimes(zone, [march(3)]) == recent_mtimes
    assert archive.months() == ["2024-01", "2024-02", "unknown"]
    combined_df = retention.read_zone_with_archive(zone, archive)
    assert count_by_value(
        combined_df.drop("stored_in", "sale_month")
    ) == count_by_value(DUMPS)
    january_df = archive.read(["2024-01"])
    assert count_by_value(january_df, "sale_id") == count_by_value([("A",), ("A",)])
    assert all("sale_month=2024-01" in file for file in january_df.inputFiles())


def test_partially_archived_day_is_rewritten(spark, stores, monkeypatch):
    zone, archive = stores
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillroll.sources.storage.touch", stop)
        retention.archive_old_days(zone, archive, march(16))
    assert archive.months() and archive.read().count() == 0
    retention.archive_old_days(zone, archive, march(16))
    assert archive.read().count() == 3


def test_partition_is_kept_when_archive_verification_fails(spark, stores):
    zone, archive = stores
    retention.archive_old_days(zone, archive, march(17))
    zone.write(table(spark, DUMP_SCHEMA, [(*make_sale("other"), march(2))]), [march(2)])
    with pytest.raises(retention.UnconfirmedArchiveError, match="02032024"):
        retention.archive_old_days(zone, archive, date(2024, 4, 1))
    assert zone.days() == [march(2)]
    assert len(list(Path(zone.parent, "_retired").iterdir())) == 3


def test_hold_history_reports_each_outcome(spark):
    opening_ledger = [
        (*make_sale(sale_id, None), "old wording") for sale_id in ("A", "B", "C", None)
    ]
    dumps = [
        (*make_sale("A"), march(2)),
        (*make_sale("B", 3, None), march(2)),
        (*make_sale("C", None, None), march(2)),
        (*make_sale("C", 4, None), march(5)),
        (*make_sale(None), march(5)),
    ]
    history = history_with_repair(
        table(spark, DUMP_SCHEMA, dumps), table(spark, HOLD_SCHEMA, opening_ledger)
    )
    assert count_by_value(
        history.drop("product_id", "quantity_sold")
    ) == count_by_value(
        [
            ("A", "V1", "old wording", None, march(2), "released", None),
            ("B", "V1", "old wording", None, march(2), "repaired", None),
            ("C", "V1", "old wording", None, march(2), "replaced", None),
            ("C", "V1", "Qty_Sold Missing", march(2), march(5), "repaired", 3),
            (None, "V1", "old wording", None, None, "open", None),
        ]
    )
