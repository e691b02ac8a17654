"""Tests for malformed dumps and lookup files, and pre-publish reconciliation. All corruption is synthetic."""

import pytest

from tests.folders import SAMPLE_FILES, write_lines, write_sample_files
from tests.rows import count_by_value, march
from tillroll.operators import ledger
from tillroll.plans import retention
from tillroll.sources import feeds
from tillroll.sources.archive import MonthlyArchive
from tillroll.sources.layout import Inputs
from tillroll.streaming.base import await_queries
from tillroll.streaming.totals import VendorTotals

BOTH_DAYS = [march(1), march(2)]
FIRST_DUMP_PATH = "Sales_Landing/SalesDump_01032024/dump.dat"
UNCLOSED_QUOTE_LINE = 'S10|"K1|2|W1|2024-02-27||EUR'
LINES_WITH_UNCLOSED_QUOTE = [
    UNCLOSED_QUOTE_LINE if n == 10 else f"S{n}|K1|2|W1|2024-02-27||EUR"
    for n in range(1000)
]


@pytest.fixture
def shop(tmp_path):
    write_sample_files(str(tmp_path / "in"))
    return str(tmp_path / "in"), str(tmp_path / "out")


def products(malformed_count: int, price: int = 45) -> list[str]:
    """Build the lines of a 100-product file in which `malformed_count` names have an unclosed quote."""
    header = SAMPLE_FILES["Products/products.dat"][0]
    names = [
        '"Cut' if 5 <= number < 5 + malformed_count else '"Kettle"'
        for number in range(100)
    ]
    return [
        header,
        *(f"K{n}|{name}|{price}|EUR|2024-01-05" for n, name in enumerate(names)),
    ]


def inject_row_loss(monkeypatch, module, func_name: str, condition: str) -> None:
    """Patch a pipeline step to drop rows matching `condition`, simulating data loss."""
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda *args: original_func(*args).filter(f"NOT ({condition})"),
    )


def test_archiving_preserves_every_line_of_malformed_dump(spark, shop, monkeypatch):
    write_lines(shop[0], FIRST_DUMP_PATH, LINES_WITH_UNCLOSED_QUOTE)
    zone = Inputs(spark, shop[0]).landing
    archive = MonthlyArchive(spark, f"{shop[1]}/Archive", zone.format.schema)
    inject_row_loss(monkeypatch, feeds, "find_records", "text LIKE 'T5%'")
    with pytest.raises(retention.UnconfirmedArchiveError, match="02032024"):
        retention.archive_old_days(zone, archive, march(30))
    assert zone.days() == [march(2)]
    assert count_by_value(archive.read(), "arrival_date") == {(march(1),): 999}
    assert count_by_value(
        archive.rejected.read_day(march(1)), "raw_line"
    ) == count_by_value([(UNCLOSED_QUOTE_LINE,)])

    monkeypatch.undo()
    assert retention.archive_old_days(zone, archive, march(30)) == [march(2)]


def test_stream_quarantines_malformed_line(spark, tmp_path):
    write_lines(
        f"{tmp_path}/in",
        FIRST_DUMP_PATH,
        [*LINES_WITH_UNCLOSED_QUOTE, 'S|K1|5|"W', '2"|2024-02-27||EUR'],
    )
    job = VendorTotals(spark, f"{tmp_path}/out")
    await_queries(*job.start(Inputs(spark, f"{tmp_path}/in").landing.stream()))
    assert count_by_value(job.totals(), "vendor_id", "row_count") == count_by_value(
        [("W1", 999), ("W\n2", 1)]
    )
    assert count_by_value(job.rejected.read()) == count_by_value(
        [("dump.dat", 11, UNCLOSED_QUOTE_LINE, march(1))]
    )
