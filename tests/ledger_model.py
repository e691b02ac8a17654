"""Pure-Python, day-by-day reference implementation of the ledger, used to verify the Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from itertools import combinations_with_replacement, product

from tests.rows import make_sale

ID, QUANTITY, VENDOR = 0, 2, 3


def is_complete(row: tuple) -> bool:
    return row[QUANTITY] is not None and row[VENDOR] is not None


def with_reason(row: tuple) -> tuple:
    return (*row, "Qty_Sold Missing" if row[QUANTITY] is None else "Vendor_ID Missing")


def simulate_day(
    dump: list[tuple], ledger: list[tuple], repair: bool
) -> tuple[list, list]:
    """Process one day's dump and return the valid rows and the updated ledger."""
    if repair:
        dump = _fill_missing_fields(dump, ledger)
        incoming_ids = {row[ID] for row in dump} - {None}
        carryover_rows = [row for row in ledger if row[ID] not in incoming_ids]
    else:
        released_ids = {row[ID] for row in dump if is_complete(row)} & {
            row[ID] for row in ledger
        }
        released_ids.discard(None)
        removed_ids = released_ids | {None} if released_ids else set()
        carryover_rows = [row for row in ledger if row[ID] not in removed_ids]
    held_rows = [with_reason(row) for row in dump if not is_complete(row)]
    return [row for row in dump if is_complete(row)], held_rows + carryover_rows


def simulate_days(
    dumps: list[tuple], opening_ledger: list[tuple], days: Iterable[date], repair: bool
):
    """Return the valid rows and the ledger rows for all days, with the date appended to each."""
    valid_rows, ledger_rows, ledger = [], [], opening_ledger
    for day in days:
        daily_valid_rows, ledger = simulate_day(
            [row[:-1] for row in dumps if row[-1] == day], ledger, repair
        )
        valid_rows += [(*row, day) for row in daily_valid_rows]
        ledger_rows += [(*row, day) for row in ledger]
    return valid_rows, ledger_rows


def generate_all_histories(days: list[date]) -> tuple[list[tuple], list[tuple]]:
    """Generate dump rows and an opening ledger covering every short history, one per sale.

    Each sale has up to two rows per day, each with or without a quantity and a vendor. Values are
    non-monotonic across days, so that neither the first nor the last is always the maximum.
    """
    row_patterns = list(product((False, True), repeat=2))
    daily_cases = [
        (),
        *((pattern,) for pattern in row_patterns),
        *combinations_with_replacement(row_patterns, 2),
    ]
    opening_cases = [
        (),
        *((pattern,) for pattern in row_patterns),
        ((True, False), (False, True)),
    ]

    def make_rows(sale_id: str | None, case: tuple, base: int) -> list[tuple]:
        return [
            make_sale(
                sale_id,
                base + i if has_quantity else None,
                f"V{9 - base - i}" if has_vendor else None,
            )
            for i, (has_quantity, has_vendor) in enumerate(case)
        ]

    dumps = []
    opening_ledger = [(*make_sale(None, None), "no quantity")]
    for sale_index, (opening_case, *history) in enumerate(
        product(opening_cases, *[daily_cases] * len(days))
    ):
        opening_ledger += [
            (*row, "old wording")
            for row in make_rows(f"S{sale_index}", opening_case, 4)
        ]
        for day_index, (day, case) in enumerate(zip(days, history)):
            dumps += [
                (*row, day)
                for row in make_rows(
                    f"S{sale_index}", case, (6, 2, 5, 1)[day_index % 4]
                )
            ]
    dumps += [
        (*row, day) for day in days for row in make_rows(None, tuple(row_patterns), 1)
    ]
    return dumps, opening_ledger


def _fill_missing_fields(dump: list[tuple], ledger: list[tuple]) -> list[tuple]:
    ledger_values = defaultdict(list)
    for row, field in product(ledger, (QUANTITY, VENDOR)):
        if row[ID] is not None and row[field] is not None:
            ledger_values[row[ID], field].append(row[field])
    return [
        tuple(
            (
                max(ledger_values.get((row[ID], field), ()), default=None)
                if value is None
                else value
            )
            for field, value in enumerate(row)
        )
        for row in dump
    ]
