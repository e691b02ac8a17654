"""Generator for small test tables full of edge cases.

All values are synthetic. Keys have low cardinality, so they repeat and collide, and are skewed
towards one hot key. The text deliberately contains characters that need escaping in delimited
files.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INT_MAX = 2**31 - 1

# The range has gaps, and spans a leap day and a daylight saving time transition.
DAYS = [
    date(2024, 2, 14) + timedelta(days=offset)
    for offset in (0, 1, 2, 6, 9, 10, 14, 15, 16, 17, 18, 24, 25, 26, 27, 32)
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    " Plain  ",
    "PLAIN",
    "a|b",
    'say "hi"',
    "back\\slash",
    "ends\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "it's, ok",
    "ÄÖ",
    "äö",
    "商店",
    "\U0001f9fe",
    "￮",
]
RAW_FIELD_VALUES = {
    "id": ["S1", "", " S2", '"S3"', '"a|b"', '""', "x\\"],
    "quantity": [
        "3",
        "",
        "-4",
        "+5",
        "007",
        " 6",
        "6.0",
        "x",
        "2147483648",
        '"8"',
        "1,200",
    ],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "2024-03-10 02:30:00",
        "2024-03-01 24:00:00",
        "2024-3-1",
        "2024-03-01T10:00:00",
        "0000-00-00",
        "",
        '"2024-01-05"',
        "2024",
    ],
    "amount": ["", "1.5", "-2", ".5", "5.", ".", "1e3", "NaN", "12d", "12,50", " 1"],
}

_SALE_FIELDS = [
    ("sale_id", pa.string()),
    ("product_id", pa.string()),
    ("quantity_sold", pa.int32()),
    ("vendor_id", pa.string()),
    ("sale_date", pa.timestamp("us")),
    ("sale_amount", pa.float64()),
    ("sale_currency", pa.string()),
]
_PRODUCT_FIELDS = [
    ("product_id", pa.string()),
    ("product_name", pa.string()),
    ("product_price", pa.int32()),
    ("product_price_currency", pa.string()),
    ("product_updated_date", pa.timestamp("us")),
]
_VENDOR_FIELDS = [
    ("vendor_id", pa.string()),
    ("vendor_name", pa.string()),
    *(
        (f"vendor_add_{part}", pa.string())
        for part in ("street", "city", "state", "country", "zip")
    ),
    ("vendor_updated_date", pa.timestamp("us")),
]
_RATE_FIELDS = [
    ("currency", pa.string()),
    ("currency_code", pa.string()),
    ("exchange_rate", pa.float64()),
    ("currency_updated_date", pa.timestamp("us")),
]
_TICKET_VALUES = {
    "ticket_number": ["7000000001", "12"],
    "plate": ["AB-1", "1"],
    "issue_date": ["01/02/2023", " 01/02/2023", "02/30/2023", "", None],
    "violation_code": ["1", "-2147483648", None],
    "vehicle_make": TEXTS,
    "vehicle_year": ["1999", "+2001"],
    "street_name": TEXTS,
    "house_number": ["12", "12", "12", "12D"],
    "fine_amount": ["30", "32.5"],
    "due_date": ["2023-01-29", None],
    "logged_at": ["2023-01-29", "2024-03-10 02:30:00"],
    "is_paid": ["true", "FALSE"],
    "officer_note": TEXTS,
    "hearing_result": [None],
}


def write(folder: Path, scale: int = 1, seed: int = 7) -> str:
    """Write all tables to ``folder`` as Parquet. A scale of 0 produces empty tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int) -> str | None:
        valid_key = f"{prefix}{rng.randrange(cardinality)}"
        malformed_keys = [
            None,
            "",
            " ",
            valid_key.lower(),
            f" {valid_key}",
            f'#{prefix}|"\n\\',
        ]
        return rng.choices(
            [valid_key, f"{prefix}0", choice(malformed_keys)], [80, 8, 12]
        )[0]

    def random_timestamp(
        base_date: date = DAYS[6], lookback_days: int = 30
    ) -> datetime | None:
        day = datetime.combine(
            base_date - timedelta(days=rng.randrange(-2, lookback_days)), time()
        )
        time_of_day = choice(
            [
                timedelta(),
                timedelta(),
                timedelta(hours=2, minutes=30, microseconds=1999),
            ]
        )
        return None if rng.random() < 0.05 else day + time_of_day

    def random_currency() -> str | None:
        return choice(
            [
                "USD",
                "USD",
                "EUR",
                "EUR",
                "OCT",
                "TWO",
                "ZER",
                "NUL",
                "eur ",
                "XXX",
                "",
                None,
            ]
        )

    def make_sale(day: date) -> list:
        quantities = [rng.randint(1, 4), None, choice([0, -3, 900, INT_MAX])]
        [quantity] = rng.choices(quantities, [70, 25, 5])
        vendor_id = random_key("V", 40) if rng.random() < 0.75 else None
        amount = choice([None, None, 0.0, -0.0, 12.0, 2.5e10, 1e-7])
        sale_date = random_timestamp(day, choice([3, 10, 120]))
        return [
            random_key("S", 700),
            random_key("P", 30),
            quantity,
            vendor_id,
            sale_date,
            amount,
            random_currency(),
        ]

    def make_product(cardinality: int) -> list:
        price = choice([None, 0, 1, 3, 4, 201, 5000, -2, 300_000])
        return [
            random_key("P", cardinality),
            choice(TEXTS),
            price,
            random_currency(),
            random_timestamp(),
        ]

    def make_vendor(cardinality: int) -> list:
        address_parts = [
            choice([None, "", "North", "NORTH", "South"]) for _ in range(3)
        ]
        zip_code = choice([None, "", "0012", " 0012", "77", "78", "79"])
        return [
            random_key("V", cardinality),
            choice(TEXTS),
            choice(TEXTS),
            *address_parts,
            zip_code,
            random_timestamp(),
        ]

    def make_raw_line() -> str:
        field_types = ("id", "id", "quantity", "id", "date", "amount", "id", "id")
        fields = [
            choice(RAW_FIELD_VALUES[field_type])
            for field_type in field_types[: choice([1, 6, 7, 7, 7, 7, 7, 8])]
        ]
        return choice(["|".join(fields)] * 20 + ["", "   ", "\t"])

    def write_table(name: str, columns: list, make_row, num_rows: int) -> None:
        rows = [make_row() for _ in range(num_rows * scale)]
        rows += rng.sample(rows, len(rows) // 10)
        if name == "sales_landing":
            rows += [
                [*row[:-1], choice(DAYS)] for row in rng.sample(rows, len(rows) // 5)
            ]
        schema = pa.schema(columns)
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )

    arrival_field = ("arrival_date", pa.date32())
    rates = [
        ("USD", 1.0),
        ("EUR", 0.905917),
        ("OCT", 8.0),
        ("TWO", 200.0),
        ("TWO", 3.0),
    ]
    rates += [("ZER", 0.0), ("NUL", None), (None, 2.0), ("", -4.0)]
    rates_iter = iter(rates * scale)
    hold_reasons = ["Qty_Sold Missing", "Vendor_ID Missing", "no vendor"]
    write_table(
        "sales_landing",
        [*_SALE_FIELDS, arrival_field],
        lambda: [*make_sale(day := choice(DAYS)), day],
        2000,
    )
    write_table(
        "opening_hold",
        [*_SALE_FIELDS, ("hold_reason", pa.string())],
        lambda: [*make_sale(DAYS[0]), choice(hold_reasons)],
        200,
    )
    write_table(
        "landing_lines",
        [("line", pa.string()), arrival_field],
        lambda: [make_raw_line(), choice(DAYS)],
        600,
    )
    write_table("product_list", _PRODUCT_FIELDS, lambda: make_product(24), 36)
    write_table("product_updates", _PRODUCT_FIELDS, lambda: make_product(34), 400)
    write_table("vendor_list", _VENDOR_FIELDS, lambda: make_vendor(36), 50)
    write_table("vendor_updates", _VENDOR_FIELDS, lambda: make_vendor(50), 300)
    write_table(
        "usd_rates",
        _RATE_FIELDS,
        lambda: [choice(TEXTS), *next(rates_iter), random_timestamp()],
        len(rates),
    )
    write_table(
        "rate_history",
        _RATE_FIELDS,
        lambda: [choice(TEXTS), *choice(rates), random_timestamp()],
        200,
    )
    ticket_fields = [(name, pa.string()) for name in _TICKET_VALUES]
    write_table(
        "parking_tickets",
        ticket_fields,
        lambda: [choice(v) for v in _TICKET_VALUES.values()],
        200,
    )
    return str(folder)
