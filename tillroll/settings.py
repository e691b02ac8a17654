"""Configuration for the daily jobs, loadable from a TOML file."""

import re
import tomllib
from dataclasses import dataclass
from pathlib import Path

from tillroll.schemas import LANDING_SCHEMA_TEXT, SALE_COLUMNS, schema_from_text


@dataclass(frozen=True)
class HoldReasons:
    """Reason labels written to the hold ledger. A sale missing both fields gets ``quantity``."""

    quantity: str = "Qty_Sold Missing"
    vendor: str = "Vendor_ID Missing"


@dataclass(frozen=True)
class Settings:
    """Options shared by the daily jobs.

    Attributes:
        landing_schema: The sales dump schema as ``name Type`` pairs. Fields beyond the required
            seven are passed through to the valid and hold zones.
        repair: Fill a resent sale's missing values from its held rows before validating it.
        hold_reasons: Labels for newly held sales. Existing ledger rows keep their labels.
        utc_offset: The offset appended to timestamps in text zones, such as ``+05:30``.
        zone_format: ``text`` for pipe-delimited output zones, or ``parquet``.
        text_compression: ``gzip`` or ``none`` for files in text zones. ``auto`` uses gzip unless
            the source data of a write is smaller than 1 MiB.
        verbatim_inputs: Allow line breaks in quoted input fields, and read ``""`` as an empty
            string rather than null. When disabled, each line is a separate record.
        max_record_lines: A quote left open for more lines than this is treated as malformed.
        max_damaged_share: The maximum fraction of malformed records in a reference list. Above
            this threshold the whole list is rejected.
        use_accepted_lists: Join against the lists stored by ``plans.lists.accept_lists`` rather
            than the raw input files.
        checksum_inputs: Also checksum input contents for change detection, for upstream systems
            that preserve a file's name, size and modification time.
        file_records: The maximum number of records per file in a text zone.
        allow_missing_dumps: Treat a run date without a dump folder as a day without sales.
        days_per_pass: The number of run dates a date-range job processes per batch.
    """

    landing_schema: str = LANDING_SCHEMA_TEXT
    repair: bool = True
    hold_reasons: HoldReasons = HoldReasons()
    utc_offset: str = "Z"
    zone_format: str = "text"
    verbatim_inputs: bool = True
    max_record_lines: int = 1000
    max_damaged_share: float = 0.05
    use_accepted_lists: bool = False
    checksum_inputs: bool = False
    file_records: int = 1_000_000
    allow_missing_dumps: bool = False
    days_per_pass: int = 62
    text_compression: str = "auto"

    def __post_init__(self) -> None:
        declared = {
            name.lower() for name in schema_from_text(self.landing_schema).names
        }
        if missing := [name for name in SALE_COLUMNS if name not in declared]:
            raise ValueError(f"landing_schema lacks {', '.join(missing)}")
        if not re.fullmatch(r"Z|[+-]\d\d:\d\d", self.utc_offset):
            raise ValueError(
                f"utc_offset must be 'Z' or like '+05:30', not {self.utc_offset!r}"
            )
        if self.zone_format not in ("text", "parquet"):
            raise ValueError(
                f"zone_format must be 'text' or 'parquet', not {self.zone_format!r}"
            )
        if self.text_compression not in ("auto", "gzip", "none"):
            raise ValueError("text_compression must be 'auto', 'gzip' or 'none'")
        if min(self.days_per_pass, self.file_records, self.max_record_lines) < 1:
            raise ValueError(
                "days_per_pass, file_records and max_record_lines must be at least 1"
            )
        if not 0 <= self.max_damaged_share <= 1:
            raise ValueError("max_damaged_share must lie between 0 and 1")

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys match the attribute names."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        reasons = HoldReasons(**config.pop("hold_reasons", {}))
        return cls(hold_reasons=reasons, **config)
