"""Parse results and line count reconciliation for external input files."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame


class UnaccountedError(RuntimeError):
    """Raised when counts do not reconcile, meaning lines or rows were lost or duplicated."""


@dataclass(frozen=True)
class Tally:
    """Line and record counts for a set of files, broken down by parse outcome.

    Attributes:
        lines: The total number of lines, counted in a separate pass before parsing.
        records: The number of well-formed records.
        record_lines: The number of lines spanned by well-formed records.
        rejected: The number of malformed lines.
        skipped: The number of blank and header lines.
    """

    lines: int = 0
    records: int = 0
    record_lines: int = 0
    rejected: int = 0
    skipped: int = 0

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(*map(sum, zip(astuple(self), astuple(other))))

    @property
    def reconciles(self) -> bool:
        """Whether the well-formed, malformed and skipped lines add up to the total line count."""
        return self.lines == self.record_lines + self.rejected + self.skipped


@dataclass(frozen=True)
class ParsedDelivery:
    """The result of parsing a set of input files once.

    Attributes:
        rows: The well-formed records, cast to the schema's types.
        rejected: Each malformed ``raw_line``, with its ``file_name`` and ``line_no``.
        tallies: Counts for each non-empty file, keyed by file path.
    """

    rows: DataFrame
    rejected: DataFrame
    tallies: Mapping[str, Tally]

    def tally(self, folder_name: str | None = None) -> Tally:
        """Sum the counts over all files, or only over those in the named folder."""
        paths = (
            path for path in self.tallies if folder_name in (None, path.split("/")[-2])
        )
        return sum(map(self.tallies.get, paths), Tally())
