"""Record boundary detection for delimited files that are read in parallel splits.

A quoted field may contain line breaks, so a line alone does not show whether it starts a record.
Spark's CSV reader handles this by assigning each file to one task, where an unclosed quote then
consumes the rest of the file. This module instead reads files as lines, in splits of any size:

1. A first pass collects line statistics per file. If every line is a complete record, the file is
   neither copied nor shuffled.
2. The lines of the other files are materialized and numbered using a prefix sum over the splits.
3. A line that ends inside quotes is linked to the next line that closes them, if the two delimit
   a valid record. This shuffles only a few numbers for each line that contains a quote.
4. A line can both close one link and open the next. In such a chain every other link is a record,
   and that parity is propagated across blocks by another prefix sum.

The result is equivalent to parsing each file sequentially and resuming at the next line whenever
a line does not start a valid record. Only that line is marked as malformed.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    exists,
    explode,
    expr,
    lag,
    length,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.quoting import Dialect
from tillroll.sources.storage import materialize

SOUND = "sound"
HEADER = "header"
BLANK = "blank"
DAMAGED = "damaged"

# Minimum number of lines in each block used to track quote state.
_BLOCK_LINES = 2**18

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FramingRules:
    """Constraints that a multiline record must satisfy in addition to valid quoting.

    Attributes:
        header: Whether each file's first record contains the column names.
        fields: If set, the exact number of fields a multiline record must have.
        max_lines: Maximum lines per record. Limits how much two stray quotes can enclose.
        wary: Reject a multiline record if its last line and an earlier line each have ``fields``
            fields on their own. When values rarely contain a separator, such lines are complete
            records between two stray quotes.
    """

    dialect: Dialect
    header: bool = False
    fields: int | None = None
    max_lines: int = 100_000
    wary: bool = False


@dataclass(frozen=True)
class FileLineStats:
    """A file's total line count and the number of lines that are not complete records."""

    lines: int
    irregular: int


@dataclass(frozen=True)
class FileQuoteBoundaries:
    """Whether a file may close a previously opened quote, and whether it may end inside one."""

    closes: bool = False
    opens: bool = False


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | Iterable[str]
) -> DataFrame:
    """Read each ``line`` with its ``file`` and ``split``. Only a line feed terminates a line."""
    files = reader.format("text").schema("line string").option("lineSep", "\n")
    return files.load(paths if isinstance(paths, str) else list(paths)).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        "line",
    )


def collect_line_stats(lines: DataFrame, dialect: Dialect) -> dict[str, FileLineStats]:
    """Collect per-file line counts in one pass. The result is no larger than Spark's file index."""
    irregular_count = count_if(~dialect.stands_alone(col("line")))
    file_counts = lines.groupBy("file").agg(count("*"), irregular_count).collect()
    return {file: FileLineStats(*counts) for file, *counts in file_counts}


def collect_quote_boundaries(
    lines: DataFrame, dialect: Dialect
) -> dict[str, FileQuoteBoundaries]:
    """Collect the quote state of each file's first and last quote-terminating line, if any."""
    line = col("line")
    continuation = concat(lit('"'), line)
    boundaries_df = (
        lines.filter(line.contains('"') & ~dialect.ends_in_quotes(continuation))
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file", "split")
        .agg(
            min_by(dialect.ends_outside_quotes(continuation), "place").alias("closes"),
            max_by(dialect.ends_in_quotes(line), "place").alias("opens"),
        )
        .groupBy("file")
        .agg(min_by("closes", "split"), max_by("opens", "split"))
    )
    return {
        file: FileQuoteBoundaries(*flags) for file, *flags in boundaries_df.collect()
    }


def find_records(
    lines: DataFrame,
    framing: FramingRules,
    files: Mapping[str, FileLineStats],
    scratch: str | None = None,
) -> DataFrame:
    """Assemble lines into records using per-file stats. Each line belongs to exactly one record.

    Returns:
        Each record's ``file``, 1-based ``first_line``, ``line_count``, ``text`` and ``kind``
        (``sound``, ``header``, ``blank`` or ``damaged``). ``first_line`` is null for a headerless
        file in which every line is a complete record.
    """
    irregular_files = [file for file, stats in files.items() if stats.irregular]
    if files and (framing.header or len(irregular_files) == len(files)):
        return _assemble_multiline_records(
            lines, framing, bool(irregular_files), scratch
        )
    null_line_numbers = {
        name: lit(None).cast("long") for name in ("line_no", "header_no")
    }
    regular_df = lines.filter(~col("file").isin(irregular_files)).withColumns(
        null_line_numbers
    )
    records = _classify_records(_to_single_line_records(regular_df, lit(True)))
    if not irregular_files:
        return records
    return records.union(
        _assemble_multiline_records(
            lines.filter(lines.file.isin(irregular_files)), framing, True, scratch
        )
    )


def log_malformed_lines(records: DataFrame) -> None:
    """Log a warning for each file with malformed lines, for use by readers that drop them."""
    malformed_by_file = records.filter(col("kind") == DAMAGED).groupBy("file")
    for row in malformed_by_file.agg(count("*"), F.min("first_line")).collect():
        _log.warning("%s: %d damaged lines are left out, the first being line %d", *row)


def _assemble_multiline_records(
    lines: DataFrame,
    framing: FramingRules,
    has_irregular_lines: bool,
    scratch: str | None,
) -> DataFrame:
    numbered_df = _add_line_numbers(lines, framing.header, scratch)
    is_valid = (
        framing.dialect.stands_alone(col("line")) if has_irregular_lines else lit(True)
    )
    if not has_irregular_lines or framing.max_lines == 1:
        return _classify_records(_to_single_line_records(numbered_df, is_valid))
    span_lines_df = _find_multiline_spans(numbered_df, framing).select(
        "file_no",
        "first_line",
        explode(sequence("first_line", "line_no")).alias("line_no"),
    )
    # Materialize for accurate size stats: if small, it is broadcast and the lines are not shuffled.
    span_lines_df = materialize(span_lines_df, scratch)
    join_keys = ["file_no", "line_no"]
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    spans = numbered_df.join(span_lines_df, join_keys).groupBy(
        "file", "header_no", "first_line"
    )
    merged_df = _merge_spans(spans.agg(sorted_lines.alias("lines")), framing)
    return _classify_records(
        _to_single_line_records(
            numbered_df.join(span_lines_df, join_keys, "anti"), is_valid
        ).union(merged_df)
    )


def _merge_spans(spans: DataFrame, framing: FramingRules) -> DataFrame:
    """Merge each span's ``lines`` into one record, or keep them separate if ``wary`` rejects it."""
    dialect = framing.dialect
    lines = col("lines")
    should_split = lit(False)
    if framing.wary and framing.fields > 1:

        def has_all_fields(line: Column) -> Column:
            return dialect.count_separators(line, quoted_too=True) == framing.fields - 1

        # A last line that opens no quote starts no link, so splitting does not affect chain parity.
        last_line = element_at(lines, -1)
        earlier_lines = F.slice(lines, 1, size(lines) - 1)
        should_split = (
            has_all_fields(last_line)
            & ~dialect.ends_in_quotes(last_line)
            & exists(earlier_lines, has_all_fields)
        )
    record_texts = when(col("apart"), lines).otherwise(array(array_join(lines, "\n")))
    exploded_df = spans.withColumn("apart", should_split).select(
        "*", posexplode(record_texts).alias("at", "text")
    )
    return exploded_df.select(
        "file",
        "header_no",
        col("first_line") + col("at"),
        when(col("apart"), 1).otherwise(size(lines)),
        "text",
        ~col("apart") | dialect.stands_alone(col("text")),
    )


def _to_single_line_records(lines: DataFrame, is_valid: Column) -> DataFrame:
    records = lines.select("file", "header_no", "line_no", lit(1), "line", is_valid)
    return records.toDF(
        "file", "header_no", "first_line", "line_count", "text", "sound"
    )


def _classify_records(records: DataFrame) -> DataFrame:
    text = col("text")
    kind = (
        when(col("first_line") == col("header_no"), HEADER)
        .when(_is_blank(text), BLANK)
        .when(col("sound"), SOUND)
        .otherwise(DAMAGED)
    )
    without_trailing_cr = when(
        text.endswith("\r"), substring(text, 1, length(text) - 1)
    )
    text = without_trailing_cr.otherwise(text).alias("text")
    return records.select("file", "first_line", "line_count", text, kind.alias("kind"))


def _is_blank(line: Column) -> Column:
    return ltrim(line).isin("", "\r")


def _add_line_numbers(lines: DataFrame, header: bool, scratch: str | None) -> DataFrame:
    """Add each line's ``line_no``, its file's ``header_no``, and a compact ``file_no`` key."""
    # Materialize to keep the IDs stable: another scan may assign splits to tasks differently.
    indexed_df = materialize(
        lines.withColumn("place", monotonically_increasing_id()), scratch
    )
    file_window = Window.partitionBy("file")
    offset = F.sum("lines").over(file_window.orderBy("split")) - col("last")
    split_offsets_df = (
        indexed_df.groupBy("file", "split")
        .agg(
            count("*").alias("lines"),
            F.max("place").alias("last"),
            F.min(when(lit(header) & ~_is_blank(col("line")), col("place"))).alias(
                "top"
            ),
        )
        .withColumn("shift", offset)
        .select(
            "file",
            "split",
            "shift",
            F.min("last").over(file_window).alias("file_no"),
            F.min(col("top") + col("shift")).over(file_window).alias("header_no"),
        )
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    numbered_df = indexed_df.join(
        materialize(split_offsets_df, scratch), ["file", "split"]
    )
    return numbered_df.select("file", "file_no", "header_no", line_no, "line")


def _find_multiline_spans(numbered_df: DataFrame, framing: FramingRules) -> DataFrame:
    """Return the line range of each multiline record, from ``first_line`` to ``line_no``."""
    block_window = Window.partitionBy("file_no", "block").orderBy("line_no")
    last_break = F.max(when(col("first_line").isNull(), col("stop_no"))).over(
        block_window
    )
    chains_df = (
        _find_quote_links(numbered_df, framing)
        .withColumn("stop_no", row_number().over(block_window))
        .withColumn("last_break", last_break)
        .withColumn("links", col("stop_no") - coalesce("last_break", lit(0)))
    )
    file_window = Window.partitionBy("file_no").orderBy("block")
    chain_window = Window.partitionBy("file_no", "chain").orderBy("block")
    carryover_df = (
        chains_df.groupBy("file_no", "block")
        .agg(
            max_by("links", "line_no").alias("links"),
            F.max("last_break").alias("last_break"),
        )
        .withColumn("chain", count("last_break").over(file_window))
        .withColumn("links", F.sum("links").over(chain_window))
        .select(
            "file_no", "block", lag("links", 1, 0).over(file_window).alias("carried")
        )
    )
    prior_link_count = when(col("last_break").isNull(), col("carried")).otherwise(0)
    return (
        chains_df.filter(col("first_line").isNotNull())
        .join(carryover_df, ["file_no", "block"])
        .filter((col("links") + prior_link_count) % 2 == 1)
        .select("file_no", "first_line", "line_no")
    )


def _find_quote_links(numbered_df: DataFrame, framing: FramingRules) -> DataFrame:
    """Return each quote-terminating line with the ``first_line`` of the record it could close."""
    dialect, line = framing.dialect, col("line")
    continuation = concat(lit('"'), line)
    block_size = max(_BLOCK_LINES, 2 * framing.max_lines)
    # Blocks overlap: each also gets the preceding lines in which one of its records may start.
    primary_block, overlap_block = (
        expr(f"(line_no + {offset}) div {block_size}")
        for offset in (0, framing.max_lines)
    )
    quote_states_df = (
        numbered_df.filter(line.contains('"'))
        .withColumn("opens", dialect.ends_in_quotes(line))
        .withColumn("stays", dialect.ends_in_quotes(continuation))
        .withColumn("closes", dialect.ends_outside_quotes(continuation))
        .select(
            *("file_no", "line_no", "opens", "stays", "closes"),
            when(col("opens"), dialect.count_separators(line)).alias("opened"),
            when(expr("stays OR closes"), dialect.count_separators(continuation)).alias(
                "added"
            ),
            explode(sequence(primary_block, overlap_block)).alias("block"),
        )
    )
    block_window = Window.partitionBy("file_no", "block").orderBy("line_no")
    start = lag(struct("line_no", "opens", "opened", "added")).over(block_window)
    within_max_lines = col("line_no") - col("start.line_no") < framing.max_lines
    is_linked = col("start.opens") & col("closes") & within_max_lines
    if framing.fields:
        separator_count = col("start.opened") + col("added") - col("start.added")
        is_linked &= separator_count == framing.fields - 1
    return (
        quote_states_df.withColumn(
            "added", F.sum(coalesce("added", lit(0))).over(block_window)
        )
        .filter(~col("stays"))
        .withColumn("start", start)
        .filter(primary_block == col("block"))
        .withColumn("first_line", when(is_linked, col("start.line_no")))
        .select("file_no", "block", "line_no", "first_line")
    )
