"""Reference implementation of record framing that scans a file sequentially, character by character."""

from tillroll.sources.records import FramingRules


def count_strict_fields(text: str, framing: FramingRules) -> int | None:
    """Count fields under strict quoting rules. Return 0 for an unclosed quote, None if malformed."""
    dialect, field_count, pos = framing.dialect, 1, 0
    while True:
        if text[pos : pos + 1] == '"':
            pos += 1
            while text[pos : pos + 1] != '"' or text[pos : pos + 2] == '""':
                if pos >= len(text):
                    return 0
                pos += (
                    2
                    if text[pos] == '"' or dialect.backslash and text[pos] == "\\"
                    else 1
                )
            pos += 1
        else:
            while pos < len(text) and text[pos] not in ('"', "\r", dialect.separator):
                pos += 1
        if text[pos:] in ("", "\r"):
            return field_count
        if text[pos] != dialect.separator:
            return None
        field_count, pos = field_count + 1, pos + 1


def is_between_stray_quotes(lines: list[str], framing: FramingRules) -> bool:
    *earlier_complete, last_complete = (
        line.count(framing.dialect.separator) + 1 == framing.fields for line in lines
    )
    return (
        last_complete
        and any(earlier_complete)
        and count_strict_fields(lines[-1], framing) != 0
    )


def record_lengths(lines: list[str], framing: FramingRules) -> dict[int, int]:
    """Map each record's first line number to its line count. A malformed line is its own record."""
    lengths, first = {}, 0
    while first < len(lines):
        last = first
        max_last = min(first + framing.max_lines, len(lines)) - 1
        while (
            field_count := count_strict_fields(
                "\n".join(lines[first : last + 1]), framing
            )
        ) == 0:
            if last == max_last:
                break
            last += 1
        has_stray_quotes = framing.wary and is_between_stray_quotes(
            lines[first : last + 1], framing
        )
        if (
            not field_count
            or framing.fields not in (None, field_count)
            or has_stray_quotes
        ):
            last = first
        lengths[first + 1] = last - first + 1
        first = last + 1
    return lengths
