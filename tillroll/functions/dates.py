"""Date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    datediff,
    extract,
    greatest,
    instr,
    length,
    lit,
    make_dt_interval,
    replace,
    rpad,
    weekday,
    when,
)


def sale_day() -> Column:
    """Return the calendar date of the sale."""
    return col("sale_date").cast("date")


def arrival_lag_days() -> Column:
    """Return the number of days from sale to arrival; negative for future-dated sales."""
    return datediff("arrival_date", sale_day())


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))


def format_timestamp(timestamp: Column, utc_offset: str) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-02-29T16:05:00.000+05:30``.

    The offset is appended as is, with no time zone conversion. Sub-millisecond digits are
    included only when the value has them.
    """
    # Casting to string drops trailing fractional zeros, and the decimal point for whole seconds.
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    dot_position = instr(text, ".")
    padded = rpad(text, greatest(length(text), dot_position + 3), "0")
    with_fraction = when(dot_position == 0, concat(text, lit(".000"))).otherwise(padded)
    return concat(with_fraction, lit(utc_offset))


def truncate_to_milliseconds(timestamp: Column) -> Column:
    """Truncate a timestamp to millisecond precision."""
    remainder = extract(lit("second"), timestamp) % lit("0.001").cast("decimal(4, 3)")
    return timestamp - make_dt_interval(secs=remainder)
