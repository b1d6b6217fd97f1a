"""Date and time arithmetic in UTC.

Fields are derived from the epoch offset rather than with ``hour`` or ``date_trunc``, so results do not depend on the
session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    format_string,
    get,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from kerbside.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def period_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains ``time``."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of length ``seconds`` that contains ``time``."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) + lit(seconds).cast("long") * 1_000_000)


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    return pmod(period_index(time, HOUR), 24).cast("int")


def weekday(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(time))


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(time))


def is_weekend(time: ColumnOrName) -> Column:
    return weekday(time) >= 5


def day_name(weekday_number: ColumnOrName) -> Column:
    """Return the full English name for a weekday number, where 0 is Monday."""
    return get(lit(list(DAY_NAMES)), as_column(weekday_number))


def week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``time``."""
    return date_sub(utc_date(time), weekday(time))


def hour_label(time: ColumnOrName) -> Column:
    """Format ``time`` truncated to the hour, such as ``2025-03-05 07:00``."""
    return format_string("%s %02d:00", utc_date(time).cast("string"), utc_hour(time))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds after truncating both timestamps to the second."""
    return unix_seconds(end) - unix_seconds(start)


def fraction_of_second(time: ColumnOrName) -> Column:
    return pmod(unix_micros(time), 1_000_000) / 1_000_000


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with a space or ``T`` separator, as UTC. Return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def event_time(value: ColumnOrName) -> Column:
    """Parse a timestamp from epoch milliseconds or an ISO 8601 string, assuming UTC if it has no offset."""
    text = as_column(value).cast("string")
    return (
        when(text.rlike(r"\A-?\d{1,15}\z"), timestamp_millis(text.try_cast("long")))
        .when(
            text.rlike(_DATE_PATTERN),
            concat(text, lit(" 00:00:00Z")).try_cast("timestamp"),
        )
        .when(text.rlike(r":.*(Z|[+-]\d{2}(:?\d{2})?)\z"), text.try_cast("timestamp"))
        .otherwise(concat(text, lit("Z")).try_cast("timestamp"))
    )
