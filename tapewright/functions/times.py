"""Column functions for dates and wall-clock timestamps.

Timestamps are `timestamp_ntz` throughout. `date_format`, `date_trunc` and `unix_timestamp` convert
them through the session time zone, which shifts values that fall in a daylight saving gap. This
module avoids that conversion, so results do not depend on the session time zone.
"""

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    lit,
    minute,
    struct,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    to_csv,
    unix_micros,
    when,
)

UTC = "UTC"
NEW_YORK = "America/New_York"

# Regular trading hours of the US stock exchanges; both bounds are inclusive.
MARKET_OPEN = time(9, 30)
MARKET_CLOSE = time(16, 0)

# Regex patterns for the fractional seconds of an ISO timestamp.
NO_FRACTION = ""
MILLISECONDS = r"\.\d{3}"
ANY_FRACTION = r"(?:\.\d{1,6})?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
# Epoch-second range of the years 1 to 9999 (start inclusive, end exclusive).
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def time_literal(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal, dropping its time zone."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_iso_date(text: Column) -> Column:
    """Strictly parse 'yyyy-MM-dd'; return null for other formats and invalid dates."""
    return when(text.rlike(rf"{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_time(text: Column, fraction_pattern: str = NO_FRACTION) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm:ss' plus `fraction_pattern`; return null if invalid."""
    pattern = rf"{_ISO_DATE} \d\d:\d\d:\d\d{fraction_pattern}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def second_text(moment: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', dropping fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def format_hour_minute(moment: Column) -> Column:
    """Format a timestamp as 'HH:mm'."""
    return substring(second_text(moment), -8, 5)


def format_zoned_time(seconds: Column, zone: str) -> Column:
    """Format epoch seconds in `zone` as 'yyyy-MM-dd HH:mm:ss' plus its abbreviation, e.g. EDT."""
    # The CSV writer is the only formatter that accepts a time zone other than the session's.
    options = {"timeZone": zone, "timestampFormat": "yyyy-MM-dd HH:mm:ss z"}
    text = to_csv(struct(timestamp_seconds(seconds)), options)
    return when(seconds.between(_FIRST_SECOND, _END_SECOND - 1), text)


def from_epoch_seconds(seconds: Column, zone: str = UTC) -> Column:
    """Convert epoch seconds to local time in `zone`; null outside the years 1 to 9999."""
    return _from_epoch(seconds, "SECOND", 1, zone)


def from_epoch_millis(millis: Column, zone: str = UTC) -> Column:
    """Convert epoch milliseconds to local time in `zone`; null outside the years 1 to 9999."""
    return _from_epoch(millis, "MILLISECOND", 1_000, zone)


def _from_epoch(value: Column, unit: str, units_per_second: int, zone: str) -> Column:
    moment = timestamp_add(unit, value, expr(_EPOCH))
    if zone != UTC:
        moment = convert_timezone(lit(UTC), lit(zone), moment)
    return when(
        value.between(
            _FIRST_SECOND * units_per_second, _END_SECOND * units_per_second - 1
        ),
        moment,
    )


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a `timestamp`, as watermarks and `unix_millis` require."""
    return timestamp_seconds((utc_time - expr(_EPOCH)).cast("decimal(19,6)"))


def from_instant(instant: Column, zone: str = UTC) -> Column:
    """Convert a `timestamp` to local time in `zone`."""
    return _from_epoch(unix_micros(instant), "MICROSECOND", 1_000_000, zone)


def time_of_day(moment: Column) -> Column:
    """Return the interval since midnight, to the microsecond. Compare with `time_of_day_literal`."""
    return moment - _midnight(moment)


def time_of_day_literal(value: time) -> Column:
    """Return a fixed time of day as an interval since midnight."""
    return expr(f"INTERVAL '{value.isoformat()}' HOUR TO SECOND")


def in_market_hours(moment: Column) -> Column:
    """Check whether a local time is in regular trading hours; 16:00:00 is, 16:00:00.5 is not."""
    return time_of_day(moment).between(
        time_of_day_literal(MARKET_OPEN), time_of_day_literal(MARKET_CLOSE)
    )


def period_start(moment: Column, minutes: int) -> Column:
    """Floor `moment` to the start of its `minutes`-long window, aligned to midnight."""
    minute_of_day = hour(moment) * 60 + minute(moment)
    return timestamp_add(
        "MINUTE", minute_of_day - minute_of_day % minutes, _midnight(moment)
    )


def _midnight(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz")
