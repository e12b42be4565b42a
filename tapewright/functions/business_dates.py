"""Parsing for the five business date formats used in trade files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    split,
    try_make_timestamp_ntz,
    when,
)

# Date formats and their regexes, in match order. Slash-separated dates are month-first unless the
# time has seconds, so '3/11/2023 8:20' is in March and '3/11/2023 8:20:00' is in November.
DATE_FORMATS = {
    "M/d/yyyy H:mm": r"\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy H:mm:ss": r"\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d:[0-5]\d",
    "d-M-yyyy": r"\d\d?-\d\d?-\d{4}",
    "d-M-yyyy H:mm:ss": r"\d\d?-\d\d?-\d{4} \d\d?:[0-5]\d:[0-5]\d",
}

_DAY_FIRST_FORMATS = [
    index for index, fmt in enumerate(DATE_FORMATS, 1) if fmt.startswith("d")
]


def detect_date_format(text: Column) -> Column:
    """Return the 1-based index of the format that fully matches `text`, or null if none does."""
    return coalesce(
        *(
            when(text.rlike(rf"\A{pattern}\z"), index)
            for index, pattern in enumerate(DATE_FORMATS.values(), 1)
        )
    )


def parse_business_time(text: Column) -> Column:
    """Parse `text` as a TIMESTAMP_NTZ, returning null for an unknown format or invalid datetime.

    Trying each datetime pattern in turn would cost a JVM exception per failed attempt, so the
    format is detected by regex and the timestamp is built from its numeric components.
    """
    format_index = detect_date_format(text)
    parts = split(text, "[-/ :]")
    first, second, year, *time_parts = (get(parts, i).try_cast("int") for i in range(6))
    is_day_first = format_index.isin(_DAY_FIRST_FORMATS)
    return try_make_timestamp_ntz(
        when(format_index.isNotNull() & (year > 0), year),
        when(is_day_first, second).otherwise(first),
        when(is_day_first, first).otherwise(second),
        *(coalesce(part, lit(0)) for part in time_parts),
    )
