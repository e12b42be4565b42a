"""Parse numbers from untrusted strings and format numbers as strings.

Spark's built-in casts accept 'NaN', 'Infinity', '1d' and hexadecimal floats, so each parser
validates the format first. Malformed or out-of-range values become null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    pmod,
    printf,
    regexp_replace,
    repeat,
    replace,
    rpad,
    sequence,
    substring_index,
    transform,
    when,
)

_DIGITS = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT = r"[eE][+-]?\d+"

_INTEGER = r"\A[+-]?\d+\z"
_PLAIN_INTEGRAL = r"\A[+-]?\d++\.?0*\z"
_PLAIN_DECIMAL = rf"\A{_DIGITS}\z"
_SCIENTIFIC = rf"\A{_DIGITS}{_EXPONENT}\z"
_ANY_DECIMAL = rf"\A{_DIGITS}(?:{_EXPONENT})?\z"

_INFINITY = float("inf")
_DOUBLE_DIGITS = 17


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < _INFINITY, value)


def to_double(text: Column) -> Column:
    """Parse a decimal string, with an optional exponent, as a finite double."""
    return when(text.rlike(_ANY_DECIMAL), finite(text.try_cast("double")))


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal string as `decimal_type`, rounding half away from zero."""
    value = text.try_cast(decimal_type)
    # Short-circuit tiny values to zero: rounding '1e-999999999' digit by digit would stall a task.
    is_negligible = F.abs(text.try_cast("double")) < 1e-40
    return when(text.rlike(_PLAIN_DECIMAL), value).when(
        text.rlike(_SCIENTIFIC),
        when(is_negligible, lit(0).cast(decimal_type)).otherwise(value),
    )


def to_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a string of digits, with an optional sign, as `integer_type`."""
    return when(text.rlike(_INTEGER), text.try_cast(integer_type))


def to_whole(text: Column, integer_type: str = "bigint") -> Column:
    """Parse like `to_integer`, but also accept whole numbers written as '100.0' or '1e2'."""
    value = text.try_cast("double")
    integer_part = substring_index(text, ".", 1).try_cast(integer_type)
    return when(text.rlike(_PLAIN_INTEGRAL), integer_part).when(
        text.rlike(_SCIENTIFIC) & (value % 1 == 0), value.try_cast(integer_type)
    )


def to_decimal_price(price: Column) -> Column:
    """Cast a double price to a decimal of scale 8 to avoid floating-point error in comparisons."""
    return price.try_cast("decimal(30,8)")


def price_ticks(price: Column) -> Column:
    """Convert a price with four decimal places to integer ticks of 0.0001.

    Sums of ticks are exact, and equal price ratios evaluate to identical doubles.
    """
    return (price * 10_000).cast("bigint")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer `value` down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def plain_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string: no exponent, at least one decimal."""
    magnitude = F.abs(value)
    casts_without_exponent = (magnitude == 0) | (
        (magnitude >= 1e-3) & (magnitude < 1e7)
    )

    def format_candidates(precision: Column) -> Column:
        """Return rounded and truncated strings. Java rounds twice, so truncating may be closer."""
        rounded = printf(format_string("%%.%de", precision), magnitude)
        truncate_regex = format_string(r"(?<=\.\d{%d})\d*", precision)
        return array(
            rounded,
            regexp_replace(format_string("%.17e", magnitude), truncate_regex, ""),
        )

    precisions = sequence(lit(0), lit(_DOUBLE_DIGITS - 1))
    candidates = flatten(transform(precisions, format_candidates))
    round_trip_matches = F.filter(candidates, lambda x: x.cast("double") == magnitude)
    unsigned = get(transform(round_trip_matches, _expand_scientific_notation), 0)
    sign = when(value < 0, "-").otherwise("")
    return when(casts_without_exponent, value.cast("string")).when(
        magnitude < _INFINITY, concat(sign, unsigned)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert to plain notation, e.g. '1.25e+07' to '12500000.0' and '1.25e-04' to '0.000125'."""
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), decimal_pos + 1), "0")
    return when(
        decimal_pos > 0, overlay(padded, lit("."), decimal_pos + 1, 0)
    ).otherwise(concat(lit("0."), repeat(lit("0"), -decimal_pos), digits))
