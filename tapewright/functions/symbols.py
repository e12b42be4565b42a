"""Column functions for symbols of the form TICKER.EXCHANGE."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

DEFAULT_EXCHANGE = "US"


def qualify_symbol(
    symbol: Column, exchange: Column, default: str = DEFAULT_EXCHANGE
) -> Column:
    """Append '.EXCHANGE' to a symbol without a dot; use `default` if `exchange` is null or empty."""
    suffix = when(exchange != "", exchange).otherwise(default)
    return when(symbol.contains("."), symbol).otherwise(
        concat(symbol, lit("."), suffix)
    )


def exchange_of(symbol: Column) -> Column:
    """Return the suffix after the last dot, or an empty string for an unqualified symbol."""
    return when(symbol.contains("."), substring_index(symbol, ".", -1)).otherwise("")
