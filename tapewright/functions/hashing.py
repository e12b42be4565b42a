"""SHA-256 masking and row checksums."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, substring
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tapewright.functions.numbers import plain_text
from tapewright.functions.times import second_text

SHORT_HASH_LENGTH = 16


def sha256_hex(text: Column) -> Column:
    """Return the 64-character lowercase hex digest of the text's UTF-8 bytes, preserving nulls."""
    return sha2(text, 256)


def short_hash(text: Column) -> Column:
    """Hash the full text and truncate the digest for use in ids and checksums."""
    return substring(sha256_hex(text), 1, SHORT_HASH_LENGTH)


def row_checksum(schema: StructType, separator: str = "") -> Column:
    """Return a checksum of all columns in `schema` that any system can recompute from the values.

    Null and non-finite values are treated as empty strings. Existing logs concatenate values
    without a separator; pass one to distinguish ('ab', 'c') from ('a', 'bc').
    """
    string_cols = (coalesce(_canonical_text(field), lit("")) for field in schema)
    return short_hash(concat_ws(separator, *string_cols))


def _canonical_text(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return plain_text(value.cast("double"))
    if isinstance(field.dataType, TimestampNTZType):
        return second_text(value)
    return value.cast("string")
