"""Hash-based masking of PII columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewright.functions.hashing import sha256_hex

PII_COLUMNS = ("full_name", "email")


def mask_pii(records: DataFrame, columns: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Replace the values in `columns` with their SHA-256 hashes, without normalising them first.

    Hashes are unsalted so that masked tables can be joined across runs. This is pseudonymisation,
    not anonymisation: anyone who guesses a value can confirm it by hashing it.
    """
    return records.withColumns({name: sha256_hex(records[name]) for name in columns})
