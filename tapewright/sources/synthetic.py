"""Synthetic tables of any size, for trial runs and load tests.

Every value is derived from the seed and the row ID, so tables are deterministic across runs,
clusters and task retries.
"""

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    get,
    lit,
    lower,
    md5,
    pmod,
    regexp_replace,
    timestamp_add,
    translate,
    xxhash64,
)

from tapewright.functions.times import time_literal

# Values to sample from. Companies, currencies, products and message types use the same codes as
# the input tables; ledgers, stocks and people are fictional.
COMPANIES = ("Company_A", "Company_B", "Company_C", "Company_D")
LEDGERS = ("Operating", "Payroll", "Reserve", "Settlement")
CURRENCIES = ("EUR", "GBP", "USD")
PRODUCT_SHARES = {"TRANSFER": 0.33, "CARD_TRANSACTION": 0.44, "DIRECT_DEBIT": 0.23}
MESSAGE_TYPES = tuple("ACDEFPQSUX")
STOCKS = (
    "ALDR",
    "BRCH",
    "CEDR",
    "ELMS",
    "FIRS",
    "HAZL",
    "LRCH",
    "MAPL",
    "OAKS",
    "PINE",
)
GIVEN_NAMES = (
    "Ada",
    "Bo",
    "Chidi",
    "Dara",
    "Emre",
    "Fen",
    "Gita",
    "Hal",
    "Ines",
    "Jun",
)
FAMILY_NAMES = (
    "Ashby",
    "Brook",
    "Croft",
    "Dale",
    "Ennis",
    "Frost",
    "Glen",
    "Holt",
    "Ivers",
)


class RandomColumns:
    """Pseudorandom columns over `spark.range`. Columns with different labels are independent."""

    def __init__(self, seed: int):
        self._seed = seed

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return an integer between `low` and `high`, inclusive."""
        row_hash = xxhash64(lit(f"{self._seed}/{label}"), "id")
        return pmod(row_hash, lit(high - low + 1)) + low

    def amount(self, label: str, low: int, high: int) -> Column:
        """Return a monetary amount as a double with two decimal places."""
        return self.integer(label, 100 * low, 100 * high) / 100

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), self.integer(label, 0, len(values) - 1).cast("int")
        )

    def day(self, label: str, first: date, last: date) -> Column:
        return date_add(
            lit(first), self.integer(label, 0, (last - first).days).cast("int")
        )

    def uuid(self, label: str) -> Column:
        digest = md5(concat(lit(f"{self._seed}/{label}/"), col("id").cast("string")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )


def balances(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    first: date = date(2023, 1, 1),
    last: date = date(2023, 8, 31),
    companies: Sequence[str] = COMPANIES,
) -> DataFrame:
    """Generate `balances` rows, uniformly distributed over dates, companies and currencies."""
    rng = RandomColumns(seed)
    return spark.range(rows).select(
        rng.day("date", first, last).cast("timestamp_ntz").alias("as_of_date"),
        rng.choice("company", companies).alias("company_code"),
        rng.choice("ledger", LEDGERS).alias("account_name"),
        rng.integer("account", 100_000, 999_999).cast("string").alias("account_number"),
        rng.amount("balance", 0, 500_000).cast("float").alias("balance"),
        rng.choice("currency", CURRENCIES).alias("currency_code"),
    )


def bank_transactions(
    spark: SparkSession, rows: int, seed: int = 0, last: date = date(2025, 6, 30)
) -> DataFrame:
    """Generate `bank_transactions` rows dated up to ten days before `last`. IDs may repeat."""
    rng = RandomColumns(seed)
    products = [
        name
        for name, share in PRODUCT_SHARES.items()
        for _ in range(round(100 * share))
    ]
    return spark.range(rows).select(
        rng.integer("id", 10_000_000, 99_999_999).alias("transaction_id"),
        rng.uuid("user").alias("user_id"),
        rng.choice("product", products).alias("product_name"),
        rng.day("date", last - timedelta(days=10), last).alias("transaction_date"),
        rng.amount("amount", 500, 1_000).cast("decimal(35,2)").alias("amount_gbp"),
    )


def pii_records(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 6, 30),
) -> DataFrame:
    """Generate `pii_records` rows with unique, non-sequential IDs."""
    rng = RandomColumns(seed)
    # The multiplier is coprime with `modulus`, so it permutes the remainders and IDs stay unique.
    modulus = 9 * 10 ** max(4, math.ceil(math.log10(max(rows, 1))))
    record_id = modulus // 9 + pmod(col("id") * 7_919 + seed, lit(modulus))
    name = concat_ws(
        " ", rng.choice("given", GIVEN_NAMES), rng.choice("family", FAMILY_NAMES)
    )
    local_part = translate(lower(name), " ", ".")
    return spark.range(rows).select(
        record_id.alias("id"),
        name.alias("full_name"),
        concat(local_part, lit("@example.org")).alias("email"),
        rng.day("signup", first, last).cast("timestamp_ntz").alias("signup_date"),
        rng.amount("amount", 5, 500).alias("transaction_amount"),
    )


def order_events(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    start: datetime = datetime(2025, 6, 30, 9, 30),
    length: timedelta = timedelta(hours=6.5),
) -> DataFrame:
    """Generate typed order events for publishing, about four per order and not sorted by time."""
    rng = RandomColumns(seed)
    order_id = rng.integer("order", 0, rows // 4)
    elapsed_ms = rng.integer("time", 0, length // timedelta(milliseconds=1))
    return spark.range(rows).select(
        rng.choice("type", MESSAGE_TYPES).alias("message_type"),
        rng.uuid("tracking").alias("tracking_number"),
        timestamp_add("MILLISECOND", elapsed_ms, time_literal(start)).alias(
            "timestamp"
        ),
        format_string("ORD%09d", order_id).alias("order_reference_number"),
        rng.choice("side", ("B", "S")).alias("buy_sell_indicator"),
        get(lit(list(STOCKS)), (order_id % len(STOCKS)).cast("int")).alias("stock"),
        rng.integer("shares", 100, 10_000).cast("int").alias("shares"),
        rng.amount("price", 100, 1_000).alias("price"),
        rng.integer("member", 100_000, 999_999).cast("int").alias("attribution"),
    )
