"""Month-end totals of account balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lead

from tapewright.functions.numbers import finite

_LEDGER_KEYS = ("company_code", "currency_code")
_ACCOUNT_KEYS = (*_LEDGER_KEYS, "account_number")


def compute_month_end_totals(balances: DataFrame) -> DataFrame:
    """Compute closing totals per company, currency and month, without currency conversion.

    Missing months are forward-filled with the account's latest balance, up to the last month in the
    data. Balances with the same validity interval are aggregated before the interval is exploded
    into months, so inactive accounts add no rows.
    """
    valid_df = (
        balances.dropna(subset=["as_of_date", *_ACCOUNT_KEYS])
        .where(finite(col("balance")).isNotNull())
        .withColumn("since", expr("trunc(date(as_of_date), 'month')"))
    )
    last_month = valid_df.agg(F.max("since")).scalar()
    next_balance_month = lead("since").over(
        Window.partitionBy(*_ACCOUNT_KEYS).orderBy("since")
    )
    return (
        valid_df.groupBy(*_ACCOUNT_KEYS, "since")
        .agg(expr("max(struct(as_of_date, balance)).balance AS closing"))
        .withColumn("replaced_in", next_balance_month)
        .groupBy(*_LEDGER_KEYS, "since", "replaced_in")
        .agg(expr("count(*) AS accounts"), expr("sum(closing) AS total"))
        .withColumn("until", coalesce(add_months("replaced_in", -1), last_month))
        .selectExpr("*", "explode(sequence(since, until, INTERVAL 1 MONTH)) AS month")
        .groupBy(*_LEDGER_KEYS, "month")
        .agg(
            expr("sum(accounts) AS accounts"),
            expr("sum(if(month > since, accounts, 0)) AS carried_accounts"),
            expr("sum(total) AS closing_total"),
        )
    )
