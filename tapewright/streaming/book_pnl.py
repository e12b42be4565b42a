"""Daily profit and loss per book, updated incrementally as trade files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewright.plans.trades.cleaning import clean_trades
from tapewright.plans.trades.pnl import compute_daily_book_pnl
from tapewright.streaming.live_table import LiveTable


def book_pnl_table(folder: str) -> LiveTable:
    schema = """
        portfolio_id bigint, business_date date, row_count bigint, total_pnl decimal(38,2),
        worst_pnl decimal(38,2)"""
    partition_expr = "coalesce(string(trunc(business_date, 'month')), 'undated')"
    return LiveTable(
        folder, "book_pnl", ["portfolio_id", "business_date"], schema, partition_expr
    )


def start_book_pnl_stream(
    raw_trades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `book_pnl_table`. Backdated trades of any age revise their day."""
    return book_pnl_table(folder).follow(
        compute_daily_book_pnl(clean_trades(raw_trades)), every
    )
