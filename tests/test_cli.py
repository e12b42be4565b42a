"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

import shlex
import uuid
from pathlib import Path

import pytest

from tapewright.catalogue import QUERIES
from tapewright.cli import main
from tapewright.sources.database import Database
from tapewright.streaming import prices
from tests.support.rows import (
    fill_payments_table,
    make_feed_message,
    table,
    collect_sorted_rows,
)


@pytest.fixture
def data(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture
def command(spark, data, folder):
    """Return a CLI runner that expands `{out}` to a temp directory and `@name` to an input path."""
    warehouse_options = f"--schema cli_{uuid.uuid4().hex} --location {{out}}/warehouse"

    def run_command(line: str) -> None:
        tokens = shlex.split(line.replace("{warehouse}", warehouse_options))
        args = (
            f"{data}/{token[1:]}.parquet" if token[0] == "@" else token
            for token in tokens
        )
        main([arg.format(out=folder, data=data) for arg in args], spark)

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "append-new-days @series_payloads {out}/result {out}/refused",
        "merge-intraday-bars @series_payloads @stored_bars {out}/result",
        "merge-daily-bars @market_responses @daily_bars {out}/result",
        "load-daily-bars @market_responses {out}/result --from-date 2025-01-01",
        "load-intraday-bars @market_responses {out}/result --days 30",
        "load-quotes @market_responses {out}/result --zone Asia/Tokyo",
        "normalise-feed @feed_messages {out}/result --endpoint forex",
        "decode-orders @order_messages {out}/result",
        "extract-company @balances {out}/result Company_A",
        "partition-balances @balances {out}/result",
        "sort-balances @balances {out}/result",
        "query balances_date_scan {data} --output {out}/result",
        "generate pii_records 20 {out}/result",
        "load-warehouse @balances items {out}/refused --schema cli_items --location {out}/result",
        "track-features @feed_messages {out}/result",
        "track-halts @feed_messages {out}/result",
        "track-order-imbalance @order_messages {out}/result",
        "track-minute-bars @feed_messages {out}/result",
        "track-sessions @feed_messages {out}/result",
        "ingest-orders @order_messages {out}/result @message_types",
        "track-orders @order_messages {out}/result @message_types",
        "study-events @company_events @daily_bars {out}/result --reach 2",
        "track-book-pnl @trade_rows {out}/result",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(spark, command, folder, line):
    command(line)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    assert reader.parquet(f"{folder}/result").count() > 0


def test_trade_layers_can_be_built_one_at_a_time(command, tmp_path, capsys):
    (tmp_path / "trades.csv").write_text(
        "TradeID,PortfolioId,businessDate,PnL\nT,1,1/2/2024,-7\n"
    )
    for layer in ("bronze", "silver", "gold"):
        command(f"trades {{out}}/trades.csv {{warehouse}} --layer {layer}")
    command("show-tables {warehouse}")
    stdout = capsys.readouterr().out
    assert "gold_layer: 4 rows" in stdout and "-7.0" in stdout


def test_audit_verification_fails_after_masked_table_changes(command):
    command("compliance @pii_records {warehouse} --run-time 2025-07-01T05:00+00:00")
    command("verify-audit {out}/findings {warehouse}")
    command("generate pii_records 5 {out}/others")
    for stage in ("extract", "mask"):
        command(f"compliance {{out}}/others {{warehouse}} --stage {stage}")
    with pytest.raises(SystemExit, match="drifted"):
        command("verify-audit {out}/findings {warehouse}")


def test_reconciliation_fails_after_duplicate_export(spark, command, data):
    transactions_df = spark.read.parquet(f"{data}/bank_transactions.parquet")
    fill_payments_table(Database.of_session(spark), transactions_df)
    command("export-table payments {out}/export first")
    command("reconcile-export payments {out}/export {out}/differences")
    command("export-table payments {out}/export second")
    with pytest.raises(SystemExit, match="differs"):
        command("reconcile-export payments {out}/export {out}/differences")


def test_price_commands_apply_symbols_and_interval_options(spark, command, folder):
    messages = [
        make_feed_message(second, "us", second, s=symbol, p=second)
        for second in range(4)
        for symbol in "AB"
    ]
    table(spark, "feed_messages", messages).write.parquet(f"{folder}/frames")
    command(
        "sample-prices {out}/frames {out} --endpoint us --symbols A --interval '2 seconds'"
    )
    command("track-last-prices {out}/frames {out} --endpoint us --symbols B")
    assert collect_sorted_rows(prices.sample_table(folder).read(spark), "price") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        prices.last_price_table(folder).read(spark), "symbol", "price"
    ) == [("B", 3)]
    latest_row_options = "--per symbol --newest-by sample_start --count 1"
    command(
        f"show-live-table {{out}}/price_samples {latest_row_options} --output {{out}}/look"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/look"), "price", "table_rows"
    ) == [(3, 2)]


def test_merge_output_can_be_merged_again_and_queried(spark, command, folder):
    command("merge-daily-bars @market_responses @daily_bars {out}/first")
    command("merge-daily-bars @market_responses {out}/first {out}/daily_bars.parquet")
    first_df, second_df = map(
        spark.read.parquet, (f"{folder}/first", f"{folder}/daily_bars.parquet")
    )
    assert collect_sorted_rows(second_df.drop("action")) == collect_sorted_rows(
        first_df.drop("action")
    )
    assert (
        set(collect_sorted_rows(second_df, "action"))
        == {("kept",)}
        < set(collect_sorted_rows(first_df, "action"))
    )
    assert second_df.select("bar_id").dropna().distinct().count() == second_df.count()
    assert QUERIES["daily_bars_tail"](spark, folder).where("close > 0").count() > 0

    first_df.drop("bar_id").write.parquet(f"{folder}/keyless")
    with pytest.raises(ValueError, match="bar_id"):
        command("merge-daily-bars @market_responses {out}/keyless {out}/third")


def test_synthetic_events_can_be_published(spark, command, folder, capsys):
    command("generate order_events 30 {out}/events")
    command("publish-orders {out}/events {out}/topic")
    command("show-files {out}/events")
    assert spark.read.json(f"{folder}/topic").count() == 30
    assert "part-00000" in capsys.readouterr().out


def test_sql_joins_files_with_a_database_table(spark, command, data, folder):
    command("publish-bars @stored_bars published")
    statement = """
        SELECT (SELECT count(*) FROM published SEMI JOIN stored_bars USING (ticker, datetime)) bars,
               count(*) > 0 AS has_events
        FROM order_events JOIN message_types USING (message_type)"""
    command(
        f"sql '{statement}' {{data}} --from-database published --output {{out}}/result"
    )
    bar_count = spark.read.parquet(f"{data}/stored_bars.parquet").count()
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/result")) == [
        (bar_count, True)
    ]
    command("publish-new-days @series_payloads published {out}/refused")
    assert Database.of_session(spark).count(spark, "published") > bar_count


def test_rejects_output_path_that_would_overwrite_input(spark, command, folder):
    command("generate balances 5 {out}/balances.parquet")
    for line in (
        "sort-balances {out}/balances.parquet {out}/./balances.parquet/",
        "query balances_date_scan {out} --output {out}",
    ):
        with pytest.raises(ValueError, match="would destroy"):
            command(line)
    assert spark.read.parquet(f"{folder}/balances.parquet").count() == 5


def test_every_query_is_listed_with_a_description(command, capsys):
    command("list-queries")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
