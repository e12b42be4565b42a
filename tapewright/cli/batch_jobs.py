"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from tapewright.cli.arguments import (
    OUTPUT,
    RUN_TIME,
    WAREHOUSE,
    CommandRegistry,
    argument,
    open_warehouse,
    run_time,
    source,
)
from tapewright.functions.times import NEW_YORK, UTC
from tapewright.operators.merge import ACTIONS
from tapewright.plans.balances import datasets as balances
from tapewright.plans.balances.warehouse_load import load_warehouse_table
from tapewright.plans.compliance import job as compliance_job
from tapewright.plans.compliance.audit import verify_against_log
from tapewright.plans.daily import event_study
from tapewright.plans.daily.history import (
    append_revisions,
    clean_bars,
    compute_daily_returns,
    upsert_fetched_bars,
)
from tapewright.plans.feeds import frames
from tapewright.plans.intraday import loading
from tapewright.plans.intraday.database_load import (
    load_database_table,
    load_new_days_into_database,
)
from tapewright.plans.intraday.payloads import series_entries
from tapewright.plans.orders import events, topic
from tapewright.plans.responses import bars, quotes
from tapewright.plans.trades import medallion
from tapewright.plans.transactions import export
from tapewright.sources.database import Database
from tapewright.sources.datasets import (
    log_shape,
    write_with_value_counts,
    write_dataset,
)
from tapewright.sources.tables import read_with_schema
from tapewright.sources.topics import FolderTopic, KafkaTopic

commands = CommandRegistry()

_DATABASE_TABLE = argument(
    "table", "table in the database that spark.tapewright.database.* names"
)
_SPLIT_ON = argument("--split-on", "column to read in ranges", default="transaction_id")


@commands.taking(
    argument("source", "folder of trade CSV files"),
    *WAREHOUSE,
    argument("--layer", "build only this layer", choices=("bronze", "silver", "gold")),
    RUN_TIME,
)
def trades(spark: SparkSession, options: Namespace) -> None:
    """Build the bronze, silver and gold (Value-at-Risk) tables from trade files."""
    warehouse = open_warehouse(spark, options)
    match options.layer:
        case "bronze":
            medallion.build_bronze(warehouse, options.source)
        case "silver":
            medallion.build_silver(warehouse, run_time(options))
        case "gold":
            medallion.build_gold(warehouse)
        case None:
            medallion.run_medallion(warehouse, options.source, run_time(options))


@commands.taking(
    source("pii_records"),
    *WAREHOUSE,
    argument("--stage", "run only this stage", choices=("extract", "mask", "audit")),
    argument("--user", "account to name in the audit log (default: system)"),
    argument(
        "--no-checksums", "log no row checksums", dest="checksums", action="store_false"
    ),
    RUN_TIME,
)
def compliance(spark: SparkSession, options: Namespace) -> None:
    """Ingest PII records, mask them, and write the audit log."""
    warehouse = open_warehouse(spark, options)
    audit_args = (run_time(options), options.user, options.checksums)
    match options.stage:
        case "extract":
            compliance_job.extract_pii(
                warehouse, read_with_schema(spark, options.source, "pii_records")
            )
        case "mask":
            compliance_job.mask(warehouse)
        case "audit":
            compliance_job.write_audit_log(warehouse, *audit_args)
        case None:
            pii_df = read_with_schema(spark, options.source, "pii_records")
            compliance_job.run_compliance(warehouse, pii_df, *audit_args)


@commands.taking(OUTPUT, *WAREHOUSE)
def verify_audit(spark: SparkSession, options: Namespace) -> None:
    """Verify the masked table against its audit log, failing unless every record is intact."""
    warehouse = open_warehouse(spark, options)
    masked_df, audit_df = map(
        warehouse.read, (compliance_job.MASKED_TABLE, compliance_job.AUDIT_TABLE)
    )
    _, counts = verify_against_log(masked_df, audit_df, options.output)
    if counts["intact"] < sum(counts.values()):
        raise SystemExit(f"The table has drifted from its log: {counts}")


@commands.taking(
    source("series_payloads"),
    argument("stored", "Parquet folder of the stored bars"),
    argument("refused", "Parquet folder to replace by the bars that the table refuses"),
    RUN_TIME,
)
def append_new_days(spark: SparkSession, options: Namespace) -> None:
    """Append market-hours bars for the days not yet loaded for each ticker."""
    payloads_df = read_with_schema(spark, options.source, "series_payloads")
    loading.load_new_days(
        payloads_df, options.stored, options.refused, run_time(options)
    )


@commands.taking(
    source("series_payloads"),
    _DATABASE_TABLE,
    argument("refused", "Parquet folder to replace by the bars that the table refuses"),
    RUN_TIME,
)
def publish_new_days(spark: SparkSession, options: Namespace) -> None:
    """Atomically append the days not yet loaded for each ticker to a database table."""
    payloads_df = read_with_schema(spark, options.source, "series_payloads")
    load_new_days_into_database(
        payloads_df,
        Database.of_session(spark),
        options.table,
        options.refused,
        run_time(options),
    )


@commands.taking(
    source("series_payloads"), argument("stored", "the stored bars"), OUTPUT, RUN_TIME
)
def merge_intraday_bars(spark: SparkSession, options: Namespace) -> None:
    """Upsert all fetched bars and revisions into a copy of the stored bars."""
    entries_df = series_entries(
        read_with_schema(spark, options.source, "series_payloads")
    )
    stored_df = read_with_schema(spark, options.stored, "stored_bars")
    merged_df = loading.merge_bars(entries_df, stored_df, run_time(options))
    write_with_value_counts(merged_df, options.output, "action", ACTIONS)


@commands.taking(
    source("market_responses"), argument("stored", "the daily history"), OUTPUT
)
def merge_daily_bars(spark: SparkSession, options: Namespace) -> None:
    """Upsert all fetched bars and corrections into a copy of the daily history."""
    fetched_df = bars.daily_bars(
        read_with_schema(spark, options.source, "market_responses")
    )
    merged_df = upsert_fetched_bars(
        read_with_schema(spark, options.stored, "daily_bars"), fetched_df
    )
    write_with_value_counts(merged_df, options.output, "action", ACTIONS)


@commands.taking(
    source("series_payloads"),
    argument("stored", "Parquet folder of the stored bars"),
    RUN_TIME,
)
def revise_intraday_bars(spark: SparkSession, options: Namespace) -> None:
    """Append only new and revised bars to the stored bars, superseding earlier versions."""
    entries_df = series_entries(
        read_with_schema(spark, options.source, "series_payloads")
    )
    appended_df = loading.append_revisions(
        entries_df, options.stored, run_time(options)
    )
    log_shape(appended_df.count(), appended_df, options.stored)


@commands.taking(
    source("market_responses"), argument("stored", "Parquet folder of the history")
)
def revise_daily_bars(spark: SparkSession, options: Namespace) -> None:
    """Append only new and corrected bars to the daily history, assigning them higher ids."""
    fetched_df = bars.daily_bars(
        read_with_schema(spark, options.source, "market_responses")
    )
    appended_df = append_revisions(fetched_df, options.stored)
    log_shape(appended_df.count(), appended_df, options.stored)


@commands.taking(
    source("company_events"),
    argument("stored", "the daily history"),
    OUTPUT,
    argument(
        "--types",
        "kinds of event to study",
        nargs="+",
        default=("earnings", "dividend"),
    ),
    argument("--reach", "trading days either side of an event", type=int, default=5),
)
def study_events(spark: SparkSession, options: Namespace) -> None:
    """Compute mean abnormal returns around company events."""
    returns_df = compute_daily_returns(
        clean_bars(read_with_schema(spark, options.stored, "daily_bars"))
    )
    events_df = read_with_schema(spark, options.source, "company_events")
    study_df = event_study.run_event_study(
        returns_df, events_df, options.types, options.reach
    )
    write_dataset(study_df, options.output)


@commands.taking(source("stored_bars"), _DATABASE_TABLE)
def publish_bars(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a database table with the stored bars."""
    stored_df = read_with_schema(spark, options.source, "stored_bars")
    load_database_table(
        stored_df, Database.of_session(spark), options.table, cut_off=datetime.max
    )


@commands.taking(
    source("market_responses"),
    OUTPUT,
    argument("--from-date", "first date to keep", type=date.fromisoformat),
    argument("--to-date", "last date to keep", type=date.fromisoformat),
)
def load_daily_bars(spark: SparkSession, options: Namespace) -> None:
    """Parse daily price responses into a table of bars."""
    responses_df = read_with_schema(spark, options.source, "market_responses")
    fetched_df = bars.daily_bars(responses_df, options.from_date, options.to_date)
    bars.write_sorted_bars(fetched_df, "date", options.output)


@commands.taking(
    source("market_responses"),
    OUTPUT,
    argument("--days", "days to look back from each fetch", type=int, default=7),
)
def load_intraday_bars(spark: SparkSession, options: Namespace) -> None:
    """Parse five-minute price responses into a table of bars."""
    responses_df = read_with_schema(spark, options.source, "market_responses")
    fetched_df = bars.parse_intraday_bars(responses_df, timedelta(days=options.days))
    bars.write_sorted_bars(fetched_df, "datetime", options.output)


@commands.taking(
    source("market_responses"),
    OUTPUT,
    argument("--zone", "time zone", default=NEW_YORK),
)
def load_quotes(spark: SparkSession, options: Namespace) -> None:
    """Parse quote responses into a table of delayed quotes."""
    responses_df = read_with_schema(spark, options.source, "market_responses")
    write_dataset(
        quotes.parse_delayed_quotes(responses_df, options.zone), options.output
    )


@commands.taking(
    source("feed_messages"),
    OUTPUT,
    argument("--endpoint", "the feed to take (default: all, in one table)"),
    argument("--zone", "time zone of a single feed's times", default=UTC),
)
def normalise_feed(spark: SparkSession, options: Namespace) -> None:
    """Parse recorded feed messages into a typed table."""
    messages_df = read_with_schema(spark, options.source, "feed_messages")
    if options.endpoint:
        frames.write_feed(messages_df, options.endpoint, options.output, options.zone)
    else:
        frames.write_unified_feeds(messages_df, options.output)


@commands.taking(source("order_messages"), OUTPUT)
def decode_orders(spark: SparkSession, options: Namespace) -> None:
    """Decode and write the order topic's events, quarantining undecodable records."""
    topic.write_decoded_events(
        read_with_schema(spark, options.source, "order_messages"), options.output
    )


@commands.taking(
    argument("source", "Parquet file or folder of typed order events"),
    argument(
        "topic", "folder to add the messages to, or with --kafka the topic's name"
    ),
    argument("--kafka", "bootstrap servers"),
)
def publish_orders(spark: SparkSession, options: Namespace) -> None:
    """Publish typed order events to a topic as JSON messages."""
    servers, topic_name = options.kafka, options.topic
    target = KafkaTopic(servers, topic_name) if servers else FolderTopic(topic_name)
    target.publish(events.with_message(spark.read.parquet(options.source)))


@commands.taking(
    source("balances"), OUTPUT, argument("company", "the company's exact code")
)
def extract_company(spark: SparkSession, options: Namespace) -> None:
    """Extract one company's balances."""
    balances.extract_company(spark, options.source, options.output, options.company)


@commands.taking(source("balances"), OUTPUT)
def partition_balances(spark: SparkSession, options: Namespace) -> None:
    """Write balances partitioned by company."""
    balances.write_by_company(spark, options.source, options.output)


@commands.taking(source("balances"), OUTPUT)
def sort_balances(spark: SparkSession, options: Namespace) -> None:
    """Write balances sorted by company and date."""
    balances.write_sorted(spark, options.source, options.output)


@commands.taking(
    source("balances"),
    argument("table", "table to create or replace"),
    argument("refused", "Parquet folder to replace by the rows that the table refuses"),
    *WAREHOUSE,
)
def load_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Create or replace a typed warehouse table and load the balances into it."""
    balances_df = balances.read_balances(spark, options.source)
    load_warehouse_table(
        balances_df, open_warehouse(spark, options), options.table, options.refused
    )


@commands.taking(
    _DATABASE_TABLE,
    argument("dataset", "Parquet folder to append to"),
    argument("export_id", "name of this export; repeat it on a retry"),
    _SPLIT_ON,
    argument(
        "--batch-size",
        "most rows in a file",
        type=int,
        default=export.DEFAULT_BATCH_SIZE,
    ),
)
def export_table(spark: SparkSession, options: Namespace) -> None:
    """Append a database table to a compressed Parquet dataset."""
    export.export_database_table(
        spark,
        Database.of_session(spark),
        options.table,
        options.dataset,
        options.export_id,
        options.split_on,
        options.batch_size,
    )


@commands.taking(
    _DATABASE_TABLE, argument("dataset", "the exported data set"), OUTPUT, _SPLIT_ON
)
def reconcile_export(spark: SparkSession, options: Namespace) -> None:
    """Write an export's missing or duplicated transactions, failing if there are any."""
    source_df = Database.of_session(spark).read(spark, options.table, options.split_on)
    exported_df = read_with_schema(spark, options.dataset, "bank_transactions")
    totals_df = export.reconcile(source_df, exported_df, options.output)
    if not totals_df.where("missing_rows + surplus_rows > 0").isEmpty():
        raise SystemExit(f"The export differs from its source; see {options.output}")
