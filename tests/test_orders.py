"""Tests for the order topic and order book. The malformed messages are synthetic."""

import json
from datetime import timedelta

from tapewright.plans.orders import topic
from tapewright.sources.tables import read_table
from tests.support.rows import (
    NOON,
    make_order_message,
    table,
    make_topic_rows,
    collect_sorted_rows,
)


def create_order_messages_df(spark, *messages):
    return table(spark, "order_messages", make_topic_rows(messages))


def test_undecodable_records_are_rejected_with_partition_and_offset(spark, folder):
    messages = [
        make_order_message("A", 0),
        None,
        "ping",
        "[]",
        make_order_message("A", 0)[:-1],
    ]
    result = topic.write_decoded_events(
        create_order_messages_df(spark, *messages), f"{folder}/events"
    )
    assert collect_sorted_rows(result.accepted, "topic_offset") == [(0,)]
    assert (
        collect_sorted_rows(result.rejected) == make_topic_rows(messages)[1:]
        and result.rejected_count == 4
    )


def test_partition_report_detects_offset_gaps_redeliveries_and_out_of_order_events(
    spark,
):
    earlier_message = make_order_message("A", 1)
    later_message = make_order_message("A", 2)
    rows = [
        (0, 5, NOON, later_message),
        (0, 6, NOON, None),
        (0, 7, NOON, None),
        (0, 100_005, NOON, earlier_message),
        (1, 0, NOON - timedelta(seconds=1), earlier_message),
    ]
    assert collect_sorted_rows(
        topic.build_partition_report(table(spark, "order_messages", rows))
    ) == [
        (0, 5, 100_005, 4, 99_997, 2, 1, 1),
        (1, 0, 0, 1, 0, 0, 0, 0),
    ]
