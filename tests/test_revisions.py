"""Check that appending revisions yields the same current bars as merging into a full table copy."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tapewright.cli import main
from tapewright.operators.merge import filter_to_date_range
from tapewright.plans.daily import history
from tapewright.plans.intraday import stored
from tapewright.sources.files import FileSystem
from tapewright.sources.tables import read_table, table_path
from tests.support.faults import SimulatedJobFailure, stop_at_call
from tests.support.rows import table, collect_sorted_rows


@pytest.mark.parametrize(
    "kind, source, target, current_bars, options",
    [
        ("daily", "market_responses", "daily_bars", history.current_bars, []),
        (
            "intraday",
            "series_payloads",
            "stored_bars",
            stored.current_bars,
            ["--run-time", "2026-01-01"],
        ),
    ],
    ids=["daily", "intraday"],
)
def test_revise_appends_only_changed_rows_exactly_once(
    spark, data_dir, folder, kind, source, target, current_bars, options
):
    target_path = f"{folder}/bars"
    source_path = table_path(data_dir, source)
    before_df = read_table(spark, data_dir, target)
    before_df.write.parquet(target_path)
    original_files = {
        file: file.read_bytes() for file in Path(target_path).glob("part-*")
    }
    main(
        [f"merge-{kind}-bars", source_path, target_path, f"{folder}/copy", *options],
        spark,
    )
    merged_df = spark.read.parquet(f"{folder}/copy")
    assert set(collect_sorted_rows(merged_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }

    revise_args = [f"revise-{kind}-bars", source_path, target_path, *options]
    with stop_at_call(FileSystem, "move", 1), pytest.raises(SimulatedJobFailure):
        main(revise_args, spark)
    main(revise_args, spark)

    after_df = spark.read.parquet(target_path)
    current_df = current_bars(after_df)
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        merged_df, *current_df.columns
    )
    assert (
        after_df.count()
        == before_df.count() + merged_df.where("action != 'kept'").count()
    )
    assert all(file.read_bytes() == content for file, content in original_files.items())


def test_revision_with_stale_run_time_is_rejected(spark, data_dir, folder):
    target_path = f"{folder}/bars"
    source_path = table_path(data_dir, "series_payloads")
    before_df = read_table(spark, data_dir, "stored_bars")
    before_df.write.parquet(target_path)
    with pytest.raises(ValueError, match="later run time"):
        main(
            [
                "revise-intraday-bars",
                source_path,
                target_path,
                "--run-time",
                "2020-01-01",
            ],
            spark,
        )
    assert spark.read.parquet(target_path).count() == before_df.count()


def test_date_range_filter_includes_full_boundary_days(spark):
    timestamps = [
        datetime(2025, 3, 8, 23, 59, 59),
        datetime(2025, 3, 9),
        datetime(2025, 3, 10, 23, 59, 59),
        datetime(2025, 3, 11),
    ]
    existing_df = table(spark, "at timestamp_ntz", list(zip(timestamps)))
    incoming_df = table(
        spark, "at date", [(date(2025, 3, 9),), (date(2025, 3, 10),), (None,)]
    )
    assert collect_sorted_rows(
        filter_to_date_range(existing_df, incoming_df, "at")
    ) == list(zip(timestamps[1:3]))
    assert (
        collect_sorted_rows(
            filter_to_date_range(existing_df, incoming_df.where("false"), "at")
        )
        == []
    )
