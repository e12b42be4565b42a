"""Test line deduplication against a sequential reference that tracks each line's first document."""

import random
from pathlib import Path

import pytest

from tapewright.llm.lines import Run, LineHashStore, drop_repeated_lines
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support.faults import SimulatedJobFailure, stop_at_call
from tests.support.rows import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def deduplicate_lines_sequentially(rows) -> list[tuple]:
    first_row_by_key, results = {}, []
    for row in rows:
        lines = (row[1] or "").split("\n")
        keys = [lower_ascii(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        keep_mask = [
            len(key) < 10 or first_row_by_key.setdefault(key, row) == row
            for key in keys
        ]
        kept_lines = [line for line, keep in zip(lines, keep_mask) if keep]
        results.append(
            (row[0], "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def make_overlapping_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    line_pool = [generate_text(line, 4) for line in range(count)] + [
        "",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
    ]
    formatters = [str, str.upper, lambda line: f"\t{line} \r"]
    return [
        (
            doc_id,
            "\n".join(
                rng.choice(formatters)(line) for line in rng.choices(line_pool, k=6)
            ),
        )
        for doc_id in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_keeps_duplicate_line_only_in_first_document(spark, batches):
    rows = [*make_overlapping_rows(40), *make_edge_case_rows()]
    input_df = create_documents_df(spark, rows[::-1])
    result_df = drop_repeated_lines(input_df, batches)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        deduplicate_lines_sequentially(sorted_rows)
    )
    assert result_df.columns == [*input_df.columns, "n_lines", "n_dropped"]


def test_store_compacts_runs_and_recovers_from_failure(spark, folder):
    rows = make_overlapping_rows(20)
    batches = [
        create_documents_df(spark, rows[start : start + 4]) for start in range(0, 20, 4)
    ]
    with stop_at_call(LineHashStore, "_compact", 2), pytest.raises(SimulatedJobFailure):
        for batch_id in (0, 1):
            LineHashStore(spark, folder, fan_in=2).add_batch(
                batches[batch_id], batch_id
            )
    store = LineHashStore(spark, folder, fan_in=2)
    batch_results = [
        collect_sorted_rows(
            store.add_batch(batches[batch_id], batch_id), *RESULT_COLUMNS
        )
        for batch_id in (1, 2, 3, 4)
    ]
    assert sum(batch_results, []) == deduplicate_lines_sequentially(rows)[4:]
    assert [run[:3] for run in store.live_runs()] == [(2, 0, 3), (0, 4, 4)]
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError, match="not all been added"):
        store.add_batch(batches[0], 6)


def test_partially_written_run_is_neither_read_nor_deleted(spark, folder):
    run = Run(0, 0, 0, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Simulate a corrupt file left by a crashed attempt.
    corrupt_file = Path(folder, f"{run.name()}_crashed", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("cut off")
    rows = make_overlapping_rows(6)
    result_df = LineHashStore(spark, folder).add_batch(
        create_documents_df(spark, rows), 0
    )
    assert collect_sorted_rows(
        result_df, *RESULT_COLUMNS
    ) == deduplicate_lines_sequentially(rows)
    assert corrupt_file.exists()


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            drop_repeated_lines(create_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
