"""Tests for sharding: lossless round trips, balanced shard sizes and shuffled row order."""

from collections import Counter

import numpy as np

from tapewright.llm.sharding import write_shards
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.rows import collect_sorted_rows

SHARD_ASSIGNMENT_COLUMNS = ("shard", "slot", "record.doc_id", "record.text")


def test_shards_preserve_all_rows_and_order_depends_only_on_seed(spark, folder):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 5)) for n in range(600)),
        *[(999, "a flood")] * 300,
    ]
    input_df = create_documents_df(spark, rows)
    shards_df = write_shards(input_df, f"{folder}/a", 7, seed=1, bucket_bytes=100_000)
    assignments = collect_sorted_rows(shards_df, *SHARD_ASSIGNMENT_COLUMNS)
    assert shards_df.select("record.*").columns == input_df.columns
    assert sort_rows(row[2:] for row in assignments) == sort_rows(rows)

    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert (
        len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in range(7) for slot in range(shard_sizes[n])
    ]
    shuffled_ids = [doc_id for _, _, doc_id, _ in assignments if doc_id in range(600)]
    assert abs(np.corrcoef(shuffled_ids, range(600))[0, 1]) < 0.15
    assert max(Counter(row[0] for row in assignments if row[2] == 999).values()) < 70

    rerun_df = write_shards(
        create_documents_df(spark, rows[::-1]).repartition(5),
        f"{folder}/b",
        7,
        1,
        100_000,
    )
    assert collect_sorted_rows(rerun_df, *SHARD_ASSIGNMENT_COLUMNS) == assignments
    assert (
        collect_sorted_rows(
            write_shards(input_df, f"{folder}/c", 7, 2, 100_000),
            *SHARD_ASSIGNMENT_COLUMNS,
        )
        != assignments
    )


def test_fewer_rows_than_shards(spark, folder):
    for row_count in (0, 3):
        rows = [(doc_id, "") for doc_id in range(row_count)]
        assignments = collect_sorted_rows(
            write_shards(create_documents_df(spark, rows), f"{folder}/{row_count}", 24),
            *SHARD_ASSIGNMENT_COLUMNS,
        )
        assert (
            len({shard for shard, slot, *_ in assignments if slot == 0})
            == len(assignments)
            == row_count
        )
