"""Tests for substring deduplication against a reference that tracks every n-gram in a set."""

import random
from unittest.mock import patch

import pytest

from tapewright.llm import parcels, substrings
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.rows import get_physical_plan, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def remove_duplicate_substrings(rows, window_size: int) -> list[tuple]:
    seen_ngrams, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(row[1]), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen_ngrams:
                removed_positions.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[row] = (
            row[0],
            len(words),
            len(removed_positions),
            " ".join(remaining_words),
        )
    return sort_rows(results[row] for row in rows)


def test_removes_repeated_spans_within_and_across_documents(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    base_text = generate_text(0, 1_200)
    passage = generate_text("passage", 55)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id % 5 * 4, doc_id))
        for doc_id in range(12)
    ]
    rows += [
        (20 + n, f"{generate_text(n + 1, 30)}\n{passage}\t{generate_text(-n - 1, 9)}")
        for n in range(30)
    ]
    rows += [
        (60, "ha " * 21),
        (61, "ho " * 20),
        (62, "a b c " * 400),
        (63, passage.upper()),
    ]
    rows += make_edge_case_rows()
    random.Random(0).shuffle(rows)
    result_df = substrings.remove_repeated_spans(
        create_documents_df(spark, rows)
    ).select(*RESULT_COLUMNS)
    assert sort_rows(map(tuple, result_df.collect())) == remove_duplicate_substrings(
        rows, 20
    )
    assert "ReusedExchange [doc_id" in get_physical_plan(result_df)


@pytest.mark.parametrize("window", [1, 7])
def test_matches_reference_on_highly_branching_ngram_graph(spark, configure, window):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(window)
    rows = [(n * 37 % 41, " ".join(rng.choices("ab", k=n))) for n in range(41)]
    result_df = substrings.remove_repeated_spans(
        create_documents_df(spark, rows * 2), window
    )
    assert collect_sorted_rows(
        result_df, *RESULT_COLUMNS
    ) == remove_duplicate_substrings(rows * 2, window)


def test_matches_reference_with_multi_hop_shuffle(spark):
    rows = [
        (doc_id, apply_random_edits(generate_text(0, 200), doc_id, doc_id))
        for doc_id in range(12)
    ] + make_edge_case_rows()
    with patch.object(parcels, "FAN_OUT", 2):
        result_df = substrings.remove_repeated_spans(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        result_df, *RESULT_COLUMNS
    ) == remove_duplicate_substrings(rows, 20)


def test_edge_hash_collisions_do_not_remove_unique_text(spark):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(10)]
    with patch.object(parcels, "_RESIDUE_BITS", 10):
        result_df = substrings.remove_repeated_spans(create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "n_removed") == [(0,)] * 10


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            substrings.remove_repeated_spans(create_documents_df(spark, []))
        )
        == []
    )
