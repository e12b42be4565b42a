"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from tapewright.llm import jaccard, parcels
from tapewright.llm.components import connected_components
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.rows import table, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_components(
    rows, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [make_shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return sort_rows(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Return a chain of edits, a cluster of variants, short texts and pairs at the threshold."""
    texts = [generate_text("chain", 150)]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 2, step))
    base_words = generate_text("cloud", 120).split()
    rng = random.Random(1)
    for _ in range(120):
        dropped_positions = rng.sample(range(0, 120, 7), rng.randrange(5))
        texts.append(
            " ".join(
                word for i, word in enumerate(base_words) if i not in dropped_positions
            )
        )
    texts += ["a b", "A  B", "b a", "É", "é"]
    texts += [" ".join(f"w{n}" for n in range(count)) for count in (12, 11, 10)]
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    "size, percent, tile, fan_out", [(3, 90, 256, 512), (5, 80, 4, 2)]
)
def test_similar_groups_match_brute_force(spark, size, percent, tile, fan_out):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    with patch.object(jaccard, "TILE_TEXTS", tile), patch.object(
        parcels, "FAN_OUT", fan_out
    ):
        result_df = jaccard.find_similar_groups(
            create_documents_df(spark, rows), size, percent
        )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_components(
        rows, size, percent
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicate_rows()
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    shingle_sets = sorted(
        (doc_id, make_shingles(text, 3)) for text, doc_id in min_id_by_text.items()
    )
    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if 100 * len(a & b) >= 90 * len(a | b)
    ]
    with patch.object(jaccard, "TILE_TEXTS", 8):
        result_df = jaccard.find_similar_pairs(
            create_documents_df(spark, rows), 3, 90, fragments=7
        )
    assert (
        collect_sorted_rows(
            result_df, "left.doc_id", "right.doc_id", "overlap", "similarity"
        )
        == expected
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 0)),
        (None, text),
        *make_edge_case_rows(),
    ]
    input_df = create_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {rows[1], *make_edge_case_rows()}
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(jaccard.find_similar_groups(create_documents_df(spark, [])))
        == []
    )


def test_connected_components_handles_long_chain(spark):
    chain = random.Random(0).sample(range(5, 70), 65)
    edges = table(
        spark, "left bigint, right bigint", [*pairwise(chain), (1, 2), (2, 1)]
    )
    assert collect_sorted_rows(connected_components(edges)) == [
        (1, 1),
        (2, 1),
        *((n, 5) for n in range(5, 70)),
    ]
