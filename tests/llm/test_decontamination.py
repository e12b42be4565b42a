"""Test decontamination against a reference edit-distance search on synthetic corrupted copies."""

import numpy as np
import pyarrow as pa

from tapewright.llm import decontamination
from tapewright.llm.edit_index import EditIndex
from tapewright.llm.words import split_terms
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.rows import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(item_words: list[str], text_words: list[str]) -> int:
    costs = [0] * (len(text_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text_words):
            costs.append(
                min(
                    prev_costs[j] + (item_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_index_meets_recall_at_max_edits_and_reports_exact_distances():
    items = [generate_text(size, size) for size in (8, 14, 20, 29, 40, 55, 150)]
    source_ids = [n % len(items) for n in range(420)]
    copies = [
        apply_random_edits(items[item_id], len(items[item_id].split()) // 5, n)
        for n, item_id in enumerate(source_ids)
    ]
    texts = [
        f"{generate_text(('a', n), n % 9)} {copy} {generate_text(-n, 3)}"
        for n, copy in enumerate(copies)
    ]
    item_terms = split_terms(pa.array(items))
    text_terms = split_terms(pa.array(texts))
    index = EditIndex(
        np.split(item_terms.hashes(), item_terms.bounds[1:-1]), 20, 0.95, seed=0
    )
    matches = list(index.search(text_terms.hashes(), text_terms.bounds))
    assert len(matches) >= 0.95 * len(texts)
    for text_id, item_id, distance, _ in matches:
        assert item_id == source_ids[text_id]
        assert distance == min_edit_distance(
            items[item_id].split(), texts[text_id].split()
        )


def test_finds_leaks_ignoring_case_and_punctuation_without_false_positives(spark):
    first_item = generate_text("first", 30)
    second_item = generate_text("second", 15)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, "?!"),
    ]
    first_half = " ".join(first_item.split()[:15])
    edited_item = " ".join(
        "x" if i in (9, 20) else word for i, word in enumerate(first_item.split())
    )
    contaminated_rows = [
        (1, first_item.upper().replace(" ", ",\n")),
        (2, f"{generate_text(2, 20_000)} “{edited_item}”"),
        (None, f"{second_item} {first_item}"),
        (4, first_half),
        (5, first_item[len(first_half) :]),
    ]
    clean_rows = [
        (6, " ".join(first_item.split()[:7])),
        (1, generate_text(5, 40)),
        *make_edge_case_rows(),
    ]
    input_df = create_documents_df(spark, contaminated_rows + clean_rows)
    leaks = decontamination.find_leaks(
        input_df, create_documents_df(spark, items, BENCHMARK_SCHEMA), block_bytes=300
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "distance") == [
        (None, None, 0),
        (None, 1, 0),
        (1, 1, 0),
        (2, 1, 2),
        (4, 1, 0),
        (5, 1, 0),
    ]
    report = decontamination.contamination_report(input_df, leaks)
    assert report.count() == len(contaminated_rows + clean_rows)
    assert collect_sorted_rows(report.where("contaminated")) == [
        (n, True, [1]) for n in (None, 1, 2, 4, 5)
    ]
    clean_df = decontamination.drop_contaminated(input_df, leaks)
    assert clean_df.columns == input_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_excerpts_are_reported_as_leaks_of_source_item(spark):
    words = [f"w{n}" for n in range(90)]
    item = "\n".join(
        " ".join(line) for line in (words[:40], words[40:50], [], words[50:])
    )
    cases = [(words[start : start + 8], {8, 10}) for start in range(83)]
    cases += [
        ([*words[5:11], "x", *words[12:18]], {13}),
        ([*words[40:45], "x", *words[46:50]], {10}),
        (words[50:], {40}),
        (words, {90}),
    ]
    rows = [
        (n, " ".join([generate_text(n, n % 4), *excerpt]))
        for n, (excerpt, _) in enumerate(cases)
    ]
    rows += [(-1 - start, " ".join(words[start : start + 7])) for start in range(84)]
    benchmark = create_documents_df(spark, [(0, ""), (1, item)], BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaks(create_documents_df(spark, rows), benchmark)
    actual = collect_sorted_rows(
        leaks, "doc_id", "item_id", "item_words", "matched_words"
    )
    assert [row[:3] for row in actual] == [(n, 1, 90) for n in range(len(cases))]
    assert all(
        row[3] in allowed_lengths for row, (_, allowed_lengths) in zip(actual, cases)
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    sample_rows = [(1, generate_text(1, 30))]
    for rows, items in ((sample_rows, []), ([], sample_rows)):
        input_dfs = create_documents_df(spark, rows), create_documents_df(
            spark, items, BENCHMARK_SCHEMA
        )
        assert collect_sorted_rows(decontamination.find_leaks(*input_dfs)) == []
