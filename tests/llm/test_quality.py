"""Tests for quality metrics, rules and policies. The low-quality texts are synthetic."""

from collections import Counter

import pytest

from tapewright.llm import quality
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.rows import get_physical_plan, collect_sorted_rows

HIGH_QUALITY_TEXT = generate_text(1, 60)
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(2, 19),
    "repeated_windows": f"{generate_text(3, 10)} " * 2 + generate_text(4, 20),
    "many_symbols": HIGH_QUALITY_TEXT.replace(" ", "# "),
    "repeated_lines": HIGH_QUALITY_TEXT
    + "".join(f"\nka ta\nna\n{generate_text(n, 2)}" for n in range(9)),
    "odd_word_length": " ".join(word * 9 for word in HIGH_QUALITY_TEXT.split()),
    "few_letters": HIGH_QUALITY_TEXT.replace(" ", " 12345678 "),
    "shouting": HIGH_QUALITY_TEXT.upper(),
}


def expected_quality_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    char_count = sum(map(len, words))
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        char_count,
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
    )


def test_metrics_match_reference_without_python_udfs(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate([*LOW_QUALITY_TEXTS.values(), "a " * 8, "a " * 9, "a b " * 5 + "c"]),
    ]
    metrics_df = quality.compute_quality_metrics(create_documents_df(spark, rows))
    assert collect_sorted_rows(metrics_df, *metrics_df.columns[:6]) == sort_rows(
        expected_quality_metrics(*row) for row in rows
    )
    assert "Python" not in get_physical_plan(
        metrics_df
    ) and "Arrow" not in get_physical_plan(metrics_df)


def test_each_rule_sets_one_bit_and_policies_use_the_bitmask(spark, folder):
    rows = [*enumerate(LOW_QUALITY_TEXTS.values()), (8, HIGH_QUALITY_TEXT), (9, None)]
    rule_results_df = quality.write_rule_results(
        create_documents_df(spark, rows), f"{folder}/ledger"
    )
    assert [rule.name for rule in quality.RULES] == list(LOW_QUALITY_TEXTS)
    expected_bitmasks = [(bit, 1 << bit) for bit in range(7)]
    assert collect_sorted_rows(rule_results_df, "doc_id", "failures") == [
        *expected_bitmasks,
        (8, 0),
        (9, 1),
    ]
    assert collect_sorted_rows(
        quality.apply_policy(rule_results_df).where("kept"), "doc_id"
    ) == [(8,)]

    ablations = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.compute_rule_ablations(rule_results_df))
    }
    assert ablations["v1", "shouting"] == (False, 1, 6, 5, 0)
    assert ablations["v2", "shouting"] == (True, 1, 1, 2, 0)
    assert ablations["v2", "few_words"] == (True, 2, 1, 3, 0)


def test_handles_empty_input_and_rejects_duplicate_rule_bits(spark, folder):
    rule_results_df = quality.write_rule_results(
        create_documents_df(spark, []), f"{folder}/ledger"
    )
    assert (
        collect_sorted_rows(quality.apply_policy(rule_results_df))
        == collect_sorted_rows(quality.compute_rule_ablations(rule_results_df))
        == []
    )
    with pytest.raises(ValueError, match="bit of its own"):
        quality.write_rule_results(
            rule_results_df, folder, [*quality.RULES, quality.Rule(0, "again", "true")]
        )
