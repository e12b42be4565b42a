"""Test the CRF against brute-force enumeration and on unseen mixes of synthetic languages."""

from itertools import product

import numpy as np
import pytest

from tapewright.llm import language
from tapewright.llm.chains import forward_backward
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.rows import collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang) for n in range(40) for lang in SYLLABLES
    ]
    rows += [(*row, None) for row in make_edge_case_rows()] + [
        (None, None, "zz"),
        (1, "123", "zz"),
    ]
    return language.fit_languages(
        create_documents_df(spark, rows, LABELLED_SCHEMA), rows_per_language=25
    )


def test_likelihood_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    transitions = rng.normal(size=(3, 3))
    is_first = np.array([True, False, False, True, False])
    gold_labels = np.array([0, 2, 2, 1, 0])

    def count_features(labels) -> np.ndarray:
        emission_counts = np.zeros((3, 5))
        transition_counts = np.zeros((3, 3))
        emission_counts[labels, range(5)] = 1
        for i in np.flatnonzero(~is_first):
            transition_counts[labels[i - 1], labels[i]] += 1
        return np.hstack((emission_counts, transition_counts))

    all_counts = np.array(
        [count_features(labels) for labels in product(range(3), repeat=5)]
    )
    weights = np.hstack((scores, transitions))
    potentials = np.exp((all_counts * weights).sum(axis=(1, 2)))
    loss, *gradients = language.chain_negative_log_likelihood(
        scores, transitions, is_first, gold_labels
    )
    assert loss == pytest.approx(
        np.log(potentials.sum()) - (count_features(gold_labels) * weights).sum()
    )
    assert np.hstack(gradients) == pytest.approx(
        np.average(all_counts, 0, potentials) - count_features(gold_labels)
    )


def test_forward_messages_propagate_across_long_slow_mixing_chain():
    emissions, stay_prob = np.ones((2, 1_000)), 0.9995
    emissions[:, 0] = 1, 0
    transitions = np.array([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]])
    forward, _ = forward_backward(emissions, np.arange(1_000) == 0, transitions)
    assert forward[0, -1] == pytest.approx((1 + (2 * stay_prob - 1) ** 999) / 2)


def test_identifies_unseen_and_code_switched_texts(spark, model):
    langs = list(SYLLABLES) * 20
    mixed_text = f"{generate_text(1, 30, 'bb')}. {generate_text(2, 8, 'cc')}, {generate_text(3, 12, 'aa')}"
    rows = [
        *((n, generate_text(-n - 1, 5, lang)) for n, lang in enumerate(langs)),
        (99, mixed_text),
    ]
    *monolingual_rows, mixed_row = collect_sorted_rows(
        language.identify_languages(create_documents_df(spark, rows), model)
    )
    assert (
        model.languages == list(SYLLABLES)
        and [row[1] for row in monolingual_rows] == langs
    )
    assert mixed_row[1:3] == ("bb", pytest.approx(0.6, abs=0.02))
    assert list(map(tuple, mixed_row[3])) == [
        ("bb", 0, 30),
        ("cc", 30, 8),
        ("aa", 38, 12),
    ]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    evenly_mixed_text = " ".join(generate_text(0, 20, lang) for lang in SYLLABLES)
    input_df = create_documents_df(
        spark, [*make_edge_case_rows(), (0, "́"), (1, evenly_mixed_text)]
    )
    result_df = language.identify_languages(input_df, model)
    ids_without_letters = [None, -5, -4, -3, 0, 2**63 - 2]
    assert collect_sorted_rows(result_df.where("lang = 'und'")) == [
        (n, "und", 0, []) for n in ids_without_letters
    ]
    filtered_df = language.filter_by_language_score(input_df, model)
    assert filtered_df.columns == input_df.columns
    ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
        if doc_id not in (-2, 903)
    ]
    assert ids == [None, 900, 900, 901, 901, 902]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.fit_languages(
        create_documents_df(spark, [], LABELLED_SCHEMA)
    )
    result_df = language.identify_languages(
        create_documents_df(spark, [(1, "kata")]), empty_model
    )
    assert collect_sorted_rows(result_df) == [(1, "und", 0, [])]
    filtered_df = language.filter_by_language_score(
        create_documents_df(spark, [(1, "kata"), (2, "42"), (3, None)]), empty_model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]
    assert (
        collect_sorted_rows(
            language.identify_languages(create_documents_df(spark, []), model)
        )
        == []
    )
