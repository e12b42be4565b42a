"""Tests for the ordinal regression toxicity model on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pytest

from tapewright.llm import toxicity
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.rows import table, collect_sorted_rows

GRADE_SCHEMA = "doc_id bigint, grade int"
INSULTS_BY_GRADE = [
    [],
    ["grumbly", "snarky"],
    ["blorgish", "vexwit"],
    ["zorkface", "drekhead"],
]


def make_graded_text(doc_id: int) -> str:
    vocabulary = INSULTS_BY_GRADE[doc_id % 4]
    insults = random.Random(doc_id).choices(vocabulary, k=3) if vocabulary else []
    return " ".join([generate_text(doc_id, 60), *insults])


@pytest.fixture(scope="module")
def examples(spark):
    rows = [*((n, make_graded_text(n)) for n in range(400)), *make_edge_case_rows()]
    labels = [(n, n % 4) for n in range(400)] + [
        (None, 3),
        (0, None),
        (1, 0),
        (-5, 0),
        (900, 0),
    ]
    return toxicity.sample_examples(
        create_documents_df(spark, rows), table(spark, GRADE_SCHEMA, labels), 80
    )


def test_predicts_grades_of_held_out_texts(spark, examples):
    model = toxicity.fit_severity(examples)
    assert len(examples.grades) <= 4 * 80 and (np.diff(model.thresholds) > 0).all()
    rows = [(n, make_graded_text(n).title()) for n in range(1_000, 1_100)]
    for row in toxicity.score_severity(
        create_documents_df(spark, rows), model
    ).collect():
        assert (row.grade, row.toxic, row.p_toxic > 0.5) == (
            row.doc_id % 4,
            *[row.grade > 0] * 2,
        )
        assert row.expected_severity == pytest.approx(row.grade, abs=0.3)
    edge_case_scores_df = toxicity.score_severity(
        create_documents_df(spark, make_edge_case_rows()), model
    )
    assert collect_sorted_rows(edge_case_scores_df, "toxic", "grade") == [
        (False, 0)
    ] * len(make_edge_case_rows())


def test_derives_grades_from_binary_labels(examples):
    grades = toxicity.grades_from_flags(examples).grades
    assert set(grades) == {0, 1, 2} and ((grades > 0) == (examples.grades > 0)).all()


def test_fit_recovers_true_coefficients_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        [-1, 0.5, 2], features @ [1.5, -0.7] + rng.logistic(size=20_000)
    )
    row_indices, column_indices = np.indices(features.shape).reshape(2, -1)
    synthetic_examples = toxicity.Examples(
        np.arange(2),
        row_indices,
        column_indices,
        features.ravel(),
        grades,
        np.ones(20_000),
    )
    model = toxicity.fit_severity(synthetic_examples)
    assert model.coefficients == pytest.approx([1.5, -0.7], abs=0.06)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.06)


def test_detects_toxicity_in_language_with_few_positive_labels(spark):
    def make_text(seed: int, language: str, insult: str = "") -> str:
        return f"{generate_text(seed, 60, language)} {insult} {insult}"

    cases = [("aa", "")] * 200 + [("aa", "zorkface")] * 40 + [("bb", "")] * 40
    cases += [("bb", "grummelpilz")] * 3
    rows = [(n, make_text(n, *case)) for n, case in enumerate(cases)]
    labels_df = table(
        spark,
        GRADE_SCHEMA,
        [(n, int(bool(insult))) for n, (_, insult) in enumerate(cases)],
    )
    model = toxicity.fit_severity(
        toxicity.sample_examples(create_documents_df(spark, rows), labels_df)
    )
    held_out_cases = list(enumerate(sorted(set(cases)) * 10, 1_000))
    scores_df = toxicity.score_severity(
        create_documents_df(
            spark, [(n, make_text(n, *case)) for n, case in held_out_cases]
        ),
        model,
    )
    assert collect_sorted_rows(scores_df, "doc_id", "toxic") == [
        (n, bool(insult)) for n, (_, insult) in held_out_cases
    ]


def test_detects_every_term_in_large_toxic_vocabulary(spark):
    insults = [f"z{n}" for n in range(2_200)]
    rows = [(n, f"{insults[n % 2_200]} {generate_text(n, 3)}") for n in range(33_000)]
    rows += [(-1 - n, generate_text(-1 - n, 4)) for n in range(33_000)]
    labels_df = table(spark, GRADE_SCHEMA, [(n, int(n >= 0)) for n, _ in rows])
    model = toxicity.fit_severity(
        toxicity.sample_examples(create_documents_df(spark, rows), labels_df, 33_000)
    )
    scores_df = toxicity.score_severity(
        create_documents_df(spark, list(enumerate(insults))), model
    )
    assert collect_sorted_rows(scores_df, "toxic") == [(True,)] * len(insults)


def test_duplicate_texts_do_not_change_sample_or_model(spark):
    def sample_and_fit(rows):
        labels_df = table(spark, GRADE_SCHEMA, [(n, grade) for n, _, grade in rows])
        sample = toxicity.sample_examples(
            create_documents_df(spark, [row[:2] for row in rows]), labels_df, 30
        )
        return [*sample, *toxicity.fit_severity(sample)]

    toxic_text = f"{generate_text('rant', 3_000, 'cc')} zorkface"
    rows = [(n, make_graded_text(n), n % 4) for n in range(160)] + [
        (500, toxic_text, 3)
    ]
    duplicates = [(n, toxic_text, 3) for n in range(400, 600)] + [
        (600, toxic_text, 0),
        (601, toxic_text, None),
    ]
    for baseline, with_duplicates in zip(
        sample_and_fit(rows), sample_and_fit(rows + duplicates)
    ):
        assert np.array_equal(baseline, with_duplicates)


def test_handles_empty_labels_and_empty_input(spark):
    documents_df = create_documents_df(spark, [(1, make_graded_text(3))])
    empty_examples = toxicity.sample_examples(
        documents_df, table(spark, GRADE_SCHEMA, [])
    )
    model = toxicity.fit_severity(toxicity.grades_from_flags(empty_examples))
    assert collect_sorted_rows(toxicity.score_severity(documents_df, model)) == [
        (1, False, 0, 0, 0)
    ]
    assert (
        collect_sorted_rows(
            toxicity.score_severity(create_documents_df(spark, []), model)
        )
        == []
    )
