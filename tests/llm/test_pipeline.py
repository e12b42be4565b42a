"""Test the pipeline on a synthetic corpus with a document for each filtering stage to remove."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapewright.llm import jaccard, language
from tapewright.scratch import materialise_as_parquet
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support.faults import SimulatedJobFailure, stop_at_call
from tests.support.rows import create_arrow_table, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text("item", 25)


def write_benchmark(data_dir: str, item: str = BENCHMARK_ITEM) -> None:
    items = create_arrow_table("item_id bigint, text string", [(0, item)])
    pq.write_table(items, f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_targeted_document_and_keeps_clean_documents(spark, folder):
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    dirty_rows = [
        (100, "1234 5678", "aa"),
        (101, clean_rows[0][1], "aa"),
        (102, apply_random_edits(clean_rows[3][1], 1, 0), "aa"),
        (103, f"{generate_text(103, 80)} {BENCHMARK_ITEM}", "aa"),
        (104, f"{clean_rows[6][1]}\n{generate_text(104, 50)}", "aa"),
    ]
    rows = [
        (*row, None, None)
        for row in clean_rows
        + dirty_rows
        + [(*row, None) for row in make_edge_case_rows()]
    ]
    write_benchmark(folder)
    input_df = docs = create_documents_df(spark, rows, SCHEMA)
    remaining_ids = {row[0] for row in clean_rows + dirty_rows}
    for dropped_id, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 100):
        docs = materialise_as_parquet(stage(spark, docs, folder), name)
        remaining_ids.remove(dropped_id)
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted_rows(
            docs.where("doc_id BETWEEN 0 AND 199"), "doc_id"
        ) == sorted(zip(remaining_ids))
    expected_text = generate_text(104, 50)
    assert collect_sorted_rows(docs.where("doc_id = 104"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    chunks = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert collect_sorted_rows(
        chunks.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_detects_partial_benchmark_leaks_after_line_dedup(spark, folder):
    first = generate_text("first", 9)
    middle = generate_text("middle", 30)
    last = generate_text("last", 20)
    item = f"{first}\n{middle}\n{last}"
    write_benchmark(folder, item)
    texts = [
        item,
        f"{generate_text(1, 40)} {item}",
        f"{item} {generate_text(2, 40)}",
        generate_text(3, 40),
    ]
    rows = [(n, text, "aa", None, None) for n, text in enumerate(texts)]
    docs = corpus_pipeline.drop_repeated_lines(
        spark, create_documents_df(spark, rows, SCHEMA), folder
    )
    docs = materialise_as_parquet(docs, "line_dedup")
    expected_texts = [
        item,
        f"{generate_text(1, 40)} {first}",
        f"{last} {generate_text(2, 40)}",
        generate_text(3, 40),
    ]
    assert collect_sorted_rows(docs, "doc_id", "text") == list(
        enumerate(expected_texts)
    )
    assert collect_sorted_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, docs, folder), "doc_id"
    ) == [(3,)]


def test_handles_empty_corpus(spark, folder):
    write_benchmark(folder)
    pq.write_table(create_arrow_table(SCHEMA, []), f"{folder}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder)) == []


def test_failed_run_resumes_after_last_completed_stage(spark, folder, capsys):
    rows = [(n, generate_text(n % 8, 60), "aa", None, None) for n in range(10)]
    write_benchmark(folder)
    pq.write_table(create_arrow_table(SCHEMA, rows), f"{folder}/documents.parquet")
    argv = [folder, f"{folder}/stages"]
    with stop_at_call(jaccard, "drop_near_duplicates", 1), pytest.raises(
        SimulatedJobFailure
    ):
        corpus_pipeline.main(argv, spark)
    # Simulate a corrupt file left by a crashed attempt.
    corrupt_file = Path(
        folder, "stages", "near_duplicates", "crashed", "part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("cut off")

    with stop_at_call(language, "fit_languages", 1):
        corpus_pipeline.main(argv, spark)
    names, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert list(names) == [name for name, _ in corpus_pipeline.STAGES]
    assert counts == ("10", "8", "8", "8", "8")
    assert collect_sorted_rows(spark.read.parquet(paths[-1]), "doc_id") == list(
        zip(range(8))
    )
    assert corrupt_file.exists()
