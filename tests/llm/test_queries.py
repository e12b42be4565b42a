"""Tests for the predefined corpus queries, run against the sample tables."""

import pyarrow.parquet as pq
import pytest

from tapewright.llm import queries
from tapewright.sql_specs import load_sql
from tests.support.comparison import assert_same_rows, run_sql


def join_with_table(result_df, data_dir: str, table_name: str):
    table_pdf = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(table_pdf, on="doc_id", suffixes=("", "_label"))
    )


@pytest.mark.parametrize(
    "name", ["quality_rules", "substring_dedup", "line_dedup", "jaccard_components"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(load_sql(name), data_dir))


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    result_pdf = join_with_table(
        queries.language_id(spark, data_dir), data_dir, "documents"
    )
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert 0.2 < len(held_out_pdf) / len(result_pdf) < 0.3
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    assert result_pdf.score.between(0, 1).all()


def test_policy_separates_high_and_low_quality_documents(spark, data_dir):
    result_pdf = join_with_table(
        queries.quality_rules(spark, data_dir), data_dir, "labels"
    )
    retention_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99


def test_every_verbatim_leak_is_reported(spark, data_dir):
    result_pdf = join_with_table(
        queries.benchmark_leaks(spark, data_dir), data_dir, "documents"
    )
    benchmark_items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    has_exact_match = result_pdf.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert has_exact_match.any() and result_pdf.contaminated[has_exact_match].all()
    assert result_pdf.contaminated[~has_exact_match].mean() < 0.005
