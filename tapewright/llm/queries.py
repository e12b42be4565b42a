"""Predefined queries, each of which applies one operator to a full table in `data_dir`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from tapewright.llm import (
    decontamination,
    extraction,
    jaccard,
    language,
    lines,
    packing,
    quality,
    sharding,
    substrings,
    toxicity,
)
from tapewright.llm.tables import select_id_and_text, read_corpus_table, text_or_empty
from tapewright.scratch import create_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 24


def default_tokenizer() -> str:
    """Return the path of the tokenizer file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding site boilerplate, ads and comments."""
    return extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    leaks_df = decontamination.find_leaks(
        documents_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(documents_df, leaks_df)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the current policy."""
    path = f"{create_run_folder(spark, 'quality')}/ledger"
    rule_results_df = quality.write_rule_results(
        read_corpus_table(spark, data_dir, "documents"), path
    )
    return quality.apply_policy(rule_results_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_languages(documents_df.where(~is_held_out))
    return language.identify_languages(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), col("lang").alias("lang_pred"), "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = packing.tokenize_and_chunk(
        documents_df, default_tokenizer(), END_OF_DOCUMENT
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(
        checksums_df, packing.estimate_num_pools(documents_df)
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shuffled shards with balanced row counts and return each document's position."""
    path = f"{create_run_folder(spark, 'shards')}/shards"
    sharded_df = sharding.write_shards(
        read_corpus_table(spark, data_dir, "documents"), path, SHARDS
    )
    text_bytes = text_or_empty("record.text").cast("binary")
    return sharded_df.select(
        "record.doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity: 0 is harmless, 1 is toxic and 2 is very toxic."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    examples = toxicity.grades_from_flags(
        toxicity.sample_examples(documents_df, labels_df)
    )
    return toxicity.score_severity(documents_df, toxicity.fit_severity(examples))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of the remaining text."""
    documents_df = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    return lines.drop_repeated_lines(documents_df).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word spans and return word counts and a hash of each remaining text."""
    deduplicated_df = substrings.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    components_df = jaccard.find_similar_groups(
        documents_df, shingle_words=3, percent=90
    )
    return components_df.select("doc_id", "n_shingles", "component_id")
