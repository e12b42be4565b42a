"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus
tables. Each takes the previous stage's full output and, except for the last, preserves the columns
of `docs`. Nulls, duplicate rows and extra columns are handled as documented by the underlying
operator, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tapewright.llm import decontamination, jaccard, language, lines, packing
from tapewright.llm.queries import END_OF_DOCUMENT, default_tokenizer
from tapewright.llm.tables import read_corpus_table
from tapewright.scratch import create_run_folder
from tapewright.session import build_session
from tapewright.sources.appends import find_completed_attempt, write_attempt


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no fitted language covers half the words.

    Languages are fitted on the rows where `lang` is set. If there are none, every document that
    contains a letter is kept.
    """
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document it appears in.

    Documents left blank are dropped, and `n_chars` is recomputed from the new text.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = lines.drop_repeated_lines(nested_df).where(col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    leaks_df = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return token id chunks with positions in 4096-token sequences."""
    return packing.pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    *_, final_path = write_stages(
        spark, sf_dir, create_run_folder(spark, "pipeline")
    ).values()
    return spark.read.parquet(final_path)


def write_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Write each stage under the shared `output_dir` and return the paths keyed by stage name.

    Completed stages are skipped, so an interrupted job resumes where it stopped. Partial output
    is neither read nor deleted. Use a separate directory for each corpus.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not find_completed_attempt(spark, stage_dir):
            write_attempt(stage(spark, docs, sf_dir), stage_dir)
        paths[name] = find_completed_attempt(spark, stage_dir)
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds the tables as <table>.parquet"
    )
    parser.add_argument(
        "folder", help="folder that keeps the stages; repeat it on a retry"
    )
    options = parser.parse_args(argv)
    spark = spark or build_session("tapewright corpus pipeline")
    for name, path in write_stages(spark, options.data_dir, options.folder).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
