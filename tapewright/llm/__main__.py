"""Runs one operator on a table of `data_dir` and writes its real output: texts, ids or shards."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewright.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    packing,
    quality,
    queries,
    sharding,
    substrings,
)
from tapewright.llm.tables import read_corpus_table
from tapewright.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tapewright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, summary: str) -> Callable[..., object]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "data_dir", help="folder that holds the tables as <table>.parquet"
        )
        subparser.add_argument(
            "output", help="Parquet folder to write; it must not exist"
        )
        return subparser.add_argument

    add_command("extract", "The main text of every page.")
    add_argument = add_command(
        "decontaminate", "The documents that contain no item of the benchmark."
    )
    add_argument("--edit-percent", type=int, default=decontamination.EDIT_PERCENT)
    add_command("quality", "The ledger of failed rules; prints what each rule costs.")
    add_command("languages", "Each document's language and code-switched spans.")
    add_argument = add_command("pack", "The documents' token ids, in sequences.")
    add_argument(
        "--tokenizer",
        help="file of the tokenizers library (default: one in TOKENIZER_DIR)",
    )
    add_argument("--end-id", type=int, default=queries.END_OF_DOCUMENT)
    add_argument(
        "--limits",
        type=int,
        nargs=3,
        default=packing.SequenceLimits(),
        metavar=packing.SequenceLimits._fields,
    )
    add_argument(
        "--prompt-column", help="text that precedes each document and bears no loss"
    )
    add_argument = add_command("shard", "The documents, shuffled into equal shards.")
    add_argument("--shards", type=int, default=queries.SHARDS)
    add_argument("--seed", type=int, default=0)
    add_command(
        "toxicity", "Each document's expected severity, learned from the labels."
    )
    add_argument = add_command(
        "dedup-spans", "The texts without spans that occur earlier."
    )
    add_argument(
        "--window", type=int, default=20, help="fewest words of a repeated span"
    )
    add_argument = add_command(
        "dedup-lines", "One more batch of documents, without the lines seen before."
    )
    add_argument(
        "--seen", required=True, help="folder that remembers the lines of all batches"
    )
    add_argument(
        "--batch", type=int, required=True, help="number of this batch, from 0"
    )
    add_argument = add_command(
        "dedup-documents", "One document of each group of near copies."
    )
    add_argument("--shingle-words", type=int, default=5)
    add_argument(
        "--percent", type=int, default=80, help="least Jaccard similarity of a link"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    result = _run(spark or build_session(f"tapewright {args.command}"), args)
    if result is not None:
        result.write.parquet(args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run the operator and return the DataFrame to write, or None if it writes its own output."""
    if args.command == "extract":
        return queries.main_text(spark, args.data_dir)
    documents = read_corpus_table(spark, args.data_dir, "documents")
    match args.command:
        case "decontaminate":
            benchmark = read_corpus_table(spark, args.data_dir, "benchmark")
            leaks = decontamination.find_leaks(documents, benchmark, args.edit_percent)
            return decontamination.drop_contaminated(documents, leaks)
        case "quality":
            ablations = quality.compute_rule_ablations(
                quality.write_rule_results(documents, args.output)
            )
            ablations.orderBy("policy_version", "rule").show(100, truncate=False)
        case "languages":
            return language.identify_languages(
                documents, language.fit_languages(documents)
            )
        case "pack":
            tokenizer = args.tokenizer or queries.default_tokenizer()
            limits = packing.SequenceLimits(*args.limits)
            packed_documents = packing.pack_documents(
                documents, tokenizer, args.end_id, limits, args.prompt_column
            )
            return packing.assemble_sequences(packed_documents)
        case "shard":
            sharding.write_shards(documents, args.output, args.shards, args.seed)
        case "toxicity":
            return queries.toxicity_severity(spark, args.data_dir)
        case "dedup-spans":
            return substrings.remove_repeated_spans(documents, args.window)
        case "dedup-lines":
            return lines.LineHashStore(spark, args.seen).add_batch(
                documents, args.batch
            )
        case "dedup-documents":
            return jaccard.drop_near_duplicates(
                documents, args.shingle_words, args.percent
            )
    return None


if __name__ == "__main__":
    main()
