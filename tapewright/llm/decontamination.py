"""Detect documents that contain exact or fuzzy matches of benchmark items or their excerpts."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tapewright.llm.broadcasts import broadcast_with_code
from tapewright.llm.edit_index import EditIndex, build_excerpts
from tapewright.llm.tables import estimate_num_partitions, text_or_empty
from tapewright.llm.words import iter_batch_slices, split_terms
from tapewright.operators.joins import broadcast_if_small
from tapewright.scratch import materialise_as_parquet

EDIT_PERCENT = 20
RECALL = 0.95
BLOCK_BYTES = 1 << 20

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, item_words long, matched_words long, "
    "distance long, end_word long"
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and matching item of `benchmark` (`item_id`, `text`).

    Texts are tokenised into lowercase alphanumeric words. A document matches an item if the
    word-level edit distance between one of its spans and the item is at most `edit_percent` of the
    item's length, or if it matches an excerpt in the same way. Excerpts are the item's lines,
    13-grams and 8-grams; each needs at least 8 more words than edits. Every match is verified
    exactly; `recall` is the probability of detecting a match right at the edit threshold. Exact
    copies of an item or any of its 8-grams are always detected.

    The output has `doc_id` and `text_hash` (together the document key), `item_id`, `item_words`
    (the item's word count) and `matched_words` (equal to `item_words` for a full match, otherwise
    the length of the longest matching excerpt). `distance` is that match's minimum edit distance,
    and `end_word` is the earliest end offset, in words, at that distance. The benchmark is
    broadcast in blocks of about `block_bytes`. Each block requires one scan of the documents,
    which are never shuffled.

    Null texts and texts without words match nothing. Null IDs are preserved. Duplicate documents
    produce duplicate rows, while benchmark items are deduplicated. Other columns are ignored. The
    result is empty if either input is empty.
    """
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    items = items.distinct()
    num_blocks = estimate_num_partitions(items, block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts = documents.select(_document_key(), text_or_empty().alias("text"))
    texts = texts.select("document.*", "text")
    leaks_per_block = (
        _match_benchmark_items(
            texts, items.where(block_id == block).toArrow(), edit_percent, recall, seed
        )
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, leaks_per_block)


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the sorted matching `item_ids` for each row."""
    items_by_document = leaks.groupBy(
        struct("doc_id", "text_hash").alias("document")
    ).agg(sort_array(collect_set("item_id")).alias("item_ids"))
    return (
        documents.select(_document_key())
        .join(items_by_document, "document", "left")
        .select(
            "document.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that appear in `leaks`, preserving all columns."""
    contaminated_keys = leaks.select(struct("doc_id", "text_hash").alias("document"))
    keyed_rows = documents.select(_document_key(), struct("*").alias("row"))
    return keyed_rows.join(
        broadcast_if_small(contaminated_keys), "document", "left_anti"
    ).select("row.*")


def _document_key() -> Column:
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(text_or_empty())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "document"
    )


def _match_benchmark_items(
    texts: DataFrame, items: pa.Table, edit_percent: int, recall: float, seed: int
) -> DataFrame:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    item_terms = split_terms(items["text"].combine_chunks())
    line_terms = split_terms(
        pc.split_pattern(items["text"].combine_chunks(), "\n").flatten()
    )
    hashes = np.split(item_terms.hashes(), item_terms.bounds[1:-1])
    index = EditIndex(
        hashes,
        edit_percent,
        recall,
        seed,
        build_excerpts(item_terms.bounds, line_terms.bounds),
    )
    block = index, items["item_id"].combine_chunks(), item_terms.counts()
    broadcast_block = broadcast_with_code(texts.sparkSession, block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids, item_words = broadcast_block.value
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                words = split_terms(batch["text"][batch_slice])
                matches = np.array(
                    [*index.search(words.hashes(), words.bounds)], np.int64
                )
                rows, spans, distances, ends = matches.reshape(-1, 4).T
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(rows),
                        "text_hash": batch["text_hash"][batch_slice].take(rows),
                        "item_id": item_ids.take(index.owners[spans]),
                        "item_words": item_words[index.owners[spans]],
                        "matched_words": index.sizes[spans],
                        "distance": distances,
                        "end_word": ends,
                    }
                )

    leaks = materialise_as_parquet(
        texts.mapInArrow(search_partition, _LEAKS_SCHEMA), "leaks"
    )
    broadcast_block.unpersist()
    return leaks
