"""Build shingle sets for a corpus's distinct texts, sorted by global frequency, rarest first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    substring,
    unhex,
)

from tapewright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_groups,
    mix64,
    find_runs,
)
from tapewright.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRouter,
    as_records,
    build_shuffle_router,
    unpack_records,
)
from tapewright.llm.tables import select_id_and_text, text_or_empty
from tapewright.llm.words import split_at_spaces
from tapewright.scratch import materialise_as_parquet

BLOCK_BYTES = 8 << 20
BITMAP_LONGS = 8

_COUNT_DTYPE = np.dtype([("shingle", "<u4"), ("texts", "<u4")])
_SHINGLE_SETS_SCHEMA = (
    "text_key binary, first_id long, size long, unshared long, ranks array<long>, "
    "prefix array<long>, bitmap array<long>"
)


def text_key() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("text_key")


def build_ranked_shingle_sets(
    documents_df: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Materialise one ranked shingle set per distinct text.

    Each row has a `text_key`, a unique `node` ID and the text's smallest document ID, `first_id`.
    `size` counts its shingles, and `unshared` counts those found in no other text. If the text can
    still reach `threshold_percent` similarity, `ranks` holds the global sort keys of its shared
    shingles and `prefix` holds the leading ranks for prefix filtering: any two texts that meet the
    threshold must have overlapping prefixes. Each bit of `bitmap` is the parity of the number of
    ranks that hash to it. For all other texts, these three arrays are empty.

    Texts are hash-partitioned into blocks. Each block requests the frequencies of its shingles and
    receives one byte per shingle, so the lookup shuffles neither document IDs nor full hashes.
    """
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 percent."
        )
    router = build_shuffle_router(documents_df, BLOCK_BYTES)
    keyed_df = select_id_and_text(documents_df).withColumn("text_key", text_key())
    keyed_df = keyed_df.withColumn("block", pmod(F.hash("text_key"), lit(router.parts)))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_deduplicate_texts, batches)

    def build_frequency_requests(block: pa.Table) -> pa.Table:
        shingles, _, shingle_indices = _extract_shingle_sets(
            _deduplicate_texts(block)["text"], shingle_words
        )
        partition_ids, residual_hashes = router.route(shingles)
        counts = as_records(
            _COUNT_DTYPE, residual_hashes >> np.uint64(8), np.bincount(shingle_indices)
        )
        return router.pack(partition_ids, counts, block["block"][0].as_py())

    def build_frequency_responses(requests: pa.Table) -> pa.Table:
        return _compute_log_frequencies(requests, router)

    def rank_block_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        log_freqs, headers = unpack_records(responses, np.dtype(np.uint8))
        log_freqs = log_freqs[
            np.argsort(np.repeat(headers["sender"], headers["records"]), kind="stable")
        ]
        return _rank_shingles(
            _deduplicate_texts(block), log_freqs, shingle_words, threshold_percent
        )

    blocks_df = keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema.toNullable())
    requests_df = router.by_part(blocks_df, "block").applyInArrow(
        build_frequency_requests, PACKET_SCHEMA
    )
    responses_df = router.deliver(requests_df).applyInArrow(
        build_frequency_responses, PACKET_SCHEMA
    )
    # This shuffle is identical to the first, so Spark reuses the exchange.
    grouped_blocks = router.by_part(blocks_df.toDF(*blocks_df.columns), "block")
    sets_df = grouped_blocks.cogroup(router.deliver(responses_df)).applyInArrow(
        rank_block_shingles, _SHINGLE_SETS_SCHEMA
    )
    return materialise_as_parquet(
        sets_df.withColumn("node", monotonically_increasing_id()), "shingle_sets"
    )


def _deduplicate_texts[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> Rows:
    order = pc.sort_indices(rows["doc_id"])
    keys = rows["text_key"].take(order)
    return rows.take(order.take(pc.index_in(keys.unique(), keys)))


def _extract_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct shingle hashes and paired text and shingle indices, in text order."""
    words = split_at_spaces(pc.ascii_lower(texts.combine_chunks()))
    hashes, text_indices, _ = words.windows(shingle_words)

    word_counts = words.counts()
    is_short = (word_counts > 0) & (word_counts < shingle_words)
    short_text_indices, positions = expand_groups(word_counts[is_short])
    positional_hashes = (
        words.where(np.repeat(is_short, word_counts)).hashes()
        + positions.astype(np.uint64) * GOLDEN_GAMMA
    )
    short_text_hashes = np.zeros(is_short.sum(), np.uint64)
    np.add.at(short_text_hashes, short_text_indices, mix64(positional_hashes))

    shingles, shingle_indices = np.unique(
        np.concatenate((hashes, short_text_hashes)), return_inverse=True
    )
    pairs = np.sort(
        np.concatenate((text_indices, np.flatnonzero(is_short))) << 32 | shingle_indices
    )
    pairs = pairs[find_runs(pairs)[0]]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _compute_log_frequencies(requests: pa.Table, router: ShuffleRouter) -> pa.Table:
    """Return each requested shingle's log document frequency, where 0 means a single text.

    Collisions between truncated hashes inflate frequencies, which only affects shingle order.
    """
    counts, headers = unpack_records(requests, _COUNT_DTYPE)
    _, shingle_indices = np.unique(counts["shingle"], return_inverse=True)
    log_freqs = np.ceil(
        3 * np.log2(np.bincount(shingle_indices, counts["texts"]))
    ).astype(np.uint8)
    block_ids = np.repeat(headers["sender"], headers["records"])
    return router.pack(
        block_ids, log_freqs[shingle_indices], requests["part"][0].as_py()
    )


def _rank_shingles(
    block: pa.Table, log_freqs: np.ndarray, shingle_words: int, threshold_percent: int
) -> pa.Table:
    shingles, text_indices, shingle_indices = _extract_shingle_sets(
        block["text"], shingle_words
    )
    is_shared = log_freqs[shingle_indices] > 0
    set_sizes = np.bincount(text_indices, minlength=len(block))
    unshared_counts = set_sizes - np.bincount(
        text_indices[is_shared], minlength=len(block)
    )
    prefix_sizes = (
        np.minimum(set_sizes * (100 - threshold_percent) // 100 + 1, set_sizes)
        - unshared_counts
    )
    is_candidate = prefix_sizes > 0

    keep_mask = is_shared & is_candidate[text_indices]
    text_indices = text_indices[keep_mask]
    shingle_indices = shingle_indices[keep_mask]
    ranks = log_freqs[shingle_indices].astype(np.int64) << 56 | (
        shingles[shingle_indices] >> 8
    ).view(np.int64)
    ranks = ranks[np.lexsort((ranks, text_indices))]
    rank_counts = np.bincount(text_indices, minlength=len(block))
    prefixes = ranks[expand_groups(rank_counts)[1] < prefix_sizes[text_indices]]
    bitmaps = np.zeros((len(block), BITMAP_LONGS), np.int64)
    np.bitwise_xor.at(
        bitmaps, (text_indices, (ranks >> 6) % BITMAP_LONGS), 1 << (ranks & 63)
    )

    def to_list_array(counts: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), values
        )

    return pa.table(
        {
            "text_key": block["text_key"],
            "first_id": block["doc_id"],
            "size": set_sizes,
            "unshared": unshared_counts,
            "ranks": to_list_array(rank_counts, ranks),
            "prefix": to_list_array(prefix_sizes * is_candidate, prefixes),
            "bitmap": to_list_array(
                BITMAP_LONGS * is_candidate, bitmaps[is_candidate].ravel()
            ),
        }
    )
