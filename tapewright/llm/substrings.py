"""Remove long repeated spans by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1 words, and a document is a walk along these edges.

1. Shuffle edges by hash and link each duplicate to the position (document and word offset) of an
   earlier occurrence, its source. That position then identifies the edge and its nodes.
2. Merge a document's consecutive duplicate edges into one walk as long as their sources are also
   consecutive.
3. The graph branches wherever a walk enters or leaves a source. Join the walks to these junctions
   to split them into nonbranching paths, each stored as one row regardless of its length.
4. Compare the words of each path at its source and at every other occurrence. A span is removed
   only if its words really occur earlier, so edge hash collisions add work but cause no data loss.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    zip_with,
)

from tapewright.functions.payloads import evaluate_once
from tapewright.llm.arrays import mix64, find_runs
from tapewright.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRouter,
    as_records,
    filter_packets_by_dtype,
    build_shuffle_router,
    unpack_records,
)
from tapewright.llm.tables import split_on_whitespace, select_id_and_text
from tapewright.llm.words import iter_batch_slices, split_at_spaces
from tapewright.operators.joins import salted_join
from tapewright.scratch import materialise_as_parquet

PARTITION_BYTES = 8 << 20
# Paths are also split at multiples of this word offset in their source to bound the join row size.
STRETCH = 512

# Intermediate arrays use about 20 times as much memory as the text slice being hashed.
_SLICE_BYTES = 2 << 20
_POSITION_DTYPE = np.dtype([("id", "<i8"), ("variant", "<i4"), ("at", "<i4")])
_EDGE_DTYPE = np.dtype([("hash", "<u8"), ("place", _POSITION_DTYPE)])
_STEP_DTYPE = np.dtype([("place", _POSITION_DTYPE), ("source", _POSITION_DTYPE)])
_WALKS_SCHEMA = "id long, variant int, at int, source_id long, source_variant int, enters int, leaves int"
_DOCUMENT_KEYS = ["id", "variant"]


def remove_repeated_spans(documents_df: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove every word covered by a window of `window_size` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalisation. An occurrence is earlier
    if it has a smaller `doc_id` or starts earlier in the same text. Windows are matched against the
    original input, not the text left after removal.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the `removed` spans (word
    offsets from `start` to `stop`, possibly overlapping) and `text` (the remaining words joined by
    single spaces). Null text is treated as empty. Rows with the same ID and text count as one
    document and get the same result. Different texts with the same ID are ordered by hash, and null
    IDs sort last. Other columns are ignored, and empty input produces no rows.

    `documents_df` should be materialised: it is read three times, and a retried task must see its
    rows in the same order.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word.")
    texts_df = select_id_and_text(documents_df).withColumn("text_hash", F.hash("text"))
    paths_df = _nonbranching_paths(
        materialise_as_parquet(_find_repeated_walks(texts_df, window_size), "walks"),
        window_size,
    )
    originals_df = _find_original_spans(texts_df, paths_df)
    candidate_spans = F.filter("spans", lambda span: span["is_copy"])
    candidate_spans = transform(
        candidate_spans, lambda span: span.dropFields("is_copy")
    )
    verified_df = paths_df.join(originals_df, _DOCUMENT_KEYS, "left").select(
        *_DOCUMENT_KEYS,
        sort_array(array_except(candidate_spans, coalesce("originals", array()))).alias(
            "removed"
        ),
    )
    return _remove_spans(_join_document_words(texts_df, verified_df, "left"))


def _order_id() -> Column:
    return coalesce("doc_id", lit(2**63 - 1))


def _find_repeated_walks(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Find walks that start at word `at` and match a source from `enters` to `leaves` (steps 1-2)."""
    router = build_shuffle_router(texts_df, PARTITION_BYTES)

    def emit_edge_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
                yield from _build_edge_packets(
                    batch[batch_slice], window_size, router
                ).to_batches()

    keyed_df = texts_df.select(
        _order_id().alias("id"), col("text_hash").alias("variant"), "text"
    )
    grouped_edges = router.deliver(
        keyed_df.mapInArrow(emit_edge_packets, PACKET_SCHEMA)
    )
    steps_df = grouped_edges.applyInArrow(
        lambda parcels: _find_sources(parcels, router), PACKET_SCHEMA
    )
    return router.deliver(steps_df).applyInArrow(_merge_steps_into_walks, _WALKS_SCHEMA)


def _build_edge_packets(
    batch: pa.RecordBatch, window_size: int, router: ShuffleRouter
) -> pa.Table:
    """Pack a batch's edges, resolving duplicates locally so even a hot edge is sent only once."""
    batch = batch.sort_by([(name, "ascending") for name in _DOCUMENT_KEYS])
    batch = batch.take(
        find_runs(*(batch[name].to_numpy() for name in _DOCUMENT_KEYS))[0]
    )
    hashes, text_indices, starts = split_at_spaces(batch["text"]).windows(window_size)
    positions = as_records(
        _POSITION_DTYPE,
        *(batch[name].to_numpy()[text_indices] for name in _DOCUMENT_KEYS),
        starts,
    )

    duplicate_indices = _duplicate_positions(hashes)
    duplicate_indices = duplicate_indices[
        np.argsort(hashes[duplicate_indices], kind="stable")
    ]
    matches_previous = hashes[duplicate_indices[1:]] == hashes[duplicate_indices[:-1]]
    copy_indices = duplicate_indices[1:][matches_previous]
    source_indices = duplicate_indices[:-1][matches_previous]
    first_indices = np.delete(np.arange(len(hashes)), copy_indices)
    partition_ids, residual_hashes = router.route(hashes[first_indices])
    sender_id = zlib.crc32(positions[:1].tobytes()) >> 1
    edge_packets = router.pack(
        partition_ids,
        as_records(_EDGE_DTYPE, residual_hashes, positions.take(first_indices)),
        sender_id,
    )
    return pa.concat_tables(
        [
            edge_packets,
            _build_step_packets(
                positions, copy_indices, source_indices, router, sender_id
            ),
        ]
    )


def _find_sources(parcels: pa.Table, router: ShuffleRouter) -> pa.Table:
    edges, _ = unpack_records(parcels, _EDGE_DTYPE)
    edges = edges.take(_duplicate_positions(edges["hash"]))
    positions = edges["place"]
    order = np.lexsort(
        (positions["at"], positions["variant"], positions["id"], edges["hash"])
    )
    source_indices = order[np.repeat(*find_runs(edges["hash"][order]))]
    is_copy = positions.take(order) != positions.take(source_indices)
    sender_id = parcels["part"][0].as_py()
    step_packets = _build_step_packets(
        positions, order[is_copy], source_indices[is_copy], router, sender_id
    )
    return pa.concat_tables(
        [filter_packets_by_dtype(parcels, _STEP_DTYPE), step_packets]
    )


def _build_step_packets(
    positions: np.ndarray,
    copy_indices: np.ndarray,
    source_indices: np.ndarray,
    router: ShuffleRouter,
    sender_id: int,
) -> pa.Table:
    """Route each duplicate edge to its document's partition, in text order for best compression."""
    order = np.argsort(copy_indices)
    steps = as_records(
        _STEP_DTYPE,
        positions.take(copy_indices[order]),
        positions.take(source_indices[order]),
    )
    document_keys = steps["place"]["id"] ^ steps["place"]["variant"]
    return router.pack(
        router.route(mix64(document_keys.view(np.uint64)))[0], steps, sender_id
    )


def _merge_steps_into_walks(parcels: pa.Table) -> pa.Table:
    steps, _ = unpack_records(parcels, _STEP_DTYPE)
    columns = [
        steps[side][name]
        for side in _STEP_DTYPE.names
        for name in _POSITION_DTYPE.names
    ]
    order = np.lexsort(columns[2::-1])
    order = order[find_runs(*(column[order] for column in columns[:3]))[0]]
    doc_id, variant, offset, source_id, source_variant, source_offset = (
        column[order] for column in columns
    )
    rank = np.arange(len(order))
    run_starts, run_lengths = find_runs(
        doc_id,
        variant,
        offset - rank,
        source_id,
        source_variant,
        source_offset - rank,
        source_offset // STRETCH,
    )
    walk_columns = [
        column[run_starts]
        for column in (
            doc_id,
            variant,
            offset,
            source_id,
            source_variant,
            source_offset,
        )
    ]
    column_names = [field.split()[0] for field in _WALKS_SCHEMA.split(",")]
    return pa.table(
        [*walk_columns, (source_offset[run_starts] + run_lengths).astype(np.int32)],
        column_names,
    )


def _duplicate_positions(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than once."""
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    sorted_values = values[order]
    ties = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return np.flatnonzero(is_duplicate)


def _nonbranching_paths(walks_df: DataFrame, window_size: int) -> DataFrame:
    """Split walks at junctions and collect each document's source and copy `spans` (step 3)."""
    join_keys = ["source_id", "source_variant", "stretch"]
    walks_df = walks_df.withColumn("stretch", floor(col("enters") / STRETCH))
    junctions_df = (
        walks_df.select(*join_keys, explode(array("enters", "leaves")).alias("node"))
        .groupBy(*join_keys)
        .agg(sort_array(collect_set("node")).alias("nodes"))
    )
    visited_nodes = F.filter(
        "nodes", lambda node: node.between(col("enters"), col("leaves"))
    )
    num_paths = size("passed") - 1
    endpoints = arrays_zip(
        F.slice("passed", 1, num_paths).alias("tail"),
        F.slice("passed", 2, num_paths).alias("head"),
    )

    def build_occurrence(prefix: str, offset: Column | int, is_copy: bool) -> Column:
        span = struct(
            (col("tail") + offset).alias("start"),
            (col("head") + offset + window_size - 1).alias("stop"),
            lit(is_copy).alias("is_copy"),
        )
        key_columns = (col(prefix + name).alias(name) for name in _DOCUMENT_KEYS)
        return struct(*key_columns, span.alias("span"))

    copy_occurrence = build_occurrence("", col("at") - col("enters"), True)
    paths_df = (
        salted_join(walks_df, junctions_df, join_keys)
        .withColumn("passed", visited_nodes)
        .select(*walks_df.columns, inline(endpoints))
        .select(inline(array(copy_occurrence, build_occurrence("source_", 0, False))))
    )
    return materialise_as_parquet(
        paths_df.groupBy(*_DOCUMENT_KEYS).agg(collect_set("span").alias("spans")),
        "paths",
    )


def _find_original_spans(texts_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Collect each document's `originals`: spans whose words match no earlier span (step 4)."""

    def with_digest(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["stop"] - span["start"])
        return span.withField("digest", unhex(sha2(concat_ws(" ", words), 256)))

    return (
        _join_document_words(texts_df, paths_df, "inner")
        .select(*_DOCUMENT_KEYS, inline(transform("spans", with_digest)))
        .groupBy("digest")
        .agg(F.min(struct(*_DOCUMENT_KEYS, "start", "stop")).alias("first"))
        .select("first.*")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_list(struct("start", "stop")).alias("originals"))
    )


def _join_document_words(
    texts_df: DataFrame, spans_df: DataFrame, how: str
) -> DataFrame:
    """Join texts to their per-document spans and add a `words` column.

    Both callers shuffle the same columns by the same keys, so Spark shuffles the texts only once.
    """
    join_condition = (_order_id() == col("id")) & (col("text_hash") == col("variant"))
    joined_df = texts_df.join(spans_df, join_condition, how)
    return joined_df.withColumn(
        "words", evaluate_once(array_remove(split_on_whitespace("text"), ""))
    )


def _remove_spans(df: DataFrame) -> DataFrame:
    """Keep the words outside the `removed` spans, whose starts and stops must both be ascending."""
    kept_segments = zip_with(
        array_prepend(col("removed.stop"), 0),
        array_append(col("removed.start"), size("words")),
        lambda start, stop: F.slice("words", start + 1, greatest(stop - start, lit(0))),
    )
    return (
        df.withColumn("removed", coalesce("removed", array()))
        .withColumn("kept", flatten(kept_segments))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            (size("words") - size("kept")).cast("long").alias("n_removed"),
            "removed",
            concat_ws(" ", "kept").alias("text"),
        )
    )
