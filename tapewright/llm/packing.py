"""Pack examples into training sequences under multiple capacity constraints.

Each example consumes tokens, one segment and part of the loss-token budget. This is vector bin
packing, solved with the dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder (2011): each
sequence greedily takes the example whose demand vector best aligns with its remaining capacity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from tapewright.llm.broadcasts import broadcast_with_code
from tapewright.llm.tables import estimate_num_partitions, text_or_empty
from tapewright.llm.tokens import Encoder
from tapewright.llm.words import iter_batch_slices

POOL_BYTES = 16 << 20
POOL_EXAMPLES = 8192

_CHUNKS_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
_CHUNKS_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "loss_tokens", "doc_tokens")
    ]
    + [("ids", pa.binary())]
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
) -> DataFrame:
    """Return the chunks from `tokenize_and_chunk` with their `sequence_id` and token `offset`."""
    chunks_df = tokenize_and_chunk(
        documents, tokenizer_path, eos_token_id, limits, prompt_column
    )
    return assign_chunks_to_sequences(
        chunks_df, estimate_num_pools(documents, prompt_column), limits
    )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenize each row as optional prompt + `text` + EOS, splitting only rows that exceed `limits`.

    Each chunk has `doc_id`, its `start` offset within the document's `doc_tokens`, its `length`,
    its token `ids` as little-endian uint32, and `loss_tokens`, its trailing non-prompt token count.

    Null texts and prompts are treated as empty, so every row produces at least one chunk, even if
    its id is null or duplicated. Other columns are ignored. Empty input produces no rows.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    encoder = broadcast_with_code(documents.sparkSession, Encoder(tokenizer_path))
    eos = np.array([eos_token_id], "<u4")

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        prompts, prompt_bounds = encoder.value.encode(batch["prompt"])
        texts, text_bounds = encoder.value.encode(batch["text"])
        examples = zip(
            np.split(prompts, prompt_bounds[1:-1]), np.split(texts, text_bounds[1:-1])
        )
        for doc_id, (prompt, text) in zip(batch["doc_id"].to_pylist(), examples):
            ids = np.concatenate((prompt, text, eos))
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt))
                stop = min(
                    start + limits.tokens, loss_start + limits.loss_tokens, len(ids)
                )
                loss_tokens = max(stop - loss_start, 0)
                yield doc_id, start, stop - start, loss_tokens, len(ids), ids[
                    start:stop
                ].tobytes()
                start = stop

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield pa.record_batch(
                    list(zip(*iter_chunks(batch[batch_slice]))), _CHUNKS_ARROW_SCHEMA
                )

    return _select_examples(documents, prompt_column).mapInArrow(
        chunk_batches, _CHUNKS_SCHEMA
    )


def estimate_num_pools(documents: DataFrame, prompt_column: str | None = None) -> int:
    """Estimate the pool count that keeps each under `POOL_BYTES` of text and `POOL_EXAMPLES` rows."""
    full_text_df = _select_examples(documents, prompt_column).select(
        concat("prompt", "text").alias("text")
    )
    return estimate_num_partitions(
        full_text_df, POOL_BYTES, POOL_BYTES // POOL_EXAMPLES
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, num_pools: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `start`, `length`, `loss_tokens`.

    Chunks are partitioned round-robin into pools to avoid key skew, and each pool is packed by one
    task. Sequence ids are unique but not consecutive. Existing assignments are overwritten and
    other columns are preserved. Ties between chunks go to the lowest `doc_id`.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        pool = pa.Table.from_batches(buffered_batches)
        lengths = pool["length"].to_numpy()
        loss_tokens = pool["loss_tokens"].to_numpy()
        demands = np.stack((lengths, np.ones_like(lengths), loss_tokens))
        sequence_ids, offsets = bin_pack_sequences(demands, limits)
        sequence_ids += TaskContext.get().partitionId() << 32
        pool = pool.append_column("sequence_id", pa.array(sequence_ids))
        yield from pool.append_column("offset", pa.array(offsets)).to_batches()

    schema = (
        StructType([*chunks_df.schema]).add("sequence_id", "long").add("offset", "long")
    )
    # Sort so that row order within each partition is deterministic across task retries.
    partitioned_df = chunks_df.repartition(num_pools).sortWithinPartitions(
        "doc_id", "start", "length"
    )
    return partitioned_df.mapInArrow(pack_partition, schema)


def bin_pack_sequences(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and token offset. `demands` has shape (limits, chunks).

    Dimensions are normalised by their limits and weighted by overall demand, so the most
    constrained dimension has the highest weight.
    """
    capacity = np.array(limits)
    if not (demands <= capacity[:, None]).all():
        raise ValueError(f"A piece exceeds {limits}.")
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    sequence_ids = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    unassigned = np.arange(demands.shape[1])
    sequence_id = 0
    while len(unassigned):
        free_capacity = capacity.copy()
        candidates = unassigned
        candidate_demands = demands[:, unassigned]
        while len(candidates):
            best = np.argmax((weights * free_capacity) @ candidate_demands)
            sequence_ids[candidates[best]], offsets[candidates[best]] = (
                sequence_id,
                limits.tokens - free_capacity[0],
            )
            free_capacity -= candidate_demands[:, best]
            fits = (candidate_demands <= free_capacity[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            candidate_demands = candidate_demands.compress(fits, axis=1)
        unassigned = unassigned[sequence_ids[unassigned] < 0]
        sequence_id = sequence_id + 1
    return sequence_ids, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by sequence into unpadded `ids` and ordered `segments`."""
    fields = ("offset", "doc_id", "start", "length", "loss_tokens", "ids")
    sorted_chunks = sort_array(collect_list(struct(*fields))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    segments = transform("pieces", lambda chunk: chunk.dropFields("ids"))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), segments.alias("segments")
    )


def _select_examples(documents: DataFrame, prompt_column: str | None) -> DataFrame:
    prompt = text_or_empty(prompt_column) if prompt_column else lit("")
    return documents.select(
        col("doc_id").cast("long"),
        prompt.alias("prompt"),
        text_or_empty().alias("text"),
    )
