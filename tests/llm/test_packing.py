"""Test that sequence packing round-trips token ids and respects its limits. Prompts are synthetic."""

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapewright.llm import packing
from tapewright.llm.queries import default_tokenizer
from tapewright.llm.tokens import Encoder
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for texts in (
        [None],
        ["It's a ́b,c"],
        [text for _, text in make_edge_case_rows()],
        ["It's"],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packs_each_token_exactly_once_without_gaps(spark, ids_of):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n * 37 % 400)) for n in range(300)),
    ]
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), default_tokenizer(), 2
    )
    chunks, lengths = [], []
    for _, data, segments in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(data, "<u4").tolist()
        expected_offsets = [0, *accumulate(segment.length for segment in segments)]
        assert [segment.offset for segment in segments] + [len(ids)] == expected_offsets
        chunks += [
            (s.doc_id, s.start, ids[s.offset : s.offset + s.length]) for s in segments
        ]
        lengths.append(len(ids))
    tokenized_docs = [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4096)
    ]
    assert sort_rows(chunks) == sort_rows(expected)
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) // 4096 + 2


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, ids_of):
    rng = random.Random(0)
    rows = [
        (n, generate_text(n, rng.randrange(40)), generate_text(-n, n % 90) or None)
        for n in range(200)
    ]
    rows += [(n, "ka", None) for n in range(200, 500)]
    limits = packing.SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    input_df = create_documents_df(
        spark, rows, "doc_id bigint, text string, question string"
    )
    chunks = packing.tokenize_and_chunk(
        input_df, default_tokenizer(), 2, limits, "question"
    )
    usage_by_sequence = defaultdict(lambda: np.zeros(3))
    loss_tokens_by_doc = defaultdict(int)
    for chunk in packing.assign_chunks_to_sequences(chunks, 3, limits).collect():
        usage_by_sequence[chunk.sequence_id] += chunk.length, 1, chunk.loss_tokens
        loss_tokens_by_doc[chunk.doc_id] += chunk.loss_tokens
    assert np.max(list(usage_by_sequence.values()), axis=0).tolist() == list(limits)
    assert loss_tokens_by_doc == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text, _ in rows
    }


def test_complementary_examples_share_a_sequence():
    chunk_sizes = np.array([(50, 1, 45)] * 4 + [(50, 1, 5)] * 4).T
    sequence_ids, _ = packing.bin_pack_sequences(
        chunk_sizes, packing.SequenceLimits(100, 8, 50)
    )
    assert sequence_ids.tolist() == [0, 1, 2, 3] * 2
    with pytest.raises(ValueError, match="exceeds"):
        packing.bin_pack_sequences(chunk_sizes, packing.SequenceLimits(100, 8, 44))


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            packing.pack_documents(
                create_documents_df(spark, []), default_tokenizer(), 2
            )
        )
        == []
    )
