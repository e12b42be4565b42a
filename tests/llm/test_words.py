"""Tests for the vectorized array helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewright.llm import parcels, words
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\x0b\x00é漢 ", max_size=40), min_size=2, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_whitespace_tokenization_and_hashing(texts):
    tokens = words.split_at_spaces(pa.array(texts, pa.string())[1:])
    expected = [split_words(text) for text in texts[1:]]
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokens.strings().to_pylist() == all_words
    assert tokens.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(all_words, tokens.hashes())))
        == len(set(all_words))
        == len(set(tokens.hashes()))
    )

    hashes, doc_indices, starts = tokens.windows(3)
    ngrams = [
        tuple(expected[doc_index][start : start + 3])
        for doc_index, start in zip(doc_indices, starts)
    ]
    assert len(ngrams) == sum(max(len(doc_words) - 2, 0) for doc_words in expected)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_split_terms_handles_multiple_unicode_scripts():
    texts = pa.array(["„Über“—it’s 42nd", None, "漢字ab\U0001f600Да"])
    terms = words.split_terms(texts).strings().to_pylist()
    assert terms == ["über", "it", "s", "42nd", "漢", "字", "ab", "да"]
    assert words.split_terms(texts, digits=False).strings()[3].as_py() == "nd"


def test_batch_slices_cover_all_rows():
    texts = pa.array(["a" * 25, None, "b" * 4, "c" * 4, "d" * 4])
    assert [
        len(texts[batch_slice]) for batch_slice in words.iter_batch_slices(texts, 10)
    ] == [1, 3, 1]


def test_shuffle_router_partitions_records_and_preserves_order():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=999, dtype=np.uint64)
    )
    router = parcels.ShuffleRouter(7, parcels.FAN_OUT)
    partition_ids, residues = router.route(hashes)
    records = parcels.as_records(
        np.dtype([("a", "<u8"), ("b", "<i4")]), residues, np.arange(999)
    )
    packed = router.pack(partition_ids, records, sender=0)
    assert packed["part"].to_pylist() == list(range(7)) and residues.max() < 2**40
    assert (parcels.unpack_records(packed, records.dtype)[0] == records).all()
