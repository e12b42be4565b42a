"""Vectorised tokenisation that stores words as byte offsets instead of Python objects."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tapewright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_groups,
    mix64,
    find_runs,
)
from tapewright.llm.tables import text_or_empty

SLICE_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenised batch of texts.

    Word i is `data[starts[i]:ends[i]]`; text j contains words `bounds[j]:bounds[j + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def vocabulary(self) -> tuple["Words", np.ndarray]:
        """Return the distinct words as a single text, and each word's vocabulary index."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        vocab_indices = encoded.indices.to_numpy().astype(np.intp)
        word_indices = np.empty(len(encoded.dictionary), np.intp)
        word_indices[vocab_indices] = np.arange(len(vocab_indices))
        bounds = np.array([0, len(word_indices)])
        return (
            Words(
                self.data, self.starts[word_indices], self.ends[word_indices], bounds
            ),
            vocab_indices,
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and position within the text of each `size`-word n-gram."""
        hashes = self.hashes()
        ngram_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for shift in range(size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
        text_indices, positions = expand_groups(np.maximum(self.counts() - size + 1, 0))
        return (
            mix64(ngram_hashes[self.bounds[text_indices] + positions]),
            text_indices,
            positions,
        )

    def where(self, mask: np.ndarray) -> "Words":
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            sizes_to_offsets(mask)[self.bounds],
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array. They must be sorted by byte offset."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def split_at_spaces(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising them. Null texts produce no words."""
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return _words(data, offsets, in_word, offsets)


def split_terms(texts: pa.Array, digits: bool = True) -> Words:
    """Tokenise texts into lowercase runs of Unicode letters and, optionally, digits.

    East Asian wide characters each form their own token, as those scripts do not use spaces.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = (data >= ord("a")) & (data <= ord("z"))
    if digits:
        in_word |= (data >= ord("0")) & (data <= ord("9"))

    char_starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    codes, inverse = np.unique(
        _sliding_uint64_view(data)[char_starts] & _LOW_BYTE_MASKS[sizes],
        return_inverse=True,
    )
    characters = [int(code).to_bytes(4, "little").decode()[0] for code in codes]
    categories = np.array([unicodedata.category(char)[0] for char in characters], "U1")
    is_wide = np.array(
        [unicodedata.east_asian_width(char) == "W" for char in characters], bool
    )
    is_word_char = np.isin(categories, ["L", "M", "N"] if digits else ["L", "M"])[
        inverse
    ]
    for byte in range(4):
        in_word[char_starts[is_word_char & (sizes > byte)] + byte] = True
    is_standalone = is_wide[inverse]
    split_points = np.concatenate(
        (offsets, char_starts[is_standalone], (char_starts + sizes)[is_standalone])
    )
    return _words(data, offsets, in_word, split_points)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, padded with eight trailing spaces, and the text offsets."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate((content, np.full(8, 0x20, np.uint8))), offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_view = _sliding_uint64_view(data)
    lengths = ends - starts
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks ^ (lengths.astype(np.uint64) * GOLDEN_GAMMA))
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        spans, chunk_indices = expand_groups(extra_chunk_counts)
        positions = starts[long_spans][spans] + 8 * (chunk_indices + 1)
        chunks = (
            uint64_view[positions]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][spans] - positions, 8)]
        )
        chunk_hashes = mix64(
            chunks + mix64(chunk_indices.astype(np.uint64) + GOLDEN_GAMMA)
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
    return hashes


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of roughly `max_bytes`, split at text boundaries, to limit memory use."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    for start, count in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // max_bytes)):
        yield slice(start, start + count)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `function` to slices of `text` as an Arrow UDF. Other columns stay in the JVM."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    # Mark as nondeterministic, or a filter on the result is pushed down and re-evaluates the UDF.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(text_or_empty())


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is `data[i:i + 8]` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, split_points: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data), bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
    continues_word[split_points] = False
    starts = np.flatnonzero(in_word > continues_word)
    ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
