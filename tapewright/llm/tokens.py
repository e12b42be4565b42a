"""Encode batches of texts as token IDs using a Hugging Face `tokenizers` file."""

from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapewright.llm.arrays import sizes_to_offsets
from tapewright.llm.words import split_at_spaces

CACHE_BYTES = 64 << 20

_CACHE_SCHEMA = pa.schema(
    [("word", pa.large_string()), ("ids", pa.large_list(pa.uint32()))]
)
_WORDS_PER_CALL = 128
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  one\tword,\r\nor 22 (Übung). "


class Encoder:
    """Encodes texts without special tokens. Broadcast it so each worker builds the tokenizer once.

    Most tokenizers spend their time re-encoding words they have already seen. If the tokenizer
    discards whitespace, a text's token IDs are the concatenated IDs of its words, so they are
    cached per word. The cache is cleared when it exceeds `CACHE_BYTES`.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Null texts produce no tokens."""
        if not self._drops_white_space:
            return self._encode_each([text or "" for text in texts.to_pylist()])
        words = split_at_spaces(texts)
        dictionary_array = words.strings().dictionary_encode()
        token_ids = self._look_up(dictionary_array.dictionary).take(
            dictionary_array.indices
        )
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[words.bounds],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        full_text_ids = self._encode_each([_PROBE_TEXT])[0]
        per_word_ids = self._encode_each(_PROBE_TEXT.split())[0]
        return (
            np.array_equal(full_text_ids, per_word_ids)
            and len(self._encode_each([_SEPARATOR])[0]) == 1
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            encode([text], add_special_tokens=False)[0].ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), sizes_to_offsets(
            [*map(len, ids_per_text)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._cache.nbytes > CACHE_BYTES:
            self._cache = _CACHE_SCHEMA.empty_table()
        cache_hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        uncached_words = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        new_entries = pa.table(
            [uncached_words, self._encode_words(uncached_words.to_pylist())],
            _CACHE_SCHEMA,
        )
        self._cache = pa.concat_tables([self._cache, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        entry_indices = pc.index_in(words, entries["word"].combine_chunks())
        return entries["ids"].combine_chunks().take(entry_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in batches, with a separator after each word.

        Batching amortises the per-call overhead, which costs as much as encoding a word.
        """
        separator = f" {_SEPARATOR} "
        texts = [
            separator.join(batch) + separator
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        token_ids, _ = self._encode_each(texts)
        separator_indices = np.flatnonzero(token_ids == token_ids[-1:])
        if len(separator_indices) == len(words):
            token_ids = np.delete(token_ids, separator_indices)
            offsets = np.append(
                0, separator_indices - np.arange(len(separator_indices))
            )
        else:
            token_ids, offsets = self._encode_each(words)
        return pa.LargeListArray.from_arrays(offsets, token_ids)
