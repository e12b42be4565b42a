"""Edit-distance search over word sequences: CGK embedding, bit sampling and exact verification.

The CGK walk (Chakraborty, Goldenberg and Koucky, 2016) emits the word at a pointer, then advances
the pointer by a random bit that depends on the step and the word. Two walks misaligned by an edit
drift until they reach the same word, and stay aligned from then on. A small edit distance thus maps
to a small Hamming distance, so similar sequences often match on all of a few sampled steps.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tapewright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_groups,
    find,
    mix64,
    find_runs,
)

MAX_WINDOW = 64
SAMPLES_PER_WALK = 6
STEPS_PER_SAMPLE = 3
# Minimum number of unedited words in an excerpt. Shorter phrases also occur in unrelated texts.
MIN_EXCERPT = 8
SLIDING_EXCERPTS = (13, MIN_EXCERPT)

_WINDOW_SIZES = np.unique((1.25 ** np.arange(19)).astype(int))
_TRIALS = 500
_WORKING_CELLS = 1 << 21


class RandomWalks(NamedTuple):
    """Random multipliers (`coins`) per step and walk, and each walk's sampled `steps` and `salts`."""

    coins: np.ndarray
    steps: np.ndarray
    salts: np.ndarray

    def keys(
        self, words: np.ndarray, starts: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        """Return LSH keys with one row per sample and one column per window.

        Each window covers `words` from `starts` to `last_indices`, inclusive.
        """
        pointers = np.tile(starts, (self.coins.shape[1], 1))
        embedding = np.empty((len(self.coins), *pointers.shape), np.uint64)
        for step, multipliers in enumerate(self.coins):
            embedding[step] = words[pointers]
            pointers += (embedding[step] * multipliers[:, None]).view(np.int64) < 0
            np.minimum(pointers, last_indices, out=pointers)
        sampled = embedding[self.steps, np.arange(len(pointers))]
        return (sampled * self.salts[..., None]).sum(axis=0).reshape(-1, len(starts))


class Spans(NamedTuple):
    """Ranges, given by `starts` and `sizes`, in the concatenated words of all items."""

    starts: np.ndarray
    sizes: np.ndarray


class Table(NamedTuple):
    """An LSH table of sorted `keys` for the passages indexed with a window of `size` words.

    Each key maps to a span and to the passage's offset within that span.
    """

    size: int
    max_edits: int
    walks: RandomWalks
    keys: np.ndarray
    spans: np.ndarray
    shifts: np.ndarray


def build_excerpts(item_bounds: np.ndarray, line_bounds: np.ndarray) -> list[Spans]:
    """Return the excerpts that can identify an item, grouped by type: lines and sliding windows."""
    lines = np.flatnonzero(np.diff(line_bounds) >= MIN_EXCERPT)
    is_item_boundary = np.isin(line_bounds, item_bounds)
    lines = lines[~(is_item_boundary[lines] & is_item_boundary[lines + 1])]
    excerpts = [Spans(line_bounds[lines], np.diff(line_bounds)[lines])]
    for size in SLIDING_EXCERPTS:
        item_ids, offsets = expand_groups(
            np.maximum(np.diff(item_bounds) - size + 1, 0)
        )
        excerpts.append(
            Spans(item_bounds[item_ids] + offsets, np.full(len(item_ids), size))
        )
    return excerpts


class EditIndex:
    """An index that matches items (word hash arrays) with up to `edit_percent` of words edited.

    Each of the `excerpts` is searched and verified independently in the same way. Span ids start
    with the whole items; span i covers `sizes[i]` words of item `owners[i]`.

    Walks are added until simulated copies with the maximum number of edits collide with their span
    at the target `recall`. Recall is higher with fewer edits, and exact copies are always found. A
    span longer than `MAX_WINDOW` words is indexed as equal-length passages, at least one of which
    has no more than its share of the edits, and is then verified in full.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        edit_percent: int,
        recall: float,
        seed: int,
        excerpts: Sequence[Spans] = (),
    ):
        if not (0 <= edit_percent <= 30 and 0 < recall < 1):
            raise ValueError(
                "Edits must be 0 to 30 percent, and the recall between 0 and 1."
            )
        self._item_count = len(items)
        self._edit_percent = edit_percent
        self._words = np.concatenate([np.zeros(0, np.uint64), *items])
        self._known_pairs = np.zeros(128 << len(self._words).bit_length(), bool)
        self._known_pairs[self._pair_slots(self._words)] = True

        item_bounds = sizes_to_offsets([len(item) for item in items])
        span_groups = [Spans(item_bounds[:-1], np.diff(item_bounds)), *excerpts]
        self._starts, self.sizes = np.hstack(span_groups)
        self.owners = np.searchsorted(item_bounds, self._starts, "right") - 1
        # Build separate tables per span type so the many easily matched windows don't skew recall.
        group_bounds = sizes_to_offsets([len(group.starts) for group in span_groups])
        rng = np.random.default_rng(seed)
        self.tables = [
            self._table(window_size, entries, recall, rng)
            for start, stop in zip(group_bounds, group_bounds[1:])
            for window_size, entries in self._passages(np.arange(start, stop))
        ]

    def search(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return each item's best match per text as (text, span, edit distance, exclusive end).

        Matches are ranked by longest span, then smallest edit distance, then earliest position.
        """
        bigram_cumsum = sizes_to_offsets(self._known_pairs[self._pair_slots(words)])
        best = np.zeros((4, 0), np.int64)
        for table in self.tables:
            for hits in self._hits(table, words, bounds, bigram_cumsum):
                best_indices = find(
                    self._text_and_item(best), self._text_and_item(hits)
                )
                can_improve = (
                    self.sizes[hits[1]]
                    >= np.append(self.sizes[best[1]], 0)[best_indices]
                )
                matches = np.hstack(
                    [best, *self._verify(hits[:, can_improve], words, bounds)]
                )
                pair_keys = self._text_and_item(matches)
                order = np.lexsort(
                    (matches[3], matches[2], -self.sizes[matches[1]], pair_keys)
                )
                best = matches[:, order[find_runs(pair_keys[order])[0]]]
        return zip(*best)

    def _text_and_item(self, matches: np.ndarray) -> np.ndarray:
        return matches[0] * self._item_count + self.owners[matches[1]]

    def _max_edits(self, spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        edits = sizes * self._edit_percent // 100
        return np.where(
            spans < self._item_count, edits, np.minimum(edits, sizes - MIN_EXCERPT)
        )

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (words[:-1] * GOLDEN_GAMMA + words[1:]).view(np.int64) & (
            len(self._known_pairs) - 1
        )

    def _passages(self, spans: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Split `spans` into passages and return rows of span, offset and length per window size."""
        counts = -(-self.sizes[spans] // MAX_WINDOW)
        span_indices, positions = expand_groups(counts)
        starts, stops = (
            self.sizes[spans[span_indices]]
            * np.stack((positions, positions + 1))
            // counts[span_indices]
        )
        entries = np.stack((spans[span_indices], starts, stops - starts))
        window_sizes = _WINDOW_SIZES[
            np.searchsorted(_WINDOW_SIZES, stops - starts, "right") - 1
        ]
        return (
            (size, entries[:, window_sizes == size]) for size in np.unique(window_sizes)
        )

    def _table(
        self,
        window_size: int,
        entries: np.ndarray,
        recall: float,
        rng: np.random.Generator,
    ) -> Table:
        spans, offsets, lengths = entries
        starts = self._starts[spans] + offsets
        max_edits = self._max_edits(spans, lengths)
        passages = [
            self._words[start:stop] for start, stop in zip(starts, starts + lengths)
        ]
        sample_indices = rng.integers(len(passages), size=_TRIALS)
        originals = [passages[i] for i in sample_indices]
        edited_copies = [
            _apply_random_edits(passages[i], max_edits[i], rng) for i in sample_indices
        ]
        num_walks = 1
        while True:
            walks = _sample_walks(window_size, num_walks, rng)
            collisions = _compute_passage_keys(
                walks, originals, window_size
            ) == _compute_passage_keys(walks, edited_copies, window_size)
            if collisions.any(axis=0).mean() >= recall:
                break
            num_walks += (num_walks + 1) // 2
        keys = _compute_passage_keys(walks, passages, window_size).ravel()
        order = np.argsort(keys)
        spans, offsets = np.array([spans, offsets], np.int32)[:, order % len(passages)]
        return Table(window_size, max_edits.max(), walks, keys[order], spans, offsets)

    def _hits(
        self,
        table: Table,
        words: np.ndarray,
        bounds: np.ndarray,
        bigram_cumsum: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield rows of text, span and estimated span start for windows that match a span's key.

        An edit changes at most two bigrams. A window with more unindexed bigrams than the allowed
        edits can explain cannot match any item, so it is pruned before embedding.
        """
        end_cumsum = np.pad(bigram_cumsum, (0, table.size), "edge")[table.size - 1 :][
            : len(words)
        ]
        min_known_bigrams = table.size - 1 - 2 * table.max_edits
        windows = np.flatnonzero(
            end_cumsum - bigram_cumsum[: len(words)] >= min_known_bigrams
        )
        batch_size = _WORKING_CELLS // table.walks.coins.size + 1
        for batch_start in range(0, len(windows), batch_size):
            starts = windows[batch_start : batch_start + batch_size]
            text_ids = np.searchsorted(bounds, starts, "right") - 1
            last_indices = np.minimum(starts + table.size, bounds[text_ids + 1]) - 1
            keys = table.walks.keys(words, starts, last_indices).ravel()
            bucket_starts = np.searchsorted(table.keys, keys)
            matched = np.flatnonzero(
                table.keys.take(bucket_starts, mode="clip") == keys
            )
            match_indices, offsets = expand_groups(
                np.searchsorted(table.keys, keys[matched], "right")
                - bucket_starts[matched]
            )
            entries = bucket_starts[matched][match_indices] + offsets
            window_indices = matched[match_indices] % len(starts)
            spans = table.spans[entries]
            span_starts = starts[window_indices] - table.shifts[entries]
            hits = np.stack((text_ids[window_indices], spans, span_starts))
            pair_keys = (hits[0] << 32 | spans).view(np.uint64)
            _, unique_indices = np.unique(
                mix64(span_starts.view(np.uint64)) + pair_keys, True
            )
            yield hits[:, unique_indices]

    def _verify(
        self, hits: np.ndarray, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield rows of text, span, edit distance and exclusive end for hits within the edit limit."""
        sizes = self.sizes[hits[1]]
        for size in np.unique(sizes):
            same_size_hits = hits[:, sizes == size]
            padding = 2 * self._max_edits(same_size_hits[1], size).max()
            offsets = np.arange(-padding, size + padding)
            batch_size = _WORKING_CELLS // len(offsets) + 1
            for batch_start in range(0, same_size_hits.shape[1], batch_size):
                text_ids, spans, starts = same_size_hits[
                    :, batch_start : batch_start + batch_size
                ]
                positions = starts[:, None] + offsets
                in_bounds = (positions >= bounds[text_ids, None]) & (
                    positions < bounds[text_ids + 1, None]
                )
                patterns = self._words[self._starts[spans, None] + np.arange(size)]
                distances = edit_distances(
                    patterns, words.take(positions, mode="clip") * in_bounds
                )
                distances[~in_bounds] = size
                min_distances = distances.min(axis=1)
                ends = starts + offsets[distances.argmin(axis=1)] + 1 - bounds[text_ids]
                is_match = min_distances <= self._max_edits(spans, size)
                yield np.stack((text_ids, spans, min_distances, ends))[:, is_match]


def edit_distances(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return each pattern's minimum edit distance to a substring of its window, per end position."""
    column_indices = np.arange(windows.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(windows), len(column_indices)), np.int32)
    for prefix_length, word in enumerate(patterns.T[..., None], 1):
        costs[:, 1:] = np.minimum(costs[:, :-1] + (windows != word), costs[:, 1:] + 1)
        costs[:, 0] = prefix_length
        costs = np.minimum.accumulate(costs - column_indices, axis=1) + column_indices
    return costs[:, 1:]


def _sample_walks(
    window_size: int, num_walks: int, rng: np.random.Generator
) -> RandomWalks:
    """Generate walks of two steps per word. Each sample takes one step from each walk segment."""
    segment_length = -(-2 * window_size // STEPS_PER_SAMPLE)
    shape = STEPS_PER_SAMPLE, SAMPLES_PER_WALK, num_walks
    steps = (
        rng.integers(segment_length, size=shape)
        + segment_length * np.arange(shape[0])[:, None, None]
    )
    multipliers = _random_odd_integers(
        (segment_length * STEPS_PER_SAMPLE, num_walks), rng
    )
    return RandomWalks(multipliers, steps, _random_odd_integers(shape, rng))


def _random_odd_integers(
    shape: int | tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


def _compute_passage_keys(
    walks: RandomWalks, passages: Sequence[np.ndarray], window_size: int
) -> np.ndarray:
    words = np.concatenate([passage[:window_size] for passage in passages])
    starts = np.arange(0, len(words), window_size)
    num_batches = min(len(starts) * walks.coins.size // _WORKING_CELLS + 1, len(starts))
    batches = np.array_split(starts, num_batches)
    return np.hstack(
        [walks.keys(words, batch, batch + window_size - 1) for batch in batches]
    )


def _apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return `words` with random substitutions, insertions and deletions, padded with new words."""
    edited = words.tolist()
    new_words = _random_odd_integers(2 * num_edits, rng).tolist()
    for word, edit_type, fraction in zip(
        new_words, rng.integers(3, size=num_edits), rng.random(num_edits)
    ):
        position = int(fraction * len(edited))
        edited[position : position + (edit_type != 0)] = (
            [word] if edit_type != 1 else []
        )
    return np.array(edited + new_words[num_edits:], np.uint64)
