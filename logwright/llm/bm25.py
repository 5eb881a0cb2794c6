"""A BM25 inverted index that finds all entries above a threshold using block-max WAND (Ding and Suel, 2011).

The blocks of all posting lists are aligned to the same entry ranges (Dimopoulos, Nepomnyachiy and Suel, 2013). Summing
block maxima gives an upper bound that prunes ranges for a query, and WAND runs on the remaining ones. Long posting
lists of common terms are only accessed at those ranges, never scanned. All steps are vectorised across queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from logwright.llm.arrays import (
    find_sorted,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_starts,
    slice_by_budget,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

_BLOCKS_PER_PASS = 1 << 17
# Fixed cost per query, even one with no blocks, which bounds the number of queries per pass.
_BLOCKS_PER_QUERY = 32
# Scores are fixed-point integers at this scale, so rounding never puts an upper bound below the actual score.
_FULL_SCORE = 1 << 24
_SCORE_BITS = _FULL_SCORE.bit_length()


@dataclass(frozen=True)
class _Blocks:
    """Postings partitioned into blocks by term and entry range.

    The blocks of term `t` start at `of_term[t]`, and the postings of block `b` start at `postings[b]`. The sorted
    `keys` pack each block's term into the upper 32 bits and its range into the lower 32 bits.
    """

    of_term: np.ndarray
    postings: np.ndarray
    keys: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, impacts: np.ndarray, term_count: int) -> "_Blocks":
        starts = np.flatnonzero(run_starts(keys))
        term_offsets = np.searchsorted(keys[starts], np.arange(term_count + 1) << 32)
        return cls(
            term_offsets,
            np.append(starts, len(keys)),
            keys[starts],
            np.maximum.reduceat(impacts, starts),
        )


@dataclass(frozen=True)
class Bm25Index:
    """An index of postings (`entries`, `impacts`) sorted by term and entry, with score threshold `needed`.

    Impacts are term weights normalised by the entry's BM25 score against its own text, so one threshold between 0 and
    1 works for entries of any length. `telling` holds the pruned blocks, which omit each entry's most common terms up
    to a cumulative impact of half the threshold.
    """

    needed: int
    entries: np.ndarray
    impacts: np.ndarray
    blocks: _Blocks
    telling: _Blocks

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        lengths: np.ndarray,
        term_count: int,
        threshold: float,
        block: int = BLOCK_ENTRIES,
    ) -> "Bm25Index":
        """Build an index from concatenated term ids and per-entry `lengths`, with `block` entries per range."""
        postings, tf = np.unique(
            (terms.astype(np.int64) << 32) | lengths_to_parent_indices(lengths),
            return_counts=True,
        )
        term = postings >> 32
        entry = postings & 0xFFFFFFFF
        doc_freq = np.bincount(term)[term]
        idf = np.log(1 + (len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[entry] * len(lengths) / max(lengths.sum(), 1)
        weights = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
        impacts = np.ceil(
            _FULL_SCORE * weights / np.bincount(entry, weights)[entry]
        ).astype(np.int64)

        min_score = max(math.ceil(threshold * _FULL_SCORE), 1)
        freq_order = np.lexsort((-doc_freq, entry))
        prefix_sums = lengths_to_offsets(impacts[freq_order])
        entry_starts = lengths_to_offsets(np.bincount(entry))[entry[freq_order]]
        essential = np.sort(
            freq_order[prefix_sums[1:] - prefix_sums[entry_starts] > min_score // 2]
        )
        keys = (term << 32) | (entry // block)
        blocks = (
            _Blocks.of(keys[subset], impacts[subset], term_count)
            for subset in (slice(None), essential)
        )
        return cls(min_score, entry, impacts, *blocks)

    def search(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return `query, entry, score` for all scores that meet the threshold. A query is a list of distinct terms."""
        lengths = np.diff(offsets)
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for queries, live_ranges in self._live_ranges(terms, offsets):
            groups = lengths_to_parent_indices(lengths[queries])
            keys = (
                terms[ranges(offsets[queries], lengths[queries])] << 32
            ) | live_ranges[groups]
            blocks = find_sorted(self.blocks.keys, keys)
            for group, entry, score in self._wand(
                groups[blocks >= 0], blocks[blocks >= 0]
            ):
                results.append(
                    (queries[group], entry, np.minimum(score / _FULL_SCORE, 1))
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _live_ranges(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, range) pairs whose block maxima in `telling` sum to at least half the threshold."""
        first_blocks = self.telling.of_term[terms]
        counts = self.telling.of_term[terms + 1] - first_blocks
        range_count = int(self.entries.max(initial=0)) + 1
        for queries in slice_by_budget(
            list_sums(counts, offsets) + _BLOCKS_PER_QUERY, _BLOCKS_PER_PASS
        ):
            batch_offsets = offsets[queries.start : queries.stop + 1]
            term_slice = slice(batch_offsets[0], batch_offsets[-1])
            blocks = ranges(first_blocks[term_slice], counts[term_slice])
            pairs = np.repeat(
                lengths_to_parent_indices(np.diff(batch_offsets)) * range_count,
                counts[term_slice],
            )
            pairs += self.telling.keys[blocks] & 0xFFFFFFFF
            packed = np.sort((pairs << _SCORE_BITS) | self.telling.maxima[blocks])
            starts = np.flatnonzero(run_starts(packed >> _SCORE_BITS))
            upper_bounds = (
                np.add.reduceat(packed & ((1 << _SCORE_BITS) - 1), starts)
                + self.needed // 2
            )
            query, live_ranges = np.divmod(
                packed[starts[upper_bounds >= self.needed]] >> _SCORE_BITS, range_count
            )
            yield queries.start + query, live_ranges

    def _wand(
        self, groups: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per block. Each group is a (query, range) pair, and all groups advance in lockstep.

        With a group's cursors sorted by entry, the pivot is the first entry at which their cumulative maxima meet the
        threshold. No earlier entry can meet it, so lagging cursors skip to the pivot, which is then scored.
        """
        cursors = self.blocks.postings[blocks]
        min_score = self.needed
        while len(groups):
            order = np.argsort((groups << 32) | self.entries[cursors])
            groups = groups[order]
            blocks = blocks[order]
            cursors = cursors[order]
            starts = np.flatnonzero(run_starts(groups))
            sizes = np.diff(starts, append=len(groups))
            upper_bounds = lengths_to_offsets(self.blocks.maxima[blocks])
            pivot_idx = (
                np.searchsorted(upper_bounds, upper_bounds[starts] + min_score) - 1
            )
            has_pivot = pivot_idx < starts + sizes
            pivots = self.entries[cursors[pivot_idx[has_pivot]]]
            pivot_groups = groups[starts[has_pivot]]
            active = np.repeat(has_pivot, sizes)
            groups = groups[active]
            blocks = blocks[active]
            cursors = cursors[active]
            sizes = sizes[has_pivot]

            target = np.repeat(pivots, sizes)
            last_posting = self.blocks.postings[blocks + 1] - 1
            while (
                lagging := (self.entries[cursors] < target) & (cursors < last_posting)
            ).any():
                cursors += lagging
            current_entries = self.entries[cursors]
            scores = list_sums(
                self.impacts[cursors] * (current_entries == target),
                lengths_to_offsets(sizes),
            )
            yield pivot_groups[scores >= min_score], pivots[
                scores >= min_score
            ], scores[scores >= min_score]

            cursors += current_entries <= target
            active = cursors <= last_posting
            groups = groups[active]
            blocks = blocks[active]
            cursors = cursors[active]
