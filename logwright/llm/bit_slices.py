"""Bit-sliced index arithmetic for one block of rows (Rinfret, O'Neil and O'Neil, 2001).

Slice `b` of an attribute is a bitmap of the rows whose value has bit `b` set. Adding slices with AND and XOR computes
a sum for 64 rows per machine word, and the top-k rows can be selected from the slices of the sum without sorting.
"""

from dataclasses import dataclass

import numpy as np

from logwright.llm.arrays import ranges

_WORDS_PER_PASS = 1024


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps for one bit position, three at a time. Return the sum bitmap and the carries."""
    carries = []
    while num_triples := len(bitmaps) // 3:
        first = bitmaps[:num_triples]
        second = bitmaps[num_triples : 2 * num_triples]
        rest = bitmaps[2 * num_triples :]
        partial_sum = first ^ second
        carries.append((first & second) | (partial_sum & rest[:num_triples]))
        rest[:num_triples] ^= partial_sum
        bitmaps = rest
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries


@dataclass(frozen=True)
class BitSlicedBlock:
    """A block of rows sorted by `ids`. `slices[attribute, bit, word]` encodes each value's delta from `minima`."""

    ids: np.ndarray
    minima: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "BitSlicedBlock":
        """Build a block from an integer matrix with at least one row."""
        order = np.argsort(ids, kind="stable")
        minima = values.min(axis=0)
        deltas = (values[order] - minima).T
        bits = max(1, int(deltas.max(initial=0)).bit_length())
        return cls(
            ids[order],
            minima,
            np.stack(
                [_pack_bits((deltas >> bit) & 1 == 1) for bit in range(bits)], axis=1
            ),
        )

    def top_rows(
        self, weights: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and inner product of the top `k` rows for each query in `weights`.

        Rows with the query's own id are excluded, and ties at the cutoff go to the smaller ids.
        """
        batch_size = max(1, _WORDS_PER_PASS // self.slices.shape[2])
        addends = self._addends()
        results = []
        for start in range(0, len(weights), batch_size):
            batch = slice(start, start + batch_size)
            sums = self._weighted_sums(addends, weights[batch])
            query, row = np.nonzero(
                self._select(sums, _pack_bits(self.ids != query_ids[batch, None]), k)
            )
            results.append(
                (
                    start + query,
                    self.ids[row],
                    self._products(sums, weights[batch], query, row),
                )
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _addends(self) -> np.ndarray:
        """Stack all slices, their complements (for negative weights) and an all-zero bitmap, in that order."""
        bitmaps = self.slices.reshape(-1, self.slices.shape[2])
        return np.vstack([bitmaps, ~bitmaps, np.zeros(bitmaps.shape[1], bitmaps.dtype)])

    def _weighted_sums(
        self, addends: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each query's weighted sum by shift-and-add. Return its bit slices, least significant first."""
        num_attributes, bits, _ = self.slices.shape
        magnitudes = np.abs(weights)
        weight_bits = int(magnitudes.max(initial=0)).bit_length()
        query, shift, attribute = np.nonzero(
            (magnitudes[:, None] >> np.arange(weight_bits)[:, None]) & 1
        )
        term = ranges(0, np.bincount(query, minlength=len(weights)))
        shifts = np.full((term.max(initial=0) + 1, len(weights)), -bits)
        slice_offsets = np.zeros_like(shifts)
        shifts[term, query] = shift
        slice_offsets[term, query] = (
            attribute + num_attributes * (weights[query, attribute] < 0)
        ) * bits

        sums, carries = [], []
        while len(sums) < bits + weight_bits or carries:
            bit = len(sums) - shifts
            in_range = (bit >= 0) & (bit < bits)
            addend_indices = np.where(in_range, slice_offsets + bit, -1)[
                in_range.any(axis=1)
            ]
            total, carries = _carry_save_add(
                np.concatenate([addends[addend_indices], *carries])
            )
            sums.append(total)
        return sums

    @staticmethod
    def _select(sums: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
        """Return a mask of the top `k` candidates, tracking selected and tied rows from the highest bit slice down."""
        selected = np.zeros_like(candidates)
        tied = candidates
        for bitmap in reversed(sums):
            tentative = selected | (tied & bitmap)
            exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
            selected = np.where(exceeds_k, selected, tentative)
            tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
        selected = _unpack_bits(selected)
        tied = _unpack_bits(tied)
        return selected | (
            tied & (tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True))
        )

    def _products(
        self,
        sums: list[np.ndarray],
        weights: np.ndarray,
        query: np.ndarray,
        row: np.ndarray,
    ) -> np.ndarray:
        """Decode inner products, correcting for minima and complements. Overflow is safe if the result fits int64."""
        max_delta = (1 << self.slices.shape[1]) - 1
        products = (weights * (self.minima + max_delta * (weights < 0))).sum(axis=1)[
            query
        ]
        for bit, bitmap in enumerate(sums[:64]):
            products += (
                (bitmap.view(np.int64)[query, row // 64] >> (row % 64)) & 1
            ) << bit
        return products
