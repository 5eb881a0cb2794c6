"""Represent texts as multisets of word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwright.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_starts,
)
from logwright.llm.words import ngram_hashes, split_words


@dataclass(frozen=True)
class Bags:
    """Shingle hashes for a batch of texts, including duplicates, sorted in ascending order within each text."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build shingles from lowercased, whitespace-delimited words. Short or empty texts are padded to one shingle."""
        words = split_words(pc.utf8_lower(texts))
        pad_lengths = np.maximum(shingle_size - words.lengths, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0)
        counts = words.lengths + pad_lengths - shingle_size + 1
        shingles = ngram_hashes(padded, shingle_size)[
            ranges(lengths_to_offsets(words.lengths + pad_lengths)[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for bag in np.split(shingles, offsets[1:-1]):
            bag.sort()
        return cls(shingles, offsets)

    @property
    def sizes(self) -> np.ndarray:
        """Number of shingles in each multiset, including duplicates."""
        return np.diff(self.offsets)

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and occurrence count for each distinct shingle in each text."""
        text_indices = lengths_to_parent_indices(self.sizes)
        first_indices = np.flatnonzero(
            run_starts(self.shingles) | run_starts(text_indices)
        )
        return (
            text_indices[first_indices],
            self.shingles[first_indices],
            np.diff(first_indices, append=len(text_indices)),
        )

    def occurrences(self) -> np.ndarray:
        """Hash each shingle with its occurrence index, so set intersection gives the multiset overlap."""
        return combine_hashes(self.shingles, ranges(0, self.weighted()[2]))
