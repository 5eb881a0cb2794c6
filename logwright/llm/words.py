"""Tokenize a text column into dictionary-encoded words, so downstream steps process each distinct word only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logwright.llm.arrays import (
    combine_hashes,
    from_binary,
    lengths_to_offsets,
    to_binary,
)

_OTHER_PUNCTUATION = r"[^\pL\pN\pM\x00-\x7f]"
_BLANK_ASCII_PUNCTUATION = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text `i` is `codes[offsets[i]:offsets[i + 1]]`, as indices into `spellings`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return hash_strings(self.spellings)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation. Null text yields no words."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    tokens = token_lists.flatten()
    lengths = token_lists.value_lengths().to_numpy()
    # Splitting a blank text yields a single empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    lengths = lengths * is_word[lengths_to_offsets(lengths)[:-1]]
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase terms of Unicode letters and digits. Null text yields no terms."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    data, offsets = from_binary(normalised, np.uint8)
    return split_words(
        to_binary(_BLANK_ASCII_PUNCTUATION[data], offsets).view(pa.string())
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of `ngram_size` words, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        combined = combine_hashes(combined, hashes[offset : offset + num_ngrams])
    return combined
