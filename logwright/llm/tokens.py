"""Encode a text column as token IDs using a `tokenizers` vocabulary file."""

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logwright.llm.arrays import from_binary, lengths_to_offsets, ranges, to_binary
from logwright.llm.words import split_words

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_BYTES = 32 << 20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 512
_PROBE_TEXT = " One  two's,\tthree\n\n4 5.\x0b(é)\x0c!\r? "


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer discards whitespace, a word's token IDs are independent of its context. Each distinct word is then
    encoded once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self._ignores_spacing = self._encode_text(_PROBE_TEXT) == b"".join(
            self._encode_words(_PROBE_TEXT.split()).to_pylist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offset of each text. Null texts produce no tokens."""
        if not self._ignores_spacing:
            return from_binary(
                pa.array([self._encode_text(text or "") for text in texts.to_pylist()]),
                TOKEN_ID,
            )
        words = split_words(texts)
        ids, offsets = from_binary(
            self._recall(words.spellings.cast(pa.string())), TOKEN_ID
        )
        lengths = np.diff(offsets)[words.codes]
        return (
            ids[ranges(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token IDs, encoding cache misses. If the cache is full, evict words not in this batch."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        batches = (
            cache_misses.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_words, batches), pa.binary()
        ).combine_chunks()
        new_entries = pa.table([cache_misses, new_ids], schema=_WORD_CACHE_SCHEMA)
        working_set = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        self._known = (
            working_set
            if self._known.nbytes > _REMEMBERED_BYTES
            else pa.concat_tables([self._known, new_entries])
        )
        return (
            working_set["ids"]
            .combine_chunks()
            .take(pc.index_in(words, working_set["word"]))
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary(np.array(encoding.ids, TOKEN_ID), offsets)

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
        ).tobytes()


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the worker's encoder for a tokenizer JSON string. It is reused across tasks, along with its word cache."""
    return TextEncoder(definition)
