"""Column expressions for text normalization and tokenization.

Only spaces and line breaks delimit words. After lowercasing, all other characters except a-z and 0-9 are removed, so
`Well-known café` yields `wellknown` and `caf`.
"""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
)

LONG_WORD_LENGTH = 7

# The standard list of 127 English stop words.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some such no nor not only
    own same so than too very s t can will just don should now
    """.split())

# Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java matches explicitly listed characters with one table lookup, about five times as fast as `[^a-z0-9 ]`.
_NOT_WORD_OR_SPACE = f"[^{string.ascii_lowercase}{string.digits} ]"


def trim_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; the built-in `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and replace line breaks with spaces, leaving space as the only delimiter."""
    space = lit(" ")
    return replace(replace(lower(text), lit("\n"), space), lit("\r"), space)


def strip_symbols(text: Column | str) -> Column:
    """Remove all characters except a-z, 0-9 and spaces from already lowercased text."""
    return regexp_replace(text, _NOT_WORD_OR_SPACE, "")


def is_long_word(word: Column | str) -> Column:
    """Check whether a normalized word has at least `LONG_WORD_LENGTH` characters."""
    return length(word) >= LONG_WORD_LENGTH


def tokenize_text(text: Column | str) -> Column:
    """Split text into normalized tokens in order, keeping empty tokens and stop words."""
    return split(strip_symbols(normalize_text(text)), " ")


def extract_words(
    text: Column | str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Return the normalized words in order, excluding stop words. Null text yields an empty array."""
    return F.filter(
        tokenize_text(coalesce(text, lit(""))),
        lambda token: ~token.isin("", *stop_words),
    )
