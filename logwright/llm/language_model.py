"""Text scoring with a hidden Markov language model trained on the full corpus using Baum-Welch.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Frequent tokens get dedicated
symbols. All others map to one shared symbol, whose probability is split in proportion to their add-one smoothed
counts, with a count of one reserved for out-of-vocabulary (OOV) tokens. This makes the model a proper distribution
over the full vocabulary while keeping the broadcast size fixed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from logwright.llm.arrays import (
    from_binary,
    list_sums,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from logwright.llm.batches import Columns, chunks_of, map_chunks, map_arrow_partitions
from logwright.llm.hmm import HiddenMarkovModel
from logwright.llm.words import Words, split_words
from logwright.sources.scratch import materialize, temporary_scratch

END_TOKEN = ""

_SYMBOL = np.dtype("<u2")
_COMMON_TOKEN_BYTES = 64
_LARGE_CHUNK_BYTES = 8 << 20
_COUNT_ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class Vocabulary:
    """Training token totals and the most common tokens, of which the first `own_symbols` have dedicated symbols."""

    total: int
    distinct: int
    common: pa.Array
    common_counts: np.ndarray
    own_symbols: int

    @property
    def shared_mass(self) -> int:
        """The total add-one smoothed count of the tokens mapped to the shared symbol, including the OOV token."""
        return (
            self.total
            - int(self.common_counts[: self.own_symbols].sum())
            + self.distinct
            - self.own_symbols
            + 1
        )

    def symbol_frequencies(self) -> np.ndarray:
        """Return the add-one smoothed probability of each symbol, with the shared symbol last."""
        smoothed_counts = np.append(
            self.common_counts[: self.own_symbols] + 1, self.shared_mass
        )
        return smoothed_counts / smoothed_counts.sum()

    def ranks(self, tokens: Words) -> np.ndarray:
        """Return each token's index in `common`, or `len(common)` if it is not found."""
        return (
            pc.index_in(tokens.spellings, self.common)
            .fill_null(len(self.common))
            .to_numpy()[tokens.codes]
        )

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        """Map token ranks to HMM symbols."""
        return np.minimum(ranks, self.own_symbols).astype(_SYMBOL)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` is the materialized `token, count` table of the training corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    chain: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, n_tokens, n_known, train_tokens, base_score, score` for each `doc_id, text` row.

        `score` is the exact log10 probability of the full text, regardless of length, and `base_score` is its log10
        probability under an add-one smoothed unigram model. A null or empty text consists of just the end token.
        Duplicate rows and rows with a null id are scored individually, and other columns are ignored.

        Counts for tokens outside the common set are looked up with a join. These keys are rare, so they cannot skew it.
        """
        vocabulary = self.vocabulary
        partial_df = materialize(
            self._score_common(docs).withColumn("row", monotonically_increasing_id()),
            "lm-scores",
        )
        rare_stats_df = (
            partial_df.select("row", explode("rare_tokens").alias("token"))
            .join(self.counts, "token")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_mass"),
            )
        )
        return partial_df.join(rare_stats_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + zeroifnull("rare_known")).alias("n_known"),
            lit(vocabulary.total).cast("long").alias("train_tokens"),
            (col("base_score") + zeroifnull("rare_mass")).alias("base_score"),
            (col("score") + zeroifnull("rare_mass")).alias("score"),
        )

    def _score_common(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores, treating tokens outside the common set as OOV and listing them in `rare_tokens`."""
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.chain)
        )

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            vocabulary, hmm = model_bc.value
            tokens = tokenize(chunk["text"])
            ranks = vocabulary.ranks(tokens)
            log_counts = np.log10(np.append(vocabulary.common_counts, 0) + 1.0)
            unigram_log_probs = log_counts - np.log10(
                vocabulary.total + vocabulary.distinct + 1
            )
            log_probs_given_symbol = log_counts - np.log10(vocabulary.shared_mass)
            log_probs_given_symbol[: vocabulary.own_symbols] = 0
            rare_indices = np.flatnonzero(ranks == len(vocabulary.common))
            rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
            log_likelihoods = hmm.log10_likelihoods(
                vocabulary.symbols(ranks), tokens.offsets
            )
            return [
                chunk["doc_id"],
                tokens.lengths,
                tokens.lengths - np.diff(rare_offsets),
                list_sums(unigram_log_probs[ranks], tokens.offsets),
                log_likelihoods
                + list_sums(log_probs_given_symbol[ranks], tokens.offsets),
                to_lists(
                    tokens.spellings.take(tokens.codes[rare_indices]), rare_offsets
                ),
            ]

        schema = "doc_id long, n_tokens long, n_common long, base_score double, score double, rare_tokens array<string>"
        return map_chunks(
            docs.select("doc_id", "text"),
            score_chunk,
            schema,
            chunk_bytes=_LARGE_CHUNK_BYTES,
        )


def tokenize(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased tokens and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    dictionary = pa.concat_arrays(
        [words.spellings, pa.array([END_TOKEN], words.spellings.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(dictionary) - 1)
    return Words(dictionary, codes, lengths_to_offsets(words.lengths + 1))


def token_counts(docs: DataFrame) -> DataFrame:
    """Return `token, count` for the `text` column. Counts are pre-aggregated per chunk before the shuffle."""

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        tokens = tokenize(chunk["text"])
        return [tokens.spellings, np.bincount(tokens.codes)]

    partial_df = map_chunks(
        docs.select("text"),
        count_tokens,
        "token string, count long",
        chunk_bytes=_LARGE_CHUNK_BYTES,
    )
    return partial_df.groupBy("token").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 6,
    symbols: int = 1 << 15,
    min_symbol_count: int = 5,
    common_tokens: int = 1 << 18,
    seed: int = 1,
) -> LanguageModel:
    """Train a language model on the full `text` of every row, using `iterations` rounds of Baum-Welch.

    The `common_tokens` most frequent tokens of at most 64 bytes are broadcast with their counts. Those occurring at
    least `min_symbol_count` times get dedicated symbols, up to the `symbols` limit (at most 65,536), with ties broken
    by token. A null or empty text consists of just the end token, rows are not deduplicated, and other columns are
    ignored. If `docs` is empty, every token is OOV and has probability 1.
    """
    if not 0 < symbols <= np.iinfo(_SYMBOL).max + 1:
        raise ValueError("The number of symbols must lie between 1 and 65,536")
    counts_df = materialize(token_counts(docs), "token-counts")
    total, distinct = counts_df.agg(zeroifnull(F.sum("count")), count("*")).first()
    top_tokens = _get_top_tokens(counts_df, common_tokens)
    common_counts = top_tokens["count"].to_numpy()
    n_dedicated_symbols = min(
        symbols - 1, int((common_counts >= min_symbol_count).sum())
    )
    vocabulary = Vocabulary(
        total,
        distinct,
        top_tokens["token"].combine_chunks(),
        common_counts,
        n_dedicated_symbols,
    )

    frequencies = vocabulary.symbol_frequencies()
    hmm = HiddenMarkovModel.initial(frequencies, states, seed)
    with temporary_scratch(docs.sparkSession):
        sequences_df = materialize(
            _encode_symbol_sequences(docs, vocabulary), "symbols"
        )
        for _ in range(iterations):
            hmm = HiddenMarkovModel.from_counts(
                expected_counts(sequences_df, hmm), frequencies
            )
    return LanguageModel(counts_df, vocabulary, hmm)


def _get_top_tokens(counts_df: DataFrame, n: int) -> pa.Table:
    """Return the `n` most frequent tokens of at most 64 bytes.

    A histogram of the counts gives a minimum count, so tasks can filter their rows before sending them.
    """
    eligible_df = counts_df.where(octet_length("token") <= _COMMON_TOKEN_BYTES)
    histogram_df = eligible_df.groupBy(floor(log2("count"))).agg(
        F.min("count").alias("least"), count("*").alias("tokens")
    )
    min_count, n_candidates = 0, 0
    for bucket in sorted(histogram_df.collect(), key=lambda row: -row.least):
        if n_candidates < n:
            min_count = bucket.least
            n_candidates = n_candidates + bucket.tokens
    return (
        eligible_df.where(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(n)
        .toArrow()
    )


def _encode_symbol_sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = tokenize(chunk["text"])
        return [
            to_binary(
                vocabulary_bc.value.symbols(vocabulary_bc.value.ranks(tokens)),
                tokens.offsets,
            )
        ]

    return map_chunks(
        docs.select("text"),
        encode_chunk,
        "symbols binary",
        chunk_bytes=_LARGE_CHUNK_BYTES,
    )


def expected_counts(sequences_df: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Compute the Baum-Welch expected counts for a `symbols` column of complete 16-bit sequences.

    Each task accumulates one count matrix, which is split into row blocks that are shuffled and summed across tasks.
    Only the total, which is the same size as the model, is collected to the driver.
    """
    hmm_bc = sequences_df.sparkSession.sparkContext.broadcast(hmm.in_single_precision())
    n_states = len(hmm.start)
    shape = (1 + n_states + len(hmm.emissions), n_states)
    block_offsets = (
        np.append(np.arange(0, shape[0], _COUNT_ROWS_PER_BLOCK), shape[0]) * n_states
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            for rows in chunks_of(batch["symbols"], _LARGE_CHUNK_BYTES):
                total += hmm_bc.value.expected_counts(
                    *from_binary(batch["symbols"][rows], _SYMBOL)
                )
        if total.any():
            yield [
                block_offsets[:-1],
                to_binary(total.astype(np.float32).ravel(), block_offsets),
            ]

    def sum_blocks(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            from_binary(batch["counts"], np.float32)[0].reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(block.sum(axis=0, dtype=np.float64) for block in blocks)
        yield pa.record_batch(
            {"position": [key[0].as_py()], "counts": [total.tobytes()]}
        )

    schema = "position long, counts binary"
    blocks = sorted(
        map_arrow_partitions(sequences_df, count_partition, schema)
        .groupBy("position")
        .applyInArrow(sum_blocks, schema)
        .collect()
    )
    hmm_bc.destroy()
    if not blocks:
        return np.zeros(shape)
    return np.frombuffer(b"".join(block.counts for block in blocks)).reshape(shape)
