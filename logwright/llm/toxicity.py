"""A toxicity classifier: a factorization machine over the hashed terms of a full document.

Each term has a weight and a latent vector, and the dot product of two vectors models their pairwise interaction. This
lets the model learn that an insult combined with a mention of a group is toxic even when neither is toxic alone.
Features are binary (term presence), so a few insults are not diluted by a long document. Stems that recur within a
passage get a separate feature, since a long document mentions almost anything once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    when,
    xxhash64,
)

from logwright.llm.arrays import (
    distinct_pairs,
    from_binary,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_binary,
)
from logwright.llm.batches import Columns, chunks_of, map_chunks, unique_column_name
from logwright.llm.factorization import (
    CAUTIOUS,
    EXPLORING,
    Examples,
    FactorizationMachine,
    TrainingConfig,
    select_training_config,
    logistic,
)
from logwright.llm.words import Words, hash_strings, split_terms
from logwright.sources.scratch import (
    materialize,
    expose_library_to_workers,
    temporary_scratch,
)

MAX_EXAMPLES = 20_000

_STEM_LETTERS = 5
_PASSAGE_WORDS = 50
_FEATURE = np.dtype("<u2")
_BACKGROUND_SCALE = 0.05
_EVIDENCE_PER_LOG_TERMS = 0.7


def _term_hashes(words: Words) -> np.ndarray:
    """Return three hashes per distinct word: the word, its prefix stem, and its stem-variant feature."""
    stems = pc.utf8_slice_codeunits(
        words.spellings, 0, _STEM_LETTERS
    ).dictionary_encode()
    stem_hashes = mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
    return np.stack([hash_strings(words.spellings), stem_hashes, mix64(stem_hashes)])


def _stem_variant_mask(
    words: Words, doc_indices: np.ndarray, stem_ids: np.ndarray
) -> np.ndarray:
    """Flag words whose stem last occurred in the same passage in a different form. Negative stem ids are ignored."""
    valid_positions = np.flatnonzero(stem_ids >= 0)
    sorted_stems, positions = distinct_pairs(stem_ids[valid_positions], valid_positions)
    nearby = np.flatnonzero(
        (np.diff(sorted_stems) == 0) & (np.diff(positions) <= _PASSAGE_WORDS)
    )
    earlier = positions[nearby]
    later = positions[nearby + 1]
    mask = np.zeros(len(stem_ids), bool)
    mask[later] = (doc_indices[earlier] == doc_indices[later]) & (
        words.codes[earlier] != words.codes[later]
    )
    return mask


def _distinct_term_ids(
    words: Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct non-negative `term_ids` as a flat array, with per-document offsets."""
    doc_indices = lengths_to_parent_indices(words.lengths)
    ids_per_word = term_ids.take(words.codes, axis=1)
    is_valid = ids_per_word >= 0
    is_valid[-1] = _stem_variant_mask(words, doc_indices, ids_per_word[-1])
    term_docs, distinct_ids = distinct_pairs(
        np.broadcast_to(doc_indices, is_valid.shape)[is_valid], ids_per_word[is_valid]
    )
    return distinct_ids, lengths_to_offsets(
        np.bincount(term_docs, minlength=len(words.lengths))
    )


def _lookup_feature_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes and the factorization machine trained on those features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = split_terms(texts)
        return logistic(
            self.machine.margins(
                *_distinct_term_ids(
                    words, _lookup_feature_indices(self.terms, _term_hashes(words))
                )
            )
        )

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace the column `name` with the probability that the full `text` is toxic.

        The score depends only on the text, so identical texts score the same. Null or empty text gets the base rate.
        """
        expose_library_to_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.probabilities(texts[chunk_slice])
                for chunk_slice in chunks_of(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return docs.withColumn(name, predict_toxicity(make_valid_utf8("text")))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all input columns."""
        score_col = unique_column_name(docs, "toxicity")
        return (
            self.score(docs, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    discriminative_terms: int = 4096,
    frequent_terms: int = 1024,
    trainings: Sequence[TrainingConfig] = (CAUTIOUS, EXPLORING),
) -> ToxicityModel:
    """Train a model on the `docs` (`doc_id, text`) that have a row in `labels` (`doc_id, toxic`).

    Samples at most `max_examples` by id hash, up to half from each class, and reweights them to the original class
    distribution. The features are the top `discriminative_terms` by difference in rate between classes, plus the top
    `frequent_terms`, which may matter only in interactions. Feature selection runs in Spark, and only the encoded
    examples are collected for training, which uses the config in `trainings` that performs best on a holdout set.

    Null ids and null labels are skipped, and null text has no terms. Duplicate ids contribute one text, which is toxic
    if any of its labels is. Other columns are ignored. With no examples, every score is just below 0.5.
    """
    if discriminative_terms + frequent_terms > np.iinfo(_FEATURE).max:
        raise ValueError("A model has at most 65,535 features")
    with temporary_scratch(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, max_examples), "toxicity-examples"
        )
        terms, scales = _select_terms(examples, discriminative_terms, frequent_terms)

        def encode_features(chunk: pa.RecordBatch) -> Columns:
            hashes, offsets = from_binary(chunk["terms"], np.uint64)
            indices = _lookup_feature_indices(terms, hashes)
            features = to_binary(
                indices[indices >= 0].astype(_FEATURE),
                lengths_to_offsets(indices >= 0)[offsets],
            )
            return [chunk["doc_id"], chunk["toxic"], chunk["importance"], features]

        schema = "doc_id long, toxic int, importance double, features binary"
        encoded = (
            map_chunks(examples, encode_features, schema, "terms")
            .toArrow()
            .sort_by("doc_id")
        )
    features, offsets = from_binary(encoded["features"].combine_chunks(), _FEATURE)
    sample = Examples(
        features, offsets, encoded["toxic"].to_numpy(), encoded["importance"].to_numpy()
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            sample, scales, select_training_config(sample, scales, trainings)
        ),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a stratified sample as `doc_id, toxic, importance, terms`, with term hashes in ascending order."""
    doc_labels = labels.where(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    labelled = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "toxicity-labels"
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    max_per_class = max(max_examples // 2, 1)
    negatives, positives = (
        labelled.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn(
            "importance", lit(max(1.0, class_counts.get(label, 0) / max_per_class))
        )
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )

    def hash_terms(chunk: pa.RecordBatch) -> Columns:
        words = split_terms(chunk["text"])
        vocab_hashes = _term_hashes(words)
        hashes, term_ids = np.unique(vocab_hashes, return_inverse=True)
        distinct_ids, offsets = _distinct_term_ids(
            words, term_ids.astype(np.int32).reshape(vocab_hashes.shape)
        )
        return [
            chunk["doc_id"],
            chunk["toxic"],
            chunk["importance"],
            to_binary(hashes[distinct_ids], offsets),
        ]

    deduplicated = sampled_docs.groupBy("doc_id", "toxic", "importance").agg(
        F.max("text").alias("text")
    )
    return map_chunks(
        deduplicated,
        hash_terms,
        "doc_id long, toxic int, importance double, terms binary",
    )


def _select_terms(
    examples: DataFrame, num_discriminative: int, num_frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected term hashes and their scales, near 1 if significant after multiple-testing correction."""

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = from_binary(chunk["terms"], np.int64)
        terms, term_ids, doc_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        return [
            terms,
            doc_counts,
            np.bincount(
                term_ids,
                np.repeat(chunk["toxic"].to_numpy(), np.diff(offsets)),
                len(terms),
            ),
        ]

    partial_counts = map_chunks(
        examples, count_terms, "term long, texts long, toxic double", "terms"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts = materialize(counts.where(col("texts") > 1), "term-counts")
    num_candidates, toxic_rate = counts.agg(
        count("*"), F.sum("toxic") / F.sum("texts")
    ).first()

    def weighted_log_ratio(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0,
            observed * log(try_divide(observed, col("texts") * expected_rate)),
        ).otherwise(0.0)

    log_likelihood_ratio = weighted_log_ratio(
        col("toxic"), toxic_rate or 0.0
    ) + weighted_log_ratio(col("texts") - col("toxic"), 1 - (toxic_rate or 0.0))
    scored = counts.select("term", "texts", log_likelihood_ratio.alias("evidence"))
    selected = scored.orderBy(desc("evidence"), "term").limit(num_discriminative)
    selected = selected.union(
        scored.orderBy(desc("texts"), "term").limit(num_frequent)
    ).toArrow()
    terms, first_indices = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    confidence = logistic(
        selected["evidence"].to_numpy()[first_indices]
        - _EVIDENCE_PER_LOG_TERMS * math.log(num_candidates + 1)
    )
    return terms, _BACKGROUND_SCALE + (1 - _BACKGROUND_SCALE) * confidence
