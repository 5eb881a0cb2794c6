"""Detect training documents that contain benchmark items.

Every passage of every document is a query against a BM25 index of the items. BM25 ignores word order, so candidates
are then verified by measuring the word n-gram overlap of the question and of the answer with the matching passages.
Case, punctuation and whitespace are ignored.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    least,
    lit,
    octet_length,
    pmod,
    size,
    split,
    struct,
    trim,
    xxhash64,
    zeroifnull,
)

from logwright.llm.arrays import (
    distinct_pairs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_starts,
)
from logwright.llm.batches import Columns, map_chunks, null_to_empty
from logwright.llm.bloom import KeyList
from logwright.llm.bm25 import Bm25Index
from logwright.llm.words import Words, ngram_hashes, split_terms
from logwright.sources.scratch import materialize

MAX_INDEX_BYTES = 8 << 20

MATCH_SCHEMA = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double, shared_words long"

_ENTRY_WORDS = 24
_NGRAM_SIZE = 4
_BYTES_PER_ITEM = 32


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a retrieved item as leaked.

    An item is retrieved if a passage scores at least the fraction `min_bm25` of an entry's score against its own text.
    It has leaked if the question and answer overlaps are both at least `min_overlap` with at least `min_words` shared
    words, or if at least `conclusive_words` words are shared regardless. Shorter items too often occur by chance.
    """

    min_bm25: float = 0.4
    min_overlap: float = 0.5
    min_words: int = 5
    conclusive_words: int = 13

    def holds(self) -> Column:
        """Return the predicate over `MATCH_SCHEMA`. An empty question or answer has a null overlap and is ignored."""
        meets_overlap = least("question_overlap", "answer_overlap") >= self.min_overlap
        shared_words = col("shared_words")
        return (meets_overlap & (shared_words >= self.min_words)) | (
            shared_words >= self.conclusive_words
        )


def build_completion_items(benchmark: DataFrame) -> DataFrame:
    """Convert items with a single `text` to `item_id, question, answer`. The last third of the words is the answer."""
    words = split(trim(null_to_empty("text")), r"\s+")
    question_length = ceil(size(words) * 2 / 3).cast("int")
    parts = {
        "question": F.slice(words, 1, question_length),
        "answer": F.slice(words, question_length + 1, size(words)),
    }
    return benchmark.select(
        "item_id", *(array_join(part, " ").alias(name) for name, part in parts.items())
    )


@dataclass(frozen=True)
class ItemIndex:
    """Tokenised benchmark items and a BM25 index of their entries.

    Long items are split into 24-word entries with 50% overlap, so any 13 consecutive words cover most of some entry.
    """

    item_ids: pa.Array
    words: Words
    question_lengths: np.ndarray
    entry_items: np.ndarray
    entries: Bm25Index

    @classmethod
    def of(cls, items: pa.Table, min_bm25: float) -> "ItemIndex":
        """Index rows of `item_id, question, answer`. Entries are sorted by length to keep block maxima tight."""
        questions = items["question"].combine_chunks()
        answers = items["answer"].combine_chunks()
        words = split_terms(
            pc.binary_join_element_wise(
                questions, answers, pa.scalar(" ", questions.type)
            )
        )
        stride = _ENTRY_WORDS // 2
        max_starts = np.maximum(words.lengths - _ENTRY_WORDS, 0)
        counts = -(-max_starts // stride) + (words.lengths > 0)
        item = lengths_to_parent_indices(counts)
        starts = np.minimum(ranges(0, counts) * stride, max_starts[item])
        lengths = (words.lengths - max_starts)[item]
        order = np.argsort(lengths, kind="stable")
        item = item[order]
        starts = starts[order]
        lengths = lengths[order]
        terms = words.codes[ranges(words.offsets[item] + starts, lengths)]
        entries = Bm25Index.of(terms, lengths, len(words.spellings), min_bm25)
        return cls(
            items["item_id"].combine_chunks(),
            words,
            split_terms(questions).lengths,
            item,
            entries,
        )

    def match(self, docs: pa.RecordBatch) -> Columns:
        """Return the `MATCH_SCHEMA` columns for each document and each retrieved item that shares an n-gram with it.

        Passages are twice as long as an entry and overlap by 50%, so any copy of an entry is fully contained in one.
        """
        words = split_terms(docs["text"])
        terms = (
            pc.index_in(words.spellings, self.words.spellings)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        counts = np.maximum(-(-words.lengths // _ENTRY_WORDS) - 1, 1)
        passage_docs = lengths_to_parent_indices(counts)
        starts = words.offsets[passage_docs] + ranges(0, counts) * _ENTRY_WORDS
        stops = np.minimum(starts + 2 * _ENTRY_WORDS, words.offsets[passage_docs + 1])

        known = np.flatnonzero(terms >= 0)
        first = np.searchsorted(known, starts)
        sizes = np.searchsorted(known, stops) - np.searchsorted(known, starts)
        query, query_terms = distinct_pairs(
            lengths_to_parent_indices(sizes), terms[known][ranges(first, sizes)]
        )
        query_offsets = lengths_to_offsets(np.bincount(query, minlength=len(starts)))
        passage, entry, scores = self.entries.search(query_terms, query_offsets)

        pairs = (passage_docs[passage] << 32) | self.entry_items[entry]
        order = np.argsort(pairs)
        rows = []
        for hits in np.split(order, np.flatnonzero(run_starts(pairs[order])))[1:]:
            doc, item = divmod(int(pairs[hits[0]]), 1 << 32)
            covered = self._covered(
                item, [terms[starts[hit] : stops[hit]] for hit in passage[hits]]
            )
            if covered.any():
                parts = np.split(covered, [self.question_lengths[item]])
                overlaps = [part.mean() if len(part) else None for part in parts]
                rows.append(
                    (
                        docs["doc_id"][doc],
                        self.item_ids[item],
                        scores[hits].max(),
                        *overlaps,
                        covered.sum(),
                    )
                )
        return list(zip(*rows, strict=True)) or [[]] * 6

    def _covered(self, item: int, passages: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the item's words that belong to an n-gram shared with any of the passages.

        A short answer after a label such as "Answer:" forms no n-gram with the question, so it is also matched alone.
        """
        item_terms = self.words.codes[
            self.words.offsets[item] : self.words.offsets[item + 1]
        ].astype(np.uint64)
        passage_terms = np.concatenate(
            [part for passage in passages for part in (passage, [-1])]
        ).astype(np.uint64)
        covered = _shared_ngram_mask(item_terms, passage_terms)
        question_length = self.question_lengths[item]
        if 0 < len(item_terms) - question_length < _NGRAM_SIZE and covered.any():
            covered[question_length:] |= _shared_ngram_mask(
                item_terms[question_length:], passage_terms
            )
        return covered


def _shared_ngram_mask(item_terms: np.ndarray, passage_terms: np.ndarray) -> np.ndarray:
    width = min(_NGRAM_SIZE, len(item_terms))
    passage_ngrams = set(ngram_hashes(passage_terms, width).tolist())
    return np.convolve(
        [ngram in passage_ngrams for ngram in ngram_hashes(item_terms, width).tolist()],
        np.ones(width, bool),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return a `MATCH_SCHEMA` row for each `doc_id, text` row and each `item_id, question, answer` leaked into it.

    The corpus is never shuffled. Items are split into shards of about `max_index_bytes` of text, each of which is
    indexed, broadcast and matched in one pass over the corpus. Null texts are treated as empty and match nothing, as
    does an empty benchmark. Items are deduplicated, but documents are not. Null ids are passed through, and other
    columns are ignored.
    """
    items = items.select(
        col("item_id").cast("long"), null_to_empty("question"), null_to_empty("answer")
    ).distinct()
    item_bytes = octet_length("question") + octet_length("answer") + _BYTES_PER_ITEM
    num_shards = max(
        1,
        math.ceil(
            items.agg(zeroifnull(F.sum(item_bytes))).first()[0] / max_index_bytes
        ),
    )
    item_shard = pmod(xxhash64(*items.columns), lit(num_shards))
    texts = docs.select(col("doc_id").cast("long"), "text")

    def find_shard_leaks(shard: int) -> DataFrame:
        index = ItemIndex.of(items.where(item_shard == shard).toArrow(), rule.min_bm25)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        matches = map_chunks(
            texts, lambda chunk: broadcast_index.value.match(chunk), MATCH_SCHEMA
        )
        leaks = materialize(matches.where(rule.holds()), "leaks")
        broadcast_index.destroy()
        return leaks

    return functools.reduce(DataFrame.union, map(find_shard_leaks, range(num_shards)))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id, contaminated` for every row, plus `item_id, bm25` and the overlaps of its largest leak, if any.

    Ties go to the smaller `item_id`. Rows are flagged by id: rows with the same id get the same result, and a null id
    is never flagged.
    """
    sort_key = (-col("shared_words")).alias("order")
    leak_struct = struct(
        sort_key, "item_id", "bm25", "question_overlap", "answer_overlap"
    )
    largest_leaks = (
        find_leaks(docs, items, rule)
        .groupBy("doc_id")
        .agg(F.min(leak_struct).alias("leak"))
    )
    flagged = docs.select("doc_id").join(largest_leaks, "doc_id", "left")
    return flagged.select(
        "doc_id", col("leak").isNotNull().alias("contaminated"), "leak.*"
    ).drop("order")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return KeyList(find_leaks(docs, items, rule).select("doc_id")).unlisted(
        docs, "doc_id"
    )
