"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset overlap.

Two documents match if the weighted Jaccard similarity of their shingle multisets meets the threshold. Each connected
component is a duplicate class. No step compares all pairs in a bucket, which may hold a third of the corpus:

1. Deduplicate documents with identical multisets, keeping one representative.
2. Verify each LSH bucket member against the bucket's most central member (the pivot). This merges nearly all classes.
3. Apply an exact prefix filter to buckets that still contain multiple classes to find the remaining cross-class
   matches. Documents that only share a passage produce no candidates in this step.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    reverse,
    row_number,
    struct,
    when,
    xxhash64,
)

from logwright.functions.rows import pushdown_barrier
from logwright.llm.arrays import list_sums, mix64, to_lists
from logwright.llm.bagminhash import compute_signatures, compute_band_keys
from logwright.llm.batches import Columns, map_chunks
from logwright.llm.bloom import BlockedBloomFilter, KeyList
from logwright.llm.components import (
    compose_label_mappings,
    connected_components,
    join_groups,
    relabel,
)
from logwright.llm.shingles import Bags
from logwright.operators.ranking import top_rows_per_group
from logwright.sources.parquet import save_table
from logwright.sources.scratch import materialize, new_scratch_path, temporary_scratch

_FINGERPRINT_COLUMNS = ["size", "checksum", "second_checksum"]
_SIGNATURES_PER_PASS = 512
_PARTNER_GROWTH = 16
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default false negative rate at the threshold is 3 in a million."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two multisets with the given sizes and overlap meet the Jaccard threshold."""
        return overlap >= self.threshold * (size + other_size - overlap) - _EPSILON


def duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, class_id` for each `doc_id, text` row, where `class_id` is the minimum `doc_id` in the class.

    Matching ignores case and spacing. Texts shorter than a shingle match only exact duplicates, and null, empty and
    blank texts are treated as identical. Documents are keyed by ID: repeated rows are preserved, and rows with a null
    ID are excluded from matching and get a null class. Other columns are ignored.
    """
    output_path = new_scratch_path(docs.sparkSession, "duplicate-classes")
    with temporary_scratch(docs.sparkSession):
        return save_table(
            _assign_duplicate_classes(
                docs.select(col("doc_id").cast("long"), "text"), config
            ),
            output_path,
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class, choosing the minimum `doc_id`. All columns and all rows with a null ID are preserved."""
    classes = duplicate_classes(docs, config).groupBy("doc_id", "class_id").count()
    duplicates = materialize(
        classes.where((col("doc_id") != col("class_id")) | (col("count") > 1)),
        "duplicates",
    )
    unique_docs = KeyList(duplicates.select("doc_id")).unlisted(docs, "doc_id")
    repeated_ids = duplicates.where(col("doc_id") == col("class_id")).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        KeyList(repeated_ids).listed(docs, "doc_id").dropDuplicates(["doc_id"])
    )


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(
        _compute_sketches(docs.where(col("doc_id").isNotNull()), config), "sketches"
    )
    exact_duplicates = _find_exact_duplicates(sketches)
    representatives = sketches.join(
        exact_duplicates, col("doc_id") == col("node"), "left_anti"
    )
    members = _get_bucket_members(
        representatives.dropDuplicates(["doc_id", *_FINGERPRINT_COLUMNS])
    )
    bags = materialize(
        _build_shingle_bags(
            KeyList(members.select("doc_id")).listed(docs, "doc_id"), config
        ),
        "bags",
    )
    size_filter = config.is_reached(
        least("size", "pivot_size"), col("size"), col("pivot_size")
    )
    pivot_pairs = members.where((col("doc_id") != col("pivot")) & size_filter)
    pivot_pairs = pivot_pairs.select(
        col("doc_id").alias("a"), col("pivot").alias("b")
    ).distinct()
    merges = [
        exact_duplicates,
        connected_components(_verify_pairs(pivot_pairs, bags, config)),
    ]
    merges += _find_remaining_merges(
        _find_unresolved_docs(members, merges[-1]), bags, config
    )
    return relabel(
        docs.select("doc_id", col("doc_id").alias("class_id")),
        "class_id",
        compose_label_mappings(merges),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, two multiset checksums and one LSH bucket key per signature band."""

    def sketch_texts(texts: pa.Array) -> list[np.ndarray]:
        bags = Bags.of(texts, config.shingle_words)
        signatures = compute_signatures(
            *bags.weighted(), len(texts), config.bands * config.band_registers
        )
        checksums = [
            list_sums(hashes, bags.offsets)
            for hashes in (bags.shingles, mix64(bags.shingles))
        ]
        return [
            bags.sizes,
            *checksums,
            compute_band_keys(signatures, config.bands).ravel(),
        ]

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        starts = range(0, len(chunk), _SIGNATURES_PER_PASS)
        parts = [
            sketch_texts(chunk["text"].slice(start, _SIGNATURES_PER_PASS))
            for start in starts
        ]
        *fingerprint, buckets = (
            np.concatenate(column).view(np.int64) for column in zip(*parts, strict=True)
        )
        return [
            chunk["doc_id"],
            *fingerprint,
            to_lists(buckets, np.arange(len(chunk) + 1) * config.bands),
        ]

    schema = "doc_id long, size long, checksum long, second_checksum long, buckets array<long>"
    return map_chunks(docs, sketch_chunk, schema)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return `node, label` rows mapping each duplicate to the minimum ID with the same multiset, omitting self-maps."""
    groups = sketches.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("label"), F.max("doc_id").alias("last")
    )
    duplicates = join_groups(
        sketches, groups.where("label != last"), _FINGERPRINT_COLUMNS
    ).where("doc_id != label")
    return materialize(
        duplicates.groupBy(col("doc_id").alias("node")).agg(
            F.min("label").alias("label")
        ),
        "copies",
    )


def _build_shingle_bags(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        bags = Bags.of(chunk["text"], config.shingle_words)
        return [
            chunk["doc_id"],
            to_lists(bags.occurrences().view(np.int64), bags.offsets),
        ]

    return map_chunks(
        docs.groupBy("doc_id").agg(F.max("text").alias("text")),
        shingle_chunk,
        "doc_id long, bag array<long>",
    )


def _deterministic_max_by(value: str, order_by: str, tie_breaker: str) -> Column:
    """Return `value` at the maximum of the integer `order_by` column. A hash of `tie_breaker` keeps ties stable."""
    return max_by(value, col(order_by) + xxhash64(tie_breaker) / 2.0**65)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `bucket, doc_id, size, pivot, pivot_size` for all buckets with multiple documents.

    The pivot is the member with the most collisions across all bands. Among edited copies, this is the original.
    """
    entries = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .where(col("others") > 0)
    )
    shared_buckets = materialize(shared_buckets, "crowds")
    # Most buckets hold a single document; the Bloom filter prunes them before the second shuffle.
    candidates = (
        BlockedBloomFilter(shared_buckets.select("bucket"))
        .mark(entries, "bucket", "may_meet")
        .where("may_meet")
    )
    collisions = candidates.join(shared_buckets, "bucket").groupBy("doc_id", "size")
    collisions = collisions.agg(
        collect_list("bucket").alias("buckets"), F.sum("others").alias("met")
    )
    members = materialize(collisions, "meeting").select(
        explode("buckets").alias("bucket"), "doc_id", "size", "met"
    )
    pivot, pivot_size = (
        _deterministic_max_by(value, "met", "doc_id") for value in ("doc_id", "size")
    )
    pivots = members.groupBy("bucket").agg(
        pivot.alias("pivot"), pivot_size.alias("pivot_size")
    )
    return materialize(
        join_groups(members.drop("met"), pivots, "bucket"), "bucket-members"
    )


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `a, b` pairs whose exact multiset similarity meets the threshold."""
    joined = pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
    metrics = [
        F.size(array_intersect("bag_a", "bag_b")),
        F.size("bag_a"),
        F.size("bag_b"),
    ]
    overlaps = joined.select(
        "a", "b", pushdown_barrier(*metrics).alias("overlap", "size_a", "size_b")
    )
    matches = overlaps.where(
        config.is_reached(col("overlap"), col("size_a"), col("size_b"))
    )
    return materialize(matches.select("a", "b"), "links")


def _find_unresolved_docs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id, class_id` for documents in multi-class buckets. Two-member buckets are already verified."""
    labelled = relabel(
        members.select("bucket", "doc_id", col("doc_id").alias("class_id")),
        "class_id",
        labels,
    )
    is_mixed = (F.min("class_id") != F.max("class_id")) & (count("doc_id") > 2)
    mixed_buckets = (
        labelled.groupBy("bucket").agg(is_mixed.alias("is_mixed")).where("is_mixed")
    )
    return (
        join_groups(labelled, mixed_buckets, "bucket")
        .select("doc_id", "class_id")
        .distinct()
    )


def _build_prefix_index(
    unresolved_docs: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `shingle, doc_id, class_id, size, rest` for shingles that could be a matching pair's rarest shared one.

    Only shingles that occur in multiple classes are considered. With these sorted rarest first, `rest` is the
    document's suffix length including the current shingle, an upper bound on the overlap (Xiao et al., "Efficient
    Similarity Joins", 2008).
    """
    unresolved_bags = bags.join(materialize(unresolved_docs, "unsettled"), "doc_id")
    entries = unresolved_bags.select(
        "doc_id", "class_id", pushdown_barrier(F.size("bag").alias("size"), "bag")
    )
    entries = entries.select(
        "doc_id", "class_id", "size", explode("bag").alias("shingle")
    )
    is_shared = F.min("class_id") != F.max("class_id")
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("spread"), is_shared.alias("is_shared")
    )
    shared_entries = join_groups(entries, shingle_stats.where("is_shared"), "shingle")
    suffix_length = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("spread"), "shingle")
    )
    ranked = shared_entries.select(
        "shingle", "doc_id", "class_id", "size", suffix_length.alias("rest")
    )
    return ranked.where(config.is_reached(col("rest"), col("size"), col("rest")))


def _build_probe_entries(entries: DataFrame) -> DataFrame:
    """Replicate each entry for every value of the `apart` join key on which it can match another class."""
    return entries.withColumn(
        "apart", explode(array_distinct(array(lit(False), ~col("apart"))))
    )


def _filter_cross_class_prefixes(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep prefix entries that could match across classes, flagging each shingle's largest class with `apart`.

    An entry's overlap bound (`rest`) must meet the threshold for its shortest candidate, and some candidate's bound
    must meet it for the entry. Both checks use aggregates instead of generating pairs, so documents well below the
    threshold for a large class are not compared with all its members.
    """
    class_counts = prefixes.groupBy("shingle", "class_id").count()
    largest_classes = class_counts.groupBy("shingle").agg(
        _deterministic_max_by("class_id", "count", "class_id").alias("largest")
    )
    entries = join_groups(prefixes, largest_classes, "shingle").withColumn(
        "apart", col("class_id") == col("largest")
    )
    suffix_length, size = col("rest"), col("size")
    # Add half a shingle of tolerance so rounding cannot drop a pair exactly at the threshold.
    overlap_slack = suffix_length - config.threshold * (size - suffix_length) + 0.5
    probe_groups = _build_probe_entries(entries).groupBy("shingle", "apart")
    probe_bounds = probe_groups.agg(
        F.min(size).alias("least_size"), F.max(overlap_slack).alias("most_spare")
    )
    candidate_entries = (
        join_groups(entries, probe_bounds, ["shingle", "apart"])
        .where(config.is_reached(suffix_length, col("least_size"), size))
        .where(col("most_spare") >= config.threshold * size)
    )
    return materialize(
        candidate_entries.select(*prefixes.columns, "apart"), "prefix-entries"
    )


def _generate_candidate_pairs(
    entries: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `a, b, bound` for cross-class document pairs that pass the prefix and positional filters.

    The shorter document in a pair must match within a shorter prefix. Each shingle's largest class is indexed
    separately and probed only by other classes, so its members are never paired with each other or emitted as `a`.
    """
    index_entries = entries.where(
        config.is_reached(col("rest"), col("size"), col("size"))
    )
    probes = _build_probe_entries(entries)

    entry = struct("size", "doc_id", "class_id", "rest")
    shorter = col("shorter")
    longer = col("longer")
    max_overlap = least(shorter["rest"], longer["rest"])
    ids = array(shorter["doc_id"], longer["doc_id"])
    ids = when(col("apart"), reverse(ids)).otherwise(ids)
    return (
        index_entries.select("shingle", "apart", entry.alias("shorter"))
        .join(
            probes.select("shingle", "apart", entry.alias("longer")),
            ["shingle", "apart"],
        )
        .where((shorter < longer) & (shorter["class_id"] != longer["class_id"]))
        .where(config.is_reached(max_overlap, shorter["size"], longer["size"]))
        .groupBy(ids[0].alias("a"), ids[1].alias("b"))
        .agg(F.max(max_overlap / (shorter["size"] + longer["size"])).alias("bound"))
    )


def _find_remaining_merges(
    unresolved_docs: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return label mappings that merge the classes connected by any remaining matches.

    Each document's top-ranked candidates are verified first, and the limit grows each round until none remain.
    Candidates whose classes have already merged are skipped. Only the shingles of documents that may have more
    candidates carry over to the next round, and they are materialized to avoid recomputing the relabelling.
    """
    prefixes = materialize(
        _build_prefix_index(unresolved_docs, bags, config), "prefixes"
    )
    merges = []
    checked_pairs = []
    candidate_limit = _PARTNER_GROWTH
    while True:
        entries = _filter_cross_class_prefixes(prefixes, config)
        candidates = _generate_candidate_pairs(entries, config)
        for previous_pairs in checked_pairs:
            candidates = candidates.join(previous_pairs, ["a", "b"], "left_anti")
        ranked = materialize(
            top_rows_per_group(
                candidates, ["a"], [desc("bound"), "b"], candidate_limit + 1
            ),
            "candidates",
        )
        max_rank = ranked.agg(F.max("rank")).first()[0]
        if max_rank is None:
            return merges
        checked_pairs.append(ranked.select("a", "b"))
        edges = _verify_pairs(checked_pairs[-1], bags, config)
        has_edges = not edges.isEmpty()
        if has_edges:
            labels = entries.select(
                col("doc_id").alias("node"), col("class_id").alias("label")
            ).distinct()
            class_edges = materialize(
                relabel(relabel(edges, "a", labels), "b", labels), "links"
            )
            merges.append(connected_components(class_edges))
        if max_rank <= candidate_limit:
            return merges
        pending_docs = ranked.where(col("rank") > candidate_limit).select(
            col("a").alias("doc_id")
        )
        pending_shingles = (
            entries.join(pending_docs, "doc_id", "left_semi")
            .select("shingle")
            .distinct()
        )
        pending_entries = join_groups(
            entries.drop("apart"), pending_shingles, "shingle"
        )
        prefixes = materialize(
            (
                relabel(pending_entries, "class_id", merges[-1])
                if has_edges
                else pending_entries
            ),
            "prefixes",
        )
        candidate_limit *= _PARTNER_GROWTH
