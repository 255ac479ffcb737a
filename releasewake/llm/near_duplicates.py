"""Near-duplicate detection by transitive clustering of similar word shingle sets.

Locality-sensitive hashing (LSH) puts sets whose sketches match in a band into the same bucket, and
candidate pairs are verified on the full sets. The result is equivalent to comparing all pairs in
every bucket, but avoids generating all pairs for large buckets:

1. Identical sets are deduplicated.
2. Each bucket member is compared with the most central member (the pivot) to group near duplicates.
3. If a bucket still contains multiple groups, only cross-group edges matter, and only shingles
   shared across groups can contribute to them. Counting those shingles prunes nearly all sets that
   merely share a passage. The remaining sets are compared in blocks of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewake.llm.batches import to_list_array, apply_text_udf
from releasewake.llm.corpus import Corpus
from releasewake.llm.expressions import with_struct_fields
from releasewake.llm.similarity_sketch import (
    ShingleSets,
    band_keys,
    overlap_matrix,
    overlaps,
    build_shingle_sets,
)
from releasewake.operators.graphs import connected_components
from releasewake.operators.joins import lookup, bloom_prefilter
from releasewake.sources.scratch import Checkpoint, materialize, checkpoint_and_clean_up

# Target block size and fixed per-set overhead, both measured in shingles.
_BLOCK_WEIGHT = 500_000
_SET_WEIGHT = 4_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    Attributes:
        min_percent: Minimum Jaccard similarity, as a percentage, for two sets to match.
        n_bands, band_rows: A pair with similarity ``s`` shares no bucket with a probability of
            about ``(1 - s ** band_rows) ** n_bands``: by default 2 in a million at the threshold,
            and 5 in a billion at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_rows: int = 5

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets sharing ``overlap`` elements meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's group, and the document with that id is
    marked ``kept``. A ``text`` that is null or has no words never matches. Grouping depends only on
    the text: duplicate rows are preserved, and a null id is kept only if its group has no non-null
    id. The texts are read twice, and only candidates are shuffled.
    """
    return _assign_duplicate_groups(docs, config).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return exactly one unchanged row per `near_duplicates` group, choosing the smallest id.

    Rows without words are deduplicated only by id and text.
    """
    key = F.struct("doc_id", "address")
    canonical_key = F.struct("first.doc_id", "first.address")
    keys_to_keep = (
        _assign_duplicate_groups(docs, config)
        .filter(key == canonical_key)
        .select(key.alias("key"))
    )
    keyed_docs = docs.select(
        "doc_id", _row_key().alias("address"), F.struct("*").alias("row")
    )
    # Duplicate rows are combined before the shuffle, and the join reuses that partitioning.
    deduplicated = keyed_docs.select(key.alias("key"), "row").dropDuplicates(["key"])
    return deduplicated.join(keys_to_keep.distinct(), "key", "left_semi").select(
        "row.*"
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus document's near-duplicate group and whether the document is kept."""
    return near_duplicates(Corpus(spark, data_dir).documents)


def _row_key() -> Column:
    """Return a hash key that identifies a row even if its id is null or not unique."""
    return F.xxhash64("doc_id", "text")


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``address``, ``size`` and canonical group row (``first``)."""

    def compute_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, config))
        sort_key = F.struct(
            F.isnull("doc_id").alias("is_nameless"), "doc_id", "address"
        )
        sets = materialize(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min(sort_key).alias("first"), F.any_value("buckets").alias("buckets")
            )
            .withColumn("set", F.monotonically_increasing_id())
        )
        clustered = materialize(_cluster_sets(docs, sets, config))
        canonical_rows = materialize(
            clustered.groupBy("group").agg(F.min("first").alias("first"))
        )
        by_digest = lookup(
            clustered.select("digest", "group"), canonical_rows, "group"
        ).drop("group")
        joined = lookup(sketches.drop("buckets"), by_digest, "digest", "left")
        return joined.select(
            "doc_id", "address", "size", F.coalesce("first", sort_key).alias("first")
        )

    return checkpoint_and_clean_up(docs.sparkSession, compute_groups).rows


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        sets = build_shingle_sets(texts, config.shingle_words)
        return (
            sets.sizes,
            sets.digests(),
            band_keys(sets, config.n_bands, config.band_rows),
        )

    sketch = apply_text_udf(
        "text", "size long, digest binary, buckets array<long>", lambda: sketch_batch
    )
    keyed_docs = docs.select("doc_id", _row_key().alias("address"), "text")
    return with_struct_fields(keyed_docs, sketch).drop("text")


def _cluster_sets(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a ``group`` id to each distinct shingle set."""
    members = _bucket_members(sets)
    shingles = _compute_shingles(
        docs, sets.join(members.select("set"), "set", "left_semi"), config
    )

    size, pivot = F.col("size"), F.col("pivot")
    non_pivots = members.filter(F.col("set") != pivot["set"])
    passes_size_filter = config.is_reached(
        F.least(size, pivot["size"]), size, pivot["size"]
    )
    pivot_pairs = non_pivots.filter(passes_size_filter).select("set", pivot["set"])
    groups = materialize(
        connected_components(_verify_candidate_pairs(pivot_pairs, shingles, config))
    )

    multi_group_members = _filter_multi_group_buckets(
        _with_groups(non_pivots.drop("pivot"), groups)
    )
    candidates = materialize(
        _filter_link_candidates(multi_group_members, shingles, config)
    )
    cross_group_edges = Checkpoint(
        _find_cross_group_edges(candidates, shingles, config), n_links=F.count("*")
    )
    clustered = _with_groups(sets.drop("buckets"), groups)
    if cross_group_edges.totals["n_links"] == 0:
        return clustered
    merged_groups = connected_components(cross_group_edges.rows).toDF("group", "merged")
    final_group = F.coalesce("merged", "group")
    return (
        lookup(clustered, merged_groups, "group", "left")
        .withColumn("group", final_group)
        .drop("merged")
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``set``, ``size`` and ``pivot`` for each member of a multi-set bucket.

    The pivot is the member with the highest total member count across all its shared buckets.
    """
    entries = sets.select(F.explode("buckets").alias("bucket"), "set", "size")
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    members = materialize(
        lookup(
            bloom_prefilter(entries, shared_buckets, "bucket"), shared_buckets, "bucket"
        ).select(
            *entries.columns,
            F.sum("count").over(Window.partitionBy("set")).alias("n_met"),
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("n_met", "set", "size")).alias("pivot")
    )
    return materialize(lookup(members.drop("n_met"), pivots, "bucket"))


def _compute_shingles(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the packed ``shingles`` of each ``set`` from the text of its canonical row."""

    def shingle_batch(texts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        return shingle_sets.digests(), shingle_sets.packed()

    set_keys = materialize(sets.select("first.address", "set", "digest"))
    texts = docs.select(_row_key().alias("address"), "text")
    matched_texts = (
        bloom_prefilter(texts, set_keys, "address").distinct().join(set_keys, "address")
    )
    shingle_struct = apply_text_udf(
        "text", "found binary, shingles binary", lambda: shingle_batch
    )
    verified = with_struct_fields(matched_texts, shingle_struct).filter(
        F.col("found") == F.col("digest")
    )
    return materialize(verified.select("set", "shingles"))


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``src, dst`` pairs of sets that meet the similarity threshold."""
    pairs = joined = materialize(pairs.toDF("src", "dst").distinct())
    for join_key in ("dst", "src"):
        joined = lookup(
            joined,
            shingles.toDF(join_key, f"{join_key}_set"),
            join_key,
            skewed_like=pairs,
        )
    overlap = F.arrow_udf(overlaps, "bigint")("src_set", "dst_set")
    sizes = (F.octet_length(name).cast("bigint") / 8 for name in ("src_set", "dst_set"))
    match_result = F.struct(config.is_reached(overlap, *sizes).alias("is_linked"))
    return (
        with_struct_fields(joined, match_result)
        .filter("is_linked")
        .select("src", "dst")
    )


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each ``set``. Each set has at most one row per band."""
    joined = df.join(groups.toDF("set", "group"), "set", "left")
    return joined.withColumn("group", F.coalesce("group", "set"))


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-group buckets, adding the bucket's minimum set size as ``smallest``."""
    members = materialize(members)
    multi_group_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("size").alias("smallest"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .drop("is_mixed")
    )
    return materialize(lookup(members, multi_group_buckets, "bucket"))


def _filter_link_candidates(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other groups for a match to be possible."""
    shared_counts = _count_shared_shingles(
        members.select("set", "group").distinct().join(shingles, "set")
    )
    can_match = config.is_reached(F.col("offer"), F.col("size"), F.col("smallest"))
    return (
        members.join(shared_counts, "set").filter(can_match).drop("offer", "smallest")
    )


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """Count each set's shingles that also occur in another group, as the ``offer`` column."""

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        hashes, sizes = ShingleSets.unpacked(packed)
        return to_list_array(hashes.view(np.int64), sizes)

    hashes = F.arrow_udf(unpack_shingles, "array<bigint>")("shingles")
    occurrences = materialize(
        sets.select("set", "group", hashes.alias("hashes"))
    ).select("set", "group", F.explode("hashes").alias("shingle"))
    shared = materialize(
        occurrences.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("is_common"))
        .filter("is_common")
        .drop("is_common")
    )
    shared_occurrences = lookup(
        bloom_prefilter(occurrences.drop("group"), shared, "shingle"),
        shared,
        "shingle",
        "left_semi",
    )
    return shared_occurrences.groupBy("set").agg(F.count("*").alias("offer"))


def _find_cross_group_edges(
    members: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough ``src, dst`` edges to connect all groups with matching members in a bucket.

    Each bucket is hash-partitioned into blocks, with the largest group's blocks numbered last. Each
    pair of blocks is compared in one task, unless both belong to the largest group.
    """
    weights = members.groupBy("bucket", "group").agg(
        F.sum(F.col("size") + _SET_WEIGHT).alias("weight")
    )
    block_counts = weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "group"))["group"].alias("largest"),
        F.ceil(F.max("weight") / _BLOCK_WEIGHT).alias("n_last"),
        F.ceil((F.sum("weight") - F.max("weight")) / _BLOCK_WEIGHT).alias("n_first"),
    )
    n_first = F.col("n_first")
    n_last = F.col("n_last")
    set_hash = F.xxhash64("set")
    in_largest_group = F.col("group") == F.col("largest")
    block = F.when(in_largest_group, n_first + F.pmod(set_hash, n_last)).otherwise(
        F.pmod(set_hash, n_first)
    )
    n_candidate_blocks = F.when(in_largest_group, n_first).otherwise(n_first + n_last)
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_candidate_blocks - 1), block)
    block_pairs = F.transform(
        other_blocks, lambda other: F.sort_array(F.array(block, other))
    )
    return (
        lookup(members, materialize(block_counts.filter(n_first > 0)), "bucket")
        .join(shingles, "set")
        .select("bucket", F.explode(block_pairs).alias("blocks"), "group", "shingles")
        .groupBy("bucket", "blocks")
        .applyInArrow(lambda sets: _link_groups(sets, config), "src bigint, dst bigint")
    )


def _link_groups(members: pa.Table, config: SimilarityConfig) -> pa.Table:
    sets = ShingleSets.unpacked(members["shingles"])
    groups = members["group"].to_numpy()
    is_match = config.is_reached(overlap_matrix(sets), sets.sizes, sets.sizes[:, None])
    adjacency = is_match | (groups == groups[:, None])
    roots = np.arange(len(groups), dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = roots[np.where(adjacency, roots, len(roots)).min(axis=1)]
    edges = np.unique(
        np.stack([groups, groups[roots]])[:, groups != groups[roots]], axis=1
    )
    return pa.table({"src": edges[0], "dst": edges[1]})
