"""Set similarity clustering that uses locality-sensitive hashing (LSH) to avoid comparing all pairs.

1. Deduplicate identical sets into one node.
2. Assign each node to several buckets, each keyed by the first few members under a random
   permutation (a bottom-k sketch). Similar sets share a bucket with high probability.
3. Compare each bucket's nodes with a few pivots. This resolves all small buckets and all buckets
   that form a single cluster. Every candidate pair is verified, so there are no false positives.
4. Split large buckets that still span several clusters, which are caused by very common members.
   Splitting by each node's rarest members (prefix filtering) loses no similar pairs. From here on,
   pivots are sampled only from outside the bucket's largest cluster.
5. Rehash the nodes of any remaining large, unresolved buckets with progressively longer
   signatures, making collisions between dissimilar sets less likely each round.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, comb, floor, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallytide.operators.components import connected_components
from tallytide.operators.joins import (
    null_safe_join,
    repartition_across_cores,
    with_group_aggregates,
)
from tallytide.workspace import pin

PIVOTS = 16
"""Initial number of pivots per bucket. Doubles each time the signature length increases."""

_MISS_PROBABILITY = 0.001
"""Probability that a pair at the threshold shares no bucket. Much lower for more similar pairs."""


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum intersection size and Jaccard similarity for two sets to count as similar."""

    min_shared: int
    min_jaccard: float

    def links(self, left: str, right: str) -> Column:
        num_shared = size(array_intersect(left, right))
        union_size = size(left) + size(right) - num_shared
        return (num_shared >= self.min_shared) & (
            num_shared >= union_size * self.min_jaccard
        )

    def buckets(self, members_col: str) -> Column:
        """Return a set's LSH bucket IDs, derived from bottom-k sketches."""

        def hash_sketch(seed: Column) -> Column:
            hashed = transform(
                members_col, lambda m: struct(xxhash64(seed, m), m.alias("m"))
            )
            return xxhash64(
                sort_array(F.slice(sort_array(hashed), 1, self.min_shared)["m"])
            )

        return array_distinct(
            transform(sequence(lit(1), lit(self._orderings())), hash_sketch)
        )

    def narrow_buckets(self, members_col: str, length: int) -> Column:
        """Return a set's LSH bucket IDs, each derived from a band of `length` MinHash values."""

        def hash_band(band: Column) -> Column:
            def min_hash(seed: Column) -> Column:
                return array_min(
                    transform(members_col, lambda m: xxhash64(band, seed, m))
                )

            return xxhash64(transform(sequence(lit(1), lit(length)), min_hash))

        num_bands = ceil(-log(_MISS_PROBABILITY) / self.min_jaccard**length)
        return transform(sequence(lit(1), lit(num_bands)), hash_band)

    def _orderings(self) -> int:
        # Two sets collide when the bottom-k members of their union are all shared. This is
        # least likely for small sets that barely meet the threshold.
        collision_prob = min(
            comb(num_shared, self.min_shared)
            / comb(floor(num_shared / self.min_jaccard), self.min_shared)
            for num_shared in range(self.min_shared, self.min_shared + 100)
        )
        return (
            ceil(log(_MISS_PROBABILITY) / log(1 - collision_prob))
            if collision_prob < 1
            else 1
        )


def cluster_similar_sets(
    sets: DataFrame, name: str, members_col: str, threshold: OverlapThreshold
) -> DataFrame:
    """Add `cluster_name`, the minimum `name` in each row's connected component of similar sets.

    `members_col` must hold a sorted array of distinct values, small enough to fit in one row.
    """
    eligible = sets.filter(size(members_col) >= threshold.min_shared)
    nodes = pin(
        eligible.groupBy(col(members_col).alias("members")).agg(
            F.min(name).alias("node")
        )
    )
    clusters = _with_roots(nodes, _find_connected_components(nodes, threshold)).select(
        col("members").alias(members_col), col("root").alias("cluster_name")
    )
    clustered = null_safe_join(sets, clusters, [members_col], "left")
    return clustered.withColumn("cluster_name", coalesce("cluster_name", name))


def _find_connected_components(
    nodes: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    entries = _dealt(nodes, threshold.buckets("members"))
    singletons = entries.withColumns({"root": col("node"), "may_pivot": lit(True)})
    roots = connected_components(
        _find_similar_pairs(singletons, PIVOTS, nodes, threshold)
    )
    unresolved = pin(
        _filter_unresolved_buckets(entries.filter(col("size") > PIVOTS), roots)
    )
    if unresolved.isEmpty():
        return roots

    prefix_entries = unresolved.join(_prefix_filter_members(nodes, threshold), "node")
    sub_bucket = xxhash64("bucket", "member").alias("bucket")
    entries = _with_bucket_stats(prefix_entries.select("node", "length", sub_bucket))
    num_pivots = PIVOTS
    signature_length = threshold.min_shared
    while not (unresolved := pin(_filter_unresolved_buckets(entries, roots))).isEmpty():
        roots = connected_components(
            _find_similar_pairs(unresolved, num_pivots, nodes, threshold).union(roots)
        )
        remaining = _filter_unresolved_buckets(
            entries.filter(col("size") > num_pivots), roots
        )
        num_pivots = num_pivots * 2
        signature_length = signature_length + 2
        pending_nodes = nodes.join(remaining, "node", "left_semi")
        entries = _dealt(
            pending_nodes, threshold.narrow_buckets("members", signature_length)
        )
    return roots


def _dealt(nodes: DataFrame, buckets: Column) -> DataFrame:
    length = size("members").alias("length")
    return _with_bucket_stats(
        repartition_across_cores(nodes, "node").select(
            "node", length, explode(buckets).alias("bucket")
        )
    )


def _with_bucket_stats(entries: DataFrame) -> DataFrame:
    """Add each bucket's size and smallest set to its entries, dropping single-node buckets."""
    smallest = F.min(struct("length", "node"))["node"]
    with_stats = with_group_aggregates(
        pin(entries), ["bucket"], size=count("*"), smallest=smallest
    )
    return pin(with_stats.filter(col("size") > 1))


def _find_similar_pairs(
    entries: DataFrame, num_pivots: int, nodes: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Find similar pairs by comparing each bucket's pivots with its nodes in other clusters.

    In buckets of up to `num_pivots` nodes, every eligible node is a pivot. Larger buckets sample
    only a quarter as many, since they will be split anyway if they remain unresolved.
    """
    sample_size = when(col("size") <= num_pivots, num_pivots).otherwise(num_pivots / 4)
    is_sampled = col("may_pivot") & (
        pmod(xxhash64("node", "bucket"), col("size")) < sample_size
    )
    # The smallest set matches every set that can match on the bucket's defining members alone.
    pivots = entries.filter(is_sampled | (col("node") == col("smallest"))).select(
        "bucket", col("node").alias("pivot"), col("root").alias("pivot_root")
    )
    pairs = (
        entries.join(pivots, "bucket")
        .filter(col("root") != col("pivot_root"))
        .select(
            least("node", "pivot").alias("left"),
            greatest("node", "pivot").alias("right"),
        )
        .distinct()
    )
    for side in ("left", "right"):
        side_members = nodes.select(
            col("node").alias(side), col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(side_members, side)
    return pairs.filter(threshold.links("left_members", "right_members")).select(
        "left", "right"
    )


def _filter_unresolved_buckets(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep buckets that span several clusters; flag entries outside the largest as `may_pivot`."""
    labelled = _with_roots(entries, roots)
    largest_clusters = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("clusters"),
            F.max(struct("count", "root")).alias("largest"),
        )
        .filter(col("clusters") > 1)
    )
    may_pivot = (col("root") != col("largest.root")).alias("may_pivot")
    return null_safe_join(labelled, largest_clusters, ["bucket"]).select(
        *labelled.columns, may_pivot
    )


def _prefix_filter_members(nodes: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Return enough of each set's rarest members to guarantee that similar sets share one."""
    length = size("members").alias("length")
    members = nodes.select("node", length, explode("members").alias("member"))
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy("sets", "member")
    )
    min_overlap = greatest(
        F.ceil(col("length") * threshold.min_jaccard), lit(threshold.min_shared)
    )
    ranked = with_group_aggregates(members, ["member"], sets=count("*")).withColumn(
        "rarity", frequency_rank
    )
    return ranked.filter(col("rarity") <= col("length") - min_overlap + 1).select(
        "node", "member"
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
