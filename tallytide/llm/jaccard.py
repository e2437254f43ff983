"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Two sets with similarity at least t share at least a fraction t of each set's shingles. When all
sets are sorted by ascending shingle frequency, the two must therefore have a common shingle in
their prefixes, the first 1 - t of each set (prefix filtering).

1. Prune texts in which more than 1 - t of the shingles are globally unique, as they cannot match.
   Counting part of the hash range is enough to rule out most texts. Deduplicate the remaining sets.
2. Group sets whose prefixes point to the same first set into blocks of bounded size, and cluster
   each block with a T-occurrence search (see `divide_skip`).
3. Where a prefix shingle spans blocks, probe the block of its largest cluster with one
   representative per cluster. This merges large groups of near-duplicates at linear cost.
4. For each set still outside its shingle's largest cluster, probe progressively more candidate
   blocks until it joins that cluster or none remain. At this point, every pair of sets in
   different clusters has been compared or pruned.

Candidates are never capped. Sets that fall just short of the threshold and stay unlinked are
compared block by block across executors, at a cost quadratic in their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallytide.llm import batches
from tallytide.llm.divide_skip import InvertedIndex, count_similar, unite_similar
from tallytide.llm.shingles import shingle_sets
from tallytide.llm.staging import Stage, staging, unique_column_name
from tallytide.operators.components import connected_components
from tallytide.operators.joins import null_safe_join, with_group_aggregates
from tallytide.workspace import pin

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PROFILE_SCHEMA = "struct<digest: binary, size: long, shingles: array<long>>"
# Fraction of the hash range counted in the initial pruning pass, as a multiple of 1 - t.
_COUNTED_SHARE = Fraction(3, 2)
_REACH_GROWTH = 32


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
    block_shingles: int = 2**20,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `is_copy` for each input row.

    Two texts are linked when the Jaccard similarity of their `shingle_sets` is at least
    `threshold`; `component_id` is the smallest id in the connected component. Texts with no words
    and rows with a null id are never linked and keep their own id. Rows that share an id are
    separate documents, distinguished by `text_hash`. `is_copy` is true for every document in a
    cluster except the one with the smallest id and hash. Shingles are compared by 64-bit hashes.

    A block holds about `block_sets` sets, or fewer if their total size exceeds `block_shingles`.
    `count_links` adds `n_links`, the number of other rows each row is linked to. This requires a
    blockwise comparison of all near-duplicate pairs, which clustering alone avoids.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select("doc_id", _text_hash(), _text_or_empty().alias("text"))
    with staging(docs.sparkSession) as stage:
        sampled_profile = _shingle_profile(
            width, min(_COUNTED_SHARE * (1 - ratio), 1)
        ).alias("profile")
        profiles = texts.select(*_DOCUMENT_KEY, sampled_profile).select(
            *_DOCUMENT_KEY, "profile.*"
        )
        with staging(docs.sparkSession) as temp_stage:
            profiles = temp_stage(
                profiles.withColumn("node", monotonically_increasing_id())
            )
            candidates = stage(_filter_candidate_sets(profiles, ratio))
            profiles = stage(profiles.drop("shingles"))

        # Most texts have no match in this join, so use a hash join to avoid sorting them.
        sets = texts.join(candidates.hint("shuffle_hash"), _DOCUMENT_KEY)
        sets = sets.select(
            "node", *_DOCUMENT_KEY, _shingle_profile(width, 1).alias("profile")
        )
        sets = stage(sets.select("node", *_DOCUMENT_KEY, "profile.*"))

        search = _SimilaritySearch(sets, ratio, block_sets, block_shingles, stage)
        labels = stage(_assign_canonical_docs(sets, search.classes()))
        link_count_cols = []
        if count_links:
            digest_counts = profiles.dropna(subset="doc_id").groupBy("digest").count()
            labels = search.with_link_counts(
                stage(labels.join(digest_counts, "digest"))
            )
            n_links = when(col("doc_id").isNotNull(), col("n_links"))
            link_count_cols = [zeroifnull(n_links).alias("n_links")]
        doc_key = struct(*_DOCUMENT_KEY)
        canonical_key = coalesce(
            when(col("doc_id").isNotNull(), col("original")), doc_key
        )
        result = profiles.join(labels, "digest", "left").select(
            *_DOCUMENT_KEY,
            col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key != doc_key).alias("is_copy"),
            *link_count_cols,
        )
        return pin(result)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id per cluster. Rows with equal id and text are duplicates."""
    clusters = cluster_near_duplicates(docs, width, threshold)
    key = unique_column_name(docs, "key")
    row_num = unique_column_name(docs, "turn")
    duplicates = clusters.filter("is_copy").select(struct(*_DOCUMENT_KEY).alias(key))
    deduped = docs.withColumn(key, struct("doc_id", _text_hash())).join(
        duplicates, key, "anti"
    )
    deduped = deduped.withColumn(
        row_num, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return deduped.filter(col(row_num) == 1).drop(key, row_num)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _text_hash() -> Column:
    return xxhash64(_text_or_empty()).alias("text_hash")


def _shingle_profile(width: int, sample_fraction: Fraction | int) -> Column:
    """Return a set's `digest`, `size` and its `shingles` in `sample_fraction` of the hash range."""
    max_hash = max(int(sample_fraction * 2**64) - 1, 0) - 2**63

    def shingle_profile(texts: pa.Array) -> pa.Array:
        hashes, offsets = batches.flatten_list_array(shingle_sets(texts, width))
        bounds = offsets.tolist()
        digests = [
            xxh3_128_digest(hashes[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
        in_sample = hashes <= max_hash
        return batches.make_struct_array(
            digest=pa.array(digests, pa.binary()),
            size=offsets[1:] - offsets[:-1],
            shingles=batches.make_list_array(
                batches.lengths_to_offsets(in_sample)[offsets], hashes[in_sample]
            ),
        )

    return batches.make_text_udf(shingle_profile, _PROFILE_SCHEMA)("text")


def _filter_candidate_sets(profiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one `node` per distinct set, pruning sets known to have too many unique shingles."""
    profiles = profiles.filter(col("doc_id").isNotNull() & (col("size") > 0))
    postings = profiles.select("node", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("node").alias("node")
    )
    unique_counts = shingle_stats.filter(col("length") == 1).groupBy("node").count()
    max_overlap = col("size") - coalesce("count", lit(0))
    candidates = profiles.drop("shingles").join(unique_counts, "node", "left")
    candidates = candidates.filter(
        max_overlap * ratio.denominator >= col("size") * ratio.numerator
    )
    deduped = candidates.groupBy("digest").agg(
        F.min(struct(*_DOCUMENT_KEY, "node")).alias("first")
    )
    return deduped.select("first.*")


def _assign_canonical_docs(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Label each `node` with `original`, the key of its cluster's canonical document."""
    members = (
        sets.select("node", *_DOCUMENT_KEY, "digest")
        .distinct()
        .join(clusters, "node", "left")
    )
    members = members.withColumn("root", coalesce("root", "node"))
    labels = with_group_aggregates(
        members, ["root"], original=F.min(struct(*_DOCUMENT_KEY))
    )
    return labels.select("node", "digest", "original")


@dataclass(frozen=True)
class _SimilaritySearch:
    sets: DataFrame
    ratio: Fraction
    block_sets: int
    block_shingles: int
    stage: Stage

    def classes(self) -> DataFrame:
        """Return the cluster `root` of each `node` that may have a link."""
        block_clusters = self._searched(
            self._alone(self._members), unite_similar, "root"
        )
        assignments = self.stage(
            block_clusters.select("node", "block", col("found").alias("root"))
        )
        # Each round probes blocks covering about `budget` sets per posting list; the last covers all.
        for budget in (
            self.block_sets * _REACH_GROWTH**step if step else 0 for step in count()
        ):
            cross_block = self.stage(
                _cross_block_postings(self._postings.join(assignments, "node"))
            )
            max_length = cross_block.agg(F.max("length")).first()[0] or 0
            if max_length:
                probes = (
                    _non_majority_probes(cross_block, budget)
                    if budget
                    else _representative_probes(cross_block)
                )
                assignments = self._visit(assignments, self.stage(probes))
            if budget >= max_length:
                break
        return assignments.select("node", "root")

    def with_link_counts(self, nodes: DataFrame) -> DataFrame:
        """Add `n_links` to `nodes`, where each node represents `count` rows."""
        members = self._members.join(nodes.select("node", "count"), "node")
        cross_block = self.stage(
            _cross_block_postings(self._postings.join(self._members, "node"))
        )
        all_probes = _non_majority_probes(
            cross_block.withColumn("main_root", lit(-1)), math.inf
        )
        probed_blocks = self._with_guests(
            members, self.stage(all_probes.withColumn("count", lit(0)))
        )
        blocks = self._alone(members).unionByName(probed_blocks)
        matches_by_node = self._searched(blocks, count_similar, "count").groupBy("node")
        node_counts = nodes.join(
            matches_by_node.agg(F.sum("found").alias("others")), "node", "left"
        )
        return node_counts.withColumn(
            "n_links", col("count") - 1 + zeroifnull("others")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """The `block` assignment of each `node`, initialized as its own cluster `root`."""
        blocking_keys = self._postings.groupBy("node", "size").agg(
            F.min("first").alias("home")
        )
        block = xxhash64("home", "part").alias("block")
        return self._deal(blocking_keys, "home").select(
            "node", block, col("node").alias("root")
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """Postings for the prefix shingles that occur in more than one set.

        `room` is the maximum size of a matching set if this is the pair's first common shingle.
        """
        sets = self.sets.select("node", "size", "shingles").dropDuplicates(["node"])
        postings = sets.select("node", "size", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("length"), F.min("node").alias("first")
        )
        shared = postings.join(
            self.stage(shingle_stats.filter(col("length") > 1)), "shingle"
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("length"), desc("shingle")
        )
        shared = shared.withColumn(
            "left", row_number().over(frequency_window).cast("long")
        )
        numerator = self.ratio.numerator
        denominator = self.ratio.denominator
        max_match_size = expr(
            f"left * {numerator + denominator} div {numerator} - size"
        ).alias("room")
        prefixes = shared.filter(col("left") * denominator >= col("size") * numerator)
        return self.stage(
            prefixes.select("node", "size", "shingle", "first", max_match_size)
        )

    def _deal(self, df: DataFrame, key: str) -> DataFrame:
        """Add `part`, a salt that splits the sets of each key into block-sized partitions."""
        weight = greatest(col("size") * self.block_sets, lit(self.block_shingles))
        num_parts = ceil(F.sum(weight) / (self.block_sets * self.block_shingles)).alias(
            "parts"
        )
        joined = df.join(self.stage(df.groupBy(key).agg(num_parts)), key)
        return joined.withColumn("part", pmod(xxhash64("node"), col("parts"))).drop(
            "parts"
        )

    def _visit(self, assignments: DataFrame, probes: DataFrame) -> DataFrame:
        """Search each probe's target block for matches and merge the linked clusters."""
        if probes.isEmpty():
            return assignments
        block_clusters = self._searched(
            self._with_guests(assignments, probes), unite_similar, "root"
        )
        merged = connected_components(block_clusters.select("root", "found")).toDF(
            "root", "merged"
        )
        root = coalesce("merged", "root").alias("root")
        return self.stage(
            assignments.join(merged, "root", "left").select("node", "block", root)
        )

    @staticmethod
    def _alone(members: DataFrame) -> DataFrame:
        return members.withColumns({"part": lit(-1), "guest": lit(False)})

    def _with_guests(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        """Union the probes with their target blocks' members, replicated per probe partition."""
        probe_rows = (
            self._deal(probes, "block").drop("size").withColumn("guest", lit(True))
        )
        target_rows = members.join(
            probe_rows.select("block", "part").distinct(), "block"
        )
        return probe_rows.unionByName(target_rows.withColumn("guest", lit(False)))

    def _searched(
        self, blocks: DataFrame, search_fn: Callable, column: str
    ) -> DataFrame:
        """Apply a `divide_skip` search to `column` in each block and add the result as `found`."""
        ratio = self.ratio

        def search_block(table: pa.Table) -> pa.Table:
            index = InvertedIndex(*batches.flatten_list_array(table["shingles"]))
            result = search_fn(
                index, table[column].to_numpy(), table["guest"].to_numpy(), ratio
            )
            return table.select(["node", "block", "root"]).append_column(
                "found", [result]
            )

        with_shingles = blocks.join(
            self.sets.select("node", "shingles").dropDuplicates(["node"]), "node"
        )
        schema = "node long, block long, root long, found long"
        return with_shingles.groupBy("block", "part").applyInArrow(search_block, schema)


def _cross_block_postings(postings: DataFrame) -> DataFrame:
    """Return postings of shingles spanning blocks and clusters, with each one's largest cluster."""
    cluster_counts = postings.groupBy("shingle", "block", "root").count()
    shingle_stats = cluster_counts.groupBy("shingle").agg(
        F.sum("count").alias("length"),
        F.max(struct("count", "root", "block")).alias("main"),
        ((F.min("block") < F.max("block")) & (F.min("root") < F.max("root"))).alias(
            "spans"
        ),
    )
    main_cols = [col("main")[name].alias(f"main_{name}") for name in ("root", "block")]
    shingle_stats = shingle_stats.filter("spans").select(
        "shingle", "length", *main_cols
    )
    return null_safe_join(postings.drop("first"), shingle_stats, ["shingle"])


def _representative_probes(postings: DataFrame) -> DataFrame:
    """Select each cluster's member most likely to match, to probe the largest cluster's block."""
    outside_main = (col("root") != col("main_root")) & (
        col("block") != col("main_block")
    )
    representatives = postings.filter(outside_main).groupBy(
        "root", col("main_block").alias("block")
    )
    representatives = representatives.agg(
        F.max(struct("room", "node", "size")).alias("envoy")
    )
    return representatives.select("envoy.node", "envoy.size", "root", "block")


def _non_majority_probes(postings: DataFrame, budget: float) -> DataFrame:
    """Pair sets outside a shingle's largest cluster with the blocks to probe within `budget`."""
    normalized_hash = pmod(xxhash64("block"), 2**30) / 2**30
    targets = postings.filter(normalized_hash * col("length") < budget)
    targets = targets.groupBy("shingle", col("block").alias("host")).agg(
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
    )
    probes = null_safe_join(
        postings.filter(col("root") != col("main_root")), targets, ["shingle"]
    )
    probes = probes.filter(
        (col("block") != col("host"))
        & ~col("root").eqNullSafe(col("only_root"))
        & (col("least_size") <= col("room"))
        & (col("size") <= col("most_room"))
    )
    return probes.select("node", "size", "root", col("host").alias("block")).distinct()
