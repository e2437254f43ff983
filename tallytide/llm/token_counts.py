"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit finds the affected leaves by character
offset, including one character of context on either side, because it may create or remove a
pre-token boundary there. Only those leaves are re-encoded, and only their ancestors are updated.

The trees are array columns (node i has children 2i and 2i + 1), so they can be stored alongside
the texts, and neither building nor editing requires a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tallytide.llm import batches, entities
from tallytide.llm.encoding import PieceEncoder, broadcast_encoder
from tallytide.llm.staging import join_annotations, unique_column_name

EDITS_SCHEMA = "array<struct<start: long, stop: long, replacement: string>>"
LEAF_PIECES = 16

_EDIT_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "replacement": pa.string()}
)
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_RESULT_SCHEMA = (
    f"struct<text: string, tree: {_TREE_SCHEMA}, n_edits: int, reencoded_chars: long>"
)


def with_token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_tree` and its total, `n_tokens`. Null and empty texts have no tokens.

    Each row is counted independently, regardless of its id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def build_trees(texts: pa.Array) -> pa.Array:
        prefix_sums, piece_offsets = _piece_prefix_sums(encoder.get(), texts)
        leaves = [
            _build_leaves(prefix_sums[first : last + 1])
            for first, last in zip(piece_offsets, piece_offsets[1:])
        ]
        return _trees_to_arrow(
            [SegmentTree.over(leaf_counts) for leaf_counts in leaves]
        )

    tree = batches.make_text_udf(build_trees, _TREE_SCHEMA)(batches.sanitized_text())
    return _with_token_count(docs.withColumn("token_tree", tree))


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add `edits` from a table of `doc_id`, `start`, `stop` and `replacement`."""
    edit_list = (
        collect_list(struct("start", "stop", "replacement"))
        .cast(EDITS_SCHEMA)
        .alias("edits")
    )
    return join_annotations(
        docs, col("doc_id"), edits.groupBy(col("doc_id").alias("key")).agg(edit_list)
    )


def with_masking_edits(docs: DataFrame) -> DataFrame:
    """Add `edits` that replace PII with placeholders such as `<EMAIL>`."""

    def build_masking_edits(texts: pa.Array) -> pa.Array:
        edits = [
            [
                (mention.start, mention.stop, f"<{mention.kind.upper()}>")
                for mention in mentions
            ]
            for mentions in entities.mentions_in(texts)
        ]
        return pa.array(edits, pa.list_(_EDIT_ARROW_TYPE))

    return docs.withColumn(
        "edits",
        batches.make_text_udf(build_masking_edits, EDITS_SCHEMA)(
            batches.sanitized_text()
        ),
    )


def apply_edits(indexed_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply `edits`, update `text`, `token_tree` and `n_tokens`, and add edit metrics.

    An edit replaces the characters `[start, stop)` of the original text. Bounds are clamped to the
    text, and a null replacement deletes the range. Edits are sorted by start, stop and replacement;
    an edit that overlaps an earlier one or has null or reversed bounds is skipped. `n_edits` counts
    the applied edits and `reencoded_chars` the characters re-encoded for them. Rows without edits
    are unchanged.
    """
    encoder = broadcast_encoder(indexed_docs.sparkSession, tokenizer_path)

    def edit_texts(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        return _apply_batch_edits(encoder.get(), texts, trees, edits)

    # Avoid serializing the text and tree to Python for rows without edits.
    has_edits = coalesce(array_size("edits") > 0, lit(False))
    temp_column = unique_column_name(indexed_docs, "edited")
    edit_expr = batches.make_text_udf(edit_texts, _EDIT_RESULT_SCHEMA)(
        when(has_edits, batches.sanitized_text()).otherwise(""),
        when(has_edits, col("token_tree")),
        sort_array(col("edits").cast(EDITS_SCHEMA)),
    )
    result = col(temp_column)
    is_edited = result["n_edits"] > 0
    updates = {
        "text": when(is_edited, result["text"]).otherwise(col("text")),
        "token_tree": when(is_edited, result["tree"]).otherwise(col("token_tree")),
        "n_edits": result["n_edits"],
        "reencoded_chars": result["reencoded_chars"],
    }
    return _with_token_count(
        indexed_docs.withColumn(temp_column, edit_expr)
        .withColumns(updates)
        .drop(temp_column, "edits")
    )


def _with_token_count(indexed_docs: DataFrame) -> DataFrame:
    return indexed_docs.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


class SegmentTree:
    """Array-backed segment tree. `nodes` has one (chars, tokens) row per node; row 0 is unused."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree.assign(0, leaves)
        return tree

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[len(self.nodes) // 2 :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and character range `[start, stop)` of the leaf containing `position`."""
        char_counts = self.nodes[:, 0]
        width = len(self.nodes) // 2
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= start + char_counts.item(node):
                start += char_counts.item(node)
                node += 1
        return node - width, start, start + char_counts.item(node)

    def assign(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves starting at `first` and recompute their ancestors' sums."""
        nodes = self.nodes
        low = len(nodes) // 2 + first
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )

    def splice(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves `first` through `last`, rebuilding the tree if the leaf count changes."""
        if len(leaves) == last + 1 - first:
            self.assign(first, leaves)
        else:
            suffix = self.leaves[last + 1 :]
            new_leaves = np.vstack(
                [self.leaves[:first], leaves, suffix[suffix[:, 0] > 0]]
            )
            self.nodes = SegmentTree.over(new_leaves).nodes


def _piece_prefix_sums(
    encoder: PieceEncoder, texts: pa.Array
) -> tuple[np.ndarray, list[int]]:
    """Return per-piece character and token prefix sums, and each text's first piece index."""
    pieces = encoder.encode(texts)
    continuation_offsets = np.flatnonzero(
        batches.strings_to_bytes(texts)[0] & 0xC0 == 0x80
    )
    char_offsets = pieces.byte_offsets - np.searchsorted(
        continuation_offsets, pieces.byte_offsets
    )
    return np.column_stack([char_offsets, pieces.id_offsets]), pieces.firsts.tolist()


def _build_leaves(prefix_sums: np.ndarray, n_leaves: int = 0) -> np.ndarray:
    """Distribute pieces evenly across `n_leaves`, adding leaves if they would exceed capacity."""
    n_pieces = len(prefix_sums) - 1
    if n_pieces > 2 * LEAF_PIECES * n_leaves:
        n_leaves = -(-n_pieces // LEAF_PIECES)
    bounds = prefix_sums[np.arange(n_leaves + 1) * n_pieces // max(n_leaves, 1)]
    return bounds[1:] - bounds[:-1]


def _trees_to_arrow(trees: list[SegmentTree]) -> pa.Array:
    offsets = batches.lengths_to_offsets([len(tree.nodes) for tree in trees])
    char_counts, token_counts = np.vstack([tree.nodes for tree in trees]).T
    return batches.make_struct_array(
        chars=batches.make_list_array(offsets, char_counts),
        tokens=batches.make_list_array(offsets, token_counts),
    )


@dataclass
class _EditRegion:
    """A contiguous run of edited leaves. `parts` is the new text up to original offset `copied`."""

    first: int
    last: int
    start: int
    stop: int
    copied: int
    parts: list[str] = field(default_factory=list)


def _plan_edit_regions(
    text: str, tree: SegmentTree, edits: list[dict | None]
) -> tuple[list[_EditRegion], int]:
    regions, n_edits = [], 0
    for edit in filter(None, edits):
        if None in (edit["start"], edit["stop"]) or edit["start"] > edit["stop"]:
            continue
        start, stop = (
            min(max(edit[bound], 0), len(text)) for bound in ("start", "stop")
        )
        if regions and start < regions[-1].copied:
            continue
        first_leaf, region_start, _ = tree.locate(max(start - 1, 0))
        last_leaf, _, region_stop = tree.locate(max(min(stop, len(text) - 1), 0))
        if not regions or first_leaf > regions[-1].last:
            regions.append(
                _EditRegion(
                    first_leaf, last_leaf, region_start, region_stop, region_start
                )
            )
        region = regions[-1]
        region.parts += text[region.copied : start], edit["replacement"] or ""
        region.last, region.stop, region.copied = last_leaf, region_stop, stop
        n_edits += 1
    for region in regions:
        region.parts.append(text[region.copied : region.stop])
    return regions, n_edits


def _apply_batch_edits(
    encoder: PieceEncoder, texts: pa.Array, stored_trees: pa.Array, edits: pa.Array
) -> pa.Array:
    (char_counts, offsets), (token_counts, _) = (
        batches.flatten_list_array(counts.fill_null([]))
        for counts in stored_trees.flatten()
    )
    nodes = np.column_stack([char_counts, token_counts])
    trees = [
        SegmentTree(nodes[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    texts = texts.to_pylist()
    plans = [
        _plan_edit_regions(*row)
        for row in zip(texts, trees, edits.fill_null([]).to_pylist())
    ]

    region_texts = ["".join(region.parts) for regions, _ in plans for region in regions]
    prefix_sums, piece_offsets = _piece_prefix_sums(
        encoder, pa.array(region_texts, pa.string())
    )
    new_texts = []
    reencoded_chars = []
    region_offset = 0
    for text, tree, (regions, _) in zip(texts, trees, plans):
        parts, end = [], len(text)
        # Process right to left so that a splice does not shift the remaining regions' leaf indices.
        for region_index, region in reversed(list(enumerate(regions, region_offset))):
            region_sums = prefix_sums[
                piece_offsets[region_index] : piece_offsets[region_index + 1] + 1
            ]
            tree.splice(
                region.first,
                region.last,
                _build_leaves(region_sums, region.last + 1 - region.first),
            )
            parts += text[region.stop : end], region_texts[region_index]
            end = region.start
        new_texts.append(text[:end] + "".join(reversed(parts)))
        reencoded_chars.append(
            sum(map(len, region_texts[region_offset : region_offset + len(regions)]))
        )
        region_offset += len(regions)
    return batches.make_struct_array(
        text=pa.array(new_texts, pa.string()),
        tree=_trees_to_arrow(trees),
        n_edits=pa.array([n_edits for _, n_edits in plans], pa.int32()),
        reencoded_chars=pa.array(reencoded_chars, pa.int64()),
    )
