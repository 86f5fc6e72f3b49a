"""Merkle forests that store only every few levels, implemented with built-in Spark SQL functions.

A level is a table of nodes: ``tree``, ``position`` (0-based), ``width`` (the tree's node count on that level)
and ``digest``. Nodes that share an ancestor on the next stored level form an aligned subtree, which fits in
one row. Intermediate levels are recomputed within that row on demand.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# The left and right sibling digests at each level of the path from leaf to root.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"

MAX_SUBTREE_NODES = 2**16

_SUBTREE_COL = "_subtree"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: each parent has up to ``fan_out`` children, and every ``stride``-th level is stored."""

    fan_out: int = 8
    stride: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.stride < 1 or self.span > MAX_SUBTREE_NODES:
            raise ValueError(
                f"{self} needs fan_out >= 2 and 2 <= fan_out ** stride <= {MAX_SUBTREE_NODES}"
            )

    @property
    def span(self) -> int:
        """The number of stored nodes under one node of the next stored level."""
        return self.fan_out**self.stride


def sha256_digest(*parts: Column) -> Column:
    """Return the lower-case hex SHA-256 of the concatenated string and string array columns."""
    return sha2(concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and the siblings in ``proof``, without access to the tree."""
    return aggregate(
        proof, leaf, lambda node, step: sha256_digest(step["left"], node, step["right"])
    )


def flatten_proof(proof: Column) -> Column:
    """Return all digests of a proof, level by level and from left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


def build_next_stored_level(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the level ``stride`` above ``level``. A tree already reduced to its root keeps that root."""
    return _build_subtrees(level, shape).select(
        f"{_SUBTREE_COL}.*",
        (_integer_divide(col("width") - 1, shape.span) + 1).alias("width"),
        col(_level_column_name(shape.stride))[0].alias("digest"),
    )


def with_proofs(
    targets: DataFrame,
    levels: Sequence[DataFrame],
    ancestors: DataFrame,
    shape: TreeShape,
) -> DataFrame:
    """Add ``subroot`` and ``proof`` to ``targets``, whose rows identify leaves by ``tree`` and ``position``.

    ``levels`` are the stored levels below the roots, leaves first. ``ancestors`` holds the roots, each with
    its own digest as ``subroot`` and the remaining ``proof`` above it. Proofs are propagated down once per
    subtree and completed after the last join, so per-leaf proofs are never shuffled.
    """
    for level, nodes in reversed(
        list(zip(levels, [targets, *levels[1:]], strict=True))
    ):
        parents = ancestors.select(
            struct("tree", "position").alias(_SUBTREE_COL), "subroot", "proof"
        )
        subtrees = (
            _build_subtrees(level, shape)
            .withColumnRenamed("width", "_width")
            .join(parents, _SUBTREE_COL)
        )
        # Recomputed levels make the rows larger than Spark estimates, so they must not be broadcast.
        joined = nodes.withColumn(_SUBTREE_COL, _subtree_key(shape)).join(
            subtrees.hint("merge"), _SUBTREE_COL
        )
        ancestors = joined.withColumn("proof", concat(_steps(shape), "proof")).drop(
            _SUBTREE_COL, "_width", *map(_level_column_name, range(shape.stride + 1))
        )
    return ancestors


def filter_to_proof_subtrees(
    levels: Sequence[DataFrame], targets: DataFrame, shape: TreeShape
) -> list[DataFrame]:
    """Filter each stored level, leaves first, to the subtrees on the proof paths of the target leaves."""
    filtered_levels = []
    for level in levels:
        keys = targets.select(_subtree_key(shape).alias(_SUBTREE_COL)).distinct()
        filtered_levels.append(
            level.join(keys, _subtree_key(shape) == col(_SUBTREE_COL), "left_semi")
        )
        targets = keys.select(f"{_SUBTREE_COL}.*")
    return filtered_levels


def _build_subtrees(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per aligned subtree, with an array of digests for each of its levels."""
    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    subtrees = level.groupBy(_subtree_key(shape).alias(_SUBTREE_COL)).agg(
        F.max("width").alias("width"), ordered_digests.alias(_level_column_name(0))
    )
    for height in range(shape.stride):
        nodes = col(_level_column_name(height))
        parents = when(
            col("width") > shape.fan_out**height,
            _hash_parent_nodes(nodes, shape.fan_out),
        )
        subtrees = subtrees.withColumn(
            _level_column_name(height + 1), parents.otherwise(nodes)
        )
    return subtrees


def _hash_parent_nodes(nodes: Column, fan_out: int) -> Column:
    starts = sequence(lit(1), size(nodes), lit(fan_out))
    return transform(
        starts, lambda start: sha256_digest(F.slice(nodes, start, fan_out))
    )


def _steps(shape: TreeShape) -> Column:
    """Return the proof steps that lie within a node's subtree."""
    steps, levels_below_root = [], lit(0)
    for height in range(shape.stride):
        nodes = col(_level_column_name(height))
        index = _integer_divide(
            col("position") % shape.span, shape.fan_out**height
        ).cast("int")
        num_left = index % shape.fan_out
        left = F.slice(nodes, index - num_left + 1, num_left)
        right = F.slice(nodes, index + 2, shape.fan_out - num_left - 1)
        steps.append(struct(left.alias("left"), right.alias("right")))
        levels_below_root += (col("_width") > shape.fan_out**height).cast("int")
    return F.slice(array(*steps), 1, levels_below_root)


def _subtree_key(shape: TreeShape) -> Column:
    """Return the key of the ancestor on the next stored level. A struct keeps joins on ``tree`` null-safe."""
    return struct(
        "tree", _integer_divide(col("position"), shape.span).alias("position")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _level_column_name(height: int) -> str:
    return f"_level_{height}"
