"""Merkle manifests for a corpus: a root hash that commits to every row, with a short inclusion proof for each.

Each group of documents (by default, each language) has a Merkle tree whose leaves are ordered by ``doc_id``.
The group roots, ordered by group, are the leaves of a top-level tree. A manifest is a directory that stores
every few levels of both as Parquet tables, plus a small JSON summary that is written last.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tallyframe.functions.columns import column, columns
from tallyframe.literals import create_literal_df
from tallyframe.llm import merkle
from tallyframe.llm.merkle import TreeShape
from tallyframe.llm.tasks import store
from tallyframe.operators.joins import join_tables
from tallyframe.operators.ranking import BEFORE, GROUP_SIZE, with_positions
from tallyframe.storage import join_path, read_text, require_paths_absent, write_text

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_TREE_SHAPE = TreeShape()

_SUMMARY_FILE = "manifest.json"
_DOCUMENTS, _GROUPS = "documents", "groups"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Levels are ordered from leaves to roots; ``root`` is None for an empty corpus."""

    root: str | None
    fields: Sequence[str]
    shape: TreeShape
    document_levels: Sequence[DataFrame]
    group_levels: Sequence[DataFrame]


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the digest of a row. Each value is encoded as ``<byte length>:<text>``, and null as a dash."""
    texts = [value.cast("string") for value in values]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return merkle.sha256_digest(*[coalesce(text, lit("-")) for text in length_prefixed])


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    shape: TreeShape = DEFAULT_TREE_SHAPE,
) -> Manifest:
    """Write a manifest of the ``fields`` of every row of ``docs`` to a new directory, ignoring other columns.

    Texts of any length are hashed in full, once, and never shuffled; null and the empty string hash
    differently. Null is a valid group and sorts first, as does a null id. Rows with the same id are ordered
    by digest, and each duplicate row gets its own leaf. Large groups are numbered in slices across many tasks.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, path)
    leaves = docs.select(
        column(group).alias("tree"),
        "doc_id",
        leaf_digest(columns(fields)).alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    numbered_leaves = _with_node_positions(
        store(leaves, "leaves"), ["doc_id", "digest", "copy"]
    ).drop("copy")
    document_levels = _write_tree_levels(
        numbered_leaves, join_path(path, _DOCUMENTS), shape
    )
    subroots = document_levels[-1].select(
        col("tree").alias("group"), lit(0).alias("tree"), "digest"
    )
    group_levels = _write_tree_levels(
        _with_node_positions(subroots, ["group"]), join_path(path, _GROUPS), shape
    )
    root = next((row.digest for row in group_levels[-1].take(1)), None)
    level_counts = {_DOCUMENTS: len(document_levels), _GROUPS: len(group_levels)}
    summary = {
        "root": root,
        "fields": list(fields),
        "shape": asdict(shape),
        "stored_levels": level_counts,
    }
    write_text(spark, join_path(path, _SUMMARY_FILE), json.dumps(summary))
    return Manifest(root, list(fields), shape, document_levels, group_levels)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a complete manifest written by :func:`write_manifest`."""
    summary = json.loads(read_text(spark, join_path(path, _SUMMARY_FILE)))
    shape = TreeShape(**summary["shape"])

    def read_levels(part: str) -> list[DataFrame]:
        level_indices = range(summary["stored_levels"][part])
        return [
            spark.read.parquet(_get_level_path(join_path(path, part), index, shape))
            for index in level_indices
        ]

    return Manifest(
        summary["root"],
        summary["fields"],
        shape,
        read_levels(_DOCUMENTS),
        read_levels(_GROUPS),
    )


def extract_proofs(
    manifest: Manifest, requests: DataFrame | None = None, on: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot`` and the inclusion ``proof`` for all or the requested leaves.

    ``requests`` is joined to the leaves by the key ``on``, which is ``doc_id`` or ``leaf``. Each request
    yields one row per matching leaf, with the full request in the struct ``request``; an unmatched or null
    key yields none. Only the subtrees on these leaves' paths are recomputed, and only the siblings are kept.
    """
    shape = manifest.shape
    levels = manifest.document_levels[:-1]
    target_leaves = levels[0].select(
        "tree", "position", "doc_id", col("digest").alias("leaf")
    )
    if requests is not None:
        keyed_requests = store(
            requests.select(on, struct("*").alias("request")), "requests"
        )
        target_leaves = store(
            join_tables(target_leaves, keyed_requests, [on]), "asked_leaves"
        )
        levels = merkle.filter_to_proof_subtrees(levels, target_leaves, shape)

    *lower_levels, root = manifest.group_levels
    root_with_proof = root.withColumns(
        {"subroot": col("digest"), "proof": array().cast(merkle.PROOF_TYPE)}
    )
    group_proofs = merkle.with_proofs(
        lower_levels[0], lower_levels, root_with_proof, shape
    )
    subroot_proofs = group_proofs.select(
        col("group").alias("tree"),
        lit(0).cast("bigint").alias("position"),
        col("digest").alias("subroot"),
        "proof",
    )
    return merkle.with_proofs(target_leaves, levels, subroot_proofs, shape).drop(
        "tree", "position"
    )


def find_changes(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Diff ``docs`` against the manifest, returning ``doc_id`` and ``change`` for each changed id.

    ``change`` is ``added``, ``removed`` or ``altered``. An id is altered if its rows or their duplicate
    counts differ. All null ids are treated as one id.
    """
    recorded_df = manifest.document_levels[0].select(
        "doc_id", "digest", lit(False).alias("is_present")
    )
    current_df = docs.select("doc_id", leaf_digest(columns(manifest.fields)), lit(True))
    current_count = count_if("is_present").alias("now")
    recorded_count = count_if(~col("is_present")).alias("before")
    digest_counts = (
        recorded_df.union(current_df)
        .groupBy("doc_id", "digest")
        .agg(current_count, recorded_count)
    )
    change = (
        when(F.sum("before") == 0, "added")
        .when(F.sum("now") == 0, "removed")
        .when(bool_or(col("now") != col("before")), "altered")
    )
    return (
        digest_counts.groupBy("doc_id")
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def find_corrupt_nodes(manifest: Manifest) -> DataFrame:
    """Return the stored nodes that are missing, extra, or inconsistent with the stored level below them.

    If there are none, all stored digests hash up to ``root``, so :func:`find_changes` is as trustworthy as
    the root itself. A node is identified by ``part`` (``documents`` or ``groups``), ``level``, ``tree`` and
    ``position``. A corrupt leaf is reported as its stored ancestor, and a group's leaf by its group, with a
    null position.
    """
    shape = manifest.shape
    document_levels = manifest.document_levels
    group_levels = manifest.group_levels
    subroots = group_levels[0].select(col("group").alias("tree"), "digest")
    root_rows = [] if manifest.root is None else [(0, 0, manifest.root)]
    root_df = create_literal_df(
        subroots.sparkSession, root_rows, "tree int, position bigint, digest string"
    )
    comparisons = [
        (
            part,
            index,
            levels[index],
            merkle.build_next_stored_level(levels[index - 1], shape),
        )
        for part, levels in ((_DOCUMENTS, document_levels), (_GROUPS, group_levels))
        for index in range(1, len(levels))
    ]
    comparisons += [
        (_GROUPS, 0, document_levels[-1], subroots),
        (_GROUPS, len(group_levels) - 1, group_levels[-1], root_df),
    ]
    mismatches = [
        _diff_nodes(actual, expected).withColumns(
            {"part": lit(part), "level": lit(index * shape.stride)}
        )
        for part, index, actual, expected in comparisons
    ]
    return (
        reduce(DataFrame.union, mismatches)
        .select("part", "level", "tree", "position")
        .distinct()
    )


def _diff_nodes(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the nodes whose row counts differ between the inputs, compared on the columns of ``expected``."""
    signed_df = actual.select(*expected.columns, lit(1).alias("sign")).union(
        expected.select("*", lit(-1))
    )
    mismatched_df = (
        signed_df.groupBy(*expected.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    position = (
        col("position") if "position" in expected.columns else lit(None).cast("bigint")
    )
    return mismatched_df.select(col("tree").cast("string"), position.alias("position"))


def _with_node_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered_nodes = with_positions(nodes, ["tree"], columns(order_by), lit(1))
    return numbered_nodes.withColumnsRenamed({BEFORE: "position", GROUP_SIZE: "width"})


def _write_tree_levels(
    leaves: DataFrame, directory: str, shape: TreeShape
) -> list[DataFrame]:
    """Write the leaves and at least one more level, continuing until every tree is reduced to its root."""

    def write_level(level: DataFrame, level_index: int) -> DataFrame:
        level.write.parquet(_get_level_path(directory, level_index, shape))
        return level.sparkSession.read.schema(level.schema).parquet(
            _get_level_path(directory, level_index, shape)
        )

    levels = [write_level(leaves, 0)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while len(levels) == 1 or shape.span ** (len(levels) - 1) < max_width:
        levels.append(
            write_level(merkle.build_next_stored_level(levels[-1], shape), len(levels))
        )
    return levels


def _get_level_path(directory: str, level_index: int, shape: TreeShape) -> str:
    return join_path(directory, f"level_{level_index * shape.stride}")
