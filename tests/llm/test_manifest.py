"""Tests for the manifest, compared with a reference implementation that stores every tree level."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, lower, when

from tallyframe.llm.manifest import (
    extract_proofs,
    find_changes,
    find_corrupt_nodes,
    read_manifest,
    write_manifest,
)
from tallyframe.llm.merkle import (
    TreeShape,
    filter_to_proof_subtrees,
    compute_root_from_proof,
)
from tallyframe.llm.queries import proof_report
from tallyframe.llm.tables import SCHEMAS
from tests.helpers import assert_rows_equal, simulate_executor_loss, get_physical_plan
from tests.llm import plain_merkle

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", None, "", 0),
    (-7, "é" * 600_000, "", "-", -1),
    *[(5, "Twice", "\U0001f600", "1:a", 5)] * 2,
    (5, "Other", "\U0001f600", None, 5),
    (6, "x", "\N{FULLWIDTH TILDE}", None, None),
]


def make_grouped_rows(*sizes):
    return [
        (1000 * size + 37 * i % 1000, f"Text {i}", f"of {size}", "web", i)
        for size in sizes
        for i in range(size)
    ]


@pytest.fixture
def documents(table, with_clashes):
    conflicting_columns = dict.fromkeys(
        ["tree", "digest", "leaf", "proof", "width", "copy", "group"], lit(1)
    )
    return lambda rows: with_clashes(
        table(SCHEMAS["documents"], rows).coalesce(3)
    ).withColumns(conflicting_columns)


@pytest.mark.parametrize(
    ("shape", "rows"),
    [
        (
            TreeShape(8, 3),
            make_grouped_rows(1, 2, 8, 9, 64, 65, 512, 513) + EDGE_CASE_ROWS,
        ),
        (TreeShape(2, 2), make_grouped_rows(1, 3, 4, 5, 16, 17)),
        (TreeShape(3, 1), make_grouped_rows(10) + make_grouped_rows(1) * 7),
        (TreeShape(8, 3), make_grouped_rows(1)),
    ],
)
def test_proofs_match_full_tree_reference(
    spark, documents, large_table_plans, tmp_path, shape, rows
):
    write_manifest(documents(rows), str(tmp_path / "manifest"), shape=shape)
    simulate_executor_loss(spark)
    manifest = read_manifest(spark, str(tmp_path / "manifest"))
    root, reference_proofs = plain_merkle.manifest(rows, shape.fan_out)
    assert manifest.root == root
    expected = [
        (row[0], plain_merkle.leaf(*row), subroot, proof)
        for row, subroot, proof in reference_proofs
    ]
    assert_rows_equal(extract_proofs(manifest), expected)


def test_stores_every_third_level_and_requested_proofs_verify(
    documents, table, tmp_path
):
    manifest = write_manifest(
        documents(make_grouped_rows(600, 3)), str(tmp_path / "manifest")
    )
    stored_levels = sorted(
        level_dir.name for level_dir in (tmp_path / "manifest" / "documents").iterdir()
    )
    assert stored_levels == ["level_0", "level_3", "level_6"]
    assert [level.count() for level in manifest.document_levels] == [603, 3, 2]

    requests = table(
        "doc_id bigint, proof string",
        [(600_037, "a"), (600_037, "b"), (1, "c"), (None, "d")],
    )
    proofs = extract_proofs(manifest, requests)
    computed_roots = proofs.select(
        "doc_id", "request.proof", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert_rows_equal(
        computed_roots, [(600_037, "a", manifest.root), (600_037, "b", manifest.root)]
    )
    assert "Python" not in get_physical_plan(
        proofs
    ) and "Arrow" not in get_physical_plan(proofs)


def test_proof_report_flags_only_altered_texts(documents, tmp_path):
    rows = make_grouped_rows(70, 9) + EDGE_CASE_ROWS
    received_text = when(col("n_chars") == 5, lower("text")).otherwise(col("text"))
    report = proof_report(
        documents(rows).withColumn("received_text", received_text),
        str(tmp_path / "manifest"),
    )
    expected = plain_merkle.report(
        rows, lambda row: row[1].lower() if row[4] == 5 else row[1]
    )
    assert_rows_equal(report, expected)
    assert sum(not row[-1] for row in expected) == 5


def test_detects_changes_by_doc_id(documents, tmp_path):
    unchanged, removed, edited, duplicated = make_grouped_rows(4)
    manifest = write_manifest(
        documents([unchanged, removed, edited, duplicated]), str(tmp_path / "manifest")
    )
    updated_df = documents(
        [unchanged, (*edited[:4], None), duplicated, duplicated, EDGE_CASE_ROWS[0]]
    )
    expected = [
        (removed[0], "removed"),
        (edited[0], "altered"),
        (duplicated[0], "altered"),
        (None, "added"),
    ]
    assert_rows_equal(find_changes(manifest, updated_df), expected)
    with pytest.raises(FileExistsError):
        write_manifest(updated_df, str(tmp_path / "manifest"))


def test_single_proof_selects_one_subtree_per_stored_level(spark, table):
    nodes = spark.range(64).select(
        lit(None).cast("string").alias("tree"), col("id").alias("position")
    )
    levels = [nodes.filter(col("position") < width) for width in (64, 16, 4)]
    subtrees = filter_to_proof_subtrees(
        levels, table("tree string, position bigint", [(None, 37)]), TreeShape(2, 2)
    )
    for subtree, start in zip(subtrees, (36, 8, 0), strict=True):
        assert_rows_equal(subtree, [(None, start + offset) for offset in range(4)])


def test_finds_corrupt_nodes_at_every_stored_level(documents, tmp_path):
    manifest = write_manifest(
        documents(make_grouped_rows(9, 2, 1)),
        str(tmp_path / "kept"),
        shape=TreeShape(2, 2),
    )
    assert_rows_equal(find_corrupt_nodes(manifest), [])

    def corrupt_digests(level, condition):
        return level.withColumn(
            "digest", when(expr(condition), "made up").otherwise(col("digest"))
        )

    (leaves, middle, subroots), (groups, root) = (
        manifest.document_levels,
        manifest.group_levels,
    )
    corrupted = replace(
        manifest,
        document_levels=[
            corrupt_digests(leaves, "position = 5"),
            middle.filter("tree != 'of 2'"),
            subroots,
        ],
        group_levels=[corrupt_digests(groups, "group = 'of 1'"), root],
    )
    document_nodes = [
        ("documents", *node)
        for node in [(2, "of 9", 1), (2, "of 2", 0), (4, "of 2", 0)]
    ]
    root_node = ("groups", 2, "0", 0)
    assert_rows_equal(
        find_corrupt_nodes(corrupted),
        [*document_nodes, ("groups", 0, "of 1", None), root_node],
    )
    assert_rows_equal(
        find_corrupt_nodes(replace(manifest, root="made up")), [root_node]
    )


def test_empty_manifest_has_no_root(spark, documents, tmp_path):
    assert_rows_equal(
        proof_report(documents([]), str(tmp_path / "manifest"), "text"), []
    )
    manifest = read_manifest(spark, str(tmp_path / "manifest"))
    assert manifest.root is None and find_corrupt_nodes(manifest).isEmpty()


@pytest.mark.parametrize("shape", [(1, 3), (8, 0), (8, 9)])
def test_rejects_invalid_tree_shapes(shape):
    with pytest.raises(ValueError, match="fan_out"):
        TreeShape(*shape)
