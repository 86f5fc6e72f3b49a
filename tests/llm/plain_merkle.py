"""In-memory, pure-Python reference implementation of the Merkle manifest."""

import hashlib
from itertools import groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def compute_root_from_proof(node: str, proof: list) -> str:
    for left, right in proof:
        node = digest(*left, node, *right)
    return node


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root of ``nodes`` and each node's proof: its left and right siblings per level."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // subtree_size, fan_out)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, subtree_size = [
            digest(*group) for group in groups
        ], subtree_size * fan_out
    return nodes[0], proofs


def manifest(rows: list[tuple], fan_out: int = 8) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (row, language subroot, full inclusion proof) tuple for each row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf(*row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [tree([leaf(*row) for row in group], fan_out) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return root, [
        (row, subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def report(rows: list[tuple], get_received_text) -> list[tuple]:
    """Return the expected ``proof_report`` rows, verifying each proof against ``get_received_text(row)``."""
    root, entries = manifest(rows)
    report_rows = []
    for row, subroot, proof in entries:
        proof_hash = digest(
            *[sibling for left, right in proof for sibling in left + right]
        )
        computed_root = compute_root_from_proof(
            leaf(row[0], get_received_text(row), *row[2:]), proof
        )
        report_rows.append(
            (
                row[0],
                leaf(*row),
                subroot,
                root,
                proof_hash,
                computed_root,
                computed_root == root,
            )
        )
    return report_rows
