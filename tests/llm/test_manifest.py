"""The Merkle manifest against one built whole in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clicklens.llm import manifest as m


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _proofs(nodes):
    """Root of the nodes, and the (before, after) siblings of each on its way."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, (i, k) in zip(ways, enumerate(at)):
            run = k - k % m.FAN
            way.append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + m.FAN])))
            at[i] = k // m.FAN
        nodes = [_digest("".join(nodes[k:k + m.FAN])) for k in range(0, len(nodes), m.FAN)]
    return (nodes or [None])[0], ways


def _expected(rows):
    """{id: (leaf, subroot, root, proof, verified)}; a row with an x in its text arrives changed."""
    leaf = {r: _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows}
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == name), key=lambda r: r[0]) for name in names]
    trees = [_proofs([leaf[r] for r in group]) for group in groups]
    root, above = _proofs([subroot for subroot, _ in trees])
    return {r[0]: (leaf[r], subroot, root, "".join(b + a for b, a in way + upper), "x" not in (r[2] or ""))
            for group, (subroot, ways), upper in zip(groups, trees, above) for r, way in zip(group, ways)}


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_a_tree_in_memory(spark, levels):
    """One level in each block makes many levels of blocks."""
    rows = [(7 * k - 50, source, text) for k, (source, text) in enumerate(
        [("big", f"text {k}" + "x" * (k % 5 == 0)) for k in range(300)] + [("one", "")] + [(None, None)] * 17
        + [("Ümlaut", "ä"), ("", "x")] + [(f"host{k}", "same") for k in range(20)])]
    table = spark.createDataFrame([(*r, "clash", "clash", 5) for r in rows],
                                  "doc_id long, source string, text string, tree string, node string, position int")
    found = m.merkle_manifest(table, ["doc_id", "source", "text"], levels=levels,
                              received={"text": F.replace("text", F.lit("x"), F.lit("y"))})
    rows_found = found.collect()
    assert len(rows_found) == len(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], "".join(r["proof"]), r["verified"])
            for r in rows_found} == _expected(rows)
    assert all((m.fold(r["leaf"], r["places"], r["proof"]) == r["root"]) for r in rows_found)


def test_versions_share_all_nodes_off_the_path():
    leaves = [_digest(str(k)) for k in range(40)]
    tree = m.build_tree(leaves, 2)
    copied = m.copy_path(tree, 17, "changed")
    rebuilt = m.build_tree([*leaves[:17], "changed", *leaves[18:]], 2)
    assert copied == ["changed", rebuilt[1][1], rebuilt[2][0]]
    assert rebuilt[1][0] == tree[1][0] and rebuilt[1][2] == tree[1][2]


def test_one_row_no_rows_and_repeated_ids(spark):
    table = spark.createDataFrame([(1, "s", "a")], "doc_id long, source string, text string")
    only = m.merkle_manifest(table, ["text"]).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] == _digest("1:a")
    assert only["proof"] == [] and only["verified"]
    assert m.merkle_manifest(table.where("false"), ["text"]).count() == 0
    repeated = table.union(table).union(table.select(F.lit(None), "source", F.lit("B" * 1_000_000)))
    found = m.merkle_manifest(repeated, ["text"]).collect()
    assert len(found) == 3 and all(r["verified"] for r in found)
