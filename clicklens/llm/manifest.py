"""Merkle manifest of a table: proofs that single rows are unchanged.

Rows are leaves.  Per group (such as a source), every 16 consecutive nodes get a parent until
one is left, the group's root; the group roots are joined in the same way into
one root.  The tree is built in aligned blocks of 4,096 nodes, one task each: a block
needs nothing but its own nodes, and its topmost node is a node of the next, much smaller
level of blocks.

Trees are persistent.  A row that has changed makes a new version of its block's tree
that copies only the nodes on the way from that row to the block's top and shares
all others; the version then goes on through the blocks above, of which each row carries
only the siblings on its own way.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import new_output_dir

#: Children of a node.
FAN = 16
#: Levels of nodes that one task builds above those of a block.
BLOCK_LEVELS = 3

_NODE = "tree string, position long, size long, node string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of values of any type: each as its length in bytes, a colon and its text, or a dash if missing."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def parents(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[k:k + FAN])) for k in range(0, len(nodes), FAN)]


def build_tree(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block and all levels above them; the last level is the block's top."""
    tree = [nodes]
    for _ in range(levels):
        tree.append(parents(tree[-1]))
    return tree


def siblings(tree: list[list[str]], leaf: int) -> list[tuple[int, str]]:
    """For each level, a node's place in its run and the other nodes of the run."""
    way = []
    for nodes in tree[:-1]:
        run = leaf - leaf % FAN
        way.append((leaf % FAN, "".join(nodes[run:leaf] + nodes[leaf + 1:run + FAN])))
        leaf //= FAN
    return way


def copy_path(tree: list[list[str]], leaf: int, changed: str) -> list[str]:
    """A version of the tree with one leaf changed: the nodes copied from leaf to top; all others are shared."""
    copied = [changed]
    for nodes in tree[:-1]:
        run = leaf - leaf % FAN
        copied.append(digest("".join([*nodes[run:leaf], copied[-1], *nodes[leaf + 1:run + FAN]])))
        leaf //= FAN
    return copied


def fold(node: str, places: list[int], proof: list[str]) -> str:
    """The root that follows from a node and the siblings on its way."""
    for place, others in zip(places, proof):
        cut = place * len(node)
        node = digest(others[:cut] + node + others[cut:])
    return node


def _height(size: int, levels: int) -> int:
    """Levels above the nodes of a tree within one block."""
    height = 0
    while size > 1 and height < levels:
        size, height = -(-size // FAN), height + 1
    return height


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Rows with their ``position`` from 0 in their tree and the tree's ``size``; no task holds a whole tree.

    Rows are sorted into ranges and written.  A row's position is its place in its range,
    moved by the rows that its tree has in earlier ranges.
    """
    place = F.monotonically_increasing_id()
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
        .withColumns({"range": F.shiftright(place, 33), "place": place.bitwiseAND(F.lit(2 ** 33 - 1))}) \
        .write.parquet(folder)
    written = rows.sparkSession.read.parquet(folder)
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    moves = written.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")) \
        .select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("move"),
                F.sum("n").over(whole).alias("size"))
    return written.join(moves, ["tree", "range"]).withColumn("position", F.col("place") + F.col("move")) \
        .drop("range", "place", "move")


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / FAN ** levels).alias("block")


def _tops(nodes: DataFrame, levels: int, folder: str) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, and so on to one top for each tree."""
    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        size = int(block["size"].iloc[0])
        node = build_tree(block["node"].tolist(), _height(size, levels))[-1][0]
        return pd.DataFrame([(key[0], key[1], -(-size // FAN ** levels), node)], columns=["tree", "position", "size", "node"])

    tops = [nodes]
    while len(tops) == 1 or (tops[-1].agg(F.max("size")).first()[0] or 0) > 1:
        path = f"{folder}/{len(tops)}"
        tops[-1].select("tree", "position", "size", "node").groupBy("tree", _block(levels)).applyInPandas(top, _NODE) \
            .write.parquet(path)
        tops.append(nodes.sparkSession.read.parquet(path))
    return tops


def _with_proofs(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Nodes with the way to the root, given the way from the top of each of their blocks.

    ``folded_root`` is the root of the version in which the node is ``changed``.
    """
    def extend(key: tuple, block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree = build_tree(block["node"].tolist(), _height(int(block["size"].iloc[0]), levels))
        places, proof, root = way["places"].iloc[0].tolist(), way["proof"].iloc[0].tolist(), way["root"].iloc[0]
        ways = [siblings(tree, leaf) for leaf in range(len(block))]
        block["places"] = [[place for place, _ in own] + places for own in ways]
        block["proof"] = [[others for _, others in own] + proof for own in ways]
        block["root"], block["subroot"] = root, way["subroot"].iloc[0]
        unchanged = fold(tree[-1][0], places, proof)
        block["folded_root"] = [fold(copy_path(tree, leaf, changed)[-1], places, proof) if changed else unchanged
                                for leaf, changed in enumerate(block["changed"])]
        return block[columns]

    fields = [f"id {nodes.schema['id'].dataType.simpleString()}", "tree string", "position long", "node string",
              "places array<int>", "proof array<string>", "subroot string", "root string", "folded_root string"]
    columns = [field.split()[0] for field in fields]
    return nodes.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", "position")).applyInPandas(extend, ", ".join(fields))


def _proofs(tops: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Proofs of the first of ``tops``, the nodes themselves, from those of the last."""
    for nodes in reversed(tops[1:-1]):
        above = _with_proofs(nodes.withColumns({"id": F.lit(0), "changed": F.lit(None).cast("string")}), above, levels)
    return _with_proofs(tops[0], above, levels)


def merkle_manifest(rows: DataFrame, columns: list[str], received: dict[str, Column] | None = None,
                    id_col: str = "doc_id", group_col: str = "source", levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of the table: its leaf, its proof, and whether the row as received still proves the root.

    ``leaf`` is the digest of the named ``columns``; ``received`` gives columns as they are
    now, where they may have changed.  ``proof`` holds for each level the row's siblings,
    ``places`` its own place among them; ``fold`` of a leaf and these is the ``root``.
    ``subroot`` is the root of the row's group.  ``folded_root`` follows from the received row and
    ``verified`` tells whether it equals the root.  A task builds ``levels`` levels of the tree.

    Leaves of a group stand by id, rows with the same id by their digest, and groups by name,
    rows without an id or group first.  A group of one row has its leaf as subroot.  Missing
    values differ from empty ones.  An empty table gives an empty manifest.
    """
    spark, folder = rows.sparkSession, new_output_dir(rows.sparkSession, "manifest")
    now = received or {}
    leaf, current = leaf_digest([F.col(c) for c in columns]), leaf_digest([now.get(c, F.col(c)) for c in columns])
    # Group names get a common first character, so a missing name differs from all and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows.select(F.col(id_col).alias("id"), tree.alias("tree"), leaf.alias("node"), current.alias("changed")) \
        .withColumn("changed", F.when(F.col("changed") != F.col("node"), F.col("changed"))) \
        .write.parquet(f"{folder}/leaves")
    leaves = _numbered(spark.read.parquet(f"{folder}/leaves"), ["id", "node"], f"{folder}/numbered")
    groups = _tops(leaves, levels, f"{folder}/groups")

    subroots = groups[-1].select(F.col("tree").alias("id"), F.lit("").alias("tree"), "node", F.lit(None).cast("string").alias("changed"))
    upper = _tops(_numbered(subroots, ["id"], f"{folder}/subroots"), levels, f"{folder}/root")
    none = F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("proof")
    root = upper[-1].select("tree", "position", *none, F.col("node").alias("root"), F.col("node").alias("subroot"))
    above = _proofs(upper, root, levels).select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("position"), "places",
                                                "proof", "root", F.col("node").alias("subroot"))
    return _proofs(groups, above, levels).select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "places", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
