"""Near-duplicate groups by SimHash fingerprints searched with BK-trees.

Distinct fingerprints are dealt into shards that agree in some bits, a BK-tree
is built over each shard, and only tree edges within the radius are followed.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.session import new_output_dir

BITS = 64
SEED = 42
#: Fingerprints in one BK-tree; a shard with more is searched as several trees.
MAX_TREE = 20_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit majority of the hashes of all word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - width + 1].tolist(),
                                                                 (ends[width - 1:] - 1).tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Fingerprint of each text as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


class BKTree:
    """A BK-tree over distinct 64-bit values: children are keyed by their distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.root = self._grow(np.arange(len(values))) if len(values) else None

    def _grow(self, own: np.ndarray):
        parent, rest = own[0], own[1:]
        if not len(rest):
            return parent, (), ()
        # Chains of one child each end soon: a child's values all differ from the parent alike.
        apart = np.bitwise_count(self.values[rest] ^ self.values[parent])
        order = np.argsort(apart, kind="stable")
        keys, first = np.unique(apart[order], return_index=True)
        return parent, keys.astype(int), [self._grow(part) for part in np.split(rest[order], first[1:])]

    def near(self, queries: np.ndarray, radius: int):
        """Yield arrays (query index, value index) of pairs within the radius."""
        todo = [(self.root, np.arange(len(queries)))] if self.root else []
        while todo:
            (parent, keys, children), asked = todo.pop()
            apart = np.bitwise_count(queries[asked] ^ self.values[parent]).astype(int)
            hit = asked[apart <= radius]
            yield hit, np.full(len(hit), parent)
            for key, child in zip(keys, children):
                if len(follow := asked[np.abs(apart - key) <= radius]):
                    todo.append((child, follow))


def spanning_links(tree: np.ndarray, queries: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all values which chains of near pairs connect, one fewer than values at most.

    Pairs are taken between ``tree`` and ``queries`` (the same array: within it).
    """
    values, place = np.unique(np.concatenate([tree, queries]), return_inverse=True)
    tree_at, query_at = place[:len(tree)], place[len(tree):]
    parent = list(range(len(values)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for q, v in BKTree(tree).near(queries, radius):
        for x, y in zip(query_at[q].tolist(), tree_at[v].tolist()):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
    return [(int(values[x]), int(values[r])) for x in range(len(values)) if (r := root(x)) != x]


def near_links(values: DataFrame, radius: int, blocks: int, agree: int) -> DataFrame:
    """(a, b) links between distinct values ``value`` that connect everything within the radius.

    Two values that differ in at most ``radius`` bits agree in at least
    ``blocks - radius`` of the blocks, so each shard holds the values that agree
    in one choice of ``agree`` blocks.  A shard is cut into parts of at most
    about MAX_TREE values; each pair of parts is searched, one as the tree.
    """
    if agree > blocks - radius:
        raise ValueError("values within the radius may not agree in so many blocks")
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(blocks)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m
              for m in (sum(masks[k] for k in chosen) for chosen in combinations(range(blocks), agree))]
    shards = values.select("value", F.posexplode(F.array(*[
        F.col("value").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "shared"))
    keys = ["choice", "shared"]
    # The number of values in a part of a shard; more than one part is rare, and so the join is small.
    large = shards.groupBy(*keys).count().where(F.col("count") > MAX_TREE) \
        .select(*keys, F.ceil(F.col("count") / MAX_TREE).cast("int").alias("parts"))
    parts = shards.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .groupBy(*keys, "parts", F.expr("pmod(xxhash64(value), parts)").alias("part")) \
        .agg(F.collect_list("value").alias("tree"))
    within = parts.where((F.col("parts") > 1) | (F.size("tree") > 1)).select("tree", F.col("tree").alias("queries"))
    split = parts.where("parts > 1")
    across = split.join(split.select(*keys, F.col("part").alias("other"), F.col("tree").alias("queries")), keys) \
        .where("part < other").select("tree", "queries")

    def search(batches):
        for batch in batches:
            found = [link for tree, queries in zip(batch["tree"], batch["queries"])
                     for link in spanning_links(np.asarray(tree, np.int64).view(np.uint64),
                                                np.asarray(queries, np.int64).view(np.uint64), radius)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return within.union(across).mapInPandas(search, "a long, b long")


def _grouped(rows: DataFrame, shingle: int, radius: int, blocks: int, agree: int) -> DataFrame:
    """The columns of ``rows`` but for text, with value, component_id and root, the least fingerprint of the group."""
    spark = rows.sparkSession
    folder = new_output_dir(spark, "simhash")
    rows.withColumn("value", simhash("text", shingle)).drop("text").write.parquet(f"{folder}/fingerprints")
    hashed = spark.read.parquet(f"{folder}/fingerprints")
    values = hashed.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    values.write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    roots = connected_components(near_links(values, radius, blocks, agree), "simhash-links")
    linked = values.join(roots.withColumnRenamed("node", "value"), "value", "left") \
        .withColumn("root", F.coalesce("root", "value"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(linked.join(least, "root").select("value", "component_id", "root"), "value")


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                   radius: int = 4, blocks: int = 6, agree: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id that links reach, itself included.  All
    texts without words (null or empty too) share fingerprint 0.  Rows without
    a doc_id take part in links, and get null if no row of the group has an id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _grouped(rows, shingle, radius, blocks, agree).select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                      radius: int = 4, blocks: int = 6, agree: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest doc_id stays.

    Rows are told apart by id and text, so different texts with one id are judged
    each on its own, and of repeated rows one stays.  Rows without an id come last in their group.
    """
    key = F.concat_ws(":", F.md5(F.coalesce(F.col(text), F.lit(""))), F.col(doc_id))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), key.alias("_row"))
    first = _grouped(rows, shingle, radius, blocks, agree).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
    return docs.withColumn("_row", key).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
