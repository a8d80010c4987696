"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Rows are the leaves of one tree for each group; they ascend by id. While a level has several nodes, every two
consecutive ones become their parent (a last one without a partner becomes one alone). The groups' subroots, ordered
by group, become the root in the same way. A row's proof holds the siblings on its way to the root: whoever has the
root can check one row with them and needs no other row.

Method: time-forward processing. Every node has a label, the last leaf below it and its level, so that children come
before parents. A priority queue ordered by label delivers the children's digests to their parent. Then a reversed
sweep delivers to each child the part of its proof that lies above it. In one task the queue holds one block of
leaves; between blocks, Spark's shuffle takes its place: the digest of a block is a leaf of the next table, and its proof
comes back by the same way. So no task holds more than a block, whatever the size of a group.

Rows and values: a NULL group comes first and NULL ids come first in their group. Rows that repeat an id are leaves of
their own, ordered by their digests. An empty table has no leaves and gives an empty result. Columns that the input
has besides those named are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.storage import materialise

#: A block has at most 2 to this power leaves.
BLOCK_BITS = 12
#: Where a sibling stands in a proof, as seen from the node; a node without one is hashed alone.
LEFT, RIGHT, ALONE = "l", "r", "-"


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values: each ``-`` if NULL, else its length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def climb(leaves: list[str], height: int) -> list[tuple[int, int, list[str], str]]:
    """The nodes up to ``height`` above some consecutive leaves, children first: last leaf, level, children, digest."""
    queue = [(i, 0, i, leaf) for i, leaf in enumerate(leaves)]  # messages: last leaf and level of the receiver, sender
    heapify(queue)
    nodes = []
    while queue:
        last, level = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (last, level):
            received.append(heappop(queue)[3])
        node = digest(received) if level else received[0]
        nodes.append((last, level, received, node))
        if level < height:
            heappush(queue, (last | 1 << level, level + 1, last, node))
    return nodes


def descend(nodes: list[tuple[int, int, list[str], str]], siblings: str, sides: str) -> list[tuple[str, str]]:
    """Each leaf's proof as siblings and their sides, given the proof of the topmost of the nodes that ``climb`` returned."""
    queue = [(-nodes[-1][0], -nodes[-1][1], siblings, sides)]
    proofs = []
    for last, level, children, _ in reversed(nodes):
        _, _, siblings, sides = heappop(queue)
        if level == 0:
            proofs.append((siblings, sides))
            continue
        left = last ^ 1 << level - 1
        if len(children) == 1:
            heappush(queue, (-left, 1 - level, siblings, ALONE + sides))
        else:
            heappush(queue, (-left, 1 - level, children[1] + siblings, RIGHT + sides))
            heappush(queue, (-last, 1 - level, children[0] + siblings, LEFT + sides))
    return proofs[::-1]


def fold(leaf: str, siblings: str, sides: str) -> str:
    """The root that follows from a leaf and its proof."""
    at = 0
    for side in sides:
        sibling = "" if side == ALONE else siblings[at:at + 64]
        at += len(sibling)
        leaf = digest((sibling, leaf) if side == LEFT else (leaf, sibling))
    return leaf


@F.pandas_udf(T.StringType())
def folded_root(leaf: pd.Series, siblings: pd.Series, sides: pd.Series) -> pd.Series:
    return pd.Series([fold(*proof) for proof in zip(leaf, siblings, sides)], dtype=object)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position``, from 0 within each ``tree`` by ``order``, and the tree's ``size``. Large trees span many tasks."""
    rows = (rows.withColumn("_row", F.monotonically_increasing_id())  # spreads equal rows
            .transform(lambda df: df.repartitionByRange("tree", *order, "_row").sortWithinPartitions("tree", *order, "_row"))
            .select(*rows.columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    rows = materialise(rows, "manifest-leaves")
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "tree", "_part", (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"))
    return (rows.join(parts, ["tree", "_part"]).withColumn("position", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_shift"))


def _height(size: int) -> int:
    """Levels within a block of a tree with ``size`` leaves."""
    return min(BLOCK_BITS, (size - 1).bit_length())


def _block_roots(block: pd.DataFrame) -> pd.DataFrame:
    block, size = block.sort_values("position"), int(block["size"].iloc[0])
    top = climb(block["digest"].tolist(), _height(size))[-1][3]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "size": [-(-size >> BLOCK_BITS)],
                         "position": [int(block["block"].iloc[0])], "digest": [top]})


def _block_proofs(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    nodes = climb(block["digest"].tolist(), _height(int(block["size"].iloc[0])))
    proofs = descend(nodes, above["siblings"].iloc[0], above["sides"].iloc[0])
    return block.drop(columns=["block", "size"]).assign(siblings=[p[0] for p in proofs], sides=[p[1] for p in proofs])


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` (tree, size, position, digest), the table of their blocks' digests, and so on up to one for each tree."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while not levels[1:] or most > 1:
        nodes = levels[-1].select("tree", "size", "position", "digest", F.expr(f"position >> {BLOCK_BITS}").alias("block"))
        levels.append(materialise(nodes.groupBy("tree", "block").applyInPandas(
            _block_roots, "tree long, size long, position long, digest string"), "manifest-blocks"))
        most = -(-most >> BLOCK_BITS)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs, given ``above``: the proof (siblings, sides) of each tree's topmost node."""
    above = above.withColumn("position", F.lit(0).cast("long"))
    for nodes in levels[-2::-1]:
        blocks = nodes.withColumn("block", F.expr(f"position >> {BLOCK_BITS}"))
        kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "size"]
        above = (blocks.groupBy("tree", "block").cogroup(above.select("tree", F.col("position").alias("block"), "siblings", "sides")
                                                         .groupBy("tree", "block"))
                 .applyInPandas(_block_proofs, ", ".join([*kept, "siblings string", "sides string"])))
    return above


def dataset_manifest(rows: DataFrame, *, id_col: str, group_col: str, digest_col: str, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``, whose digests ``digest_col`` holds: ``id``, ``leaf``, its group's ``subroot``, the
    ``root``, its proof as ``siblings`` (64 hex digits each, from the leaf up) and ``sides`` (a character for each
    level), and the columns of ``carry``, by name."""
    group = F.col(group_col)
    rows = rows.select(F.col(id_col).alias("id"), F.struct(group.isNotNull().alias("named"), F.coalesce(group, F.lit("")).alias("name"))
                       .alias("group"), F.col(digest_col).alias("digest"), *[c.alias(f"carried_{n}") for n, c in (carry or {}).items()])
    leaves = _numbered(rows.withColumnRenamed("group", "tree"), ["id", "digest"])

    # Groups get numbers in their order; these are the positions of their subroots in the topmost tree.
    groups = _numbered(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("group")), ["group"])
    groups = materialise(groups.select("group", F.col("position").alias("number"), F.col("size").alias("groups")), "manifest-groups")
    leaves = materialise(leaves.join(groups.select(F.col("group").alias("tree"), "number"), "tree").drop("tree")
                         .withColumnRenamed("number", "tree"), "manifest-leaves")
    levels = _levels(leaves)

    subroots = levels[-1].join(groups, F.col("tree") == F.col("number"))
    top = _levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("groups").alias("size"),
                                  F.col("number").alias("position"), "digest"))
    start = top[-1].select("tree", F.lit("").alias("siblings"), F.lit("").alias("sides"))
    above = _proofs(top, start).join(top[-1].select("tree", F.col("digest").alias("root")), "tree")
    above = materialise(above.select(F.col("position").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings", "sides"),
                        "manifest-subroots")
    found = _proofs(levels, above.select("tree", "siblings", "sides"))
    return found.join(above.select("tree", "subroot", "root"), "tree").select(
        "id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "sides",
        *[F.col(f"carried_{n}").alias(n) for n in carry or {}])
