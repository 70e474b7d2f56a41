"""A Merkle tree over a dataset: one digest for all rows, and for each row a proof that it belongs to them.

Rows are leaves, ordered by id within their group. Every ``RUN`` consecutive nodes become one node of the level above,
until one is left, the group's subroot; the subroots form a last tree in the same way. The siblings that a row needs to
fold its leaf up to the root are its witness.

Blocks of ``RUN ** HEIGHT`` leaves are aligned with the tree, so each is appended to an own small tree in one task. An append
gives the rows of every run that it completes their siblings there; a block's root is appended to the next tree in turn.
Witnesses then grow from the top down: those of a block's root are handed to the rows below it. Only digests are
shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsheet.operators.ranges import checkpointed

RUN = 8  # nodes that become one node of the level above
HEIGHT = 4  # levels within a block
NODE = "tree string, at long, total long, node string"
WITNESS = "tree string, at long, siblings array<string>, subroot string"
PROOF = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(leaf: str, witness: list[str]) -> str:
    """The root that follows from a leaf and its witness: the siblings before and after it on each level."""
    for before, after in zip(witness[::2], witness[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


class OpenTree:
    """A tree that grows by appending nodes; ``witness[i]`` holds what is known so far of the siblings of node ``i``.

    ``levels[k]`` are the nodes of level ``k`` whose run isn't complete, each with the range of appended nodes below it.
    """

    def __init__(self) -> None:
        self.levels: list[list[tuple[str, int, int]]] = [[]]
        self.witness: list[list[str]] = []

    def append(self, node: str) -> None:
        at = len(self.witness)
        self.witness.append([])
        self.levels[0].append((node, at, at + 1))
        level = 0
        while len(self.levels[level]) == RUN:
            self._complete(level)
            level += 1

    def close(self, height: int = 0) -> str:
        """Complete the open runs up to ``height``, and further while several nodes remain; return the last node."""
        level = 0
        while level < height or len(self.levels[level]) > 1 or any(self.levels[level + 1:]):
            if self.levels[level]:
                self._complete(level)
            level += 1
        return self.levels[level][0][0]

    def _complete(self, level: int) -> None:
        run = self.levels[level]
        digests = [node for node, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            siblings = ["".join(digests[:k]), "".join(digests[k + 1:])]
            for i in range(first, end):
                self.witness[i] += siblings
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append((digest("".join(digests)), run[0][1], run[-1][2]))


def _grown(nodes: pd.DataFrame, height: int) -> tuple[str, OpenTree]:
    """The root and witnesses of a block. The only block of a tree ends at its last node, others at full height."""
    tree = OpenTree()
    for node in nodes["node"]:
        tree.append(node)
    return tree.close(height if nodes["total"].iloc[0] > RUN ** height else 0), tree


def _block_root(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    block = RUN ** height
    return nodes[["tree"]].head(1).assign(
        at=nodes["at"].iloc[0] // block, total=-(-nodes["total"].iloc[0] // block), node=_grown(nodes, height)[0])


def _siblings(nodes: pd.DataFrame, above: pd.DataFrame, height: int) -> list[list[str]]:
    """Witnesses of a block's nodes up to the root: siblings within the block, then those of the block itself."""
    _, tree = _grown(nodes, height)
    upper = list(above["siblings"].iloc[0])
    return [own + upper for own in tree.witness]


def _witnesses(nodes: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    return nodes[["tree", "at"]].assign(siblings=_siblings(nodes, above, height), subroot=above["subroot"].iloc[0])


def _proofs(leaves: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    leaves = leaves.sort_values("at")
    witnesses = _siblings(leaves, above, height)
    return leaves[["doc_id"]].assign(
        leaf=leaves["node"], subroot=above["subroot"].iloc[0], proof_sha256=[digest("".join(w)) for w in witnesses],
        folded_root=[fold(leaf, w) for leaf, w in zip(leaves["checked"], witnesses)])


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``<bytes>:<value>`` or ``-`` if null, so that no two rows share an input."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of each leaf in its tree from 0, and ``total``, the leaves of the tree.

    Rows are counted in slices of the order, and each slice starts after those before it, so that no task sorts a tree.
    """
    sliced = checkpointed(leaves.repartitionByRange("tree", "doc_id", "node").withColumn("slice", F.spark_partition_id()))
    sizes = sliced.groupBy("tree", "slice").agg(F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    starts = sizes.select("tree", "slice", F.sum("size").over(tree).alias("total"), (F.sum("size").over(
        tree.orderBy("slice")) - F.col("size")).alias("start"))
    nth = F.row_number().over(Window.partitionBy("tree", "slice").orderBy("doc_id", "node")) - 1
    return sliced.withColumn("nth", nth).join(starts, ["tree", "slice"]).withColumn("at", F.col("start") + F.col("nth")).drop(
        "slice", "nth", "start")


def _grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Append nodes to their trees, block by block, until each tree has one: the nodes of all passes, and the last ones."""
    passes = []
    while True:
        passes.append(nodes)
        nodes = checkpointed(nodes.groupBy("tree", _block(height)).applyInPandas(
            lambda block: _block_root(block, height), NODE))
        if not nodes.filter("total > 1").head(1):
            return passes, nodes


def _below(nodes: DataFrame, above: DataFrame, function: Callable, schema: str, height: int) -> DataFrame:
    """Hand the witness of each block's root to the nodes below it."""
    return nodes.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "at")).applyInPandas(
        lambda block, root: function(block, root, height), schema)


def _block(height: int) -> Column:
    return F.floor(F.col("at") / RUN ** height)


def merkle_manifest(docs: DataFrame, checked: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Prove for each row of ``docs`` that it belongs to the dataset.

    ``docs`` has the columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; others are ignored. Each language
    is one tree. ``checked`` gives the texts of a copy that is to be checked, by default those of ``docs``. A task
    handles ``RUN ** height`` rows at a time; results don't depend on that.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the language), ``root``, ``proof_sha256`` (of all siblings from the leaf
    to the root, in order), ``folded_root`` (from the checked text and these siblings) and ``verified``.

    A null field differs from an empty one; rows without a language form a tree of their own, and those without an id come
    first in theirs. Rows that share an id are ordered by their digests; equal rows get a proof each. An empty table gives
    no rows.
    """
    text = F.col("text")
    checked = text if checked is None else checked
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*others, text)
    # "" stands for no language and sorts before all others
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = checkpointed(docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("node"),
        F.when(checked.eqNullSafe(text), leaf).otherwise(leaf_digest(*others, checked)).alias("checked")))
    leaves = checkpointed(_numbered(leaves))
    passes, subroots = _grow(leaves, height)

    # one row per language
    subroots = checkpointed(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("at"),
        F.count("*").over(Window.partitionBy()).alias("total"), "node", F.col("tree").alias("language")))
    top, root = _grow(subroots, height)
    above = root.select("tree", "at", F.array().cast("array<string>").alias("siblings"), F.lit("").alias("subroot"))
    for nodes in reversed(top):
        above = _below(nodes, above, _witnesses, WITNESS, height)
    above = above.drop("tree", "subroot").join(subroots, "at").select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", F.col("node").alias("subroot"))
    for nodes in reversed(passes[1:]):
        above = _below(nodes, above, _witnesses, WITNESS, height)
    last = root.first()
    root = F.lit(last.node if last else None)
    return _below(leaves, above, _proofs, PROOF, height).select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))

