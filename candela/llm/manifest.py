"""Merkle manifest of a document table: a digest of every document, and one of all of them together.

Every document is a leaf. The leaves of a source, in the order of their ids, are hashed together in threes until
one digest of the source is left; the digests of all sources likewise give the root. With the siblings on its
way to the root, any copy of a document can be checked on its own.

A superblock is ``SPAN`` nodes in a row, which make a whole subtree. On the way up each superblock is reduced to
one node, and these nodes form superblocks again, until one is left. On the way down the nodes of a superblock
are cogrouped with the one row that holds the siblings outside it. The task that gets both finishes the
subtree, joins the siblings of each node and, for documents, folds the digest that is to be checked. So no task
sees more than a few superblocks, however many documents a source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import Stage, placed
from candela.sources.landed import landed_table

FAN = 3
HEIGHT = 7
SPAN = FAN**HEIGHT
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# A node knows its place in its tree, and the superblock one level further down that it stands for.
_NODE = "tree string, place long, total long, hash string, of string, block long, small boolean"
_OUTER = "tree string, block long, small boolean, subroot string, root string, before array<string>, after array<string>"
_FOUND = (
    "doc_id string, leaf string, subroot string, root string, before array<string>, after array<string>,"
    " folded_root string"
)


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of one document: of each field ``-`` if it is null, else its UTF-8 size, a colon and the value."""
    columns = [*(F.col(c).cast("string") for c in FIELDS[:-1]), F.col("text") if text is None else text]
    sized = (F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns)
    return F.sha2(F.concat(*sized), 256)


def subtree(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of a superblock, from its nodes up to its top.

    One that is a ``whole`` tree ends as soon as a single node is left. One of several in a tree is always ``HEIGHT``
    levels high, like those beside it.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (not whole and len(levels) <= HEIGHT):
        last = levels[-1]
        levels.append([digest(*last[i : i + FAN]) for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """Per level, the digests that are hashed before and after the one on the way up from ``place``."""
    before, after = [], []
    for nodes in levels[:-1]:
        run = place - place % FAN
        before.append("".join(nodes[run:place]))
        after.append("".join(nodes[place + 1 : run + FAN]))
        place //= FAN
    return before, after


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf digest and its siblings lead to."""
    for left, right in zip(before, after):
        node = digest(left, node, right)
    return node


def _superblocks(nodes: pd.DataFrame) -> Iterator[tuple[str, int, pd.DataFrame, list[list[str]]]]:
    """Tree, number, rows in order and levels of each superblock in one group."""
    nodes = nodes.assign(_block=nodes["place"] // SPAN).sort_values(["tree", "place"])
    for (tree, block), own in nodes.groupby(["tree", "_block"], sort=False):
        yield tree, int(block), own, subtree(own["hash"].tolist(), own["total"].iloc[0] <= SPAN)


def _reduce(nodes: pd.DataFrame) -> pd.DataFrame:
    made = []
    for tree, block, own, levels in _superblocks(nodes):
        total = -(-int(own["total"].iloc[0]) // SPAN)
        made.append((tree, block, total, levels[-1][0], tree, block, total == 1))
    return pd.DataFrame(made, columns=["tree", "place", "total", "hash", "of", "block", "small"])


def _ways(nodes: pd.DataFrame, outer: pd.DataFrame) -> Iterator[tuple]:
    """Each node with its siblings up to the root, and the outer row of its superblock."""
    above = {(r.tree, r.block): r for r in outer.itertuples(index=False)}
    for tree, block, own, levels in _superblocks(nodes):
        top = above[tree, block]
        for k, node in enumerate(own.itertuples(index=False)):
            before, after = siblings(levels, k)
            yield node, top, before + list(top.before), after + list(top.after)


def _hand_down(sources: bool):
    """Outer rows for the superblocks that the nodes stand for; ``sources``: the nodes are those of whole sources."""

    def run(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        made = [
            (node.of, node.block, node.small, node.hash if sources else top.subroot, top.root, before, after)
            for node, top, before, after in _ways(nodes, outer)
        ]
        return pd.DataFrame(made, columns=["tree", "block", "small", "subroot", "root", "before", "after"])

    return run


def _finish(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    made = [
        (node.doc_id, node.hash, top.subroot, top.root, before, after, fold(node.given, before, after))
        for node, top, before, after in _ways(leaves, outer)
    ]
    return pd.DataFrame(made, columns=["doc_id", "leaf", "subroot", "root", "before", "after", "folded_root"])


def document_manifest(docs: DataFrame, given: Column | None = None) -> DataFrame:
    """The manifest of ``docs`` (``doc_id`` bigint, ``source``, ``lang``, ``n_chars``, ``text``), a row per document.

    ``leaf``, ``subroot`` and ``root`` are the digests of the document, its source and the whole table. ``before`` and
    ``after`` hold, per level, the digests hashed on either side of the document's own. ``given``
    is the text to check, by default the document's own: ``folded_root`` is the root that it leads to, and
    ``verified`` whether that is the true one.

    Any column may be null; documents without a source come first, and those without an id come first in their
    source. Rows with equal ids are ordered by digest. An empty table has no rows. Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "manifest")
    leaves = docs.select(
        F.concat(F.col("source").isNotNull().cast("int").cast("string"), F.coalesce("source", F.lit(""))).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("hash"),
        leaf_digest(given).alias("given"),
    )
    leaves = placed(leaves, ["tree"], ["doc_id", "hash"], stage, "leaves")
    # Doc ids travel as text: pandas turns a column of numbers with nulls into floats.
    leaves = stage.keep(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), "placed")
    stage.drop("leaves")

    def top(nodes: DataFrame) -> tuple[int, int]:
        return tuple(nodes.agg(F.count(F.lit(1)), F.coalesce(F.max("total"), F.lit(0))).first())

    count, most = top(leaves)
    groups = count // SPAN + 1

    def unit(tree: str, block: Column, small: Column) -> Column:
        # Small trees share groups of about one superblock's size.
        return F.when(small, F.pmod(F.xxhash64(tree), F.lit(groups))).otherwise(F.xxhash64(F.lit(tree), tree, block))

    def by_superblock(nodes: DataFrame):
        return nodes.groupBy(unit("tree", F.floor(F.col("place") / SPAN), F.col("total") <= SPAN))

    def with_outer(nodes: DataFrame, outer: DataFrame):
        return by_superblock(nodes).cogroup(outer.groupBy(unit("tree", F.col("block"), F.col("small"))))

    levels = [leaves]

    def climb(most: int) -> None:
        while most > 1:
            levels.append(stage.keep(by_superblock(levels[-1]).applyInPandas(_reduce, _NODE), f"nodes-{len(levels)}"))
            most = top(levels[-1])[1]

    climb(most)
    sources = levels[-1].select(
        F.lit("").alias("root"), "hash", F.col("tree").alias("of"), F.lit(0).cast("long").alias("block"), F.lit(True).alias("small")
    )
    sources = placed(sources, ["root"], ["of"], stage, "sources").withColumnRenamed("root", "tree")
    levels.append(stage.keep(sources, f"nodes-{len(levels)}"))
    at = len(levels) - 1
    climb(top(levels[-1])[1])

    none = F.array().cast("array<string>")
    outer = levels[-1].select(
        F.col("of").alias("tree"),
        "block",
        "small",
        (F.col("hash") if at == len(levels) - 1 else F.lit(None).cast("string")).alias("subroot"),
        F.col("hash").alias("root"),
        none.alias("before"),
        none.alias("after"),
    )
    for k in range(len(levels) - 2, 0, -1):
        outer = stage.keep(with_outer(levels[k], outer).applyInPandas(_hand_down(k == at), _OUTER), f"outer-{k}")
    out = with_outer(leaves, outer).applyInPandas(_finish, _FOUND)
    return out.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "verified": F.col("folded_root") == F.col("root")}
    )


def tampered_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the landed ``documents``, checked against copies of which about half have lost their line feeds."""
    halved = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    given = F.when(halved, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proof = F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), "")
    return document_manifest(landed_table(spark, root, "documents"), given).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", "verified"
    )
