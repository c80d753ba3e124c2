"""Groups of near-copies: a set similarity join over word shingles.

Each text is the set of its five-word shingles. Two texts are linked when their sets share at
least three quarters of their union. Candidate pairs meet in lists: the texts with the same minwise token at one of
``PLACES`` places. All texts of a list are compared by their tokens, and those that these join into a cluster
are then compared exhaustively on their full sets.

Copies of equal sets are one text from the start, so a copied text of any count costs one row.
Long lists mostly hold edits of one text. These are first dealt into blocks, each with the most central texts of the
list, which links most of them at a fixed number of rows for each text. A list whose texts are all linked is then
finished. In the others every text meets each one that it is not linked with, block by block. That work grows with the number
of such pairs, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import Stage, components, key_groups
from candela.llm.words import distinct, mix, shingles, slices, word_hashes
from candela.sources.landed import landed_table

TOKENS = 64
# Of two linked texts' tokens, 48 are equal on average, and fewer than 27 in about one pair of a hundred million.
ALIKE = 27
# Linked texts have different tokens at all of these places in about one pair of 270 million.
PLACES = 14
FIRST_PLACES = 3
NODE = 400
CENTRES = 8
SIMILAR = 0.75

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its number of shingles, a 128-bit hash of their set, its minwise tokens."""
    for batch in slices(batches, "text"):
        sets, at = distinct(*shingles(*word_hashes(batch.column("text"))))
        sizes, full = np.diff(at), np.flatnonzero(np.diff(at))
        ends = at[:-1][full]
        tokens = np.zeros((len(batch), TOKENS), np.int32)
        set_a, set_b = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        if len(full):
            for k, seed in enumerate(_SEEDS):
                least = np.minimum.reduceat((sets ^ (sets >> np.uint64(29))) * seed, ends)
                tokens[full, k] = (least >> np.uint64(20)).astype(np.uint32).view(np.int32)
            set_a[full] = np.add.reduceat(mix(sets), ends).view(np.int64)
            set_b[full] = np.add.reduceat(mix(sets ^ np.uint64(0x5DEECE66D)), ends).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes.astype(np.int64)),
                pa.array(set_a),
                pa.array(set_b),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32)),
                    pa.array(tokens.reshape(-1)),
                ),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "tokens"],
        )


def _lists(texts: DataFrame, places: int) -> DataFrame:
    """Texts (``tokens``) by the token at each of their first ``places``."""
    tokens = F.posexplode(F.slice("tokens", 1, places)).alias("place", "token")
    return texts.select("doc_id", "linked", tokens).select(F.xxhash64("place", "token").alias("path"), "doc_id", "linked")


def _unfinished(rows: DataFrame) -> DataFrame:
    """Lists (``path``) with texts that are not ``linked`` yet, and their numbers of texts; lists of the same texts count once."""
    lists = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"),
        F.min("linked").alias("least"),
        F.max("linked").alias("most"),
    )
    lists = lists.where("least < most").groupBy("n", "members", "least")
    return lists.agg(F.min("path").alias("path")).select("path", "n", "least")


def _around_centres(rows: DataFrame) -> DataFrame:
    """Deal the texts of long lists into blocks, with up to ``CENTRES`` central texts of the list in each.

    Central are those that share most minwise tokens with the list's medians: a token that more than half of the texts have is
    the median at its place.
    """
    count = F.ceil(2 * F.col("n") / NODE)
    medians = F.array(*(F.percentile_approx(F.col("tokens")[k], 0.5, 100) for k in range(TOKENS)))
    shared = F.size(F.filter(F.zip_with("tokens", "middle", lambda a, b: a == b), lambda same: same))
    central = (
        rows.join(rows.groupBy("path").agg(medians.alias("middle")), "path")
        .groupBy("path", F.pmod(F.xxhash64("doc_id"), F.lit(CENTRES)))
        .agg(F.max(F.struct(shared.alias("shared"), "doc_id", "n")).alias("best"))
        .select("path", "best.*")
        .select("path", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("block"), "doc_id")
    )
    own = rows.select("path", F.pmod(F.xxhash64("path", "doc_id"), count).alias("block"), "doc_id")
    return own.unionByName(central).select(F.xxhash64("path", "block").alias("node"), "doc_id").distinct()


def _every_pair(rows: DataFrame) -> DataFrame:
    """Nodes of two blocks each, in which every two texts of a long list meet that are not linked yet.

    Lists with the same ``least`` text mostly hold the same texts, and are compared as one. The texts of the largest
    linked group don't meet each other again, only the rest.
    """
    rows = rows.select(F.col("least").alias("path"), "doc_id", "linked").distinct()
    groups = rows.groupBy("path", "linked").agg(F.count(F.lit(1)).alias("held"))
    groups = groups.groupBy("path").agg(F.max(F.struct("held", "linked")).alias("main"), F.sum("held").alias("n"))
    size = 5 * NODE // 2
    rest, main = F.ceil((F.col("n") - F.col("main.held")) / size), F.ceil(F.col("main.held") / size)
    apart, text = F.col("linked") != F.col("main.linked"), F.xxhash64("doc_id")
    rows = rows.join(groups, "path").select(
        "path",
        "doc_id",
        F.when(apart, F.pmod(text, rest)).otherwise(rest + F.pmod(text, main)).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(apart, rest + main).otherwise(rest) - 1)).alias("other"),
    )
    return rows.select(F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id")


def reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the number of the first row that it reaches."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], edge = i, np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
                root[edge] = i
    return root


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clusters of each node's texts that are joined by pairs with ``ALIKE`` equal tokens, named by their members.

    Clusters of texts that are all linked already are left out.
    """
    for node in key_groups(batches, "node"):
        ids, linked = node.column("doc_id").to_numpy(), node.column("linked").to_numpy()
        tokens = node.column("tokens").combine_chunks().flatten().to_numpy().reshape(len(ids), TOKENS)
        equal = np.zeros((len(ids), len(ids)), np.uint8)
        for k in range(TOKENS):
            equal += tokens[:, k, None] == tokens[None, :, k]
        root = reached(equal >= ALIKE)
        unfinished = np.zeros(len(ids), bool)
        unfinished[root[linked != linked[root]]] = True
        name = np.zeros(len(ids), np.uint64)
        np.add.at(name, root, mix(ids.astype(np.uint64)))
        kept = np.flatnonzero(unfinished[root])
        if len(kept):
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[root[kept]].view(np.int64)), pa.array(ids[kept])], ["node", "doc_id"]
            )


def compare_sets(sets: list[np.ndarray], similar: float = SIMILAR) -> np.ndarray:
    """For each of a few sets, the number of the first set that it reaches by links.

    Shared elements are counted for all pairs at once, a block of elements at a time.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float64)
    shared = np.zeros((n, n))
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), sizes.astype(np.int64))
    often = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(256, (1 << 21) // n)
    for lo in range(0, int(often.sum()), width):
        i, j = np.searchsorted(column, [lo, lo + width])
        block = np.zeros((n, min(width, int(often.sum()) - lo)), np.float32)
        block[row[i:j], column[i:j] - lo] = 1
        shared += block @ block.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = (shared >= similar * union) & (union > 0)
    return reached(linked)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each node's texts to the first text that they reach within it."""
    for node in key_groups(batches, "node"):
        if len(node) < 2:
            continue
        node = node.sort_by("doc_id").combine_chunks()
        ids, sets = node.column("doc_id").to_numpy(), []
        for batch in slices(iter(node.to_batches()), "text"):
            values, at = distinct(*shingles(*word_hashes(batch.column("text"))))
            sets += np.split(values, at[1:-1])
        root = compare_sets(sets)
        other = np.flatnonzero(root != np.arange(len(root)))
        if len(other):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[other]), pa.array(ids[root[other]])], ["a", "b"]
            )


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node")


def _compared(nodes: DataFrame, single: DataFrame, texts: DataFrame, stage: Stage, name: str) -> DataFrame:
    """Links between the texts that meet in ``nodes``."""
    # Tokens tell cheaply which texts may be near-copies. The same cluster mostly comes from many nodes, and counts once.
    members = _by_node(nodes.join(single, "doc_id").select("node", "doc_id", "linked", "tokens"))
    clusters = stage.keep(members.mapInArrow(_alike, "node long, doc_id long").distinct(), f"{name}-clusters")
    # Spark sends few ids to all texts instead of shuffling these.
    wanted = clusters.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
    held = texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select(F.explode("nodes").alias("node"), "doc_id", "text")
    return stage.keep(_by_node(held).mapInArrow(_links, "a long, b long"), f"{name}-links")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id`` bigint, ``text``) by links of near-copies.

    Returns per document ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that it reaches) and
    ``kept`` (whether that is its own). Null, empty and blank texts have no shingles and
    are linked with nothing. Texts of under five words are linked when their word sequences
    are equal. A repeated ``doc_id`` gives one row per input row. Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage.keep(
        texts.mapInArrow(
            _sketches,
            "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>",
        ),
        "sketches",
    )
    first = stage.keep(
        sketches.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id")),
        "first",
    )
    single = sketches.join(first, ["set_a", "set_b"]).where("doc_id = first_id")
    single = single.select("doc_id", "tokens", F.col("doc_id").alias("linked")).dropDuplicates(["doc_id"])
    single = stage.keep(single, "single")

    links = None
    rows = _lists(single, FIRST_PLACES)
    long = stage.keep(_unfinished(rows).where(F.col("n") > NODE), "long")
    if not long.isEmpty():
        rows = stage.keep(rows.drop("linked").join(long, "path").join(single, "doc_id"), "long-rows")
        links = _compared(_around_centres(rows), single, texts, stage, "first")
        groups = components(links, Stage(docs.sparkSession, "near-copy-groups"))
        single = single.drop("linked").join(groups, F.col("doc_id") == F.col("id"), "left")
        single = stage.keep(single.select("doc_id", "tokens", F.coalesce("component_id", "doc_id").alias("linked")), "linked")

    rows = _lists(single, PLACES)
    rows = stage.keep(rows.join(_unfinished(rows), "path"), "rows")
    nodes = rows.where(F.col("n") <= NODE).select(F.col("path").alias("node"), "doc_id")
    nodes = nodes.unionByName(_every_pair(rows.where(F.col("n") > NODE)))
    more = _compared(nodes, single, texts, stage, "further")
    groups = components(more if links is None else links.unionByName(more), stage)
    stage.drop(*(name for name in stage.paths if name not in ("sketches", "first") and not name.startswith("pairs")))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(first, ["set_a", "set_b"], "left")
        .join(groups, F.col("first_id") == F.col("id"), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "first_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document of the landed ``documents`` table."""
    return near_copies(landed_table(spark, root, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each near-copy group, the one with the smallest id; documents without an id stay."""
    copies = near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
