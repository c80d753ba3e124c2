"""Near-equal embeddings: an inverted file with product-quantised residuals and exact rerank.

Coarse centres cut the space into lists. A vector is stored in the list of its nearest centre, as the
codes of its residual in several subspaces, with the distance between it and what the codes
say. Two unit vectors of cosine c lie sqrt(2 - 2c) apart. That bounds which lists can hold a
partner, and which coded distances (looked up in a table for each query) one can have, so
that neither step loses a pair; what is left is compared exactly in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import Stage, components
from candela.sources.landed import landed_table

COSINE = 0.98
SAMPLE = 20_000
PARTS = 8
CODES = 64
CELL = 2000
SLACK = 1e-4


def _centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centres; fewer if there are fewer vectors."""
    random = np.random.default_rng(5)
    centres = x[random.permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        near = _nearest(x, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1)[None] - 2 * x @ centres.T, 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(x, centres).argmin(1)


@dataclass
class VectorIndex:
    """Coarse centres, and for each part of the dimensions the residuals that its codes mean."""

    centres: np.ndarray
    books: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        centres = _centres(sample, lists)
        residual = sample - centres[_nearest(sample, centres)]
        parts = [p for p in np.array_split(np.arange(sample.shape[1]), PARTS) if len(p)]
        return cls(centres, [_centres(residual[:, p], CODES) for p in parts], parts)

    def store(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        place = _nearest(x, self.centres)
        rest = x - self.centres[place]
        codes = np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)], 1)
        coded = np.zeros_like(rest)
        for k, (p, b) in enumerate(zip(self.parts, self.books)):
            coded[:, p] = b[codes[:, k]]
        return place, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(1))

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Which lists may hold a vector within ``reach``: those whose border is not farther away."""
        squares = _squares(x, self.centres)
        own = squares.argmin(1)
        apart = np.sqrt(_squares(self.centres, self.centres))[own]
        return squares - squares.min(1)[:, None] <= 2 * apart * (reach + SLACK) + SLACK

    def coded_distances(self, x: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to each stored vector as coded, by table lookup."""
        rest = x - self.centres[place]
        total = np.zeros((len(x), len(codes)))
        for k, (p, b) in enumerate(zip(self.parts, self.books)):
            total += _squares(rest[:, p], b)[:, codes[:, k]]
        return np.sqrt(total)


def _unit(column: pa.Array, width: int) -> np.ndarray:
    at, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(at)
    x = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    x[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values[at[0] : at[-1]]
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` things, the smallest number that it reaches over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``. Returns per vector ``vec_id``,
    ``n_links`` (others linked directly), ``component_id`` (the smallest id that it reaches) and
    ``kept``. Vectors that are null, empty or zero, hold null, NaN or infinite components, or
    have no label are linked with nothing, and neither are vectors of different length. The index is
    fitted to at most ``SAMPLE`` vectors and holds all of them.
    """
    stage = Stage(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"), "label")
    sound = F.col("label").isNotNull() & F.expr(
        "embedding is not null and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))"
        " and exists(embedding, v -> v != 0)"
    )
    rows = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    kinds = stage.keep(
        rows.where("embedding is not null")
        .groupBy("label", "embedding")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")),
        "kinds",
    )
    total, width = kinds.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = kinds.orderBy(F.xxhash64("first_id")).limit(SAMPLE).select("embedding").toArrow().combine_chunks()
    sample = _unit(sample.column("embedding").combine_chunks(), width)
    index = VectorIndex.fit(sample, int(np.clip(total // 500, 1, 1024)))
    reach = float(np.sqrt(2 - 2 * cosine))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(batch.column("embedding"), width)
            place, codes, error = index.store(x)
            row, probe = np.nonzero(index.probes(x, reach))
            at = np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("label", "size", "first_id", "copies")),
                    pa.array([v.tobytes() for v in x]),
                    pa.array(place.astype(np.int32)),
                    pa.array([c.tobytes() for c in codes]),
                    pa.array(error),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(probe.astype(np.int32))),
                ],
                ["label", "size", "first_id", "copies", "x", "list", "codes", "error", "probes"],
            )

    label_type = dict(kinds.dtypes)["label"]
    placed = stage.keep(
        kinds.select("label", F.size("embedding").alias("size"), "first_id", "copies", "embedding").mapInArrow(
            assign,
            f"label {label_type}, size int, first_id long, copies long, x binary, list int, codes binary,"
            " error double, probes array<int>",
        ),
        "placed",
    )
    sizes = stage.keep(
        placed.groupBy("label", "size", "list").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("cells")), "sizes"
    )
    cell = F.xxhash64("label", "size", "list", "part").alias("cell")
    stored = placed.join(sizes, ["label", "size", "list"]).withColumn(
        "part", F.pmod(F.xxhash64("first_id"), F.col("cells")).cast("int")
    )
    asked = (
        placed.drop("list", "codes", "error")
        .withColumn("list", F.explode("probes"))
        .join(sizes, ["label", "size", "list"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    )
    both = stored.select(cell, F.lit(0).alias("side"), "list", "first_id", "copies", "x", "codes", "error").unionByName(
        asked.select(cell, F.lit(1).alias("side"), "list", "first_id", "copies", "x"), allowMissingColumns=True
    )

    def matrix(batch: pa.RecordBatch | pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch), -1)

    def link(stored: pa.Table, asked: pa.RecordBatch) -> pa.RecordBatch:
        x, y = matrix(asked, "x", np.float64), matrix(stored, "x", np.float64)
        coded = index.coded_distances(x, stored.column("list")[0].as_py(), matrix(stored, "codes", np.uint8))
        q, s = np.nonzero(coded <= reach + stored.column("error").to_numpy() + SLACK)
        keep = [
            (x[q[i : i + 100_000]] * y[s[i : i + 100_000]]).sum(1) >= cosine for i in range(0, len(q), 100_000)
        ]
        keep = np.concatenate([np.zeros(0, bool), *keep])
        ids, others = asked.column("first_id").to_numpy(), stored.column("first_id").to_numpy()
        keep &= ids[q] != others[s]
        q, s = q[keep], s[keep]
        links = np.bincount(q, stored.column("copies").to_numpy()[s], len(ids)).astype(np.int64)
        every, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
        least = every[smallest_reached(len(every), place[q], place[len(ids) + s])]
        met = np.unique(place[np.concatenate([q, len(ids) + s])])
        met = met[least[met] != every[met]]
        hit = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([ids[hit], every[met]])),
                pa.array(np.concatenate([links[hit], np.zeros(len(met), np.int64)])),
                pa.array(np.concatenate([ids[hit], least[met]])),
            ],
            ["a", "links", "b"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys, side = batch.column("cell").to_numpy(), batch.column("side").to_numpy()
            change = np.flatnonzero((keys[1:] != keys[:-1]) | (side[1:] != side[:-1])) + 1
            for i, j in zip([0, *change], [*change, len(batch)]):
                part = batch.slice(i, j - i)
                if side[i] == 0:
                    if held and held[0].column("cell")[0].as_py() != keys[i]:
                        held = []
                    held.append(part)
                else:
                    for k in range(0, len(part), CELL):
                        yield link(pa.Table.from_batches(held), part.slice(k, CELL))

    found = stage.keep(
        both.repartition("cell").sortWithinPartitions("cell", "side").mapInArrow(search, "a long, links long, b long"),
        "found",
    )
    groups = components(found.where("a != b").select("a", "b"), stage)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    kinds = stage.keep(
        kinds.join(links, F.col("first_id") == F.col("id"), "left").drop("id")
        .join(groups, F.col("first_id") == F.col("id"), "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        ),
        "linked",
    )
    return (
        rows.join(kinds, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-equal groups of all landed embeddings."""
    return near_vectors(landed_table(spark, root, "embeddings"))
