"""Spark helpers that the text operators share: staged copies, key groups and components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.session import delete, work_dir


class Stage:
    """Written copies of intermediate tables in the session's shared checkpoint folder.

    A copy outlives lost executors. ``drop`` removes copies that this stage wrote itself and
    that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.paths = spark, work_dir(spark, name), {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[name] = path
        return out

    def drop(self, *names: str) -> None:
        for name in names:
            delete(self.spark, self.paths.pop(name))


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared folder, have Spark copy it to every executor and return its name for ``SparkFiles``."""
    path = f"{work_dir(spark, name)}.bin"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(content)
    stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of all rows of one key each, from batches sorted by ``key``.

    Holds the rows of one key and one batch; keys must have few rows.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key)
        cuts = [0, *(i + 1 for i in pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist()), len(batch)]
        for i, j in zip(cuts, cuts[1:]):
            part = pa.Table.from_batches([batch.slice(i, j - i)])
            if held and held[0].column(key)[0] != part.column(key)[0]:
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)


def placed(rows: DataFrame, group: list[str], order: list[str], stage: Stage, name: str) -> DataFrame:
    """``rows`` with ``place``, each row's number from 0 on in ``order`` within its ``group``, and the group's ``total``.

    The rows are dealt out by range, so that a group of any size is numbered by many tasks. Only the number of
    rows that each partition holds of each group is added up in order. Group columns must not be null.
    """
    keys = [*group, *order]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The ids count a partition's rows from a multiple of 2^33 on.
    rows = stage.keep(rows.withColumn("_row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    runs = rows.groupBy("_part", *group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy(*group)
    earlier = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_part",
        *group,
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(own).alias("total"),
    )
    out = rows.join(runs, ["_part", *group]).withColumn("place", F.col("_row") + F.col("_shift"))
    return out.drop("_row", "_part", "_shift")


def components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connected components: ``id`` and ``component_id``, the smallest id that it reaches.

    ``edges`` has columns ``a`` and ``b``. Ids without an edge to another are left out. Alternates
    two star contractions: each id hands its larger, then its smaller, neighbours to the smallest
    one. Neighbourhoods are only ever reduced to their minimum, so a hub of any degree
    is aggregated before the shuffle. The rounds needed grow with the logarithm of the longest path.
    """

    def starred(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        out = both.join(least, F.col("u") == F.col("w"))
        if larger:
            out = out.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            out = out.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                least.select(F.col("w").alias("a"), F.col("m").alias("b"))
            )
        return out.where(F.col("a") != F.col("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        row = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        return tuple(row)

    now = stage.keep(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "pairs-0",
    )
    seen, k = state(now), 0
    while True:
        k += 1
        following = stage.keep(starred(starred(now, True), False), f"pairs-{k}")
        stage.drop(f"pairs-{k - 1}")
        now, before, seen = following, seen, state(following)
        if seen == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
