"""Session helpers: a local session for tests and scripts, and work folders.

Jobs that write layers need a folder every executor can reach. On a cluster
that is the shared folder named by ``spark.checkpoint.dir``; the helpers read
it from the session and only fall back to a fresh local folder when the
session names none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and benchmarks run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("candela")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="candela-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


_scratch: list[str] = []


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for copies that only this session's results read; :func:`remove_scratch` removes it."""
    _scratch.append(work_dir(spark, name))
    return _scratch[-1]


def remove_scratch(spark: SparkSession) -> None:
    """Remove all intermediate copies that this process has made.

    Results that aren't written yet still read them, so call this once every result of interest is written.
    """
    while _scratch:
        delete(spark, _scratch.pop())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For a small intermediate that a plan uses several times: every use reads
    the written copy instead of recomputing it from the landed tables, and the
    copy survives the loss of executors (unlike a cache or a local checkpoint).
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library made itself (staging areas of a merge)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that doesn't exist yet, in the same file system."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, used to compare sources and targets."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath)).rstrip("/")


__all__ = [
    "local_session",
    "checkpoint_root",
    "materialize",
    "work_dir",
    "scratch_dir",
    "remove_scratch",
    "exists",
    "delete",
    "move",
    "qualify",
]
