"""Session settings the jobs rely on: the shared checkpoint folder, fresh output
folders under it, and the partition count used to co-locate graph tables."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder Spark checkpoints to, as named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, so on a cluster it must be a shared,
    reliable file system.  The setting is read from the session; it is never
    invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative ranking cuts its lineage with "
        "checkpoints, so point it at a shared folder (for example on HDFS or S3)")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint folder, for jobs that
    must write files and have not been given an output path."""
    return f"{checkpoint_dir(spark).rstrip('/')}/linkrank-{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


def delete_checkpoint(frame: DataFrame) -> None:
    """Delete the files behind a frame that ``checkpoint()`` returned, once nothing
    will read it any more."""
    sc = frame.sparkSession.sparkContext
    file = frame._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        path = sc._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


class RoundStore:
    """Stores the table of each round of an iterative job and deletes the one before.

    Unlike a checkpoint, a stored table brings its real size.  Spark estimates a
    checkpoint's from the plan behind it, and over many rounds that join a table with
    itself the estimates outgrow any number that can still be handled quickly.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._folder, self._round = spark, fresh_output_dir(spark, name), 0

    def store(self, frame: DataFrame) -> DataFrame:
        """Write this round's table and return it as it can be read from now on."""
        self._round += 1
        frame.write.parquet(f"{self._folder}/{self._round}")
        if self._round > 1:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._round - 1}")
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(frame.schema).parquet(f"{self._folder}/{self._round}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop-compatible) file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count used for every table that joins on a vertex id, so that
    cached graph tables and per-round ranks stay co-partitioned."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fixed_plan(spark: SparkSession, partitions: int):
    """Plan and run the enclosed actions without adaptive re-planning, shuffling into
    ``partitions`` partitions.

    An adaptive plan reports no output partitioning, so a frame checkpointed
    under it forgets that it is hash-partitioned on the vertex id, and every
    later join on the id would shuffle it again.  Rank rounds have a fixed
    shape (co-partitioned joins around one exchange of partial sums), so they
    lose nothing by running with a static plan.
    """
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
