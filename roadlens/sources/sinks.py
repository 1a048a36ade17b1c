"""Table sinks on shared storage.

Paths are handled through Hadoop's FileSystem API so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively; callers pass only folders they wrote themselves."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as a parquet table; ``overwrite`` makes a rerun leave the same table.

    A partitioned write is rebalanced on its partition columns first: AQE
    groups each partition value's rows into few tasks and splits large ones,
    so every folder gets a few well-sized files rather than one small file
    per upstream task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None, within: Column | None = None) -> None:
    """Append rows whose ``keys`` are not yet in the table at ``path``.

    The anti-join makes a replay of the same input a no-op, the behaviour of an
    idempotent producer. ``df`` must carry unique keys. ``within`` is a condition on
    the partition columns that holds for all of ``df``: the check then reads only those
    partitions, so its cost follows the input rather than the whole table.
    """
    if path_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path)
        if within is not None:
            existing = existing.where(within)
        df = df.join(existing.select(*keys), keys, "left_anti")
    write_table(df, path, partition_by, mode="append")
