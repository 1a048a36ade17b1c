"""Reading the feed tables of a data folder, and DataFrame helpers for what follows a scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in folder ``root`` (one parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``expr``, computed exactly once per row.

    Filters on columns derived from an aliased expression are pushed below
    the projection by the optimizer, which copies the expression into every
    predicate that uses it. A one-row generator is a boundary the optimizer
    does not push through, so an expensive parse runs once per row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where a plan forks: both branches read the stored rows instead of
    recomputing (rescanning and reshuffling) the common part. The stored copy
    keeps its partitioning and cuts the lineage, so a lost executor does not
    send recomputation back to the sources.
    """
    from roadlens.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
