"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import run_dir, ship_package
from roadlens.sources.tables import table_path

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
NOT_WHITE_SPACE = "[^\\x20\\x09-\\x0D]+"

# Bytes of an Arrow batch, after which a further row starts a new one.
BATCH_BYTES = 8 << 20


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read corpus table ``name`` of folder ``root`` and make this package importable in tasks."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and continue from the written table.

    Used where a plan forks or iterates. The table cuts the lineage, and a lost executor
    costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable, schema: str | object) -> DataFrame:
    """``df.mapInArrow`` with batches bounded by their bytes, since texts differ widely in length.

    Spark reads the bound when the job runs, so it stays set for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")
    return df.mapInArrow(work, schema)


def text_or_empty(col: str = "text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def word_count(col: str = "text") -> Column:
    """Words of the text, null counting as none, without building an array of them.

    A word starts where a non-space follows the start of the text or a space, so replacing
    each word by one character and dropping the spaces leaves one character per word.
    """
    one_per_word = F.regexp_replace(text_or_empty(col), NOT_WHITE_SPACE, "w")
    return F.length(F.translate(one_per_word, " \t\n\x0b\x0c\r", "")).cast("long")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def without_dropped(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` but those whose id has no kept row in ``decided`` (doc_id, kept).

    What a filter drops is usually little, so only those ids are joined; Spark broadcasts them if
    they are few enough and otherwise shuffles.
    """
    dropped = spare_name(docs, "dropped_id")
    ids = decided.groupBy(F.col("doc_id").alias(dropped)).agg(F.max("kept").alias("any")).where("not any").select(dropped)
    return docs.join(stored(ids, "dropped-ids"), F.col("doc_id").eqNullSafe(F.col(dropped)), "left_anti")
