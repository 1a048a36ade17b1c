"""Exact de-duplication of whole texts through an extendible-hash index on shared files.

Everything runs as DataFrame operations. Copies are combined in the tasks that scan them, so
a text that fills a third of the corpus is shuffled once per task. The task that owns a key
chains the different texts that share it and compares their bytes, which is how a grouping
on the key and the text works. The resulting index holds one short entry per distinct text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import WHITE_SPACE, read_corpus, spare_name, stored, text_or_empty, without_dropped
from roadlens.session import run_dir

# Leading key bits the directory may use, which bounds it to 65,536 slots, and the entries a
# bucket holds before it is split.
DIRECTORY_BITS = 16
BUCKET_ENTRIES = 100_000


def normalised_text() -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(), WHITE_SPACE, " ")


def bucket_of_slot(entries: dict[int, int], capacity: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> list[int]:
    """Bucket number of each directory slot, from the number of entries per slot.

    The directory starts with one bucket. While a bucket is overfull and spans several slots,
    it splits in half, so buckets are contiguous key ranges of unequal width.
    """
    prefix = [0]
    for slot in range(1 << bits):
        prefix.append(prefix[-1] + entries.get(slot, 0))
    buckets, pending = [0] * (1 << bits), [(0, 1 << bits)]
    number = 0
    while pending:
        start, end = pending.pop()
        if prefix[end] - prefix[start] > capacity and end - start > 1:
            middle = (start + end) // 2
            pending += [(middle, end), (start, middle)]
        else:
            buckets[start:end] = [number] * (end - start)
            number += 1
    return buckets


def slot_of_key() -> Column:
    return F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")


def build_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the index of distinct texts; returns (index, directory).

    index: bucket, key, text_sha256, keep_id (smallest doc_id), group_size. Its files are
    sorted by key and each covers a range of buckets. directory: slot, bucket.
    """
    spark = docs.sparkSession
    entries = stored(
        docs.select("doc_id", normalised_text().alias("body"))
        .groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "dedup-entries",
    )
    per_slot = {r.slot: r.n for r in entries.groupBy(slot_of_key().alias("slot")).agg(F.count("*").alias("n")).collect()}
    listed = F.split(F.lit(",".join(map(str, bucket_of_slot(per_slot)))), ",")
    directory = spark.range(1).select(F.posexplode(listed).alias("slot", "bucket")).withColumn("bucket", F.col("bucket").cast("int"))
    path = run_dir(spark, "dedup-index")
    index = with_bucket(entries, directory)
    index.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(path)
    return spark.read.schema(index.schema).parquet(path), directory


def with_bucket(keyed: DataFrame, directory: DataFrame) -> DataFrame:
    """Look each key up in the directory, whose size DIRECTORY_BITS bounds."""
    return keyed.withColumn("slot", slot_of_key()).join(F.broadcast(directory), "slot").drop("slot")


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after replacing each run of white space by one space; null
    counts as empty. Of equal texts the row with the smallest doc_id is kept. If that row is
    repeated, one of the repeats is kept. A row without doc_id is kept only when no equal text
    has one. An empty table gives an empty result; other columns are not read.
    """
    index, directory = build_index(docs)
    body = docs.select("doc_id", normalised_text().alias("body"))
    keyed = body.select("doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256"))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id"))
    return (
        with_bucket(keyed, directory)
        .join(index, ["bucket", "key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", repeat.alias("repeat"), "text_sha256")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`find_copies` keeps, with all their columns."""
    found = stored(find_copies(docs), "dedup-found")
    left = without_dropped(docs, found)
    # An id with kept and dropped rows is a repeated one. Only those rows need to be told apart by their text.
    names = [spare_name(docs, name) for name in ("repeated_id", "digest_of_text", "kept_sha256", "repeat_of_row")]
    repeated_id, digest, kept_sha256, repeat = names
    repeated = found.groupBy(F.col("doc_id").alias(repeated_id)).agg(F.min("kept").alias("all"), F.max("kept").alias("any")).where("any and not all")
    repeated = stored(repeated.select(repeated_id), "dedup-repeated")
    if repeated.isEmpty():
        return left
    same_id = F.col("doc_id").eqNullSafe(F.col(repeated_id))
    kept = found.where("kept").select(F.col("doc_id").alias(repeated_id), F.col("text_sha256").alias(kept_sha256))
    once = (
        left.join(repeated, same_id, "left_semi")
        .withColumn(digest, F.sha2(normalised_text(), 256))
        .join(kept, same_id & (F.col(digest) == F.col(kept_sha256)), "left_semi")
        .withColumn(repeat, F.row_number().over(Window.partitionBy("doc_id", digest).orderBy("doc_id")))
        .where(F.col(repeat) == 1)
        .drop(digest, repeat)
    )
    return left.join(repeated, same_id, "left_anti").unionByName(once)


def find_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copy groups of all ``documents``."""
    return find_copies(read_corpus(spark, root, "documents"))
