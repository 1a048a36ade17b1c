"""Splitting a corpus into shards of near-equal bytes without parting equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import read_corpus, stored, text_or_empty

SHARDS = 16
# Key ranges of the text hash. A range is the smallest unit that moves between shards, so
# equal texts stay together, and their number bounds what the Spark driver sees.
RANGE_BITS = 16
ROWS_PER_NUMBERED_CELL = 1000


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``sizes``, kept in order, fit into ``shards`` runs.

    Binary search over the capacity; each one is tested by filling shards greedily.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max(max(sizes, default=0), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        filled = 0
        for _ in range(shards):
            filled = ends[bisect_right(ends, filled + middle) - 1]
        low, high = (low, middle) if filled == ends[-1] else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first unit of shards 1, 2, ...: no shard exceeds the smallest capacity.

    Within that capacity each cut goes as near to an even share of what is left as the later
    shards allow.
    """
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    # The earliest each shard may end so that the later ones can still hold the rest.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for shard in range(shards - 1):
        share = ends[start] + (ends[-1] - ends[start]) / (shards - shard)
        end = bisect_left(ends, share)
        if end > start and share - ends[end - 1] < ends[min(end, len(sizes))] - share:
            end -= 1
        latest = bisect_right(ends, ends[start] + capacity) - 1
        start = min(max(end, start, earliest[shards - 1 - shard]), latest)
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Returns per row: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, and
    slot, the row's gapless number within its shard. A null text counts as empty. Equal texts
    share a shard, so one very frequent text can make its shard larger than the others.
    Repeated rows are kept and numbered apart. An empty table gives an empty result.
    """
    text = text_or_empty()
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).cast("int").alias("unit"),
            F.xxhash64("doc_id").alias("place"),
        ),
        "sharding-rows",
    )
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("unit").collect()
    cuts = [units[c].unit if c < len(units) else 1 << RANGE_BITS for c in cut_points([u["size"] for u in units], shards)]
    shard = sum((F.when(F.col("unit") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))

    # A shard is too large to number in one task: count its rows by key range, then number each range from its offset.
    bits = max(1, (sum(u.n for u in units) // shards // ROWS_PER_NUMBERED_CELL).bit_length())
    placed = rows.select(
        "doc_id", "size", "text_crc32", "place", shard.cast("int").alias("shard"),
        F.shiftrightunsigned("place", 64 - bits).alias("cell"),
    )
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy("place", "doc_id", "text_crc32", "size")
    return (
        placed.withColumn("number", F.row_number().over(in_cell))
        .join(offsets, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 16 shards of near-equal bytes."""
    return assign_shards(read_corpus(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
