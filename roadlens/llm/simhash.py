"""SimHash fingerprints of whole texts and the groups they form within a few bits.

Pairs are found with tables of Hamming distances to reference fingerprints ("pivots"). Two
fingerprints that differ in at most 4 of 64 bits agree in two of six blocks of bits (or in three of
seven, and so on), and then have equal distances to every pivot within those blocks. That makes the
distances a join key. The more fingerprints there are, the more blocks have to agree, so that the number
of fingerprints with equal keys stays the same. A pair that meets is dropped if its distances to any whole pivot differ by more than the
allowed bits, since the triangle inequality rules such a pair out. The rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.bpe import slices
from roadlens.llm.components import connected_components
from roadlens.llm.tables import map_batches, read_corpus, stored, without_dropped

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
LOWER_CASE = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Shingles hashed at a time, which bounds memory for a very long text.
SHINGLES_AT_ONCE = 50_000
BLOCK_PIVOTS = 12
WHOLE_PIVOTS = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if set in over half of its shingles' hashes."""
    words = (text or "").encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(first), SHINGLES_AT_ONCE):
        spans = zip(first[at : at + SHINGLES_AT_ONCE], last[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        set_bits += count_bits(hashes)
    return int.from_bytes(np.packbits(2 * set_bits > len(first)).tobytes(), "big")


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the big-endian 64-bit ``hashes`` have each bit set, most significant first.

    Bits are added in groups of up to 255 rows as bytes, eight at a time in one 64-bit word.
    """
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    full = len(bits) // 255 * 255
    total = bits[full:].sum(0, dtype=np.uint64).view(np.uint8).astype(np.int64)
    if full:
        total += bits[:full].reshape(-1, 255, 8).sum(1, dtype=np.uint64).view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, print (the fingerprint as a signed long)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(text, shingle_words) for text in part["text"].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    return map_batches(docs.select("doc_id", "text"), compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def pivots(count: int) -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2, ... as signed longs."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i).encode())).view(np.int64)) for i in range(count)]


def packed(distances: list[Column], bits: int) -> Column:
    """Several small distances in one long."""
    return reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(d.cast("long"), bits * i) for i, d in enumerate(distances)])


def bit_blocks(count: int) -> list[int]:
    """Masks that share the 64 bits among ``count`` blocks."""
    edges = [64 * i // count for i in range(count + 1)]
    return [int(np.uint64((1 << b) - (1 << a)).view(np.int64)) for a, b in zip(edges, edges[1:])]


def agreeing_blocks(prints: int, most_bits: int = MOST_BITS) -> int:
    """How many blocks must agree for keys of about as many bits as it takes to number all ``prints``."""
    agree = 2
    while 64 * agree // (most_bits + agree) < prints.bit_length() and agree < 8:
        agree += 1
    return agree


def near_pairs(prints: DataFrame, most_bits: int = MOST_BITS, agree: int = 2) -> DataFrame:
    """Every pair of distinct fingerprints at most ``most_bits`` bits apart: a, b with a < b.

    ``prints`` has the distinct fingerprints in a column named print. Pairs meet where ``agree`` blocks of bits
    are equal, which finds the same pairs whatever that number is.
    """
    blocks = bit_blocks(most_bits + agree)
    node = F.col("print")
    of_block = [
        packed([F.bit_count(node.bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(block))) for p in pivots(BLOCK_PIVOTS)], 5)
        for block in blocks
    ]
    agreeing = list(combinations(range(len(blocks)), agree))
    keys = F.array(*[F.xxhash64(F.lit(i), *[F.col(f"block{x}") for x in group]) for i, group in enumerate(agreeing)])
    table = (
        prints.select(node, packed([F.bit_count(node.bitwiseXOR(F.lit(p))) for p in pivots(WHOLE_PIVOTS)], 8).alias("whole"), *[c.alias(f"block{i}") for i, c in enumerate(of_block)])
        .select("print", "whole", F.posexplode(keys).alias("agree", "key"))
    )
    a, b = table.alias("a"), table.alias("b")

    def coordinate(side: str, i: int) -> Column:
        return F.shiftright(F.col(f"{side}.whole"), 8 * i).bitwiseAND(F.lit(255))

    farthest = F.greatest(*[F.abs(coordinate("a", i) - coordinate("b", i)) for i in range(WHOLE_PIVOTS)])
    apart = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # Near pairs may agree in more blocks; the first group that agrees reports the pair.
    same = [apart.bitwiseAND(F.lit(block)) == 0 for block in blocks]
    first = F.coalesce(*[F.when(reduce(Column.__and__, [same[x] for x in group]), F.lit(i)) for i, group in enumerate(agreeing)])
    return a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.print") < F.col("b.print"))
        & (farthest <= most_bits)
        & (F.bit_count(apart) <= most_bits)
        & (F.col("a.agree") == first),
    ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links between fingerprints at most
    ``most_bits`` bits apart. Texts without words, null ones included, have fingerprint zero
    and link like any other. Copies share a fingerprint and are compared once. Repeated rows are
    kept; a row without doc_id gets the component of its fingerprint.
    """
    by_doc = stored(fingerprints(docs, shingle_words), "simhash-prints")
    prints = stored(by_doc.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(near_pairs(prints.select("print"), most_bits, agreeing_blocks(prints.count(), most_bits)))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(rooted.join(smallest, "root").select("print", "component_id"), "simhash-components")
    return by_doc.join(components, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their near-duplicate group."""
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return without_dropped(docs, near_duplicates(docs).select("doc_id", kept))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of all ``documents``."""
    return near_duplicates(read_corpus(spark, root, "documents"))
