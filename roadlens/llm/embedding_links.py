"""Near-duplicate embeddings: every pair of vectors above a cosine, by a subspace pigeonhole join.

For unit vectors, a cosine of at least c means a squared distance of at most 2 - 2c. After a rotation
the coordinates are split into blocks. If a pair is that close, then in at least one block its
squared distance is within that block's share of the budget. Each block is range-joined on its first
coordinate: pairs within the block's radius lie in the same slab or in neighbouring ones.
Slabs are cut into tiles of bounded size, and each task compares two tiles: first in the block,
then, for the pairs left, in double precision and a bounded number at a time. A task returns how
many links each vector has and only those links that hold its groups together, so its result
grows with the vectors and not with the pairs among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.tables import read_corpus, stored

LEAST_COSINE = 0.9
BLOCK_DIMENSIONS = 16
TILE_VECTORS = 16_384
ROWS_AT_ONCE = 128
PAIRS_AT_ONCE = 16_384
ROUNDING = 1e-5
# Coordinates as whole multiples of 1 / GRID: sums of their squares are exact, so all tasks agree on them.
GRID = 1 << 24


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads each vector's length over all blocks."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def blocks(dimensions: int, least_cosine: float) -> list[tuple[slice, float]]:
    """Coordinates of each block and its share of the squared-distance budget."""
    count = max(1, round(dimensions / BLOCK_DIMENSIONS))
    edges = [dimensions * i // count for i in range(count + 1)]
    return [(slice(a, b), (2 - 2 * least_cosine) * (b - a) / dimensions) for a, b in zip(edges, edges[1:])]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def turned_rows(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Per vector: dims, slabs (one per block), node, copies, vector (rotated, of length 1, as float64 bytes)."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"]
            lengths = np.asarray(rows.value_lengths())
            for dims in np.unique(lengths):
                chosen = pa.array(np.flatnonzero(lengths == dims))
                values = rows.take(chosen).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                turned = unit_rows(values) @ rotation(dims)
                slabs = [np.floor(turned[:, part.start] / (np.sqrt(budget) + ROUNDING)) for part, budget in blocks(int(dims), least_cosine)]
                columns = [
                    pa.array(np.full(len(values), dims, np.int32)),
                    pa.array(np.stack(slabs, 1).astype(np.int32).tolist(), pa.list_(pa.int32())),
                    batch["node"].take(chosen),
                    batch["copies"].take(chosen),
                    pa.array([row.tobytes() for row in turned], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["dims", "slabs", "node", "copies", "vector"])

    return vectors.select("node", "copies", "embedding").mapInArrow(turn, "dims int, slabs array<int>, node long, copies long, vector binary")


def tile_pairs(slabs: DataFrame) -> DataFrame:
    """The tiles to compare, from the number of parts per slab: pair, dims, block, slab, part.

    A tile is compared with itself, the later ones of its slab and all of the next slab.
    """
    tiles = slabs.select("dims", "block", "slab", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = tiles.select("dims", "block", F.explode(F.array(F.col("slab") - 1, "slab")).alias("slab"), F.col("slab").alias("other_slab"), F.col("part").alias("other_part"))
    one, other = F.struct("slab", "part"), F.struct(F.col("other_slab").alias("slab"), F.col("other_part").alias("part"))
    return (
        tiles.join(others, ["dims", "block", "slab"])
        .where("other_slab > slab or other_part >= part")
        .select(F.struct("dims", "block", one.alias("one"), other.alias("other")).alias("pair"), "dims", "block", F.explode(F.array_distinct(F.array(one, other))).alias("tile"))
        .select(F.to_json("pair").alias("pair"), "dims", "block", "tile.slab", "tile.part")
    )


def joining(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[int]:
    """Positions of the links i-j that join two groups so far apart; ``parent`` holds each group's root and is updated."""
    joined = []
    for k in np.flatnonzero(parent[i] != parent[j]):
        a, b = i[k], j[k]
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if a != b:
            parent[b] = a
            joined.append(k)
    while joined and (parent[parent] != parent).any():
        parent[:] = parent[parent]
    return joined


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links among distinct ``vectors`` (node, copies, embedding) with at least that cosine: node, others, other.

    A row has either others, a part of the number of vectors (copies counted) that node links with,
    or other, a linked node. Those links connect the same nodes as all links do.
    """
    turned = stored(turned_rows(vectors, least_cosine), "embedding-turned")
    rows = turned.select("dims", F.posexplode("slabs").alias("block", "slab"), "node", "copies", "vector")
    parts = F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("parts")
    slabs = stored(rows.groupBy("dims", "block", "slab").agg(parts), "embedding-slabs")
    tile = ["dims", "block", "slab", "part"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        blob = {"nodes": rows["node"].to_numpy().tobytes(), "copies": rows["copies"].to_numpy().tobytes(), "vectors": b"".join(rows["vector"])}
        return pd.DataFrame([{name: first[name] for name in tile} | blob])

    def compare(tiles: pd.DataFrame) -> pd.DataFrame:
        dims, own_block = int(tiles["dims"].iloc[0]), int(tiles["block"].iloc[0])
        layout = blocks(dims, least_cosine)
        starts, widths = [p.start for p, _ in layout], np.array([p.stop - p.start for p, _ in layout])
        nodes, copies = (np.frombuffer(b"".join(tiles[name]), np.int64) for name in ("nodes", "copies"))
        vectors = np.frombuffer(b"".join(tiles["vectors"]), np.float64).reshape(-1, dims)
        first = len(tiles["nodes"].iloc[0]) // 8
        # The second tile follows the first; a single tile is compared with itself.
        second = first if len(tiles) == 2 else 0
        part, budget = layout[own_block]
        near = vectors[:, part].astype(np.float32)
        halves = (near**2).sum(1) / 2
        # |a - b|^2 <= budget, rearranged so that one product and one comparison decide.
        half_b = halves[second:] - budget / 2 - ROUNDING
        others, parent, links = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
        for start in range(0, first, ROWS_AT_ONCE):
            end = min(start + ROWS_AT_ONCE, first)
            all_i, all_j = np.nonzero(near[start:end] @ near[second:].T - half_b >= halves[start:end, None])
            all_i, all_j = all_i + start, all_j + second
            if not second:
                all_i, all_j = all_i[all_i < all_j], all_j[all_i < all_j]
            for at in range(0, len(all_i), PAIRS_AT_ONCE):
                i, j = all_i[at : at + PAIRS_AT_ONCE], all_j[at : at + PAIRS_AT_ONCE]
                a, b = vectors[i], vectors[j]
                similar = np.einsum("ij,ij->i", a, b) >= least_cosine
                i, j, a, b = i[similar], j[similar], a[similar], b[similar]
                # A pair can be near in several blocks; the first one where it is nearest counts it.
                gaps = (np.rint(a * GRID) - np.rint(b * GRID)).astype(np.int64) ** 2
                own = (np.add.reduceat(gaps, starts, axis=1) / widths).argmin(1) == own_block
                i, j = i[own], j[own]
                np.add.at(others, i, copies[j])
                np.add.at(others, j, copies[i])
                joined = joining(parent, i, j)
                links.append(np.stack([nodes[i[joined]], nodes[j[joined]]]))
        linked = np.flatnonzero(others)
        counts = pd.DataFrame({"node": nodes[linked], "others": pd.array(others[linked], "Int64"), "other": pd.array([None] * len(linked), "Int64")})
        a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
        spanning = pd.DataFrame({"node": a, "others": pd.array([None] * len(a), "Int64"), "other": pd.array(b, "Int64")})
        return pd.concat([counts, spanning])

    tiles = (
        rows.join(slabs, ["dims", "block", "slab"])
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .groupBy(*tile)
        .applyInPandas(pack, "dims int, block int, slab int, part int, nodes binary, copies binary, vectors binary")
    )
    return tiles.join(tile_pairs(slabs), tile).groupBy("pair").applyInPandas(compare, "node long, others long, other long")


def link_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Per row: vec_id, n_links, component_id, kept.

    n_links counts the other rows whose cosine is at least ``least_cosine``; component_id is the
    smallest vec_id reachable over links. Equal vectors are compared once and counted as often as
    they occur. Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of different length. Labels are not read.
    """
    valid = comparable(F.col("embedding"))
    # Equal vectors are one node. Nodes are numbered, since a hash could stand for different vectors.
    distinct = stored(
        embeddings.where(valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "embedding-distinct",
    )
    found = stored(similar_vectors(distinct, least_cosine), "embedding-links")
    linked = found.where("others is not null").groupBy("node").agg(F.sum("others").alias("others"))
    links = found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))
    sizes = distinct.select("node", "first_id", "copies")
    rooted = sizes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    known = stored(
        rooted.join(smallest, "root")
        .join(linked, "node", "left")
        .select("node", "smallest_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "embedding-nodes",
    )
    # Rows without a direction have no key and so match nothing.
    rows = embeddings.select("vec_id", F.when(valid, F.col("embedding")).alias("embedding"))
    of_vector = distinct.select("node", "embedding").join(known, "node").drop("node")
    return (
        rows.join(of_vector, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("smallest_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all ``embeddings``."""
    return link_vectors(read_corpus(spark, root, "embeddings"))
