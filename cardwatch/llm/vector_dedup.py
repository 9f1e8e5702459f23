"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine ``c`` lie ``2 - 2c`` apart in squared distance.  After a rotation that
spreads the distance evenly, the dimensions part into low-dimensional blocks, and the allowed
squared distance is shared out among them by size.  A pair within the whole allowance is within
its share in one block at least, so joining by each block alone and verifying the union in full
misses nothing.

The join by a block is a range join.  Vectors are put into slabs along the block's first axis,
as wide as the block's allowed distance, and meet those of their own and the adjacent slabs.
Slabs are cut into pieces of bounded size, and each pair of pieces is one task's work: a matrix
product screens the block's distances, full vectors verify what is left.  Tasks return sums and
a spanning forest of the links, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.shared import slices
from cardwatch.session import materialize

BLOCKS = 4
PIECE_ROWS = 8192
SCREEN_ROWS = 1024
VERIFY_PAIRS = 65_536
SLACK = 1e-5  # for rounding in the screening, which single precision does


def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _shares(dims: int, allowed: float) -> list[tuple[int, int, float]]:
    """First dimension, end and allowed squared distance of each block."""
    edges = np.linspace(0, dims, min(BLOCKS, dims) + 1).round().astype(int).tolist()
    return [(low, high, allowed * (high - low) / dims) for low, high in zip(edges, edges[1:])]


def _units(vectors: pa.Array, dims: int) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, dims)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _slabs_column(vector, allowed: float):
    """Column expression: the slab of a vector in each block."""

    @F.arrow_udf("array<int>")
    def slabs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            sizes = np.asarray(batch.value_lengths())
            found = np.empty(len(batch), dtype=object)
            for dims in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dims)
                blocks = _shares(dims, allowed)
                axes = _units(batch.take(pa.array(rows)), dims) @ _rotation(dims)[:, [low for low, _, _ in blocks]]
                widths = np.array([np.sqrt(share) + SLACK for _, _, share in blocks])
                found[rows] = [*np.floor(axes / widths + 0.5).astype(np.int32)]
            yield pa.array(found.tolist(), pa.list_(pa.int32()))

    return slabs(vector)


def _meetings(nodes: DataFrame, allowed: float, piece_rows: int) -> DataFrame:
    """Each vector once for every pair of pieces that it takes part in, with the pair's key."""
    placed = materialize(
        nodes.select("*", F.size("vector").alias("dims"), F.posexplode(_slabs_column(F.col("vector"), allowed)).alias("block", "slab")),
        "slabs",
    )
    # A block has few slabs, since the coordinates of unit vectors end at 1.
    pieces = placed.groupBy("dims", "block", "slab").agg(F.ceil(F.count("*") / piece_rows).alias("pieces"))
    pieces = materialize(pieces, "slab_sizes")
    nearby = pieces
    for name, step in (("before", -1), ("after", 1)):
        other = pieces.select("dims", "block", (F.col("slab") - step).alias("slab"), F.col("pieces").alias(name))
        nearby = nearby.join(other, ["dims", "block", "slab"], "left")
    own = F.pmod(F.xxhash64("node"), F.col("pieces"))

    def with_pieces(count: str, key) -> Column:
        """Keys of the pairs formed with each of ``count`` pieces."""
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), key)).otherwise(F.array())

    def pair(first_slab, first_piece, second_slab, second_piece, is_first) -> Column:
        return F.struct(
            first_slab.alias("slab_a"), first_piece.alias("piece_a"), second_slab.alias("slab_b"),
            second_piece.alias("piece_b"), is_first.alias("first"),
        )

    slab, piece = F.col("slab"), F.col("piece")
    keys = F.concat(
        with_pieces("pieces", lambda p: pair(slab, F.least(p, piece), slab, F.greatest(p, piece), piece <= p)),
        with_pieces("after", lambda p: pair(slab, piece, slab + 1, p, F.lit(True))),
        with_pieces("before", lambda p: pair(slab - 1, p, slab, piece, F.lit(False))),
    )
    return (
        placed.join(F.broadcast(nearby), ["dims", "block", "slab"])
        .withColumn("piece", own)
        .select("dims", "block", "node", "copies", "vector", F.explode(keys).alias("pair"))
        .select("dims", "block", "pair.*", "node", "copies", "vector")
    )


def _links_of_pieces(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between two pieces of a block, or within one: per vector their number and a root it is tied to."""
    dims, block = rows["dims"][0].as_py(), rows["block"][0].as_py()
    units = _units(rows["vector"].combine_chunks(), dims)
    rotation, shares = _rotation(dims), _shares(dims, 2 - 2 * cosine + 1e-9)
    low, high, share = shares[block]
    part = (units @ rotation[:, low:high]).astype(np.float32)
    half = (part**2).sum(axis=1, keepdims=True) / 2
    ones = np.ones_like(half)
    left, right = np.hstack([part, -half, ones]), np.hstack([part, ones, -half])

    first = np.asarray(rows["first"].combine_chunks().cast(pa.int8())).astype(bool)
    within = first.all() and rows["slab_a"][0] == rows["slab_b"][0] and rows["piece_a"][0] == rows["piece_b"][0]
    a = np.flatnonzero(first)
    b = a if within else np.flatnonzero(~first)
    copies, nodes = np.asarray(rows["copies"].combine_chunks()), np.asarray(rows["node"].combine_chunks())
    links, root = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    order = np.argsort(nodes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    starts = np.array([low for low, _, _ in shares])
    allowed = np.array([s for _, _, s in shares])
    for at in range(0, len(a), SCREEN_ROWS):
        i, j = np.nonzero(left[a[at : at + SCREEN_ROWS]] @ right[b].T >= -share / 2 - SLACK)
        i, j = a[i + at], b[j]
        if within:
            i, j = i[i < j], j[i < j]
        near_i, near_j = [], []
        for k in range(0, len(i), VERIFY_PAIRS):
            p, q = i[k : k + VERIFY_PAIRS], j[k : k + VERIFY_PAIRS]
            linked = np.einsum("ij,ij->i", units[p], units[q]) >= cosine
            p, q = p[linked], q[linked]
            # A pair counts in the first block whose share it keeps to.
            by_block = np.add.reduceat(((units[p] - units[q]) @ rotation) ** 2, starts, axis=1)
            counts = (by_block <= allowed).argmax(axis=1) == block
            near_i.append(p[counts])
            near_j.append(q[counts])
        if near_i:
            p, q = np.concatenate(near_i), np.concatenate(near_j)
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            root = _tie(root, rank, order, p, q)
    tied = np.flatnonzero(links > 0)
    return pa.table({"node": nodes[tied], "links": links[tied], "root": nodes[root[tied]]})


def _tie(root: np.ndarray, rank: np.ndarray, order: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Roots after linking ``p`` with ``q``: the smallest node of each component."""
    label = rank[root]
    while True:
        lower = np.minimum(label[p], label[q])
        after = label.copy()
        for side in (p, q):
            np.minimum.at(after, side, lower)
            np.minimum.at(after, order[label[side]], lower)
        after = after[order[after]]
        if (after == label).all():
            return order[label]
        label = after


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors whose cosine with it is at least ``cosine``;
    ``component_id`` is the smallest id reachable over links, its own included, and ``kept``
    marks the vector that has it.  Vectors that are NULL, empty, zero or hold NULL, NaN or
    infinity link with nothing, nor do vectors of different length.  Equal vectors are compared
    once.  Ids are expected to be unique; other columns are ignored, so their names cannot clash.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    comparable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes = materialize(
        rows.where(comparable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        "distinct_vectors",
    )
    allowed = 2 - 2 * cosine
    links = materialize(
        _meetings(nodes, allowed, piece_rows)
        .groupBy("dims", "block", "slab_a", "piece_a", "slab_b", "piece_b")
        .applyInArrow(lambda t: _links_of_pieces(t, cosine), f"node {dict(nodes.dtypes)['node']}, links long, root {dict(nodes.dtypes)['node']}"),
        "vector_links",
    )
    components = connected_components(links.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = materialize(
        nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector_components",
    )
    linked = rows.where(comparable).join(found, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
