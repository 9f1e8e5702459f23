"""Near-duplicate texts by SimHash fingerprints.

A fingerprint bit is the majority vote of the hashes of a text's word shingles, so similar
texts differ in few of 64 bits.  Two fingerprints are linked when at most ``max_distance`` bits
differ.  Equal fingerprints are one node, whatever their number.

The distances from each fingerprint to a set of reference fingerprints (pivots) are worked out
once.  By the triangle inequality, linked fingerprints differ by at most ``max_distance`` in
every one of these coordinates; pairs that differ by more are discarded and the rest verified.
Pivot distances of 64-bit hashes all lie near 32 and make no join key, so pairs first meet by
blocks of bits: with two blocks more than bits may differ, two blocks at least are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.shared import slices
from cardwatch.session import materialize

SEED = 42
PIVOTS = 12
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words part at ASCII white space, and repeated shingles count again.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    span = min(words_per_shingle, len(words))
    shingles = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], SEED) for start, end in shingles], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in by_byte.T])
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words_per_shingle: int = 3) -> Column:
    """Column expression: the fingerprint of ``text``."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([fingerprint(t.as_py(), words_per_shingle) for t in batch], pa.int64())

    return fingerprints(text)


def _pivots(n: int) -> list[int]:
    """Reference fingerprints, spread evenly by a hash."""
    import xxhash

    return [xxhash.xxh64_intdigest(str(i).encode(), SEED) - (1 << 63) for i in range(n)]


def _blocks(n: int) -> list[int]:
    """Masks of ``n`` blocks that share out 64 bits, as signed integers."""
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(nodes: DataFrame, max_distance: int = 3, pivots: int = PIVOTS) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` whose ``fingerprint`` differs in at most ``max_distance`` bits.

    ``nodes`` has one row per distinct fingerprint.  Each pair comes once, from the first two
    blocks in which it agrees.
    """
    keys = [first | second for first, second in combinations(_blocks(max_distance + 2), 2)]
    value = F.col("fingerprint")
    table = nodes.select(
        "node",
        "fingerprint",
        F.array(*[F.bit_count(value.bitwiseXOR(F.lit(p))).cast("tinyint") for p in _pivots(pivots)]).alias("distances"),
        F.posexplode(F.array(*[value.bitwiseAND(F.lit(k)) for k in keys])).alias("at", "key"),
    )
    table = materialize(table, "pivot_distances")
    left, right = table.alias("l"), table.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    near = [F.abs(F.col("l.distances")[i] - F.col("r.distances")[i]) <= max_distance for i in range(pivots)]
    first_met = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(k)) == 0, F.lit(i)) for i, k in enumerate(keys)])
    return left.join(
        right,
        (F.col("l.at") == F.col("r.at"))
        & (F.col("l.key") == F.col("r.key"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & reduce(Column.__and__, near)
        & (F.bit_count(differing) <= max_distance)
        & (first_met == F.col("l.at")),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (a signed integer) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.  NULL
    texts and texts without words share fingerprint 0 and are linked like others.  Ids are taken
    to be unique: rows that repeat an id stay, and count as one document where groups form.
    Other columns are ignored, so their names cannot clash.
    """
    prints = materialize(
        docs.select(F.col(id_col), fingerprint_column(F.col(text_col), words_per_shingle).alias("fingerprint")),
        "fingerprints",
    )
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "distinct_fingerprints")
    groups = connected_components(linked_fingerprints(nodes, max_distance))
    component = materialize(
        nodes.join(groups, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "fingerprint_components",
    )
    return prints.join(component, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    All columns stay.  Rows that repeat an id are one document and leave one row; rows without an
    id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, id_col, text_col, **settings)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    one_each = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return one_each.unionByName(docs.where(F.col(id_col).isNull()))
