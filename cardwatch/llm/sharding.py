"""Shards of equal row counts that keep linked documents together.

Documents with the same link key, such as copies of a text, are neighbours.  Balanced label
propagation starts from a placement by hash.  In each round a join brings every linked document
its group's fullest shard with room left, and it moves there if more neighbours are there than
around it, or as many and more room.  Quotas, somewhat above an equal share so that there is always room
to move, hold back what would overfill a shard.  After the last round the counts are evened out exactly:
documents without neighbours leave a shard in excess first, then groups, one after another, so that only
those at the borders are cut.

A group larger than a shard fills one shard after another.  Rows of a group are never gathered;
the driver sees counts per pair of shards only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.ids import number_rows
from cardwatch.session import materialize

ROUNDS = 10
#: How far a shard may fill beyond its share while groups move; the last step gives the excess away by whole groups.
MOVING_ROOM = 1.25
#: A group is large from this part of a shard on.  Large groups are placed first, within the exact shares.
LARGE_GROUP = 16


def _counts(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _share_of_hash(*seeds: Column) -> Column:
    """A number from 0 to 1 that depends on ``seeds``."""
    return F.pmod(F.xxhash64(*seeds), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _by_number(values: list, of: Column) -> Column:
    """``values[of]`` for a short list held by the driver."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), of + 1)


def propagate(linked: DataFrame, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move rows of ``id``, ``group`` and ``shard`` towards their neighbours' shards; other columns stay.

    ``quotas`` says how many of these rows a shard may take.
    """
    shards = len(quotas)
    for turn in range(rounds):
        placed = _counts(linked, shards)
        # A shard counts as full from 95 % on; single documents take the rest.
        room = [quota - n if n < 0.95 * quota else 0 for quota, n in zip(quotas, placed)]
        if not any(placed) or not any(room):
            break
        cells = materialize(linked.groupBy("group", "shard").agg(F.count("*").alias("here")), "shard_cells")
        # Between equal numbers of neighbours the emptier shard wins, so that rows can leave a full one,
        # and then the smaller number: all rows of a group agree, and two halves do not swap.
        free = _by_number(room, F.col("shard"))
        rank = F.struct("here", free.alias("room"), (-F.col("shard")).alias("shard"))
        best = cells.where(free > 0).groupBy("group").agg(F.max(rank).alias("best"))
        wish = materialize(
            cells.withColumn("rank", rank).join(best, "group").where(F.col("best") > F.col("rank"))
            .select("group", "shard", "here", (-F.col("best.shard")).alias("target")),
            "shard_wishes",
        )
        wanted = {r["target"]: r["n"] for r in wish.groupBy("target").agg(F.sum("here").alias("n")).collect()}
        if not wanted:
            break
        # Chance decides who comes where not all may; one deviation less seldom overfills.
        accepted = [0.0] * shards
        for s, n in wanted.items():
            accepted[s] = 1.0 if n <= room[s] else max(0.0, room[s] - math.sqrt(room[s])) / n
        if not any(accepted):
            break
        # Small groups then come as a whole or not at all, large ones in part.
        share = _by_number(accepted, F.col("target"))
        large = F.col("here") * 16 > _by_number(room, F.col("target"))
        chance = F.when(large, _share_of_hash(F.col("id"), F.lit(turn))).otherwise(
            _share_of_hash(F.col("group"), F.lit(turn))
        )
        columns = linked.columns
        moved = linked.join(wish, ["group", "shard"], "left")
        linked = materialize(
            moved.withColumn(
                "shard", F.when(F.col("target").isNotNull() & (chance < share), F.col("target")).otherwise(F.col("shard"))
            ).select(columns),
            "shard_labels",
        )
    return linked


def balanced_shards(rows: DataFrame, id_col: str, group_col: str, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in it, without gaps from 0.

    Row counts of any two shards differ by one at most.  Rows with equal values in ``group_col``
    are linked; a NULL there links with nothing.  Repeated rows count one by one.  An empty table
    gives an empty one.  Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = materialize(
        rows.select(
            F.col(id_col).alias("id"),
            F.col(group_col).alias("group"),
            F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"),
            F.struct(*kept).alias("row"),
        ),
        "unsharded",
    )
    total = packed.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    groups = packed.where(F.col("group").isNotNull()).groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    packed = packed.join(materialize(groups, "linked_groups"), "group", "left")
    # 0: part of a group that takes much of a shard, 1: of another one, 2: without neighbours.
    kind = F.when(F.col("size") * LARGE_GROUP > total / shards, 0).when(F.col("size").isNotNull(), 1).otherwise(2)
    packed = materialize(packed.withColumn("kind", kind).drop("size"), "linked")
    large = propagate(packed.where("kind = 0"), quotas, rounds)
    moving = [math.ceil(MOVING_ROOM * (quota - n)) for quota, n in zip(quotas, _counts(large, shards))]
    small = propagate(packed.where("kind = 1"), moving, rounds)
    placed = large.unionByName(small).unionByName(packed.where("kind = 2"))

    # Number each shard's rows, large groups first; those past its quota fill the gaps of other shards.
    placed = materialize(placed, "placed")
    sizes = _counts(placed, shards)
    numbered, _ = number_rows(placed, ["shard", "kind", "group", "id"], 0, "place")
    place = F.col("place") - _by_number([sum(sizes[:s]) for s in range(shards)], F.col("shard"))
    over = [max(0, n - quota) for n, quota in zip(sizes, quotas)]
    spare = place - _by_number(quotas, F.col("shard")) + _by_number([sum(over[:s]) for s in range(shards)], F.col("shard"))
    gaps, filled = [], 0  # first row in excess that goes there, shard, first free slot
    for s, (n, quota) in enumerate(zip(sizes, quotas)):
        if n < quota:
            gaps.append((filled, s, n))
            filled += quota - n
    stays = place < _by_number(quotas, F.col("shard"))
    new_shard = F.coalesce(*[F.when(F.col("spare") >= first, F.lit(s)) for first, s, _ in reversed(gaps)], F.lit(0))
    new_slot = F.coalesce(
        *[F.when(F.col("spare") >= first, F.col("spare") - first + slot) for first, _, slot in reversed(gaps)], F.lit(0)
    )
    return (
        numbered.withColumns({"stays": stays, "spare": spare, "place": place})
        .select(
            "row.*",
            F.when(F.col("stays"), F.col("shard")).otherwise(new_shard).cast("int").alias("shard"),
            F.when(F.col("stays"), F.col("place")).otherwise(new_slot).cast("long").alias("slot"),
        )
    )
