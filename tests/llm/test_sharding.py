"""Shards: exact balance, few cut groups, and groups larger than a shard."""

from collections import Counter

import pytest

from cardwatch.llm.sharding import balanced_shards

ROWS = "doc_id long, key string, shard string, slot string"


def _sharded(spark, keys, **settings):
    rows = spark.createDataFrame([(i, k, "x", "x") for i, k in enumerate(keys)], ROWS)
    return balanced_shards(rows, "doc_id", "key", **settings).collect()


def _check_places(rows, shards, total):
    by = {}
    for r in rows:
        by.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, by.values()), reverse=True) == [total // shards + (s < total % shards) for s in range(shards)]
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())


def test_small_groups_stay_together(spark):
    keys = [f"g{i % 40}" for i in range(200)] + [f"single{i}" for i in range(203)]
    rows = _sharded(spark, keys)
    _check_places(rows, 8, 403)
    homes = {}
    for r in rows:
        homes.setdefault(r["key"], set()).add(r["shard"])
    assert sum(len(s) > 1 for s in homes.values()) <= 1


def test_pairs_leave_full_shards_for_those_with_room(spark):
    rows = _sharded(spark, [f"pair{i % 1600}" for i in range(3200)] + [f"single{i}" for i in range(800)])
    _check_places(rows, 8, 4000)
    homes = {}
    for r in rows:
        homes.setdefault(r["key"], set()).add(r["shard"])
    assert sum(len(s) > 1 for s in homes.values()) <= 8


def test_a_group_larger_than_a_shard_fills_few(spark):
    rows = _sharded(spark, ["hot"] * 400 + [f"single{i}" for i in range(600)])
    _check_places(rows, 8, 1000)
    held = Counter(r["shard"] for r in rows if r["key"] == "hot")
    assert len(held) <= 6 and sum(sorted(held.values())[-3:]) >= 350


def test_odd_rows(spark):
    _check_places(_sharded(spark, [None] * 9 + ["a", "a"], shards=2), 2, 11)
    rows = spark.createDataFrame([(1, "a", "x", "x")] * 5 + [(None, None, "x", "x")], ROWS)
    _check_places(balanced_shards(rows, "doc_id", "key", shards=3).collect(), 3, 6)
    assert _sharded(spark, ["only"])[0]["slot"] == 0
    assert balanced_shards(rows.limit(0), "doc_id", "key").count() == 0


@pytest.mark.parametrize("size,groups", [(2, 2000), (10, 400)])
def test_groups_stay_whole_where_every_row_is_linked(spark, size, groups):
    rows = spark.range(size * groups).selectExpr("id AS doc_id", f"CAST(id % {groups} AS string) AS text")
    got = balanced_shards(rows, "doc_id", "text").collect()
    shards = {}
    for r in got:
        shards.setdefault(r["text"], set()).add(r["shard"])
    counts = Counter(r["shard"] for r in got)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(len(s) > 1 for s in shards.values()) <= groups / 100
