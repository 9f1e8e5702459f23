"""Near duplicates of texts and of vectors against brute force."""

import numpy as np
import pytest

from cardwatch.llm.components import connected_components
from cardwatch.llm.simhash_dedup import drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicates
from cardwatch.llm.vector_dedup import near_duplicate_vectors
from tests.llm.inputs import documents, odd_documents


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(500, 500)]
    links += [tuple(map(int, x)) for x in rng.integers(200, 400, (120, 2))]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == _components({n for x in links for n in x}, links)


def test_links_equal_all_pairs_within_three_bits(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 6), replace=False)) for _ in range(400)]
    values = sorted({int(base[i % 60]) ^ f for i, f in enumerate(flips)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    got = [tuple(sorted(r)) for r in linked_fingerprints(nodes).collect()]
    want = {
        (i, j) for i, x in enumerate(values) for j, y in enumerate(values[:])
        if i < j and ((x ^ y) & (2**64 - 1)).bit_count() <= 3
    }
    assert len(got) == len(set(got)) and set(got) == want and want


def test_fingerprint_by_definition():
    import xxhash

    words = "a b c a b c é".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert fingerprint("A b\tc  a B c é") & (2**64 - 1) == want
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("Only two") & (2**64 - 1) == xxhash.xxh64_intdigest("only two", 42)


def test_odd_documents_and_copies(spark):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(odd_documents(spark)).collect()}
    assert groups == {0: 0, 1: 0, 3: 0, 2: 2, 4: 4}
    kept = drop_near_duplicates(odd_documents(spark))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]
    assert set(kept.columns) == set(odd_documents(spark).columns)
    assert near_duplicates(documents(spark, "x").limit(0)).count() == 0


@pytest.mark.parametrize("piece_rows", [40, 10_000])
def test_vectors_equal_brute_force(spark, piece_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    vectors = np.concatenate([centres[rng.integers(0, 40, 300)] + rng.normal(0, 0.35, (300, 24)), centres[:5], centres[:5]])
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table, piece_rows=piece_rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = _components(range(len(vectors)), [tuple(map(int, x)) for x in np.argwhere(near)])
    assert near.any()
    want = {i: (int(near[i].sum()), component[i]) for i in range(len(vectors))}
    want |= {1000 + i: (0, 1000 + i) for i in range(6)} | {1006: (1, 1006), 1007: (1, 1006)}
    assert got == want


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
