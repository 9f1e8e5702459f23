"""Fingerprints agree as often as the generalised Jaccard similarity says."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import queries
from cardwatch.llm.weighted_fingerprints import SAMPLES, Sampler, fingerprint_documents, likeness
from tests.llm.inputs import documents, odd_documents


def _jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return (a & b).total() / (a | b).total()


def _agreement(a, b):
    return float(np.mean(np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")))


def test_agreement_estimates_generalised_jaccard():
    rng = np.random.default_rng(3)
    sampler, off = Sampler(), []
    for _ in range(60):
        # Words occur up to a few dozen times, so that weights matter.
        counts = rng.geometric(0.15, 40)
        other = np.where(rng.random(40) < rng.random(), counts, rng.geometric(0.15, 40))
        a, b = (" ".join(" ".join([f"w{i}"] * n) for i, n in enumerate(c)) for c in (counts, other))
        off.append(_agreement(*sampler.fingerprints([a, b])) - _jaccard(a, b))
    assert abs(np.mean(off)) < 0.02 and np.std(off) < 1.5 * 0.5 / SAMPLES**0.5


def test_fingerprints_do_not_depend_on_what_was_seen_before():
    texts = [" ".join(f"w{(i * j) % 997}" for j in range(200)) for i in range(30)]
    alone = [Sampler().fingerprints([t])[0] for t in texts]
    assert Sampler(kept=64).fingerprints(texts) == alone == Sampler().fingerprints(texts)


def test_odd_rows_and_empty_table(spark):
    got = fingerprint_documents(odd_documents(spark)).collect()
    marks = {r["doc_id"]: r["fingerprint"] for r in got}
    assert len(got) == 6 and marks[0] == marks[1] == marks[3] != marks[4]
    assert all(len(m) == 2 * SAMPLES for m in marks.values())
    assert fingerprint_documents(documents(spark, "a").limit(0)).collect() == []


def test_comparison_columns(spark):
    texts = spark.createDataFrame(
        [(1, "a b c d", "a b c x", "q r s t"), (2, "q r s t", "q r s t", "a b c d")], "doc_id long, text string, edited string, next_text string"
    )
    first, second = queries.compared_fingerprints(texts).orderBy("doc_id").collect()
    assert first["n_chars"] == 7 and 0.3 < first["near_edited"] < 0.9 and first["near_next"] == second["near_next"] < 0.1
    assert second["near_edited"] == 1 and second["fingerprint"] == second["edited_fingerprint"]
    null = spark.range(1).select(likeness(F.lit(None).cast("binary"), F.lit(b"ab")).alias("x")).first()["x"]
    assert null is None
