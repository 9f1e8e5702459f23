"""Ranked search against a plain version that scores every document for every item."""

import collections
import math
import re

import numpy as np
import pytest

from cardwatch.llm import lexical_search
from tests.llm.inputs import documents, odd_documents

ITEMS = "item_id long, text string, score string"


def _terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _plain(items, docs, top=10):
    words = {d: collections.Counter(_terms(t)) for d, t in docs}
    n_docs, n_terms = sum(bool(w) for w in words.values()), sum(w.total() for w in words.values())
    df = collections.Counter(t for w in words.values() for t in w)
    out = []
    for item, text in items:
        scored = []
        for d, w in words.items():
            if w:
                m = 100 - 75 + 75 * w.total() * n_docs // n_terms
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * w[t] // (1000 * w[t] + 8 * m))
                    for t in _terms(text) if t in w
                )
                scored += [(-score, d)] if score > 0 else []
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block,bundle", [(8192, 256), (7, 3)])
def test_search_equals_scoring_everything(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle)
    rng = np.random.default_rng(5)
    vocabulary = [*"abcdefgh", "Straße", "ÉTÉ", "x1", "Zz"] + [f"w{i}" for i in range(300)]
    share = 1 / np.arange(1, len(vocabulary) + 1)

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=share / share.sum()))

    texts = [text(int(rng.integers(1, 60))) for _ in range(150)]
    texts += [texts[0]] * 20 + [None, "", "!?"]  # copies tie
    items = [(i, text(12)) for i in range(8)] + [(50, None), (51, "unknownword"), (52, texts[0])]
    got = lexical_search.search(spark.createDataFrame([(i, t, "s") for i, t in items], ITEMS), documents(spark, *texts))
    assert sorted(map(tuple, got.collect())) == _plain(items, list(enumerate(texts)))


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two", "s"), (1, "one two", "s"), (None, "a", "s")], ITEMS)
    got = lexical_search.search(items, odd_documents(spark)).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in got) == [(0, 1, 4), (0, 2, 4), (1, 1, 2)]
    assert lexical_search.search(items, documents(spark, "a").limit(0)).collect() == []
    assert lexical_search.search(items.limit(0), documents(spark, "a")).collect() == []


def test_more_terms_than_are_sent_are_indexed_all(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SENT_TERMS", 1)
    items = spark.createDataFrame([(1, "one two", "s")], ITEMS)
    got = lexical_search.search(items, documents(spark, "one", "two two", "three")).collect()
    assert sorted(r["doc_id"] for r in got) == [0, 1]
