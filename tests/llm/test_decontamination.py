"""Test items in texts, found by the index as by comparing everything with everything."""

import math
import random

from cardwatch.llm import decontamination as d
from tests.llm.inputs import documents, odd_documents

WORDS = [f"{a}{b}" for a in "bcdfghklmn" for b in ("a", "ei", "o", "um", "ar", "is", "et")]


def _text(rng, n):
    return " ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


def _items(rng, n):
    return [(i, _text(rng, rng.randint(3, 40)) + ". " + _text(rng, rng.randint(1, 15)) + ".") for i in range(n)]


def test_search_equals_scoring_every_item():
    rng = random.Random(1)
    index = d.ItemIndex([(i, t, "") for i, t in _items(rng, 300)], least=0.3)
    for _ in range(60):
        query = set(rng.sample(WORDS, 25))
        score = {}
        for w in query & set(index.postings):
            for item, x in index.postings[w]:
                score[item] = score.get(item, 0) + x
        assert {i for i, _ in index.search(query)} == {i for i, x in score.items() if x >= 0.3}


def test_planted_items_are_found_wherever_they_stand(spark):
    rng = random.Random(2)
    items = _items(rng, 80)
    texts, want = [], set()
    for i in range(200):
        text = _text(rng, rng.randint(0, 400))
        if i % 3 == 0:
            item, words = rng.choice(items)
            text = f"{text} {words.upper() if i % 2 else words} {_text(rng, rng.randint(0, 200))}"
            want.add((i, item))
        texts.append(text)
    table = spark.createDataFrame(items, "item_id int, text string")
    got = d.contaminated(documents(spark, *texts), table)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} >= want
    assert len(list(d.item_indexes(table, per_index=30))) == 3
    docs = documents(spark, *texts)
    split = d.contaminated(docs, table, per_index=30)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, got.collect()))
    clean = {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in got.collect()}
    for per_index in (30, 100):
        kept = d.drop_contaminated(docs, table, per_index=per_index)
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == clean


def test_leaks_equal_comparing_every_passage_with_every_item(spark):
    """Without index or pruning: BM25 parts of each item by its definition, over all passages."""
    rng = random.Random(3)
    items = _items(rng, 40)
    said = {i: d.words(t) for i, t in items}
    mean, longest = sum(map(len, said.values())) / len(said), max(map(len, said.values()))

    def weight(word, item):
        having = sum(word in s for s in said.values())
        n = said[item].count(word)
        return math.log(1 + (len(said) - having + 0.5) / (having + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(said[item]) / mean))

    weights = {i: {w: weight(w, i) for w in set(s)} for i, s in said.items()}
    texts, want = [], set()
    for doc in range(60):
        planted = d.words(rng.choice(items)[1])
        if doc % 2:  # a near copy
            planted[rng.randrange(len(planted))] = "other"
        texts.append(" ".join([_text(rng, rng.randint(0, 90)), *planted, _text(rng, rng.randint(0, 90))]))
        text = d.words(texts[-1])
        for at in range(0, len(text), longest):
            passage = text[at : at + 2 * longest]
            runs = {n: {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} for n in range(1, 6)}

            def share(part):
                n = min(5, len(part))
                own = {tuple(part[i : i + n]) for i in range(len(part) - n + 1)} if part else set()
                return len(own & runs[n]) / len(own) if own else 1.0

            for item, whole in items:
                score = sum(x for w, x in weights[item].items() if w in passage) / sum(weights[item].values())
                question, answer = (d.words(part) for part in whole.split(". "))
                if score >= 0.6 and max(share(said[item]), min(share(question), share(answer))) >= 0.8:
                    want.add((doc, item))
    got = d.contaminated(documents(spark, *texts), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) > 40


def test_question_without_its_answer_is_no_leak(spark):
    items = spark.createDataFrame([(1, "how many legs does a common spider have", "eight legs")], "item_id int, question string, answer string")
    docs = documents(spark, "How many legs does a common spider have? Eight legs!", "how many legs does a common spider have: six")
    got = d.contaminated(docs, items, question_col="question", answer_col="answer").collect()
    assert [r["doc_id"] for r in got] == [0]


def test_one_changed_word_in_a_short_last_sentence_still_leaks(spark):
    long = " ".join(f"{w}{i}" for i, w in enumerate(WORDS[:40]))
    items = spark.createDataFrame([(1, f"{long}. Is it so?")], "item_id int, text string")
    docs = documents(spark, f"{long}. Is it thus?", f"{' '.join(long.split()[:25])}. Is it so?")
    assert [r["doc_id"] for r in d.contaminated(docs, items).collect()] == [0]
    apart = spark.createDataFrame([(1, long, "Is it so?")], "item_id int, text string, answer string")
    assert d.contaminated(docs, apart, answer_col="answer").count() == 0


def test_odd_documents_and_items(spark):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five one two"), (3, "a b")], "item_id int, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in d.contaminated(odd_documents(spark), items).collect())
    assert got == [(2, 3), (4, 3), (4, 3)]
    assert d.contaminated(odd_documents(spark), items.limit(0)).count() == 0
    assert d.contaminated(documents(spark, "x").limit(0), items).count() == 0
