"""Benchmark items that occur in training texts.

Test items go into a BM25 inverted index.  Every passage of every text is a query: passages
overlap so that each stretch as long as the longest item lies whole in one of them.  An item's
score is the share of its own full score that a passage reaches, and a block-max WAND search
finds all items above a threshold.  These are then verified: both the question and the answer
must share most of their five-word shingles with the passage.  Where an item's answer is only
taken to be its last sentence, it is enough that the item as a whole shares most of its shingles.

Most passages are turned away before any search.  Words found in many items cannot bring any
item far; the index knows how far at most.  The search runs only where rarer words bring some
item over the rest of the threshold, which is added up for all passages of a text at once.

A large benchmark is searched as several indexes, one after another.  Words are counted over all
items beforehand, so what is found does not depend on how they are divided.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.shared import Shared, slices
from cardwatch.session import materialize

SHINGLE = 5
OVERLAP = 0.8
SCORE = 0.6
ITEMS_PER_INDEX = 50_000
K1, B = 1.2, 0.75
BLOCK = 64

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
LEAKS = "array<struct<item:string,score:double,question_overlap:double,answer_overlap:double>>"


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def shingles(of: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; all words together where there are fewer."""
    return {tuple(of[i : i + SHINGLE]) for i in range(max(1, len(of) - SHINGLE + 1))}


@dataclass(frozen=True)
class WordCounts:
    """Of all items with words: how many there are, their mean and greatest length, and how many have a word."""

    items: int
    mean: float
    longest: int
    spread: dict[str, int]

    @classmethod
    def of(cls, texts: list[list[str]]) -> WordCounts:
        sizes = [len(t) for t in texts]
        spread = Counter(w for t in texts for w in set(t))
        return cls(len(texts), sum(sizes) / max(1, len(sizes)), max(sizes, default=0), spread)


class ItemIndex:
    """BM25 inverted index over items given as ``(id, question, answer)``.

    A posting's weight is its part of the item's full score, so every item scores 1 at most.
    With ``whole_counts``, an item also counts as found when question and answer taken together
    are there, however the differences fall on the two.  ``counts`` covers all items where these are
    only some of them.
    """

    def __init__(
        self, items: list[tuple[Any, str, str]], least: float = SCORE, whole_counts: bool = False,
        counts: WordCounts | None = None,
    ):
        self.least = least
        self.whole_counts = whole_counts
        self.ids = [str(item) for item, _, _ in items]
        self.parts = [(words(question), words(answer)) for _, question, answer in items]
        texts = [question + answer for question, answer in self.parts]
        counts = counts or WordCounts.of(texts)
        self.longest = counts.longest
        self.postings: dict[str, list[tuple[int, float]]] = {}
        for item, text in enumerate(texts):
            weight = {
                w: math.log(1 + (counts.items - counts.spread[w] + 0.5) / (counts.spread[w] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / counts.mean))
                for w, n in Counter(text).items()
            }
            whole = sum(weight.values())
            for w, x in weight.items():
                self.postings.setdefault(w, []).append((item, x / whole))
        self.blocks = {
            w: [max(x for _, x in p[i : i + BLOCK]) for i in range(0, len(p), BLOCK)] for w, p in self.postings.items()
        }
        self.top = {w: max(b) for w, b in self.blocks.items()}
        self.common_share = self._part_rare_words()

    def _part_rare_words(self) -> float:
        """Lay out the postings of rare words as arrays; return the most that other words give an item.

        Words count as common by how many items have them, until an item would get a third of
        the threshold from them.
        """
        reached, common, share = np.zeros(len(self.ids)), set(), 0.0
        for w in sorted(self.postings, key=lambda w: (-len(self.postings[w]), w)):
            for item, x in self.postings[w]:
                reached[item] += x
            if reached.max() > self.least / 3:
                break
            common.add(w)
            share = float(reached.max())
        rare = [w for w in self.postings if w not in common]
        self.rare = {w: i for i, w in enumerate(rare)}
        self.rare_sizes = np.array([len(self.postings[w]) for w in rare], dtype=np.int64)
        self.rare_starts = np.cumsum(self.rare_sizes) - self.rare_sizes
        self.rare_items = np.array([item for w in rare for item, _ in self.postings[w]], dtype=np.int64)
        self.rare_weights = np.array([x for w in rare for _, x in self.postings[w]])
        return share

    def _promising(self, said: list[str]) -> np.ndarray:
        """Passages in which some item can reach the threshold.

        Passage ``i`` spans the stretches ``i`` and ``i + 1``, each as long as the longest item.
        """
        get = self.rare.get
        known = np.array([get(w, -1) for w in said], dtype=np.int64)
        places = np.flatnonzero(known >= 0)
        once = np.unique(places // self.longest * len(self.rare) + known[places])
        stretches, known = np.divmod(once, max(1, len(self.rare)))
        sizes = self.rare_sizes[known]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        postings = np.repeat(self.rare_starts[known], sizes) + within
        # Added up per item and stretch; the stretches of an item lie next to each other.
        stride = len(said) // self.longest + 2
        cells = self.rare_items[postings] * stride + np.repeat(stretches, sizes)
        cells, at = np.unique(cells, return_inverse=True)
        reached = np.bincount(at, self.rare_weights[postings], minlength=len(cells))
        following = np.zeros(len(cells))
        if len(cells) > 1:
            following[:-1] = np.where(np.diff(cells) == 1, reached[1:], 0)
        enough = reached + following + self.common_share >= self.least - 1e-9
        alone = reached + self.common_share >= self.least - 1e-9
        first = cells % stride
        return np.unique(np.concatenate([first[enough], np.maximum(first[alone] - 1, 0)]))

    def search(self, query: set[str]) -> list[tuple[int, float]]:
        """All items that score at least the threshold for the words of ``query``, by block-max WAND."""
        lists = [(w, self.postings[w]) for w in sorted(query) if w in self.postings]
        possible = self.least - 1e-9  # bounds are sums in another order than scores
        at = {w: 0 for w, _ in lists}
        found = []
        while True:
            lists = [(w, p) for w, p in lists if at[w] < len(p)]
            lists.sort(key=lambda x: x[1][at[x[0]]][0])
            bound, last = 0.0, None
            for k, (w, _) in enumerate(lists):
                bound += self.top[w]
                if bound >= possible:
                    last = k
                    break
            if last is None:
                return found
            pivot = lists[last][1][at[lists[last][0]]][0]
            while last + 1 < len(lists) and lists[last + 1][1][at[lists[last + 1][0]]][0] == pivot:
                last += 1
            block_bound, block_end = 0.0, math.inf
            for w, p in lists[: last + 1]:
                place = bisect_left(p, (pivot,))
                if place < len(p):
                    block_bound += self.blocks[w][place // BLOCK]
                    block_end = min(block_end, p[min(len(p), (place // BLOCK + 1) * BLOCK) - 1][0] + 1)
            if block_bound >= possible:
                reached = []
                for w, p in lists[: last + 1]:
                    at[w] = bisect_left(p, (pivot,), at[w])
                    if at[w] < len(p) and p[at[w]][0] == pivot:
                        reached.append(p[at[w]][1])
                        at[w] += 1
                score = math.fsum(reached)
                if score >= self.least:
                    found.append((pivot, score))
            else:  # no item can pass before the first of these blocks ends or another list begins
                beyond = lists[last + 1][1][at[lists[last + 1][0]]][0] if last + 1 < len(lists) else math.inf
                onward = max(pivot + 1, min(block_end, beyond))
                for w, p in lists[: last + 1]:
                    at[w] = bisect_left(p, (onward,), at[w])

    def leaks(self, text: str, overlap: float = OVERLAP) -> list[dict[str, Any]]:
        """Verified items in ``text`` with their best score and overlaps, in the order of the index."""
        if not self.longest:
            return []
        found: dict[int, dict[str, Any]] = {}
        said = words(text)
        for i in self._promising(said):
            passage = said[i * self.longest : (i + 2) * self.longest]
            hits = self.search(set(passage))
            there = shingles(passage) if hits else set()
            for item, score in hits:
                question, answer = self.parts[item]
                shares = [self._share(part, passage, there) for part in (question, answer)]
                held = min(shares)
                if self.whole_counts:
                    held = max(held, self._share(question + answer, passage, there))
                if held >= overlap and score > found.get(item, {"score": 0})["score"]:
                    found[item] = {
                        "item": self.ids[item], "score": score,
                        "question_overlap": shares[0], "answer_overlap": shares[1],
                    }
        return [found[item] for item in sorted(found)]

    @staticmethod
    def _share(part: list[str], passage: list[str], there: set[tuple[str, ...]]) -> float:
        """Share of the shingles of a question or answer that a passage has; 1 where it has no words."""
        if not part:
            return 1.0
        if len(part) < SHINGLE:
            size = len(part)
            return float(any(passage[i : i + size] == part for i in range(len(passage) - size + 1)))
        own = shingles(part)
        return len(own & there) / len(own)


def _question_and_answer(text: str) -> tuple[str, str]:
    """An item's text parted before its last sentence; one sentence is all question."""
    sentences = _SENTENCE_END.split(text.strip())
    return " ".join(sentences[:-1]) or text, sentences[-1] if len(sentences) > 1 else ""


def item_indexes(
    items: DataFrame, id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
    per_index: int = ITEMS_PER_INDEX,
) -> Iterator[ItemIndex]:
    """Indexes over all items, each with about ``per_index`` of them so that it fits a broadcast.

    Without an answer column, the last sentence of an item is its answer, and the item as a whole
    counts too.  Items without words are left out.
    """
    columns = [F.col(id_col).cast("string").alias("id"), F.col(question_col).alias("question")]
    columns.append((F.col(answer_col) if answer_col else F.lit(None).cast("string")).alias("answer"))
    items = items.select(*columns, _words_of(F.concat_ws(" ", "question", "answer")).alias("words")).where(F.size("words") > 0)
    items = materialize(items.withColumn("hash", F.xxhash64("id", "question")), "benchmark_items")
    size = F.size("words")
    count, total, longest = items.agg(F.count(size), F.sum(size), F.max(size)).first()
    said = items.select("hash", F.explode(F.array_distinct("words")).alias("word"))
    spread = materialize(said.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "benchmark_words")
    parts = -(-count // per_index)
    for part in range(parts):
        within = F.pmod("hash", F.lit(parts)) == part
        rows = items.where(within).select("id", "question", "answer").orderBy("id", "question").collect()
        split = [
            (r["id"], *((r["question"] or "", r["answer"] or "") if answer_col else _question_and_answer(r["question"])))
            for r in rows
        ]
        known = spread.join(said.where(within).select("word").distinct(), "word", "left_semi")
        counts = WordCounts(count, total / count, longest, dict(map(tuple, known.collect())))
        yield ItemIndex(split, whole_counts=answer_col is None, counts=counts)


def _words_of(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def split(batch: pa.Array) -> pa.Array:
        return pa.array([words(t.as_py()) for t in batch], pa.list_(pa.string()))

    return split(text)


def _leaks_of_index(text: Column, shared: Shared) -> Column:
    number = pa.float64()
    kind = pa.list_(pa.struct(
        [("item", pa.string()), ("score", number), ("question_overlap", number), ("answer_overlap", number)]
    ))

    @F.arrow_udf(LEAKS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([shared.value.leaks(t.as_py() or "") for t in batch], kind)

    return search(text)


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
    per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """One row per document and test item found in it, with score and overlaps.

    Columns: the document's id, the item's id, ``score`` (share of the item's BM25 score),
    ``question_overlap`` and ``answer_overlap``.  NULL and empty texts hold nothing, and without
    items there are no rows; repeated documents and repeated items give repeated rows.  Other
    columns are ignored, so their names cannot clash.
    """
    spark = docs.sparkSession
    columns = [
        F.col(id_col), F.col("leak.item").cast(items.schema[item_id_col].dataType).alias(item_id_col),
        "leak.score", "leak.question_overlap", "leak.answer_overlap",
    ]
    found = docs.select(F.col(id_col), F.explode(F.array().cast(LEAKS)).alias("leak")).select(*columns)
    for index in item_indexes(items, item_id_col, question_col, answer_col, per_index):
        shared = Shared(spark, index)
        leaks = docs.select(F.col(id_col), F.explode(_leaks_of_index(F.col(text_col), shared)).alias("leak"))
        found = found.unionByName(materialize(leaks.select(*columns), "benchmark_leaks"))
        shared.release()
    return found


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text",
    item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
    per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """The documents that hold no test item, with all their columns; NULL and empty texts stay."""
    shared = None
    for index in item_indexes(items, item_id_col, question_col, answer_col, per_index):
        if shared:
            docs = materialize(docs, "uncontaminated")
            shared.release()
        shared = Shared(docs.sparkSession, index)
        docs = docs.where(F.size(_leaks_of_index(F.col(text_col), shared)) == 0)
    return docs
