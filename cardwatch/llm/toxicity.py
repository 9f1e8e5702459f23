"""Toxicity scores from a weighted lexicon that tolerates disguised spelling.

Texts are folded first: lower case, decorated letters, letters of other scripts that look Latin,
and digits that stand for letters all become one spelling, and invisible characters go.  Accented
letters stay, as they tell words apart.  An Aho-Corasick automaton then finds the lexicon's
word beginnings in one pass; hits inside an exception phrase do not count.  The summed weights,
divided by the square root of the number of words, give the score through a logistic curve.

``learn_lexicon`` takes entries, weights, exceptions and the curve from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.sampling import labelled_sample
from cardwatch.llm.shared import Shared, slices
from cardwatch.session import materialize

#: Cyrillic and Greek small letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "ѵ": "v", "х": "x", "у": "y",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s"}
#: The digit 1 stands for i and for l, so both become i.
MERGED = {"l": "i", "ӏ": "i"}

_SPELLING = HOMOGLYPHS | SUBSTITUTES | MERGED


class _Folding(dict):
    """Translation table that works out the folded spelling of a character when it is first seen."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        self[code] = "".join(_SPELLING.get(c, c) for c in plain if unicodedata.category(c) not in ("Mn", "Me", "Cf"))
        return self[code]


_FOLD = _Folding()
_WORD = re.compile(r"[^\W_]+")
PREFIX_CHARS = range(3, 13)


def fold(text: str) -> str:
    """Words of ``text`` in folded spelling, each with one space before it and one after the last."""
    return " " + " ".join(_WORD.findall(text.translate(_FOLD))) + " "


class Lexicon:
    """Weighted word beginnings, exception phrases and the logistic curve's slope and offset.

    Entries and exceptions are in folded spelling; an entry starts with a space.
    """

    def __init__(self, weights: dict[str, float], exceptions: list[str] = (), slope: float = 4.0, offset: float = -1.0):
        self.weights, self.exceptions, self.slope, self.offset = weights, list(exceptions), slope, offset

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("weights", "exceptions", "slope", "offset")}

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, folded: str) -> list[tuple[int, float]]:
        """Start and weight of each entry found outside exception phrases."""
        if not len(self.automaton):
            return []
        found, allowed = [], []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end + 1 - size
            if weight is None:
                allowed.append((start, end))
            else:
                found.append((start, weight))
        if allowed:
            allowed.sort()
            starts = [a for a, _ in allowed]
            reach = list(accumulate((b for _, b in allowed), max))  # how far the exceptions up to each one go
            found = [(at, w) for at, w in found if not (i := bisect_right(starts, at)) or reach[i - 1] <= at]
        return found

    def density(self, text: str) -> float:
        folded = fold(text)
        return sum(w for _, w in self.hits(folded)) / math.sqrt(max(1, folded.count(" ") - 1))

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * self.density(text) + self.offset))))


def _frequencies(
    sample: DataFrame, features: Callable[[str], set[str]], kept: Column
) -> dict[str, tuple[int, int]]:
    """In how many toxic and other texts of the sample each feature occurs, where ``kept`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for feature in features(text):
                    seen.setdefault(feature, [0, 0])[0 if toxic else 1] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), *(pa.array([n[i] for n in seen.values()], pa.int64()) for i in (0, 1))],
            names=["feature", "toxic", "other"],
        )

    counts = (
        sample.mapInArrow(count, "feature string, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(kept)
    )
    return {r["feature"]: (r["toxic"], r["other"]) for r in counts.collect()}


def _likelihood_ratio(found: tuple[int, int], sizes: tuple[int, int]) -> float:
    """Statistic (G) for a feature being equally frequent in two groups of texts; large when it is not."""
    share = sum(found) / sum(sizes)
    cells = [(n, size * share) for n, size in zip(found, sizes)]
    cells += [(size - n, size * (1 - share)) for n, size in zip(found, sizes)]
    return 2 * sum(n * math.log(n / expected) for n, expected in cells if n)


def _beginnings(text: str) -> set[str]:
    words = set(fold(text).split())
    return {" " + w[:n] for w in words for n in PREFIX_CHARS if n <= len(w)}


def _phrases(lexicon: Lexicon) -> Callable[[str], set[str]]:
    """Feature: each hit's word together with the word before it, and with the word after it."""

    def around(text: str) -> set[str]:
        folded, found = fold(text), set()
        for at, _ in lexicon.hits(folded):
            end = folded.index(" ", at + 1)
            if at:
                found.add(folded[folded.rindex(" ", 0, at) : end + 1])
            if end + 1 < len(folded):
                found.add(folded[at : folded.index(" ", end + 1) + 1])
        return found

    return around


def _distinct_texts(sample: DataFrame) -> DataFrame:
    """One text of each group of copies: those whose smallest hash of five words is the same."""
    words = F.split(F.lower("text"), r"\s+")
    return (
        sample.withColumn("_words", words)
        .withColumn("_least", F.array_min(F.transform("_words", lambda _, i: F.xxhash64(F.slice("_words", i + 1, 5)))))
        .dropDuplicates(["_least"])
        .drop("_words", "_least")
    )


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    per_label: int = 3000, least_share: float = 0.01, least_weight: float = 3.0, least_evidence: float = 20.0,
) -> Lexicon:
    """Fit a lexicon to about ``per_label`` toxic and as many other labelled documents.

    An entry is a word beginning that at least ``least_share`` of the toxic texts hold (three at
    least) and that is ``exp(least_weight)`` times as frequent there as elsewhere; copies of a
    text count once.  The difference must have a likelihood ratio statistic of ``least_evidence``,
    which chance alone gives to about one beginning in 100,000.  Of beginnings nested in one another
    the one with most evidence is the entry, the longest in ties.  A phrase of two words with a hit becomes an exception when three other
    texts or more hold it and toxic ones do not hold it more often.  Without labelled documents
    the lexicon is empty.
    """
    chosen = labelled_sample(labels, label_col, id_col, per_label).select(
        F.col(id_col).alias("_id"), (F.col(label_col) > 0).alias("toxic")
    )
    sample = materialize(
        _distinct_texts(
            docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .where(F.length("text") > 0)
            .join(F.broadcast(chosen), "_id")
            .select("toxic", "text")
        ),
        "labelled_texts",
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(True, 0), sizes.get(False, 0)

    def weight(found: tuple[int, int]) -> float:
        return math.log((found[0] + 0.5) / (toxic + 1)) - math.log((found[1] + 0.5) / (other + 1))

    found = _frequencies(sample, _beginnings, F.col("toxic") >= max(3, math.ceil(least_share * toxic)))
    evidence = {e: _likelihood_ratio(n, (toxic, other)) for e, n in found.items() if weight(n) >= least_weight}
    weights: dict[str, float] = {}
    extended: set[str] = set()
    for entry in sorted(evidence, key=lambda e: (-evidence[e], -len(e), e)):
        beginnings = {entry[:n] for n in range(2, len(entry) + 1)}
        if evidence[entry] >= least_evidence and entry not in extended and not beginnings & weights.keys():
            weights[entry] = weight(found[entry])
            extended |= beginnings
    lexicon = Lexicon(weights)
    phrases = _frequencies(sample, _phrases(lexicon), F.col("other") >= 3)
    lexicon = Lexicon(weights, [phrase for phrase, n in phrases.items() if weight(n) <= 0])
    lexicon.slope, lexicon.offset = _fit_curve(sample, lexicon)
    return lexicon


def _fit_curve(sample: DataFrame, lexicon: Lexicon, steps: int = 50, penalty: float = 1e-5) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the sample's densities, both classes weighing the same."""
    density = F.arrow_udf(
        lambda texts: pa.array([lexicon.density(t.as_py()) for t in texts], pa.float64()), "double"
    )
    rows = sample.select("toxic", density("text").alias("density")).toArrow()
    y, x = rows["toxic"].to_numpy().astype(float), rows["density"].to_numpy()
    if not len(x) or y.min() == y.max():
        return 4.0, -1.0
    share = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    design, fitted = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        slope = design.T @ (share * (y - p)) - penalty * fitted
        bend = (design * (share * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        fitted += np.linalg.solve(bend, slope)
    return float(fitted[0]), float(fitted[1])


def toxicity_score(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Column expression: how likely ``text`` is toxic, 0 to 1; NULL is scored as an empty text."""
    shared = Shared(spark, lexicon)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([shared.value.score(t.as_py() or "") for t in batch], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` and ``predicted`` (1 from a score of 0.5 on).

    NULL and empty texts get the score of a text without hits; repeated rows stay repeated;
    other columns are ignored, so their names cannot clash.
    """
    return docs.select(
        F.col(id_col), toxicity_score(docs.sparkSession, F.col(text_col), lexicon).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
