"""Fingerprints of texts whose agreement estimates how alike the texts are, words counted with their number.

A text is a weighted set: its words, each as often as it occurs.  Consistent weighted sampling draws
from that set again and again, with the same random numbers for the same word everywhere: two gamma
variables and a uniform one per word and draw decide which word and which quantised weight wins.
Two texts win with the same pair as often as their generalised Jaccard similarity says, the sum of the
smaller weights over the sum of the larger ones.  A fingerprint keeps 16 bits of each winner.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import SLICE_ROWS

SAMPLES = 128
#: Weighted words whose draws a task keeps; each takes eight bytes a sample.
KEPT_DRAWS = 1 << 17


def _exponentials(keys: np.ndarray, samples: int, which: int) -> np.ndarray:
    """Exponential variables that depend on the key, the sample and ``which`` of a word's variables it is."""
    x = keys ^ _mixed(np.arange(which * samples + 1, (which + 1) * samples + 1, dtype=np.uint64))
    # Keys are hashes already, and only the upper bits are used, so less mixing than below will do.
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x >>= np.uint64(11)
    u = x.astype(np.float64)
    u += 0.5
    u *= 2.0**-53
    np.log(u, out=u)
    return np.negative(u, out=u)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: 64 well-mixed bits for each number."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def draws(words: list[tuple[bytes, int]], samples: int = SAMPLES) -> np.ndarray:
    """For each weighted word and sample its score, the smallest of which wins.

    Both gamma variables of shape 2 are sums of two exponential ones.  Chosen as here, a word that occurs
    once scores just the first of them, so most words need no more.

    The lowest 16 bits of a score hold the mark of the word and its quantised weight; as the last bits of
    a 64-bit float they do not affect which score is smaller.
    """
    keys = np.array([xxhash.xxh64_intdigest(w) for w, _ in words], np.uint64)[:, None]
    weights = np.array([n for _, n in words], np.float64)
    score = _exponentials(keys, samples, 0)
    bits = score.view(np.uint64)
    marks = np.broadcast_to(_mixed(keys ^ _mixed(np.ones(1, np.uint64))) >> np.uint64(48), bits.shape)
    often = np.flatnonzero(weights > 1)
    if len(often):
        marks = marks.copy()
        part, once = keys[often], score[often]
        gamma = once + _exponentials(part, samples, 1)
        rest = _exponentials(part, samples, 2)
        rate = np.log(gamma / once) + rest  # the other gamma variable; rest / rate is uniform
        step = np.floor((np.log(weights[often])[:, None] + rest) / rate)
        score[often] = gamma * np.exp(rest - rate * (step + 1))
        marks[often] = _mixed(part ^ _mixed(step.astype(np.uint64) + np.uint64(1))) >> np.uint64(48)
    bits &= ~np.uint64(0xFFFF)
    bits |= marks
    return score


class Sampler:
    """Fingerprints texts; keeps the draws of recent words, which occur again and again."""

    def __init__(self, samples: int = SAMPLES, kept: int = KEPT_DRAWS):
        self.samples, self.kept = samples, kept
        self.rows: dict[tuple[bytes, int], int] = {}
        self.scores = np.empty((kept, samples))

    def _draw(self, words: list[tuple[bytes, int]]) -> None:
        """Make ``scores`` hold the draws of ``words``, of which there are at most ``kept``."""
        new = words if not self.rows else [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > self.kept:
            self.rows, new = {}, words
        start = len(self.rows)
        for at in range(0, len(new), 512):
            part = new[at : at + 512]
            self.scores[start + at : start + at + len(part)] = draws(part, self.samples)
        self.rows.update((w, start + i) for i, w in enumerate(new))

    def fingerprints(self, texts: list[str]) -> list[bytes]:
        """The marks of each text's winners, as little-endian unsigned 16-bit integers."""
        weighted = [list(Counter(t.encode().split()).items()) for t in texts]
        together = set().union(*weighted)
        at_once = len(together) <= self.kept
        if at_once:
            self._draw(list(together))
        return [self._fingerprint(words, drawn=at_once) for words in weighted]

    def _fingerprint(self, words: list[tuple[bytes, int]], drawn: bool) -> bytes:
        best = np.full(self.samples, np.inf)
        for at in range(0, len(words), self.kept // 8):
            part = words[at : at + self.kept // 8]
            if not drawn:
                self._draw(part)
            np.minimum(best, self.scores.take([self.rows[w] for w in part], axis=0).min(axis=0), out=best)
        return (best.view(np.uint64) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def fingerprints(*texts: Column, samples: int = SAMPLES) -> Column:
    """Column expression: an array with the fingerprint of each of ``texts``, two bytes a sample.

    Words are what white space of ASCII parts.  NULL, empty and blank texts have no words and share the
    fingerprint of zeros, so they are alike.
    """

    @F.arrow_udf("array<binary>")
    def marks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        sampler = Sampler(samples)
        for batch in batches:
            batch = batch if isinstance(batch, tuple) else (batch,)  # Spark passes a single column as it is
            for at in range(0, len(batch[0]), SLICE_ROWS):
                given = [[t or "" for t in column.slice(at, SLICE_ROWS).to_pylist()] for column in batch]
                different = list(set().union(*given))
                marked = dict(zip(different, sampler.fingerprints(different)))
                yield pa.array([[marked[t] for t in row] for row in zip(*given)], pa.list_(pa.binary()))

    return marks(*texts)


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """Column expression: the fingerprint of one text."""
    return fingerprints(text, samples=samples)[0]


def likeness(a: Column, b: Column) -> Column:
    """Column expression: the share of samples in which two fingerprints of one length agree (0 to 1)."""

    @F.arrow_udf("double")
    def agreeing(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [None if x is None or y is None else float(np.mean(np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2"))) for x, y in pairs],
            pa.float64(),
        )

    return agreeing(a, b)


def fingerprint_documents(
    docs: DataFrame, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``fingerprint``.

    Repeated rows stay repeated; other columns are ignored, so their names cannot clash; an empty table
    gives an empty one.
    """
    return docs.select(F.col(id_col), fingerprint(F.col(text_col), samples).alias("fingerprint"))
