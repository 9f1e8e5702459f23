"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts up to three bytes long holds how often each byte
followed.  A byte costs ``-log2`` of its share in the longest context the language knows; when
it never followed there, an escape is paid and the next shorter context is asked, down to an
equal chance for all 256 bytes.  The language with the shortest code for the whole text wins.

The statistics are frozen after training, so the cost of a byte depends only on the three
bytes before it.  ``LanguageModel`` holds costs only for what a language has seen, so all contexts
fit however many languages there are.  The different four-byte runs of many texts are looked up
once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.sampling import labelled_sample
from cardwatch.llm.shared import Shared, slices

ORDER = 3
START = b"\n" * ORDER  # what stands before a text
SLICE_BYTES = 1 << 20
UNSEEN_BITS = 8.0  # a byte that a language has never seen
UNDETERMINED = "und"


class LanguageModel:
    """Code lengths in bits by context, byte and language.

    ``levels`` has four arrays for each context length, shortest first: what was seen (context and
    next byte), its cost, the contexts, and the cost of an escape from them.  Bytes are packed into a
    number, which is multiplied by the count of languages and added to the language's own number.
    """

    def __init__(self, languages: list[str], levels: list[tuple[np.ndarray, ...]]):
        self.languages, self.levels = languages, levels

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last of each four packed bytes after the other three, by language."""
        number = np.arange(len(self.languages))
        bits = np.full((len(grams), len(number)), UNSEEN_BITS)
        for length, (seen, cost, contexts, escape) in enumerate(self.levels):
            end = grams & (1 << 8 * (length + 1)) - 1
            place, found = _find(seen, end[:, None] * len(number) + number)
            out, known = _find(contexts, (end >> 8)[:, None] * len(number) + number)
            bits = np.where(found, cost[place], bits + np.where(known, escape[out], 0))
        return bits

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language needs for each whole text: a row per text, a column per language."""
        padded = [START + text.encode() for text in texts]
        data, ends = np.frombuffer(b"".join(padded), np.uint8), np.cumsum([len(p) for p in padded])
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data) - ORDER, SLICE_BYTES):
            grams = _packed(data[at : at + SLICE_BYTES + ORDER])
            place = np.arange(at, at + len(grams))
            text = np.searchsorted(ends, place, side="right")
            within = place + ORDER < ends[text]
            distinct, which = np.unique(grams[within], return_inverse=True)
            costs = self.costs(distinct.astype(np.int64))
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text[within], costs[which, k], minlength=len(texts))
        return total


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in sorted ``keys``, and whether it is there at all."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _packed(data: np.ndarray) -> np.ndarray:
    """Every four neighbouring bytes as one number."""
    b = data.astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each four bytes follow each other, by language, over the rows of one task."""
    found: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found.setdefault(lang, []).append(_packed(np.frombuffer(START + text.encode(), np.uint8)))
    for lang, grams in found.items():
        gram, n = np.unique(np.concatenate(grams), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
            names=["lang", "gram", "n"],
        )


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    per_language: int = 200,
) -> LanguageModel | None:
    """Fit a model on about ``per_language`` documents of each language; None when there are none."""
    sample = labelled_sample(docs.where(F.length(text_col) > 0), lang_col, id_col, per_language)
    counts = (
        sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counts.num_rows:
        return None
    languages = sorted(counts["lang"].unique().to_pylist())
    lang = np.searchsorted(np.array(languages), np.array(counts["lang"].to_pylist()))
    gram, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    levels = []
    for length in range(ORDER + 1):
        end = gram & (1 << 8 * (length + 1)) - 1
        seen, at = np.unique(end * len(languages) + lang, return_inverse=True)
        times = np.bincount(at, n)
        inside = (seen // len(languages) >> 8) * len(languages) + seen % len(languages)
        contexts, at = np.unique(inside, return_inverse=True)
        kinds = np.bincount(at)
        total = np.bincount(at, times) + kinds
        levels.append((seen, -np.log2(times / total[at]), contexts, -np.log2(kinds / total)))
    return LanguageModel(languages, levels)


def predicted_language(spark: SparkSession, text: Column, model: LanguageModel | None) -> Column:
    """Column expression: struct of ``lang`` and ``score``, the language's probability given the code lengths."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = Shared(spark, model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = shared.value.languages
        for batch in slices(batches):
            names, scores = [], []
            for bits in shared.value.code_lengths([text.as_py() or "" for text in batch]):
                best = int(bits.argmin())
                names.append(languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"]
            )

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1).

    NULL texts and texts without a letter are ``und`` with score 0, as is everything when the
    model had nothing to learn from.  Ties go to the language first in the alphabet; repeated
    rows stay repeated; other columns are ignored, so their names cannot clash.
    """
    guess = docs.select(
        F.col(id_col), predicted_language(docs.sparkSession, F.col(text_col), model).alias("guess")
    )
    return guess.select(id_col, F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
