"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Encoding is a monoid over text pieces: a long text is halved down to leaves, each leaf is
encoded, and neighbours are joined by encoding again only a window around their border.  The
window grows until both of its ends are boundaries in any context (``bpe.is_stable_cut``), so
the tokens outside are those of the joined text.  Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bpe import Vocabulary, is_stable_cut
from cardwatch.llm.shared import Shared, slices

LEAF_CHARS = 16_384
WINDOW_CHARS = 32


def encode_text(vocabulary: Vocabulary, text: str, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS) -> np.ndarray:
    """Token ids of ``text`` as unsigned 32-bit integers."""

    def encode(start: int, end: int) -> np.ndarray:
        return vocabulary.encode(text[start:end]).astype("<u4")

    def tree(start: int, end: int) -> np.ndarray:
        if end - start <= leaf:
            return encode(start, end)
        middle = (start + end) // 2
        return join(tree(start, middle), tree(middle, end), start, middle, end)

    def join(left: np.ndarray, right: np.ndarray, start: int, middle: int, end: int) -> np.ndarray:
        low = outward(middle, -1, start)
        high = outward(middle, 1, end)
        keep_left = len(left) - tokens_over(left[::-1], text[low:middle])
        keep_right = tokens_over(right, text[middle:high])
        return np.concatenate([left[:keep_left], encode(low, high), right[keep_right:]])

    def outward(middle: int, step: int, stop: int) -> int:
        """End of the window on one side: the nearest stable cut beyond it, or the edge of that side."""
        at = middle + step * window
        while (at - stop) * step < 0:
            if is_stable_cut(text, at):
                return at
            at += step
        return stop

    def tokens_over(ids: np.ndarray, covered: str) -> int:
        """How many of the first ``ids`` make up ``covered``, which ends at a token boundary."""
        size, taken, step = len(covered.encode()), 0, 256
        while size > 0:
            reach = np.cumsum(vocabulary.token_bytes[ids[taken : taken + step]])
            inside = int(np.searchsorted(reach, size, side="right"))
            size -= int(reach[inside - 1]) if inside else 0
            taken, step = taken + inside, step * 2
        return taken

    return tree(0, len(text))


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, leaf: int = LEAF_CHARS) -> bytes:
    """Bytes that ``ids`` stand for."""
    if len(ids) <= leaf:
        return vocabulary.encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_ids(vocabulary, ids[:middle], leaf) + decode_ids(vocabulary, ids[middle:], leaf)


def encoded(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Column expression: the ids of ``text`` packed as little-endian unsigned 32-bit integers."""
    shared = Shared(spark, vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([encode_text(shared.value, t.as_py() or "").tobytes() for t in batch], pa.binary())

    return encode(text)


def decoded(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Column expression: the bytes that packed ``ids`` stand for (NULL gives none)."""
    shared = Shared(spark, vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array(
                [decode_ids(shared.value, np.frombuffer(x.as_py() or b"", "<u4")) for x in batch], pa.binary()
            )

    return decode(ids)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``ids``, its packed token ids.

    NULL and empty texts have no ids (an empty value, not NULL); repeated rows stay repeated;
    other columns are ignored, so their names cannot clash.
    """
    return docs.select(F.col(id_col), encoded(docs.sparkSession, F.col(text_col), vocabulary).alias("ids"))


def decode_documents(tokens: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``encode_documents``: its id, ``ids`` and ``content``, the text's UTF-8 bytes."""
    return tokens.select(F.col(id_col), "ids", decoded(tokens.sparkSession, F.col("ids"), vocabulary).alias("content"))
