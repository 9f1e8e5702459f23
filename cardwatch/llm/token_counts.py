"""Token counts of whole texts, huge ones by overlapping chunks.

A text longer than a chunk is encoded in chunks that overlap.  In each overlap both
encodings have token offsets; the chunks are spliced at an offset that both share and that is
a boundary in any context (``bpe.is_stable_cut``), so the sum equals the count of the whole
text.  When an overlap holds no such place, it is widened.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bpe import Vocabulary, is_stable_cut
from cardwatch.llm.shared import Shared, slices

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def count_tokens(vocabulary: Vocabulary, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``; at most a few chunks are encoded at a time."""
    encoding, special = vocabulary.encoding, tuple(vocabulary.special)

    def encode(start: int, end: int) -> tuple[list[int], list[int]]:
        ids = vocabulary.encode(text[start:end]).tolist()
        return ids, [start + at for at in encoding.decode_with_offsets(ids)[1]]

    if len(text) <= chunk:
        return len(vocabulary.encode(text))
    total, start, end = 0, 0, chunk
    ids, offsets = encode(start, end)
    since = 0  # tokens of this chunk before `since` were counted with the previous one
    while end < len(text):
        width, cut = overlap, None
        while cut is None:
            following = max(start, end - width)
            next_end = min(len(text), end + max(chunk, width) - overlap)
            next_ids, next_offsets = encode(following, next_end)
            shared = set(next_offsets)
            cut = next(
                (at for at in reversed(offsets[since + 1 :])
                 if following < at < end and at in shared and is_stable_cut(text, at, special)),
                None,
            )
            if cut is None and following == start:  # nothing to splice at: take both chunks as one
                break
            width *= 2
        if cut is not None:
            total += bisect_left(offsets, cut) - since
            since = bisect_left(next_offsets, cut)
        start, end, ids, offsets = following, next_end, next_ids, next_offsets
    return total + len(ids) - since


def token_count(spark: SparkSession, text: Column, vocabulary: Vocabulary, chunk: int = CHUNK_CHARS) -> Column:
    """Column expression: tokens in ``text`` (NULL counts as empty, so 0)."""
    shared = Shared(spark, vocabulary)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([count_tokens(shared.value, t.as_py() or "", chunk) for t in batch], pa.int64())

    return count(text)


def token_counts(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    NULL texts count as empty; repeated rows stay repeated; other columns are ignored, so
    their names cannot clash; an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(
            F.col(id_col),
            F.octet_length(text).cast("long").alias("n_bytes"),
            token_count(docs.sparkSession, F.col(text_col), vocabulary).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
