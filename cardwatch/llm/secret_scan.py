"""Secrets in texts: known forms by pattern, other random strings by how badly they tokenise.

A vocabulary learned from ordinary text covers words with few tokens and random strings with
many.  A long string with few characters per token is therefore reported as ``random``,
unless it has the form of a digest or of an identifier, which are no secrets.  Where a known
form covers a part of a long string, such as an access id joined to its key, the rest is judged
by itself.  So that ordinary words in a path or a name hide no random string beside them, the
pieces between separators are judged too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bpe import Vocabulary
from cardwatch.llm.shared import Shared, slices

#: Kinds of spans in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
MAX_CHARS_PER_TOKEN = 2.0
MASK = "<secret>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
LONG = 20
_LONG = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LONG},}}")
#: MD5, SHA-1 and SHA-2 digests in hex, subresource digests, UUIDs, ULIDs, IPFS content ids, plain
#: numbers, DNA and protein sequences, and formulas or paths of very short names.
_HARMLESS = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*"
    r"|0[0-9A-HJKMNP-TV-Z]{25}|Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}"
    r"|[acgtun]+|[ACDEFGHIKLMNPQRSTVWY]+|(?:[A-Za-z0-9]{0,3}[+/_=-])+[A-Za-z0-9]{0,3}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9_-]+)"
)
#: What a long string is made of: a UUID, what stands between separators, or a ruled line.
_PIECE = re.compile(
    r"(?<![A-Za-z0-9])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+|[+/_=-]{4,}"
)


def _uncovered(text: str, start: int, end: int, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Long parts of a string that no known span covers, without the character that joins them to one.

    ``known`` holds the spans that overlap the string, by start.
    """
    at = start
    for _, s, e in [*known, ("", end, end)]:
        first = at + (at > start and at < s and not text[at].isalnum())
        last = s - (s < end and first < s and not text[s - 1].isalnum())
        if last - first >= LONG:
            yield first, last
        at = max(at, e)


def _random_pieces(vocabulary: Vocabulary, text: str, limit: float) -> Iterator[tuple[int, int]]:
    """Long stretches of pieces of ``text`` that together have fewer characters per token than ``limit``.

    A random string may hold separators itself, so neighbouring pieces count together: a stretch
    ends where its tokens are furthest ahead of its characters.  Of the separators around it, one
    on each side is taken as its joint and the others as its own.
    """
    pieces = [m.span() for m in _PIECE.finditer(text)]
    tokens = vocabulary.encoding.encode_ordinary
    ahead = [
        -math.inf if not text[a].isalnum() or (b - a >= LONG and _HARMLESS.fullmatch(text, a, b))
        else limit * len(tokens(text[a:b])) - (b - a)
        for a, b in pieces
    ]
    first = 0
    while first < len(pieces):
        total, most, last, i = 0.0, 0.0, first, first
        while i < len(pieces) and total + ahead[i] >= 0:
            total += ahead[i]
            if total >= most:
                most, last = total, i
            i += 1
        start = min(pieces[first][0], pieces[first - 1][1] + 1) if first else 0
        end = max(pieces[last][1], pieces[last + 1][0] - 1) if last + 1 < len(pieces) else len(text)
        if most > 0 and end - start >= LONG and not _HARMLESS.fullmatch(text, start, end):
            yield start, end
        first = last + 1


def find_secrets(vocabulary: Vocabulary, text: str, limit: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then by kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    long = list(_LONG.finditer(text))
    found += [("hex", *h.span()) for m in long for h in _HEX.finditer(text, *m.span())]
    known, passed, over = sorted(found, key=lambda x: x[1]), 0, []
    for m in long:
        while passed < len(known) and known[passed][1] < m.end():
            over.append(known[passed])
            passed += 1
        over = [x for x in over if m.start() < x[2]]
        if _HARMLESS.fullmatch(m[0]):
            continue
        for start, end in _uncovered(text, *m.span(), over):
            part = text[start:end]
            if _HARMLESS.fullmatch(part):
                continue
            if end - start < limit * len(vocabulary.encoding.encode_ordinary(part)):
                found.append(("random", start, end))
            else:
                found += [("random", start + a, start + b) for a, b in _random_pieces(vocabulary, part, limit)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask_secrets(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by a mask."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Column expression: the secrets of ``text`` as an array of kind, start and end."""
    shared = Shared(spark, vocabulary)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            spans = (find_secrets(shared.value, t.as_py() or "") for t in batch)
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind)

    return scan(text)


def masked_text(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Column expression: ``text`` with its secrets masked; NULL stays NULL."""
    shared = Shared(spark, vocabulary)

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            texts = (t.as_py() for t in batch)
            yield pa.array([t and mask_secrets(t, find_secrets(shared.value, t)) for t in texts], pa.string())

    return mask(text)


def scan_secrets(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of kind, start and end (exclusive).

    NULL and empty texts have an empty array; repeated rows stay repeated; other columns are
    ignored, so their names cannot clash.
    """
    return docs.select(F.col(id_col), secret_spans(docs.sparkSession, F.col(text_col), vocabulary).alias("secrets"))
