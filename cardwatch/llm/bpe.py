"""Byte-level BPE vocabularies, and the places where a text may be cut without changing its tokens.

A byte-level BPE encoder first splits a text with ``SPLIT_PATTERN`` and then merges bytes
inside each match, so tokens never cross a match boundary.  The pattern looks at most one
character ahead and never back.  Some boundaries therefore exist whatever surrounds them:
after a letter that no letter follows, after a digit that no digit follows, and between a
non-space and a space.  ``is_stable_cut`` recognises them; encoding the two sides apart and
concatenating gives the tokens of the whole.
"""

from __future__ import annotations

import base64
import json
import re
import unicodedata
from functools import cached_property

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters with the Unicode property White_Space, which ``\s`` stands for in the pattern.
WHITE_SPACE = frozenset("\t\n\v\f\r \x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}


#: A run of white space so long that the pattern, which looks for its last character, might exhaust its stack.
_LONG_BLANKS = re.compile(f"[{''.join(sorted(WHITE_SPACE))}]{{10000,}}")


class Vocabulary:
    """Ranks and special tokens of a vocabulary; small enough to broadcast (about 1 MB)."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.ranks = ranks
        self.special = special or {}

    @classmethod
    def from_tiktoken(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @classmethod
    def from_tokenizer_json(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE ``tokenizer.json`` whose ids follow the order of its merges.

        Such a file writes each byte as a printable character: printable Latin-1 bytes stand for
        themselves, the others follow from U+0100 on.
        """
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = spec["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"token ids do not follow the merge order: {path}")
        return cls({bytes(byte_of[c] for c in t): i for t, i in ids.items() if t not in special}, special)

    def __getstate__(self):
        return {"ranks": self.ranks, "special": self.special}

    @cached_property
    def encoding(self):
        """The tiktoken encoder, built once per Python process."""
        import tiktoken

        return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

    @cached_property
    def _single_piece(self):
        """An encoder that takes any text as one match of the pattern."""
        import tiktoken

        return tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str):
        """Token ids of ``text`` as an array; special strings become their tokens.

        The pattern takes a run of white space before other text but for its last character, and one at the end
        whole.  Very long runs are encoded so without the pattern.
        """
        import numpy as np

        parts, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(self.encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            parts.append(self._single_piece.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            at = end
        last = self.encoding.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last

    @cached_property
    def token_bytes(self):
        """Length in bytes of each token id."""
        import numpy as np

        sizes = np.zeros(max([-1, *self.ranks.values(), *self.special.values()]) + 1, dtype=np.int64)
        for token, i in self.ranks.items():
            sizes[i] = len(token)
        for text, i in self.special.items():
            sizes[i] = len(text.encode())
        return sizes


def is_stable_cut(text: str, at: int, special: tuple[str, ...] = ()) -> bool:
    """Whether ``text`` always has a token boundary before character ``at``, whatever is around it.

    ``special`` lists strings that encode to one token; a place inside one is no boundary.
    """
    before, after = text[at - 1], text[at]
    kind = unicodedata.category(before)[0]
    stable = (
        (before not in WHITE_SPACE and after in WHITE_SPACE)
        or (kind in "LN" and unicodedata.category(after)[0] != kind)
    )
    return stable and not any(s in text[max(0, at - len(s) + 1) : at + len(s) - 1] for s in special)
