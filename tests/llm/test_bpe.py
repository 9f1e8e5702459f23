"""Token counts and codec against the tokenizer libraries, on texts with awkward borders."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm.bpe import WHITE_SPACE, Vocabulary
from cardwatch.llm.bpe_codec import decode_documents, decode_ids, encode_documents, encode_text
from cardwatch.llm.token_counts import count_tokens, token_counts
from tests.llm.inputs import documents, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = ["a", "B", "é", "ç'st", " ", "  ", "\n", "\t1", "2", "漢字", "<|endoftext|>", "'s", "!!", "\x1f", "　", "😀"]
texts = st.lists(st.sampled_from(PIECES), max_size=80).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(f"{FOLDER}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.from_tiktoken(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


def test_white_space_is_the_unicode_property():
    import regex

    assert {chr(i) for i in range(0x10000) if regex.match(r"\p{White_Space}", chr(i))} == WHITE_SPACE


def test_counts_by_chunks_equal_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")

    @settings(max_examples=200, deadline=None)
    @given(texts, st.sampled_from([(20, 3), (40, 16), (10_000, 256)]))
    def check(text, sizes):
        assert count_tokens(vocabulary, text, *sizes) == len(library.encode(text, add_special_tokens=False).ids)

    check()


def test_chunks_without_a_common_boundary(vocabulary):
    for text in ("a" * 3000, " " * 3000, "漢" * 1000):
        assert count_tokens(vocabulary, text, 100, 10) == count_tokens(vocabulary, text)


def test_tree_encoding_round_trips(ranks):
    @settings(max_examples=200, deadline=None)
    @given(texts, st.sampled_from([(5, 1), (30, 4), (10_000, 32)]))
    def check(text, sizes):
        ids = encode_text(ranks, text, *sizes)
        assert ids.tolist() == ranks.encoding.encode_ordinary(text)
        assert decode_ids(ranks, ids, 7) == text.encode()

    check()


def test_token_counts_of_odd_documents(spark, vocabulary):
    got = {tuple(r) for r in token_counts(odd_documents(spark), vocabulary).collect()}
    assert {(0, 0, 0, False), (1, 0, 0, False), (4, 3, 2, False)} <= got
    assert token_counts(odd_documents(spark), vocabulary).where("doc_id = 4").count() == 2
    assert token_counts(documents(spark, "x").limit(0), vocabulary).count() == 0


def test_codec_of_odd_documents(spark, ranks):
    docs = odd_documents(spark)
    rows = decode_documents(encode_documents(docs, ranks), ranks).collect()
    want = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert len(rows) == 6 and all(bytes(r["content"]) == want[r["doc_id"]] for r in rows)
    ids = next(np.frombuffer(r["ids"], "<u4").tolist() for r in rows if r["doc_id"] == 4)
    assert ids == ranks.encoding.encode_ordinary("a b")
