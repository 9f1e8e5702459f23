"""Very long texts: right results, in time that grows with their length."""

import os
import time

import numpy as np
import pytest

from cardwatch.llm.bpe import Vocabulary
from cardwatch.llm.bpe_codec import decode_ids, encode_text
from cardwatch.llm.secret_scan import find_secrets
from cardwatch.llm.token_counts import count_tokens
from cardwatch.llm.toxicity import Lexicon

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("blanks", [" ", "\n"])
def test_a_million_blanks(blanks):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = Vocabulary.from_tokenizer_json(f"{FOLDER}/byte_bpe_50k.json")
    ranks = Vocabulary.from_tiktoken(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    library = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for text in (blanks * 1_000_000, "a b" + blanks * 1_000_000 + "word and more", "x" + blanks * 20_001 + "\t1"):
        assert count_tokens(vocabulary, text) == len(library.encode(text, add_special_tokens=False).ids)
        assert decode_ids(ranks, encode_text(ranks, text)).decode() == text
    # Short enough for the pattern itself.
    text = "a" + blanks * 30_000 + "b " + blanks * 12_000
    assert np.array_equal(ranks.encode(text), ranks.encoding.encode_to_numpy(text))


def _seconds(run, *sizes):
    times = []
    for n in sizes:
        start = time.process_time()
        run(n)
        times.append(time.process_time() - start)
    return times


def test_time_grows_with_the_number_of_finds():
    # Made-up credentials and insults.
    vocabulary = Vocabulary.from_tiktoken(f"{FOLDER}/byte_bpe_50k.tiktoken")
    lexicon = Lexicon({" fool": 1.0}, [" no fool "])
    vocabulary.encode("warm up")
    small, large = _seconds(lambda n: find_secrets(vocabulary, "password = Zx9qLk27Vb\n" * n), 4000, 32000)
    assert large < 24 * small
    small, large = _seconds(lambda n: lexicon.density("you fool he is no fool " * n), 4000, 32000)
    assert large < 24 * small
    assert len(lexicon.hits(" you fool he is no fool at all ")) == 1
