"""Secrets by pattern and by token efficiency.  All credentials here are made up."""

import os
import random
import re
import string

import pytest

from cardwatch.llm.bpe import Vocabulary
from cardwatch.llm.secret_scan import find_secrets, mask_secrets, scan_secrets
from tests.llm.inputs import documents, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tiktoken(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


RANDOM = "xK9vQ2mZr7LpT4wYb8NcJ3hF"  # made up


@pytest.mark.parametrize(
    "text,spans",
    [
        ('PassWord = "hunter2hunter2"', [("assign", 0, 26)]),
        ("token: secret: abcdefghij", []),  # the first match takes "secret", which is too short
        ("key AKIAABCDEFGHIJKL end", [("access", 4, 20)]),
        ("AKIASHORT", []),
        ("x " + "0a" * 16, [("hex", 2, 34)]),
        (f"é {RANDOM}!", [("random", 2, 2 + len(RANDOM))]),
        ("internationalization counterrevolutionary", []),
        ("3F2504E0-4F89-41D3-9A0C-0305E82C3301", []),
        ("D41D8CD98F00B204E9800998ECF8427E", []),
        ("12345678901234567890123", []),
    ],
)
def test_spans(vocabulary, text, spans):
    assert find_secrets(vocabulary, text) == spans


def test_hex_inside_an_assignment_is_listed_too(vocabulary):
    text = 'token = "' + "ab12" * 10 + '"'
    assert find_secrets(vocabulary, text) == [("assign", 0, 49), ("hex", 9, 49)]
    assert mask_secrets(text, find_secrets(vocabulary, text)) == '<secret>"'


@pytest.mark.parametrize("joint", ["/", "+", "=", "_", "-"])
def test_a_key_joined_to_its_access_id_is_found(vocabulary, joint):
    access, key = "AKIAABCDEFGHIJKL", RANDOM + "q7WzE2/sV5+uXk9D"  # made up
    assert find_secrets(vocabulary, f"{access}{joint}{key}") == [("access", 0, 16), ("random", 17, 57)]
    assert find_secrets(vocabulary, f"{key}{joint}{access}") == [("random", 0, 40), ("access", 41, 57)]


@pytest.mark.parametrize("secret", [RANDOM, "xK9vQ2mZr7L/T4wYb8NcJ3h", "+K9vQ2mZr7LpT4wYb8Nc"])  # made up
@pytest.mark.parametrize("before", ["/account/password/reset/confirm/", "database_connection_credential="])
def test_ordinary_words_hide_no_random_string(vocabulary, before, secret):
    start = len(before)
    assert find_secrets(vocabulary, f"{before}{secret}/account/settings/profile") == [("random", start, start + len(secret))]


def test_digests_and_identifiers_in_a_path_are_no_secrets(vocabulary):
    path = "/account/password/reset/confirm/{}/account/settings/profile/password/confirm"
    for harmless in ("3F2504E0-4F89-41D3-9A0C-0305E82C3301", "D41D8CD98F00B204E9800998ECF8427E", "12345678901234567890123"):
        assert find_secrets(vocabulary, path.format(harmless)) == []
    assert find_secrets(vocabulary, "Mul" + "-" * 20 + "+") == []


@pytest.mark.parametrize(
    "harmless",
    [
        "ACGTACGTTAGCCATGCATGCCATAG", "acgtacgttagccatgcatgccatag", "MKTAYIAKQRQISFVKSHFSRQLEERLGLI",
        "x1+x2+x3+x4+x5+x6+x7=y1", "a/b/c/d/e/f/g/h/i/j/k/l", "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "QmYwAPJzv5CZsnA625s3Xf2nemtYgPpHdWEz79ojWWU3Rk", "sha1-2jmj7l5rSw0yVb/vlWAYkK/YBwk=",
    ],
)
def test_sequences_formulas_and_identifiers_are_no_secrets(vocabulary, harmless):
    assert find_secrets(vocabulary, f"see {harmless} here") == []


@pytest.mark.parametrize("alphabet", [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"])
def test_random_keys_are_found(vocabulary, alphabet):
    rng = random.Random(4)  # made-up keys
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
    found = [find_secrets(vocabulary, f"key {k} end") for k in keys]
    assert sum(any(kind == "random" for kind, _, _ in spans) for spans in found) >= 495


def _known_forms(text):
    """The three known forms by plain rules: every place is tried in turn, the next after the end of a match."""
    rules = [
        ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    spans = []
    for order, (kind, form, counts) in enumerate(rules):
        at = 0
        while at < len(text):
            m = re.compile(form).match(text, at)
            if m and counts(m):
                spans.append((m.start(), order, kind, m.end()))
            at = m.end() if m else at + 1
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_known_forms_equal_plain_rules(vocabulary):
    """Texts put together at random from made-up parts of credentials."""
    rng = random.Random(6)
    parts = [
        "password", "Token", "api_key", "apikey", "secret", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH2345", "0123456789abcdef",
        "deadbeef", "-", "/", "é", "K", "\n", "x.y=z", "hunter2hunter2",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [s for s in find_secrets(vocabulary, text) if s[0] != "random"] == _known_forms(text), text


def test_odd_documents(spark, vocabulary):
    rows = scan_secrets(odd_documents(spark), vocabulary).collect()
    assert len(rows) == 6 and all(r["secrets"] == [] for r in rows)
    assert scan_secrets(documents(spark, "x").limit(0), vocabulary).count() == 0
