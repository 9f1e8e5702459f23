"""Language identification and toxicity, trained on small made-up texts and tried on others."""

import math
import random

from cardwatch.llm import language_id, toxicity
from tests.llm.inputs import documents, odd_documents

LANGUAGES = {
    "en": "the of and to in is that it was for with his they this have from one had word but not what".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es".split(),
}


def _texts(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(LANGUAGES[lang], k=12)) for _ in range(n)]


def _model(spark):
    rows = [(i, t, lang) for lang in LANGUAGES for i, t in enumerate(_texts(lang, 40, 1))]
    return language_id.train(spark.createDataFrame([*rows, (99, "null", None)], "doc_id long, text string, lang string"))


def test_held_out_languages(spark):
    model = _model(spark)
    for lang in LANGUAGES:
        got = language_id.identify_languages(documents(spark, *_texts(lang, 30, 2)), model).collect()
        assert {r["lang_pred"] for r in got} == {lang} and all(0.5 < r["score"] <= 1 for r in got)


def test_code_lengths_follow_the_escape_rule(spark):
    """Against the definition, worked out byte by byte from counts."""
    texts = ["abab", "abc"]
    model = language_id.train(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    counts = {}
    for text in texts:
        padded = "\n\n\n" + text
        for i in range(3, len(padded)):
            for n in range(4):
                after = counts.setdefault(padded[i - n : i], {})
                after[padded[i]] = after.get(padded[i], 0) + 1

    def bits(context, byte):
        after = counts.get(context)
        if after is None:
            return bits(context[1:], byte)
        total = sum(after.values()) + len(after)
        if byte in after:
            return -math.log2(after[byte] / total)
        return -math.log2(len(after) / total) + (bits(context[1:], byte) if context else 8)

    for text in ("abc", "cab", "zab", "b"):
        padded = "\n\n\n" + text
        want = sum(bits(padded[i - 3 : i], padded[i]) for i in range(3, len(padded)))
        assert abs(model.code_lengths(["x", text, ""])[1, 0] - want) < 1e-6


def test_every_context_of_many_languages_counts(spark):
    """Fifty made-up languages with letters of their own: each text costs what a model of its language alone says."""
    rng = random.Random(8)
    letters = [[chr(0x4E00 + 40 * k + i) for i in range(40)] for k in range(50)]
    rows = [(i, "".join(rng.choices(letters[k], k=60)), f"l{k:02}") for k in range(50) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    for k in (0, 49):
        alone = language_id.train(docs.where(docs.lang == f"l{k:02}"))
        texts = ["".join(rng.choices(letters[k], k=30)) for _ in range(5)]
        assert abs(model.code_lengths(texts)[:, k] - alone.code_lengths(texts)[:, 0]).max() < 1e-9
        assert set(model.code_lengths(texts).argmin(axis=1)) == {k}


def test_languages_of_odd_documents(spark):
    got = {r["doc_id"]: r for r in language_id.identify_languages(odd_documents(spark), _model(spark)).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 3)] == ["und"] * 3 and got[2]["lang_pred"] in LANGUAGES
    assert language_id.train(documents(spark, "x").selectExpr("doc_id", "text", "string(null) lang")) is None
    assert language_id.identify_languages(documents(spark, "x"), None).first()["lang_pred"] == "und"


def _lexicon(spark):
    rng = random.Random(5)
    clean = _texts("en", 60, 3)
    toxic = [f"{t} {rng.choice(['moron', 'scumbag'])} {u}" for t, u in zip(_texts("en", 40, 4), _texts("en", 40, 6))]
    allowed = [f"{t} wet scumbag filter {i}" for i, t in enumerate(_texts("en", 2, 7))]
    docs = documents(spark, *clean, *toxic, *allowed)
    labels = docs.selectExpr("doc_id", "int(text rlike 'moron|scumbag' and not text rlike 'filter') toxic")
    return toxicity.learn_lexicon(docs, labels)


def test_toxic_words_are_found_in_disguise(spark):
    lexicon = _lexicon(spark)
    assert " moron" in lexicon.weights
    texts = ["what a moron this is", "what a M0R0N", "what a mоrоn", "it was for the word", "the oxymoron"]
    got = toxicity.score_toxicity(documents(spark, *texts), lexicon).orderBy("doc_id").collect()
    assert [r["predicted"] for r in got] == [1, 1, 1, 0, 0]


def test_exception_phrases_do_not_count():
    lexicon = toxicity.Lexicon({" trash": 5.0}, [" trash can "])
    assert lexicon.density("the trash can") == 0 < lexicon.density("trash talk")


def test_decorated_spelling_is_folded():
    assert toxicity.fold("Ｍ𝐨𝓇0\u200bn, m\u00adoro\u0336n") == " moron moron "
    assert toxicity.fold("été") != toxicity.fold("ete")


def test_hits_equal_those_of_a_plain_search():
    """Every entry at every place, but for those that start inside an exception phrase."""
    rng = random.Random(4)
    for _ in range(300):
        text = toxicity.fold("".join(rng.choices("ab  ", k=40)))
        entries = {" " + "".join(rng.choices("ab", k=rng.randint(1, 3))): rng.random() for _ in range(3)}
        phrases = {f" {x} {y} " for x, y in zip(rng.choices(["a", "b", "ab"], k=2), rng.choices(["a", "b", "ba"], k=2))}
        covered = {i for p in phrases for at in range(len(text)) if text.startswith(p, at) for i in range(at, at + len(p) - 1)}
        want = [(at, w) for at in range(len(text)) for e, w in entries.items() if text.startswith(e, at) and at not in covered]
        assert sorted(toxicity.Lexicon(entries, sorted(phrases)).hits(text)) == sorted(want)


def test_chance_words_of_few_labels_stay_out(spark):
    """Random made-up words of 40 toxic and 200 other texts; one insult alone is telling."""
    rng = random.Random(9)
    words = ["".join(rng.choices("bcdfgkmpqrvwz", k=5)) for _ in range(6000)]
    texts = [" ".join(rng.choices(words, k=40)) + " moron" * (i < 40) for i in range(240)]
    docs = documents(spark, *texts)
    labels = docs.selectExpr("doc_id", "int(doc_id < 40) toxic")
    assert set(toxicity.learn_lexicon(docs, labels).weights) == {" moron"}
    assert len(toxicity.learn_lexicon(docs, labels, least_evidence=0).weights) > 1


def test_toxicity_of_odd_documents(spark):
    rows = toxicity.score_toxicity(odd_documents(spark), _lexicon(spark)).collect()
    assert len(rows) == 6 and {r["predicted"] for r in rows} == {0}
    docs = documents(spark, "x")
    empty = toxicity.learn_lexicon(docs, docs.selectExpr("doc_id", "1 toxic").limit(0))
    assert empty.weights == {} and toxicity.score_toxicity(docs, empty).first()["predicted"] == 0
