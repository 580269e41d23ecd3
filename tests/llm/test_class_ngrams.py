"""The class model on small languages made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from agroclim.llm import class_ngrams

TEXT = "text binary"


def as_texts(spark, texts):
    return spark.createDataFrame([(None if t is None else t.encode(),) for t in texts], TEXT)


@pytest.fixture(scope="module")
def sentences():
    """Sentences of article, noun and verb from a fixed grammar; 40 nouns and 40 verbs."""
    pick = random.Random(7)
    return [" ".join(f"the noun{pick.randrange(40)}n verb{pick.randrange(40)}v" for _ in range(20)) for _ in range(300)]


def test_classes_follow_the_grammar(spark, sentences):
    """Held-out text gets a far higher probability than from word frequencies; nouns and verbs part."""
    model = class_ngrams.train(as_texts(spark, sentences[:200]))
    rows = class_ngrams.score_texts(spark.createDataFrame([(t,) for t in sentences[200:]], "text string").selectExpr("text", "1 AS score"), model).collect()
    tokens = sum(r["n_tokens"] for r in rows)
    gain = sum(r["score"] - r["base_score"] for r in rows) / tokens
    assert gain > 0.3  # a token is twice as likely at least
    kinds = {kind: {int(c) for w, c in zip(model.lexicon.words, model.classes) if w.startswith(kind)} for kind in (b"noun", b"verb")}
    assert not kinds[b"noun"] & kinds[b"verb"]


def test_probabilities_add_up_to_one(spark, sentences, monkeypatch):
    """After any class, the known words and one unseen word for each form share a probability of 1."""
    monkeypatch.setattr(class_ngrams, "CLUSTERED_WORDS", 20)
    monkeypatch.setattr(class_ngrams, "KNOWN_WORDS", 50)
    model = class_ngrams.train(as_texts(spark, sentences[:50]))
    known = len(model.lexicon.words)
    assert np.allclose((10**model.transitions).sum(axis=1), 1)
    by_class = np.bincount(model.classes, 10**model.emissions, class_ngrams.CLASSES)
    for row in model.vocabulary.collect():
        if row["word"] not in model.lexicon.words:
            form = known + class_ngrams.form_of(row["word"])
            by_class[model.classes[form]] += 10 ** model.emissions[form] * (row["n"] + 1)
    used = np.unique(model.classes)
    assert np.allclose(by_class[used], 1)


def test_counts_and_base_score(spark, monkeypatch):
    """Odd texts, few words known by heart, so that most counts come from the vocabulary."""
    monkeypatch.setattr(class_ngrams, "KNOWN_WORDS", 2)
    texts = [None, "", " \t\n", "A a b", "É é\x00 a", "x" * 100_000, "a b " * 5000, "never seen words"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "row int, text string, key int")
    model = class_ngrams.train(docs.where("row < 7").selectExpr("CAST(text AS BINARY) AS text"))

    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(t for text in texts[:7] for t in tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.types) == (total, len(counts))
    for row in class_ngrams.score_texts(docs, model).collect():
        found = tokens(texts[row["row"]["row"]])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        assert (row["n_tokens"], row["n_known"]) == (len(found), sum(counts[t] > 0 for t in found))
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_without_training_texts(spark):
    model = class_ngrams.train(as_texts(spark, []))
    row = class_ngrams.score_texts(spark.createDataFrame([("a b",)], "text string").selectExpr("text", "1 AS id"), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0) and math.isfinite(row["score"])
