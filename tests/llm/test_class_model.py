import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.class_model import CLASSES, move_word, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_scores_of_odd_texts(make_docs):
    texts = ["The cat", "the\tCAT\x0bsat", None, "", " \n", "Zürich\xa0東京 🙂", "ab cd " * 30_000, "new words", "the cat"]
    docs = make_docs(texts).withColumns({"learn": F.col("doc_id") % 3 != 1, **{name: F.lit(1) for name in ("key", "part", "n", "class")}})
    docs = docs.union(docs.filter("doc_id = 0"))
    found = sorted(score_texts(docs, "doc_id", "text", "learn").collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in found] == [0, *range(len(texts))]
    counts = collections.Counter(word for k, text in enumerate([texts[0], *texts]) if max(0, k - 1) % 3 != 1 for word in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for row in found:
        words = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[word] + 1) / (n + v + 1)) for word in words))
        assert row.score < 0


def test_nothing_to_learn_from(make_docs):
    docs = make_docs(["a b", None]).withColumn("learn", F.lit(None).cast("boolean"))
    assert [(r.n_known, r.train_tokens, r.base_score, r.score) for r in score_texts(docs, "doc_id", "text", "learn").collect()] == [(0, 0, 0, 0)] * 2
    assert score_texts(docs.limit(0), "doc_id", "text", "learn").count() == 0


def test_moves_are_those_that_raise_the_likelihood_most():
    """Compare with the likelihood of the whole corpus, computed anew for each word and class."""
    draw = np.random.default_rng(6)
    pairs = draw.integers(0, 4, (12, 12)) * draw.integers(0, 9, (12, 12))
    np.fill_diagonal(pairs, 0)
    classes = draw.integers(0, 5, 12)

    def by_class(classes):
        table = np.zeros((CLASSES + 1, CLASSES + 1))
        np.add.at(table, (classes[:, None], classes[None, :]), pairs)
        return table

    def likelihood(table):
        spread = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return spread(table) - spread(table.sum(0)) - spread(table.sum(1))

    for word in range(12):
        reached = [likelihood(by_class(np.where(np.arange(12) == word, group, classes))) for group in range(CLASSES)]
        sides = [np.bincount(classes, table[word], CLASSES + 1) for table in (pairs, pairs.T)]
        moved, counts = classes.copy(), by_class(classes)
        move_word(word, *sides, moved, counts)
        assert reached[moved[word]] == pytest.approx(max(reached)) and (counts == by_class(moved)).all()


def test_classes_predict_word_order_that_counts_cannot(make_docs):
    """In this made-up language, words of one kind are always followed by words of the next."""
    draw = random.Random(3)
    texts = [" ".join(f"{'abcd'[k % 4]}{int(draw.paretovariate(0.7)) % 400}" for k in range(draw.randrange(40, 80))) for _ in range(600)]
    texts += [" ".join(draw.sample(text.split(), len(text.split()))) for text in texts[:100]]
    docs = make_docs(texts).withColumn("learn", F.col("doc_id").between(100, 599))
    found = {r.doc_id: r for r in score_texts(docs, "doc_id", "text", "learn").collect()}
    per_token = [np.mean([getattr(found[k], name) / found[k].n_tokens for k in range(100)]) for name in ("score", "base_score")]
    assert per_token[0] > per_token[1] + 0.3  # half of a word's four-way choice of kind, at least
    assert all(found[k].score > found[600 + k].score for k in range(100))
