"""Toxicity scores of texts from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import chunks, words

#: Terms are hashed to this many buckets.
TERM_BUCKETS = 1 << 20
#: Labelled documents to learn from, at most, of each class.
EXAMPLES_PER_CLASS = 4000
FACTORS = 4
#: A term must occur in this many examples.
LEAST_EXAMPLES = 4
#: A term matters alone if its shares of the two classes differ by this many standard errors. With a
#: million buckets, chance alone hardly reaches that.
CLEAR_DIFFERENCE = 5
#: A term matters in pairs if its factors are this long, as a share of the longest ones.
CLEAR_FACTORS = 0.3
#: Examples per step of the fit, and steps to find the terms that matter and to fit those.
BATCH_EXAMPLES = 1024
SEARCH_STEPS, FIT_STEPS = 160, 300


def term_rates(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: their number and, for each text and term bucket, (text, bucket, rate).

    The terms of a text are its words and the words' first bytes. The rate grows with a term's
    share of the words, so that a long text is not toxic for one chance hit. It is damped for
    short texts.
    """
    for chunk in chunks(texts):
        found = words(chunk)
        terms = np.concatenate([found.hashes, found.stems ^ np.uint64(0x5BD1E995)]) >> np.uint64(44)
        cells, counts = np.unique(np.tile(found.of, 2) * TERM_BUCKETS + terms.astype(np.int64), return_counts=True)
        of, bucket = np.divmod(cells, TERM_BUCKETS)
        total = np.bincount(found.of, minlength=found.texts)
        yield found.texts, of, bucket, np.log1p(500 * counts / (total[of] + 100)).astype(np.float32)


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias + w.x + sum over pairs i < j of <v_i, v_j> x_i x_j``, as a logit.

    ``place`` gives each term bucket its row in ``linear`` and ``factors``; unused buckets share
    the last row, which is all zero.
    """

    place: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The chance, from 0 to 1, that each text is toxic."""
        logits = [np.zeros(0)]
        for n, of, bucket, rate in term_rates(texts):
            row = self.place[bucket]
            used = row < len(self.linear) - 1
            of, row, rate = of[used], row[used], rate[used]
            logit = self.bias + np.bincount(of, self.linear[row] * rate, minlength=n)
            for factor in self.factors.T:
                part = factor[row] * rate
                logit += (np.bincount(of, part, minlength=n) ** 2 - np.bincount(of, part**2, minlength=n)) / 2
            logits.append(logit)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -30, 30)))


@dataclass(frozen=True)
class Examples:
    """Term rates of labelled texts, text after text: the terms of text k are those from ``starts[k]`` to ``starts[k + 1]``.

    ``toxic`` holds 0 or 1 per text.
    """

    toxic: np.ndarray
    starts: np.ndarray
    term: np.ndarray
    rate: np.ndarray

    def only(self, terms: np.ndarray) -> Examples:
        """The same texts with ``terms`` only (ascending), each named by its place there."""
        place = np.minimum(np.searchsorted(terms, self.term), max(0, len(terms) - 1))
        known = terms[place] == self.term if len(terms) else np.zeros(len(self.term), bool)
        starts = np.concatenate([[0], np.cumsum(known)])[self.starts]
        return Examples(self.toxic, starts, place[known], self.rate[known])


def differing_terms(examples: Examples, terms: int) -> np.ndarray:
    """Which terms occur in clearly different shares of the toxic and the clean texts."""
    hits = np.bincount(examples.term, minlength=terms)
    toxic = np.bincount(examples.term, np.repeat(examples.toxic, np.diff(examples.starts)), terms)
    sizes, pooled = np.bincount(examples.toxic, minlength=2), hits / len(examples.toxic)
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / sizes).sum())
    return np.abs(toxic / sizes[1] - (hits - toxic) / sizes[0]) >= CLEAR_DIFFERENCE * error


def fit_weights(examples: Examples, terms: int, steps: int) -> np.ndarray:
    """A row per term, its linear weight and then its factors, and a last row that holds the bias; both classes count alike."""
    toxic, starts = examples.toxic, examples.starts
    weight = len(toxic) / 2 / np.bincount(toxic)[toxic]
    draw = np.random.default_rng(7)
    rows = np.zeros((terms + 1, 1 + FACTORS), np.float32)
    rows[:-1, 1:] = draw.normal(0, 0.05, (terms, FACTORS))
    decay = np.array([1e-4] + [3e-3] * FACTORS, np.float32)
    first, second, slope = (np.zeros_like(rows) for _ in range(3))
    for step in range(1, steps + 1):
        some = np.sort(draw.permutation(len(toxic))[:BATCH_EXAMPLES])
        sizes = starts[some + 1] - starts[some]
        of = np.repeat(np.arange(len(some)), sizes)
        cells = np.arange(len(of)) + np.repeat(starts[some] - np.cumsum(sizes) + sizes, sizes)
        term, rate = examples.term[cells], examples.rate[cells]
        parts = rows[term] * rate[:, None]
        sums = np.stack([np.bincount(of, part, len(some)) for part in parts.T], axis=1)
        squares = np.bincount(of, (parts[:, 1:] ** 2).sum(1), len(some))
        logit = rows[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        error = weight[some] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[some]) / len(some)
        pull = error[of] * rate
        slope[:, 0] = np.bincount(term, pull, terms + 1)
        for k in range(1, 1 + FACTORS):
            slope[:, k] = np.bincount(term, pull * (sums[of, k] - parts[:, k]), terms + 1)
        slope += decay * rows
        slope[-1] = 0
        slope[-1, 0] = error.sum()
        first = 0.9 * first + 0.1 * slope  # Adam
        second = 0.99 * second + 0.01 * slope**2
        rows -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return rows


def fit_machine(examples: Examples) -> FactorizationMachine:
    """Fit a machine to texts whose terms are buckets.

    A first fit gives weights to all terms that occur often enough. The second one keeps those that
    matter, alone or in pairs, since the rest would only fit chance. With examples of one class only,
    or none, every score is that class's (none: 0).
    """
    if len(set(examples.toxic)) < 2:
        nothing = np.zeros(1, np.float32), np.zeros((1, FACTORS), np.float32)
        return FactorizationMachine(np.zeros(TERM_BUCKETS, np.int32), 20.0 if examples.toxic.any() else -20.0, *nothing)
    used = np.flatnonzero(np.bincount(examples.term, minlength=TERM_BUCKETS) >= LEAST_EXAMPLES)
    often = examples.only(used)
    length = np.linalg.norm(fit_weights(often, len(used), SEARCH_STEPS)[:-1, 1:], axis=1)
    used = used[differing_terms(often, len(used)) | (length >= CLEAR_FACTORS * length.max(initial=0))]
    rows = fit_weights(examples.only(used), len(used), FIT_STEPS)
    place = np.full(TERM_BUCKETS, len(used), np.int32)
    place[used] = np.arange(len(used))
    bias = float(rows[-1, 0])
    rows[-1] = 0
    return FactorizationMachine(place, bias, rows[:, 0], rows[:, 1:])


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> FactorizationMachine:
    """Learn from the whole texts of labelled documents.

    ``labels`` has ``key`` and ``toxic`` (0 or 1; other values and null keys are ignored). Of each
    class, ``EXAMPLES_PER_CLASS`` documents at most are used, drawn by a hash of the key. That
    bound is what lets the fit run on the driver, which gets the examples' term rates but no text.
    """
    clean = labels.select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("_toxic")).filter("_key IS NOT NULL")
    drawn = [clean.filter(F.col("_toxic") == k).orderBy(F.xxhash64("_key"), "_key").limit(EXAMPLES_PER_CLASS) for k in (0, 1)]
    examples = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "_key")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for n, of, bucket, rate in term_rates(batch["text"]):
                bounds = np.searchsorted(of, np.arange(n + 1))
                terms = [bucket[a:b].astype("<i4").tobytes() for a, b in pairwise(bounds)]
                rates = [rate[a:b].astype("<f4").tobytes() for a, b in pairwise(bounds)]
                part = batch.iloc[at : at + n]
                yield pd.DataFrame({"key": part["_key"], "toxic": part["_toxic"], "terms": terms, "rates": rates})
                at += n

    key_type = docs.schema[key].dataType.simpleString()
    found = examples.mapInPandas(features, f"key {key_type}, toxic int, terms binary, rates binary").toPandas()
    found = found.sort_values(["key", "toxic", "terms"], ignore_index=True)
    starts = np.concatenate([[0], np.cumsum([len(terms) // 4 for terms in found["terms"]], dtype=np.int64)])
    term, rate = (np.frombuffer(b"".join(found[name]), kind) for name, kind in (("terms", "<i4"), ("rates", "<f4")))
    return fit_machine(Examples(found["toxic"].to_numpy(np.int64), starts, term, rate))


def toxicity_scorer(spark: SparkSession, machine: FactorizationMachine) -> Callable[[Column | str], Column]:
    """A function from a text column to the scores of the whole texts; null and empty texts get one too."""
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score
