"""The language of texts: first the family, then the languages within it, by linear SVMs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.words import chunks

#: Closely related languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "indic": ("hi", "bn", "ur", "mr", "ne", "pa", "gu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "semitic": ("ar", "he", "mt"),
}
#: The label of texts without letters.
UNDETERMINED = "und"
#: Documents to learn from, at most, of each language.
EXAMPLES_PER_LANGUAGE = 400
#: Byte trigrams are hashed to this many buckets.
BUCKETS = 4096

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def trigrams(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: their number and (text, bucket) for each trigram of their lower-cased bytes.

    All that is no letter counts as a space; runs of spaces give no trigrams.
    """
    for chunk in chunks(text and text.lower() for text in texts):
        data = _LETTERS[np.frombuffer(b"  ".join([*chunk, b""]), np.uint8)] if chunk else np.zeros(0, np.uint32)
        if len(data) < 3:
            yield len(chunk), np.zeros(0, np.int64), np.zeros(0, np.int64)
            continue
        codes = (data[:-2] << 16) + (data[1:-1] << 8) + data[2:]
        at = np.flatnonzero((data[1:-1] != 0x20) | (data[:-2] != 0x20) & (data[2:] != 0x20))
        bounds = np.cumsum([len(text) + 2 for text in chunk])
        yield len(chunk), np.searchsorted(bounds, at, "right"), ((codes[at] * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def fit_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """The weights of a linear SVM with squared hinge loss; ``side`` is 1 or -1 per row of ``x``.

    Newton's method: solve the ridge regression of the rows inside the margin until they
    stay the same.
    """
    products = x @ x.T
    inside = np.ones(len(x), bool)
    for _ in range(50):
        system = products[np.ix_(inside, inside)] + penalty * np.eye(inside.sum())
        dual = np.linalg.solve(system, side[inside])
        now = side * (products[:, inside] @ dual) < 1
        if (now == inside).all() or not now.any():
            break
        inside, last = now, inside
    else:
        inside = last
    return x[inside].T @ dual


@dataclass(frozen=True)
class LanguageModel:
    """Duels between families and, within each family, between its languages.

    ``weights`` has a column per duel and a row per trigram bucket, then the bias. ``levels``
    lists the contests: the first is between the families, the others are each family's. A
    contest is its names and its duels (first name, second name, column of ``weights``).
    """

    weights: np.ndarray
    levels: list[tuple[list[str], list[tuple[int, int, int]]]]

    def predict(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and the confidence in it, from 0 to 1."""
        margins = []
        for n, of, bucket in trigrams(texts):
            counts = np.maximum(np.bincount(of, minlength=n), 1)
            sums = [np.bincount(of, column[bucket], minlength=n) for column in self.weights[:-1].T]
            margins.append((np.array(sums).reshape(-1, n) / counts).T + self.weights[-1])
        margin = np.concatenate([np.zeros((0, self.weights.shape[1])), *margins])
        family, sure = self._winners(margin, *self.levels[0])
        names, score = np.full(len(margin), UNDETERMINED, object), np.zeros(len(margin))
        for k, level in enumerate(self.levels[1:]):
            rows = np.flatnonzero(family == k)
            winner, surer = self._winners(margin[rows], *level)
            names[rows], score[rows] = np.array(level[0], object)[winner], sure[rows] * surer
        return names, score

    @staticmethod
    def _winners(margin: np.ndarray, names: list[str], duels: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Who wins most duels; between equals, the clearest wins decide."""
        if not names:
            return np.full(len(margin), -1), np.zeros(len(margin))
        chances = np.zeros((len(margin), len(names)))
        wins = np.zeros_like(chances)
        for a, b, column in duels:
            chance = 1 / (1 + np.exp(np.clip(-3 * margin[:, column], -30, 30)))
            for side, won in ((a, chance), (b, 1 - chance)):
                chances[:, side] += won
                wins[:, side] += won > 0.5
        winner = np.argmax(wins + chances / (len(names) + 1), axis=1)
        mean = chances / max(1, len(names) - 1) if len(names) > 1 else np.ones_like(chances)
        return winner, mean[np.arange(len(margin)), winner]


def fit_languages(shares: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit to rows of trigram shares and the language of each row."""
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    known = sorted(set(languages))
    families = sorted({family_of.get(name, name) for name in known})
    in_family = np.array([family_of.get(name, name) for name in languages], object)
    x = np.hstack([shares, np.full((len(shares), 1), 1 / 30, np.float32)]) * 30
    weights = []

    def contest(names: list[str], of: np.ndarray) -> tuple[list[str], list[tuple[int, int, int]]]:
        duels = []
        for a, b in combinations(range(len(names)), 2):
            rows = np.concatenate([np.flatnonzero(of == names[k])[: 3 * EXAMPLES_PER_LANGUAGE] for k in (a, b)])
            duels.append((a, b, len(weights)))
            weights.append(fit_svm(x[rows], np.where(of[rows] == names[a], 1.0, -1.0)))
        return names, duels

    levels = [contest(families, in_family)]
    levels += [contest([name for name in known if family_of.get(name, name) == family], languages) for family in families]
    columns = np.array(weights).reshape(-1, BUCKETS + 1).T * np.append(np.full(BUCKETS, 30.0), 1.0)[:, None]
    return LanguageModel(columns, levels)


def few_of_each(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """``most`` rows of each group, or all of a smaller one: those whose keys have the lowest hashes.

    Hashes are first counted in steps of a tenth, so that only rows low enough to be drawn are sorted,
    hardly more than ``most`` however many rows a group has.
    """
    draw = F.shiftrightunsigned(F.xxhash64(key), 1)
    placed = rows.withColumns({"_draw": draw, "_step": F.floor(8 * F.log2(draw + F.lit(1.0))).cast("int")})
    before = Window.partitionBy(group).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = placed.groupBy(group, "_step").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    low = placed.join(F.broadcast(steps.filter(F.col("_before") < most).select(group, "_step")), [group, "_step"])
    nth = F.row_number().over(Window.partitionBy(group).orderBy("_draw", key))
    return low.withColumn("_nth", nth).filter(F.col("_nth") <= most).select(*rows.columns)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from whole texts with a known language; rows without one are ignored.

    Of each language, ``EXAMPLES_PER_LANGUAGE`` documents at most are used, drawn by a hash of
    the key; the duels between families use three times as many of a family at most. That bound is what lets the fit run on the driver. A table without a labelled text
    gives a model that finds every text undetermined.
    """
    known = docs.select(F.col(key).alias("_key"), F.col(lang).alias("_lang")).filter("_lang IS NOT NULL AND _key IS NOT NULL")
    drawn = few_of_each(known, "_lang", "_key", EXAMPLES_PER_LANGUAGE)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).filter(F.col("text").rlike(r"\p{L}"))
    examples = texts.join(F.broadcast(drawn.select("_key", "_lang")), "_key")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for n, of, bucket in trigrams(batch["text"]):
                counts = np.bincount(of * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
                shares = (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype("<f4")
                part = batch.iloc[at : at + n]
                yield pd.DataFrame({"key": part["_key"].astype(str), "lang": part["_lang"], "shares": [row.tobytes() for row in shares]})
                at += n

    found = examples.mapInPandas(features, "key string, lang string, shares binary").toPandas()
    found = found.sort_values(["key", "lang"], kind="stable", ignore_index=True)
    shares = np.frombuffer(b"".join(found["shares"]), "<f4").reshape(-1, BUCKETS)
    return fit_languages(shares, found["lang"].to_numpy(object))


def language_predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function from a text column to structs (lang, score). Texts that are null or have no letter are ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = shared.value.predict(texts)
        return pd.DataFrame({"lang": names, "score": score})

    def predicted(text: Column | str) -> Column:
        column = F.col(text) if isinstance(text, str) else text
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(column.rlike(r"\p{L}"), predict(column)).otherwise(nothing)

    return predicted
