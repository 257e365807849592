"""Language-model scores from a class-based bigram model.

Each word belongs to one class. A word's probability is that of its class after the class before, times
the word's share of its class. Exchange clustering finds the classes: in each round, words move to the
class that makes the corpus most likely while all others stay.

Only words that make up at least one in ``RARITY`` tokens are exchanged. There can be no more than ``RARITY`` of
these, so they fit into every task whatever the size of the corpus. Each other word then takes the class that suits its own
neighbours best. The words, their counts and the counts of class pairs come from all texts to learn from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace, staged
from shoplens.llm.sums import summed
from shoplens.llm.words import chunks, words

RARITY = 100_000
CLASSES = 64
#: Stands for the class of a word that has none, or none yet.
OTHER = CLASSES
ROUNDS = 10
#: Tasks that move words at the same time. With many more, each would know too little of the others' moves.
EXCHANGE_TASKS = 8
#: Texts are read in parts of so many chunks. Each part lists its distinct words once.
PART_CHUNKS = 24
#: Stands for the end of a text among the hashes of words.
END = 1


@dataclass
class Lookup:
    """Numbers by word (ascending hashes)."""

    words: np.ndarray
    numbers: np.ndarray

    def of(self, found: np.ndarray, missing: int) -> np.ndarray:
        if not len(self.words):
            return np.full(len(found), missing)
        place = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[place] == found, self.numbers[place], missing)


def read_parts(docs: DataFrame) -> DataFrame:
    """The tokens of all texts (columns key, text and learn), part by part.

    A row holds a part's distinct words, their counts in the texts to learn from, its tokens as
    places among the words, and the key, learn flag and length of each of its texts.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for some in batched(chunks(batch["text"]), PART_CHUNKS):
                tokens, lengths = [], []
                for found in map(words, some):
                    counts = np.bincount(found.of, minlength=found.texts)
                    tokens.append(np.insert(found.hashes.view(np.int64), np.cumsum(counts), END))
                    lengths.append(counts + 1)
                lengths = np.concatenate(lengths)
                rows = batch.iloc[at : at + len(lengths)]
                learn = rows["learn"].to_numpy(bool)
                distinct, tokens = np.unique(np.concatenate(tokens), return_inverse=True)
                counts = np.bincount(tokens[np.repeat(learn, lengths)], minlength=len(distinct))
                columns = {"part": part, "words": distinct, "counts": counts, "tokens": tokens.astype("<i4").tobytes()}
                columns |= {"keys": rows["key"].to_numpy(), "learn": learn, "lengths": lengths}
                yield pd.DataFrame({name: [value] for name, value in columns.items()})
                at, part = at + len(lengths), part + 1

    schema = "part long, words array<long>, counts array<long>, tokens binary, keys array<string>, learn array<boolean>, lengths array<long>"
    return docs.mapInPandas(read, schema)


def each_part(parts: DataFrame, result: Callable[[np.ndarray, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Columns that ``result`` makes from each part's words, its tokens and whether to learn from each token.

    Every text comes after the end of another; the first one after the last one's.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                yield pd.DataFrame(result(part.words, np.frombuffer(part.tokens, "<i4"), np.repeat(part.learn, part.lengths)))

    return parts.select("words", "tokens", "learn", "lengths").mapInPandas(run, schema)


def word_neighbours(parts: DataFrame, frequent: np.ndarray, work: Workspace) -> DataFrame:
    """For each place among the ``frequent`` words, how often which others follow it (code: their place) and come
    before it (code: their place plus the number of places). The last place stands for all words that are not frequent."""
    places, size = parts.sparkSession.sparkContext.broadcast(Lookup(frequent, np.arange(len(frequent)))), len(frequent) + 1

    def count(words: np.ndarray, tokens: np.ndarray, learned: np.ndarray) -> dict:
        place = places.value.of(words, size - 1)[tokens]
        code, n = np.unique((np.roll(place, 1) * size + place)[learned], return_counts=True)
        return {"a": code // size, "b": code % size, "n": n}

    pairs = work.stage(each_part(parts, count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))
    sides = pairs.select(F.col("a").alias("place"), F.col("b").alias("code"), "n").union(pairs.select("b", F.col("a") + size, "n"))
    # No word has more neighbours than twice the number of frequent words.
    near = sides.filter(F.col("place") < size - 1).groupBy("place").agg(F.collect_list(F.struct("code", "n")).alias("near"))
    return work.stage(near.repartition(EXCHANGE_TASKS))


def neighbour_classes(near: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows, and comes before, each word of ``near``."""
    code, n = (near.flatten().field(name).to_numpy() for name in ("code", "n"))
    side, place = np.divmod(code, len(classes))
    word = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
    counts = np.bincount((side * len(near) + word) * (CLASSES + 1) + classes[place], n, 2 * len(near) * (CLASSES + 1))
    return tuple(counts.reshape(2, len(near), CLASSES + 1))


def _spread(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def move_word(word: int, after: np.ndarray, before: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> None:
    """Move a word to the class that makes the corpus most likely while all other words stay in theirs.

    ``after`` and ``before`` count the classes of its neighbours. ``classes`` holds the class of each word and ``pairs`` the
    counts of all pairs of classes; both are brought up to date.
    """
    own = classes[word]
    pairs[own] -= after
    pairs[:, own] -= before
    score = np.zeros(CLASSES)
    for near, links in ((after, pairs[:CLASSES]), (before, pairs.T[:CLASSES])):
        beside = np.flatnonzero(near)
        n, others, total = near[beside], links[:, beside], links.sum(1)
        score += (_spread(others + n) - _spread(others)).sum(1) - _spread(total + n.sum()) + _spread(total)
    best = score.argmax()
    best = best if score[best] > score[own] + 1e-6 else own
    pairs[best] += after
    pairs[:, best] += before
    classes[word] = best


def exchange_clustering(near: DataFrame, frequent: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The classes of the ``frequent`` words (columns word and n) and the counts of all pairs of classes, ``OTHER`` included.

    At first the words are dealt to the classes by falling count. Half of them, drawn anew, may move in each round. Each task
    moves its words one after another and sees its own moves only; the next round starts from all tasks' moves.
    """
    classes = np.append(frequent["n"].rank(method="first", ascending=False).to_numpy(np.int64) % CLASSES, OTHER)
    width = CLASSES + 1

    def class_pairs(batch: pa.RecordBatch) -> np.ndarray:
        after, before = neighbour_classes(batch["near"], classes)
        own, counts = classes[batch["place"].to_numpy()], np.zeros((width, width))
        np.add.at(counts, own, after)
        np.add.at(counts[OTHER], own, before[:, OTHER])
        return counts.ravel()

    for nth in range(ROUNDS):
        pairs = summed(near, class_pairs, width**2).reshape(width, width)

        drawn = np.flatnonzero(frequent["word"].to_numpy() >> nth & 1)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_classes, own_pairs = classes.copy(), pairs.copy()
            for batch in batches:
                batch = batch.filter(pa.array(np.isin(batch["place"].to_numpy(), drawn)))
                places = batch["place"].to_numpy()
                for k, place in enumerate(places):
                    after, before = neighbour_classes(batch["near"].slice(k, 1), own_classes)
                    move_word(place, after[0], before[0], own_classes, own_pairs)
                yield pa.record_batch({"place": places, "moved_to": own_classes[places]})

        moved = near.mapInArrow(move, "place long, moved_to long").toPandas()
        classes = classes.copy()
        classes[moved["place"]] = moved["moved_to"]
    return classes[:-1], summed(near, class_pairs, width**2).reshape(width, width)


def other_words(parts: DataFrame, frequent: Lookup, pairs: np.ndarray) -> DataFrame:
    """The words that are not frequent with their counts and classes (word, class, n).

    In each part a word votes for the class that its neighbours there make most likely, once per occurrence.
    """
    known = parts.sparkSession.sparkContext.broadcast(frequent)
    after, before = (np.log((p[:CLASSES] + 0.1) / (p[:CLASSES].sum(1, keepdims=True) + 0.1)).T for p in (pairs, pairs.T))

    def vote(words: np.ndarray, tokens: np.ndarray, learned: np.ndarray) -> dict:
        classes = known.value.of(words, OTHER)[tokens]
        following, previous = np.where(words[tokens] == END, OTHER, np.roll(classes, -1)), np.roll(classes, 1)
        rare = np.flatnonzero(learned & (classes == OTHER))
        rare = rare[np.argsort(tokens[rare], kind="stable")]
        names, starts, n = np.unique(tokens[rare], return_index=True, return_counts=True)
        best = [np.zeros(0, np.int64)]
        for at in range(0, len(names), 1 << 14):  # so many words at once
            sizes, width = n[at : at + (1 << 14)], CLASSES + 1
            places, rows = rare[starts[at] :][: sizes.sum()], np.repeat(np.arange(len(sizes)), sizes) * width
            near = (np.bincount(rows + side[places], minlength=len(sizes) * width).reshape(-1, width) for side in (following, previous))
            best.append(sum(counts @ table for counts, table in zip(near, (after, before))).argmax(1))
        return {"word": words[names], "class": np.concatenate(best), "n": n}

    # Dealt by word at once, so that neither of the two groupings needs another shuffle.
    votes = each_part(parts, vote, "word long, class long, n long").repartition("word").groupBy("word", "class").agg(F.sum("n").alias("n"))
    return votes.groupBy("word").agg(F.max_by("class", F.struct("n", "class")).alias("class"), F.sum("n").alias("n"))


def score_texts(docs: DataFrame, key: str, text: str, learn: str) -> DataFrame:
    """Score whole texts by a model of those whose ``learn`` column is true.

    Tokens are the words ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased, then one end per text. Returns one row per row of
    ``docs``: ``key``, n_tokens, n_known (those that occur in the texts to learn from), train_tokens (all tokens to learn from),
    base_score (the text's log10 probability by word counts plus one) and score (that by the class model).

    To both, all unknown words are one, counted once. The class model passes over them, so the next word is judged by
    the last known one. A null text is empty and has only its end; a null ``learn`` is false. Repeated rows each
    count. With nothing to learn from, all scores are 0.
    """
    spark, key_type = docs.sparkSession, docs.schema[key].dataType
    with Workspace(spark, "class-model") as work:
        given = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
        parts = work.stage(read_parts(given))
        counts = parts.select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n")))).filter("n > 0")
        counts = work.stage(counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequent = counts.filter(F.col("n") >= n_tokens / RARITY).toPandas().sort_values("word", ignore_index=True)

        hashes = frequent["word"].to_numpy(np.int64)
        classes, pairs = exchange_clustering(word_neighbours(parts, hashes, work), frequent)
        rare = work.stage(other_words(parts, Lookup(hashes, classes), pairs))
        sizes = np.bincount(classes, frequent["n"], CLASSES)
        for row in rare.groupBy("class").agg(F.sum("n").alias("n")).collect():
            sizes[row["class"]] += row["n"]
        known = spark.sparkContext.broadcast((Lookup(hashes, classes), Lookup(hashes, frequent["n"].to_numpy(np.int64))))
        unseen = -np.log10(n_tokens + n_words + 1)

        def score(part: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            words, lengths = part["words"][0], part["lengths"][0]
            tokens, starts = np.frombuffer(part["tokens"][0], "<i4"), np.cumsum(lengths) - lengths
            group, n = (lookup.of(words, missing) for lookup, missing in zip(known.value, (OTHER, 0)))
            group[others["place"]], n[others["place"]] = others["class"], others["n"]
            with np.errstate(divide="ignore"):
                share = np.where(n > 0, np.log10(n) - np.log10(np.append(sizes, 1))[group] + np.log10(1 - 10.0**unseen), unseen)
            return pd.DataFrame({
                "key": part["keys"][0], "learn": part["learn"][0], "n_tokens": lengths, "n_known": np.add.reduceat((n > 0).astype(int)[tokens], starts),
                "base_score": np.add.reduceat((np.log10(n + 1) + unseen)[tokens], starts), "share": np.add.reduceat(share[tokens], starts),
                "classes": [one.tobytes() for one in np.split(group.astype(np.uint8)[tokens], starts[1:])],
            })

        frequent_words = spark.createDataFrame(frequent[["word"]], "word long")
        used = parts.select(F.col("part").alias("of"), F.posexplode("words").alias("place", "word"))
        used = used.join(F.broadcast(frequent_words), "word", "left_anti").join(rare, "word").drop("word")
        schema = "key string, learn boolean, n_tokens long, n_known long, base_score double, share double, classes binary"
        texts = work.stage(parts.drop("counts").groupBy("part").cogroup(used.groupBy("of")).applyInPandas(score, schema))

        def steps(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            """Which text each known word is of, and the pair of classes that it ends."""
            joined = np.frombuffer(b"".join(sequences), np.uint8).astype(np.int64)
            seen = joined != OTHER
            of = np.repeat(np.arange(len(sequences)), [len(one) for one in sequences])
            return of[seen], np.roll(joined[seen], 1) * CLASSES + joined[seen]

        def count_steps(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(steps(batch["classes"].to_pylist())[1], minlength=CLASSES**2).astype(float)

        follows = summed(texts.filter("learn").select("classes"), count_steps, CLASSES**2).reshape(CLASSES, CLASSES)
        usual = follows.sum(0) / max(follows.sum(), 1)
        rates = np.log10(np.maximum((follows + CLASSES * usual) / (follows.sum(1, keepdims=True) + CLASSES), 1e-300)).ravel()

        @F.pandas_udf("double")
        def class_score(sequences: pd.Series) -> pd.Series:
            of, step = steps(list(sequences))
            return pd.Series(np.bincount(of, rates[step], len(sequences)))

        return staged(texts.select(
            F.col("key").cast(key_type).alias(key), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score",
            (F.col("share") + class_score("classes")).alias("score"),
        ), "text-scores")
