"""Find test items in documents, also where some words were changed, added or left out.

An item with an error budget of k words is split into k + 1 pieces. However k edits fall, one
piece stays whole, so only documents that hold a piece word for word are looked at closer. There, Myers'
bit-parallel algorithm gives the least number of edits that turns the item into a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, chunks, window_codes, words

#: One word in this many may be changed, added or left out.
WORDS_PER_ERROR = 6
#: Shorter items have no error budget: chance brings most of their words together.
LEAST_WORDS_WITH_ERRORS = 8
#: Items that go to every task at once (about 1 KB each); more are searched for in further passes.
ITEMS_PER_PASS = 50_000


def edit_distance(masks: dict[int, int], size: int, passage: list[int]) -> int:
    """The fewest word edits between an item of ``size`` words and any part of ``passage``.

    ``masks`` has, for each word of the item, the bits of its places. The bits of ``more``
    and ``less`` say where a column of the distance table rises or falls by one.
    """
    every, top = (1 << size) - 1, 1 << (size - 1)
    more, less, distance = every, 0, size
    best = distance
    for word in passage:
        same = masks.get(word, 0)
        steady = (((same & more) + more) ^ more) | same | less
        up, down = less | (~(steady | more) & every), more & steady
        distance += bool(up & top) - bool(down & top)
        best = min(best, distance)
        up, down = up << 1, down << 1  # a passage may start anywhere, so the first row stays 0
        more = (down | ~(steady | up)) & every
        less = up & steady & every
    return best


class ItemPieces:
    """Items, cut into pieces that can be looked up by the hash of their words."""

    def __init__(self, ids: np.ndarray, texts: list[str | None], least_words: int = 1):
        self.ids, self.items, pieces = ids, [], []
        found = [words(chunk, cut_punctuation=True) for chunk in chunks(texts)]
        for part in found:
            for of in np.split(part.hashes, np.searchsorted(part.of, np.arange(1, part.texts))):
                self.items.append(of)
        for item, hashes in enumerate(self.items):
            if len(hashes) < max(1, least_words):
                continue
            cuts = np.linspace(0, len(hashes), self.budget(item) + 2).astype(int)
            for start, end in zip(cuts[:-1], cuts[1:]):
                piece = hashes[start:end]
                code = window_codes(Words(1, np.zeros(len(piece), np.int64), piece, piece), len(piece))[0]
                pieces.append((end - start, code, item, start))
        self.by_length = {}
        for length in {piece[0] for piece in pieces}:
            codes, item, start = zip(*sorted(piece[1:] for piece in pieces if piece[0] == length))
            self.by_length[int(length)] = np.array(codes, np.uint64), np.array(item), np.array(start)

    def budget(self, item: int) -> int:
        size = len(self.items[item])
        return size // WORDS_PER_ERROR if size >= LEAST_WORDS_WITH_ERRORS else 0

    def matches(self, found: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for each item within its budget in a text."""
        firsts = np.searchsorted(found.of, np.arange(found.texts + 1))
        hits = set()
        for length, (codes, items, starts) in self.by_length.items():
            windows = window_codes(found, length)
            low = np.searchsorted(codes, windows, "left")
            at = np.flatnonzero(codes[np.minimum(low, len(codes) - 1)] == windows)
            at = at[at + length <= firsts[found.of[at] + 1]]
            for place, first in zip(at.tolist(), low[at].tolist()):
                while first < len(codes) and codes[first] == windows[place]:
                    hits.add((int(found.of[place]), int(items[first]), place - int(starts[first])))
                    first += 1
        best: dict[tuple[int, int], int] = {}
        masks: dict[int, dict[int, int]] = {}
        for text, item, start in sorted(hits):
            if best.get((text, item)) == 0:
                continue
            size, budget = len(self.items[item]), self.budget(item)
            if item not in masks:
                masks[item] = {}
                for k, word in enumerate(self.items[item].tolist()):
                    masks[item][word] = masks[item].get(word, 0) | 1 << k
            passage = found.hashes[max(start - budget, firsts[text]) : min(start + size + budget, firsts[text + 1])]
            edits = edit_distance(masks[item], size, passage.tolist())
            if edits <= budget:
                best[text, item] = min(edits, best.get((text, item), edits))
        for (text, item), edits in best.items():
            yield text, item, edits


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", least_words: int = 1
) -> DataFrame:
    """Which documents hold which test items: rows (key, item_id, edits).

    ``items`` has ``item_key`` (an integer) and ``text``. Words are compared without case (A-Z) and ASCII
    punctuation. An item is found where at most one word in ``WORDS_PER_ERROR`` differs, or none if it has fewer
    than ``LEAST_WORDS_WITH_ERRORS`` words. A document gives one row per item that it holds, with the fewest edits.
    Null and empty items and those of fewer than ``least_words`` words are never found, nor is anything in null or empty texts. Repeated rows on either side give repeated results.
    """
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    numbered = items.select(F.col(item_key).cast("long").alias("item"), F.col("text").alias("text"))
    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    key_type = docs.schema[key].dataType.simpleString()

    def one_pass(number: int) -> DataFrame:
        part = numbered.filter(part_of == number).toPandas()
        shared = docs.sparkSession.sparkContext.broadcast(ItemPieces(part["item"].to_numpy(), part["text"].tolist(), least_words))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces = shared.value
            for batch in batches:
                at = 0
                for chunk in chunks(batch["text"]):
                    rows = list(pieces.matches(words(chunk, cut_punctuation=True)))
                    if rows:
                        of, item, edits = (np.array(column) for column in zip(*rows))
                        yield pd.DataFrame({"key": batch["key"].to_numpy()[at + of], "item": pieces.ids[item], "edits": edits})
                    at += len(chunk)

        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        return rows.mapInPandas(search, f"key {key_type}, item long, edits int")

    found = reduce(DataFrame.union, map(one_pass, range(passes)))
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits")
