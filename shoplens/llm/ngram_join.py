"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Sets are compared only if they share one of their first shingles in a common order: two sets
of similarity t or more must, if those first ones are all but ``ceil(t * size) - 1``. Documents with the same first
shingles and the same size form one group. Groups are matched by size and shingle, then
expanded to their distinct sets, and those are verified on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.window import Window

from shoplens.llm.bloom import possible_members
from shoplens.llm.components import connected_components
from shoplens.llm.storage import Workspace, small_batches, staged
from shoplens.llm.words import chunks, scatter, shingles, words

#: Links need this similarity, in percent.
SIMILAR_PERCENT = 75
#: The shingles of all documents are counted in this many slots, by the first bits of their hashes (16 MB).
SLOT_BITS = 22
#: Neighbouring slots whose counts are added up together.
SLOTS_PER_PART = 1 << 12
#: Shingles are also counted in this many cells. Two sets differ by no less than their counts do.
CELLS = 512
#: Whether each cell's count is odd, as the bits of these columns.
ODD = [f"odd{k}" for k in range(CELLS // 64)]

#: Stands for a missing key, so that batches keep whole numbers.
NO_KEY = -(1 << 63)

MEMBERS = "id long, n int, prefix long, first array<long>, code1 long, code2 long, cells binary, " + ", ".join(f"{name} long" for name in ODD)


def _sets(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for chunk in chunks(texts):
        yield len(chunk), *shingles(words(chunk))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _common_order(of: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set in the common order: by the count of their slot, so that common ones come last, then by hash."""
    order = np.lexsort((hashes, counts[_slots(hashes)], of))
    return of[order], hashes[order]


def _prefixes(of: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes, and which shingles (in the common order) belong to the first ones, and a hash of those."""
    sizes = np.bincount(of, minlength=n)
    needed = (sizes * SIMILAR_PERCENT + 99) // 100
    place = np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of]
    first = place < (sizes - needed + 1)[of]
    return sizes, first, _sums(of[first], scatter(hashes[first]), n) + sizes.astype(np.uint64)


def _sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Per set, the sum of its values modulo 2 ** 64; ``of`` is ascending."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    bounds = np.searchsorted(of, np.arange(n + 1))
    return total[bounds[1:]] - total[bounds[:-1]]


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents' sets fall in each slot.

    A shingle is in no more documents than its slot counts. The counts only shape the common order, so that the first
    shingles are rare ones. Any order gives the same links.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, hashes in _sets(batch["text"]):
                np.add.at(counts, _slots(hashes), 1)
        # Each part in the smallest type that holds its counts.
        parts = {k: part.astype(np.min_scalar_type(part.max())).tobytes() for k, part in enumerate(counts.reshape(-1, SLOTS_PER_PART)) if part.any()}
        yield pd.DataFrame({"part": list(parts), "counts": list(parts.values())})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLOTS_PER_PART, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts, f"u{len(counts) // SLOTS_PER_PART}").astype(np.int64)
        return pd.DataFrame({"part": parts["part"][:1], "counts": [np.minimum(total, np.iinfo(np.int32).max).astype(np.int32).tobytes()]})

    form = "part int, counts binary"
    found = np.zeros(((1 << SLOT_BITS) // SLOTS_PER_PART, SLOTS_PER_PART), np.int32)
    for part, counts in docs.select("text").mapInPandas(count, form).groupBy("part").applyInPandas(add, form).collect():
        found[part] = np.frombuffer(counts, np.int32)
    return found.reshape(-1)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """Those of the pairs (a, b) of ``sets`` whose texts are similar enough. Texts are only read if the cells allow it."""
    pairs = pairs.distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("cells").alias(f"cells_{side}")), side)
    pairs = work.stage(pairs.filter(_may_be_similar(F.col("n_a") + F.col("n_b"), "cells_a", "cells_b")).select("a", "b"))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = possible_members(docs, F.col("id"), ids, "_wanted").filter("_wanted").select("id", "text")
    texts = work.stage(texts.join(ids, "id", "left_semi").groupBy("id").agg(F.first("text").alias("text")))
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                sides = [[np.concatenate(x) for x in zip(*_numbered(part[name]))] for name in ("text_a", "text_b")]
                sizes = [np.bincount(of, minlength=len(part)) for of, _ in sides]
                of, hashes = (np.concatenate([sides[0][k], sides[1][k]]) for k in (0, 1))
                order = np.lexsort((hashes, of))
                of, hashes = of[order], hashes[order]
                same = (of[1:] == of[:-1]) & (hashes[1:] == hashes[:-1])
                shared = np.bincount(of[1:][same], minlength=len(part))
                similar = 100 * shared >= SIMILAR_PERCENT * (sizes[0] + sizes[1] - shared)
                yield part.loc[similar & (shared > 0), ["a", "b"]]

    return work.stage(both.select("a", "b", "text_a", "text_b").mapInPandas(verify, "a long, b long"))


def _numbered(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    at = 0
    for n, of, hashes in _sets(texts):
        yield of + at, hashes
        at += n


@F.pandas_udf(BooleanType())
def _may_be_similar(sizes: pd.Series, cells_a: pd.Series, cells_b: pd.Series) -> pd.Series:
    """Whether the cell counts of two sets leave room for the needed similarity."""
    if not len(cells_a):
        return pd.Series([], dtype=bool)
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, CELLS).astype(np.int16) for side in (cells_a, cells_b))
    return pd.Series(_near(np.abs(a - b).sum(1, dtype=np.int64), sizes.to_numpy(np.int64)))


def _near(difference: Column | np.ndarray, sizes: Column | np.ndarray) -> Column | np.ndarray:
    """Whether sets of these sizes together can be similar if they differ by that many shingles or more.

    For union u and difference d of two sets, similarity is (u - d) / u and u = (sizes + d) / 2.
    """
    return (100 + SIMILAR_PERCENT) * difference <= (100 - SIMILAR_PERCENT) * sizes


def _odd_cells_near(other: str) -> Column:
    """Whether two sets can be similar: each cell odd in just one of them holds a shingle that they do not share."""
    differing = [F.bit_count(F.col(name).bitwiseXOR(F.col(other + name))).cast("long") for name in ODD]
    return _near(reduce(Column.__add__, differing), F.col("n") + F.col(f"{other}n"))


def _room(n_a: Column, rest_a: Column, n_b: Column, rest_b: Column) -> Column:
    """Whether two sets can be similar if a given shingle is the first that they share.

    ``rest`` counts a set's shingles from that one on in the common order: they can share no more.
    """
    return (100 + SIMILAR_PERCENT) * F.least(rest_a, rest_b) >= SIMILAR_PERCENT * (n_a + n_b)


def _ordered(pairs: DataFrame) -> DataFrame:
    """The pairs with the smaller set first."""
    a, b = pairs.columns
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def _placed(sets: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """Each set with the component that the links put it in."""
    parts = connected_components(links).select(F.col("node").alias("set"), "component")
    placed = sets.select("set").join(parts, "set", "left")
    return work.stage(placed.withColumn("component", F.coalesce("component", "set")))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents linked by similar shingle sets: rows (key, n_shingles, component_id).

    Words are cut at ASCII white space, with A-Z lower-cased. A text's set is its distinct
    5-word shingles, or its whole sequence if it has fewer words. Null, empty and blank texts
    have an empty set and link with nothing. A component is named by its smallest key, an integer. Repeated rows
    each give a row. Rows without a key are their own component, named null. A key stands for one text: where it
    repeats with different ones, links of some of them can be missing.

    Equal sets are treated as one from the start. The first, the last and the next of the groups that share
    a shingle with a set are its leads. Each set is compared with the lead that shares most with it, then
    with random neighbours of other components. That joins most near copies, and only sets that are apart even
    then are compared in all pairs. So a large group of copies costs little more than its size.
    """
    with Workspace(docs.sparkSession, "shingles") as work, small_batches(docs.sparkSession):
        return staged(_grouped(docs, key, text, work), "similar-documents")


def _grouped(docs: DataFrame, key: str, text: str, work: Workspace) -> DataFrame:
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(text).cast("string").alias("text"))
    counts_by_slot = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            at = 0
            for n, of, hashes in _sets(batch["text"]):
                ids = batch["id"].to_numpy(np.int64)[at : at + n]
                of, hashes = _common_order(of, hashes, counts_by_slot.value)
                sizes, first, prefix = _prefixes(of, hashes, n)
                firsts = np.split(hashes[first].view(np.int64), np.cumsum(np.bincount(of[first], minlength=n))[:-1])
                for k, code in enumerate(prefix.tolist()):  # one document per task and group carries the first shingles
                    if code in seen or not sizes[k] or ids[k] == NO_KEY:
                        firsts[k] = None
                    else:
                        seen.add(code)
                cell = of * CELLS + (hashes >> np.uint64(32)).astype(np.int64) % CELLS
                counts = np.bincount(cell, minlength=n * CELLS).reshape(n, CELLS)
                cells = np.minimum(counts, 255).astype(np.uint8)
                odd = np.packbits((counts & 1).astype(np.uint8), axis=1).view(np.int64)
                codes = [_sums(of, scatter(hashes ^ np.uint64(salt)), n).view(np.int64) for salt in (1, 2)]
                yield pd.DataFrame(
                    {"id": ids, "n": sizes.astype(np.int32), "prefix": prefix.view(np.int64), "first": pd.Series(firsts, dtype=object)}
                    | {"code1": codes[0], "code2": codes[1], "cells": [row.tobytes() for row in cells]}
                    | {name: odd[:, k] for k, name in enumerate(ODD)}
                )
                at += n

    members = work.stage(docs.mapInPandas(describe, MEMBERS).withColumn("id", F.nullif("id", F.lit(NO_KEY))))
    known = members.filter("id IS NOT NULL AND n > 0")
    sets = known.groupBy("n", "code1", "code2", "prefix").agg(F.min("id").alias("set"), *[F.first(c).alias(c) for c in ("cells", *ODD)])
    sets = work.stage(sets)
    groups = sets.groupBy("prefix").agg(F.min("set").alias("head"), F.min("n").alias("n"), F.count("*").alias("sets"))

    bucket = Window.partitionBy("shingle")
    shared = members.select("prefix", "n", F.posexplode("first").alias("place", "shingle"))
    shared = shared.select("shingle", "prefix", (F.col("n") - F.col("place")).alias("rest"))
    ordered = bucket.orderBy("prefix")
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct(F.col("prefix").alias("lead"), F.col("rest").alias("lead_rest"))
    leads = [F.first(own).over(everyone).alias("low"), F.last(own).over(everyone).alias("high"), F.lag(own).over(ordered).alias("near")]
    shared = work.stage(shared.select("*", *leads).filter("low.lead <> high.lead"))

    # Each group's sets with the first set of up to three others per shingle.
    heads = sets.join(groups.select(F.col("head").alias("set")), "set")
    leads = heads.select(F.col("prefix").alias("lead"), F.col("set").alias("a"), *[F.col(c).alias(f"other_{c}") for c in ("n", *ODD)])
    stars = shared.select("prefix", "rest", F.inline(F.array_compact(F.array("low", "high", "near")))).filter("prefix <> lead")
    stars = stars.groupBy("prefix", "lead").agg(F.max(F.least("rest", "lead_rest")).alias("rest"), F.count("*").alias("shared"))
    stars = stars.join(leads, "lead").join(sets.select("prefix", F.col("set").alias("b"), "n", *ODD), "prefix")
    stars = stars.filter(_room(F.col("other_n"), F.col("rest"), F.col("n"), F.col("rest")) & _odd_cells_near("other_"))
    closest = stars.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("lead")).select("lead.a", "b")
    within = groups.filter("sets > 1").join(sets.select("prefix", "set"), "prefix").filter("head <> set").select("head", "set")
    links = _verified(_ordered(closest.union(within)), sets, docs, work)

    # Sets with their neighbour of another component in each shingle's own random order.
    alike = groups.filter("sets > 1").select(F.col("prefix").alias("shingle"), "prefix", F.col("n").alias("rest"))
    spread = shared.select("shingle", "prefix", "rest").union(alike).join(sets.select("prefix", "set", "n"), "prefix").drop("prefix")
    spread = spread.join(_placed(sets, links, work), "set")
    neighbour = F.lag(F.struct(*[F.col(c).alias(f"other_{c}") for c in ("set", "n", "rest", "component")]))
    apart = spread.withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket)).filter("low <> high")
    apart = apart.withColumn("near", neighbour.over(bucket.orderBy(F.xxhash64("shingle", "set"), "set"))).drop("low", "high")
    apart = work.stage(apart)
    drawn = apart.select("*", "near.*").filter("component <> other_component")
    drawn = drawn.filter(_room(F.col("n"), F.col("rest"), F.col("other_n"), F.col("other_rest"))).select("set", "other_set")
    links = links.union(_verified(_ordered(drawn), sets, docs, work))

    # All pairs that share a shingle and are in different components even now.
    apart = apart.select("shingle", "set", "n", "rest").join(_placed(sets, links, work), "set")
    apart = apart.withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket))
    apart = apart.filter("low <> high").select("shingle", "set", "n", "rest", "component")
    apart = work.stage(apart.join(sets.select("set", *ODD), "set"))
    other = apart.select("shingle", *[F.col(name).alias(f"other_{name}") for name in apart.columns if name != "shingle"])
    open_pairs = apart.join(other, "shingle").filter(
        (F.col("set") < F.col("other_set"))
        & (F.col("component") != F.col("other_component"))
        & _room(F.col("n"), F.col("rest"), F.col("other_n"), F.col("other_rest"))
        & _odd_cells_near("other_")
    )
    more = _verified(open_pairs.select(F.col("set").alias("a"), F.col("other_set").alias("b")), sets, docs, work)

    parts = connected_components(links.union(more)).select(F.col("node").alias("set"), "component")
    named = sets.select("n", "code1", "code2", "set").join(parts, "set", "left")
    named = named.select("n", "code1", "code2", F.coalesce("component", "set").alias("component"))
    return members.join(named, ["n", "code1", "code2"], "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
