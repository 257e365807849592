"""Token ids of documents in raw binary files with constant-time access by document key.

A store is a folder of shards in ascending key order. A shard has two files:

* ``<name>.ids``: the ids of its documents one after another, little-endian, 16 bits each
  where the vocabulary allows it, else 32. There are no headers or separators besides the
  end id that closes each document.
* ``<name>.index``: a minimal perfect hash over the shard's keys. It gives each key its own
  slot, which holds a 32-bit fingerprint (to refuse keys the shard lacks), the place of the
  key's first document and the number of documents under the key.

File names are unique per task attempt, and only the files of the attempts that Spark
committed are listed in the store's manifest, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import text_encoder
from shoplens.llm.storage import file_system, small_batches, staged

#: Rows without a key are kept under this key.
NO_KEY = -(1 << 63)
MANIFEST = "shard int, name string, first_key long, last_key long, n_docs long, n_tokens long, width int"


def mix_bits(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits per 64-bit key."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash: n distinct keys to the slots 0 to n - 1.

    Each level is a bit array twice as long as the keys left. A key alone on its bit
    keeps it; the others go to the next level. A key's slot is the rank of its bit.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = np.cumsum([0] + [int(bits.sum()) for bits in levels])
        self._ranks = [np.cumsum(bits, dtype=np.int64) - 1 + before for bits, before in zip(levels, counts)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = mix_bits(keys, len(levels)) % np.uint64(2 * len(keys) + 1)
            hits = np.bincount(at.astype(np.int64), minlength=2 * len(keys) + 1)
            levels.append(hits == 1)
            keys = keys[hits[at] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that were never given (others get any slot)."""
        slots = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (mix_bits(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            slots[left[hit]] = self._ranks[level][at[hit]]
            left = left[~hit]
        return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix_bits(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def pack_index(keys: np.ndarray, lengths: np.ndarray) -> bytes:
    """The index file of documents with these ascending keys and numbers of ids."""
    distinct, first, repeats = np.unique(keys, return_index=True, return_counts=True)
    tree = PerfectHash.of(distinct)
    order = np.empty(len(distinct), np.int64)
    order[tree.slots(distinct)] = np.arange(len(distinct))
    out = io.BytesIO()
    np.savez(
        out,
        bits=np.packbits(np.concatenate([*tree.levels, np.zeros(0, bool)])),
        sizes=np.array([len(bits) for bits in tree.levels], np.int64),
        fingerprints=_fingerprints(distinct[order]),
        first=first[order].astype(np.uint32),
        repeats=repeats[order].astype(np.uint32),
        ends=np.cumsum(lengths, dtype=np.int64),
    )
    return out.getvalue()


class ShardIndex:
    """An index file, opened."""

    def __init__(self, packed: bytes):
        self._parts = dict(np.load(io.BytesIO(packed)))
        sizes = self._parts["sizes"]
        bits = np.unpackbits(self._parts["bits"], count=int(sizes.sum())).astype(bool)
        self._hash = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each document under one of ``keys``: which key it was, its start and its end, in ids."""
        slots = self._hash.slots(keys)
        asked = np.flatnonzero(slots >= 0)
        asked = asked[self._parts["fingerprints"][slots[asked]] == _fingerprints(keys[asked])]
        repeats = self._parts["repeats"][slots[asked]].astype(np.int64)
        nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        place = np.repeat(self._parts["first"][slots[asked]].astype(np.int64), repeats) + nth
        ends = np.concatenate([[0], self._parts["ends"]])
        return np.repeat(asked, repeats), ends[place], ends[place + 1]


@dataclass(frozen=True)
class TokenStore:
    """A written store: its folder and one manifest row per shard, in key order.

    There are at most as many shards as ``spark.sql.shuffle.partitions`` names, which
    bounds the manifest; it is all that the driver holds.
    """

    path: str
    shards: pd.DataFrame


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> TokenStore:
    """Encode every whole text and write the ids in ascending order of ``key`` (an integer column).

    ``end_id`` closes each document. A null or empty text has that id alone. Rows without a
    key come first, under ``NO_KEY``. Repeated keys and rows are all kept, side by side.
    Other columns are ignored. An empty table gives a store without shards.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        files, folder = file_system(path)
        files.create_dir(folder)
        name, keys, lengths, sink = uuid.uuid4().hex, [], [], None
        for batch in batches:
            sink = sink or files.open_output_stream(f"{folder}/{name}.ids")
            keys.append(batch["key"].to_numpy(np.int64))
            for ids in encoder.encode(batch["text"]):
                lengths.append(len(ids) // encoder.dtype.itemsize + 1)
                sink.write(ids + end)
        encoder.forget()
        if sink:
            sink.close()
            keys = np.concatenate(keys)
            with files.open_output_stream(f"{folder}/{name}.index") as out:
                out.write(pack_index(keys, np.array(lengths)))
            shard = TaskContext.get().partitionId()
            row = (shard, name, keys[0], keys[-1], len(keys), sum(lengths), encoder.dtype.itemsize)
            yield pd.DataFrame([row], columns=[field.split()[0] for field in MANIFEST.split(", ")])

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    # The text's hash lets a key with very many documents spread over several shards.
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    with small_batches(spark):
        manifest = staged(ordered.mapInPandas(write, MANIFEST), "token-manifest")
    return TokenStore(path, manifest.toPandas().sort_values("shard", ignore_index=True))


def read_token_store(spark: SparkSession, store: TokenStore, keys: DataFrame) -> DataFrame:
    """The documents under the given keys (the first column of ``keys``), one row per document.

    Columns: key, start (number of ids in the store before the document's) and ids (its ids
    with the end id, as little-endian unsigned 32-bit integers). A key the store lacks gives no
    row, and a key asked for more than once gives its documents once. A null key asks for the
    documents without a key.
    """
    shards, path = store.shards, store.path
    first, last = shards["first_key"].to_numpy(np.int64), shards["last_key"].to_numpy(np.int64)
    names, widths = shards["name"].tolist(), shards["width"].tolist()
    before = shards["n_tokens"].cumsum().to_numpy(np.int64) - shards["n_tokens"].to_numpy(np.int64)

    @F.pandas_udf("struct<low: int, high: int>")
    def shards_of(key: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {"low": np.searchsorted(last, key, "left"), "high": np.searchsorted(first, key, "right") - 1}, dtype="int32"
        )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = file_system(path)
        shard, index, ids = None, None, None
        for batch in batches:
            for wanted, rows in batch.groupby("shard"):
                if wanted != shard:
                    shard, index = wanted, ShardIndex(files.open_input_file(f"{folder}/{names[wanted]}.index").read())
                    ids = files.open_input_file(f"{folder}/{names[wanted]}.ids")
                keys, width = rows["key"].to_numpy(np.int64), widths[wanted]
                which, starts, ends = index.find(keys)
                for part in np.array_split(np.arange(len(which)), max(1, int((ends - starts).sum()) >> 22)):
                    found = [
                        np.frombuffer(ids.read_at(int(e - s) * width, int(s) * width), f"<u{width}").astype("<u4").tobytes()
                        for s, e in zip(starts[part], ends[part])
                    ]
                    yield pd.DataFrame({"key": keys[which[part]], "start": starts[part] + before[wanted], "ids": found})

    key = F.coalesce(F.col(keys.columns[0]).cast("long"), F.lit(NO_KEY))
    asked = keys.select(key.alias("key")).distinct().select("key", shards_of("key").alias("at")).filter("at.low <= at.high")
    routed = asked.select("key", F.explode(F.sequence("at.low", "at.high")).alias("shard"))
    found = routed.repartition("shard").sortWithinPartitions("shard", "key").mapInPandas(read, "key long, start long, ids binary")
    return found.withColumn("key", F.nullif("key", F.lit(NO_KEY)))
