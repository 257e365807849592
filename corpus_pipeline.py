"""From raw documents to token files: the stages of a training corpus.

Toxic documents are dropped, one document of each group of near copies is kept, documents that hold
benchmark items are dropped, the sources are mixed to their target weights, and the result is
written as token ids. Each stage works on what the one before kept.

Documents without text pass the first three stages and become an end id alone if the mix takes them.
Rows that repeat a doc_id are judged one by one and stay or go together where the doc_id decides. Of an
empty table every stage makes an empty one. Columns other than those of documents are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bloom import possible_members
from shoplens.llm.decontamination import find_items
from shoplens.llm.mixing import in_training_order, mix_sources
from shoplens.llm.ngram_join import similar_documents
from shoplens.llm.queries import MIX, stored_token_ids, table
from shoplens.llm.toxicity import learn_toxicity, toxicity_scorer
from shoplens.operators.sampling import POSITION, number_rows
from shoplens.session import scratch_path
from shoplens.sources.tables import ORDER_COLUMN, stored_place

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents are not dropped for shorter benchmark items, which are common phrases too often.
LEAST_ITEM_WORDS = 8


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose doc_id is in ``dropped``. Only the rows that a Bloom filter cannot clear are shuffled."""
    tested = possible_members(docs, F.col("doc_id"), dropped, "_dropped")
    suspects = tested.filter("_dropped").join(dropped, "doc_id", "left_anti")
    return tested.filter("NOT _dropped").unionByName(suspects).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below 0.5, documents without text included."""
    score = toxicity_scorer(spark, learn_toxicity(docs, table(spark, sf_dir, "labels")))
    return docs.withColumn("_score", score("text")).filter("_score < 0.5").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_documents(docs)
    return without(docs, groups.filter("doc_id <> component_id").select("doc_id")).select(*COLUMNS)


def drop_benchmark_matches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item long enough not to be there by chance."""
    matches = find_items(docs, table(spark, sf_dir, "benchmark"), least_words=LEAST_ITEM_WORDS)
    return without(docs, matches.select("doc_id").filter("doc_id IS NOT NULL").distinct()).select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, as often as the mix of sources takes each."""
    return in_training_order(docs, mix_sources(docs, **MIX)).select(*COLUMNS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids in the stored order of ``docs``, a table read from files; one row per stored document."""
    numbered = number_rows(docs.withColumn(ORDER_COLUMN, stored_place()))
    stored = stored_token_ids(numbered, scratch_path(spark, "corpus-token-ids"), POSITION)
    return numbered.select(POSITION, "doc_id").join(stored, POSITION).drop(POSITION)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_matches),
    ("source mix", mix_to_targets),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written to the shared folder before the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
