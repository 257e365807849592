"""The corpus queries: each takes the session and the folder of the tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.class_model import score_texts
from shoplens.llm.decontamination import find_items
from shoplens.llm.embedding_join import similar_vectors
from shoplens.llm.language import language_predictor, learn_languages
from shoplens.llm.manifest import check_manifest, record_digest
from shoplens.llm.mixing import mix_sources
from shoplens.llm.ngram_join import similar_documents
from shoplens.llm.token_store import read_token_store, write_token_store
from shoplens.llm.toxicity import learn_toxicity, toxicity_scorer
from shoplens.llm.whitening import whiten
from shoplens.llm.warc_archive import header_field, read_archive, write_archive
from shoplens.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
#: Sources take these weights in turn; heavy ones come mostly early in training, light ones late.
MIX = {"weights": (3, 1, 2), "share": 1.5, "passes": 2, "starts": (1.5, 0.5, 1.0)}
#: One document in this many is held out from learning.
HOLD_OUT = 5


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: by the checksum of its id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def stored_token_ids(docs: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Write the documents' token ids to ``path`` in the order of ``key`` and read back each one's place, length and checksum."""
    spark = docs.sparkSession
    store = write_token_store(docs, path, tokenizer_file(), END_OF_DOCUMENT, key)
    found = read_token_store(spark, store, docs.select(key))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return found.select(F.col("key").alias(key), "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written from all documents."""
    return stored_token_ids(table(spark, sf_dir, "documents"), scratch_path(spark, "token-ids"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of each document, learned from the others' texts."""
    docs = table(spark, sf_dir, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_predictor(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archive written from all pages holds of each page."""
    archive = write_archive(table(spark, sf_dir, "pages"), scratch_path(spark, "warc"), "2024-01-01T00:00:00Z")
    header = F.col("header")
    page_of = F.regexp_extract(header_field(header, "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return read_archive(spark, archive).select(
        F.col("key").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        page_of.cast("long").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from the labels of the others."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    machine = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_scorer(spark, machine)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and the training times of its copies, sorted by the first one's."""
    mix = mix_sources(table(spark, sf_dir, "documents"), **MIX)
    return mix.withColumn("position", F.get("positions", F.lit(0))).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(table(spark, sf_dir, "documents"))


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links and groups of near copies among all embeddings of equal labels."""
    return similar_vectors(table(spark, sf_dir, "embeddings"), threshold=0.93)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the number of changed words."""
    return find_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their first 32 principal components, from entries rounded down to whole 64ths."""
    rows = table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("entries"))
    finite = rows.filter(F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    grid = F.transform("entries", lambda c: F.floor(c * 64) + 1_000_000)
    return whiten(finite.select("vec_id", grid.alias("x")), "vec_id", "x")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check all documents against their manifest after one in seven had its character count raised by one."""
    docs = table(spark, sf_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.col("n_chars").cast("long")
    first, last = ("doc_id", "source", "lang"), "text"
    before, after = (record_digest(*map(F.col, first), count, F.col(last)) for count in (n_chars, n_chars + 1))
    return check_manifest(docs, "lang", "doc_id", before, F.when(changed, after).otherwise(before))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of each document by a class model of six in seven documents, beside that by word counts alone."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", (rest != 2).alias("learn"))
    found = score_texts(docs, "doc_id", "text", "learn")
    return found.select("doc_id", F.coalesce(rest == 2, F.lit(False)).alias("held_out"), *found.columns[1:])
