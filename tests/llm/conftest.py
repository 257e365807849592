import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from texts; ids count up from 0."""

    def make(texts, source="s"):
        rows = [(i, text, "en", source, None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return make


@pytest.fixture
def odd_rows(make_docs):
    """Made-up rows: nulls, empty and blank texts, one word, repeats, a long text and clashing column names."""
    docs = make_docs([None, "", " \n ", "word", "word", "Zürich – 東京 🙂", "ab cd ef " * 20_000])
    docs = docs.union(docs.filter("doc_id = 3")).union(docs.filter("doc_id = 5").withColumn("source", F.lit(None).cast("string")))
    return docs.withColumns({name: F.lit(1) for name in ("id", "key", "n", "component", "rest", "size", "label", "ids")})
