import random

from corpus_pipeline import COLUMNS, STAGES, drop_benchmark_matches, drop_near_copies, drop_toxic, mix_to_targets, write_token_ids

WORDS = [f"w{k}" for k in range(2000)]


def kept(df):
    assert tuple(df.columns) == COLUMNS
    return sorted(r.doc_id for r in df.collect())


def test_toxic_documents_go_and_all_others_stay(spark, make_docs, tmp_path):
    # Made-up texts: every second one holds a word that marks it as toxic.
    draw = random.Random(2)
    texts = [" ".join(draw.choices(WORDS, k=40) + ["insulting"] * (k % 2 * 2)) for k in range(400)]
    docs = make_docs([*texts, None, ""])
    labels = [(k, k % 2) for k in range(300)] + [(None, 1), (9999, 0)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = kept(drop_toxic(spark, docs.union(docs.filter("doc_id = 2")), str(tmp_path)))
    assert found == sorted([*range(0, 400, 2), 2, 400, 401])


def test_one_document_of_each_group_of_near_copies_stays(spark, make_docs):
    draw = random.Random(3)
    first, other = draw.sample(WORDS, 60), draw.sample(WORDS, 60)
    texts = [" ".join(words) for words in (first, other, first, [*first[:-1], "changed"], first[:30] + other[:30])]
    assert kept(drop_near_copies(spark, make_docs([*texts, None, ""]), "")) == [0, 1, 4, 5, 6]


def test_documents_with_benchmark_items_go(spark, make_docs, tmp_path):
    draw = random.Random(4)
    item, around = draw.sample(WORDS[:1000], 18), draw.sample(WORDS[1000:], 80)
    texts = [" ".join(words) for words in (around, around + item, item[:9] + ["changed"] + item[10:] + around, item[:9] + around)]
    items = [(1, " ".join(item)), (2, " ".join(around[:3])), (3, None)]  # three words alone are no reason to drop a document
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert kept(drop_benchmark_matches(spark, make_docs([*texts, None]), str(tmp_path))) == [0, 3, 4]


def test_stages_make_empty_tables_of_empty_ones(spark, make_docs, tmp_path):
    docs = make_docs(["a text"]).limit(0)
    docs.write.parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(0, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "one item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in STAGES:
        assert stage(spark, spark.read.parquet(str(tmp_path / "documents")), str(tmp_path)).count() == 0


def test_token_files_keep_the_training_order(spark, tmp_path):
    draw = random.Random(4)
    rows = [(k, f"{k} " + "word " * draw.randrange(1, 60), "en", draw.choice("abc"), None) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mix_to_targets(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    order = [r.doc_id for part in sorted((tmp_path / "mixed").glob("part-*")) for r in spark.read.parquet(str(part)).coalesce(1).collect()]
    stored = write_token_ids(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("start").collect()
    assert [r.doc_id for r in stored] == order != sorted(order)
    assert [r.start for r in stored[1:]] == [r.start + r.n_tokens for r in stored[:-1]]
