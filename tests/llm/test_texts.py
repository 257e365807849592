import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.decontamination import edit_distance, find_items
from shoplens.llm.encoding import TextEncoder
from shoplens.llm.language import UNDETERMINED, few_of_each, language_predictor, learn_languages
from shoplens.llm.ngram_join import shingle_counts, similar_documents
from shoplens.llm.queries import document_languages, document_toxicity, table
from shoplens.llm.storage import BATCH_BYTES, small_batches
from shoplens.llm.token_counts import count_tokens
from shoplens.llm.token_store import PerfectHash, read_token_store, write_token_store
from shoplens.llm.toxicity import learn_toxicity, toxicity_scorer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [f"w{i}" for i in range(3000)]


def brute_groups(texts):
    """Shingle set size and smallest linked key per key, by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_similar_documents_equal_a_comparison_of_all_pairs(make_docs):
    draw = random.Random(5)
    passage = draw.choices(WORDS, k=60)
    texts = []
    for size in (3, 6, 12, 40, 90):
        base = draw.choices(WORDS, k=size)
        for edits in (0, 0, 1, 2, 4, 8):
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(size)] = draw.choice(WORDS)
            texts.append(" ".join(words))
    texts += [" ".join(passage + draw.choices(WORDS, k=draw.randrange(4, 30))) for _ in range(25)]
    texts += [texts[4].upper(), None, "", "\t"]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(make_docs(texts)).collect()}
    assert found == brute_groups(dict(enumerate(texts)))


def test_shingles_of_every_document_are_counted(spark):
    texts = [f"the same five common words {k}" for k in range(300)]
    counts = shingle_counts(spark.createDataFrame(enumerate([*texts, None, ""]), "id long, text string").repartition(3))
    assert counts.sum() == 600 and counts.max() == 300


def test_similar_documents_keep_odd_rows(odd_rows):
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(odd_rows).collect())
    assert found == [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 3), (5, 1, 5), (5, 1, 5), (6, 3, 6)]
    assert similar_documents(odd_rows.limit(0)).count() == 0


def test_encoder_gives_the_tokenizers_ids():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    encoder, plain = TextEncoder(definition), Tokenizer.from_str(definition)
    spaces = "a\x85b\xa0c\x1cd e \t\n  f   "
    texts = ["It's we'LL they'll ", "x" * 5000, "Größe ½ ª² ×÷ 1234", "東京 ١٢٣ 🙂!", "a<|endoftext|>b", spaces, "'s'd'", "\n\n x"]
    for text, ids in zip(texts * 2, encoder.encode(texts * 2), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert list(encoder.encode([None, ""])) == [b"", b""]


def test_encoder_sends_many_new_words_as_one_text():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    encoder, plain, sent = TextEncoder(definition), Tokenizer.from_str(definition), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counting()
    text = "".join(f" wörd{chr(97 + k % 26)}{chr(97 + k // 26)}q" for k in range(600))
    for _ in range(2):
        sent.clear()
        assert np.frombuffer(next(encoder.encode([text])), "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert 0 < len(sent) < 10
        encoder.forget()


def test_small_batches_bound_what_a_worker_gets_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    texts = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("x"), 1000).alias("text"))
    before = spark.conf.get(BATCH_BYTES, None)
    with small_batches(spark, 100_000):
        found = [row.size for row in texts.mapInPandas(sizes, "size long").collect()]
    assert sum(found) == 2_000_000 and max(found) < 200_000
    assert spark.conf.get(BATCH_BYTES, None) == before


def test_token_store_gives_back_all_documents(spark, odd_rows, tmp_path):
    store = write_token_store(odd_rows, str(tmp_path), TOKENIZER, 2)
    got = read_token_store(spark, store, odd_rows.select("doc_id").union(spark.range(100, 200).toDF("doc_id"))).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    want, start = [], 0
    for row in sorted(odd_rows.select("doc_id", "text").collect()):
        ids = [*(encode(row.text, add_special_tokens=False).ids if row.text else []), 2]
        want.append((row.doc_id, start, ids))
        start += len(ids)
    assert sorted((r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    empty = write_token_store(odd_rows.limit(0), str(tmp_path / "none"), TOKENIZER, 2)
    assert read_token_store(spark, empty, odd_rows.select("doc_id")).count() == 0


def test_documents_without_key_are_stored(spark, make_docs, tmp_path):
    docs = make_docs(["one", "two"]).withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))
    store = write_token_store(docs, str(tmp_path), TOKENIZER, 2)
    assert {r.key for r in read_token_store(spark, store, docs.select("doc_id")).collect()} == {None, 1}


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(1 << 40, 20_000, replace=False)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_separator_scan_stitches_documents_across_blocks(spark, tmp_path):
    draw = np.random.default_rng(3)
    files = {f"{k}.ids": draw.choice([7, 8, 9], size, p=[0.1, 0.45, 0.45]) for k, size in enumerate((0, 1, 15, 16, 1000))}
    files["one.ids"] = np.full(100, 8)  # one unfinished document over many blocks
    want = set()
    for name, ids in files.items():
        ids.astype("<u2").tofile(tmp_path / name)
        begin = 0
        for nth, end in enumerate([*(np.flatnonzero(ids == 7) + 1), *([len(ids)] if len(ids) and ids[-1] != 7 else [])]):
            want.add((name, nth, begin, int(end) - begin, bool(ids[end - 1] == 7)))
            begin = int(end)
    got = count_tokens(spark, f"{tmp_path}/*.ids", 7, block_bytes=16).collect()
    assert {(r.file.rsplit("/", 1)[1], r.nth, r.start, r.n_tokens, r.complete) for r in got} == want and len(got) == len(want)


def plain_distance(item, passage):
    above = [0] * (len(passage) + 1)
    for i, word in enumerate(item, 1):
        row = [i]
        for j, other in enumerate(passage, 1):
            row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(2)
    for _ in range(300):
        item, passage = (draw.choices(range(4), k=draw.randrange(1, 90)) for _ in range(2))
        masks = {w: sum(1 << k for k, x in enumerate(item) if x == w) for w in set(item)}
        assert edit_distance(masks, len(item), passage) == plain_distance(item, passage)


def test_items_are_found_with_as_many_edits_as_allowed(spark, make_docs, odd_rows):
    draw = random.Random(4)
    item, around = draw.sample(WORDS, 24), draw.sample(WORDS, 200)
    change = lambda *places: [w if k not in places else "changed" for k, w in enumerate(item)]
    texts = [around[:90] + item + around[90:], change(0, 8, 16, 23), change(1, 6, 11, 16, 21), item[:12], item[:5] + ["new"] + item[5:], around]
    items = spark.createDataFrame([(1, ", ".join(item).upper()), (2, "two words"), (3, None), (4, "")], "item_id long, text string")
    found = sorted(tuple(r) for r in find_items(make_docs([" ".join(t) for t in texts]), items).collect())
    assert found == [(0, 1, 0), (1, 1, 4), (4, 1, 1)]
    assert find_items(odd_rows, items).count() == 0 and find_items(odd_rows, items.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(make_docs):
    docs = make_docs(["so what is the capital of old France then", "what is the capital of new France", "France"])
    items = docs.sparkSession.createDataFrame([(1, "What is the capital of old France?"), (2, "France"), (3, "?")], "item_id long, text string")
    assert sorted(tuple(r) for r in find_items(docs, items).collect()) == [(0, 1, 0), (0, 2, 0), (1, 2, 0), (2, 2, 0)]
    assert find_items(docs, items, least_words=8).count() == 0


def test_languages_are_told_apart_on_held_out_documents(spark, medium_dir):
    found = document_languages(spark, medium_dir).filter("held_out").join(table(spark, medium_dir, "documents"), "doc_id")
    right = found.filter("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_few_of_each_group_are_those_with_the_lowest_hashes(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 > 0, "big").when(F.col("id") < 60, "small").otherwise("other").alias("lang"))
    hashed = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("id"), 1)).collect()
    want = {r.id for name in ("big", "small", "other") for r in sorted((r for r in hashed if r.lang == name), key=lambda r: r.draw)[:50]}
    found = [r.id for r in few_of_each(rows, "lang", "id", 50).collect()]
    assert set(found) == want and len(found) == 120


def test_language_of_odd_rows(spark, odd_rows):
    for model in (learn_languages(odd_rows), learn_languages(odd_rows.limit(0))):
        found = odd_rows.select("doc_id", language_predictor(spark, model)("text").alias("p")).select("doc_id", "p.*").collect()
        assert {r.lang for r in found if r.doc_id < 3} == {UNDETERMINED} and all(0 <= r.score <= 1 for r in found)


def test_toxic_documents_are_found_among_held_out_ones(spark, medium_dir):
    found = document_toxicity(spark, medium_dir).filter("held_out").join(table(spark, medium_dir, "labels"), "doc_id")
    rates = found.agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("caught"), F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("wrong")
    ).first()
    assert rates.caught >= 0.6 and rates.wrong <= 0.01


@pytest.mark.parametrize("toxic_marks", [(2,), (0, 2)])
def test_toxicity_learns_pairs_that_single_terms_miss(spark, make_docs, toxic_marks):
    # Made-up texts: only the pair of the two marked words is labelled, or the pair and its absence, so that neither word tells anything alone.
    draw = random.Random(6)
    texts, toxic = [], []
    for k in range(2000):
        marks = [w for w, bit in (("markone", 1), ("marktwo", 2)) if k % 4 & bit]
        texts.append(" ".join(draw.sample(draw.choices(WORDS, k=30) + marks * 3, 30 + 3 * len(marks))))
        toxic.append((k, int(len(marks) in toxic_marks)))
    docs = make_docs(texts)
    machine = learn_toxicity(docs, spark.createDataFrame(toxic[:1500], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_scorer(spark, machine)("text").alias("score")).collect()}
    assert np.mean([(scores[k] >= 0.5) == label for k, label in toxic[1500:]]) >= 0.97


def test_toxicity_of_odd_rows(spark, odd_rows):
    labels = odd_rows.select("doc_id", F.lit(0).alias("toxic"))
    for known in (labels, labels.limit(0)):
        machine = learn_toxicity(odd_rows, known)
        assert odd_rows.select(toxicity_scorer(spark, machine)("text").alias("s")).filter("s BETWEEN 0 AND 0.5").count() == odd_rows.count()


def test_no_token_files_give_no_counts(spark, tmp_path):
    assert count_tokens(spark, f"{tmp_path}/*.ids", 2).count() == 0
