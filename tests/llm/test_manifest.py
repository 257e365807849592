import hashlib
import random

from pyspark.sql import functions as F

from shoplens.llm.manifest import check_manifest, record_digest

SCHEMA = "doc_id long, lang string, n_chars long, text string"


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    doc_id, lang, n_chars, text = row
    values = (doc_id, lang, None if n_chars is None else n_chars + more, text)
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(nodes):
    tree = [nodes]
    while len(tree[-1]) > 1:
        tree.append([joined(*tree[-1][k : k + 2]) for k in range(0, len(tree[-1]), 2)])
    return tree


def neighbours(tree, at):
    return [(at >> h & 1, level[(at >> h) ^ 1] if (at >> h) ^ 1 < len(level) else "") for h, level in enumerate(tree[:-1])]


def manifest_by_hand(rows, changed):
    """The whole trees built in memory, one list per level."""
    groups = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for lang in groups}
    trees = {lang: grown([leaf_of(row) for row in own[lang]]) for lang in groups}
    top = grown([trees[lang][-1][0] for lang in groups])
    for nth, lang in enumerate(groups):
        for k, row in enumerate(own[lang]):
            path, node = neighbours(trees[lang], k) + neighbours(top, nth), leaf_of(row, row[0] in changed)
            for left, other in path:
                node = joined(other, node) if left else joined(node, other)
            proof = joined(*[other for _, other in path])
            yield row[0], leaf_of(row), trees[lang][-1][0], top[-1][0], proof, node, node == top[-1][0]


def checked(df, changed):
    before, after = (record_digest(F.col("doc_id"), F.col("lang"), F.col("n_chars") + more, F.col("text")) for more in (0, 1))
    return check_manifest(df, "lang", "doc_id", before, F.when(F.col("doc_id").isin(*changed), after).otherwise(before))


def test_manifest_equals_trees_built_in_memory(spark):
    # Groups of one row, of exactly one block, of several blocks with a short last one, and a null group.
    sizes = {"en": 2 * 1024 + 5, "de": 1024, "fr": 1, None: 3, "": 2, "é": 7}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    random.Random(4).shuffle(langs)
    rows = [(k, lang, k % 50 or None, "ä" * (k % 9) if k % 11 else None) for k, lang in enumerate(langs)]
    rows += [(None, "en", 1, ""), (8, "en", 1, "a repeated id"), (8, "en", 1, "a repeated id")]
    changed = set(range(0, len(rows), 97))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({name: F.lit(1) for name in ("tree", "place", "node", "root", "size")})
    found = [tuple(row) for row in checked(df, changed).collect()]
    want = list(manifest_by_hand(rows, changed))
    order = repr  # some ids are null
    assert sorted(found, key=order) == sorted(want, key=order)
    assert {row[0] for row in found if not row[-1]} == {k for k in changed if rows[k][2] is not None}


def test_manifest_of_odd_documents(odd_rows):
    digest = record_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = check_manifest(odd_rows, "source", "doc_id", digest, digest)
    assert found.count() == odd_rows.count() and found.filter("NOT verified").isEmpty()
    assert check_manifest(odd_rows.limit(0), "source", "doc_id", digest, digest).count() == 0
