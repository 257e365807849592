import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import embedding_join
from shoplens.llm.components import connected_components
from shoplens.llm.embedding_join import similar_vectors
from shoplens.llm.mixing import in_training_order, mix_sources
from shoplens.llm.queries import document_mix
from shoplens.llm.url_filter import judge_urls
from shoplens.llm.warc_archive import read_archive, record_bytes, write_archive

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5), (None, 3), (200, 199), (199, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)} | {199: 199, 200: 199}
    assert found == want


def test_vectors_link_as_a_comparison_of_all_pairs_says(spark):
    draw = np.random.default_rng(8)
    rows = []
    for _ in range(30):
        base = draw.normal(size=32)
        rows += [(base + draw.normal(size=32) * spread).astype("f4").tolist() for spread in (0, 0, 0.1, 0.2, 0.3, 0.45)]
    rows = [(k, row, k % 2) for k, row in enumerate(rows)]
    unit = np.array([row for _, row, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    # Made-up rows that link with nothing.
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, rows[0][1], None), (905, [], 1)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 0.93).collect()}
    assert [got[k].n_links for k in range(len(rows))] == (close.sum(1) - 1).tolist()
    assert all(got[k].component_id == min(got[j].component_id for j in np.flatnonzero(close[k])) for k in range(len(rows)))
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k, _, _ in odd)


def test_no_link_near_the_threshold_is_missed(spark):
    draw = np.random.default_rng(3)
    first, side = np.linalg.qr(draw.normal(size=(12_000, 64, 2)))[0].transpose(2, 0, 1)
    second = 0.9301 * first + np.sqrt(1 - 0.9301**2) * side
    rows = [(2 * k + n, row.tolist(), k) for k, pair in enumerate(zip(first, second)) for n, row in enumerate(pair)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93)
    assert found.filter("n_links = 1 AND component_id = vec_id - vec_id % 2").count() == len(rows)


def test_codes_estimate_without_bias_and_leave_few_pairs_to_compute():
    draw = np.random.default_rng(4)
    base = embedding_join.unit_vectors(draw.normal(size=(1500, 64)))
    for spread in (0.02, 0.05, 0.2):
        other = embedding_join.unit_vectors(base + draw.normal(size=base.shape) * spread)
        codes, factors = embedding_join.encode(other)
        estimates = (base @ embedding_join.rotation(64).T) @ embedding_join.estimator(codes, factors, 64).T
        exact = base @ other.T
        assert abs((estimates - exact).mean()) < 0.001 and abs(np.diag(estimates - exact).mean()) < 0.01
        for threshold in (0.93, 0.5, -0.9):
            chosen = estimates >= embedding_join.least_estimates(factors, threshold, 64)
            assert chosen[exact >= threshold].all()
            assert threshold < 0.9 or chosen[exact < threshold].sum() < 0.001 * exact.size + len(base)


def test_many_near_copies_are_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(5)
    rows = np.concatenate([1 + draw.normal(size=(700, 16)) * 0.05, draw.normal(size=(300, 16))]).tolist()
    rows = [(k, row, 1 if k < 900 else k) for k, row in enumerate(rows)]
    sizes = []
    monkeypatch.setattr(embedding_join, "connected_components", lambda edges: sizes.append(edges.count()) or connected_components(edges))
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    assert all(got[k] == (699, 0) for k in range(700)) and all(got[k] == (0, k) for k in range(900, 1000))
    assert sizes[0] < 700 * 20  # far fewer rows than the 244,650 links


def test_archive_gives_back_exact_payloads(spark, tmp_path):
    big = "ä" * 600
    pages = [(1, "http://a/", big), (2, "http://b/\r\nX: y", big), (3, None, big), (4, "http://c/", "small"), (5, "http://d/", "small"), (6, "http://e/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit("clash"))
    got = {r.key: r for r in record_bytes(read_archive(spark, write_archive(df, str(tmp_path), "2024-01-01T00:00:00Z"))).collect()}
    for page_id, _, html in pages:
        row, payload = got[page_id], (html or "").encode()
        revisit = page_id in (1, 2)
        assert row.payload == payload and f"sha1:{hashlib.sha1(payload).hexdigest()}\r\n" in row.header
        assert f"WARC-Type: {'revisit' if revisit else 'response'}\r\n" in row.header
        assert ("WARC-Refers-To: <urn:page:3>\r\n" in row.header) == revisit
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert int(header.rpartition(b"Content-Length: ")[2]) == len(block) - 4
    assert read_archive(spark, write_archive(df.limit(0), str(tmp_path / "none"), "x")).count() == 0


def test_urls_are_judged_by_rules_then_list(spark):
    urls = ["http://X.Net/a?b", "https://www.example.net/en/1#x", "http://net", "http://notnet/", "http://bad.org/x?q", "http://bad.org/y", "no url", "", None]
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    clashing = ("block", "_block", "_bits", "_rule", "_url", "_listed", "_possible", "canonical", "rule", "a.b")
    pages = pages.withColumns({name: F.lit(1) for name in clashing})
    listed = spark.createDataFrame([("bad.org/x",), ("bad.org/x",), (None,)], "canonical string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, RULES).collect()}
    assert got == {
        0: ("x.net", "/a", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("net", "", None, "allow"),
        3: ("notnet", "/", None, "allow"), 4: ("bad.org", "/x", None, "block"), 5: ("bad.org", "/y", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
    }
    assert judge_urls(pages.limit(0), listed, RULES).count() == 0


def targets_by_resharing(sizes, weights, share, passes):
    """Deal by weight, stop sources at their limit and deal the rest again until nothing is left."""
    targets, left, free = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-6 and free:
        deal = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        left = 0.0
        for s, more in deal.items():
            targets[s] += more
            if targets[s] >= passes * sizes[s]:
                left, targets[s] = left + targets[s] - passes * sizes[s], passes * sizes[s]
                free.discard(s)
    return targets


def test_mix_meets_its_targets(spark):
    draw = random.Random(9)
    rows = [(k, "x " * draw.randrange(200), draw.choice(["a", "b", "b", "b", "b", "c", None])) for k in range(600)] + [(900, None, "d"), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, (3, 1, 2), 1.5, starts=(1.5, 0.5, 1.0)).join(docs, "doc_id").collect()
    sizes = {s: sum(len(t or "") // 2 for _, t, x in rows if x == s) for s in ("a", "b", "c", "d", None)}
    want = targets_by_resharing(sizes, dict(zip(sizes, (3, 1, 2, 3, 1))), 1.5, 2)
    for source in sizes:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - want[source]) <= 1 and all(r.target == pytest.approx(want[source]) for r in own)
    assert len(mix) == len(rows) and all(r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in mix)
    again = mix_sources(docs.repartition(5), (3, 1, 2), 1.5, starts=(1.5, 0.5, 1.0)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in mix)
    assert in_training_order(docs, mix_sources(docs, (3, 1, 2), 1.5)).count() == sum(len(r.positions) for r in mix)


def test_mixed_documents_come_in_training_order_with_all_positions(spark, tmp_path):
    rows = [(k, "x " * (k % 50), "abc"[k % 3]) for k in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_mix(spark, str(tmp_path)).collect()
    placed = [r.positions[0] for r in found if r.positions]
    assert placed == sorted(placed) and all(r.position == (r.positions or [None])[0] for r in found)
    assert len(found) == len(rows) and any(len(r.positions) == 2 for r in found)


def test_mix_of_an_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), (1,), 1.0).count() == 0
