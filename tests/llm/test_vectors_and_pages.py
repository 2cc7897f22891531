"""Vector search, url rules and web archives on rows built here."""

from __future__ import annotations

import base64
import hashlib
import random
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import nearest_vectors, url_filters, web_archives
from tidemark.llm.zip_archives import ZipArchive


@pytest.mark.parametrize("factor,least_recall", [(1.0, 1.0), (1.5, 0.9)])
def test_tree_search_against_all_vectors(factor, least_recall):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((30, 8))
    vectors = centres[draw.integers(0, 30, 3000)] + 0.2 * draw.standard_normal((3000, 8))
    vectors[100] = vectors[7]
    ids = np.arange(3000)
    tree = nearest_vectors.VantagePointTree(ids, vectors)
    query, found, _ = tree.search(ids[:200], vectors[:200], 5, factor)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units[:200] @ units.T
    near[ids[:200], ids[:200]] = -2
    want = np.argsort(-near, axis=1, kind="stable")[:, :5]
    hits = sum(len(set(found[query == i]) & set(want[i])) for i in range(200))
    assert hits >= least_recall * 1000


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, []),
            (6, [2.0, 1.0]), (7, [1.0, None]), (8, [1.0, float("nan")]), (9, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") < 6, count=2)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got.collect()) == [(0, 1, 1), (0, 2, 6), (1, 1, 0), (1, 2, 6)]
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_levels_find_the_nearest_and_send_few_rows(spark, monkeypatch):
    """Many small shards: results equal a full search, ties included, and most shards send nothing for a query."""
    draw = np.random.default_rng(3)
    vectors = np.round(draw.standard_normal((3000, 6)), 1)
    vectors[2000:2100] = vectors[:100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").cache()
    sent = []
    nearest = nearest_vectors._nearest

    def counted(found, count):
        sent.append(found.count())
        return nearest(found, count)

    monkeypatch.setattr(nearest_vectors, "_nearest", counted)
    monkeypatch.setattr(nearest_vectors, "VECTORS_PER_TREE", 50)
    monkeypatch.setattr(nearest_vectors, "LEVEL_GROWTH", 4)
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0, count=5).collect()
    assert nearest_vectors.level_ends(60) == [1, 4, 16, 60] and len(sent) == 4
    assert sum(sent) < 60 * 5 * 60 / 4  # 60 queries, 5 rows each, 60 shards
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    want = []
    for q in range(0, 3000, 50):
        scores = (vectors[q] * vectors).sum(axis=1) / (norms[q] * norms)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        want += [(q, rank, i) for rank, i in enumerate(order, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == want


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("example.org/en/12/", "allow"),
         ("org/", "block"), ("host.net", "block")]


@pytest.mark.parametrize("rules_per_trie", [100, 2])
def test_longest_rule_decides(spark, rules_per_trie):
    cases = {"http://example.org/en/123?x": ("example.org/en/1", "block"), "x://A.Example.ORG/en/12/3": ("example.org/en/12/", "allow"),
             "http://example.org/fr": ("org/", "block"), "http://notexample.org/es/": ("org/", "block"),
             "http://example.org": (None, "allow"), "http://a.host.net?q=/": ("host.net", "block"),
             "example.org/es/": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "own") for u in cases], "url string, verdict string")
    got = url_filters.filter_urls(pages, RULES, rules_per_trie=rules_per_trie).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == cases
    assert {r.verdict for r in url_filters.filter_urls(pages, [], default="block").collect()} == {"block"}


def test_url_rules_against_a_search_of_all_rules(spark):
    draw = random.Random(11)

    def host():
        return ".".join(draw.choice(["a", "b", "ab"]) for _ in range(draw.randint(1, 3)))

    def path():
        return "".join(draw.choice(["/", "x", "xy", "/x/"]) for _ in range(draw.randint(0, 4)))

    rules = [(f"{host()}/{path()}", draw.choice(["allow", "block"])) for _ in range(60)]
    urls = [(f"http://{h}{p}?q=/x", h, p) for h, p in ((host(), "/" + path()) for _ in range(400))]

    def best(h, p):
        fitting = [(len(own), len(text), verdict, text) for text, verdict in rules
                   for own in [text.partition("/")[0]] if f".{h}".endswith(f".{own}") and p.startswith(text[len(own):])]
        return max(fitting, default=(0, 0, "allow", None))[:1:-1]

    pages = spark.createDataFrame([(u,) for u, _, _ in urls * 2], "url string")  # every row twice
    want = Counter((u, *best(h, p)) for u, h, p in urls * 2)
    assert len({w[1] for w in want}) > 10
    for rules_per_trie in (1000, 25):
        got = url_filters.filter_urls(pages, rules, rules_per_trie=rules_per_trie).collect()
        assert Counter((r.url, r.rule, r.verdict) for r in got) == want
    assert url_filters.filter_urls(pages.limit(0), rules).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: "same", 4: None, 5: "", 6: "long " * 50_000}
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://x/{i}\r\nInjected: 1", h, "own") for i, h in html.items()]
                                  + [(3, "http://x/3", "same", "own")], "page_id long, url string, html string, payload string")
    archives = web_archives.write_web_archives(pages, f"file://{tmp_path}/out", revisit_from=1)
    got = web_archives.read_web_archives(archives).collect()
    assert len(got) == 7
    for r in got:
        payload = (html[r.page_id] or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))
        assert r.payload == (None if r.page_id == 1 else payload)
    assert web_archives.read_web_archives(web_archives.write_web_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_zip_reader_finds_stored_members(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"PK about this archive"
        archive.writestr("é.txt", b"0123456789")
        archive.writestr("packed.txt", b"x" * 1000, zipfile.ZIP_DEFLATED)
        with archive.open("wide.bin", "w", force_zip64=True) as member:
            member.write(b"abcdef")
    with ZipArchive(f"file://{path}") as archive:
        assert set(archive.members) == {"é.txt", "wide.bin"}
        assert archive.read("é.txt", 3, 4) == b"3456" and archive.read("wide.bin", 4) == b"ef"
        assert archive.read("é.txt", 8, 100) == b"89"
    (tmp_path / "b.zip").write_bytes(path.read_bytes()[:-40])
    with pytest.raises(ValueError):
        ZipArchive(f"file://{tmp_path}/b.zip")
