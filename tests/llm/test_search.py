"""Vector and text search against scores of all rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from centroidal.llm import lexical_search, vector_search


def _plain_products(vectors, queries, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v in usable:
        if i in queries:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)[:k]
            found += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(found)


def test_nearest_by_product(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    vectors = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=12) * 0.3]) for i in range(400)]
    vectors += [(400 + i, vectors[i][1]) for i in range(30)]  # ties
    vectors += [(500, None), (501, []), (502, [1.0, None]), (503, [float("nan")] * 12), (504, [0.0] * 12), (505, [1e4] * 3), (506, [-2.0] * 20)]
    table = spark.createDataFrame([(i, v, "extra") for i, v in vectors] + [(None, [1.0], "extra")], "vec_id long, embedding array<double>, query string").repartition(3)
    monkeypatch.setattr(vector_search, "BLOCK", 200)
    monkeypatch.setattr(vector_search, "SHARD", 900)
    got = vector_search.nearest_by_product(table, table.where("vec_id % 9 = 0"), k=4)
    assert sorted(map(tuple, got.collect())) == _plain_products(vectors, {i for i, _ in vectors if i % 9 == 0}, 4)


def test_nearest_by_product_of_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.5, 0.5])], schema)
    assert [tuple(r) for r in vector_search.nearest_by_product(two, two).orderBy("query_id").collect()] == [(1, 1, 2, 49152), (2, 1, 1, 49152)]
    none = two.where("vec_id > 5")
    assert vector_search.nearest_by_product(none, two).collect() == vector_search.nearest_by_product(two, none).collect() == []


def _plain_ranks(documents, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(text))) for i, text in documents]
    size, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * size // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        found += [(item, rank, d if known else None, -s) for rank, (s, known, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def test_rank_documents(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "x1", "Größe", "naïve", "Ärger", "日本", *(f"w{i}" for i in range(40))]

    def text(most):
        return rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=rng.randint(0, most)))

    documents = [(i, text(60)) for i in range(500)]
    documents += [(600 + i, documents[i][1]) for i in range(40)]  # ties
    documents += [(700, None), (701, ""), (702, "?! ..."), (None, "w3 w5 without an id"), (703, "w7 " * 20000)]
    items = [(i, text(12)) for i in range(40)] + [(50, None), (51, "absent words"), (52, "w7 w7 W7"), (52, "w9"), (None, "x1")]
    monkeypatch.setattr(lexical_search, "BLOCK", 20)
    monkeypatch.setattr(lexical_search, "POSTINGS", 700)
    monkeypatch.setattr(lexical_search, "DEPTH", 2)
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(*i, "extra") for i in items], "item_id long, text string, terms string")
    got = sorted(map(tuple, lexical_search.rank_documents(docs, asked, 7).collect()), key=repr)
    assert got == _plain_ranks(documents, items, 7)
    assert lexical_search.rank_documents(docs.limit(0), asked).collect() == []
    assert lexical_search.rank_documents(docs, asked.limit(0)).collect() == []


def test_search_stops_before_the_end_of_its_lists():
    n = 20_000
    impact = np.arange(n, 0, -1)
    lists = lexical_search.ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.tile(impact, 2), 2, n)
    docs, scores = lists.best(np.array([0, 1]), np.array([3, 2]), 10, 0)
    assert len(docs) < 100 and sorted(scores)[-10:] == [5 * x for x in range(n - 9, n + 1)]
