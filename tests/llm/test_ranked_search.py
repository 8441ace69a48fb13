"""Ranked search against scores of all documents; all texts are made up for the test."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(documents, items, k):
    texts = [(i, terms_of(text)) for i, text in documents]
    holders, total = sum(1 for _, t in texts if t), sum(len(t) for _, t in texts)
    rows = set()
    for item, query in items:
        scores = []
        for i, terms in texts:
            score = 0
            for term in terms_of(query):
                weight = math.floor(1000 * math.log((2 * holders + 2) / (2 * sum(term in t for _, t in texts) + 1)))
                m = 100 - 75 + (75 * len(terms) * holders) // total
                score += weight * ((1000000000 * terms.count(term)) // (1000 * terms.count(term) + 8 * m))
            scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score}
    return rows


def test_best_documents_equal_all_scores(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(25)] + ["Große", "été", "x1-x2", "don't", "東京"]
    texts = [" ".join(rng.choices(words, weights=range(1, 31), k=rng.choice([1, 3, 8, 60]))) for _ in range(150)]
    texts += texts[:30] + [None, "", "\x00 -- \x7f", "W24 " * 3000]
    documents = [(500 - i, text) for i, text in enumerate(texts)]
    items = [(n, " ".join(rng.choices(words, k=rng.choice([1, 4, 12])))) for n in range(12)] + [(90, None), (91, "unknown"), (92, "w3 W3 w3 w5")]
    table = spark.createDataFrame([(*row, "kept") for row in documents], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items + items[:2] + [(None, "w1")], "item_id long, text string")
    want = plain_search(documents, items, 10)
    for block, first, held in ((1 << 22, 64, 1 << 14), (150, 2, 20)):
        monkeypatch.setattr(ranked_search, "_FIRST_READ", first)
        monkeypatch.setattr(ranked_search, "_SLICE_DOCUMENTS", held)
        got = [tuple(r) for r in ranked_search.best_documents(table, asked, block_bytes=block).collect()]
        assert len(got) == len(want) and set(got) == want


def test_reading_stops_early():
    """Ten strong documents in front of long lists of weak ones: the rest of the lists is not read."""
    n = 20_000
    impacts = np.where(np.arange(n) < 10, 10_000 - np.arange(n), 5)
    index = ranked_search.ImpactIndex(np.tile(np.arange(n), 2), np.repeat([0, 1], n), np.tile(impacts, 2), n, 2)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Counted.read += np.size(at)
            return np.asarray(self)[at]

    index.documents = index.documents.view(Counted)
    places, scores = index.best(np.array([0, 1]), np.array([1, 2]), 10)
    assert dict(zip(places.tolist(), scores.tolist())) == {i: 3 * (10_000 - i) for i in range(10)}
    assert Counted.read < 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a")], "doc_id long, item_id long, text string")
    for documents, items in ((none, some), (some, none), (none, none)):
        assert ranked_search.best_documents(documents, items).agg(F.count("*")).first()[0] == 0
