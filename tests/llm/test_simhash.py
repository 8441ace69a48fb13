"""SimHash groups against a comparison of all pairs; texts and fingerprints are made up for the test."""

import random

import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, budget=4):
    """Smallest id reachable from each of (id, fingerprint), by comparing all pairs until nothing changes."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints:
            best = min(root[j] for j, q in prints if (p ^ q).bit_count() <= budget)
            changed, root[i] = changed or best < root[i], min(best, root[i])
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"W{n}É" for n in range(60)] + ["the", "of"] * 9
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 40, 300]))) for _ in range(120)]
    for text in texts[:60]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += ["\n".join(parts), text.replace("W", "w") + "\t "]
    texts += [None, "", " \r\n", "x" * 200_000, "a b " * 50_000, " ", "word"]
    rows = [(1000 - i, text, "kept") for i, text in enumerate(texts)]
    prints = [(i, plain_fingerprint(text)) for i, text, _ in rows]
    want = plain_groups(prints)
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string").unionByName(spark.createDataFrame([(None, "no id", "")], "doc_id long, text string, component_id string"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_copies(documents).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints}
    assert len(set(want.values())) < len(want) - 60


def test_crowded_tries_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    prints = {center ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 6, 9, 12]))) for _ in range(500)} | {rng.getrandbits(64) for _ in range(100)}
    prints = list(enumerate(sorted(prints)))
    want = plain_groups(prints)
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints], "id long, fingerprint long")
    for sheet in (40, 512):
        monkeypatch.setattr(simhash, "_SHEET", sheet)
        roots = dict(simhash.connected_components(simhash.near_fingerprints(table)).collect())
        assert {i: roots.get(i, i) for i, _ in prints} == want


def test_no_documents(spark):
    assert simhash.group_near_copies(spark.createDataFrame([], "doc_id long, text string")).agg(F.count("*")).first()[0] == 0
