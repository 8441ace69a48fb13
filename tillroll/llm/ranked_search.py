"""The best-matching documents for each of a set of texts, by BM25 in whole numbers.

Two passes read the documents. The first counts, for the searched terms only, how many documents hold them. In the
second, every task indexes its own documents in slices: per term a posting list in falling order of impact. Lists are
read in order from the front and never looked up by document ("no random access"). What has been read of a document is
the lower end of its score; the highest impacts still unread in its missing lists give the upper end. Reading goes on
until no other document can reach the best ones and the ends of theirs meet, which settles membership, ties and scores.

Documents are never shuffled; a task returns its best ones per item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import slices

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FIRST_READ = 64
_SLICE_POSTINGS = 1 << 19
_SLICE_DOCUMENTS = 1 << 14


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Searches:
    """One block of items: the places of their terms in `vocabulary`, and how often each item repeats them."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, items: list[tuple]) -> Searches:
        counts: dict[object, Counter] = {}
        for item, text in items:
            counts.setdefault(item, Counter()).update(terms_of(text))
        vocabulary = {term: place for place, term in enumerate(sorted(set().union(*counts.values())))}
        terms = [np.array([vocabulary[t] for t in c], np.int64) for c in counts.values()]
        return cls(list(counts), vocabulary, terms, [np.array(list(c.values()), np.int64) for c in counts.values()])


def _count_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Number of terms of each text; then text, searched term and occurrences of it, for every pair."""
    lengths, found = np.zeros(len(texts), np.int64), []
    for place, text in enumerate(texts):
        terms = terms_of(text.as_py())
        lengths[place] = len(terms)
        known = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
        found.append(known[known >= 0] + place * len(vocabulary))
    pairs, times = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
    return lengths, *np.divmod(pairs, max(1, len(vocabulary))), times


class ImpactIndex:
    """Posting lists of some documents, each in falling order of impact."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_documents: int, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts = documents[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.n_documents = n_documents

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the `k` best above 0, and of all that tie with the last; those below `floor` may miss."""
        at, ends = self.starts[terms], self.starts[terms + 1]
        low = np.zeros(self.n_documents, np.int64)
        seen = np.zeros((self.n_documents, len(terms)))
        open_ones, step = None, _FIRST_READ
        while True:
            until = np.minimum(at + step, ends)
            counts = until - at
            lists = np.repeat(np.arange(len(terms)), counts)
            read = np.arange(len(lists)) - np.repeat(np.cumsum(counts) - counts, counts) + at[lists]
            documents = self.documents[read]
            np.add.at(low, documents, self.impacts[read] * repeats[lists])
            seen[documents, lists] = 1.0
            at, step = until, step * 2
            unread = at < ends
            tops = np.zeros(len(terms))
            tops[unread] = self.impacts[at[unread]] * repeats[unread]
            least = max(floor, 1)
            if len(low) >= k:
                least = max(least, int(np.partition(low, -k)[-k]))
            if open_ones is None and tops.sum() >= least:
                continue
            # No unread document can get in from here on.
            open_ones = np.flatnonzero(low) if open_ones is None else open_ones
            missing = (1.0 - seen[open_ones]) @ tops
            reach = low[open_ones] + missing
            open_ones, missing = open_ones[reach >= least], missing[reach >= least]
            if not missing.any():
                return open_ones, low[open_ones]


def _rank(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _block(documents: DataFrame, searches: Searches, k: int, item_type: str) -> DataFrame:
    """The `k` best documents per task for one block of items."""
    context = documents.sparkSession.sparkContext
    shared, size = context.broadcast(searches), len(searches.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size + 2, np.int64)
        for batch in slices(batches, "text"):
            lengths, _, terms, _ = _count_terms(batch.column("text"), shared.value.vocabulary)
            holders[:size] += np.bincount(terms, minlength=size)
            holders[size:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(holders)], ["term", "n"])

    # One row per searched term, and two more.
    counted = dict(documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    holders, total = counted.get(size, 0), counted.get(size + 1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * holders + 2) / (2 * counted.get(t, 0) + 1))) for t in range(size)], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(found.ids)
        held: list[tuple] = []

        def settle() -> None:
            ids = np.concatenate([x[0] for x in held])
            index = ImpactIndex(*(np.concatenate([x[part] for x in held]) for part in (1, 2, 3)), len(ids), size)
            for item, (terms, repeats) in enumerate(zip(found.terms, found.repeats)):
                known, scores = best[item]
                places, more = index.best(terms, repeats, k, int(scores[-1]) if len(scores) == k else 0)
                best[item] = _rank(np.concatenate([known, ids[places]]), np.concatenate([scores, more]), k)
            held.clear()

        for batch in slices(batches, "text"):
            lengths, texts, terms, times = _count_terms(batch.column("text"), found.vocabulary)
            damping = 25 + 75 * lengths * holders // max(total, 1)
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping[texts]))
            useful = impacts > 0
            before = sum(len(x[0]) for x in held)
            held.append((batch.column("doc_id").to_numpy(), texts[useful] + before, terms[useful], impacts[useful]))
            if before + len(lengths) > _SLICE_DOCUMENTS or sum(len(x[1]) for x in held) > _SLICE_POSTINGS:
                settle()
        if held:
            settle()
        owners = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        if len(owners):
            columns = [pa.array(found.ids).take(pa.array(owners)), *(pa.array(np.concatenate([x[part] for x in best])) for part in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return documents.mapInArrow(search, f"item_id {item_type}, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", query: str = "text", block_bytes: int = 1 << 22) -> DataFrame:
    """Per item its `k` best documents with a score above 0: item_id, rank (from 1), doc_id and score.

    A term that the item repeats counts as often. Equal scores rank by smaller doc_id. Null texts have no terms; items
    without any known term have no rows. Texts under one item id are one item, repeated rows count once. Rows without an
    id are left out, and documents that repeat an id are ranked each for itself. Items are sent to the tasks in blocks of about
    `block_bytes` of text; every block is searched in all documents.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    asked = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(query), F.lit("")).alias("text")).where("item_id is not null").distinct()
    item_type = asked.schema["item_id"].dataType.simpleString()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) // block_bytes
    found = None
    for block in range(blocks):
        part = [tuple(x) for x in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        if part:
            hits = _block(rows, Searches.of(part), k, item_type)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = documents.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
