"""Finds benchmark items in a training corpus with an inverted index of the items and block-max WAND.

Every text is cut into overlapping passages, and each passage is a query. Postings carry BM25 weights divided by
the item's score against itself, so 1.0 means that a passage holds every word of an item and one threshold fits
all items. Each item's most common words carry at most half of the threshold together; a passage that could not
reach the threshold even with all of them on top of its rarer words is left at once. The others walk the posting lists by block-max WAND and get every item above the threshold. A hit counts when the
passage repeats enough of both the item's question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, slices, split_words, windows

_BLOCK = 32
_END = np.iinfo(np.int64).max
_GRAM = 3
# Most that an item's common words may add to its score, as a share of its score against itself; less for low thresholds.
_COMMON = 0.3


@dataclass(frozen=True)
class ItemIndex:
    """Posting lists of one block of items. Item places ascend in each list; `peaks` has the highest weight per block."""

    ids: np.ndarray
    terms: np.ndarray
    items: tuple[np.ndarray, ...]
    weights: tuple[np.ndarray, ...]
    peaks: tuple[np.ndarray, ...]
    bounds: np.ndarray
    questions: tuple[np.ndarray, ...]
    answers: tuple[np.ndarray, ...]
    passage_words: int
    rare: np.ndarray
    common_share: np.ndarray

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Place and score of each item that scores at least `threshold` for a set of terms."""
        cursors = [[int(self.items[t][0]), 0, t] for t in terms]
        found = []
        while True:
            cursors.sort()
            bound, pivot = 0.0, None
            for at, (item, _, term) in enumerate(cursors):
                bound += self.bounds[term]
                if item == _END:
                    break
                if bound >= threshold:
                    pivot = at
                    break
            if pivot is None:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            reach, ends = 0.0, []
            for cursor in cursors[: pivot + 1]:
                items, term = self.items[cursor[2]], cursor[2]
                block = int(np.searchsorted(items, item)) // _BLOCK
                if block < len(self.peaks[term]):
                    reach += self.peaks[term][block]
                    ends.append(int(items[min(len(items), (block + 1) * _BLOCK) - 1]) + 1)
            if reach < threshold:
                following = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else _END
                self._advance(cursors[: pivot + 1], max(item + 1, min([following, *ends])))
                continue
            self._advance(cursors[: pivot + 1], item)
            score = sum(float(self.weights[term][at]) for now, at, term in cursors[: pivot + 1] if now == item)
            if score >= threshold:
                found.append((item, score))
            self._advance(cursors[: pivot + 1], item + 1)

    def _advance(self, cursors: list[list[int]], item: int) -> None:
        for cursor in cursors:
            if cursor[0] < item:
                items = self.items[cursor[2]]
                cursor[1] = int(np.searchsorted(items, item))
                cursor[0] = int(items[cursor[1]]) if cursor[1] < len(items) else _END


def _grams(words: Words, begin: int, end: int, size: int = _GRAM) -> np.ndarray:
    """Distinct runs of `size` words, or of all where there are fewer, between two words."""
    size = min(size, end - begin)
    if size <= 0:
        return np.zeros(0, np.uint64)
    part = words._replace(starts=words.starts[begin:end], ends=words.ends[begin:end], hashes=words.hashes[begin:end], firsts=np.array([0, end - begin]))
    return np.unique(windows(part, size)[1])


class ItemStatistics(NamedTuple):
    """Figures over all items, so that an item's weights do not depend on the block it is indexed in."""

    items: int
    mean_words: float
    most_words: int
    # Word hashes in ascending order and the number of items that have each; those of the block to index suffice.
    terms: np.ndarray
    holders: np.ndarray


def index_items(rows: list[tuple[int, str, str]], known: ItemStatistics, common: float = _COMMON, saturation: float = 1.2, length_share: float = 0.75) -> ItemIndex | None:
    """Index (id, question, answer) items; those without a word are left out. None if no item is left."""
    rows = sorted(row for row in rows if f"{row[1]}{row[2]}".strip())
    words = split_words(pa.array([f"{question} {answer}" for _, question, answer in rows], pa.string()), lower=True, trim=True)
    asked = split_words(pa.array([question for _, question, _ in rows], pa.string())).counts
    if not len(words.hashes):
        return None
    sizes = words.counts
    terms, columns = np.unique(words.hashes, return_inverse=True)
    keys, counts = np.unique(columns * len(rows) + words.owners, return_counts=True)
    columns, items = np.divmod(keys, len(rows))
    spread = np.bincount(columns, minlength=len(terms))
    holders = known.holders[np.searchsorted(known.terms, terms)]
    rarity = np.log(1 + (known.items - holders + 0.5) / (holders + 0.5))
    weights = rarity[columns] * counts * (saturation + 1) / (counts + saturation * (1 - length_share + length_share * sizes[items] / known.mean_words))
    weights /= np.bincount(items, weights, minlength=len(rows))[items]
    cuts = np.cumsum(spread)[:-1]
    lists, scores = np.split(items, cuts), np.split(weights, cuts)
    peaks = tuple(np.maximum.reduceat(x, np.arange(0, len(x), _BLOCK)) for x in scores)
    middle = words.firsts[:-1] + asked
    rare, common_share = np.ones(len(terms), bool), np.zeros(len(rows))
    for term in np.argsort(-spread, kind="stable").tolist():
        raised = common_share[lists[term]] + scores[term]
        if raised.max() <= common:
            common_share[lists[term]], rare[term] = raised, False
    return ItemIndex(
        np.array([row[0] for row in rows]),
        terms,
        tuple(lists),
        tuple(scores),
        peaks,
        np.array([x.max() for x in peaks]),
        tuple(_grams(words, a, b) for a, b in zip(words.firsts[:-1], middle)),
        tuple(_grams(words, a, b) for a, b in zip(middle, words.firsts[1:])),
        max(known.most_words, 32),
        rare,
        common_share,
    )


def _hits(batch: pa.RecordBatch, index: ItemIndex, threshold: float, overlap: float) -> dict[tuple[int, int], tuple]:
    """Best passage by text and item. Passages are pairs of neighbouring half passages, each as long as the longest item."""
    words = split_words(batch.column("text"), lower=True, trim=True)
    terms = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[terms] == words.hashes)
    halves = -(-words.counts // index.passage_words)
    first_half = np.concatenate([[0], np.cumsum(halves)])
    best: dict[tuple[int, int], tuple] = {}
    for begin in _promising(words, terms, known, first_half, index, threshold):
        text = int(np.searchsorted(first_half, begin, "right")) - 1
        start = words.firsts[text] + (begin - first_half[text]) * index.passage_words
        end = min(words.firsts[text + 1], start + 2 * index.passage_words)
        own = terms[known[np.searchsorted(known, start) : np.searchsorted(known, end)]]
        found = index.search(np.unique(own).tolist(), threshold)
        if not found:
            continue
        # A question or answer of one or two words is a single run of that length.
        grams = np.concatenate([_grams(words, start, end, size) for size in range(1, _GRAM + 1)])
        for item, score in found:
            shares = [_share(part, grams) for part in (index.questions[item], index.answers[item])]
            entry = (score, *shares, int(start - words.firsts[text]))
            if min(shares) >= overlap and entry > best.get((text, item), ()):
                best[text, item] = entry
    return best


def _promising(words: Words, terms: np.ndarray, known: np.ndarray, first_half: np.ndarray, index: ItemIndex, threshold: float) -> list[int]:
    """First halves of the passages whose rare words, with an item's common words on top, could reach the threshold."""
    rare = known[index.rare[terms[known]]]
    owners = words.owners[rare]
    half = first_half[owners] + (rare - words.firsts[owners]) // index.passage_words
    half, term = np.divmod(np.unique(half * len(index.terms) + terms[rare]), len(index.terms))
    sizes = np.array([len(x) for x in index.items])
    flat_items, flat_weights = np.concatenate(index.items), np.concatenate(index.weights)
    counts = sizes[term]
    at = np.arange(counts.sum()) + np.repeat((np.cumsum(sizes) - sizes)[term] - (np.cumsum(counts) - counts), counts)
    half, item, weight = np.repeat(half, counts), flat_items[at], flat_weights[at]
    follows = ~np.isin(half, first_half)
    begins = np.concatenate([half, half[follows] - 1])
    keys, places = np.unique(begins * len(index.ids) + np.concatenate([item, item[follows]]), return_inverse=True)
    sums = np.bincount(places, np.concatenate([weight, weight[follows]]), minlength=len(keys))
    begins, item = np.divmod(keys, len(index.ids))
    return np.unique(begins[sums + index.common_share[item] >= threshold]).tolist()


def _share(part: np.ndarray, grams: np.ndarray) -> float:
    """Share of an item part's word runs found in a passage; an empty part is found in any."""
    return 1.0 if not len(part) else float(np.isin(part, grams).mean())


def _item_terms(rows: DataFrame) -> DataFrame:
    """Number of words and distinct word hashes of each (id, question, answer) item that has a word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(parts) for parts in zip(*(batch.column(x).to_pylist() for x in ("question", "answer")))]
            words = split_words(pa.array(texts, pa.string()), lower=True, trim=True)
            terms = [np.unique(x).view(np.int64) for x in np.split(words.hashes, words.firsts[1:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words.counts, pa.int64()), pa.array(terms, pa.list_(pa.int64()))], ["id", "words", "terms"])

    return rows.mapInArrow(split, "id long, words long, terms array<long>").where("words > 0")


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    threshold: float = 0.7,
    overlap: float = 0.6,
    block_items: int = 20_000,
) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, score, overlaps and passage_start.

    `threshold` is the least BM25 score as a share of the item's score against itself, `overlap` the least share of
    word triples of both question and answer in the passage; one of fewer words must be there whole. Without an answer column the last quarter of an
    item's words is its answer. Items are indexed and sent to the tasks in blocks of `block_items`, and every
    passage of every text meets every block. How rare a word is and how long a passage may be follow from all items. Null or empty texts and items match nothing; a repeated document
    gives repeated rows.
    """
    spark = documents.sparkSession
    asked = F.coalesce(F.col(question), F.lit(""))
    if answer:
        parts = [asked, F.coalesce(F.col(answer), F.lit(""))]
    else:
        words = F.filter(F.split(asked, r"(?U)\s+"), lambda x: x != "")
        cut = F.size(words) - F.floor(F.size(words) / 4).cast("int")
        parts = [F.array_join(F.slice(words, 1, cut), " "), F.array_join(F.slice(words, cut + 1, F.size(words)), " ")]
    rows = items.select(F.col(item_id).cast("long").alias("id"), *(x.alias(name) for x, name in zip(parts, ("question", "answer"))))
    rows = rows.where("id is not null").distinct()
    blocks = max(1, -(-rows.count() // block_items))
    block_of = F.pmod(F.xxhash64("id"), F.lit(blocks))
    item_terms = _item_terms(rows)
    total = item_terms.agg(F.count("*").alias("items"), F.avg("words").alias("mean"), F.max("words").alias("most")).first()
    each = item_terms.select("id", F.explode("terms").alias("term"))
    holders = each.groupBy("term").agg(F.count("*").alias("holders"))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id long, score double, question_overlap double, answer_overlap double, passage_start long"
    found = None
    for block in range(blocks):
        part = [(x.id, x.question, x.answer) for x in rows.where(block_of == block).collect()]
        own = holders.join(each.where(block_of == block).select("term").distinct(), "term").toPandas()
        terms = own["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        known = ItemStatistics(total.items, total.mean, total.most, terms[order], own["holders"].to_numpy(np.int64)[order])
        index = index_items(part, known, min(_COMMON, threshold / 2)) if len(terms) else None
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hits = _hits(batch, shared.value, threshold, overlap)
                if hits:
                    places, values = pa.array([place for place, _ in hits]), [pa.array(x) for x in zip(*hits.values())]
                    ids = pa.array([int(shared.value.ids[item]) for _, item in hits])
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(places), ids, *values], schema_names)

        schema_names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "passage_start"]
        hits = texts.mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found if found is not None else spark.createDataFrame([], schema)

