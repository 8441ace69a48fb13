"""Toxicity scores from a word classifier that does not react to which group a text mentions.

A logistic regression over the distinct words of a text is fitted in numpy on a bounded sample of labelled
rows. For each training text that names a group, the same text with another group in its place is scored too,
and the squared difference of both scores is part of the loss. So a group that is mostly named in toxic rows
does not make its neutral mentions look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import shingles, slices, split_words, with_fields

# Words that name groups of people. Words of one line stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young", "disabled", "deaf", "blind"),
)


# Words whose toxic rate could differ from that of all rows by chance once in ten thousand words get no weight.
_LEAST_DIVERGENCE = 15.1


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the words known to the model, ordered by hash, and of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        sums = np.zeros(len(column))
        if len(self.words):
            owners, hashes = _distinct_words(column)
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            found = self.words[at] == hashes
            sums += np.bincount(owners[found], self.weights[at[found]], minlength=len(column))
        return _chance(self.bias + sums)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct word, without the punctuation around it."""
    return shingles(split_words(column, lower=True, trim=True), 1)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    trains: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 10_000,
    least_rows: int = 5,
    fairness: float = 1.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    steps: int = 300,
) -> ToxicityModel:
    """Learn from documents whose row in `labels` has `label` 0 or 1 and satisfies `trains`.

    About `sample_rows` ids are drawn by their hash, half of them of each label where there are so many, and only
    these meet the documents. Only words found in `least_rows` sampled rows, and clearly more or less often in
    toxic ones, get a weight. `fairness` weighs the penalty on score changes between a text and its
    counterfactual; 0 turns it off. Rows without id, text or label are left out; an id labelled both ways is
    toxic. With rows of one label only, or none, every text gets that share of toxic rows (0.0 for none).
    """
    known = labels.where(trains).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where("doc_id is not null and label in (0, 1)")
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 40.0 if 1 in sizes else -40.0)
    share = F.when(F.col("label") == 1, F.lit(sample_rows / 2 / sizes[1])).otherwise(F.lit(sample_rows / 2 / sizes[0]))
    ids = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    drawn = texts.join(F.broadcast(ids), "doc_id").select("text", "label")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owners, hashes = _distinct_words(batch.column("text"))
            cuts = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            rows = [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], ["words", "label"])

    rows = sorted((row.label, bytes(row.words)) for row in drawn.mapInArrow(distinct, "words binary, label int").collect())
    return _regress([np.frombuffer(x, np.uint64) for _, x in rows], np.array([y for y, _ in rows], float), least_rows, fairness, identity_terms, steps)


def _regress(texts: list[np.ndarray], answers: np.ndarray, least_rows: int, fairness: float, identity_terms, steps: int) -> ToxicityModel:
    groups = [_distinct_words(pa.array(line))[1] for line in identity_terms]
    every, places, counts = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    toxic = np.bincount(places, np.repeat(answers, [len(x) for x in texts]), minlength=len(every))
    telling = (counts >= least_rows) & (_divergence(toxic, counts, answers.sum(), len(answers)) >= _LEAST_DIVERGENCE)
    words = np.union1d(every[telling], np.intersect1d(every, np.concatenate([*groups, np.zeros(0, np.uint64)])))
    if not len(words) or len(np.unique(answers)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 40.0 if answers.sum() > len(answers) / 2 else -40.0)
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    hashes = np.concatenate(texts)
    columns = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    found = words[columns] == hashes
    rows, columns = rows[found], columns[found]
    named, other = _counterfactuals(words, columns, groups)
    balance = np.where(answers == 1, 0.5 / answers.mean(), 0.5 / (1 - answers.mean()))
    weights, bias = np.zeros(len(words)), 0.0
    speed, bias_speed = np.full(len(words), 1e-8), 1e-8
    for _ in range(steps):
        error = balance * (_chance(bias + np.bincount(rows, weights[columns], minlength=len(texts))) - answers)
        slope = np.bincount(columns, error[rows], minlength=len(words)) / len(texts) + 1e-3 * weights
        change = fairness * (weights[named] - weights[other]) / len(texts)
        slope += np.bincount(named, change, minlength=len(words)) - np.bincount(other, change, minlength=len(words))
        speed += slope**2
        bias_speed += error.mean() ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
        bias -= 0.3 * error.mean() / np.sqrt(bias_speed)
    return ToxicityModel(words, weights, float(bias))


def _divergence(toxic: np.ndarray, counts: np.ndarray, all_toxic: float, rows: int) -> np.ndarray:
    """Log-likelihood ratio between a word's rows being toxic as often as all rows, and at a rate of their own."""
    clean, rate = counts - toxic, all_toxic / rows
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log(x / (counts * share)), 0.0) for x, share in ((toxic, rate), (clean, 1 - rate))]
    return 2 * (parts[0] + parts[1])


def _counterfactuals(words: np.ndarray, columns: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each mention of a group in a text, the mentioned word and each word that could stand in its place."""
    named, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for line in groups:
        members = np.flatnonzero(np.isin(words, line))
        mentions = columns[np.isin(columns, members)]
        for member in members:
            swapped = mentions[mentions != member]
            named.append(swapped)
            other.append(np.full(len(swapped), member))
    return np.concatenate(named), np.concatenate(other)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add toxicity (double, 0 to 1) to every row, from its whole text.

    A null or empty text gets the score of a text without words. All other columns stay, except an older one of
    that name; a repeated row gets the same score each time.
    """
    kept = documents.drop("toxicity")
    schema = with_fields(kept.schema, "toxicity double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch.column(text)))], schema.names)

    return kept.mapInArrow(score, schema)
