"""Language identification with averaged hashed subword embeddings and a linear softmax.

Every run of 2 to 4 bytes of a text is a subword; its hash picks one row of an embedding table. A text is the
average of its subwords' embeddings, and a linear softmax over that average gives the languages. Embeddings and
softmax are fitted together by stochastic gradient descent in numpy on a bounded, stratified sample of labelled
rows. Temperature and rejection threshold are calibrated on a part of the sample that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import slices, text_bytes, with_fields

BUCKETS = 1 << 13
SUBWORDS = (2, 3, 4)
UNDETERMINED = "und"

# Text scored at once; each byte takes some 60 bytes of memory meanwhile.
_SCORED_BYTES = 1 << 19

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def _subwords(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per subword length, the bucket of the subword that begins at each byte."""
    code = data.astype(np.uint32)
    for size in range(2, max(SUBWORDS) + 1):
        code = code[:-1] * np.uint32(257) + data[size - 1 :] if len(code) > 1 else code[:0]
        if size in SUBWORDS:
            yield size, ((code * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(19)).astype(np.int64)


def _sums(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of values[begin:end] for each pair, along the first axis."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[ends] - total[begins]


def average_rows(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Average, over all subwords of each whole text, of their rows of a table."""
    data, offsets = text_bytes(column)
    data = _FOLD[data]
    sums, counts = np.zeros((len(column), table.shape[1])), np.zeros(len(column))
    for size, buckets in _subwords(data):
        begins = np.minimum(offsets[:-1], len(buckets))
        ends = np.clip(offsets[1:] - size + 1, begins, len(buckets))
        sums += _sums(table[buckets], begins, ends)
        counts += ends - begins
    return sums / np.maximum(counts, 1)[:, None]


def _histogram(text: str) -> np.ndarray:
    """Share of each bucket among the subwords of one text."""
    data = _FOLD[np.frombuffer(text.encode(), np.uint8)]
    counts = sum(np.bincount(buckets, minlength=BUCKETS) for _, buckets in _subwords(data))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """`table` holds every embedding already multiplied with the softmax weights, which leaves averages unchanged."""

    labels: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return _softmax(average_rows(column, self.table) + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_languages(
    documents: DataFrame, trains: Column, text: str = "text", label: str = "lang", sample_rows: int = 4000, dimensions: int = 16, epochs: int = 30
) -> LanguageModel:
    """Learn the languages named in `label` from rows where `trains` holds.

    About `sample_rows` distinct texts are drawn by their hash, as many for each language (all of a rare one); each
    gives the subword shares of its whole text, however many copies it has. Rows without text or label are left out. A table
    without any labelled row gives a model without languages, which answers "und" throughout.
    """
    known = documents.select(F.col(text).alias("text"), F.col(label).alias("label"), trains.alias("trains"))
    known = known.where("trains and text is not null and label is not null")
    known = known.withColumn("hash", F.xxhash64("text"))
    sizes = {row.label: row["count"] for row in known.select("label", "hash").distinct().groupBy("label").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    labels = tuple(sorted(sizes))
    quota = sample_rows / len(labels)
    share = F.element_at(F.create_map(*(F.lit(x) for name in labels for x in (name, min(1.0, quota / sizes[name])))), F.col("label"))
    drawn = known.where(F.pmod("hash", F.lit(1_000_003)) < share * 1_000_003).groupBy("label", "hash").agg(F.min("text").alias("text")).select("text", "label")

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [_histogram(value).astype(np.float16).tobytes() for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], ["shares", "label"])

    rows = sorted((row.label, bytes(row.shares)) for row in drawn.mapInArrow(histograms, "shares binary, label string").collect())
    if not rows:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    shares = np.frombuffer(b"".join(x for _, x in rows), np.float16).reshape(len(rows), BUCKETS)
    return _descend(shares, np.searchsorted(labels, [x for x, _ in rows]), labels, dimensions, epochs)


def _descend(shares: np.ndarray, answers: np.ndarray, labels: tuple[str, ...], dimensions: int, epochs: int) -> LanguageModel:
    draw = np.random.default_rng(7)
    order = draw.permutation(len(answers))
    unseen, seen = (order[: len(order) // 5], order[len(order) // 5 :]) if len(order) >= 50 else (order, order)
    embeddings = draw.normal(0, 0.5, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    for epoch in range(epochs):
        rate = np.float32(1 - epoch / epochs)
        for batch in np.array_split(draw.permutation(seen), -(-len(seen) // 64)):
            rows = shares[batch].astype(np.float32)
            hidden = rows @ embeddings
            error = _softmax(hidden @ weights + bias).astype(np.float32)
            error[np.arange(len(batch)), answers[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            weights -= 20 * rate * (hidden.T @ error)
            bias -= rate * error.sum(axis=0)
            used = np.flatnonzero(rows.any(axis=0))
            embeddings[used] -= 200 * rate * (rows[:, used].T @ back)
    table = embeddings @ weights
    logits, right = shares[unseen].astype(np.float32) @ table + bias, answers[unseen]

    def loss(heat: float) -> float:
        return -np.log(_softmax(logits / heat)[np.arange(len(right)), right] + 1e-12).mean()

    heat = min(np.geomspace(0.25, 8, 21), key=loss)
    chances = _softmax(logits / heat)
    sure = chances.max(axis=1)[chances.argmax(axis=1) == right]
    threshold = min([0.5, *(sure * 0.9)]) if len(labels) > 1 else 0.0
    return LanguageModel(labels, (table / heat).astype(np.float32), bias / heat, float(threshold))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred (string), lang_score (double, 0 to 1) and lang_accepted (boolean) to every row.

    Whole texts are read. A null text, or one without a letter, is "und" with score 0 and not accepted. Other
    rows are accepted when their score reaches the model's calibrated threshold. All columns of the input stay,
    except older ones under these three names; a repeated row gets the same answer each time.
    """
    kept = documents.drop("lang_pred", "lang_score", "lang_accepted")
    schema = with_fields(kept.schema, "lang_pred string, lang_score double, lang_accepted boolean")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.labels, UNDETERMINED], object)
        for batch in slices(batches, text, _SCORED_BYTES):
            column = batch.column(text)
            best, score = np.full(len(column), -1), np.zeros(len(column))
            if known.labels:
                chances = known.probabilities(column)
                lettered = np.fromiter(map(has_letter, column.to_pylist()), bool, len(column))
                best = np.where(lettered, chances.argmax(axis=1), -1)
                score = np.where(lettered, chances.max(axis=1), 0.0)
            answers = [pa.array(names[best], pa.string()), pa.array(score), pa.array((best >= 0) & (score >= known.threshold))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *answers], schema.names)

    return kept.mapInArrow(predict, schema)
