"""Language-model scores of texts from a probabilistic suffix tree.

The model reads a text as bytes, words joined by one space and closed by an end mark, and predicts each symbol
from the longest known context before it. Contexts are up to five symbols long. A context is known if the training
texts have it often enough and its next-symbol distribution diverges from that of the context one symbol shorter, so
the tree grows with the corpus. Known distributions are smoothed with their shorter context's. The tree stays a
table: it gives every run of six symbols that the texts hold the chance of its last one. The most common runs are
sent to the tasks, and the others are looked up through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import Words, slices, split_words

_DEPTH = 5
# Line breaks and tabs are read as spaces, so a line break's byte is free to mark a text's end.
_END = 10
# All bytes but A-Z and the five blanks that are read as spaces, and the end mark.
_SYMBOLS = 256 - 26 - 5 + 1
# Least occurrences of a known context, whatever the size of the corpus.
_LEAST_COUNT = 20
# Least log-likelihood gain (in nats) over the shorter context, summed over a context's occurrences.
_LEAST_GAIN = 20.0
_DISCOUNT = 0.6
# Words with this share of all words are sent to the tasks: at most 2**17.
_COMMON_SHARE = 2.0**-17
# Runs with this share of all symbols are sent to the tasks: at most 2**21.
_COMMON_RUN_SHARE = 2.0**-21
_HELD_ROWS = 1 << 21
# Text handled at once; each byte needs several 64-bit values meanwhile.
_SLICE_BYTES = 1 << 20


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, and where each text's end. Every word but a text's first has one space before it."""
    kept = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(kept, words.starts, 1)
    np.add.at(kept, words.ends, -1)
    kept = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
    later = np.ones(len(words.starts), bool)
    later[words.firsts[:-1][words.counts > 0]] = False
    kept[words.starts[later] - 1] = True
    sizes = np.bincount(words.owners, words.ends - words.starts, minlength=len(words.counts)).astype(np.int64) + np.maximum(words.counts - 1, 0)
    ends = np.cumsum(sizes + 1)
    symbols = np.full(int(ends[-1]) if len(ends) else 0, _END, np.int64)
    inner = np.ones(len(symbols), bool)
    inner[ends - 1] = False
    data = words.data[kept]
    symbols[inner] = np.where((data >= 9) & (data <= 13), 32, data)
    return symbols, ends


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the five before it, the latest in the lowest byte, and where each text's runs end."""
    symbols, ends = _symbols(words)
    sizes = np.diff(ends, prepend=0)
    place = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes)
    keys = symbols.copy()
    for back in range(1, _DEPTH + 1):
        before = np.full(len(symbols), _END)
        before[back:] = symbols[:-back] if len(symbols) > back else []
        keys |= np.where(place >= back, before, _END) << (8 * back)
    return keys, ends


class _Counter:
    """Adds up counts by key and gives them out when it holds too many keys."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> bool:
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts)
        self.size += len(found)
        if self.size > _HELD_ROWS:
            self._join()
        return self.size > _HELD_ROWS // 2 and len(self.keys) == 1

    def _join(self) -> None:
        keys, places = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.bincount(places, np.concatenate(self.counts), minlength=len(keys)).astype(np.int64)
        self.keys, self.counts, self.size = [keys], [counts], len(keys)

    def take(self) -> pa.RecordBatch | None:
        if not self.keys:
            return None
        self._join()
        batch = pa.RecordBatch.from_arrays([pa.array(self.keys[0].view(np.int64)), pa.array(self.counts[0])], ["key", "n"])
        self.__init__()
        return batch


def _count(texts: DataFrame, keys_of) -> DataFrame:
    """(key, n) over all texts, as added up by each task; a key may have several rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Counter()
        for batch in slices(batches, "text", _SLICE_BYTES):
            if held.add(keys_of(split_words(batch.column("text"), lower=True))):
                yield held.take()
        if (rest := held.take()) is not None:
            yield rest

    return texts.select("text").mapInArrow(count, "key long, n long")


def run_chances(runs: DataFrame) -> DataFrame:
    """log10 chance of the last symbol of each run after those before it: columns key, uses and chance.

    `runs` has distinct keys, with n occurrences in the training texts, which may be 0, and `uses` in all texts.
    """
    shorter = None
    for depth in range(_DEPTH + 1):
        run, parent = (F.col(name).bitwiseAND(F.lit((1 << 8 * size) - 1).cast("long")) for name, size in (("key", depth + 1), ("run", depth)))
        level = runs.groupBy(run.alias("run")).agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
        if shorter is None:
            level = level.withColumn("before", F.lit(1 / _SYMBOLS))
        else:
            level = level.withColumn("parent", parent).join(shorter.select(F.col("run").alias("parent"), F.col("chance").alias("before")), "parent")
        context = Window.partitionBy(F.shiftright("run", 8))
        level = level.withColumns({"total": F.sum("n").over(context), "seen": F.count_if(F.col("n") > 0).over(context)})
        smooth = (F.greatest(F.col("n") - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * F.col("seen") * F.col("before")) / F.greatest("total", F.lit(1))
        level = level.withColumn("smooth", smooth)
        gain = F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(F.col("smooth") / F.col("before")))).over(context)
        known = (F.col("total") >= _LEAST_COUNT) & (gain >= _LEAST_GAIN) if depth else F.col("total") > 0
        shorter = level.select("run", "uses", F.when(known, F.col("smooth")).otherwise(F.col("before")).alias("chance"))
    return shorter.select(F.col("run").alias("key"), "uses", F.log10("chance").alias("chance"))


def fit_suffix_tree(training: DataFrame, others: DataFrame) -> DataFrame:
    """Learn from the column `text` of `training`; chances of all runs in both tables, as from `run_chances`."""
    tallies = _count(training, lambda words: _runs(words)[0]).withColumn("uses", F.col("n"))
    tallies = tallies.unionByName(_count(others, lambda words: _runs(words)[0]).select("key", F.lit(0).cast("long").alias("n"), F.col("n").alias("uses")))
    return run_chances(tallies.groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")).checkpoint())


def score_texts(documents: DataFrame, trains: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row by a suffix tree and by word frequencies, both learned from the rows where `trains` holds.

    Words are compared with A-Z in lower case, and every text ends with one end token. Returns doc_id, n_tokens,
    n_known (tokens that occur in training), train_tokens, base_score (log10 probability under add-one word
    frequencies) and score (under the suffix tree). Null texts are empty; repeated rows give repeated results.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), trains.alias("trains"))
    training = rows.where("trains")
    frequencies = _count(training, lambda words: words.hashes).groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("c")).checkpoint()
    texts = training.count()
    sizes = frequencies.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = sizes[0] + texts, sizes[1] + (texts > 0)
    common = frequencies.where(F.col("c") >= max(train_tokens * _COMMON_SHARE, 1)).toPandas()
    words = common.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    tree = fit_suffix_tree(training, rows.where(~F.coalesce("trains", F.lit(False)))).checkpoint()
    symbols = tree.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    is_common = F.col("uses") >= max(symbols * _COMMON_RUN_SHARE, 1)
    runs = tree.where(is_common).select("key", F.col("chance").cast("float")).toPandas().sort_values("key")
    shared = documents.sparkSession.sparkContext.broadcast((words[order], common.c.to_numpy(np.int64)[order], runs.key.to_numpy(np.int64), runs.chance.to_numpy(np.float32)))
    least = np.log10(train_tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, common_runs, chances = shared.value
        made = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", _SLICE_BYTES):
            found = split_words(batch.column("text"), lower=True)
            size = batch.num_rows
            at = np.minimum(np.searchsorted(hashes, found.hashes), max(len(hashes) - 1, 0))
            known = hashes[at] == found.hashes if len(hashes) else np.zeros(len(found.hashes), bool)
            owners = found.owners
            base = np.bincount(owners[known], np.log10(counts[at[known]] + 1) - least, minlength=size) + np.log10(texts + 1) - least
            scores, rare_owners, rare_runs = _common_scores(found, common_runs, chances)
            whole = [pa.array(x) for x in (found.counts + 1, np.bincount(owners[known], minlength=size) + (texts > 0), base, scores)]
            ids = made + np.arange(size)
            made += size
            spread = pa.array(ids * 0x9E3779B97F4A7C1 % (1 << 62))
            yield pa.RecordBatch.from_arrays([pa.array(ids), spread, pa.array(np.zeros(size, np.int32)), batch.column("doc_id"), *whole], names)
            for keys, times in (_pairs(owners[~known], found.hashes[~known]), _pairs(rare_owners, rare_runs)):
                rest = [pa.nulls(len(times), field.type) for field in (batch.schema.field("doc_id"), *(pa.field("x", x.type) for x in whole))]
                yield pa.RecordBatch.from_arrays([pa.array(ids[keys[0]]), pa.array(keys[1].view(np.int64)), pa.array(times.astype(np.int32)), *rest], names)

    names = ["row", "word", "times", "doc_id", "n_tokens", "known", "base", "score"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.select("doc_id", "text").mapInArrow(score, f"row long, word long, times int, doc_id {kind}, n_tokens long, known long, base double, score double")
    # Word hashes and runs are both 64-bit keys, as unlikely to meet as two word hashes. Only runs have a chance.
    rare = tree.where(~is_common).select(F.col("key").alias("word"), F.lit(0).cast("long").alias("c"), "chance")
    known_keys = frequencies.withColumn("chance", F.lit(None).cast("double")).unionByName(rare)
    looked_up = scored.join(known_keys, "word", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    word_score = F.when(F.col("chance").isNull(), F.col("times") * (F.log10(F.col("c") + 1) - F.lit(float(least)))).otherwise(0.0)
    totals = looked_up.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("c") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.sum(F.coalesce("base", word_score)).alias("base_score"),
        F.sum(F.coalesce("score", F.col("times") * F.col("chance"))).alias("score"),
    )
    return totals.select("doc_id", "n_tokens", "n_known", F.lit(int(train_tokens)).cast("long").alias("train_tokens"), "base_score", "score")


def _common_scores(words: Words, common: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's sum over its common runs, and text and key of all other runs."""
    keys, ends = _runs(words)
    owners = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    found, places = np.unique(keys, return_inverse=True)
    at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
    known = common[at] == found if len(common) else np.zeros(len(found), bool)
    values = np.where(known, chances[at], 0.0) if len(common) else np.zeros(len(found))
    rare = ~known[places]
    return np.bincount(owners, values[places], minlength=len(ends)), owners[rare], keys[rare]


def _pairs(owners: np.ndarray, hashes: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Distinct pairs of text and key, and how often each occurs."""
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return (owners[first], hashes[first]), np.diff(np.append(first, len(owners)))
