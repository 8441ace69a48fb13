"""Near copies of documents by SimHash fingerprints, found with a self-join of binary tries.

A fingerprint bit is set where most of the document's word shingles have it set in their hash, so similar texts differ
in few bits. All fingerprints within a few differing bits of each other are found: a binary trie over the fingerprints
is joined with itself by visiting pairs of nodes together, adding up the bits in which their paths differ, and leaving
a pair as soon as it has used up the error budget.

The trie is first dealt to tasks. Cut into more parts than there are bits to differ in, two near fingerprints agree in
the remaining parts whole; each choice of such parts gives a set of small tries, joined independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import with_fields
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_spread

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
# Fingerprints of one trie that a task visits; larger ones are cut into sheets, met two by two.
_SHEET = 512
_ROWS_AT_ONCE = 4096


def fingerprint_text(text: str | None, size: int) -> int:
    """64-bit fingerprint of a text's runs of `size` words, A-Z in lower case; a shorter text is one run, no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - size + 1)].tolist()
    ends = ends[min(size, len(words)) - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, size: int = 4, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The rows without their text, with the text's fingerprint as a (signed) long; a null text counts as empty."""
    rest = [c for c in documents.columns if c not in (text, name)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint_text(x.as_py(), size) for x in batch.column(text)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(found.view(np.int64))], [*rest, name])

    return documents.select(*rest, text).mapInArrow(describe, with_fields(documents.select(*rest).schema, f"{name} long"))


def join_tries(values: np.ndarray, pairs: tuple[np.ndarray, ...], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all values that differ in at most `budget` bits, for pairs of ranges (low, high, low, high) of `values`.

    Each range is sorted and is the root of a trie; a range may be paired with itself. All node pairs of one depth are
    visited at once. Two single values are compared directly.
    """
    one, one_end, two, two_end = pairs
    errors = np.zeros(len(one), np.int64)
    found = []
    for bit in range(63, -2, -1):
        single = (one_end - one == 1) & (two_end - two == 1)
        a, b = one[single], two[single]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
        found.append((a[near], b[near]))
        one, one_end, two, two_end, errors = (x[~single] for x in (one, one_end, two, two_end, errors))
        if not len(one) or bit < 0:
            break
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        one_cut, two_cut = one + zeros[one_end] - zeros[one], two + zeros[two_end] - zeros[two]
        apart = one != two
        children = [
            (one, one_cut, two, two_cut, errors),
            (one_cut, one_end, two_cut, two_end, errors),
            (one, one_cut, two_cut, two_end, errors + 1),
            tuple(x[apart] for x in (one_cut, one_end, two, two_cut, errors + 1)),
        ]
        one, one_end, two, two_end, errors = (np.concatenate(x) for x in zip(*children))
        alive = (one < one_end) & (two < two_end) & (errors <= budget)
        one, one_end, two, two_end, errors = (x[alive] for x in (one, one_end, two, two_end, errors))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _lowest(size: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For places 0 to size - 1, the lowest place that each is linked with, directly or not."""
    low = np.arange(size)
    while True:
        before = low.copy()
        np.minimum.at(low, one, low[two])
        np.minimum.at(low, two, low[one])
        low = low[low]
        if np.array_equal(low, before):
            return low


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Columns of some thousand sorted rows at a time, cut only where the keys change, and the place where each group starts."""
    kept: dict[str, np.ndarray] = {}

    def starts() -> np.ndarray:
        new = np.ones(len(kept[keys[0]]), bool)
        new[1:] = np.logical_or.reduce([kept[key][1:] != kept[key][:-1] for key in keys])
        return np.flatnonzero(new)

    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            more = batch.slice(at, _ROWS_AT_ONCE)
            more = {name: more.column(name).to_numpy() for name in more.schema.names}
            kept = {name: np.concatenate([kept[name], x]) for name, x in more.items()} if kept else more
            *whole, last = starts()
            if whole:
                yield {name: x[:last] for name, x in kept.items()}, np.array(whole)
                kept = {name: x[last:] for name, x in kept.items()}
    if kept:
        yield kept, starts()


def near_fingerprints(prints: DataFrame, budget: int = 4) -> DataFrame:
    """Links (id, other) that join all near fingerprints: `prints` has one row (fingerprint, id) for each of them.

    Two ids are connected by the links, directly or not, exactly when a chain of fingerprints joins them in which
    neighbours differ in at most `budget` bits. A task returns one link at most per fingerprint and trie, not all pairs.
    """
    count = prints.count()
    parts = budget + 1
    while parts < 2 * budget and count >> (64 * (parts - budget) // parts) > _SHEET // 2:
        parts += 1
    cuts = [64 * k // parts for k in range(parts + 1)]
    part_masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(part_masks, parts - budget)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    tries = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared")) for k, mask in enumerate(signed)])
    rows = prints.select("fingerprint", "id", F.explode(tries).alias("trie")).select("fingerprint", "id", "trie.*")
    large = rows.groupBy("choice", "shared").agg(F.count("*").alias("n")).where(F.col("n") > _SHEET).select("choice", "shared", F.ceil(F.col("n") / _SHEET).alias("sheets"))
    dealt = rows.join(large, ["choice", "shared"], "left").withColumn("sheets", F.coalesce("sheets", F.lit(1).cast("long")))
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("fingerprint"), F.col("sheets"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sheets") - 1)))
    pieces = dealt.select("choice", "shared", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "fingerprint", "id")
    keys = ["choice", "shared", "low", "high"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, starts in _whole_groups(batches, keys):
            ends = np.append(starts[1:], len(values["id"]))
            second = np.concatenate([[0], np.cumsum(values["mine"] != values["low"])])
            cut = ends - (second[ends] - second[starts])
            alone = values["low"][starts] == values["high"][starts]
            pairs = starts, cut, np.where(alone, starts, cut), ends
            one, two = join_tries(values["fingerprint"].view(np.uint64), pairs, budget)
            low = _lowest(len(values["id"]), one, two)
            linked = np.flatnonzero(low != np.arange(len(low)))
            yield pa.RecordBatch.from_arrays([pa.array(values["id"][linked]), pa.array(values["id"][low[linked]])], ["id", "other"])

    # Signed order puts set top bits first; within a trie the top bit may differ, so it is flipped for sorting.
    order = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)))
    sorted_pieces = pieces.repartition(*keys).sortWithinPartitions(*keys, F.col("mine") != F.col("low"), order)
    return sorted_pieces.mapInArrow(visit, "id long, other long")


def group_near_copies(documents: DataFrame, size: int = 4, budget: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest id it is linked with.

    Documents are linked when their fingerprints differ in at most `budget` of 64 bits, directly or through others; those
    without words have fingerprint zero and are linked like any other. Ids must be whole numbers; a row without one is
    returned without a component. Rows that repeat an id stay apart unless their texts are near. Copies share one
    fingerprint and cost one row in the join.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = add_fingerprints(rows, size).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    roots = connected_components(near_fingerprints(distinct, budget).distinct())
    groups = distinct.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    found = join_spread(prints, groups, "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
