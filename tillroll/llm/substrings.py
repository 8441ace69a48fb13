"""Removes passages that repeat across a corpus, by factoring every document against all text before it.

As in relative Lempel-Ziv parsing, a document is written as factors: stretches that also begin earlier in the
corpus, each with the place it can be copied from. The reference is every block of the corpus, indexed in two
steps. First, each window of 20 words is represented by its anchor, the smallest hash of the 8-word runs in it;
equal windows have equal anchors, and a text has few distinct ones. Then only windows whose anchor recurs are
looked up in full. Neighbouring windows copied from neighbouring places join to one factor, and windows across a
factor's boundary are looked up like all others, so no repeated window is missed. Words inside factors go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, mix, slices, split_words, windows, with_fields

_RUN = 8
_LOOKUP = ["hash", "proof", "doc_id", "start", "source_id", "source_start"]
_FACTORS = "array<struct<start:int,words:int,source_id:bigint,source_start:int>>"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The pick of values[i:i + size] for every i, with `fill` beyond the end."""
    width, found = 1, np.concatenate([values, np.full(size, fill, values.dtype)])
    while width < size:
        step = min(width, size - width)
        found = pick(found, np.concatenate([found[step:], np.full(step, fill, values.dtype)]))
        width += step
    return found[: len(values)]


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of every window of `size` words, and its anchor."""
    runs = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    begins, hashes = windows(words, _RUN)
    runs[begins] = hashes
    starts, whole = windows(words, size)
    return starts, whole, _sliding(runs, size - _RUN + 1, np.minimum, np.iinfo(np.uint64).max)[starts]


def _own_anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each document's distinct anchors, and whether the document itself holds one at several places."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        starts, _, anchors = _anchors(words, size)
        owners = words.owners[starts]
        order = np.lexsort((starts, anchors, owners))
        owners, anchors, starts = owners[order], anchors[order], starts[order]
        new = np.ones(len(owners), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (anchors[1:] != anchors[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        # All windows over one place of an anchor begin within a few words of each other.
        several = starts[last] - starts[first] > size - _RUN if len(first) else np.zeros(0, bool)
        several |= _close_repeats(words, anchors[first], owners[first], size) if len(first) else several
        ids = batch.column("doc_id").to_numpy()[owners[first]]
        yield pa.RecordBatch.from_arrays([pa.array(anchors[first].view(np.int64)), pa.array(ids), pa.array(several)], ["anchor", "doc_id", "several"])


def _close_repeats(words: Words, anchors: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """Whether an anchor's 8-word run comes twice within one window, as in a text that repeats a few words."""
    begins, hashes = windows(words, _RUN)
    order = np.lexsort((begins, hashes, words.owners[begins]))
    same = (hashes[order][1:] == hashes[order][:-1]) & (np.diff(begins[order]) <= size) & (words.owners[begins[order]][1:] == words.owners[begins[order]][:-1])
    return np.isin(anchors, hashes[order][1:][same])


def _recurring(anchors: DataFrame) -> DataFrame:
    """(doc_id, anchor) of anchors that occur at more than one place of the corpus."""

    def recur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(x).to_numpy(zero_copy_only=False) for x in ("anchor", "doc_id", "several")]
            if held:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            anchor, ids, several = rows
            if len(anchor) < 2:
                held = rows
                continue
            same = anchor[1:] == anchor[:-1]
            again = several | np.append(same, False) | np.insert(same, 0, False)
            held = [x[-1:].copy() for x in rows]
            held[2] |= same[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(x[:-1][again[:-1]]) for x in (ids, anchor)], ["doc_id", "anchor"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x[held[2]]) for x in (held[1], held[0])], ["doc_id", "anchor"])

    return anchors.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(recur, "doc_id long, anchor long")


def _copied(lookups: DataFrame) -> DataFrame:
    """Windows that begin earlier too, with where: the first row of each hash in corpus order, or the place found before."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, source = None, None
        for batch in batches:
            hashes, proofs, ids, starts, near_ids, near_starts = (batch.column(x).to_numpy() for x in _LOOKUP)
            if not len(hashes):
                continue
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (proofs[1:] != proofs[:-1])
            new[0] = (hashes[0], proofs[0]) != last
            begins = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            source_ids, source_starts = (np.where(begins >= 0, x[begins], source[at] if source else 0) for at, x in enumerate((ids, starts)))
            last, source = (hashes[-1], proofs[-1]), (source_ids[-1], source_starts[-1])
            near = proofs < 0
            source_ids, source_starts = np.where(near, near_ids, source_ids), np.where(near, near_starts, source_starts)
            kept = (source_ids != ids) | (source_starts != starts)
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (ids, starts, source_ids, source_starts)], ["doc_id", "start", "source_id", "source_start"])

    return lookups.repartition("hash").sortWithinPartitions(*_LOOKUP[:4]).mapInArrow(copy, "doc_id long, start int, source_id long, source_start int")


def _factors(copies: np.ndarray, size: int) -> list[dict]:
    """Join windows (start, source_id, source_start), ordered by start, that continue each other."""
    starts, ids, sources = copies
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(ids) != 0) | (np.diff(sources) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    lengths = starts[last] - starts[first] + size
    return [dict(zip(("start", "words", "source_id", "source_start"), row)) for row in zip(*(x.tolist() for x in (starts[first], lengths, ids[first], sources[first])))]


def _without(text: bytes, factors: list[dict]) -> tuple[bytes, int, int]:
    """The text without the words of its factors, its number of words, and how many went."""
    words = split_words(pa.array([text], pa.binary()))
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, [x["start"] for x in factors], 1)
    np.add.at(cover, [x["start"] + x["words"] for x in factors], -1)
    gone = np.cumsum(cover)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    pieces, begin = [], 0
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        pieces.append(text[begin : words.starts[first]])
        begin = int(words.ends[end - 1])
    return b"".join([*pieces, text[begin:]]), len(gone), int(gone.sum())


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Every row with the words of its `text` removed that a repeated window covers.

    A window is `size` consecutive words (8 at least) of one text; it is repeated if the same words also begin
    earlier, in a text with a smaller id or further up in the same one. All windows are judged on the input. Adds
    n_words, n_removed and factors (start and length in words, and where the words were before). White space
    around what stays is kept. A null text stays null with no words. Ids are whole numbers; a row without one is
    left as it is, and rows that repeat an id must repeat its text and are one document.
    """
    kept = [name for name in documents.columns if name not in ("n_words", "n_removed", "factors")]
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.struct(*(F.col(x) for x in kept if x != text)).alias("row"))
    plain = rows.select("doc_id", "text").where("doc_id is not null and text is not null")
    anchors = plain.mapInArrow(lambda batches: _own_anchors(batches, size), "anchor long, doc_id long, several boolean")
    known = _recurring(anchors).groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text"):
            packed = [None if x is None else press.compress(x.encode()) for x in batch.column("text").to_pylist()]
            yield batch.set_column(1, "text", pa.array(packed, pa.binary()))

    held = rows.mapInArrow(pack, with_fields(rows.select("doc_id").schema, "text binary").add(rows.schema["row"])).repartition("doc_id")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for whole in batches:
            whole = whole.filter(whole.column("anchors").is_valid())
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                texts = pa.array([unpack.decompress(x) for x in batch.column("text").to_pylist()], pa.binary())
                for part in slices(iter([batch.set_column(1, "text", texts)]), "text"):
                    yield _lookups(part, size)

    # Both joins are alike, so that they share one shuffle of the packed texts.
    found = held.join(known, "doc_id", "left").mapInArrow(look_up, "hash long, proof int, doc_id long, start int, source_id long, source_start int")
    copies = _copied(found).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "source_id", "source_start"))).alias("copies"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                yield _cut(whole.slice(begin, 256), unpack, size)

    schema = with_fields(rows.select("row").schema, f"text string, n_words long, n_removed long, factors {_FACTORS}")
    done = held.join(copies, "doc_id", "left").select("row", "text", "copies").mapInArrow(cut, schema)
    return done.select(*(F.col("text").alias(text) if name == text else F.col("row")[name].alias(name) for name in kept), "n_words", "n_removed", "factors")


def _lookups(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Hash and place of each window whose anchor recurs; a part of the anchor proves equal hashes.

    A window that these texts hold several times is looked up once. The others are copies whatever the look-up
    says: they carry their source and a proof of -1, and each document's stay together, which packs well.
    """
    words = split_words(batch.column("text"))
    starts, hashes, anchors = _anchors(words, size)
    cuts = np.searchsorted(starts, words.firsts)
    column = batch.column("anchors")
    ends = np.cumsum(column.value_lengths().to_numpy())
    flat = column.flatten().to_numpy().view(np.uint64)
    kept = np.concatenate([np.isin(anchors[a:b], own) for a, b, own in zip(cuts[:-1], cuts[1:], np.split(flat, ends[:-1]))])
    owners = words.owners[starts[kept]]
    proofs = (anchors[kept] & np.uint64(0x7FFFFFFF)).astype(np.int32)
    hashes, ids, starts = hashes[kept], batch.column("doc_id").to_numpy()[owners], (starts[kept] - words.firsts[owners]).astype(np.int32)
    order = np.lexsort((starts, ids, proofs, hashes))
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(proofs[order]) != 0)
    first = np.empty(len(hashes), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    near = (ids != ids[first]) | (starts != starts[first])
    keys = np.where(near, mix(ids.astype(np.uint64)), hashes).view(np.int64)
    values = [keys, np.where(near, -1, proofs).astype(np.int32), ids, starts, np.where(near, ids[first], 0), np.where(near, starts[first], 0).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in values], _LOOKUP)


def _cut(batch: pa.RecordBatch, unpack: zstandard.ZstdDecompressor, size: int) -> pa.RecordBatch:
    texts, counts, gone, factors = [], [], [], []
    column = batch.column("copies")
    lengths = [x or 0 for x in column.value_lengths().to_pylist()]
    flat = [x.to_numpy() for x in column.flatten().flatten()]
    at = 0
    for packed, length in zip(batch.column("text").to_pylist(), lengths):
        text = None if packed is None else unpack.decompress(packed)
        found = _factors([x[at : at + length] for x in flat], size) if length else []
        at += length
        text, words, removed = _without(text, found) if found else (text, len(text.split()) if text else 0, 0)
        texts.append(text)
        counts.append(words)
        gone.append(removed)
        factors.append(found)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())]))
    values = [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(factors, kind)]
    return pa.RecordBatch.from_arrays(values, ["row", "text", "n_words", "n_removed", "factors"])
