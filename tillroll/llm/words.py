"""Words of whole Arrow text columns, found and hashed with vector operations on their UTF-8 bytes.

A word is a run of bytes other than space and 0x09-0x0D. Those six bytes never occur inside a multi-byte
UTF-8 character, so splitting bytes equals splitting text by the same six characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MARK = np.zeros(256, bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of several texts: word i covers data[starts[i]:ends[i]]; text t owns words firsts[t]:firsts[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def with_fields(schema: StructType, fields: str) -> StructType:
    """The schema followed by more fields, written as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and the offsets where each text begins and the last one ends.

    A null text is empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], (at - at[0]).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `limit` bytes of text, or of one row where a text is longer."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_RAISED: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64 for i < size at least; every odd base has an inverse."""
    if base not in _RAISED or len(_RAISED[base][0]) < size:
        size = (size >> 18) + 1 << 18
        steps = [np.full(size, factor, np.uint64) for factor in (base, pow(base, -1, 1 << 64))]
        for step in steps:
            step[0] = 1
            np.cumprod(step, out=step)
        _RAISED[base] = steps[0], steps[1]
    return _RAISED[base]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of each values[start:end] that depends on order and length but not on the place."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes, equal for equal runs."""
    return _spans(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE)


def split_words(column: pa.Array, lower: bool = False, trim: bool = False) -> Words:
    """Find and hash the words of each text.

    `lower` turns A-Z to lower case first; `trim` cuts up to three ASCII marks off either side of each word, of
    which one byte stays.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~_BLANK[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    firsts = np.searchsorted(starts, offsets)
    if trim:
        for _ in range(3 if len(starts) else 0):
            starts = starts + ((ends - starts > 1) & _MARK[data[starts]])
            ends = ends - ((ends - starts > 1) & _MARK[data[ends - 1]])
    return Words(data, starts, ends, firsts, hash_spans(data, starts, ends))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` consecutive words that lies in one text."""
    last = np.repeat(words.firsts[1:], words.counts)
    starts = np.flatnonzero(np.arange(len(words.hashes)) + size <= last)
    return starts, _spans(words.hashes, starts, starts + size, _WORD_BASE)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of its distinct runs of `size` words, ordered by both; a shorter text's words form one run."""
    starts, hashes = windows(words, size)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    begins = words.firsts[short]
    owners = np.concatenate([words.owners[starts], short])
    hashes = np.concatenate([hashes, _spans(words.hashes, begins, begins + counts[short], _WORD_BASE)])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
    return owners[new], hashes[new]
