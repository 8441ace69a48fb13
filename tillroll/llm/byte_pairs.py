"""Byte-level byte-pair encoding and decoding of whole text columns.

Pre-tokens stand in one linked list of parts, with a mark after each. Merges run through a queue of merge ranks:
each rank has a bucket of list positions, and a two-level bitmap marks the ranks whose buckets hold entries. The
lowest set bit names the next merge, which is done at all positions of its bucket at once. A merge changes the
pairs around it; their old entries stay in the queue and are skipped when they come up. Each merge enters two new
pairs at most, so the work follows the number of bytes, however long a pre-token is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import slices, with_fields

# How texts are cut into pre-tokens before any merge; published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CACHED_PIECES = 250_000
_CACHED_LENGTH = 64
_ENCODED_BYTES = 1 << 21


class RankQueue:
    """Buckets of list positions by merge rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.shift = max(1, (ranks.bit_length() + 1) // 2)
        self.mask = (1 << self.shift) - 1
        self.blocks = [0] * ((ranks >> self.shift) + 1)
        self.filled = 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, begin, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[begin:end])
            else:
                self.buckets[rank] = [positions[begin:end]]
                self.blocks[rank >> self.shift] |= 1 << (rank & self.mask)
                self.filled |= 1 << (rank >> self.shift)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank that has entries, and all of them; the queue must not be empty."""
        block = (self.filled & -self.filled).bit_length() - 1
        bits = self.blocks[block]
        rank = (block << self.shift) + (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.filled &= self.filled - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class BytePairCodec:
    """Encodes texts to token ids and back, by the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._prepare()

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.pattern = state
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.parts = np.full(max(self.ranks.values(), default=-1) + 1, b"", object)
        self.parts[list(self.ranks.values())] = list(self.ranks)
        self.known: dict[str, bytes] = {}
        self.stop = max(self.ranks.values(), default=0) + 1
        self.single = np.array([self.ranks.get(bytes([byte]), self.stop) for byte in range(256)], np.int64)
        pairs = {
            self.ranks[token[:cut]] * (self.stop + 1) + self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(pair, -1) for pair in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbouring parts would form, -1 if there is none."""
        pair = left * (self.stop + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null has none."""
        pieces = [self.split(text) if text else [] for text in texts]
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        new = sorted(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self.merge([piece.encode() for piece in new])))
        rows = [np.frombuffer(b"".join(map(self.known.__getitem__, row)), np.int32) for row in pieces]
        for piece in new:
            if len(piece) > _CACHED_LENGTH:
                del self.known[piece]
        return rows

    def decode(self, tokens: np.ndarray) -> bytes:
        return b"".join(self.parts[tokens].tolist())

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as 32-bit integers."""
        data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
        ends = np.cumsum([len(piece) + 1 for piece in pieces], dtype=np.int64) - 1
        parts = self.single[data]
        parts[ends] = self.stop
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        ranks = np.full(len(data), -1)
        ranks[:-1] = self._rank(parts[:-1], parts[1:])
        alive, queue = np.ones(len(data), bool), RankQueue(self.stop)
        if (ranks >= 0).any():
            queue.push(ranks[ranks >= 0], np.flatnonzero(ranks >= 0))
        chosen = np.zeros(len(data), bool)
        while queue.filled:
            rank, left = queue.pop()
            left = left[ranks[left] == rank]
            if not len(left):
                continue
            chosen[left] = True
            if chosen[after[left]].any() or len(left) > 1 and chosen[left].sum() != len(left):
                left = _leftmost(left, after)
            chosen[left] = False
            right = after[left]
            chosen[right] = False
            end = after[right]
            alive[right], ranks[right] = False, -1
            after[left], before[end], parts[left] = end, left, rank
            first = before[left]
            touched = np.concatenate([left, first[first >= 0]])
            ranks[touched] = fresh = self._rank(parts[touched], parts[after[touched]])
            if (fresh >= 0).any():
                queue.push(fresh[fresh >= 0], touched[fresh >= 0])
        left = parts[alive].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(alive)[ends]).tolist()
        return [left[begin : end - 4] for begin, end in zip([0, *cuts], cuts)]


def _leftmost(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of equal pairs that overlap, as in a run of one letter, every second one from the left; each position once."""
    kept, blocked = [], -1
    for position, following in zip((ordered := np.unique(positions)).tolist(), after[ordered].tolist()):
        if position != blocked:
            kept.append(position)
            blocked = following
    return np.array(kept)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a vocabulary file on the driver, with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(documents: DataFrame, codec: BytePairCodec, text: str = "text", decode: bool = False) -> DataFrame:
    """Add tokens (array<int>) to every row: the ids of its whole text.

    A null or empty text has no tokens. Special tokens are ordinary text. All other columns stay, except older
    ones named like the new. Decoding gives back the text's exact UTF-8 bytes. `decode` also adds decoded (binary),
    as decode_tokens does, in the same Python workers; two steps in a row would hold twice as many.
    """
    kept = documents.drop("tokens", "decoded") if decode else documents.drop("tokens")
    schema = with_fields(kept.schema, "tokens array<int>, decoded binary" if decode else "tokens array<int>")
    shared = documents.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, _ENCODED_BYTES):
            rows = shared.value.encode(batch.column(text).to_pylist())
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))
            decoded = [pa.array(map(shared.value.decode, rows), pa.binary())] if decode else []
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, *decoded], schema.names)

    return kept.mapInArrow(encode, schema)


def decode_tokens(documents: DataFrame, codec: BytePairCodec, tokens: str = "tokens") -> DataFrame:
    """Add decoded (binary) to every row: the bytes that its token ids stand for; null or no ids give none."""
    kept = documents.drop("decoded")
    schema = with_fields(kept.schema, "decoded binary")
    shared = documents.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                column = batch.column(tokens)
                ids, ends = column.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())
                rows = [shared.value.decode(part) for part in np.split(ids, ends)[:-1]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.binary())], schema.names)

    return kept.mapInArrow(decode, schema)


def token_digests(documents: DataFrame) -> DataFrame:
    """n_tokens, and SHA-256 of the comma-joined ids and of the decoded bytes, beside the columns tokens and decoded."""
    joined = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return documents.withColumns({"n_tokens": F.size("tokens").cast("long"), "ids_sha256": F.sha2(joined.cast("binary"), 256), "decoded_sha256": F.sha2("decoded", 256)})
