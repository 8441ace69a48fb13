"""Exact top-k search by inner product, as tiled matrix products.

Candidates and queries are packed into matrices of a few thousand rows. Every query tile meets every candidate
tile through a join on the candidate's shard; a task multiplies one pair of tiles at a time, keeps the best k of
each query, and merges them with what it has kept so far. The per-task lists are then merged in two levels, so
no task ever holds more than one tile pair and one list per query of a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048
_EXACT = 1 << 53
_NONE = np.iinfo(np.int64).min

_TILE = "dimensions int, tile long, ids binary, cells binary"
_LISTS = "tile long, branch int, ids binary, found binary, scores binary"


def quantize_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Rows (id long, cells array<long>) with floor(scale * x) of each component, taken as double.

    Vectors that are null, or hold a null, NaN or infinite component, are left out, as are rows without an id.
    """
    whole = F.forall(F.col("raw"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("raw")).where("id is not null and raw is not null")
    return rows.where(whole).select("id", F.transform("raw", lambda x: F.floor(x.cast("double") * scale)).alias("cells"))


def _tiles(rows: DataFrame) -> DataFrame:
    """Pack rows of equal length into matrices, each ordered by id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("id").to_numpy()
            offsets = np.asarray(batch.column("cells").offsets)
            cells, sizes = batch.column("cells").values.to_numpy(zero_copy_only=False), np.diff(offsets)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                own = own[np.argsort(ids[own], kind="stable")]
                for begin in range(0, len(own), TILE_ROWS):
                    part = own[begin : begin + TILE_ROWS]
                    matrix = cells[offsets[part][:, None] + np.arange(size)].astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"dimensions": pa.array([size], pa.int32()), "tile": [made], "ids": [ids[part].tobytes()], "cells": [matrix.tobytes()]})
                    made += 1

    return rows.mapInArrow(pack, _TILE)


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every partial sum is below 2**53, else in 64-bit integers."""
    largest = max(int(np.abs(queries).max(initial=0)), 1) * max(int(np.abs(shard).max(initial=0)), 1) * queries.shape[1]
    if largest < _EXACT:
        return (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
    return queries @ shard.T


def _best(found: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id, unordered places (score `_NONE`) last."""
    order = np.lexsort((found, np.where(scores == _NONE, np.iinfo(np.int64).max, -scores)), axis=1)[:, :k]
    return np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)


def _select(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of one tile for each query, without the query itself. `ids` ascend."""
    scores[query_ids[:, None] == ids[None, :]] = _NONE
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        above = scores > least
        tied = scores == least
        room = k - above.sum(axis=1, keepdims=True)
        kept = above | (tied & (np.cumsum(tied, axis=1) <= room))
        columns = np.nonzero(kept)[1].reshape(len(scores), k)
    else:
        columns = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return _best(ids[columns], np.take_along_axis(scores, columns, 1), k)


def _merge(lists: DataFrame, k: int) -> DataFrame:
    """One list per tile and branch from several; rows of a tile arrive together and are merged one by one."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(((r["tile"], r["branch"], r["ids"], *_unpack(r)) for b in batches for r in _rows(b)), k)

    return lists.mapInArrow(merge, _LISTS)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(batch.num_rows):
        yield {name: batch.column(name)[at].as_py() for name in batch.schema.names}


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    count = len(row["ids"]) // 8
    return np.frombuffer(row["found"], np.int64).reshape(count, -1), np.frombuffer(row["scores"], np.int64).reshape(count, -1)


def _merged(parts: Iterator[tuple], k: int) -> Iterator[pa.RecordBatch]:
    held = None
    for tile, branch, ids, found, scores in parts:
        if held and held[:2] == (tile, branch):
            held = (tile, branch, ids, *_best(np.hstack([held[3], found]), np.hstack([held[4], scores]), k))
            continue
        if held:
            yield _packed(*held)
        held = (tile, branch, ids, found, scores)
    if held:
        yield _packed(*held)


def _packed(tile: int, branch: int, ids: bytes, found: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    values = {"tile": [tile], "branch": pa.array([branch], pa.int32()), "ids": [ids], "found": [found.tobytes()], "scores": [scores.tobytes()]}
    return pa.RecordBatch.from_pydict(values)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20, shards: int | None = None) -> DataFrame:
    """The k candidates with the highest integer inner product for each query.

    Both inputs have columns id and cells, as quantize_vectors makes them; a candidate with the query's own id is
    not compared with it, nor is one of another length. Returns query_id, rank (from 1), vec_id, score; equal
    scores go to the smaller id. A query with fewer candidates gets all of them, one without any has no row. Vectors
    without components score 0 with each other. Rows that repeat an id are candidates of their own; repeated queries
    repeat their answers.
    """
    context = queries.sparkSession.sparkContext
    shards = shards or max(1, 4 * context.defaultParallelism)
    held = _tiles(candidates).withColumn("shard", F.pmod(F.xxhash64("tile"), F.lit(shards)).cast("int"))
    asked = _tiles(queries).select("dimensions", "tile", F.col("ids").alias("query_ids"), F.col("cells").alias("query_cells"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = asked.join(held.drop("tile"), ["shard", "dimensions"]).drop("shard")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch = TaskContext.get().partitionId() % 32

        def lists() -> Iterator[tuple]:
            for batch in batches:
                for row in _rows(batch):
                    ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                    matrices = (np.frombuffer(row[name], np.int64).reshape(count, row["dimensions"]) for name, count in (("query_cells", len(own)), ("cells", len(ids))))
                    yield row["tile"], branch, row["query_ids"], *_select(own, ids, _products(*matrices), k)

        yield from _merged(lists(), k)

    partial = pairs.sortWithinPartitions("tile").mapInArrow(multiply, _LISTS)
    branches = _merge(partial.repartition("tile", "branch").sortWithinPartitions("tile", "branch"), k).withColumn("branch", F.lit(0))
    final = _merge(branches.repartition("tile").sortWithinPartitions("tile"), k)

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                found, scores = _unpack(row)
                real = scores != _NONE
                at, rank = np.nonzero(real)
                values = [np.frombuffer(row["ids"], np.int64)[at], (rank + 1).astype(np.int32), found[real], scores[real]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["query_id", "rank", "vec_id", "score"])

    return final.mapInArrow(flat, "query_id long, rank int, vec_id long, score long")
