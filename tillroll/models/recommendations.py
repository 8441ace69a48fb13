"""Products for personal offers: what customers with similar purchases have bought.

Two products are similar when many customers have bought both, measured
against how many have bought each (cosine). A product that a customer lacks
scores the sum of its similarities to those they have. Best sellers fill up
the offers of customers with few purchases or none.

Products are numbered, so a customer's purchases are one array of numbers.
Pairs of products are counted and votes are summed in such arrays, inside
tasks; the pairs themselves are never rows, which matters for shared accounts
that have bought nearly everything.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_spread
from tillroll.operators.ranking import with_position

# Most similar products that a bought product speaks for, and best sellers to fill up from.
NEIGHBOURS = 50
BEST_SELLERS = 100
# Purchases that a task holds as arrays at a time.
SLICE = 200_000


def purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct pairs of customer and product in current orders and their lines, pinned."""
    bought = items.select("order_id", "product_id").dropna().join(orders.select("order_id", "customer_id").dropna(), "order_id")
    return bought.select("customer_id", "product_id").distinct().checkpoint()


def _parts(purchases: int) -> int:
    """Pieces of work for so many purchases: up to 64 at first, then one per million."""
    return max(1, min(64, purchases // 20_000), purchases // 1_000_000)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Starts, lengths and joined values of a column of lists; null is an empty list."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths, lists.flatten()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _nearest(neighbours: int, blocks: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def nearest(baskets: pa.Table, items: pa.Table) -> pa.Table:
        """The most similar products of every product in one block, from all baskets that hold one of them."""
        size = items.num_rows + 1
        buyers, offered = np.zeros(size), np.zeros(size, bool)
        at = items["at"].to_numpy()
        buyers[at], offered[at] = items["buyers"].to_numpy(), items["offered"].to_numpy()
        starts, lengths, values = _lists(baskets["basket"])
        values = values.to_numpy()
        mine = np.flatnonzero(values % blocks == items["block"][0].as_py())
        mine = mine[np.argsort(values[mine], kind="stable")]
        owners = np.searchsorted(starts, mine, side="right") - 1
        products, first = np.unique(values[mine], return_index=True)
        found = []
        for product, rows in zip(products, np.split(owners, first[1:])):
            if lengths[rows].sum() * 8 < size:
                others, together = np.unique(values[_ranges(starts[rows], lengths[rows])], return_counts=True)
            else:
                counts = np.zeros(size, np.int64)
                for some in np.array_split(rows, lengths[rows].sum() // SLICE + 1):
                    counts += np.bincount(values[_ranges(starts[some], lengths[some])], minlength=size)
                others = np.flatnonzero(counts)
                together = counts[others]
            others, together = others[others != product], together[others != product]
            similarity = together / np.sqrt(buyers[others] * buyers[product])
            if len(others) > neighbours:
                near = similarity >= np.partition(similarity, -neighbours)[-neighbours]
                others, similarity = others[near], similarity[near]
            best = np.lexsort((others, -similarity))[:neighbours]
            best = best[offered[others[best]]]
            found.append((others[best].astype(np.int32), similarity[best]))
        return pa.table({"at": products.astype(np.int32), "candidates": pa.array([f[0] for f in found], pa.list_(pa.int32())),
                         "similarities": pa.array([f[1] for f in found], pa.list_(pa.float64()))})
    return nearest


def similar_products(baskets: DataFrame, items: DataFrame, blocks: int, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per numbered product, those of its ``neighbours`` most similar ones that are on offer, with their similarities.

    Products are dealt to blocks, and a basket goes once to every block that it holds a product of.
    """
    dealt = (baskets.where(F.size("basket") > 1)
             .select("basket", F.explode(F.array_distinct(F.transform("basket", lambda at: at % blocks))).alias("block")))
    known = items.select("at", "buyers", "offered", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _nearest(neighbours, blocks), "at int, candidates array<int>, similarities array<double>")


def _offers(shelf: dict[int, int], count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def offers(people: pa.Table, similar: pa.Table) -> pa.Table:
        """The best new products of each customer in one part, from the lists of the products they have."""
        starts, lengths, basket = _lists(people["basket"])
        basket = basket.to_numpy().astype(np.int64)
        order = np.argsort(similar["at"].to_numpy())
        voters = similar["at"].to_numpy()[order]
        first, listed, candidates = _lists(similar["candidates"])
        first, listed, candidates = first[order], listed[order], candidates.to_numpy().astype(np.int64)
        weights = _lists(similar["similarities"])[2].to_numpy()
        sellers = np.array(sorted(shelf), np.int64)
        size = max([0, *shelf, *(x.max() for x in (basket, candidates) if len(x))]) + 1
        buyers = np.zeros(size, np.int64)
        buyers[sellers] = [shelf[at] for at in sellers.tolist()]
        done = []
        # a slice is some whole customers
        cuts = np.flatnonzero(np.diff((starts + np.arange(len(starts))) // SLICE)) + 1
        for rows in np.split(np.arange(len(starts)), cuts):
            owned = np.repeat(rows, lengths[rows]) * size + basket[_ranges(starts[rows], lengths[rows])]
            at = np.searchsorted(voters, owned % size)
            votes = np.flatnonzero(np.append(voters, -1)[at] == owned % size)
            at = at[votes]
            places = _ranges(first[at], listed[at])
            voted = np.repeat(owned[votes] // size, listed[at]) * size + candidates[places]
            keys, where = np.unique(np.concatenate([voted, (rows[:, None] * size + sellers).ravel()]), return_inverse=True)
            score = np.bincount(where, np.concatenate([weights[places], np.zeros(len(rows) * len(sellers))]), len(keys))
            new = ~np.isin(keys, owned)
            keys, score = keys[new], np.floor(score[new] * 1e9 + 0.5) / 1e9
            best = np.lexsort((keys, -buyers[keys % size], -score, keys // size))
            keys, score = keys[best], score[best]
            rank = np.arange(len(keys)) - np.searchsorted(keys // size, keys // size) + 1
            done.append((keys[rank <= count], rank[rank <= count], score[rank <= count]))
        keys, rank, score = (np.concatenate(x) for x in zip(*done))
        return pa.table({"customer_id": people["customer_id"].take(pa.array(keys // size)), "rank": rank.astype(np.int32),
                         "at": (keys % size).astype(np.int32), "score": score})
    return offers


def recommend_products(customers: DataFrame, products: DataFrame, bought: DataFrame, count: int = 10, neighbours: int = NEIGHBOURS,
                       best_sellers: int = BEST_SELLERS) -> DataFrame:
    """Up to ``count`` current products per current customer that they have not bought, best first.

    ``bought`` is the pinned result of ``purchases``. Ties go to the smaller
    product_id. ``score`` is 0 for a best seller that no purchase speaks for.
    A customer gets fewer products only if nothing else is similar to theirs
    and they own the best sellers.
    """
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    items = (with_position(sold, [F.col("product_id").asc()], "at").withColumn("at", F.col("at").cast("int"))
             .join(products.select("product_id", "product_name", F.lit(True).alias("on_offer")), "product_id", "left")
             .withColumn("offered", F.coalesce("on_offer", F.lit(False))).drop("on_offer").checkpoint())
    parts = _parts(bought.count())
    baskets = (join_spread(bought, items.select("product_id", "at"), "product_id").groupBy("customer_id")
               .agg(F.collect_list("at").alias("basket")).checkpoint())
    similar = similar_products(baskets, items, parts, neighbours).checkpoint()
    people = (customers.select("customer_id").join(baskets, "customer_id", "left")
              .withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")).checkpoint())
    needed = people.select(F.col("part").alias("needed_by"), F.explode("basket").alias("at")).distinct().join(similar, "at")
    # at most best_sellers rows
    shelf = {row.at: row.buyers for row in items.where("offered").orderBy(F.desc("buyers"), "at").limit(best_sellers).collect()}
    best = people.groupBy("part").cogroup(needed.groupBy("needed_by")).applyInArrow(
        _offers(shelf, count), "customer_id string, rank int, at int, score double")
    return best.join(items, "at").select("customer_id", "rank", "product_id", "product_name", "score")
