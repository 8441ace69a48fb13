"""Offers follow what similar customers bought; scores equal a plain count over all pairs."""

import collections
import math
import random

import pytest

from tillroll.models.recommendations import recommend_products
from tillroll.plans import reports


def frames(spark, bought, customers, products):
    return (spark.createDataFrame([(c,) for c in customers], "customer_id string"),
            spark.createDataFrame([(p, f"name {p}") for p in products], "product_id string, product_name string"),
            spark.createDataFrame(bought, "customer_id string, product_id string"))


def test_scores_equal_brute_force(spark):
    pick = random.Random(5)
    products = [f"P{x:02}" for x in range(12)]
    bought = sorted({(f"c{min(int(pick.expovariate(0.15)), 19)}", pick.choice(products)) for _ in range(120)})
    customers = [f"c{x}" for x in range(1, 22)]
    owners = collections.defaultdict(set)
    for customer, product in bought:
        owners[product].add(customer)
    want = {}
    for customer in customers:
        mine = {p for c, p in bought if c == customer}
        scores = {p: sum(len(owners[p] & owners[q]) / math.sqrt(len(owners[p]) * len(owners[q])) for q in mine) for p in owners if p not in mine and p != "P03"}
        ranked = sorted(scores, key=lambda p: (-round(scores[p], 9), -len(owners[p]), p))[:4]
        want.update({(customer, rank): (p, pytest.approx(scores[p], abs=1e-6)) for rank, p in enumerate(ranked, 1)})
    # c0 is no current customer and P03 no current product
    got = recommend_products(*frames(spark, bought, customers, [p for p in products if p != "P03"]), count=4).collect()
    assert {(r.customer_id, r["rank"]): (r.product_id, r.score) for r in got} == want


def test_held_out_purchases_are_found_by_taste(spark):
    """Made-up customers buy from one of five ranges of 40 products each; best sellers alone would find a fifth of them at most."""
    pick = random.Random(7)
    ranges = [[f"P{r}{x:02}" for x in range(40)] for r in range(5)]
    bought, hidden = [], set()
    for at in range(300):
        mine = pick.sample(ranges[at % 5], 12)
        hidden |= {(f"c{at}", p) for p in mine[:2]}
        bought += [(f"c{at}", p) for p in mine[2:]]
    got = recommend_products(*frames(spark, bought, [f"c{x}" for x in range(300)], sum(ranges, [])), count=30, best_sellers=30).collect()
    assert len({(r.customer_id, r.product_id) for r in got} & hidden) == len(hidden)


def test_every_customer_gets_new_products(spark, odd):
    rows = reports.recommend_products(spark, odd)
    assert rows.groupBy("customer_id", "product_id").count().where("count > 1").isEmpty()
    assert rows.where("product_id is null or rank > 10").isEmpty()
    assert rows.select("customer_id").distinct().count() == reports.customer_360(spark, odd).count()


def test_no_purchases_give_no_offers(spark):
    assert recommend_products(*frames(spark, [], ["c1"], ["P1"])).isEmpty()


def test_a_shared_account_with_all_products_is_no_burden(spark):
    """Account g has 20,000 products, so 200 million pairs; made-up customers a and b say which of them belong together."""
    products = [f"P{x:05}" for x in range(20_000)]
    bought = [("g", p) for p in products] + [("a", "P00007"), ("a", "P00005"), ("b", "P00005")]
    got = recommend_products(*frames(spark, bought, ["b", "g"], products), count=2).collect()
    # P00007 shares g and a with P00005; all others share only g
    assert [(r.customer_id, r["rank"], r.product_id, r.score) for r in sorted(got)] == [
        ("b", 1, "P00007", pytest.approx(2 / math.sqrt(3 * 2), abs=1e-9)), ("b", 2, "P00000", pytest.approx(1 / math.sqrt(3), abs=1e-9))]
