"""Products bought together, against a count by hand and for one huge basket."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.plans.baskets import products_bought_together

LINES = "order_id string, product_id string"


def test_pairs_equal_a_plain_count_for_any_sheet_size(spark):
    baskets = {f"o{n}": {f"p{(n * 7 + k * k) % 23:02d}" for k in range(n % 12)} for n in range(60)}
    rows = [(order, product) for order, products in baskets.items() for product in products]
    rows += rows[:40] + [(None, "p01"), ("o1", None), (None, None)]
    full = [products for products in baskets.values() if products]
    single = Counter(p for products in full for p in products)
    pairs = Counter(pair for products in full for pair in combinations(sorted(products), 2))
    want = {(a, b, n, single[a], single[b], round(n * len(full) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}
    for sheet in (3, 256):
        got = products_bought_together(spark.createDataFrame(rows, LINES), sheet).collect()
        assert len(got) == len(want) and {(*r[:5], round(r[5], 9)) for r in got} == want


def test_basket_of_five_thousand_products(spark):
    lines = spark.range(5000).select(F.lit("big").alias("order_id"), F.format_string("p%05d", "id").alias("product_id"))
    pairs = products_bought_together(lines.unionByName(spark.createDataFrame([("small", "p00000")], LINES)))
    got = pairs.agg(F.count(F.lit(1)), F.sum("orders_together"), F.count_if(F.col("product_a") < F.col("product_b")), F.max("lift")).first()
    assert tuple(got) == (12497500, 12497500, 12497500, 2.0)


def test_no_lines(spark):
    assert products_bought_together(spark.createDataFrame([], LINES)).count() == 0
