"""Linking customer accounts by shared emails, with made-up accounts, and the graph and join operators below it."""

import random

from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.joins import hot_keys, join_spread
from tillroll.plans.accounts import link_accounts


def test_emails_without_text_around_the_at_sign_link_nothing(spark):
    rows = [("1", "a@b"), ("2", "a@b"), ("2", "c@d"), ("3", "c@d"), ("4", "@d"), ("5", "@d"), ("6", "a@"), ("7", "a@"),
            ("8", None), ("9", None), ("10", "none"), ("11", "none"), (None, "a@b"), ("1", "a@b"), ("12", "@@@"), ("13", "@@@")]
    got = {tuple(r) for r in link_accounts(spark.createDataFrame(rows, "customer_id string, email string")).collect()}
    alone = {(x, x, 1) for x in ("4", "5", "6", "7", "8", "9", "10", "11")}
    assert got == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("12", "12", 2), ("13", "12", 2)} | alone


def test_long_chain_and_crowded_email(spark):
    chain = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("n"), F.concat(F.lit("link"), "id", F.lit("@x")).alias("email"))
    crowd = spark.range(5000, 105000).select(F.col("id").alias("n"), F.lit("shared@x").alias("email"))
    people = link_accounts(chain.unionByName(crowd).select(F.format_string("%06d", "n").alias("customer_id"), "email"))
    got = {tuple(r) for r in people.groupBy("person_id", "accounts").count().collect()}
    assert got == {("000000", 1001, 1001), ("005000", 100000, 100000)}


def test_components_equal_a_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    least = list(range(400))
    for _ in range(400):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(x, least[x]) for pair in links for x in pair if least[x] != x}
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_spread_join_equals_a_plain_one(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    rows = rows.unionByName(spark.createDataFrame([(None, -1)], "k long, v long"))
    facts = spark.range(0, 5000, 7).select(F.col("id").alias("k"), (F.col("id") * 2).alias("f")).unionByName(spark.createDataFrame([(7, 1)], "k long, f long")).dropDuplicates(["k"])
    assert hot_keys(rows, "k") == [7]
    for how in ("inner", "left"):
        got, want = join_spread(rows, facts, "k", how), rows.join(facts, "k", how)
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
