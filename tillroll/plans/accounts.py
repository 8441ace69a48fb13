"""Customers who hold several accounts, recognised by email addresses that the accounts have shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.operators.joins import join_spread
from tillroll.operators.similar import similar_texts


def link_accounts(customers: DataFrame) -> DataFrame:
    """Per customer_id: person_id, the smallest id of the same person, and ``accounts``, how many ids that person has.

    ``customers`` holds every known version of the cleaned records. Accounts
    are one person's when they ever had the same email, or when a chain of
    such accounts joins them. An email counts only with text on both sides of
    an '@'. Each email links its accounts to the smallest of them, so an
    address on many accounts costs one link per account.
    """
    known = customers.select("customer_id", "email").where(F.col("customer_id").isNotNull()).distinct().checkpoint()
    usable = known.where(F.col("email").rlike("(?s).@."))
    smallest = usable.groupBy("email").agg(F.min("customer_id").alias("first"))
    people = connected_components(join_spread(usable, smallest, "email").select("customer_id", "first"))
    people = people.withColumnsRenamed({"id": "customer_id", "root": "person_id"})
    accounts = (known.select("customer_id").distinct().join(people, "customer_id", "left")
                .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")).checkpoint())
    sizes = accounts.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return join_spread(accounts, sizes, "person_id").select("customer_id", "person_id", "accounts")


def misspelt_duplicates(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of customers born on the same day whose names are at most ``max_edits`` edits apart.

    Names are compared in lower case with each run of white space as one
    space; records without a name or a date of birth match nothing. Returns
    customer_a (the smaller id), customer_b and edits.
    """
    name = F.regexp_replace(F.lower("name"), r"(?U)\s+", " ")
    people = customers.select("customer_id", "dob", name.alias("name"))
    return similar_texts(people, "customer_id", "dob", "name", max_edits).withColumnsRenamed({"id_a": "customer_a", "id_b": "customer_b"})


# --- reference SQL -------------------------------------------------------------

# Every pair of ids that a chain of shared emails joins, in steps.
LINK_CUSTOMER_ACCOUNTS_SQL = CURRENT_TABLES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
addresses AS (SELECT DISTINCT customer_id, email FROM clean_customers
              WHERE customer_id IS NOT NULL AND strpos(substr(email, 2, greatest(length(email) - 2, 0)), '@') > 0),
shared AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS two FROM addresses a JOIN addresses b USING (email)),
reached AS (SELECT DISTINCT customer_id AS one, customer_id AS two FROM clean_customers WHERE customer_id IS NOT NULL
            UNION SELECT r.one, s.two FROM reached r JOIN shared s ON r.two = s.one)
SELECT one AS customer_id, min(two) AS person_id, CAST(count(*) AS BIGINT) AS accounts FROM reached GROUP BY one"""
