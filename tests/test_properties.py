"""Properties: single cleaning rules are idempotent; merging in any batches equals one merge."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import clean_text, normalize_identifier
from tillroll.operators.current import latest_versions, merge_into_current

from helpers import rows_of

TEXT = st.text(alphabet=st.sampled_from(list(" \t　\x85ab0.7NaN/")), max_size=8)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(values=st.lists(st.one_of(st.none(), TEXT), max_size=12))
def test_text_and_identifier_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text(F.col("v")).alias("v"))
    twice = once.select(clean_text(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()
    ids = once.select(normalize_identifier(F.col("v")).alias("v"))
    assert ids.collect() == ids.select(normalize_identifier(F.col("v")).alias("v")).collect()


VERSION = st.tuples(st.sampled_from(["1", "2", "3", None]), st.integers(0, 3), st.sampled_from(["a.csv", "b.csv"]),
                    st.integers(1, 3))


@SLOW
@given(rows=st.lists(VERSION, max_size=20), cut=st.integers(0, 20))
def test_merging_in_batches_equals_one_merge(spark, rows, cut):
    # made-up versions: key, extraction day, file and line; the payload is derived from the lineage
    data = [(k, dt.datetime(2024, 1, 1 + day), f, line, f"{f}:{line}:{day}") for k, day, f, line in rows]
    df = spark.createDataFrame(data, "k string, extracted_at timestamp, src_file string, src_line long, v string")
    first, second = df.limit(0), df
    if data:
        head, tail = data[:cut], data[cut:]
        schema = df.schema
        first, second = spark.createDataFrame(head, schema), spark.createDataFrame(tail, schema)
    whole = latest_versions(df, "k")
    staged = merge_into_current(latest_versions(second, "k"), first, "k")
    replayed = merge_into_current(staged, first, "k")
    assert rows_of(staged.collect()) == rows_of(whole.collect()) == rows_of(replayed.collect())
