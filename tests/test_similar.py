"""Pairs of similar texts against a comparison of every pair."""

import itertools
import random

from tillroll.operators.similar import similar_texts


def edits(one, two):
    row = list(range(len(two) + 1))
    for at, left in enumerate(one, 1):
        before, row[0] = row[0], at
        for to, right in enumerate(two, 1):
            before, row[to] = row[to], min(row[to] + 1, row[to - 1] + 1, before + (left != right))
    return row[-1]


def every_pair(rows, most):
    return {(*sorted((a[0], b[0])), edits(a[2], b[2])) for a, b in itertools.combinations(rows, 2)
            if None not in (*a, *b) and a[1] == b[1] and a[2] and b[2] and edits(a[2], b[2]) <= most}


def test_all_pairs_within_the_edits_are_found(spark):
    draw = random.Random(5)
    # Few letters and short texts make many near and equal pairs; some letters lie outside the basic plane.
    rows = [(f"r{at}", draw.choice("xxxy"), "".join(draw.choices("abé😀", k=draw.randint(0, 9)))) for at in range(220)]
    rows += [("n1", None, "abab"), ("n2", "x", None), ("n3", "x", "")]
    records = spark.createDataFrame(rows, "id string, day string, name string").repartition(3)
    for most in (1, 2, 3):
        got = [tuple(r) for r in similar_texts(records, "id", "day", "name", most).collect()]
        assert len(got) == len(set(got))
        assert set(got) == every_pair(rows, most)


def test_one_block_with_most_records(spark):
    rows = [(f"{at:05}", "1900-01-01", f"{at * 7919 % 100000:05}-{at * 104729 % 100000:05}-name") for at in range(3000)]
    rows.append(("copy", "1900-01-01", rows[5][2].replace("-", "", 1)))
    got = similar_texts(spark.createDataFrame(rows, "id string, day string, name string"), "id", "day", "name").collect()
    assert ("00005", "copy", 1) in {tuple(r) for r in got}
