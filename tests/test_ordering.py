"""The range-sort ordering helpers against plain Python on skewed data."""

import random

from pyspark.sql import functions as F

from opsight.operators.ordering import attach_previous, with_rank, with_sequence


def skewed_rows(n=20000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(500)}"  # one key holds a third of the rows
        rows.append((i, key, rnd.randrange(1000)))
    return rows


def test_sequence_is_a_dense_global_order(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, key string, v long").repartition(13)
    got = {r.id: r._seq for r in with_sequence(df, ["key", "v", "id"], num_partitions=17).collect()}
    want = {row[0]: i for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}
    assert got == want


def test_previous_within_group_and_ranks_with_ties(spark):
    rows = skewed_rows(6000)
    df = spark.createDataFrame(rows, "id long, key string, v long")
    prev = {r.id: r.prev_id for r in
            attach_previous(df, ["key", "v", "id"], ["key"], {"id": "prev_id"}).collect()}
    expected, last = {}, {}
    for i, key, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        expected[i] = last.get(key)
        last[key] = i
    assert prev == expected
    ranked = {r.id: r.rank for r in with_rank(df, [F.col("v").desc(), F.col("key")], "rank", tie_cols=["v", "key"]).collect()}
    order = sorted(rows, key=lambda r: (-r[2], r[1]))
    want, position = {}, {}
    for pos, (i, key, v) in enumerate(order):
        position.setdefault((v, key), pos + 1)
        want[i] = position[(v, key)]
    assert ranked == want
