"""Hard negatives against scores of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.llm.negatives import CoverTree, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, positives=5, negatives=10):
    rows = {(i, tuple(v), g) for i, v, g, _ in rows if i is not None and g is not None and v and len(v) == 8
            and all(x is not None and np.isfinite(x) for x in v)}
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], g) for i, v, g in rows]
    out = []
    for anchor, own, label in rows:
        if anchor % 10:
            continue
        best = sorted((-sum(a * b for a, b in zip(own, v)), i, g) for i, v, g in rows if i != anchor)
        for score, positive, _ in [r for r in best if r[2] == label][:positives]:
            fits = [r for r in best if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    made = [(i, (centres[i % 6] * rng.uniform(0.2, 2) + rng.normal(size=8) * (0.05 if i % 2 else 1)).tolist(), i % 4, "x") for i in range(700)]
    same = [(1000 + i, [1.0] * 8, i % 2, "x") for i in range(300)]
    odd = [(2000, None, 1, "x"), (2010, [1.0] * 8, None, "x"), (2020, [float("nan")] * 8, 1, "x"), (2030, [None] + [1.0] * 7, 1, "x"),
           (2040, [], 1, "x"), (2050, [0.0] * 8, 2, "x"), (2060, [1.0] * 7, 1, "x"), (None, [1.0] * 8, 1, "x"), made[10], made[11]]
    return made + same + odd


@pytest.mark.parametrize("part_rows", [100_000, 150])
def test_negatives_equal_all_pairs(spark, rows, part_rows):
    found = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, part_rows=part_rows)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_tables_without_answers(spark, rows):
    table = spark.createDataFrame(rows, ROWS)
    for few in (table.limit(0), table.where("vec_id = 1"), table.where("label = 1"), table.where("vec_id = 2000")):
        assert hard_negatives(few, F.col("vec_id") % 10 == 0).count() == 0


def test_radii_cover_the_rows_of_a_node():
    points = np.random.default_rng(3).integers(-300, 300, (2000, 6))
    tree = CoverTree(points)
    lengths = np.sqrt(np.maximum(0, tree.length**2 - (points.astype(float) ** 2).sum(1)))
    sphere = np.column_stack([points, lengths]) / tree.length
    assert sorted(tree.order) == list(range(2000))
    for level in tree.levels:
        for centre, angle, start, end in zip(level.centres, level.angles, level.starts, level.ends):
            assert np.arccos(np.clip(sphere[tree.order[start:end]] @ centre, -1, 1)).max() <= angle + 1e-6
    asked = np.random.default_rng(4).integers(-300, 300, (5, 6))
    leaves, bounds = tree.leaf_bounds(asked, np.full(5, -1e18), np.full(5, 1e18))
    for (start, end), bound in zip(leaves, bounds.T):
        assert ((asked @ points[tree.order[start:end]].T).max(1) <= bound).all()
