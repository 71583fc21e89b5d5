"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keeps one copy of the keys.

    The right side's keys are renamed first, so the join is also safe when both
    sides derive from the same plan.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{i}") if c in keys else F.col(c)
                             for i, c in enumerate(right.columns)])
    mapping = {c: f"_rk_{right.columns.index(c)}" for c in keys}
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[mapping[c]])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*mapping.values())
