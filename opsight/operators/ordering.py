"""Order-dependent operators without a single-partition window.

A window without ``partitionBy`` (or partitioned by a key that may hold a third
of all rows) runs in one task. These helpers number rows in a global order with
a range-partitioned sort instead: Spark samples the sort keys, so a hot key is
split over many partitions; each partition counts its rows, and a prefix sum
over the per-partition counts (one number per partition, so bounded by the
partition count, not the data) gives every partition its offset.

Neighbours ("the row just before") then become an equi-join on ``seq - 1``,
and ranks a join with the first position of each tie group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsight.operators.joins import join_null_safe
from opsight.session import cut_lineage

SEQ = "_seq"


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_sequence(df: DataFrame, order: Sequence[Column | str], seq_col: str = SEQ,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``seq_col``: the 0-based position of each row in ``order``.

    Rows equal on every order key get consecutive positions in an unspecified
    order, so add unique tie-breakers where the position itself matters. The
    numbered rows are checkpointed once, so every consumer sees one numbering.
    """
    order_cols = _as_cols(order)
    ranged = (df.repartitionByRange(num_partitions, *order_cols) if num_partitions
              else df.repartitionByRange(*order_cols))
    ranged = ranged.sortWithinPartitions(*order_cols)
    part = F.spark_partition_id()
    tagged = ranged.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_local"),
    )
    tagged = cut_lineage(tagged)
    # One count per partition: the list is bounded by the partition count.
    counts = sorted((r["_part"], r["_n"]) for r in
                    tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    spark = df.sparkSession
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (tagged.join(F.broadcast(offsets_df), "_part")
            .select(*[F.col(c) for c in df.columns],
                    (F.col("_offset") + F.col("_local")).alias(seq_col)))


def with_running_total(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over this row and all before it in ``order``, a column without repeats.

    Each range of rows is summed in a task of its own and continues from the sum of the ranges before it.
    """
    ranged = cut_lineage(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))
    running, before = 0, []
    # One sum per partition: the list is bounded by the partition count.
    for part, own in sorted(ranged.groupBy("_part").agg(F.sum(value)).collect()):
        before.append((part, running))
        running += own
    offsets = df.sparkSession.createDataFrame(before, "_part int, _before long")
    within = F.sum(value).over(Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_before") + within).alias(total))


def attach_previous(df: DataFrame, order: Sequence[Column | str], group_cols: Sequence[str],
                    carry: dict[str, str], seq_col: str = SEQ) -> DataFrame:
    """Attach columns of the row just before each row, within its group.

    ``order`` must start with ``group_cols`` so a group's rows are consecutive.
    ``carry`` maps a column of the previous row to the name it gets here; the
    carried values are NULL for the first row of each group. Adds ``seq_col``.
    """
    indexed = with_sequence(df, order, seq_col)
    prev = indexed.select(
        (F.col(seq_col) + 1).alias(seq_col),
        *[F.col(g).alias(f"_prev_grp_{i}") for i, g in enumerate(group_cols)],
        *[F.col(src).alias(dst) for src, dst in carry.items()],
        F.lit(True).alias("_has_prev"),
    )
    joined = indexed.join(prev, seq_col, "left")
    same = F.coalesce(F.col("_has_prev"), F.lit(False))
    for i, g in enumerate(group_cols):
        same = same & F.col(g).eqNullSafe(F.col(f"_prev_grp_{i}"))
    out = joined.select(
        *[F.col(c) for c in indexed.columns],
        *[F.when(same, F.col(dst)).alias(dst) for dst in carry.values()],
        same.alias("_has_prev"),
    )
    return out


def with_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
              tie_cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows strictly before the row.

    Without ``tie_cols`` every row is assumed distinct on the order keys and
    ranks run 1, 2, 3. With them, rows equal on ``tie_cols`` (NULL equal to
    NULL) share the rank of the first of them.
    """
    indexed = with_sequence(df, order, SEQ)
    if not tie_cols:
        return indexed.withColumn(rank_col, F.col(SEQ) + 1).drop(SEQ)
    firsts = indexed.groupBy(*tie_cols).agg(F.min(SEQ).alias("_first"))
    return (join_null_safe(indexed, firsts, list(tie_cols))
            .select(*[F.col(c) for c in df.columns], (F.col("_first") + 1).alias(rank_col)))
