"""Removal of lines that many documents share (navigation, licences, footers)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.text import table, unused

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def line_hash(line: Column) -> Column:
    """128 bits for a line's key, so that different lines do not meet at any corpus size."""
    key = line_key(line)
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                      min_docs: int = 5, stats_col: str = "line_stats") -> DataFrame:
    """Drop long lines found in many documents; keep them in the largest id.

    Lines of at least ``min_chars`` characters (after trimming) are hashed, the
    distinct documents of each hash counted, and those in ``min_docs`` or more
    lose the line everywhere but in the largest id that holds it. The other
    lines keep their order. Returns every row and column of ``docs`` with the
    shortened text, and ``stats_col``: struct<n_lines, n_dropped>, replacing a
    column of that name.

    A null or empty text is one empty line and becomes the empty text. Rows that
    repeat an id count as one document and lose the same lines; rows without an
    id are not counted and keep all their lines.

    Only ids and hashes of long lines are shuffled to count them; a line held by
    a large part of the corpus is combined before its shuffle. Texts move once,
    to meet the list of lines they lose.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    long_lines = F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) >= min_chars)
    held = (docs.where(F.col(id_col).isNotNull() & (F.length(text_col) >= min_chars))
            .select(F.col(id_col).alias("_id"), F.explode(F.array_distinct(F.transform(long_lines, line_hash))).alias("_line"))
            .distinct())
    shared = (held.groupBy("_line").agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper"))
              .where(F.col("_docs") >= min_docs))
    owner, gone, stay = (unused(docs, name) for name in ("_owner", "_gone", "_stay"))
    lost = (held.join(shared, "_line").where(F.col("_id") != F.col("_keeper"))
            .groupBy(F.col("_id").alias(owner)).agg(F.collect_list("_line").alias(gone)))
    joined = docs.join(lost.hint("shuffle_hash"), docs[id_col] == lost[owner], "left")
    kept = F.when(F.col(gone).isNull(), lines).otherwise(F.filter(
        lines, lambda x: (F.length(F.btrim(x, F.lit(WHITE_SPACE))) < min_chars)
        | ~F.array_contains(F.col(gone), line_hash(x))))
    return (joined.withColumn(stay, kept)
            .withColumn(stats_col, F.struct(F.size(lines).cast("long").alias("n_lines"),
                                            (F.size(lines) - F.size(stay)).cast("long").alias("n_dropped")))
            .withColumn(text_col, F.array_join(stay, "\n"))
            .drop(owner, gone, stay))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of lines, of dropped lines, and a digest of the text that stays."""
    kept = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "line_stats.n_lines", "line_stats.n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
