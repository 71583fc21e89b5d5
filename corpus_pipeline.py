"""Prepares a document table for training: each stage reads what the one before wrote.

Stages take (spark, docs, data folder) and return a DataFrame. All but the last
return the columns of ``docs``; the last adds ``pieces``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.language import UNDETERMINED, identify_languages
from opsight.llm.lines import drop_shared_lines
from opsight.llm.overlap import benchmark_overlap, is_contaminated
from opsight.llm.pieces import encode_documents
from opsight.llm.simhash import near_duplicates
from opsight.llm.text import table, unused
from opsight.session import fresh_dir


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str,
                              keep: Collection[str] | None = None) -> DataFrame:
    """Label documents that do not name their language, and drop those without a recognisable one.

    A text that is null or has no letter goes; given languages to ``keep``, so does
    every text recognised as another one. A null ``lang`` becomes the recognised language.
    Where no document names its language there is nothing to learn from; texts with letters stay.
    """
    column = unused(docs, "_language")
    found = identify_languages(docs, docs, out_col=column)
    lang = F.col(f"{column}.lang")
    recognised = F.when(lang != UNDETERMINED, lang)
    wanted = F.lit(True) if keep is None else F.coalesce(recognised.isin(*keep), F.lit(True))
    return (found.where((recognised.isNotNull() | F.col("text").rlike(r"\p{L}")) & wanted)
            .withColumn("lang", F.coalesce("lang", recognised)).select(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for one copy.

    A text of which nothing stays is empty; null and empty texts are empty.
    """
    return drop_shared_lines(docs, stats_col=unused(docs, "_line_stats")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows without an id stay; of rows that repeat an id, those of the kept id stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"))
    extra = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items; null and empty texts stay."""
    column = unused(docs, "_overlap")
    found = benchmark_overlap(docs, table(spark, data_dir, "benchmark"), out_col=column)
    return found.where(~is_contaminated(column)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of each text; null and empty texts have none."""
    return encode_documents(docs)


STAGES = [
    ("language ID", keep_recognised_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's table is written and read back."""
    docs = table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
