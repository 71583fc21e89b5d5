"""File sources and sinks: exported CSV of request shapes, cache configuration
JSON lines, and Parquet result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from opsight.operators.ordering import with_sequence

# Header of the field column; the export has been seen with a doubled final S.
FIELDS_HEADERS = ("ALL_FIELDS", "ALL_FIELDSS")

CACHE_CONFIG = T.StructType([T.StructField("source_request", T.StructType([
    T.StructField("data_source", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
]))])


def read_request_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exported shapes: ``data_source`` and ``fields`` as stored text (empty cell = NULL).

    Cells may hold commas, doubled quotes and newlines, so records may span lines.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("quote", '"').csv(path))
    fields_col = next((c for c in FIELDS_HEADERS if c in raw.columns), None)
    if fields_col is None or "DATA_SOURCE" not in raw.columns:
        raise ValueError(f"{path}: expected DATA_SOURCE and ALL_FIELDS columns, got {raw.columns}")
    return raw.select(F.col("DATA_SOURCE").alias("data_source"), F.col(fields_col).alias("fields"))


def write_cache_config(models: DataFrame, path: str) -> None:
    """Write models as JSON lines ``{source_request: {data_source, fields}}``,
    ordered by data_source then fields, replacing any earlier configuration."""
    (models.orderBy("data_source", "fields")
     .select(F.struct("data_source", "fields").alias("source_request"))
     .write.mode("overwrite").json(path))


def read_cache_config(spark: SparkSession, path: str) -> DataFrame:
    """A written cache configuration, one row per line, members as columns."""
    return spark.read.schema(CACHE_CONFIG).json(path).select("source_request.*")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_batch(rows: DataFrame, path: str) -> None:
    """Add a micro-batch's rows to a table in folders by ``day`` and ``version``, the batch's id.

    A batch that is run again replaces its own folders, so the table never holds it twice.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "version").parquet(path))


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """The days that a table in folders by ``day`` holds, in order, from one look at its top folder."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return sorted(name.removeprefix("day=") for name in names if name.startswith("day="))


def read_days(spark: SparkSession, path: str, schema: str, days: list[str]) -> DataFrame:
    """The rows of some stored days; no other folder is opened."""
    if not days:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/day={day}" for day in days])


CACHE_EXPORT_ENTRY = T.StructType([
    T.StructField("cache_duration", T.LongType()),
    T.StructField("refresh_interval", T.LongType()),
    T.StructField("source_request", T.StructType([
        T.StructField("data_source", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("_id", T.LongType()),
    ])),
])


def read_cache_export_json(spark: SparkSession, path: str) -> DataFrame:
    """The caching tool's export: one JSON array of entries per file.

    The array is exploded with its index, so ``pos`` keeps the file order
    (files are numbered in path order and their entries follow each other).
    A JSON array is one document, so each file is read by one task; large
    exports belong in JSON lines or Parquet with a ``pos`` column.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("_file"),
        F.from_json("value", T.ArrayType(CACHE_EXPORT_ENTRY)).alias("_entries"))
    entries = docs.select("_file", F.posexplode("_entries").alias("_i", "_e"))
    numbered = with_sequence(entries, ["_file", "_i"], "pos")
    return numbered.select("pos", "_e.cache_duration", "_e.refresh_interval", "_e.source_request")


RULE_EXPORT = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("attachments", T.ArrayType(T.StructType([T.StructField("account_id", T.StringType())]))),
])))])


def read_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """Rules landed from the rule service: JSON envelopes ``{"data": [rule, ...]}``.

    Returns the columns of the rule table (``rule_id``, ``platform``, ``scope``,
    ``attachments``) with ``exported_at`` NULL.
    """
    env = spark.read.schema(RULE_EXPORT).option("multiLine", True).json(path)
    return env.select(F.inline("data")).select(
        F.col("id").alias("rule_id"), "platform", "scope", "attachments",
        F.lit(None).cast("timestamp").alias("exported_at"))


LATENCY_CSV = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("DAY", T.StringType()),
    T.StructField("DATA_SOURCE", T.StringType()),
    T.StructField("AVG_QUERY_TIME_S", T.DoubleType()),
])


def read_latency_csv(spark: SparkSession, path: str) -> DataFrame:
    """The monitoring export ``,DAY,DATA_SOURCE,AVG_QUERY_TIME_S`` as the latency table."""
    raw = spark.read.schema(LATENCY_CSV).option("header", True).csv(path)
    return raw.select(F.col("_c0").alias("idx"), F.col("DAY").alias("day"),
                      F.col("DATA_SOURCE").alias("data_source"),
                      F.col("AVG_QUERY_TIME_S").alias("avg_query_time_s"))


def write_cache_export(entries: DataFrame, path: str) -> None:
    """Write cache entries as JSON lines in ``pos`` order, replacing earlier output."""
    (entries.orderBy("pos").select("pos", "cache_duration", "refresh_interval", "source_request")
     .write.mode("overwrite").json(path))


def write_json_document(rows: DataFrame, order: list[str], path: str, before: str = "[", after: str = "]") -> None:
    """Write ``rows`` in ``order`` as one JSON array with a line for each row, between ``before`` and ``after``.

    A JSON document is one file, so one task sorts and writes it. Nulls are written too;
    columns in ``order`` whose names start with ``_`` are not.
    """
    text = F.to_json(F.struct(*[name for name in rows.columns if not name.startswith("_")]), {"ignoreNullFields": "false"})
    place = F.row_number().over(Window.orderBy(*order))
    lines = rows.select(place.alias("place"), text.alias("value")).select(
        "place", F.concat(F.when(F.col("place") > 1, ",").otherwise(""), "value").alias("value"))
    ends = rows.sparkSession.createDataFrame([(0, before), (2**31 - 1, after)], "place int, value string")
    lines.unionByName(ends).repartition(1).sortWithinPartitions("place").select("value").write.mode("overwrite").text(path)


def read_cache_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Cache entries written by ``write_cache_export``."""
    schema = T.StructType([T.StructField("pos", T.LongType()), *CACHE_EXPORT_ENTRY.fields])
    return spark.read.schema(schema).json(path)
