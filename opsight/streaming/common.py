"""Stream sources, sink helpers and waiting for a run to complete."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsight.sources import schemas
from opsight.sources.tables import spread_scan, table_path


def join_path(root: str, name: str) -> str:
    """``root``/``name`` for local paths and URIs alike."""
    return f"{root.rstrip('/')}/{name}" if "://" in root else os.path.join(root, name)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` of ``data_dir`` with its declared schema.

    The table may be a folder of part files (new files are picked up as they
    land) or a single file, matched by name inside ``data_dir``.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return spread_scan(reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path)))
    return spread_scan(reader.parquet(path))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
