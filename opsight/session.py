"""Session settings and the shared work folder.

Jobs that cut lineage (``checkpoint``) or stage output need a folder every
executor can reach: ``spark.checkpoint.dir``, or, where that is unset, a folder
in the session's warehouse. No machine-local temporary folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "opsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged output.

    The context's checkpoint folder when one is set (Spark sets it from
    ``spark.checkpoint.dir`` at start-up), else ``spark.checkpoint.dir`` from the
    session, else a folder in the warehouse, which all executors share too.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
                            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        current = sc._jsc.sc().getCheckpointDir()
    return current.get()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run's output."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one numbering or sample must be seen identically by several
    consumers, and so that a lost executor does not force recomputation of the
    whole upstream plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
