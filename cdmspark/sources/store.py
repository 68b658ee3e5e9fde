"""Where jobs write their tables, and how they cut lineage.

A :class:`Store` is a folder of Parquet tables addressed as ``stage/table``.  Jobs write every
stage they produce and continue from what they read back, so a lost executor never forces a
recomputation from the raw inputs, and downstream stages see exactly what was stored.

The default root is a fresh run folder inside the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a private temporary
folder, which keeps tests self-contained; a cluster session without it is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions when missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for its "
            "stored stages and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="cdmspark-")
    spark.sparkContext.setCheckpointDir(local)
    return local


class Store:
    """A folder of Parquet tables, one sub-folder per ``stage/table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def exists(self, *parts: str) -> bool:
        """Whether a readable table is stored under this name."""
        try:
            self.spark.read.parquet(self.path(*parts)).schema
        except AnalysisException:
            return False
        return True

    def write(self, df: DataFrame, *parts: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write a new table and return it read back from storage.

        Writing to an existing table is an error unless ``mode`` says otherwise, so a store never
        replaces data it did not write in this run.
        """
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(*parts))
        return self.read(*parts, schema=df.schema).select(*df.columns)

    def read(self, *parts: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(*parts))


def run_store(spark: SparkSession, label: str) -> Store:
    """A new, empty store for one job run inside the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    root = os.path.join(shared_dir(spark), "cdmspark-runs", f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")
    return Store(spark, root)
