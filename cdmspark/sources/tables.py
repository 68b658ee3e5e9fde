"""Reading the input tables of a conversion run from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input tables of a conversion run, each stored as `<name>.parquet` in one folder.
INPUT_TABLES = (
    "ccda_files",
    "ccda_metadata",
    "site_partners",
    "code_xwalk",
    "valueset_xwalk",
    "visit_xwalk",
    "concept",
    "eav_store",
    "file_ledger",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table.  Filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def read_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eav_store")
