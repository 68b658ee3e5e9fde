"""Delivered files: listing, reading and decoding.

A file collection is a DataFrame ``path, size, modified, content`` (``modified`` in epoch
milliseconds).  It comes either from a stored table of delivered files or straight from a folder
through Spark's ``binaryFile`` source.  Listing never selects ``content``, so Parquet and
``binaryFile`` alike skip reading the bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ("path", "size", "modified")


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_listed() -> Column:
    """Files a listing sees: not empty, and a last path component not starting with ``_``.

    The same two rules the ``binaryFile`` source applies to a folder.
    """
    return (F.col("size") > 0) & ~base_name(F.col("path")).startswith("_")


def listed_files(files: DataFrame) -> DataFrame:
    return files.where(is_listed())


def listing(files: DataFrame) -> DataFrame:
    """``path, size, modified`` of listed files, without touching their content."""
    return listed_files(files).select(*LISTING_COLUMNS)


def read_folder(spark: SparkSession, folder: str, glob: str | None = None,
                recursive: bool = True) -> DataFrame:
    """Files under ``folder`` as ``path`` (relative to the folder), ``size``, ``modified`` (epoch
    ms) and ``content``.  Selecting only the first three never reads the bytes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(folder)
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(prefix), "")
    return raw.select(
        rel.alias("path"),
        F.col("length").cast("bigint").alias("size"),
        (F.unix_millis(F.col("modificationTime"))).cast("bigint").alias("modified"),
        F.col("content"),
    )


def utf8_text(content: Column) -> Column:
    """The content as text when it is valid UTF-8, else null."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)
