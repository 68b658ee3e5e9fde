"""Jobs over the delivered files: listing, identity, duplicates, documents and extraction.

Each takes ``(spark, data_dir)`` with the delivered files stored as ``ccda_files.parquet``
(``path, size, modified, content``); :func:`cdmspark.sources.files.read_folder` gives the same
shape straight from a folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import hash_id
from ..operators import documents, extract, identity
from ..operators.coverage import entry_coverage
from ..operators.path_mappings import read_mappings
from ..session import exact_names
from ..sources.files import listing
from ..sources.tables import read_table

FILES = "ccda_files"


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILES)


def list_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed XML files (name ending ``.xml``) with size and modification time; content unread."""
    return listing(read_files(spark, data_dir)).where(F.col("path").endswith(".xml"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files whose path the ledger has not recorded."""
    return identity.pending_files(listing(read_files(spark, data_dir)),
                                  read_table(spark, data_dir, "file_ledger"))


def attach_file_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file with its patient key and data partner."""
    metadata = read_table(spark, data_dir, "ccda_metadata")
    ident = identity.file_identity(metadata, read_table(spark, data_dir, "site_partners"))
    return identity.attach_identity(read_files(spark, data_dir).select("path"), ident).select(
        "path", "mspi", "data_partner_id")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files whose bytes equal another listed file's, with the group's first path."""
    return documents.duplicate_files(read_files(spark, data_dir))


def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clinical document of each decodable listed file."""
    return documents.split_documents(read_files(spark, data_dir))


def extract_result_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab result observations with id, code, system and value, per document."""
    spark = exact_names(spark)
    return extract.result_observations(documents.split_documents(read_files(spark, data_dir)))


def hash_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result observations with a null-safe 60-bit record id over their ordered fields."""
    obs = extract_result_observations(spark, data_dir)
    fields = ["id_root", "id_extension", "code", "code_system", "value"]
    return obs.withColumn("record_id", hash_id([F.col(c) for c in fields]))


#: Tables of delivered files, one for each way in which senders lay documents out.
FILE_TABLES = ("ccda_files", "ccda_standard", "ccda_procedures")


def entries_without_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of document entries with how many there are and how many no active mapping extracts.

    Reads the files of all senders, the mapping table and its overlay.
    """
    spark = exact_names(spark)
    files = [read_table(spark, data_dir, t).select("path", "size", "modified", "content") for t in FILE_TABLES]
    docs = documents.split_documents(reduce(DataFrame.unionByName, files))
    mappings = read_mappings(read_table(spark, data_dir, "mappings"), read_table(spark, data_dir, "mapping_overlay"))
    return entry_coverage(documents.spread(docs, spark.sparkContext.defaultParallelism * 2), mappings)
