"""Files to clinical documents, and document-level checks.

A file may hold zero, one or several ``ClinicalDocument`` elements, possibly wrapped in other
text.  Splitting keeps the shortest spans from ``<ClinicalDocument`` to the next
``</ClinicalDocument>``, left to right, across line breaks, with a JVM regular expression; the
text is never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.files import listed_files, utf8_text

DOCUMENT_SPAN = r"(?s)<ClinicalDocument.*?</ClinicalDocument>"
CORRUPT = "_corrupt_record"

# The smallest schema that still makes the XML reader walk a whole document: parsing checks
# well-formedness and reports a malformed document in the corrupt-record column.
_CHECK_SCHEMA = T.StructType([
    T.StructField("_check", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "valueTag": "_text",
               "ignoreSurroundingSpaces": "false"}


def document_spans(text: Column) -> Column:
    """Array of document spans of a text, in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(DOCUMENT_SPAN), 0)


def split_documents(files: DataFrame) -> DataFrame:
    """One row per document of each decodable listed file: ``path, doc_index, xml``."""
    decoded = listed_files(files).select("path", utf8_text(F.col("content")).alias("text"))
    return decoded.where(F.col("text").isNotNull()).select(
        "path", F.posexplode(document_spans(F.col("text"))).alias("doc_index", "xml")
    ).select("path", F.col("doc_index").cast("int"), "xml")


def is_well_formed(xml: Column) -> Column:
    """True when the document parses as XML."""
    return F.from_xml(xml, _CHECK_SCHEMA, XML_OPTIONS)[CORRUPT].isNull()


def file_log(files: DataFrame) -> DataFrame:
    """One log row per listed file: decodable, documents, malformed documents, level.

    Spans are checked inside the row with higher-order functions, so no per-document rows are
    made and regrouped.  No log row carries document content.
    """
    text = utf8_text(F.col("content"))
    spans = document_spans(text)
    malformed = F.size(F.filter(spans, lambda s: ~is_well_formed(s)))
    logged = listed_files(files).select(
        "path",
        text.isNotNull().alias("decodable"),
        F.when(text.isNotNull(), F.size(spans)).cast("int").alias("documents"),
        F.when(text.isNotNull(), malformed).cast("int").alias("malformed_documents"),
    )
    level = (
        F.when(~F.col("decodable"), F.lit("ERROR"))
        .when((F.col("malformed_documents") > 0) | (F.col("documents") == 0), F.lit("WARNING"))
        .otherwise(F.lit("INFO"))
    )
    return logged.select("path", level.alias("log_level"), "decodable", "documents",
                         "malformed_documents")


def duplicate_files(files: DataFrame) -> DataFrame:
    """Listed files whose bytes equal another listed file's: ``path, first_path, copies``.

    Files are grouped by a SHA-256 digest of their content together with its length, so the
    bytes themselves are hashed where they lie and never shuffled.  The grouping aggregates are
    combined per map task, so a group holding a third of all files still moves one row per task.
    """
    keyed = listed_files(files).select(
        "path", F.sha2(F.col("content"), 256).alias("_digest"), F.length("content").alias("_len"))
    groups = keyed.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("path").alias("first_path")
    ).where(F.col("copies") > 1)
    return keyed.join(groups, ["_digest", "_len"]).select("path", "first_path", "copies")


def spread(docs: DataFrame, min_partitions: int) -> DataFrame:
    """Spread documents over at least ``min_partitions`` tasks before the costly XML parse.

    A file table stored as a few large row groups reads as a few partitions, which would leave
    one task parsing everything.  Only then are documents shuffled, hashed on their identity; an
    input that already has enough partitions is left where it was read.
    """
    if docs.rdd.getNumPartitions() >= min_partitions:
        return docs
    return docs.repartition(min_partitions, "path", "doc_index")


def log_from_parse(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """The per-file log of :func:`file_log`, reusing documents already parsed for ingest.

    ``parsed`` holds ``path, doc_index, doc`` for every document span; a malformed one has its
    corrupt-record column set.  Only a path and a flag per document are shuffled, so the parse
    that feeds ingest also feeds the log.
    """
    per_file = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("_docs"),
        F.sum(F.when(F.col(f"doc.{CORRUPT}").isNotNull(), 1).otherwise(0)).alias("_bad"))
    text_ok = F.is_valid_utf8(F.col("content").cast("string"))
    listed = listed_files(files).select("path", text_ok.alias("decodable"))
    joined = listed.join(per_file, "path", "left")
    docs = F.when(F.col("decodable"), F.coalesce(F.col("_docs"), F.lit(0))).cast("int")
    bad = F.when(F.col("decodable"), F.coalesce(F.col("_bad"), F.lit(0))).cast("int")
    logged = joined.select("path", "decodable", docs.alias("documents"),
                           bad.alias("malformed_documents"))
    level = (
        F.when(~F.col("decodable"), F.lit("ERROR"))
        .when((F.col("malformed_documents") > 0) | (F.col("documents") == 0), F.lit("WARNING"))
        .otherwise(F.lit("INFO"))
    )
    return logged.select("path", level.alias("log_level"), "decodable", "documents",
                         "malformed_documents")
