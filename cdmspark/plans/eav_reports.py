"""Reports over the EAV store and crosswalks: volume, profiles, identity, typing, vocabulary
coverage and processing status.  Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality, vocabulary
from ..operators.eav import build_table, to_eav
from ..sources.store import run_store, shared_dir
from ..sources.tables import read_eav, read_table
from ..tables import TABLES
from .table_stages import load_crosswalks

EAV_TABLE_NAME = "eav_store"


def eav_volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All EAV rows, distinct source files among Person rows and rows per file."""
    return quality.eav_metrics(read_eav(spark, data_dir), EAV_TABLE_NAME)


def approx_eav_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume metrics with a HyperLogLog++ estimate of the distinct file count."""
    return quality.eav_metrics(read_eav(spark, data_dir), EAV_TABLE_NAME, approximate=True).select(
        "measured_at", "distinct_file_count", "rows", "rows_per_file")


def eav_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain and field: rows, nulls, empties, distinct values and records."""
    return quality.field_profile(read_eav(spark, data_dir), run_store(spark, "field-profile"))


def eav_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys shared by different records, found by a field holding several values."""
    return quality.key_collisions(read_eav(spark, data_dir), run_store(spark, "key-collisions"))


def eav_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records re-keyed by domain and entity id."""
    return quality.natural_keys(read_eav(spark, data_dir))


def eav_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that do not fit their declared column type, counted per distinct value."""
    return quality.type_violation_counts(quality.type_violations(read_eav(spark, data_dir)))


def crosswalk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct lookup keys of each crosswalk."""
    xw = load_crosswalks(spark, data_dir)
    return quality.crosswalk_counts({
        "code": (xw["code"], ("src_vocab_code_system", "src_code")),
        "valueset": (xw["valueset"], ("codeSystem", "src_cd")),
        "visit": (xw["visit"], ("codeSystem", "src_cd")),
    })


def crosswalk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate concept lists per crosswalk kind, code system and code."""
    xw = load_crosswalks(spark, data_dir)
    return vocabulary.crosswalk_index(xw["code"], xw["valueset"], xw["visit"])


def resolve_source_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard concept per event record: the lowest target in the record's own domain."""
    recs = vocabulary.event_records(read_eav(spark, data_dir))
    return vocabulary.resolve_concepts(recs, read_table(spark, data_dir, "code_xwalk")).select(
        "domain_name", "key_value", "source_value", "concept_id")


def unmapped_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event source values that cannot map to their own domain, with reason and record count."""
    recs = vocabulary.event_records(read_eav(spark, data_dir))
    return vocabulary.unmapped_codes(recs, read_table(spark, data_dir, "code_xwalk"))


def concept_coverage_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of event records mapping to a concept in their own domain, per partner and domain."""
    return vocabulary.coverage_by_partner(read_eav(spark, data_dir),
                                          read_table(spark, data_dir, "code_xwalk")).select(
        "data_partner_id", "domain_name", "records", "mapped", "share")


def records_per_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per source file and mapping, with a running total per domain."""
    shared_dir(spark)  # the running total checkpoints its ordered slices there
    buckets = max(spark.sparkContext.defaultParallelism, 1)
    return quality.processing_status(read_eav(spark, data_dir), buckets)


def table_to_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage-0 location table flattened back to EAV rows, nulls included."""
    t = TABLES["location"]
    fields = [c for c in t.names if c != "filename"]
    rows = build_table(read_eav(spark, data_dir), t).select(*fields).distinct()
    return to_eav(rows, t, fields)


def eav_backup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the EAV store unchanged to a labelled backup location and return the copy."""
    store = run_store(spark, "eav-backup")
    eav = read_eav(spark, data_dir)
    return store.write(eav, "backup", EAV_TABLE_NAME)


def eav_partition_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EAV store rewritten partitioned by ``domain_name``, unchanged row for row.

    Stage 0 of a table then reads only its own domain's files instead of scanning the whole
    store; stores written by ingest already have this layout.
    """
    store = run_store(spark, "eav-by-domain")
    return store.write(read_eav(spark, data_dir), "eav_store", partition_by=["domain_name"])
