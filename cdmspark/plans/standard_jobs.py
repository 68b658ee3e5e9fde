"""Jobs over delivered files whose documents follow the standard's own layout (``ccda_standard``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import documents, standard_layout
from ..sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents.split_documents(read_table(spark, data_dir, "ccda_standard"))
    return documents.spread(docs, spark.sparkContext.defaultParallelism * 2)


def conditions_from_problem_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition records with diagnosis, standard concept and dates, from problem lists."""
    return standard_layout.problem_conditions(_documents(spark, data_dir), read_table(spark, data_dir, "code_xwalk"))


def drug_exposures_from_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug records with the end date that publishing requires, from medications and dispenses."""
    return standard_layout.medication_exposures(_documents(spark, data_dir), read_table(spark, data_dir, "code_xwalk"))


def locations_from_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table from patient addresses, every street line kept."""
    return standard_layout.patient_locations(_documents(spark, data_dir))
