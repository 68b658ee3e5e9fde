"""Jobs that build further tables and checks from the published ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import derived
from ..sources.store import run_store
from ..sources.tables import read_eav
from ..tables import TABLES
from .table_stages import TableStages, partition_by_domain, run_tables

EVENT_TABLES = (
    "visit_occurrence", "condition_occurrence", "drug_exposure", "device_exposure", "measurement",
    "observation", "procedure_occurrence",
)


def _published(pipe: TableStages, names) -> dict[str, DataFrame]:
    """The named tables, taken through every stage."""
    specs = [TABLES[n] for n in names]
    return {t.name: stages["published"] for t, stages in zip(specs, run_tables(pipe, pipe.run_all, specs))}


def build_observation_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time in which each person has recorded events, per data partner; written."""
    pipe = partition_by_domain(TableStages(spark, data_dir, run_store(spark, "observation-periods")))
    periods = derived.observation_periods(_published(pipe, EVENT_TABLES))
    return pipe.store.write(periods, "derived", "observation_period")


def build_condition_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's repeated records of one condition as continuous spans; written."""
    pipe = TableStages(spark, data_dir, run_store(spark, "condition-eras"))
    conditions = _published(pipe, ["condition_occurrence"])["condition_occurrence"]
    return pipe.store.write(derived.condition_eras(conditions), "derived", "condition_era")


def published_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between published tables, and how many point to something not published."""
    pipe = partition_by_domain(TableStages(spark, data_dir, run_store(spark, "orphan-references")))
    return derived.orphan_references(_published(pipe, TABLES))


def measurement_ids_by_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that keep measurements apart which share a source id."""
    return derived.measurement_ids(read_eav(spark, data_dir))


def assign_visits_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give published events that name no visit the one during which they happened.

    The event tables are written with the visits filled in.  Returns the events that named none.
    """
    pipe = partition_by_domain(TableStages(spark, data_dir, run_store(spark, "visits-by-date")))
    tables = _published(pipe, EVENT_TABLES)
    days = pipe.store.write(derived.visit_of_day(tables.pop("visit_occurrence")), "derived", "visit_of_day")
    for name, events in tables.items():
        pipe.store.write(derived.with_visit_by_date(events, TABLES[name], days), "with_visits", name)
    return reduce(DataFrame.unionByName, [derived.visits_assigned(e, TABLES[n], days) for n, e in tables.items()])
