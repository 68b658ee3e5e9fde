"""The table stages: EAV store to stage 0, dedupe (stage 1), vocabulary (stage 2) and publish.

Every step is a DataFrame-to-DataFrame operator from :mod:`cdmspark.operators`; the functions
here read the inputs, chain the operators and write each stage to a :class:`Store`, continuing
from what was stored.  The per-table job functions at the bottom take ``(spark, data_dir)``,
where ``data_dir`` holds the input tables as ``<name>.parquet``, and return the stored result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import dedupe_table
from ..operators.eav import balanced_by_domain, build_table, column_fill, further_fields
from ..operators.publish import publish_table, reject_counts, rejected_rows
from ..operators.vocabulary import map_table
from ..session import exact_names
from ..sources.store import Store, run_store
from ..sources.tables import read_eav, read_table
from ..tables import TABLES, TableSpec, spec

STAGES = ("stage0", "stage1", "stage2", "published")


def load_crosswalks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "code": read_table(spark, data_dir, "code_xwalk"),
        "valueset": read_table(spark, data_dir, "valueset_xwalk"),
        "visit": read_table(spark, data_dir, "visit_xwalk"),
    }


class TableStages:
    """Runs the stages of one or more tables against one EAV store and one output store."""

    def __init__(self, spark: SparkSession, data_dir: str, store: Store,
                 eav: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.eav = eav if eav is not None else read_eav(spark, data_dir)
        self._crosswalks: dict[str, DataFrame] | None = None
        self._concept: DataFrame | None = None

    @property
    def crosswalks(self) -> dict[str, DataFrame]:
        if self._crosswalks is None:
            self._crosswalks = load_crosswalks(self.spark, self.data_dir)
        return self._crosswalks

    @property
    def concept(self) -> DataFrame:
        if self._concept is None:
            self._concept = read_table(self.spark, self.data_dir, "concept")
        return self._concept

    def _write(self, df: DataFrame, stage: str, t: TableSpec) -> DataFrame:
        return self.store.write(df, stage, t.name)

    def stage0(self, t: TableSpec, write: bool = True) -> DataFrame:
        df = build_table(self.eav, t)
        return self._write(df, "stage0", t) if write else df

    def stage1(self, t: TableSpec, source: DataFrame | None = None, write: bool = True) -> DataFrame:
        src = source if source is not None else self.stage0(t, write=False)
        df = dedupe_table(src, t)
        return self._write(df, "stage1", t) if write else df

    def stage2(self, t: TableSpec, source: DataFrame | None = None, write: bool = True) -> DataFrame:
        src = source if source is not None else self.stage1(t, write=False)
        df = map_table(src, t, self.crosswalks)
        return self._write(df, "stage2", t) if write else df

    def publish(self, t: TableSpec, source: DataFrame | None = None,
                write: bool = True) -> DataFrame:
        """Publish from ``source``, stage 0 by default: publishing does not wait on stages 1-2."""
        src = source if source is not None else self.stage0(t, write=False)
        df = publish_table(src, t, self.concept if t.concept_names else None)
        return self._write(df, "published", t) if write else df

    def run_all(self, t: TableSpec) -> dict[str, DataFrame]:
        """All four stages of one table, each written and read back before the next."""
        s0 = self.stage0(t)
        s1 = self.stage1(t, s0)
        s2 = self.stage2(t, s1)
        pub = self.publish(t, s2)
        return {"stage0": s0, "stage1": s1, "stage2": s2, "published": pub}


def _stages(spark: SparkSession, data_dir: str, label: str) -> TableStages:
    return TableStages(spark, data_dir, run_store(spark, label))


def build_stage0(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stage 0 of one table: pivot its EAV rows and convert the text leniently; written."""
    return _stages(spark, data_dir, f"stage0-{table}").stage0(spec(table))


def build_stage1(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stage 1 of one table from its stage-0 rows; written."""
    return _stages(spark, data_dir, f"stage1-{table}").stage1(spec(table))


def build_stage2(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stage 2 of one table from its stage-1 rows; written."""
    return _stages(spark, data_dir, f"stage2-{table}").stage2(spec(table))


def build_published(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The published table from its stage-0 rows; written."""
    return _stages(spark, data_dir, f"publish-{table}").publish(spec(table))


def clean_person_flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean published row per patient record: person through every stage.

    Stage 0, dedupe, value-set mapping and publish, each written and read back.
    """
    pipe = _stages(spark, data_dir, "clean-person")
    return pipe.run_all(TABLES["person"])["published"]


# Independent tables run side by side; each is a chain of Spark jobs, so a few at a
# time keep the cluster busy while one table's small stages finish.
TABLE_THREADS = 4


def partition_by_domain(pipe: TableStages) -> TableStages:
    """Store the EAV rows partitioned by ``domain_name`` and read them from there.

    One pass over the store replaces eleven full scans: each table's stage 0 then prunes to its
    own partition.  Stores written by ingest are already laid out this way.
    """
    pipe.eav = pipe.store.write(balanced_by_domain(pipe.eav), "eav_by_domain", partition_by=["domain_name"])
    return pipe


def run_tables(pipe: TableStages, job, tables=None) -> list:
    """Run ``job(spec)`` for every table, a few tables at a time."""
    specs = list(tables or TABLES.values())
    pipe.crosswalks, pipe.concept  # loaded once, before the threads share them
    with ThreadPoolExecutor(max_workers=TABLE_THREADS) as pool:
        return list(pool.map(job, specs))


def publish_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eleven tables through every stage; one row per table and stage with its
    stored row count."""
    pipe = partition_by_domain(_stages(spark, data_dir, "publish-all"))
    counts = []
    for t, stages in zip(TABLES.values(), run_tables(pipe, pipe.run_all)):
        for stage, df in stages.items():
            counts.append(df.groupBy().count().select(
                F.lit(t.name).alias("table_name"), F.lit(stage).alias("stage"),
                F.col("count").cast("bigint").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stage0_with_discovered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 0 of all tables with a column for every field that the EAV store holds; written.

    A field that a new mapping adds thus arrives without a change of schema.  Returns one row per table and
    column with its filled rows.  Names that differ only in case are different columns.
    """
    pipe = partition_by_domain(_stages(exact_names(spark), data_dir, "stage0-discovered"))

    def widened(t: TableSpec) -> DataFrame:
        table = build_table(pipe.eav, t, further_fields(pipe.eav, t))
        return column_fill(pipe.store.write(table, "stage0", t.name), t)

    return reduce(DataFrame.unionByName, run_tables(pipe, widened))


def publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each publish step drops, per table and required column, from stage 0.

    The dropped rows themselves, with the columns they miss, go to a quarantine table.
    """
    pipe = partition_by_domain(_stages(spark, data_dir, "publish-rejects"))
    counts = []
    quarantine = []
    for t, s0 in zip(TABLES.values(), run_tables(pipe, pipe.stage0)):
        counts.append(reject_counts(s0, t))
        quarantine.append(rejected_rows(s0, t))
    q = quarantine[0]
    for part in quarantine[1:]:
        q = q.unionByName(part)
    pipe.store.write(q, "quarantine", "publish_rejects", partition_by=["table_name"])
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Per-table jobs: stage 0.

def stage0_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "person")


def stage0_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "visit_occurrence")


def stage0_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "condition_occurrence")


def stage0_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "drug_exposure")


def stage0_device_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "device_exposure")


def stage0_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "measurement")


def stage0_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "observation")


def stage0_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "procedure_occurrence")


def stage0_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "provider")


def stage0_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "care_site")


def stage0_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage0(spark, data_dir, "location")


# Per-table jobs: stage 1 (dedupe).

def dedupe_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "person")


def dedupe_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "visit_occurrence")


def dedupe_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "condition_occurrence")


def dedupe_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "drug_exposure")


def dedupe_device_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "device_exposure")


def dedupe_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "measurement")


def dedupe_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "observation")


def dedupe_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "procedure_occurrence")


def dedupe_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "care_site")


def dedupe_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage1(spark, data_dir, "location")


# Per-table jobs: stage 2 (vocabulary).

def vocab_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "person")


def vocab_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "visit_occurrence")


def vocab_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "condition_occurrence")


def vocab_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "drug_exposure")


def vocab_device_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "device_exposure")


def vocab_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "measurement")


def vocab_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "observation")


def vocab_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "procedure_occurrence")


def vocab_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stage2(spark, data_dir, "care_site")


# Per-table jobs: publish.

def publish_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "person")


def publish_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "visit_occurrence")


def publish_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "condition_occurrence")


def publish_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "drug_exposure")


def publish_device_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "device_exposure")


def publish_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "measurement")


def publish_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "observation")


def publish_procedure_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "procedure_occurrence")


def publish_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "provider")


def publish_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "care_site")


def publish_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_published(spark, data_dir, "location")
