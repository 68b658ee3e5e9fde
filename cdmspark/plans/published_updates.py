"""The regular run: ingest what has been delivered since, and bring the published tables up to date.

New rows are appended to the EAV store and recorded before any table is built, and the tables go to a new
place, so the earlier ones stay readable if a run fails.  The next run then finds the rows in the
store and publishes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import exact_names
from ..sources.batch_store import BatchStore
from ..sources.store import Store, run_store
from ..sources.tables import read_table
from ..tables import TableSpec
from .ingest import Lookups, eav_batch_store, ingest_step
from .table_stages import TableStages, partition_by_domain, run_tables

#: Tables of delivered files, all of the same columns.
FILE_TABLES = ("ccda_files", "ccda_standard", "ccda_procedures")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before, rows_added, rows_removed, rows_after``.

    Rows are compared whole, nulls being equal; a repeated row counts each time.  Equal rows are summed up before
    the shuffle, and the two tables are never joined.
    """
    both = before.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(
        after.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    rows = both.groupBy(*before.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    more = F.col("_new") - F.col("_old")
    totals = {"rows_before": F.col("_old"), "rows_added": F.greatest(more, F.lit(0)),
              "rows_removed": F.greatest(-more, F.lit(0)), "rows_after": F.col("_new")}
    return rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in totals.items()))


def published_tables(pipe: TableStages) -> dict[str, DataFrame]:
    """Every table through all stages, written once, at the end."""
    def published(t: TableSpec) -> tuple[str, DataFrame]:
        return t.name, pipe.publish(t, pipe.stage2(t, write=False))

    return dict(run_tables(pipe, published))


def update_tables(files: DataFrame, lookups: Lookups, eav: BatchStore, published: dict[str, DataFrame],
                  pipe: TableStages) -> tuple[dict[str, DataFrame], DataFrame]:
    """Ingest all pending files and publish anew, through ``pipe``, from the store that holds them.

    Returns the new tables, and for each its name and how its rows differ from those of ``published``.
    """
    ingest_step(files, lookups, eav, batch_size=None)
    pipe.eav = eav.data()
    updated = published_tables(pipe)

    def changed(t: TableSpec) -> DataFrame:
        # Stored one by one: a plan that compares all tables at once takes much of the driver's memory.
        found = row_changes(published[t.name], updated[t.name])
        return pipe.store.write(found.select(F.lit(t.name).alias("table_name"), "*"), "changes", t.name)

    return updated, reduce(DataFrame.unionByName, run_tables(pipe, changed))


def update_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a copy of the published tables up to date with all pending files; what changed in each table."""
    spark = exact_names(spark)
    run = run_store(spark, "update-published")
    earlier = partition_by_domain(TableStages(spark, data_dir, Store(spark, run.path("before"))))
    files = reduce(DataFrame.unionByName, (read_table(spark, data_dir, name) for name in FILE_TABLES))
    eav = eav_batch_store(spark, run.path("eav"), earlier.eav, read_table(spark, data_dir, "file_ledger"))
    later = TableStages(spark, data_dir, Store(spark, run.path("after")), earlier.eav)
    _, changes = update_tables(files, Lookups.from_dir(spark, data_dir), eav, published_tables(earlier), later)
    return changes
