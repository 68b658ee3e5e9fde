"""Stage 1: one row per identifying key.

Two rules exist.  Event, person and visit tables keep, per key, the whole row with the most
populated preference fields (:func:`best_row`).  Care sites and locations only remove exact
repeats, keeping the smallest source file (:func:`dedupe_exact`).  Provider rows pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import completeness
from ..tables import TableSpec

SCORE = "_completeness"
RANK = "_rank"


def best_row(df: DataFrame, keys: list[str], prefer: list[tuple[str, str]],
             order: list[str]) -> DataFrame:
    """Per key (nulls equal), the whole row with the most populated ``prefer`` fields.

    Ties go to the row that is smallest over ``order`` ascending, nulls last; rows equal in every
    column are interchangeable, so the result does not depend on partitioning and running it on
    its own output changes nothing.  Rows are never merged.

    Written as ``row_number() == 1`` so Spark plans a group limit on both sides of the shuffle:
    each map task forwards at most one row per key, which keeps a hot key from flooding a task.
    """
    ranking = Window.partitionBy(*keys).orderBy(
        F.col(SCORE).asc(), *[F.col(c).asc_nulls_last() for c in order]
    )
    return (
        df.withColumn(SCORE, completeness(prefer))
        .withColumn(RANK, F.row_number().over(ranking))
        .where(F.col(RANK) == 1)
        .drop(SCORE, RANK)
    )


def dedupe_exact(df: DataFrame, spec: TableSpec, keep_min: str = "filename") -> DataFrame:
    """One row per distinct combination of all columns but ``keep_min``, which takes its smallest
    non-null value.  Nulls compare equal; case and white space matter."""
    keys = [c for c in spec.names if c != keep_min]
    grouped = df.groupBy(*keys).agg(F.min(keep_min).alias(keep_min))
    return grouped.select(*spec.names)


def dedupe_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the table's stage-1 rule.

    Where a table asks for exact repeats to be removed before ranking, no separate pass is made:
    exact repeats are interchangeable under :func:`best_row`, which keeps one row per key anyway,
    so the extra shuffle would not change the result.
    """
    if spec.dedupe_keys is not None:
        prefer = [(c, spec.type_of(c)) for c in spec.prefer]
        return best_row(df, list(spec.dedupe_keys), prefer, spec.names)
    if spec.exact_dedupe:
        return dedupe_exact(df, spec)
    return df
