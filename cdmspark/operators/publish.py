"""Publish: the consumer-facing tables.

Each table keeps rows whose required fields are present (0 and -1 pass), adds the name of each
listed concept id from the concept dictionary, drops the bookkeeping columns ``cfg_name`` and
``filename``, orders columns for consumers and removes rows equal in every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import TableSpec


def has_required(spec: TableSpec):
    """True when none of the table's required columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.required], F.lit(True))


def add_concept_names(df: DataFrame, concept: DataFrame,
                      pairs: tuple[tuple[str, str], ...]) -> DataFrame:
    """Left-join the dictionary once per concept column to add its name.

    ``concept_id`` is unique, so no row multiplies; a missing id or an id absent from the
    dictionary gives a null name.
    """
    if not pairs:
        return df
    names = concept.select("concept_id", "concept_name")
    out = df
    for id_col, name_col in pairs:
        key = f"_{name_col}_id"
        lookup = names.select(F.col("concept_id").alias(key), F.col("concept_name").alias(name_col))
        out = out.join(lookup, F.col(id_col) == F.col(key), "left").drop(key)
    return out


def publish_table(df: DataFrame, spec: TableSpec, concept: DataFrame | None = None) -> DataFrame:
    """Required fields, concept names, consumer column order and whole-row DISTINCT."""
    kept = df.where(has_required(spec))
    if spec.concept_names:
        if concept is None:
            raise ValueError(f"{spec.name} publishes concept names and needs the concept table")
        kept = add_concept_names(kept, concept, spec.concept_names)
    derived = {new: F.col(src) for new, src in spec.copy_cols}
    derived.update({c: F.upper(F.col(c)) for c in spec.upper_cols})
    return kept.select(
        *[derived.get(c, F.col(c)).alias(c) for c in spec.publish_columns]
    ).distinct()


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows publishing drops, each with the names of its missing required columns.

    The whole row travels as JSON so rows of all tables fit one quarantine table.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]),
        lambda x: x.isNotNull(),
    )
    return (
        df.where(~has_required(spec))
        .select(
            F.lit(spec.name).alias("table_name"),
            missing.alias("missing_columns"),
            F.to_json(F.struct(*[F.col(c) for c in spec.names])).alias("record"),
        )
    )


def reject_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per required column, the rows where it is null, and the rows dropped in all.

    One pass over the table: every count is a conditional sum in a single aggregate.
    """
    counts = [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in spec.required]
    dropped = F.sum(F.when(~has_required(spec), 1).otherwise(0)).alias("_dropped")
    agg = df.agg(*counts, dropped)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in spec.required
    ]))
    return agg.select(F.lit(spec.name).alias("table_name"), stack.alias("s"),
                      F.col("_dropped")).select(
        "table_name",
        F.col("s.column_name").alias("column_name"),
        F.coalesce(F.col("s.null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.col("_dropped"), F.lit(0)).cast("bigint").alias("dropped_rows"),
    )
