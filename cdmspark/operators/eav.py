"""Entity-attribute-value (EAV) tables: pivot to typed tables and flatten back.

The EAV store holds one row per field of an extracted record:
``domain_name, key_type, key_value, field_name, field_value``, all text.  ``key_value`` identifies
the record; the same record can be stored several times and its rows then repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casting import NONE_TOKEN, convert
from ..functions.codes import content_key, text_digest
from ..tables import TableSpec

EAV_COLUMNS = ("domain_name", "key_type", "key_value", "field_name", "field_value")
CONCAT_KEY = "concat_key"


def balanced_by_domain(eav: DataFrame) -> DataFrame:
    """The rows dealt out for a write partitioned by domain: the number of files follows the data, not the tasks.

    Adaptive execution splits a large domain over several tasks.
    """
    return eav.hint("rebalance", "domain_name")


def field_value() -> Column:
    """The field's text, with the written-out missing value read as null."""
    v = F.col("field_value")
    return F.when(v != F.lit(NONE_TOKEN), v)


def domain_slice(eav: DataFrame, domain: str, fields: list[str] | None = None) -> DataFrame:
    """Key, field and value rows of one domain, optionally only for the listed fields.

    Both predicates are plain comparisons on stored columns, so they reach the Parquet scan.
    """
    rows = eav.where(F.col("domain_name") == F.lit(domain))
    if fields is not None:
        rows = rows.where(F.col("field_name").isin(list(fields)))
    return rows.select("key_value", "field_name", "field_value")


def pivot_fields(rows: DataFrame, fields: list[str], key: str = "key_value") -> DataFrame:
    """One row per record key, one text column per listed field.

    Each column is the smallest non-null value of that field in binary string order, so repeated
    and colliding records resolve the same way on every run.  ``min`` is algebraic: Spark combines
    it before the shuffle, so a record repeated millions of times ships one row per map task.
    Absent fields give null columns; unlisted fields are ignored.
    """
    value = field_value()
    aggs = [F.min(F.when(F.col("field_name") == F.lit(f), value)).alias(f) for f in fields]
    return rows.groupBy(key).agg(*aggs)


def pivot_discovered(eav: DataFrame, domain: str) -> DataFrame:
    """One text row per record key with a column for every field name found in the data.

    Spark runs one extra job to find the field names; :func:`pivot_fields` with a known list
    avoids it and keeps the schema fixed, which is why the table stages use that instead.
    """
    rows = domain_slice(eav, domain).select("key_value", "field_name", field_value().alias("v"))
    return rows.groupBy("key_value").pivot("field_name").agg(F.min("v"))


def further_fields(eav: DataFrame, spec: TableSpec) -> list[str]:
    """Names of fields that the EAV store holds for a domain beyond its table's columns, in binary order."""
    names = eav.where(F.col("domain_name") == F.lit(spec.domain)).select("field_name").distinct()
    return sorted({r["field_name"] for r in names.toLocalIterator()} - {*spec.names, None}, key=str.encode)


def build_table(eav: DataFrame, spec: TableSpec, further: list[str] | None = None) -> DataFrame:
    """Stage 0: the typed table of one domain, in its delivered column order.

    ``further`` fields follow as text columns (see :func:`further_fields`).

    Pivot with the table's fixed field list, then convert each text column with the lenient
    rules of :mod:`cdmspark.functions.casting` in one projection.  An empty domain gives no rows
    and the full schema.  Every distinct key of the domain gives a row, even one whose fields are
    all unlisted, so rows of other fields are not filtered out before grouping.

    A key holds all values of its record and comes again with each field.  Rows are grouped by the key's digest, so that
    no task sorts these long texts.
    """
    further = further or []
    # Numbered columns, since any text may be the name of a field.
    fields = dict.fromkeys([*spec.names, *further])
    rows = domain_slice(eav, spec.domain).withColumn("key_value", text_digest("key_value"))
    wide = pivot_fields(rows, list(fields)).toDF("key", *[f"f{i}" for i in range(len(fields))])
    kinds = [*spec.columns, *[(name, "string") for name in further]]
    typed = [
        convert(F.col(f"f{i}"), t, offset_timestamps=spec.offset_timestamps).alias(c)
        for i, (c, t) in enumerate(kinds)
    ]
    return wide.select(*typed)


def column_fill(table: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per column: ``table_name, column_name, position, discovered, filled_rows``."""
    renamed = table.toDF(*[f"f{i}" for i in range(len(table.columns))])
    counts = renamed.agg(*[F.count(c).alias(c) for c in renamed.columns])
    rows = [
        F.struct(
            F.lit(spec.name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(i >= len(spec.names)).alias("discovered"), F.col(f"f{i}").alias("filled_rows"),
        )
        for i, name in enumerate(table.columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def to_eav(df: DataFrame, spec: TableSpec, fields: list[str] | None = None) -> DataFrame:
    """Flatten typed rows back to EAV rows, one per row and field, nulls included.

    ``key_value`` is the content key of the row (:func:`content_key`); values become text with
    real nulls.  Pivoting the result with :func:`build_table` gives the rows back.
    """
    fields = list(fields) if fields is not None else [c for c in spec.names if c != "filename"]
    as_text = [F.col(c).cast("string").alias(c) for c in fields]
    keyed = df.select(content_key(spec.domain, [F.col(c) for c in fields]).alias("key_value"),
                      *as_text)
    long = keyed.unpivot(["key_value"], fields, "field_name", "field_value")
    return long.select(
        F.lit(spec.domain).alias("domain_name"),
        F.lit(CONCAT_KEY).alias("key_type"),
        "key_value",
        "field_name",
        "field_value",
    )


def field_of_domain(mapping: dict[str, str]) -> Column:
    """The field name a domain keeps a given role in, as a CASE over ``domain_name``."""
    expr = None
    for domain, field in mapping.items():
        cond = F.col("domain_name") == F.lit(domain)
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr


def record_fields(eav: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """One row per record (distinct ``key_value``) with the value of some of its fields.

    ``fields`` maps an output column to the field name it reads, given as a Column so it may
    depend on the domain.  A record's field value is the smallest non-null value of that field,
    the written-out ``None`` counting as null; a record without the field gets null.  Rows are
    combined per record before the shuffle, so it carries about one row per record and map task.
    """
    value = field_value()
    rows = eav.select("domain_name", "key_value", "field_name", "field_value")
    aggs = [F.min(F.when(F.col("field_name") == expr, value)).alias(alias)
            for alias, expr in fields.items()]
    return rows.groupBy("key_value").agg(F.min("domain_name").alias("domain_name"), *aggs)
