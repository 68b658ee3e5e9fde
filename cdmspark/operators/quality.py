"""Data-quality measures over the EAV store and the crosswalks.

Every measure is one or two aggregations.  Algebraic parts (counts, sums, minimums) are combined
per map task before the shuffle; distinct counts group first by the counted value, so a hot key
never reaches one task with more than one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casting import NONE_TOKEN, fits_type
from ..functions.codes import natural_key
from ..sources.store import Store
from ..tables import TABLES
from .eav import field_of_domain, field_value, record_fields

PERSON_DOMAIN = "Person"
FILENAME_FIELD = "filename"


def _person_filename() -> Column:
    """The file value of a Person row's ``filename`` field, else null (exact text matches)."""
    is_file = (F.col("domain_name") == F.lit(PERSON_DOMAIN)) & (
        F.col("field_name") == F.lit(FILENAME_FIELD))
    return F.when(is_file, F.col("field_value"))


def eav_metrics(eav: DataFrame, df_name: str, approximate: bool = False,
                relative_error: float = 0.01) -> DataFrame:
    """One row: all EAV rows, distinct files among Person rows and rows per file.

    ``approximate`` counts files with HyperLogLog++ (``relative_error`` is its standard
    deviation), which needs no shuffle of the file names at all.
    """
    files = (F.approx_count_distinct(_person_filename(), relative_error) if approximate
             else F.count_distinct(_person_filename()))
    agg = eav.agg(F.count(F.lit(1)).alias("rows"), files.alias("distinct_file_count"))
    return agg.select(
        F.current_timestamp().alias("measured_at"),
        F.lit(df_name).alias("df_name"),
        F.col("distinct_file_count").cast("bigint").alias("distinct_file_count"),
        F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows").cast("double"),
                     F.col("distinct_file_count").cast("double")).alias("rows_per_file"),
    )


def crosswalk_counts(crosswalks: dict[str, tuple[DataFrame, tuple[str, str]]]) -> DataFrame:
    """Rows and distinct lookup keys per crosswalk; a null key part is a value of its own."""
    parts = []
    for name, (df, (system, code)) in crosswalks.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(F.col(system), F.col(code))).alias("distinct_keys"),
            ).select(F.lit(name).alias("crosswalk"), F.col("rows").cast("bigint"),
                     F.col("distinct_keys").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_crosswalks(counts: DataFrame) -> None:
    """Raise before any write when a crosswalk is empty, so ingest never maps against nothing."""
    empty = [r["crosswalk"] for r in counts.where(F.col("rows") == 0).select("crosswalk").collect()]
    if empty:
        raise ValueError(f"crosswalk(s) {', '.join(sorted(empty))} have no rows; ingest stopped")


def field_profile(eav: DataFrame, store: Store) -> DataFrame:
    """Per domain and field: rows, null or ``None`` rows, empty rows, distinct other values and
    distinct records.

    The other measures are stored first and number the fields of each domain.  A record's fields are then marks in
    a number, 64 at a time, so that its long key is shuffled once for these and not with each field.
    """
    v = F.col("field_value")
    is_null = v.isNull() | (v == F.lit(NONE_TOKEN))
    other = F.when(~is_null & (v != F.lit("")), v)
    measured = eav.groupBy("domain_name", "field_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(is_null, 1).otherwise(0)).cast("bigint").alias("null_rows"),
        F.sum(F.when(v == F.lit(""), 1).otherwise(0)).cast("bigint").alias("empty_rows"),
        F.count_distinct(other).cast("bigint").alias("distinct_values"),
    )
    place = F.row_number().over(Window.partitionBy("domain_name").orderBy("field_name")) - 1
    measured = store.write(
        measured.withColumn("part", F.floor(place / 64)).withColumn("mark", F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)),
        "field_measures")

    fields = measured.select(F.col("domain_name").alias("domain"), F.col("field_name").alias("field"), "part", "mark")
    marked = (
        eav.where("key_value is not null")
        .join(fields, F.col("domain_name").eqNullSafe(F.col("domain")) & F.col("field_name").eqNullSafe(F.col("field")))
        .groupBy("domain", "part", "key_value").agg(F.bit_or("mark").alias("marks"))
        .groupBy("domain", "part", "marks").agg(F.count(F.lit(1)).alias("records"))
    )
    counted = (
        marked.withColumnRenamed("part", "marked_part")
        .join(fields.withColumnRenamed("domain", "of"), F.col("domain").eqNullSafe(F.col("of")) & (F.col("marked_part") == F.col("part")))
        .where(F.col("marks").bitwiseAND(F.col("mark")) != 0)
        .groupBy("domain", "field").agg(F.sum("records").alias("records"))
    )
    return measured.join(
        counted, F.col("domain_name").eqNullSafe(F.col("domain")) & F.col("field_name").eqNullSafe(F.col("field")), "left"
    ).select(
        "domain_name", "field_name", "rows", "null_rows", "empty_rows", "distinct_values",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def key_collisions(eav: DataFrame, store: Store) -> DataFrame:
    """Keys whose field holds more than one distinct value (null and ``None`` being one value).

    Exact repeats never collide.  Values are tagged so null counts as a value of its own.  Keys are long
    texts and few collide, so a first pass shuffles only hashes: it stores where two hashes of 64 bits tell values of one key
    and field apart.  The values of these are then counted as texts.
    """
    tagged = F.coalesce(F.concat(F.lit("v:"), field_value()), F.lit("null"))
    rows = eav.withColumn("place", F.xxhash64("key_value", "field_name")).withColumn("value", tagged)
    hashes = [F.xxhash64("value"), F.xxhash64(F.lit("second"), "value")]
    suspects = (
        rows.groupBy("place").agg(*(f(h).alias(f"{f.__name__}{i}") for i, h in enumerate(hashes) for f in (F.min, F.max)))
        .where("min0 != max0 or min1 != max1").select("place")
    )
    counted = rows.join(store.write(suspects, "suspects"), "place", "left_semi").groupBy("key_value", "field_name").agg(
        F.min("domain_name").alias("domain_name"),
        F.count_distinct("value").cast("bigint").alias("distinct_values"),
    )
    return counted.where(F.col("distinct_values") > 1).select(
        "domain_name", "key_value", "field_name", "distinct_values")


ID_FIELDS = {t.domain: t.id_col for t in TABLES.values()}


def natural_keys(eav: DataFrame) -> DataFrame:
    """Each record re-keyed as ``domain|id`` from its domain's id field; null without id."""
    recs = record_fields(eav, {"id_value": field_of_domain(ID_FIELDS)})
    return recs.select(
        "domain_name", "key_value",
        natural_key(F.col("domain_name"), F.col("id_value")).alias("natural_key"),
    )


def declared_types(spark) -> DataFrame:
    """Domain, field and declared type of every non-string column of the eleven tables.

    A fixed dimension of under two hundred rows, built from the table specs.
    """
    rows = [(t.domain, c, typ) for t in TABLES.values() for c, typ in t.columns if typ != "string"]
    return spark.createDataFrame(rows, "domain_name string, field_name string, declared_type string")


def type_violations(eav: DataFrame) -> DataFrame:
    """EAV values that do not fit the declared type of their table column.

    Only non-string columns are checked; null and ``None`` pass.  The declared type comes from a
    broadcast join with :func:`declared_types`, whose size is fixed by the specs.
    """
    value = F.col("field_value")
    typed = eav.where(value.isNotNull() & (value != F.lit(NONE_TOKEN))).join(
        F.broadcast(declared_types(eav.sparkSession)), ["domain_name", "field_name"])
    checks = None
    for type_name in ("int", "bigint", "float", "double", "date", "timestamp_ntz"):
        fits = (F.col("declared_type") == F.lit(type_name)) & fits_type(value, type_name)
        checks = fits if checks is None else (checks | fits)
    return typed.where(~checks)


def type_violation_counts(violations: DataFrame) -> DataFrame:
    return violations.groupBy("domain_name", "field_name", "field_value").agg(
        F.min("declared_type").alias("declared_type"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def assert_types(eav: DataFrame) -> None:
    """Strict check: raise on the first value that does not fit, naming domain, mapping and
    column.  Only the one offending record's mapping is looked up."""
    bad = type_violations(eav).select("domain_name", "field_name", "field_value",
                                      "declared_type", "key_value").limit(1).collect()
    if not bad:
        return
    row = bad[0]
    cfg = (eav.where((F.col("key_value") == F.lit(row["key_value"]))
                     & (F.col("field_name") == F.lit("cfg_name")))
           .agg(F.min(field_value()).alias("cfg")).collect()[0]["cfg"])
    raise ValueError(
        f"type violation in domain {row['domain_name']}, mapping {cfg}, column "
        f"{row['field_name']}: {row['field_value']!r} is not {row['declared_type']}"
    )


def running_total(df: DataFrame, partition_col: str, order_cols: list[str], value_col: str,
                  out_col: str, buckets: int) -> DataFrame:
    """Running sum of ``value_col`` per ``partition_col`` in ``order_cols`` order (ascending,
    nulls first, order keys unique), computed without a single-task window.

    Rows are range-partitioned into ``buckets`` ordered slices and checkpointed, so each slice
    keeps a stable bucket number.  Each slice sums locally; the slice totals (``buckets`` rows per
    partition value at most) give every slice its starting offset, which is broadcast back.
    A partition value holding most rows is spread over many slices instead of one task.  The
    broadcast offsets hold one row per slice and partition value, so partition values must be
    few (domains, say).
    """
    order = [F.col(partition_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order_cols]
    sliced = df.repartitionByRange(buckets, *order).withColumn(
        "_bucket", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy(partition_col, "_bucket").orderBy(
        *[F.col(c).asc_nulls_first() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = sliced.withColumn("_local", F.sum(value_col).over(local))
    totals = sliced.groupBy(partition_col, "_bucket").agg(F.sum(value_col).alias("_slice"))
    before = Window.partitionBy(partition_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        partition_col, "_bucket",
        F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_offset"))
    joined = with_local.join(F.broadcast(offsets), [partition_col, "_bucket"], "left")
    return joined.withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_bucket", "_local", "_offset")


def processing_status(eav: DataFrame, buckets: int) -> DataFrame:
    """Records per source file, mapping and domain, with a running total per domain."""
    recs = record_fields(eav, {"filename": F.lit(FILENAME_FIELD), "config": F.lit("cfg_name")})
    counts = recs.groupBy("filename", F.col("domain_name").alias("domain"), "config").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_new_rows"))
    totals = running_total(counts, "domain", ["filename", "config"], "num_new_rows",
                           "accumulating_domain_rows", buckets)
    return totals.select("filename", "domain", "config", "num_new_rows",
                         "accumulating_domain_rows")
