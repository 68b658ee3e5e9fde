"""Tables and checks derived from the published tables: periods, eras and broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import null_safe_encoding, split_packed, text_digest
from ..tables import TABLES, TableSpec
from .eav import domain_slice, pivot_fields

#: Tables whose ids other tables refer to, with the id's column.
REFERRED = {
    "person": "person_id",
    "visit_occurrence": "visit_occurrence_id",
    "provider": "provider_id",
    "care_site": "care_site_id",
    "location": "location_id",
}
#: Columns that refer to another table's id, with the id they hold.
REFERENCES = {c: c for c in REFERRED.values()} | {"preceding_visit_occurrence_id": "visit_occurrence_id"}

#: Records of one condition belong together while no more days than this lie between them.
ERA_GAP_DAYS = 30

#: Fields that tell measurements apart, besides the code and system in ``measurement_source_value``.
MEASUREMENT_ID_FIELDS = (
    "person_id", "provider_id", "measurement_date", "measurement_datetime", "value_as_number",
    "value_as_concept_id", "measurement_id_root", "measurement_id_extension",
)


def event_dates(t: TableSpec) -> list[str]:
    """The published date columns that tell when something happened; a date as written does not."""
    return [c for c, kind in t.columns if kind == "date" and c in t.publish_columns and c != "verbatim_end_date"]


def observation_periods(events: dict[str, DataFrame]) -> DataFrame:
    """The span from first to last event date of each person and data partner.

    ``events`` holds published tables by name.  Each is reduced to one row per person and partner
    before the tables meet, so a person with most of the events costs one row per task.  Ids are
    distinct within one run only; store the result before using them.
    """
    spans = []
    for name, df in events.items():
        dates = F.array(*event_dates(TABLES[name]))
        spans.append(df.groupBy("person_id", "data_partner_id").agg(
            F.min(F.array_min(dates)).alias("first"), F.max(F.array_max(dates)).alias("last")))
    whole = reduce(DataFrame.unionByName, spans).groupBy("person_id", "data_partner_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.select(
        F.monotonically_increasing_id().alias("observation_period_id"),
        "person_id",
        F.col("first").alias("observation_period_start_date"),
        F.col("last").alias("observation_period_end_date"),
        F.lit(0).alias("period_type_concept_id"),
        "data_partner_id",
    )


def condition_eras(conditions: DataFrame) -> DataFrame:
    """Continuous spans of one condition of one person, from published condition records.

    A record joins an era when it starts at most ``ERA_GAP_DAYS`` after the era's latest end so far.
    Records without a known concept are left out.  The window runs over one row per start date, so
    its size is bounded by the calendar however often a record repeats.  Ids are distinct within
    one run only; store the result before using them.
    """
    key = ["person_id", "condition_concept_id"]
    start, end = F.col("condition_start_date"), F.col("condition_end_date")
    records = conditions.where("condition_concept_id > 0").select(
        *key, "condition_occurrence_id", start.alias("start"),
        F.when(end >= start, end).otherwise(start).alias("end"))
    in_order = Window.partitionBy(*key).orderBy("start")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = records.groupBy(*key, "start").agg(F.max("end").alias("end")).withColumn("latest", latest)
    opens = F.col("latest").isNull() | (F.col("start") > F.date_add("latest", ERA_GAP_DAYS))
    days = days.withColumn("era_start", F.max(F.when(opens, F.col("start"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        records.join(days.select(*key, "start", "era_start"), [*key, "start"])
        .groupBy(*key, "era_start", "condition_occurrence_id").agg(F.max("end").alias("end"))
        .groupBy(*key, "era_start")
        .agg(F.max("end").alias("era_end"), F.count("condition_occurrence_id").alias("records"))
        .select(
            F.monotonically_increasing_id().alias("condition_era_id"),
            *key,
            F.col("era_start").alias("condition_era_start_date"),
            F.col("era_end").alias("condition_era_end_date"),
            F.col("records").alias("condition_occurrence_count"),
        )
    )


def orphan_references(published: dict[str, DataFrame]) -> DataFrame:
    """Per table and reference column: rows that refer to something, and those that refer to nothing published.

    References are counted per value before they meet the published ids, so neither a value that
    most rows share nor an id published several times multiplies rows.
    """
    columns = [(name, c) for name in published for c in TABLES[name].publish_columns
               if c in REFERENCES and c != REFERRED.get(name)]
    counted = []
    for name, df in published.items():
        if own := [c for table, c in columns if table == name]:
            held = F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(REFERENCES[c]).alias("kind"), F.col(c).alias("value"))
                for c in own]))
            counted.append(df.select(held.alias("held")).select("held.*").where("value is not null")
                           .groupBy("column_name", "kind", "value").agg(F.count("*").alias("rows"))
                           .withColumn("table_name", F.lit(name)))
    present = reduce(DataFrame.unionByName, [
        published[name].select(F.lit(c).alias("kind"), F.col(c).alias("value")).distinct()
        for name, c in REFERRED.items()]).withColumn("present", F.lit(True))
    orphan = F.col("present").isNull()
    found = (
        reduce(DataFrame.unionByName, counted).join(present, ["kind", "value"], "left")
        .groupBy("table_name", "column_name")
        .agg(F.sum("rows").alias("referring_rows"),
             F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"),
             F.count(F.when(orphan, F.lit(1))).alias("orphan_ids"))
    )
    spark = found.sparkSession
    every = spark.createDataFrame(columns, "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").na.fill(0)


def measurement_ids(eav: DataFrame) -> DataFrame:
    """An id for each measurement record from ten of its fields, and how many records share it.

    Results that carry the same source id but differ in person, provider, code, time or value get
    different ids.  The id is the first 64 bits of a SHA-256 over the fields as written; null and
    empty text differ.  Fields are gathered by the digest of the record's key; the key itself, a long text, is
    shuffled once for each record and not with each field.
    """
    fields = [*MEASUREMENT_ID_FIELDS, "measurement_source_value"]
    rows = domain_slice(eav, "Measurement").withColumn("record", text_digest("key_value"))
    records = pivot_fields(rows, fields, "record")
    digest = F.sha2(null_safe_encoding([*MEASUREMENT_ID_FIELDS, *split_packed("measurement_source_value")]), 256)
    keyed = records.select(
        "record", F.conv(F.substring(digest, 1, 16), 16, -10).cast("bigint").alias("measurement_id"))
    shared = keyed.groupBy("measurement_id").agg(F.count("*").alias("same_id_records"))
    names = rows.select(F.col("record").alias("named"), "key_value").distinct()
    found = keyed.join(shared, "measurement_id").join(names, F.col("record").eqNullSafe(F.col("named")))
    return found.select("key_value", "measurement_id", "same_id_records")


def visit_of_day(visits: DataFrame) -> DataFrame:
    """One visit for each person and day that any visit covers: ``person_id, event_date, found_visit_id``.

    Of several, that with the latest start, then the earliest end, then the smallest id.  Days make the search an
    equal join, so a person with very many visits and events is spread over their days.
    """
    covered = visits.where("visit_start_date <= visit_end_date").select(
        "person_id", F.explode(F.sequence("visit_start_date", "visit_end_date")).alias("event_date"),
        F.struct(
            (-F.unix_date("visit_start_date")).alias("start"), F.col("visit_end_date").alias("end"),
            F.col("visit_occurrence_id").alias("id"),
        ).alias("visit"),
    )
    best = covered.where("visit.id is not null").groupBy("person_id", "event_date").agg(F.min("visit").alias("visit"))
    return best.select("person_id", "event_date", F.col("visit.id").alias("found_visit_id"))


def event_date_column(spec: TableSpec) -> str:
    """The start date of an event table, or its only date."""
    return next((c for c in spec.names if c.endswith("start_date")), f"{spec.domain.lower()}_date")


def with_visit_by_date(events: DataFrame, spec: TableSpec, days: DataFrame) -> DataFrame:
    """Events with the visit of their person and day where they name none.  Columns stay as they are."""
    keyed = events.withColumn("event_date", F.col(event_date_column(spec)))
    visit = F.coalesce("visit_occurrence_id", "found_visit_id").alias("visit_occurrence_id")
    joined = keyed.join(days, ["person_id", "event_date"], "left")
    return joined.select(*[visit if c == "visit_occurrence_id" else c for c in events.columns])


def visits_assigned(events: DataFrame, spec: TableSpec, days: DataFrame) -> DataFrame:
    """The distinct events that name no visit, each with the visit found for it, if any."""
    unplaced = events.where("visit_occurrence_id is null").select(
        F.lit(spec.name).alias("table_name"), F.col(spec.id_col).cast("bigint").alias("event_id"),
        F.col("person_id").cast("bigint").alias("person_id"), F.col(event_date_column(spec)).alias("event_date"),
    ).distinct()
    found = unplaced.join(days, ["person_id", "event_date"], "left")
    return found.select("table_name", "event_id", "person_id", "event_date", F.col("found_visit_id").cast("bigint").alias("visit_occurrence_id"))
