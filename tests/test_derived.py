"""Periods, eras, reference checks and measurement ids on small rows built here."""

from datetime import date

from pyspark.sql import functions as F

from cdmspark.operators import derived
from cdmspark.operators.derived import condition_eras, measurement_ids, observation_periods, orphan_references
from cdmspark.tables import TABLES


def published(spark, table, records):
    """Rows of a published table; columns that a record lacks are null."""
    kinds = dict(TABLES[table].columns)
    columns = TABLES[table].publish_columns
    ddl = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in records], ddl)


def condition(number, start, end=None, person=1, concept=5, **more):
    return {"condition_occurrence_id": number, "person_id": person, "condition_concept_id": concept,
            "condition_start_date": start, "condition_end_date": end} | more


def test_eras_merge_up_to_thirty_days_after_the_latest_end(spark):
    rows = [
        condition(1, date(2020, 1, 1), date(2020, 3, 1)),
        condition(2, date(2020, 1, 5)),  # ends within the first
        condition(3, date(2020, 3, 31), date(2020, 3, 1)),  # 30 days after the latest end; ends before it starts
        condition(3, date(2020, 3, 31), date(2020, 3, 1), data_partner_id=9),  # repeated by another partner
        condition(4, date(2020, 5, 1)),  # 31 days later
        condition(5, date(2020, 1, 1), concept=0),
        condition(6, date(2020, 1, 1), person=2),
    ]
    eras = condition_eras(published(spark, "condition_occurrence", rows))
    assert sorted(tuple(r)[1:] for r in eras.collect()) == [
        (1, 5, date(2020, 1, 1), date(2020, 3, 31), 3),
        (1, 5, date(2020, 5, 1), date(2020, 5, 1), 1),
        (2, 5, date(2020, 1, 1), date(2020, 1, 1), 1),
    ]
    assert eras.select("condition_era_id").distinct().count() == 3


def test_periods_span_all_tables_and_keep_null_partners_apart(spark):
    periods = observation_periods({
        "condition_occurrence": published(spark, "condition_occurrence", [
            condition(1, date(2020, 2, 1)), condition(2, date(2020, 2, 1), date(2021, 1, 1), data_partner_id=3)]),
        "drug_exposure": published(spark, "drug_exposure", [
            {"person_id": 1, "drug_exposure_start_date": date(2019, 1, 1), "drug_exposure_end_date": date(2019, 1, 2),
             "verbatim_end_date": date(2030, 1, 1)}]),
    })
    got = {(r.person_id, r.data_partner_id): tuple(r)[2:4] for r in periods.collect()}
    assert got == {(1, None): (date(2019, 1, 1), date(2020, 2, 1)), (1, 3): (date(2020, 2, 1), date(2021, 1, 1))}


def test_orphans_are_counted_by_row_and_by_id(spark):
    tables = {name: published(spark, name, []) for name in TABLES}
    tables["person"] = published(spark, "person", [{"person_id": 1}, {"person_id": 1, "location_id": 8}])
    tables["visit_occurrence"] = published(spark, "visit_occurrence", [
        {"visit_occurrence_id": 1, "person_id": 1},
        {"visit_occurrence_id": 2, "person_id": 7, "preceding_visit_occurrence_id": 1},
        {"visit_occurrence_id": 3, "person_id": 7, "preceding_visit_occurrence_id": 4}])
    found = orphan_references(tables)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in found.collect()}
    assert got[("visit_occurrence", "person_id")] == (3, 2, 1)
    assert got[("visit_occurrence", "preceding_visit_occurrence_id")] == (2, 1, 1)
    assert got[("person", "location_id")] == (1, 1, 1)
    assert got[("measurement", "visit_occurrence_id")] == (0, 0, 0)
    assert ("person", "person_id") not in got and ("location", "location_id") not in got


def test_measurement_ids_differ_exactly_with_their_fields(spark):
    records = {
        "a": {"person_id": "1", "measurement_source_value": "x|s", "unit_source_value": "mg"},
        "b": {"person_id": "1", "measurement_source_value": "x|s", "unit_source_value": "g"},
        "c": {"person_id": "1", "measurement_source_value": "x|s", "provider_id": ""},
        "d": {"person_id": "1", "measurement_source_value": "X|s", "provider_id": "None"},
        "e": {"provider_id": "1", "measurement_source_value": "x|s"},
    }
    rows = [("Measurement", "concat_key", k, f, v) for k, fields in records.items() for f, v in fields.items()]
    eav = spark.createDataFrame(
        rows + rows[:2], "domain_name string, key_type string, key_value string, field_name string, field_value string")
    found = {r.key_value: r for r in measurement_ids(eav).collect()}
    assert {k: r.same_id_records for k, r in found.items()} == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1}
    assert found["a"].measurement_id == found["b"].measurement_id
    assert measurement_ids(eav).where(F.col("measurement_id").isNull()).isEmpty()


def test_events_get_the_visit_of_their_day(spark):
    visits = spark.createDataFrame(
        [(1, 10, "2020-01-01", "2020-01-09"), (1, 11, "2020-01-05", "2020-01-09"), (1, 12, "2020-01-05", "2020-01-06"),
         (1, 9, "2020-01-05", "2020-01-06"), (1, 13, "2020-02-02", "2020-02-01"), (2, 20, "2020-01-01", None), (1, 9, "2020-01-05", "2020-01-06")],
        "person_id bigint, visit_occurrence_id bigint, s string, e string",
    ).selectExpr("person_id", "visit_occurrence_id", "date(s) visit_start_date", "date(e) visit_end_date")
    spec = TABLES["measurement"]
    events = spark.createDataFrame(
        [(1, 1, "2020-01-04", None), (1, 1, "2020-01-04", None), (2, 1, "2020-01-05", None), (3, 1, "2020-01-08", None), (4, 1, "2020-02-01", None),
         (5, 1, None, None), (6, 2, "2020-01-01", None), (7, 1, "2020-01-05", 99), (8, None, "2020-01-05", None)],
        "measurement_id bigint, person_id bigint, d string, visit_occurrence_id bigint",
    ).selectExpr("measurement_id", "person_id", "date(d) measurement_date", "visit_occurrence_id")
    days = derived.visit_of_day(visits)
    found = {r["event_id"]: r["visit_occurrence_id"] for r in derived.visits_assigned(events, spec, days).collect()}
    assert found == {1: 10, 2: 9, 3: 11, 4: None, 5: None, 6: None, 8: None}
    filled = derived.with_visit_by_date(events, spec, days)
    assert filled.columns == events.columns and filled.count() == events.count()
    assert {r[0]: r[3] for r in filled.collect()} == found | {7: 99}
