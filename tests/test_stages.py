"""Stage operators on small rows built here: pivot, dedupe, vocabulary and publish."""

from datetime import date

from pyspark.sql import functions as F

from cdmspark.operators.dedupe import best_row, dedupe_table
from cdmspark.operators.eav import build_table, to_eav
from cdmspark.operators.publish import publish_table
from cdmspark.operators.vocabulary import map_table
from cdmspark.tables import TABLES

EAV = "domain_name string, key_type string, key_value string, field_name string, field_value string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def person_rows(spark, records):
    t = TABLES["person"]
    data = [tuple(rec.get(c) for c in t.names) for rec in records]
    return spark.createDataFrame(data, t.ddl())


def test_pivot_collapses_repeats_and_keeps_keys_without_known_fields(spark):
    rows = [
        ("Location", "concat_key", "k1", "location_id", "7"),
        ("Location", "concat_key", "k1", "location_id", "7"),
        ("Location", "concat_key", "k1", "city", "None"),
        ("Location", "concat_key", "k1", "city", "Oslo"),
        ("Location", "concat_key", "k2", "unknown_field", "x"),
        ("Person", "concat_key", "k3", "location_id", "9"),
    ]
    out = build_table(spark.createDataFrame(rows, EAV), TABLES["location"])
    got = rows_of(out.select("location_id", "city"))
    assert got == sorted([(7, "Oslo"), (None, None)], key=repr)


def test_empty_domain_gives_full_schema(spark):
    out = build_table(spark.createDataFrame([], EAV), TABLES["measurement"])
    assert out.columns == TABLES["measurement"].names and out.count() == 0


def test_round_trip_through_eav(spark):
    t = TABLES["location"]
    fields = [c for c in t.names if c != "filename"]
    data = [(1, "a st", None, "X", "ST", "0001", None, None, "cfg", 5, None),
            (1, "a st", None, "X", "ST", "0001", None, None, "cfg", 5, None),
            (2, None, None, None, None, None, None, None, None, None, None),
            (3, "", "b", "Y", None, "02", "C", "src", "cfg", None, None)]
    df = spark.createDataFrame(data, t.ddl()).select(*fields)
    back = build_table(to_eav(df, t, fields), t).select(*fields)
    assert rows_of(back) == rows_of(df.distinct())


def test_content_keys_of_values_with_pipes_can_collide(spark):
    t = TABLES["location"]
    fields = [c for c in t.names if c != "filename"]
    data = [(1, "a|b", "c", None, None, None, None, None, None, None, None),
            (1, "a", "b|c", None, None, None, None, None, None, None, None)]
    eav = to_eav(spark.createDataFrame(data, t.ddl()).select(*fields), t, fields)
    assert eav.select("key_value").distinct().count() == 1


def test_best_row_prefers_most_populated_then_smallest(spark):
    base = dict(person_id=1)
    rows = [
        dict(base, gender_concept_id=1, ethnicity_concept_id=None, race_concept_id=-1, year_of_birth=1990),
        dict(base, gender_concept_id=None, ethnicity_concept_id=0, race_concept_id=2, year_of_birth=1980),
        dict(person_id=None, gender_concept_id=3, year_of_birth=2000),
        dict(person_id=None, gender_concept_id=3, year_of_birth=1999),
    ]
    out = dedupe_table(person_rows(spark, rows), TABLES["person"])
    got = rows_of(out.select("person_id", "year_of_birth"))
    assert got == sorted([(1, 1980), (None, 1999)], key=repr)


def test_best_row_ignores_partitioning_and_is_idempotent(spark):
    t = TABLES["person"]
    rows = [dict(person_id=i % 5, gender_concept_id=(i * 7) % 3 - 1, race_concept_id=None if i % 4 else 2,
                 ethnicity_concept_id=i % 2, year_of_birth=1900 + i % 9) for i in range(200)]
    df = person_rows(spark, rows)
    prefer = [(c, t.type_of(c)) for c in t.prefer]
    once = best_row(df.repartition(7), ["person_id"], prefer, t.names)
    single = best_row(df.coalesce(1), ["person_id"], prefer, t.names)
    twice = best_row(once, ["person_id"], prefer, t.names)
    assert rows_of(once) == rows_of(single) == rows_of(twice)
    assert once.count() == 5


def test_event_mapping_multiplies_and_drops(spark):
    t = TABLES["condition_occurrence"]
    data = [(1, "A|S"), (2, "B|S"), (3, "A"), (4, None), (5, "C|S")]
    df = spark.createDataFrame(data, "condition_occurrence_id bigint, condition_source_value string")
    df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(typ).alias(c)
                     for c, typ in t.columns])
    xwalk = spark.createDataFrame(
        [("S", "A", 11, "Condition", 100), ("S", "A", 12, "Condition", 101),
         ("S", "A", 13, "Observation", 102), ("S", "C", None, "condition", 103)],
        "src_vocab_code_system string, src_code string, source_concept_id int, "
        "target_domain_id string, target_concept_id int")
    out = map_table(df, t, {"code": xwalk})
    got = rows_of(out.select("condition_occurrence_id", "condition_concept_id",
                             "condition_source_concept_id"))
    assert got == [(1, 100, 11), (1, 101, 12)]


def test_visit_mapping_reads_system_first_and_nulls_unknown(spark):
    t = TABLES["visit_occurrence"]
    data = [(1, "S|A", 5), (2, "A|S", 5), (3, None, 5)]
    df = spark.createDataFrame(data, "visit_occurrence_id bigint, visit_source_value string, visit_concept_id int")
    df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(typ).alias(c)
                     for c, typ in t.columns])
    xwalk = spark.createDataFrame([("S", "A", "Visit", " 42 "), ("S", "A", "Visit", "NA")],
                                  "codeSystem string, src_cd string, target_domain_id string, "
                                  "target_concept_id string")
    got = rows_of(map_table(df, t, {"visit": xwalk}).select("visit_occurrence_id", "visit_concept_id"))
    assert got == sorted([(1, 42), (1, None), (2, None), (3, None)], key=repr)


def test_publish_filters_names_and_distincts(spark):
    t = TABLES["drug_exposure"]
    base = dict(drug_exposure_id=1, person_id=2, drug_concept_id=0, drug_type_concept_id=-1,
                drug_exposure_start_date=date(2020, 1, 1), drug_exposure_end_date=date(2020, 1, 2))
    recs = [dict(base, cfg_name="a"), dict(base, cfg_name="b"),
            dict(base, drug_exposure_end_date=None), dict(base, drug_concept_id=7)]
    df = spark.createDataFrame([tuple(r.get(c) for c in t.names) for r in recs], t.ddl())
    concept = spark.createDataFrame([(0, "No matching concept")], "concept_id int, concept_name string")
    out = publish_table(df, t, concept)
    assert out.columns == list(t.publish_columns)
    got = rows_of(out.select("drug_concept_id", "drug_concept_name", "drug_type_concept_name"))
    assert got == sorted([(0, "No matching concept", None), (7, None, None)], key=repr)


def test_publish_location_upper_cases_addresses(spark):
    t = TABLES["location"]
    recs = [(1, "a st", None, "oslo", None, "1", None, None, "x", 3, "f1"),
            (1, "A ST", None, "Oslo", None, "1", None, None, "y", 3, "f2")]
    out = publish_table(spark.createDataFrame(recs, t.ddl()), t)
    assert rows_of(out.select("address_1", "city")) == [("A ST", "OSLO")]


def test_discovered_pivot_finds_every_field(spark):
    from cdmspark.operators.eav import pivot_discovered

    rows = [("Location", "concat_key", "k1", "city", "Oslo"),
            ("Location", "concat_key", "k1", "extra_field", "None"),
            ("Location", "concat_key", "k2", "zip", "0150")]
    out = pivot_discovered(spark.createDataFrame(rows, EAV), "Location")
    assert sorted(out.columns) == ["city", "extra_field", "key_value", "zip"]
    assert rows_of(out.select("key_value", "city", "extra_field", "zip")) == [
        ("k1", "Oslo", None, None), ("k2", None, None, "0150")]


def test_strict_type_check_names_domain_mapping_and_column(spark):
    import pytest

    from cdmspark.operators.quality import assert_types, type_violations

    rows = [("Person", "concat_key", "k1", "year_of_birth", "19x0"),
            ("Person", "concat_key", "k1", "cfg_name", "Person_main"),
            ("Person", "concat_key", "k2", "year_of_birth", "None"),
            ("Person", "concat_key", "k2", "gender_source_value", "abc")]
    eav = spark.createDataFrame(rows, EAV)
    assert type_violations(eav).count() == 1
    with pytest.raises(ValueError, match="Person.*Person_main.*year_of_birth"):
        assert_types(eav)
    assert_types(eav.where("key_value = 'k2'"))


def test_running_total_does_not_depend_on_slices(spark):
    from cdmspark.operators.quality import running_total

    rows = [("A" if i % 3 else "B", None if i % 11 == 0 else f"f{i % 17:02d}", f"c{i % 4}", i % 5 + 1)
            for i in range(300)]
    df = spark.createDataFrame(rows, "domain string, filename string, config string, n bigint") \
        .groupBy("domain", "filename", "config").agg(F.sum("n").alias("n"))
    want = {}
    for domain in ("A", "B"):
        part = sorted((r for r in df.collect() if r["domain"] == domain),
                      key=lambda r: ((r["filename"] is not None, r["filename"] or ""), r["config"]))
        total = 0
        for r in part:
            total += r["n"]
            want[(domain, r["filename"], r["config"])] = total
    for buckets in (1, 3, 7):
        got = {(r["domain"], r["filename"], r["config"]): r["total"]
               for r in running_total(df, "domain", ["filename", "config"], "n", "total", buckets).collect()}
        assert got == want, buckets
