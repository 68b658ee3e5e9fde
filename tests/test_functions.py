"""Column functions on small rows built here, including odd ones."""

import hashlib
from datetime import date, datetime

from pyspark.sql import functions as F

from cdmspark.functions import casting, codes


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_integers_truncate_fractions_and_reject_the_rest(spark):
    values = ["7", "2.7", "-2.7", " 12 ", "+5", ".5", "3000000000", "1.0E7", "abc", "", None, "2."]
    df = one_col(spark, values).select("v", casting.convert(F.col("v"), "int").alias("i"))
    got = {r["v"]: r["i"] for r in df.collect()}
    assert got == {"7": 7, "2.7": 2, "-2.7": -2, " 12 ": 12, "+5": 5, ".5": 0, "3000000000": None,
                   "1.0E7": None, "abc": None, "": None, None: None, "2.": 2}


def test_bigint_is_exact(spark):
    df = one_col(spark, ["9007199254740993", "9223372036854775808", "-9223372036854775808"])
    got = [r[0] for r in df.select(casting.convert(F.col("v"), "bigint")).collect()]
    assert got == [9007199254740993, None, -9223372036854775808]


def test_fractions_accept_exponents_only_in_decimal_form(spark):
    df = one_col(spark, ["1.0E7", "39.62", "-4", ".5e-1", "NaN", "Infinity", "1e", "abc"])
    got = [r[0] for r in df.select(casting.convert(F.col("v"), "double")).collect()]
    assert got == [1.0e7, 39.62, -4.0, 0.05, None, None, None, None]


def test_dates_and_timestamps(spark):
    df = one_col(spark, ["2020-01-02 23:04:05-05:00", "2021-10-03T04:53:38", "20200102",
                         "2021-02-30", "2021-06-01", "2024-03-10 01:30:00+05:30"])
    rows = df.select(
        casting.convert(F.col("v"), "date").alias("d"),
        casting.convert(F.col("v"), "timestamp_ntz").alias("wall"),
        casting.convert(F.col("v"), "timestamp_ntz", offset_timestamps=True).alias("utc"),
    ).collect()
    assert rows[0]["d"] == date(2020, 1, 2)
    assert rows[0]["wall"] == datetime(2020, 1, 2, 23, 4, 5)
    assert rows[0]["utc"] == datetime(2020, 1, 3, 4, 4, 5)
    assert rows[1]["wall"] == datetime(2021, 10, 3, 4, 53, 38) == rows[1]["utc"]
    assert rows[2]["d"] is None and rows[2]["wall"] is None
    assert rows[3]["d"] is None
    assert rows[4]["wall"] == datetime(2021, 6, 1)
    assert rows[5]["utc"] == datetime(2024, 3, 9, 20, 0, 0)


def test_fits_type_is_stricter_than_conversion(spark):
    df = one_col(spark, ["2.7", "12", "2021-10-03", "2021-10-03 04:05", "2021-10-03 25:00"])
    rows = df.select(casting.fits_type(F.col("v"), "int").alias("i"),
                     casting.fits_type(F.col("v"), "timestamp_ntz").alias("t")).collect()
    assert [r["i"] for r in rows] == [False, True, False, False, False]
    assert [r["t"] for r in rows] == [False, False, False, True, False]


def test_split_packed_keeps_empty_parts_and_nulls_missing_ones(spark):
    df = one_col(spark, ["A|S", "A", "A|", "|S", "a|b|c", None])
    first, second = codes.split_packed("v")
    got = [(r[0], r[1]) for r in df.select(first, second).collect()]
    assert got == [("A", "S"), ("A", None), ("A", ""), ("", "S"), ("a", "b"), (None, None)]


def brute_hash(values):
    enc = "".join("N;" if v is None else f"{len(v)}:{v};" for v in values)
    return int(hashlib.sha256(enc.encode()).hexdigest()[:15], 16)


def test_hash_id_is_null_safe_and_matches_a_plain_digest(spark):
    rows = [("a", None), (None, "a"), ("a|b", "c"), ("a", "b|c"), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in df.select(codes.hash_id([F.col("x"), F.col("y")])).collect()]
    assert got == [brute_hash(r) for r in rows]
    assert len(set(got)) == len(got)
    assert all(0 <= g < 2 ** 60 for g in got)


def test_completeness_counts_populated_fields(spark):
    df = spark.createDataFrame([(1, None, "", -1), (0, 5, "x", 2)], "a int, b int, s string, c int")
    score = codes.completeness([("a", "int"), ("b", "int"), ("s", "string"), ("c", "int")])
    assert [r[0] for r in df.select(score).collect()] == [-1, -4]


def test_text_after_a_date_is_a_failure_and_short_offsets_count(spark):
    row = spark.sql("select '2020-01-023' a, '2020-01-02 abc' b, '2020-01-02T10:00:00-05' c").select(
        casting.to_date("a"), casting.to_wall_clock("b"), casting.to_utc_instant("c").cast("string")).first()
    assert tuple(row) == (None, None, "2020-01-02 15:00:00")
