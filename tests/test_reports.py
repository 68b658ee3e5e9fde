"""Reports with run-time columns or approximate results, and the streaming reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cdmspark.operators import quality
from cdmspark.plans import eav_reports, table_stages
from cdmspark.sources.store import run_store
from cdmspark.sources.tables import read_table

from .compare import assert_same, duck

EXACT_METRICS = """
SELECT CAST(count(DISTINCT CASE WHEN domain_name = 'Person' AND field_name = 'filename'
                               THEN field_value END) AS BIGINT) AS distinct_file_count,
       CAST(count(*) AS BIGINT) AS rows
FROM eav_store
"""


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_volume_metrics(spark, data_root, data_set):
    data_dir = os.path.join(data_root, data_set)
    out = eav_reports.eav_volume_metrics(spark, data_dir)
    assert out.columns == ["measured_at", "df_name", "distinct_file_count", "rows", "rows_per_file"]
    assert_same(out, duck(data_dir), EXACT_METRICS, ["distinct_file_count", "rows"])
    r = out.collect()[0]
    assert r["rows_per_file"] == pytest.approx(r["rows"] / r["distinct_file_count"])


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_approximate_metrics_within_five_percent(spark, data_root, data_set):
    data_dir = os.path.join(data_root, data_set)
    exact = duck(data_dir).execute(EXACT_METRICS).fetchall()[0]
    r = eav_reports.approx_eav_metrics(spark, data_dir).collect()[0]
    assert r["rows"] == exact[1]
    assert abs(r["distinct_file_count"] - exact[0]) <= 0.05 * exact[0]


def split_eav(spark, data_dir, parts):
    """The EAV store rewritten as several Parquet files, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-")
    eav = read_table(spark, data_dir, "eav_store").withColumn("_part", F.abs(F.hash("key_value")) % parts)
    for p in range(parts):
        eav.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}"))
    files = []
    for p in range(parts):
        sub = os.path.join(folder, f"part{p}")
        files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    stream_dir = os.path.join(folder, "stream")
    os.makedirs(stream_dir)
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(stream_dir, f"eav_store-{i}.parquet"))
    return stream_dir


def multi_file_stream(spark, stream_dir):
    schema = spark.read.parquet(stream_dir).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(stream_dir)


def test_publish_all_tables_counts_every_stage(spark, data_root):
    out = table_stages.publish_all_tables(spark, os.path.join(data_root, "sf0.001"))
    got = {(r["table_name"], r["stage"]): r["rows"] for r in out.collect()}
    assert len(got) == 44
    assert got[("person", "stage0")] >= got[("person", "stage1")]


EAV = "domain_name string, key_type string, key_value string, field_name string, field_value string"


def test_profile_counts_records_of_domains_with_many_fields(spark):
    rows = [("Person", "concat_key", f"k{k}", f"f{f}", str(k)) for k in range(5) for f in range(130) if f % (k + 1) == 0]
    rows += rows[:3] + [("Visit", "concat_key", "k0", "f0", "None"), ("Visit", "concat_key", None, "f1", "")]
    found = quality.field_profile(spark.createDataFrame(rows, EAV), run_store(spark, "profile-test"))
    keys = {}
    for domain, _, key, field, _ in rows:
        keys.setdefault((domain, field), set()).update({key} - {None})
    assert {(r["domain_name"], r["field_name"]): r["records"] for r in found.collect()} == {k: len(v) for k, v in keys.items()}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()  # rows are not multiplied


def test_collisions_count_only_fields_whose_values_differ(spark):
    rows = [("a", "x", "1"), ("a", "x", "1"), ("a", "y", None), ("a", "y", "None"), ("b", "x", None), ("b", "x", "null"),
            ("b", "x", "1"), ("c", "x", ""), ("c", "x", "None"), (None, "x", "1"), (None, "x", "2")]
    eav = spark.createDataFrame([("Person", "concat_key", *r) for r in rows], EAV)
    found = quality.key_collisions(eav, run_store(spark, "collisions-test"))
    assert {(r["key_value"], r["field_name"], r["distinct_values"]) for r in found.collect()} == {("b", "x", 3), ("c", "x", 2), (None, "x", 2)}
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()  # other rows are left out before the count
