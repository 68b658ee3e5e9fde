"""Physical plans keep the core work in the JVM and push work toward the scan."""

import os

from cdmspark.operators.dedupe import dedupe_table
from cdmspark.operators.derived import measurement_ids
from cdmspark.operators.eav import build_table
from cdmspark.plans import eav_reports
from cdmspark.sources.tables import read_eav
from cdmspark.tables import TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage0_filters_reach_the_scan_and_prune_columns(spark, data_root):
    eav = read_eav(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(build_table(eav, TABLES["measurement"]))
    assert "PushedFilters: [IsNotNull(domain_name), EqualTo(domain_name,Measurement)]" in plan
    assert "key_type" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedupe_limits_groups_before_the_shuffle(spark, data_root):
    eav = read_eav(spark, os.path.join(data_root, "sf0.001"))
    t = TABLES["person"]
    plan = plan_text(dedupe_table(build_table(eav, t), t))
    assert plan.count("WindowGroupLimit") >= 2


def test_reports_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (eav_reports.eav_field_profile, eav_reports.resolve_source_concepts,
                eav_reports.eav_type_violations):
        plan = plan_text(job(spark, data_dir))
        assert not any(node in plan for node in PYTHON_NODES)


def sorts_digests(df):
    """Whether records are grouped by a digest, where long keys would fill a task's memory."""
    return "unhex(sha2(" in plan_text(df)


def test_stage0_sorts_digests_of_keys(spark, data_root):
    assert sorts_digests(build_table(read_eav(spark, os.path.join(data_root, "sf0.001")), TABLES["measurement"]))


def test_measurement_ids_sort_digests_of_keys(spark, data_root):
    assert sorts_digests(measurement_ids(read_eav(spark, os.path.join(data_root, "sf0.001"))))
