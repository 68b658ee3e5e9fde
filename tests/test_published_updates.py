"""Updating the published tables after new deliveries."""

import os
import tempfile
from cdmspark.plans.published_updates import row_changes


def test_row_changes_compare_whole_rows(spark):
    shape = "a int, b string"
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (None, None)], shape)
    after = spark.createDataFrame([(1, None), (2, "y"), (3, "x"), (None, None)], shape)
    assert row_changes(before, after).collect() == [(4, 2, 2, 4)]
    assert row_changes(before.limit(0), after).collect() == [(0, 4, 0, 4)]
    assert row_changes(before.limit(0), after.limit(0)).collect() == [(0, 0, 0, 0)]
