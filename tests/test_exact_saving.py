"""Saved reports and parsed fields keep every character."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdrlake.functions.names import file_time_columns
from cdrlake.operators.graph import connected_components, pagerank
from cdrlake.operators.sketches import lg_k_for
from cdrlake.sources.report_files import read_report, write_report


def test_keys_with_spaces_read_back_unchanged(spark, tmp_root):
    keys = ["SMS", "SMS ", " BTS-018"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n int")
    path = write_report(df, tmp_root, "spaces")
    assert sorted(r.key for r in read_report(spark, path, df.schema).collect()) == sorted(keys)


def test_parts_of_a_day_keep_its_date(spark):
    names = ["Telecom-ALL-20250301.csv", "Telecom-ALL-20250301-2.csv", "Telecom-ALL-20250301.csv\n"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for parts, second in ((True, "2025-03-01"), (False, "None")):
        dates = df.select(file_time_columns(F.col("name"), parts)["file_date"].alias("d")).collect()
        assert [str(r.d) for r in dates] == ["2025-03-01", second, "None"]


def test_a_bound_no_sketch_can_keep_is_refused():
    with pytest.raises(ValueError, match="count exactly"):
        lg_k_for(0.0001)


def test_unsettled_ranks_are_refused(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "a int, b int")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(pairs, "a", "b", max_iter=1)


def test_components_of_chains_hubs_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(999, i) for i in range(300, 340)] + [(300, 999)]
    pairs = spark.createDataFrame(chain + hub + [(7, 7)], "a int, b int")
    found = {r.vertex: r.component_id for r in connected_components(pairs, "a", "b").collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 300 for i in [*range(300, 340), 999]} | {7: 7}
    assert found == expected
