"""The physical plans are the ones intended: pruned scans, partial
aggregation, no Python evaluation, broadcast totals, group limits."""

from post_analytics.operators import cells
from post_analytics.operators import words as word_ops
from post_analytics.operators.posts import normalize_statuses
from post_analytics.sources.tables import read_statuses

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _posts(spark, data_root):
    return normalize_statuses(read_statuses(spark, f"{data_root}/sf0.001"))


def test_heatmap_plan(spark, data_root):
    plan = _plan(cells.heatmap(_posts(spark, data_root), 3))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Join" not in plan and "Subquery" in plan
    # The totals subquery reuses the cell-count shuffle: posts are scanned once.
    assert "ReusedExchange" in plan
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("text" not in s.split("ReadSchema")[1] for s in scans)


def test_word_counts_aggregate_before_the_shuffle(spark, data_root):
    df = word_ops.word_counts(read_statuses(spark, f"{data_root}/sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_words_per_cell_limits_groups_before_shuffle(spark, data_root):
    df = word_ops.top_words_per_cell(_posts(spark, data_root), 3, 5)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
