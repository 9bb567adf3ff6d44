"""Physical plans of the read-only jobs: no pairs of all rows, no window over one partition."""

from __future__ import annotations

import re

import pytest

from vaultline import jobs
from vaultline.operators.chunks import assign_to_ranges

#: Jobs that write or run a stream when called; their plans are checked through their parts.
WRITING = {
    "write_deposits", "write_withdrawals", "write_transfers", "record_coverage", "save_checkpoints",
    "compact_checkpoints", "migrate_coverage", "index_range", "index_from_node", "backfill_vaults", "fill_gaps",
    "smart_backfill", "backfill_until_converged", "stream_ingest", "stream_hourly_activity",
}

READ_ONLY = sorted(
    name for name, f in vars(jobs).items()
    if callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
    and name not in WRITING
)

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(df) -> list:
    """Every operator of the physical plan (the adaptive plan's initial plan is walked)."""
    out, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.initialPlan())
            continue
        out.append(node)
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return out


def _global_windows(df) -> int:
    return sum(
        1 for n in _nodes(df)
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    )


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_product_or_global_window(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    kinds = {n.getClass().getSimpleName() for n in _nodes(df)}
    assert not kinds & {"CartesianProductExec", "BroadcastNestedLoopJoinExec"}, kinds
    assert _global_windows(df) == 0


def test_block_range_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.scan_logs(spark, str(data_dir / "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(block_number,0\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(block_number,", plan)


def test_the_plan_walk_finds_a_global_window_and_a_cross_join(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _global_windows(df) == 1
    kinds = {n.getClass().getSimpleName() for n in _nodes(spark.range(3).crossJoin(spark.range(4)))}
    assert kinds & {"CartesianProductExec", "BroadcastNestedLoopJoinExec"}


def _rows_out(df, operator: str, text: str = "") -> list[int]:
    """Rows put out by each executed ``operator`` with that text (after the query ran; reused stages count once)."""
    out, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
            continue
        if kind.endswith("QueryStageExec"):
            todo.append(node.plan())
            continue
        if kind == operator and text in node.toString():
            out.append(node.metrics().get("numOutputRows").get().value())
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return out


def _scan_rows(df, table: str) -> list[int]:
    return _rows_out(df, "FileSourceScanExec", f"/{table}.parquet")


def test_ranges_over_a_whole_chain_are_listed_a_few_times_each(spark):
    ranges = spark.range(50).selectExpr("string(id) AS address", "0L AS start_block", "20600000L AS end_block")
    events = spark.range(0, 20_600_000, 10_007).selectExpr("string(id % 60) AS address", "id AS block_number")
    placed = assign_to_ranges(events, ranges)
    assert len(placed.collect()) == events.where("address < 50").count()
    listed = _rows_out(placed, "GenerateExec")
    assert listed and sum(listed) <= 50 * 17


@pytest.mark.parametrize("name", READ_ONLY)
def test_raw_logs_are_read_at_most_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    df.collect()
    assert len(_scan_rows(df, "raw_logs")) <= 1
