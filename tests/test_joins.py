"""Which side of a join may be broadcast."""

from __future__ import annotations

from orderlens.operators.joins import broadcast_if_small, keys_not_in


def test_only_counted_tables_are_broadcast(spark):
    """Spark takes ten rows for small and would broadcast them; the count against the limit has the last word."""
    rows = spark.range(10)
    for joined in (rows.join(broadcast_if_small(rows, 5), "id"), keys_not_in(rows, rows, "id", 5)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "BroadcastHashJoin" in rows.join(broadcast_if_small(rows, 10), "id")._jdf.queryExecution().executedPlan().toString()
