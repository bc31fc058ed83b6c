"""What an executed query moved, read from the metrics of its plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _nodes(plan) -> Iterator:
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
        return
    if kind.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
        return
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def shuffled_rows(df: DataFrame) -> list[int]:
    """Rows that each shuffle of a collected query wrote."""
    found = [n.metrics().get("shuffleRecordsWritten") for n in _nodes(df._jdf.queryExecution().executedPlan())]
    return [m.get().value() for m in found if m.isDefined()]
