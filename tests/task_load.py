"""Measure how much state a query's tasks held, using metrics from the executed plan."""

from pyspark.sql import DataFrame


def count_aggregation_groups(df: DataFrame, agg_name: str) -> int:
    """Run `df` and return the group count of its largest `agg_name` aggregation, summed over tasks.

    Adaptive query execution must be disabled, since it hides plan nodes inside query stages.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    group_counts = []
    while stack:
        node = stack.pop()
        children = node.children()
        stack.extend(map(children.apply, range(children.size())))
        if "Aggregate" in node.nodeName() and f"{agg_name}(" in str(
            node.aggregateExpressions()
        ):
            group_counts.append(node.longMetric("numOutputRows").value())
    return max(group_counts)
