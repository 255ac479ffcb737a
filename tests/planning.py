"""Helpers for inspecting physical plans."""

import re

from pyspark.sql import DataFrame


def find_scan_ancestors(df: DataFrame, location: str) -> list[list[str]]:
    """Return the ancestor operator names, nearest first, for each file scan of `location`."""

    def walk(node, ancestors):
        name = re.sub(r"Exec$", "", node.getClass().getSimpleName())
        if name == "AdaptiveSparkPlan":
            yield from walk(node.initialPlan(), ancestors)
        elif name == "FileSourceScan":
            if location in node.relation().location().rootPaths().toString():
                yield ancestors
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i), [name, *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan(), []))
