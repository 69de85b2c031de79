"""Detect physical plan operators that do not scale to large inputs."""

import re

_WINDOW_WITHOUT_PARTITIONS = (
    r"windowspecdefinition\((?:\w+#\w+ (?:ASC|DESC)|specifiedwindowframe)"
)


def find_unscalable_operators(plan):
    """Find Cartesian and nested loop joins, row-at-a-time Python UDFs and unpartitioned windows."""
    return re.findall(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{_WINDOW_WITHOUT_PARTITIONS}",
        plan,
    )
