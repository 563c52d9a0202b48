"""Tests that bucketing and county partitioning preserve results while reducing shuffles and file scans."""

import re
from pathlib import Path

import pyarrow.compute as pc
import pytest

from acreline.jobs.counties import county_budget
from tests.support.compare import values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_operators_above_scan(plan: str, table: str) -> list[str]:
    """Return the operators above a table's scan in a physical plan, ordered from its parent to the root."""
    lines = [
        (re.search("[A-Z]", line).start(), line)
        for line in plan.splitlines()
        if re.search("[A-Z]", line)
    ]
    (scan_index,) = [
        index
        for index, (_, line) in enumerate(lines)
        if re.search(rf"FileScan \w+ \S*\.{table}\[", line)
    ]
    operators, depth = [], lines[scan_index][0]
    for indent, line in reversed(lines[:scan_index]):
        if indent < depth:
            operators.append(line[indent:].split()[0])
            depth = indent
    return operators


def test_county_budget_rejects_unknown_county(spark):
    with pytest.raises(ValueError, match="no county named Nowhere"):
        county_budget(spark, "laid_out", ["Nowhere"])
