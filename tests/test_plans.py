"""Physical plans of the relational jobs: no all-pairs joins, no single-task stages, no stray bodies."""

from __future__ import annotations

import re

import pytest

from reelgrid.plans import manifest as PM


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str, table: str) -> list[str]:
    """Output column lists of the plan's scans of ``table``."""
    return [m.group(1) for line in plan.splitlines() if f"{table}.parquet" in line
            for m in [re.search(r"FileScan parquet \[([^\]]*)\]", line)] if m]


def test_plan_checks_can_fire(spark, sf001):
    from reelgrid.sources.tables import read_table

    blobs = read_table(spark, sf001, "media_blobs")
    assert "SinglePartition" in plan_of(blobs.groupBy().count())
    assert any("content#" in cols for cols in scanned_columns(plan_of(blobs.select("content")), "media_blobs"))


def test_filters_and_columns_reach_the_manifest_scan(spark, sf001):
    plan = plan_of(PM.asset_ids(spark, sf001))
    assert scanned_columns(plan, "creatives") and all(
        cols.startswith("Url#") and "," not in cols for cols in scanned_columns(plan, "creatives"))
    assert "PushedFilters: [IsNotNull(Url)]" in plan


def _partitions_used(df) -> int:
    """Number of non-empty partitions the result is computed in."""
    return sum(1 for n in df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n)
