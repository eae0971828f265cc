"""Physical-plan invariants: the jobs stay on the JVM, never pair rows blindly, and read
only the columns they use."""

from __future__ import annotations

import pytest

from courtline.plans import  relational

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["run_top_guaranteed", "run_clean_stats", "run_orphan_player_teams",
                                 "run_type_conformance", "run_namesake_players"])
def test_stage_table_jobs_have_no_python_or_blind_pairing(spark, root, job):
    plan = physical_plan(getattr(relational, job)(spark, root))
    for op in FORBIDDEN:
        assert op not in plan


def test_flagship_scan_reads_only_used_columns(spark, root):
    plan = physical_plan(relational.run_top_guaranteed(spark, root))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        for unused in ("fg_pct_season", "pts_per_g_career", "weight", "number"):
            assert unused not in line
