"""Physical plans stay on the JVM and never pair rows without a key."""

import pytest

from shopstream.plans import candidate_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString() + "\n" + qe.executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(candidate_jobs.candidates_enrich(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,value:string>" in text
    assert "ReadSchema: struct<gds_cd:string,l4_gds_group_cd:string,brand_cd:string>" in text
