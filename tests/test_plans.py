"""Physical-plan checks: the default pipeline stays in the JVM and filters reach the scan."""

from newsprism.plans import feed_jobs as FJ
from newsprism.plans import mention_jobs as M
from newsprism.plans import text_jobs as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_pipeline_has_no_python_nodes(spark, sf001):
    plan = _plan(T.window_table(T.mention_sentiment(spark, sf001)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_incremental_scan_pushes_id_filter(spark, sf001):
    plan = _plan(FJ.feed_incremental(spark, sf001))
    assert "PushedFilters: [IsNotNull(_id), GreaterThan(_id," in plan


def test_mention_scan_prunes_columns(spark, sf001):
    plan = _plan(M.late_arrivals(spark, sf001))
    assert "ReadSchema: struct<region:string,timestamp:timestamp,arrived_at:timestamp>" in plan
