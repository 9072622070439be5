"""Plan shapes: core column work stays in the JVM and scans read only what they need."""

from pyspark.sql import functions as F

from folio.plans import feeds, publishing, staging

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python(spark, sf001):
    for df in (staging.reconcile_cards(spark, sf001), publishing.order_cards(spark, sf001),
               publishing.pad_codes(spark, sf001), publishing.document_paths(spark, sf001),
               publishing.render_documents(spark, sf001)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_are_pruned(spark, sf001):
    plan = _plan(feeds.conform_cards(spark, sf001))
    assert "collector_number" in plan and "oracle_text" not in plan and "all_parts" not in plan


def test_latest_state_combines_before_the_shuffle(spark, sf001):
    plan = _plan(feeds.latest_cards(spark, sf001, ["name"]))
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
    assert "Window" not in plan
