"""How the search for equal texts is laid out in tasks."""

from folio.llm import exact_duplicates


def test_a_task_needs_one_python_worker(spark, monkeypatch):
    """Python steps that follow each other without a shuffle would each hold a worker of their own."""
    plans = []

    def settle(df, job, real=exact_duplicates.settle):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, job)

    monkeypatch.setattr(exact_duplicates, "settle", settle)
    docs = spark.createDataFrame([(1, "one"), (2, "one"), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in exact_duplicates.drop_exact_duplicates(docs).collect()) == [2, 3]
    assert plans
    for plan in plans:
        assert all(stage.count("MapInArrow") <= 1 for stage in plan.split("Exchange"))
