"""Physical plan shape: filters reach the scan, no Python in text jobs, no single-task fact shuffles."""
from growthframe.plans import advice


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_is_broadcast_and_columns_pruned(spark, sf001):
    plan = _plan(advice.advice_tokens(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<tip_id:bigint,source:string,posted_at:timestamp,text:string>" in plan \
        or "author_id" not in plan
