"""Plan shape: no Python UDFs, no cartesian products, pushed-down predicates."""

from seasonscope.plans import catalog, normalized


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian(spark, small_source):
    for df in (normalized.flatten_titles(spark, small_source), catalog.top_genres(spark, small_source),
               catalog.tag_cooccurrence(spark, small_source),
               catalog.top_title_words(spark, small_source)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_first_wins_uses_partial_group_limit(spark, small_source):
    text = plan_text(catalog.load_titles(spark, small_source))
    assert text.count("WindowGroupLimit") >= 2
