"""Plan shape: expression jobs stay in the JVM and every window is partitioned."""

import pytest

from quantpanel.plans import feeds, news, panel, valuation

JOBS = [valuation.run_valuation_ratios, valuation.run_valuation_backfill, panel.run_moving_averages,
        panel.run_multivariate_windows, panel.run_backtest_folds, panel.run_naive_backtest,
        panel.run_min_max_scale, feeds.run_ingest_price_feeds, feeds.run_upsert_price_bars,
        news.run_dedupe_headlines, news.run_news_request_grid]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_expression_jobs(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_windows_are_partitioned(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for line in text.splitlines():
        if line.strip().lstrip("+- :").startswith("Window ["):
            assert "SinglePartition" not in line


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = valuation.run_latest_ttm(spark, small_dir)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(frequency), EqualTo(frequency,q)" in text
    assert "ReadSchema: struct<code:string,account:string,frequency:string,period_end:date,value:double>" in text
