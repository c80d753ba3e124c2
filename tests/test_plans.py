"""Physical plans: pushdown, pruning, shuffles and the absence of Python UDFs."""

import contextlib
import io
import re

import pytest

from candela.operators import indicators as ind
from candela.plans import feed_jobs, report_jobs
from candela.plans.common import REPORT_FROM, REPORT_TO, bars
from frames import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_indicators_take_two_shuffles_and_no_python(spark, root):
    plan = plan_of(ind.financial_metrics(bars(spark, root)))
    # One shuffle for the version choice by (Ticker, Date), one by Ticker for all windows.
    assert len(re.findall(r"\bExchange\b", plan.split("\n\n")[0])) == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_validation_reaches_the_scan(spark, root):
    plan = plan_of(feed_jobs.validate_bars(spark, root))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for column in ("Date", "Ticker", "Open", "Close"):
        assert f"IsNotNull({column})" in pushed


def test_single_ticker_slice_filters_in_the_scan(spark, root):
    plan = plan_of(report_jobs.slice_bars(spark, root, REPORT_FROM, REPORT_TO, ticker="ZQIX"))
    assert "EqualTo(Ticker,ZQIX)" in plan


def test_projection_prunes_columns(spark, root):
    plan = plan_of(report_jobs.volume_series(spark, root, REPORT_FROM, REPORT_TO))
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "fetched_at" in schema  # the version choice orders by delivery time
    assert "batch_id" not in schema  # ... but the bar set does not carry the delivery


def test_profile_is_one_aggregate_pass(spark, root):
    plan = plan_of(feed_jobs.table_profile(spark, root))
    assert len(re.findall(r"\bExchange\b", plan.split("\n\n")[0])) == 1


def test_profile_prints_timestamps_in_utc_whatever_the_session_zone(spark, root):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = {r.column_name: r for r in feed_jobs.table_profile(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = {r.column_name: r for r in feed_jobs.table_profile(spark, root).collect()}
    assert row["fetched_at"].max_text == utc["fetched_at"].max_text
    assert row["Date"].min_text == utc["Date"].min_text


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.ticker_report,
        report_jobs.slice_bars,
        report_jobs.indicator_series,
        report_jobs.volume_series,
        report_jobs.top_gainers,
        report_jobs.top_losers,
        report_jobs.top_volume_days,
        report_jobs.trend_fit,
        report_jobs.trend_line,
    ],
)
def test_reports_leave_out_no_bars_unasked(spark, root, job):
    with pytest.raises(TypeError, match="'lo' and 'hi'"):
        job(spark, root)


@pytest.mark.parametrize(
    "job", [feed_jobs.bars_as_known_at, report_jobs.select_universe]
)
def test_jobs_bounded_by_one_day_need_it(spark, root, job):
    with pytest.raises(TypeError, match="missing . required"):
        job(spark, root)
