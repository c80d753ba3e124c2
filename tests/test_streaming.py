"""Streaming jobs: files landing in two runs give the same tables as one batch."""

import datetime as dt
import random
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from builders import feed_df, ts
from candela.operators.current import current_bars
from candela.operators.indicators import financial_metrics
from candela.streaming.bar_upsert import stream_bar_upsert
from candela.streaming.snapshot import stream_ticker_snapshot, ticker_snapshot


def made_up_feed(seed=5):
    """Made-up deliveries: daily bars, late arrivals, revisions and bad rows."""
    rnd = random.Random(seed)
    rows = []
    start = dt.date(2024, 1, 1)
    for batch in range(1, 13):
        landed = start + dt.timedelta(days=batch)
        fetched = ts(f"{landed.isoformat()} 21:00:00")
        for t in ("AAA", "BBB"):
            day = landed - dt.timedelta(days=rnd.choice([0, 0, 0, 3, 8]))
            close = float(rnd.randint(10, 20))
            vol = None if rnd.random() < 0.25 else rnd.randint(1, 9)
            rows.append((day, close, close + 1, close - 1, close, vol, t, batch, fetched))
        rows.append((landed, -1.0, 1.0, 1.0, 1.0, 1, "AAA", batch, fetched))
        rows.append((landed, 1.0, 1.0, 1.0, 1.0, 1, "bad", batch, fetched))
    return rows


def _land(spark, rows, folder):
    feed_df(spark, rows).repartition(2).write.mode("append").parquet(folder)


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def feed_rows():
    return made_up_feed()


def _two_runs(spark, job, rows):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    _land(spark, [r for r in rows if r[7] <= 6], landing)
    job(spark, landing, work, files_per_trigger=1, buckets=2)
    _land(spark, [r for r in rows if r[7] > 6], landing)
    return job(spark, landing, work, files_per_trigger=1, buckets=2)


def test_bar_upsert_resumes_without_loss_or_repeat(spark, feed_rows):
    out = _two_runs(spark, stream_bar_upsert, feed_rows)
    want = current_bars(feed_df(spark, feed_rows))
    cols = want.columns
    assert _sorted(out, cols) == _sorted(want, cols)


def test_snapshot_reflects_revisions(spark, feed_rows):
    out = _two_runs(spark, stream_ticker_snapshot, feed_rows)
    want = ticker_snapshot(current_bars(feed_df(spark, feed_rows)))
    assert _sorted(out, want.columns) == _sorted(want, want.columns)


def _by_key(df):
    return sorted((r.Ticker, str(r.Date), r.Close) for r in df.collect())


def test_no_delivery_is_lost(spark, feed_rows):
    """An old file landing late, a new checkpoint over a kept store, and two jobs in one folder."""
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    want = _by_key(current_bars(feed_df(spark, feed_rows)))
    half = len(feed_rows) // 2
    _land(spark, feed_rows[:half], landing)
    first = {name for name in os.listdir(landing) if name.endswith(".parquet")}
    _land(spark, feed_rows[half:], landing)
    for name in set(os.listdir(landing)) - first:
        if name.endswith(".parquet"):
            month_ago = time.time() - 30 * 86400
            os.utime(os.path.join(landing, name), (month_ago, month_ago))
    assert _by_key(stream_bar_upsert(spark, landing, work)) == want
    assert stream_ticker_snapshot(spark, landing, work).count() == len({k for k, *_ in want})

    more = tempfile.mkdtemp(prefix="landing-")
    added = (dt.date(2024, 6, 3), 5.0, 5.0, 5.0, 5.0, 1, "NEW", 9999, ts("2024-06-03 21:00:00"))
    _land(spark, [added], more)
    os.rename(f"{work}/bar-upsert/checkpoint", f"{work}/bar-upsert/old-checkpoint")
    assert _by_key(stream_bar_upsert(spark, more, work)) == sorted([*want, ("NEW", "2024-06-03", 5.0)])
