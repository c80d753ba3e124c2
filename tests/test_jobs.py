"""Whole jobs on the smallest landed tables: layers, reruns and splits."""

import tempfile

import pytest

from candela.plans import feed_jobs, refresh
from frames import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rerun_of_the_refresh_leaves_identical_tables(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="refresh-")
    first = _rows(refresh.daily_refresh(spark, root, out=out))
    layers = refresh.Layers(out)
    staged = _rows(spark.read.parquet(layers.staged))
    second = _rows(refresh.daily_refresh(spark, root, out=out))
    assert first == second
    assert staged == _rows(spark.read.parquet(layers.staged))
    assert len(first) == len({(r[6], r[0]) for r in first})  # one row per (Ticker, Date)


def test_quarantine_and_kept_rows_add_up(spark):
    root = data_dir("odd")
    base = tempfile.mkdtemp(prefix="split-")
    rejected = feed_jobs.quarantine_bars(
        spark, root, kept_path=f"{base}/kept", quarantine_path=f"{base}/rejected"
    )
    kept = spark.read.parquet(f"{base}/kept")
    total = spark.read.parquet(f"{root}/bar_feed.parquet").count()
    assert kept.count() + rejected.count() == total
    assert {r[0] for r in rejected.select("reject_reason").distinct().collect()} <= {
        "date",
        "ticker",
        "price",
    }


@pytest.mark.parametrize("before", [True, False])
def test_a_rerun_after_a_stop_at_any_layer_gives_the_same_tables(spark, monkeypatch, before):
    root, layers = data_dir("sf0.001"), ["csv", "staged", "partitioned", "cleaned", "metrics"]
    want = _rows(refresh.daily_refresh(spark, root, out=tempfile.mkdtemp(prefix="refresh-")))
    out = tempfile.mkdtemp(prefix="refresh-")
    writers = {name: getattr(refresh, name) for name in ("write_csv", "write_parquet", "write_partitioned")}

    class Stopped(Exception):
        pass

    for stop in layers:

        def stopping(df, path, *args, write, **options):
            if path.endswith(stop) and before:
                raise Stopped
            write(df, path, *args, **options)
            if path.endswith(stop):
                raise Stopped

        for name, write in writers.items():
            monkeypatch.setattr(refresh, name, lambda *a, w=write, **b: stopping(*a, write=w, **b))
        with pytest.raises(Stopped):
            refresh.daily_refresh(spark, root, out=out)
        for name, write in writers.items():
            monkeypatch.setattr(refresh, name, write)
        if stop in ("csv", "metrics"):
            assert _rows(refresh.daily_refresh(spark, root, out=out)) == want
    for layer in layers[1:]:
        table = spark.read.parquet(f"{out}/{layer}")
        assert table.count() == table.select("Ticker", "Date").distinct().count() == len(want)
