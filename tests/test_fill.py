"""Forward fill as a parallel scan, checked against a plain sequential fill."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from candela.operators.fill import ffill_by_ticker, ffill_in_file_order

SCHEMA = "file_name string, line_no bigint, Date date, Close double, Ticker string"


def brute_fill(rows, key, order):
    """Sequential fill: sort, then carry the last non-NULL value per group."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    for g in groups.values():
        last = {}
        for r in sorted(g, key=order):
            filled = dict(r)
            for c in ("Close", "Date", "Ticker"):
                if r[c] is None:
                    filled[c] = last.get(c)
                else:
                    last[c] = r[c]
            out[(r["file_name"], r["line_no"])] = filled
    return out


def make_rows(seed, n):
    import datetime as dt

    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Made-up landed files across three fetch days.
        folder = f"landing/2024-0{rnd.randint(1, 3)}-0{rnd.randint(1, 2)}/"
        rows.append(
            {
                "file_name": folder + f"q_{rnd.randint(0, 4)}.csv",
                "line_no": i,
                "Date": None if rnd.random() < 0.2 else dt.date(2024, rnd.randint(1, 3), rnd.randint(1, 28)),
                "Close": None if rnd.random() < 0.4 else float(rnd.randint(1, 100)),
                "Ticker": None if rnd.random() < 0.2 else rnd.choice(["AAA", "BBB", "ccc"]),
            }
        )
    return rows


def _df(spark, rows):
    cols = ["file_name", "line_no", "Date", "Close", "Ticker"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMA)


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 60))
def test_file_order_fill_matches_sequential(spark, seed, n):
    rows = make_rows(seed, n)
    got = {
        (r.file_name, r.line_no): r.asDict()
        for r in ffill_in_file_order(_df(spark, rows), ["Date", "Close", "Ticker"]).collect()
    }
    want = brute_fill(rows, key=lambda r: 0, order=lambda r: (r["file_name"], r["line_no"]))
    assert got == want


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 60))
def test_ticker_fill_matches_sequential(spark, seed, n):
    import datetime as dt

    rows = make_rows(seed, n)
    got = {
        (r.file_name, r.line_no): r.asDict()
        for r in ffill_by_ticker(_df(spark, rows), ["Close"], order=["file_name", "line_no"]).collect()
    }

    def order(r):
        return (r["Date"] is not None, r["Date"] or dt.date.min, r["file_name"], r["line_no"])

    want = brute_fill(
        [dict(r) for r in rows], key=lambda r: r["Ticker"], order=order
    )
    # Only Close is filled by ticker; Date and Ticker stay as delivered.
    for k, r in want.items():
        orig = next(x for x in rows if (x["file_name"], x["line_no"]) == k)
        r["Date"], r["Ticker"] = orig["Date"], orig["Ticker"]
    assert got == want


def test_fill_is_idempotent(spark):
    rows = make_rows(7, 40)
    once = ffill_in_file_order(_df(spark, rows), ["Date", "Close", "Ticker"])
    twice = ffill_in_file_order(once, ["Date", "Close", "Ticker"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_file_order_fill_with_small_chunks_and_blocks(spark):
    rows = make_rows(23, 80)
    got = {
        (r.file_name, r.line_no): r.asDict()
        for r in ffill_in_file_order(
            _df(spark, rows), ["Date", "Close", "Ticker"], block_prefix=12, chunk_lines=3
        ).collect()
    }
    want = brute_fill(rows, key=lambda r: 0, order=lambda r: (r["file_name"], r["line_no"]))
    assert got == want


def test_tickers_of_many_rows_are_filled_in_segments(spark):
    rows = make_rows(7, 300)
    # One day of one ticker alone has more rows than a segment.
    rows += [{**r, "line_no": 1000 + i, "Ticker": "AAA", "Date": rows[0]["Date"]} for i, r in enumerate(rows[:80])]
    order = lambda r: (r["Date"] is not None, str(r["Date"]), r["file_name"], r["line_no"])
    want = brute_fill(rows, lambda r: r["Ticker"], order)
    for size in (20, 90, 1000):
        out = ffill_by_ticker(_df(spark, rows), ["Close"], ["file_name", "line_no"], segment_rows=size).collect()
        assert len(out) == len(rows)
        assert all(r.Close == want[r.file_name, r.line_no]["Close"] for r in out)
