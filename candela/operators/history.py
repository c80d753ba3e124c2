"""What the indicators showed at past moments, as far as the feed was known then."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.current import valid_rows
from candela.operators.indicators import CONTEXT_ROWS

# The latest bar's indicators need this many of a ticker's latest bars.
REACH = CONTEXT_ROWS + 1
SIGNALS = "Ticker string, fetched_at timestamp, Date date, Close double, MA_5 double, MA_20 double, RSI double, Sharpe_Ratio double"


def latest_signals(closes: np.ndarray) -> list[np.ndarray]:
    """MA_5, MA_20, RSI and Sharpe_Ratio of the last bar in each row of ``REACH`` closes, as the metrics table defines them.

    NaN stands for a bar before the ticker's first one, and for an indicator without a value.
    """

    def finite(values: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(values), values, np.nan)

    def total(values: np.ndarray) -> np.ndarray:
        return sum(np.where(np.isnan(value), 0.0, value) for value in values.T[::-1])

    bars = (~np.isnan(closes)).sum(axis=1)
    with np.errstate(all="ignore"):
        averages = [total(closes[:, -n:]) / np.minimum(bars, n) for n in (5, 20)]
        change = np.diff(closes)
        gain, loss = (total(np.where(part > 0, part, 0.0)[:, -14:]) / np.minimum(bars, 14) for part in (change, -change))
        returns = finite(change / closes[:, :-1])
        # Updated value by value, the squares of equal returns add up to exactly 0.
        count, mean, squares = np.zeros((3, len(closes)))
        for value in returns.T[::-1]:
            known = ~np.isnan(value)
            count += known
            delta = np.where(known, value - mean, 0.0)
            step = np.where(known, delta / count, 0.0)
            mean += step
            squares += delta * (delta - step)
        sharpe = finite(total(returns) / count / np.sqrt(squares / (count - 1)))
        return [*averages, 100 - 100 / (1 + finite(gain / loss)), sharpe]


def _signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ticker and delivery, from versions sorted by ticker, delivery, date and close.

    Only a ticker's ``REACH`` latest known bars are held: an older one can't come back among them.
    """
    now, days, closes, shown, known, kinds = None, [], [], [], [], []

    def show() -> None:
        shown.append((*now, days[-1]))
        known.append([np.nan] * (REACH - len(closes)) + closes)

    def figures() -> pa.RecordBatch:
        latest = np.array(known)
        stored = (kinds[0], pa.int64(), pa.int32())
        keys = [pa.array(values, kind).cast(to) for values, kind, to in zip(zip(*shown), stored, kinds)]
        values = [pa.array(column, from_pandas=True) for column in (latest[:, -1], *latest_signals(latest))]
        shown.clear()
        known.clear()
        return pa.RecordBatch.from_arrays([*keys, *values], [column.split()[0] for column in SIGNALS.split(", ")])

    for batch in batches:
        kinds = [column.type for column in batch.columns[:3]]
        moments, dates = batch.column(1).cast(pa.int64()), batch.column(2).cast(pa.int32())
        columns = (batch.column(0), moments, dates, batch.column(3))
        for ticker, moment, day, close in zip(*(column.to_pylist() for column in columns)):
            if now != (ticker, moment):
                if now:
                    show()
                    if now[0] != ticker:
                        days, closes = [], []
                now = ticker, moment
            k = bisect_left(days, day)
            if k < len(days) and days[k] == day:
                closes[k] = close
            elif k or len(days) < REACH:
                days.insert(k, day)
                closes.insert(k, close)
                if len(days) > REACH:
                    del days[0], closes[0]
        if shown:
            yield figures()
    if now:
        show()
        yield figures()


def signal_history(feed: DataFrame) -> DataFrame:
    """Each ticker's latest bar and its indicators after each delivery, from rows landed by then alone.

    One row per ticker and distinct ``fetched_at`` of its valid rows. Later bars and revisions never change a row. The last row of
    a ticker equals its latest one of the metrics table. The versions are dealt out and sorted once, and read in order of landing.
    """
    versions = valid_rows(feed).select("Ticker", "fetched_at", "Date", "Close")
    return versions.repartition("Ticker").sortWithinPartitions(*versions.columns).mapInArrow(_signals, SIGNALS)
