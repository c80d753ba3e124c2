"""Pairwise correlation and linear trends of closing prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tickers in one block of the correlation matrix.
BLOCK = 256
_PAIRS = "Ticker_A string, Ticker_B string, N long, Correlation double"


def _aligned(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closes by ticker and day less the ticker's mean, where there is a bar, and where its close is infinite."""
    closes, traded, infinite = (np.zeros((len(series), len(days))) for _ in range(3))
    for k, (own, values) in enumerate(zip(series["days"], series["closes"])):
        at, values = np.searchsorted(days, own), np.asarray(values, float)
        good = np.isfinite(values)
        traded[k, at], infinite[k, at[~good]] = 1, 1
        closes[k, at[good]] = values[good] - (values[good].mean() if good.any() else 0)
    return closes, traded, infinite


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two series, NaN if one is constant."""
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(np.clip(x @ y / np.sqrt((x @ x) * (y @ y)), -1, 1))


def correlate_block(series: pd.DataFrame) -> pd.DataFrame:
    """One block of the matrix: each ticker of block ``left`` with each of block ``right``, in both orders.

    Sums over the days that two tickers share are products of whole matrices. Where a series hardly moves on the shared days, these sums
    cancel out, so such pairs are computed from their closes.
    """
    left = series[series["own"] == series["left"]]
    right = series[series["own"] == series["right"]]
    if not len(left) or not len(right):
        return pd.DataFrame(columns=["Ticker_A", "Ticker_B", "N", "Correlation"])
    days = np.unique(np.concatenate([np.asarray(d) for d in series["days"]]))
    (x, mx, ix), (y, my, iy) = _aligned(left, days), _aligned(right, days)
    n = mx @ my.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy, sxx, syy = x @ my.T, mx @ y.T, (x * x) @ my.T, mx @ (y * y).T
        vx, vy = sxx - sx * sx / n, syy - sy * sy / n
        r = np.clip((x @ y.T - sx * sy / n) / np.sqrt(vx * vy), -1, 1)
    shared = (n >= 2) & (ix @ my.T + mx @ iy.T == 0)
    r[~shared] = np.nan
    for i, j in np.argwhere(shared & ~((vx > 1e-6 * sxx) & (vy > 1e-6 * syy))):
        both = (mx[i] > 0) & (my[j] > 0)
        r[i, j] = _correlation(x[i, both], y[j, both])
    a = np.repeat(left["Ticker"].to_numpy(), len(right))
    b = np.tile(right["Ticker"].to_numpy(), len(left))
    out = pd.DataFrame({"Ticker_A": a, "Ticker_B": b, "N": n.reshape(-1).astype(np.int64), "Correlation": r.reshape(-1)})
    if series["left"].iloc[0] == series["right"].iloc[0]:
        return out
    return pd.concat([out, out.rename(columns={"Ticker_A": "Ticker_B", "Ticker_B": "Ticker_A"})[out.columns]])


def close_correlation(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Pearson correlation of Close levels for every ordered pair of a list's tickers that have bars.

    ``members`` has the list's distinct tickers. Each ticker's closes are packed into one row, tickers are dealt into blocks of about
    ``BLOCK``, and each pair of blocks is one task that multiplies matrices of aligned closes. So a ticker is
    sent once per block, and no row is ever made for a pair and a day. ``N`` counts the days on which both trade. The
    correlation is NULL when that is under 2, when either side is constant on these days or has an infinite close.
    """
    blocks = max(1, -(-members.count() // BLOCK))
    day = F.struct(F.unix_date("Date").alias("day"), "Close")
    own = F.pmod(F.xxhash64("Ticker"), F.lit(blocks)).cast("int")
    series = (
        bars.join(members.select("Ticker"), "Ticker", "left_semi")
        .groupBy("Ticker")
        .agg(F.sort_array(F.collect_list(day)).alias("bars"))
        .select("Ticker", own.alias("own"), F.col("bars.day").alias("days"), F.col("bars.Close").alias("closes"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")})
    )
    return series.groupBy("left", "right").applyInPandas(correlate_block, _PAIRS)


def _fit_columns(x: str, y: str) -> dict:
    return {
        "n": F.count(F.lit(1)),
        "_slope": F.regr_slope(F.col(y), F.col(x)),
        "_icept": F.regr_intercept(F.col(y), F.col(x)),
        "_r2": F.regr_r2(F.col(y), F.col(x)),
        "_ymin": F.min(y),
        "_ymax": F.max(y),
    }


def trend_fit(bars: DataFrame) -> DataFrame:
    """Least-squares line of Close on calendar days, per ticker, in one aggregate.

    The fit uses x = days since 1970-01-01; slope and R² do not depend on where
    x starts, and the intercept at the ticker's first date is moved there
    exactly (``a + b * x0``). That keeps the fit a single grouped aggregate
    with partial aggregation instead of a window followed by a second pass.
    """
    g = bars.withColumn("_x", F.unix_date("Date").cast("double")).groupBy("Ticker")
    fit = _fit_columns("_x", "Close")
    agg = g.agg(F.min("Date").alias("first_date"), *[v.alias(k) for k, v in fit.items()])
    x0 = F.unix_date("first_date").cast("double")
    return agg.select(
        "Ticker",
        "first_date",
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") >= 2, F.col("_slope")).alias("slope"),
        F.when(F.col("n") >= 2, F.col("_icept") + F.col("_slope") * x0).alias("intercept"),
        F.when((F.col("n") >= 2) & (F.col("_ymax") > F.col("_ymin")), F.col("_r2")).alias("r2"),
    )


def trend_line(bars: DataFrame) -> DataFrame:
    """Fitted trend value at each bar; NULL for a ticker with a single bar.

    The fit is a window aggregate over each ticker's whole partition, so the
    fitted values come out of the same shuffle and sort as the bars, with no
    join back.
    """
    whole = Window.partitionBy("Ticker")
    x = F.unix_date("Date").cast("double")
    with_x = bars.withColumn("_x", x)
    slope = F.regr_slope(F.col("Close"), F.col("_x")).over(whole)
    icept = F.regr_intercept(F.col("Close"), F.col("_x")).over(whole)
    n = F.count(F.lit(1)).over(whole)
    return with_x.select(
        "Ticker",
        "Date",
        "Close",
        F.when(n >= 2, icept + slope * F.col("_x")).alias("fitted"),
    )
