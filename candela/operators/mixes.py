"""The mix of a list's tickers with the highest Sharpe ratio."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = "list_name string, Ticker string, weight double, Sharpe_Ratio double"


def best_weights(returns: np.ndarray) -> np.ndarray:
    """Weights >= 0, summing to 1, with the highest mean over deviation; ``returns`` has a row per member.

    Up to their sum these minimise y'Cy / 2 - m'y over y >= 0, for covariances C and means m. The member that lowers this most joins,
    and those that the best mix of the joined ones would sell short leave, until no other member lowers it. At least one
    mean must be positive. Members are scaled to a deviation of 1; those without any deviation get no weight.
    """
    deviation = returns.std(axis=1, ddof=1)
    moving = np.flatnonzero(deviation > 1e-12)
    scaled = returns[moving] / deviation[moving, None]
    mean, cov = scaled.mean(axis=1), np.atleast_2d(np.cov(scaled))
    best, held = np.zeros(len(moving)), np.zeros(len(moving), bool)
    for _ in range(10 * len(moving)):
        slope = np.where(held, 0, mean - cov @ best)
        if slope.max() <= 1e-9 * np.abs(mean).max():
            break
        held[slope.argmax()] = True
        while held.any():
            target = np.zeros(len(moving))
            target[held] = np.linalg.lstsq(cov[np.ix_(held, held)], mean[held], rcond=None)[0]
            short = held & (target <= 0)
            if not short.any():
                best = target
                break
            # Go towards the target until the first member reaches zero.
            step = best[short] / np.maximum(best[short] - target[short], 1e-300)
            best = best + step.min() * (target - best)
            held[np.flatnonzero(short)[step.argmin()]] = False
            best[~held] = 0
    weights = np.zeros(len(returns))
    weights[moving] = best / deviation[moving]
    return weights / weights.sum() if weights.any() else weights


def best_mix(bars: DataFrame, lists: DataFrame, lo: str, hi: str) -> DataFrame:
    """Per list (``list_name``, ``Ticker``), the constant weights that had the highest Sharpe ratio from ``lo`` to ``hi``.

    Returns run from each day on which any ticker traded to the next, at each member's latest close so far. Members need a bar on the last
    of these days and one on or before the first, and closes that are neither zero nor infinite. A list needs more
    returns than members, and one member with a positive mean return; others have no rows.

    The days, about 250 a year, go to the driver. As lists with more members than days are left out before their closes
    are gathered, one list's matrix has at most as many rows as columns.
    """
    within = F.col("Date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    found = bars.where(within).select(F.unix_date("Date").alias("day")).distinct().collect()
    days = np.array(sorted(row.day for row in found), np.int64)
    if len(days) < 2:
        return bars.sparkSession.createDataFrame([], _MIX)
    first, last = int(days[0]), int(days[-1])
    members = lists.select("list_name", "Ticker").distinct()
    bar = F.struct(F.unix_date("Date").alias("day"), "Close")
    series = (
        bars.where(F.unix_date("Date") <= last)
        .join(members.select("Ticker").distinct(), "Ticker", "left_semi")
        .select("Ticker", bar.alias("bar"))
        .groupBy("Ticker")
        .agg(
            F.max(F.when(F.col("bar.day") <= first, F.col("bar"))).alias("start"),
            F.sort_array(F.collect_list(F.when(F.col("bar.day") > first, F.col("bar")))).alias("later"),
        )
        .where(F.col("start").isNotNull() & (F.try_element_at("later.day", F.lit(-1)) == last))
        .select("Ticker", F.concat(F.array("start"), "later").alias("bars"))
        .where(F.forall("bars", lambda b: (b["Close"] > 0) & (b["Close"] < float("inf"))))
    )
    small = members.join(series.select("Ticker"), "Ticker").groupBy("list_name").count().where(F.col("count") < len(days) - 1)
    held = members.join(small.select("list_name"), "list_name").join(series, "Ticker")
    held = held.select("list_name", "Ticker", F.col("bars.day").alias("days"), F.col("bars.Close").alias("closes"))

    def mix(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("Ticker")
        at = [np.searchsorted(d, days, "right") - 1 for d in own["days"]]
        # The first bar may be older than the first day.
        closes = np.stack([np.asarray(c, float)[np.maximum(k, 0)] for c, k in zip(own["closes"], at)])
        returns = closes[:, 1:] / closes[:, :-1] - 1
        out = own[["list_name", "Ticker"]].assign(weight=0.0, Sharpe_Ratio=0.0)
        if returns.mean(axis=1).max() <= 0:
            return out[:0]
        weights = best_weights(returns)
        mixed = weights @ returns
        return out.assign(weight=weights, Sharpe_Ratio=mixed.mean() / mixed.std(ddof=1))

    return held.groupBy("list_name").applyInPandas(mix, _MIX)
