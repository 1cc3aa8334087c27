"""The companies whose returns correlate most, by products of blocks of companies.

All sums that a correlation needs come from matrix products of two blocks of companies. Each pair of
blocks is one task; it keeps the best partners of each company it has seen and returns only those, so no table of all
pairs exists. The best are then computed again from their returns, so that equal
histories give equal correlations and ties are real ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import COMPANY

#: Companies in a block, on average. Every history goes to as many tasks as there are blocks.
BLOCK = 512
#: Companies of a block whose days are laid out as a matrix at a time.
TILE = 64
#: Correlations from sums may be off by this much.
ROUNDING = 1e-6
_RESULT = "COMPANY string, PARTNER string, CORRELATION double, DAYS long"


def correlation(one: np.ndarray, two: np.ndarray) -> float | None:
    """Pearson's correlation of two equally long series; None if either is constant."""
    if one.min() == one.max() or two.min() == two.max():
        return None
    one, two = one - one.mean(), two - two.mean()
    return float(np.clip((one * two).sum() / np.sqrt((one * one).sum() * (two * two).sum()), -1, 1))


def rough_correlations(days: list[np.ndarray], returns: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The common days and the correlation, by sums, of each company of ``left`` with each of ``right``; infinite where rounding may hide it."""
    chosen = np.concatenate([left, right])
    columns, places = np.unique(np.concatenate([days[i] for i in chosen]), return_inverse=True)
    rows = np.repeat(np.arange(len(chosen)), [len(days[i]) for i in chosen])
    values, known = np.zeros((2, len(chosen), len(columns)))
    known[rows, places] = 1
    values[rows, places] = np.concatenate([returns[i] - returns[i].mean() for i in chosen])
    (a, b), (has_a, has_b) = np.split(values, [len(left)]), np.split(known, [len(left)])
    n = has_a @ has_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ has_b.T, has_a @ b.T
        spread_a = (a * a) @ has_b.T - sum_a**2 / n
        spread_b = has_a @ (b * b).T - sum_b**2 / n
        rough = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    # Next to no spread leaves rounding error only: such pairs are always looked at again.
    whole_a, whole_b = (a * a).sum(1)[:, None], (b * b).sum(1)[None]
    unsure = ~np.isfinite(rough) | (spread_a <= ROUNDING * whole_a) | (spread_b <= ROUNDING * whole_b)
    return n, np.where(unsure, np.inf, rough)


def best_partners(names: list[str], days: list[np.ndarray], returns: list[np.ndarray], left: np.ndarray,
                  right: np.ndarray, partners: int, min_days: int) -> list[tuple]:
    """(company, partner, correlation, common days) of the best partners across two groups of companies, from both sides.

    ``left`` and ``right`` are the numbers of the companies in the groups; they may be the same group.
    """
    n, rough = np.empty((2, len(left), len(right)))
    for i in range(0, len(left), TILE):
        for j in range(0, len(right), TILE):
            tile = np.s_[i : i + TILE, j : j + TILE]
            n[tile], rough[tile] = rough_correlations(days, returns, left[i : i + TILE], right[j : j + TILE])
    rough[(n < min_days) | (left[:, None] == right[None])] = -np.inf

    exact: dict[tuple[int, int], tuple | None] = {}

    def looked_up(i: int, j: int) -> tuple | None:
        """(correlation, common days) of two companies, the same from both sides."""
        pair = (min(i, j), max(i, j))
        if pair not in exact:
            _, one, two = np.intersect1d(days[pair[0]], days[pair[1]], assume_unique=True, return_indices=True)
            found = correlation(returns[pair[0]][one], returns[pair[1]][two])
            exact[pair] = None if found is None else (found, len(one))
        return exact[pair]

    result = []
    for company, others, row in [*zip(left, [right] * len(left), rough), *([] if left is right else zip(right, [left] * len(right), rough.T))]:
        best: list[tuple] = []
        for k in np.argsort(-row, kind="stable"):
            if row[k] == -np.inf or (len(best) >= partners and row[k] < sorted(best, reverse=True)[partners - 1][0] - 2 * ROUNDING):
                break
            found = looked_up(company, others[k])
            if found:
                best.append((found[0], found[1], names[others[k]]))
        best.sort(key=lambda each: (-each[0], each[2]))
        result += [(names[company], name, value, common) for value, common, name in best[:partners]]
    return result


def most_correlated(returns: DataFrame, path: str, partners: int, min_days: int) -> DataFrame:
    """The ``partners`` companies whose returns correlate most with each company's: COMPANY, PARTNER, PLACE, CORRELATION, DAYS.

    ``returns`` holds COMPANY, DAY, PREVIOUS and RETURN. Only returns over the same stretch (DAY and PREVIOUS
    equal) are compared, and only pairs with ``min_days`` of them, neither constant. The
    histories are written to ``path``, one row per company. Ties go to the partner first by code points.
    """
    stretch = F.unix_date("DAY").cast("long") * (1 << 20) + F.datediff("DAY", "PREVIOUS")
    series = returns.groupBy(COMPANY).agg(F.array_sort(F.collect_list(F.struct(stretch.alias("day"), F.col("RETURN").alias("value")))).alias("all"))
    series.select(COMPANY, F.col("all.day").alias("days"), F.col("all.value").alias("returns")).write.parquet(path)
    stored = returns.sparkSession.read.parquet(path)
    blocks = max(1, -(-stored.count() // BLOCK))
    own = F.pmod(F.xxhash64(COMPANY), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = stored.withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(COMPANY, ignore_index=True)
        left, right = (np.flatnonzero(rows["own"] == block) for block in key)
        found = []
        if len(left) and len(right):
            right = left if key[0] == key[1] else right
            found = best_partners(rows[COMPANY].tolist(), rows["days"].tolist(), rows["returns"].tolist(), left, right, partners, min_days)
        return pd.DataFrame(found, columns=[COMPANY, "PARTNER", "CORRELATION", "DAYS"])

    found = dealt.groupBy("one", "two").applyInPandas(compare, _RESULT)
    place = F.row_number().over(Window.partitionBy(COMPANY).orderBy(F.desc("CORRELATION"), "PARTNER"))
    return found.withColumn("PLACE", place).where(F.col("PLACE") <= partners).select(COMPANY, "PARTNER", "PLACE", "CORRELATION", "DAYS")
