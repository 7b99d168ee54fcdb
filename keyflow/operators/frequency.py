"""Exact frequency, top-K and heavy-hitter operators.

All of them are hash aggregations with a map-side partial step, so a key that
holds a large share of the rows is collapsed to one row per task before the
shuffle. Top-K over the whole table is an ordered limit (each task keeps its
own K best, the final merge sees at most K rows per task); top-K per group is a
``row_number`` filter, which Catalyst turns into a group limit applied before
and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Number of rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _order(count_col: str, tie_cols: Sequence[str]) -> list[Column]:
    return [F.col(count_col).desc()] + [F.col(c).asc() for c in tie_cols]


def top_k(counts: DataFrame, k: int, count_col: str, tie_cols: Sequence[str],
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``count_col``; ties by ``tie_cols`` ascending.

    Strings order by their UTF-8 bytes. The rank is computed on the at most
    ``k`` rows that survive the ordered limit.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _order(count_col, tie_cols)
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(counts: DataFrame, groups: Sequence[str], k: int, count_col: str,
                    tie_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Per group, the ``k`` rows with the largest ``count_col``, ranked 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*groups).orderBy(*_order(count_col, tie_cols))
    return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def heavy_hitters(counts: DataFrame, count_col: str, phi: float, share_col: str = "share") -> DataFrame:
    """Rows whose count is at least ``phi`` of the total; adds their share.

    The total is a scalar subquery, evaluated once and inlined. The threshold
    is compared in integers (``count * den >= total * num`` for ``phi =
    num/den``), so counts exactly at the threshold are kept.
    """
    total = counts.select(F.sum(count_col)).scalar()
    keep = reaches_share(F.col(count_col), phi, total)
    return counts.withColumn(share_col, F.col(count_col) / total).filter(keep)


def reaches_share(count: Column, phi: float, total: Column) -> Column:
    """``count >= phi * total`` evaluated exactly in integers."""
    frac = Fraction(str(phi))
    return (count.cast("decimal(38,0)") * F.lit(frac.denominator)
            >= total.cast("decimal(38,0)") * F.lit(frac.numerator))
