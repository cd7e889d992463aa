"""Numeric encodings: bar prices, returns, return labels and fixed taxonomy one-hots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine sector names of the taxonomy, in one-hot slot order 0-8 (slot 9 is "other").
SECTOR_NAMES = (
    "Basic Materials", "Conglomerates", "Consumer Goods", "Financial", "Healthcare",
    "Industrial Goods", "Services", "Technology", "Utilities",
)

# The 31 category names of the taxonomy, in one-hot slot order 0-30 (slot 31 is "other").
CATEGORY_NAMES = (
    "Aerospace/Defense", "Automotive", "Banking", "Chemicals", "Computer Hardware",
    "Computer Software & Services", "Conglomerates", "Consumer Durables", "Consumer NonDurables",
    "Diversified Services", "Drugs", "Electronics", "Energy", "Financial Services", "Food & Beverage",
    "Health Services", "Insurance", "Internet", "Leisure", "Manufacturing", "Materials & Construction",
    "Media", "Metals & Mining", "Real Estate", "Retail", "Specialty Retail", "Telecommunications",
    "Tobacco", "Transportation", "Utilities", "Wholesale",
)

# Reaction horizons in minutes after publication.
HORIZONS = (7, 15, 30, 60)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def average_price(open_: Column | str, high: Column | str, low: Column | str, close: Column | str) -> Column:
    """Mean of open, high, low and close, summed in that order; null if any is null."""
    return (_col(open_) + _col(high) + _col(low) + _col(close)) / F.lit(4.0)


def relative_return(later: Column | str, base: Column | str) -> Column:
    """``(later - base) / base``; null when base is 0 or either price is null."""
    b = _col(base)
    r = F.try_divide(_col(later) - b, b)
    return F.when((b != 0) & ~F.isnan(r), r)


def label_return(r: Column | str, threshold: float = 0.01) -> Column:
    """3.0 when ``r >= t``, 2.0 when ``-t <= r < t``, else 1.0; null for null or NaN."""
    x = _col(r)
    t = F.lit(float(threshold))
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double"))
        .when(x >= t, F.lit(3.0))
        .when(x >= -t, F.lit(2.0))
        .otherwise(F.lit(1.0))
    )


def one_hot(value: Column | str, names: tuple[str, ...] | list[str]) -> Column:
    """Width ``len(names) + 1`` one-hot array: the slot of the exactly equal name, else the last.

    The slots are fixed by ``names`` and never depend on the data.
    """
    names_arr = F.array(*[F.lit(n) for n in names])
    pos = F.array_position(names_arr, _col(value))
    slot = F.when(pos > 0, pos - 1).otherwise(F.lit(len(names)))
    return F.transform(
        F.sequence(F.lit(0), F.lit(len(names))),
        lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def one_hot_sector(sector: Column | str) -> Column:
    """Width-10 sector one-hot over :data:`SECTOR_NAMES` plus an other slot."""
    return one_hot(sector, SECTOR_NAMES)


def one_hot_category(category: Column | str) -> Column:
    """Width-32 category one-hot over :data:`CATEGORY_NAMES` plus an other slot."""
    return one_hot(category, CATEGORY_NAMES)
