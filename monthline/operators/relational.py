"""Choosing one of several symbols by what the data holds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preferred_ticker(candidates: DataFrame, prices: DataFrame) -> str | None:
    """The lowest-ranked candidate symbol (``rank``, ``ticker``) with any price row; None when none has one."""
    present = prices.select("ticker").join(candidates.select("ticker").distinct(), "ticker", "left_semi").distinct()
    found = candidates.join(present, "ticker").orderBy("rank", "ticker").limit(1).collect()
    return found[0].ticker if found else None


def resolve_preferred_ticker(candidates: DataFrame, prices: DataFrame) -> str:
    """As ``preferred_ticker``, but fails when no candidate has a price row."""
    ticker = preferred_ticker(candidates, prices)
    if ticker is None:
        raise RuntimeError("no candidate symbol has price data")
    return ticker
