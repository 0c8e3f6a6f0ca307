"""One wide monthly table per fund, for charts and models, and a regression over it."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.functions.columns import month_start
from monthline.operators.rollups import monthly_mean, monthly_sector_mean
from monthline.operators.timeseries import calendar_offset_delta, previous_growth
from monthline.plans.dashboard import DEFAULT_SECTOR, Monthly, fund_sectors
from monthline.session import run_dir
from monthline.sources import landing
from monthline.sources.tables import write_and_read


def fund_month_panel(spark: SparkSession, tables_dir: str, default_sector: str = DEFAULT_SECTOR,
                     out_dir: str | None = None) -> DataFrame:
    """Every fund's months beside the market, the unemployment rate and its sector's employment.

    A figure that a month lacks is NULL; the row stays. Fails when no index
    candidate has prices.
    """
    tables = Monthly(spark, tables_dir)
    months = tables.prices.select("ticker", month_start("period_date").alias("ym"), "adj_close", "monthly_return")
    index = months.where(F.col("ticker") == tables.index_ticker).select("ym", F.col("monthly_return").alias("index_return"))
    rate = calendar_offset_delta(monthly_mean(tables.rate).withColumn("series", F.lit(0)), ["series"], "ym",
                                 "unemployment_rate", {1: "rate_change"}).drop("series")
    jobs = previous_growth(monthly_sector_mean(tables.sectors), ["sector_name"], "ym", "employment_thousands",
                           "employment_growth")
    funds = landing.funds(spark, tables_dir)
    funds = funds.select("ticker", "universe_id").join(fund_sectors(funds, default_sector), "ticker")
    # Market figures are one row per calendar month.
    market = F.broadcast(index.join(rate, "ym", "full_outer"))
    panel = months.join(funds, "ticker").join(market, "ym", "left").join(jobs, ["sector_name", "ym"], "left").select(
        "ticker", "ym", "universe_id", "adj_close", "monthly_return", "index_return", "unemployment_rate",
        "rate_change", "sector_name", "employment_thousands", "employment_growth")
    return write_and_read(spark, panel, out_dir or run_dir(spark, "fund_month_panel"), ["ticker", "ym"])


#: Coefficient and panel column of each factor.
FACTORS = {"beta_index": "index_return", "beta_rate": "rate_change", "beta_jobs": "employment_growth"}
#: Factors count as dependent when the determinant of their correlations is below this.
DEPENDENT = 1e-10


def factor_regression(panel: DataFrame) -> DataFrame:
    """Least squares of each ticker's return on the three factors, over its months with all four figures.

    The coefficients and ``r2`` are NULL with fewer than five months or when a
    factor is constant or depends on the others; ``r2`` also for a constant
    return. One aggregate gives every sum that the solution needs.
    """
    y, factors = "monthly_return", [*FACTORS.values()]
    names = [y, *factors]
    sums = panel.dropna(subset=names).groupBy("ticker").agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in names],
        *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in names],
        *[F.regr_sxy(a, b).alias(f"{a}_{b}") for a, b in combinations_with_replacement(names, 2)])
    size = {c: F.sqrt(f"{c}_{c}") for c in factors}
    r = {}
    for a, b in combinations_with_replacement(factors, 2):
        r[a, b] = r[b, a] = F.try_divide(F.col(f"{a}_{b}"), size[a] * size[b])
    a, b, c = factors
    determinant = 1 + 2 * r[a, b] * r[b, c] * r[a, c] - r[a, b]**2 - r[b, c]**2 - r[a, c]**2
    solvable = (F.col("n") >= 5) & F.col(f"varies_{a}") & F.col(f"varies_{b}") & F.col(f"varies_{c}") & (determinant > DEPENDENT)
    # Cramer's rule on the correlations of the factors, brought back to their own units.
    pull = {f: F.try_divide(F.col(f"{y}_{f}"), size[f]) for f in factors}
    betas = {}
    for name, (i, j, k) in zip(FACTORS, ((a, b, c), (b, c, a), (c, a, b))):
        top = (pull[i] * (1 - r[j, k]**2) + pull[j] * (r[i, k] * r[j, k] - r[i, j]) + pull[k] * (r[i, j] * r[j, k] - r[i, k]))
        betas[name] = F.when(solvable, top / determinant / size[i])
    explained = sum(F.col(name) * F.col(f"{y}_{f}") for name, f in FACTORS.items())
    return sums.withColumns(betas).select(
        "ticker", "n", (F.col(f"mean_{y}") - sum(F.col(name) * F.col(f"mean_{f}") for name, f in FACTORS.items())).alias("intercept"),
        *FACTORS, F.when(F.col(f"varies_{y}"), explained / F.col(f"{y}_{y}")).alias("r2"))


def fund_factor_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each fund's return the market, the rate's change and its sector's job growth explain."""
    fitted = factor_regression(fund_month_panel(spark, tables_dir))
    return landing.funds(spark, tables_dir).select("ticker").join(fitted, "ticker", "left").withColumn("n", F.coalesce("n", F.lit(0)))
