"""Cross-series analytics: return correlations, lead/lag, rolling windows, forecasts.

All series are handled in one job each. Rate figures are one row per calendar
month, twelve a year at any scale, so they are broadcast to the returns; fund pairs are limited to funds of one
universe, at most ten display positions, so pair rows grow linearly with
the number of funds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.functions.columns import HEADLINE_SERIES, month_index, month_start, pearson
from monthline.operators.correlation import ols_fit, pair_stats
from monthline.operators.rollups import monthly_sector_mean
from monthline.operators.timeseries import calendar_offset_delta, trailing_compound, value_months_before
from monthline.plans import inputs
from monthline.plans.dashboard import DEFAULT_SECTOR, fund_sectors
from monthline.plans.series_reports import statistics_values
from monthline.sources import landing


def _returns(spark, tables_dir) -> DataFrame:
    return inputs.prices(spark, tables_dir).select(
        "ticker", month_start("period_date").alias("ym"), "monthly_return")


def rate_changes(spark, tables_dir) -> DataFrame:
    """Headline rate per month with its change from exactly one month earlier."""
    rate = inputs.rate(spark, tables_dir).select(
        F.lit(HEADLINE_SERIES).alias("series_id"), month_start("period_date").alias("ym"),
        F.col("unemployment_rate").alias("value"))
    return calendar_offset_delta(rate, ["series_id"], "ym", "value", {1: "delta_1m"}).select(
        "ym", "value", "delta_1m")


def return_correlation_matrix(spark: SparkSession, tables_dir: str, min_pairs: int = 3) -> DataFrame:
    """Correlation of monthly returns for fund pairs of one universe and each fund with the index."""
    index_ticker = inputs.resolve_index_ticker(spark, tables_dir)
    funds = landing.funds(spark, tables_dir).select("ticker", "universe_id").distinct()
    a, b = funds.alias("a"), funds.alias("b")
    fund_pairs = (a.join(b, (F.col("a.universe_id") == F.col("b.universe_id"))
                         & (F.col("a.ticker") < F.col("b.ticker")))
                  .select(F.col("a.ticker").alias("ticker_a"), F.col("b.ticker").alias("ticker_b"))
                  .where(F.col("ticker_b") != F.lit(index_ticker)).distinct())
    index_pairs = (funds.where(F.col("ticker") != F.lit(index_ticker))
                   .select(F.col("ticker").alias("ticker_a"), F.lit(index_ticker).alias("ticker_b")).distinct())
    # Both sides of every pair read the same returns: build them once.
    r = inputs.materialize(spark, _returns(spark, tables_dir).where(F.col("monthly_return").isNotNull()))
    ra = r.select(F.col("ticker").alias("ticker_a"), "ym", F.col("monthly_return").alias("x"))
    rb = r.select(F.col("ticker").alias("ticker_b"), "ym", F.col("monthly_return").alias("y"))
    # Every fund meets the index in the same few hundred months: those are broadcast, not joined as hot keys.
    index = rb.where(F.col("ticker_b") == F.lit(index_ticker)).select("ym", "y")
    aligned = fund_pairs.join(ra, "ticker_a").join(rb, ["ticker_b", "ym"]).unionByName(
        index_pairs.join(ra, "ticker_a").join(F.broadcast(index), "ym"))
    stats = pair_stats(aligned, ["ticker_a", "ticker_b"], "x", "y", min_pairs)
    return (fund_pairs.unionByName(index_pairs).join(stats, ["ticker_a", "ticker_b"], "left")
            .select("ticker_a", "ticker_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr"))


def rate_change_correlation(spark: SparkSession, tables_dir: str, min_pairs: int = 3) -> DataFrame:
    """Per ticker: correlation of its monthly return with the rate's monthly change."""
    changes = rate_changes(spark, tables_dir).select("ym", "delta_1m")
    joined = _returns(spark, tables_dir).join(F.broadcast(changes), "ym", "left")
    return pair_stats(joined, ["ticker"], "monthly_return", "delta_1m", min_pairs)


def rolling_rate_correlation(spark: SparkSession, tables_dir: str, span: int = 36,
                             min_pairs: int = 12) -> DataFrame:
    """Per ticker and month: return vs rate level over the trailing ``span`` calendar months."""
    rate = inputs.rate(spark, tables_dir).select(month_start("period_date").alias("ym"),
                                                 F.col("unemployment_rate").alias("rate"))
    rows = (_returns(spark, tables_dir)
            .groupBy("ticker", "ym").agg(F.avg("monthly_return").alias("r"))
            .join(F.broadcast(rate), "ym", "left"))
    both = F.col("r").isNotNull() & F.col("rate").isNotNull()
    rows = rows.withColumn("_x", F.when(both, F.col("r"))).withColumn("_y", F.when(both, F.col("rate")))
    w = Window.partitionBy("ticker").orderBy(month_index("ym")).rangeBetween(-(span - 1), 0)
    # Each framed sum is computed once into a column; the correlation then reads them.
    framed = rows.select("ticker", "ym", F.regr_sxx("_y", "_x").over(w).alias("_sxx"),
                         F.regr_syy("_y", "_x").over(w).alias("_syy"), F.regr_sxy("_y", "_x").over(w).alias("_sxy"),
                         F.regr_count("_y", "_x").over(w).alias("_n"))
    sxx, syy, sxy, n = F.col("_sxx"), F.col("_syy"), F.col("_sxy"), F.col("_n")
    corr = F.when((n >= min_pairs) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
    return framed.select("ticker", "ym", n.cast("long").alias("n"), corr.alias("corr"))


# Lags of the lead/lag report, in months; positive means the return leads.
LAGS = list(range(-6, 7))


def lead_lag_correlation(spark: SparkSession, tables_dir: str, min_pairs: int = 3) -> DataFrame:
    """Per ticker and lag -6..6: return vs the rate's monthly change that many months later."""
    changes = rate_changes(spark, tables_dir).select(
        F.explode(F.array(*[F.lit(k) for k in LAGS])).alias("lag"), F.col("ym").alias("changed"), "delta_1m")
    # Beside each month, the changes that come up to six months before and after it.
    around = changes.groupBy(F.add_months("changed", -F.col("lag")).alias("ym")).agg(
        *[F.max(F.when(F.col("lag") == k, F.col("delta_1m"))).alias(f"delta_{k}") for k in LAGS])
    joined = _returns(spark, tables_dir).join(F.broadcast(around), "ym", "left")
    figures = [F.struct(F.lit(k).alias("lag"), F.regr_count(f"delta_{k}", "monthly_return").cast("long").alias("n"),
                        pearson("monthly_return", f"delta_{k}", min_pairs).alias("corr")) for k in LAGS]
    return joined.groupBy("ticker").agg(F.array(*figures).alias("figures")).select("ticker", F.inline("figures"))


def rate_regime_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: mean return in months when the unemployment rate rose, and in those when it fell."""
    joined = _returns(spark, tables_dir).join(F.broadcast(rate_changes(spark, tables_dir)), "ym", "left")
    rising, falling = (F.when(c, F.col("monthly_return")) for c in (F.col("delta_1m") > 0, F.col("delta_1m") < 0))
    return joined.groupBy("ticker").agg(
        F.count(rising).alias("n_rising"), F.avg(rising).alias("mean_rising"),
        F.count(falling).alias("n_falling"), F.avg(falling).alias("mean_falling"))


def fund_sector_yoy_alignment(spark: SparkSession, tables_dir: str,
                              default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Per fund and month: trailing 12-month compounded return beside sector YoY growth."""
    mapping = fund_sectors(landing.funds(spark, tables_dir), default_sector)
    returns = (inputs.prices(spark, tables_dir).where(F.col("monthly_return").isNotNull())
               .join(mapping, "ticker", "inner"))
    compounded = trailing_compound(returns, ["ticker"], "period_date", "monthly_return", 12, "r12").select(
        "ticker", "sector_name", month_start("period_date").alias("ym"), "r12")
    jobs = calendar_offset_delta(monthly_sector_mean(inputs.sectors(spark, tables_dir)), ["sector_name"], "ym",
                                 "employment_thousands", {12: "emp_yoy"}, kind="growth")
    return (compounded.join(jobs, ["sector_name", "ym"], "inner")
            .select("ticker", "ym", "sector_name", "r12", "emp_yoy"))


def rate_trend_forecast(spark: SparkSession, tables_dir: str, min_pairs: int = 3) -> DataFrame:
    """One-lag autoregression per statistics series and its next-month forecast."""
    # The fit and the latest value read the same series: parse the responses once.
    values = inputs.materialize(spark, statistics_values(spark, tables_dir))
    pairs = values.withColumn("x", value_months_before(["series_id"], "period_date", "value", 1))
    fit = ols_fit(pairs, ["series_id"], "x", "value", min_pairs)
    last = values.groupBy("series_id").agg(
        F.max("period_date").alias("last_month"),
        F.max_by("value", "period_date").alias("_last_value"))
    return (fit.join(last, "series_id")
            .select("series_id", "n_pairs", "intercept", "slope", "last_month",
                    F.add_months("last_month", 1).alias("forecast_month"),
                    (F.col("intercept") + F.col("slope") * F.col("_last_value")).alias("forecast")))


def forecast_backtest(spark: SparkSession, tables_dir: str, min_pairs: int = 3) -> DataFrame:
    """Error of the one-month forecast over each series' past, beside repeating the last value.

    Every month is forecast from a fit to the months before it only.
    """
    x = value_months_before(["series_id"], "period_date", "value", 1)
    pairs = statistics_values(spark, tables_dir).withColumn("x", x)
    past = Window.partitionBy("series_id").orderBy("period_date").rowsBetween(Window.unboundedPreceding, -1)
    fitted = pairs.select(
        "series_id", "value", "x", F.regr_count("value", "x").over(past).alias("n"),
        F.min("x").over(past).alias("least"), F.max("x").over(past).alias("most"),
        F.regr_intercept("value", "x").over(past).alias("intercept"), F.regr_slope("value", "x").over(past).alias("slope"))
    known = F.col("x").isNotNull() & (F.col("n") >= min_pairs) & (F.col("least") < F.col("most"))
    forecast = F.col("intercept") + F.col("slope") * F.col("x")
    return fitted.groupBy("series_id").agg(
        F.count_if(known).alias("n_forecasts"),
        F.avg(F.when(known, F.abs(forecast - F.col("value")))).alias("model_mae"),
        F.avg(F.when(known, F.abs(F.col("x") - F.col("value")))).alias("naive_mae"))


def monthly_return_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: months, mean, sample volatility and extreme monthly returns over the whole history."""
    r = inputs.prices(spark, tables_dir)
    return r.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("monthly_return").alias("n_returns"),
        F.avg("monthly_return").alias("mean_return"),
        F.stddev_samp("monthly_return").alias("volatility"),
        F.min("monthly_return").alias("worst_return"),
        F.max("monthly_return").alias("best_return"),
        F.min("period_date").alias("first_month"),
        F.max("period_date").alias("last_month"))


def approx_return_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every ticker's monthly returns."""
    r = inputs.prices(spark, tables_dir).where(F.col("monthly_return").isNotNull())
    q = F.percentile_approx("monthly_return", [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ticker", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))
