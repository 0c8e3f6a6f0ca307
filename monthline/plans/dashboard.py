"""The dashboard's figures for every series at once.

Each report takes the three monthly tables and the analysis window. Unless
given, the tables are built from the landed rows, each once, and the window is
the months that all three share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.functions.columns import month_start, pearson, rounded_text
from monthline.operators.rollups import (TABLE_NAMES, common_overlap, month_bounds, monthly_mean,
                                         monthly_price_rollup, monthly_sector_mean)
from monthline.operators.timeseries import (calendar_offset_delta, filter_window, previous_growth,
                                            rebase_to_first, whole_month_bounds)
from monthline.operators.prices import usable_quotes
from monthline.plans import inputs, storage
from monthline.sources import landing

# A window no date falls in: from the last representable day to the first.
EMPTY_WINDOW = (dt.date(9999, 12, 31), dt.date(1000, 1, 1))

# Sector used for a fund whose sector name is not given.
DEFAULT_SECTOR = "Factory Output"


# ---------------------------------------------------------------- operators

def table_month_bounds_of(prices: DataFrame, rate: DataFrame, sectors: DataFrame) -> DataFrame:
    return (month_bounds(prices, TABLE_NAMES[0])
            .unionByName(month_bounds(rate, TABLE_NAMES[1]))
            .unionByName(month_bounds(sectors, TABLE_NAMES[2])))


def default_window_of(prices: DataFrame, rate: DataFrame, sectors: DataFrame) -> DataFrame:
    return common_overlap(table_month_bounds_of(prices, rate, sectors))


def rate_kpi_of(rate: DataFrame, start, end) -> DataFrame:
    """Latest month's rate with exact one- and twelve-month changes in points."""
    monthly = monthly_mean(rate, start, end).withColumn("_series", F.lit(0))
    deltas = calendar_offset_delta(monthly, ["_series"], "ym", "unemployment_rate",
                                   {1: "mom_pp", 12: "yoy_pp"})
    return (deltas.orderBy(F.col("ym").desc()).limit(1)
            .select("ym", F.col("unemployment_rate").alias("latest"), "mom_pp", "yoy_pp"))


def momentum_of(prices: DataFrame, start, end) -> DataFrame:
    """r1, r3 and r12 over each ticker's latest non-null monthly returns in the window."""
    monthly = (filter_window(prices, start, end)
               .groupBy("ticker", month_start("period_date").alias("ym"))
               .agg(F.avg("monthly_return").alias("r")))
    w = Window.partitionBy("ticker").orderBy(F.col("r").isNull(), F.col("ym").desc())
    ranked = monthly.withColumn("_k", F.when(F.col("r").isNotNull(), F.row_number().over(w)))

    def compound(n):
        inside = F.col("_k") <= n
        prod = F.product(F.when(inside, F.lit(1.0) + F.col("r")))
        return F.when(F.count_if(inside) >= n, prod - F.lit(1.0))

    return ranked.groupBy("ticker").agg(
        F.max(F.when(F.col("_k") == 1, F.col("r"))).alias("r1"),
        compound(3).alias("r3"), compound(12).alias("r12"))


def fund_sectors(funds: DataFrame, default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    """ticker -> sector_name, with the default for a missing name."""
    return funds.select("ticker", F.coalesce("sector_name", F.lit(default_sector)).alias("sector_name"))


def sector_jobs_correlation_of(prices: DataFrame, sectors: DataFrame, funds: DataFrame, start, end,
                               default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    mapping = fund_sectors(funds, default_sector)
    fund_returns = monthly_price_rollup(prices, start, end).select("ticker", "ym", "monthly_return").join(mapping, "ticker")
    growth = previous_growth(monthly_sector_mean(sectors, start, end), ["sector_name"], "ym",
                             "employment_thousands", "emp_pct_change")
    pairs = fund_returns.join(growth, ["sector_name", "ym"], "inner")
    stats = pairs.groupBy("ticker").agg(
        F.regr_count("emp_pct_change", "monthly_return").alias("n"),
        pearson("monthly_return", "emp_pct_change", 3).alias("corr"))
    return (mapping.join(stats, "ticker", "left")
            .select("ticker", "sector_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr"))


def rate_vs_index_of(prices: DataFrame, rate: DataFrame, index_ticker: str, start, end) -> DataFrame:
    index = (monthly_price_rollup(prices, start, end, [index_ticker])
             .select("ticker", "ym", "adj_close"))
    indexed = rebase_to_first(index, ["ticker"], "ym", "adj_close", "spx_indexed")
    return (monthly_mean(rate, start, end)
            .join(indexed.select("ym", "spx_indexed"), "ym", "inner")
            .select("ym", "unemployment_rate", "spx_indexed"))


def sector_vs_ticker_of(prices: DataFrame, sectors: DataFrame, funds: DataFrame, start, end,
                        default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    mapping = fund_sectors(funds, default_sector)
    closes = monthly_price_rollup(prices, start, end).select("ticker", "ym", "adj_close").join(mapping, "ticker")
    indexed = rebase_to_first(closes, ["ticker"], "ym", "adj_close", "etf_indexed")
    jobs = monthly_sector_mean(sectors, start, end)
    return (indexed.join(jobs, ["sector_name", "ym"], "inner")
            .select("ticker", "ym", "sector_name", "employment_thousands", "etf_indexed"))


def correlation_snapshot_of(prices: DataFrame, rate: DataFrame, index_ticker: str, start, end) -> DataFrame:
    """Per non-index ticker: index and fund return vs the rate level, shared months.

    The rate (mean per month over the whole table) and the index returns are
    one row per month; they are joined to every fund row with a left join so
    a ticker without shared months still gets its row, and one aggregate per
    ticker computes both correlations.
    """
    rate_m = monthly_mean(rate)
    priced = prices.withColumn("ym", month_start("period_date"))
    index = (priced.where(F.col("ticker") == F.lit(index_ticker))
             .select("ym", F.col("monthly_return").alias("spx_return"), F.lit(True).alias("_has_index")))
    # A month counts by its first day, so one that the window starts inside is left out.
    shared = filter_window(index.join(rate_m, "ym", "inner"), start, end, "ym")
    funds_rows = priced.where(F.col("ticker") != F.lit(index_ticker)).select(
        "ticker", "ym", F.col("monthly_return").alias("etf_return"))
    joined = funds_rows.join(shared, "ym", "left")
    return joined.groupBy("ticker").agg(
        pearson("spx_return", "unemployment_rate", 2).alias("corr_spx_unemp"),
        pearson("etf_return", "unemployment_rate", 2).alias("corr_etf_unemp"))


def nonempty_of(prices: DataFrame, rate: DataFrame, sectors: DataFrame, start, end) -> DataFrame:
    parts = [("unemployment", rate), ("equities", prices), ("sector employment", sectors)]
    out = None
    for name, df in parts:
        one = filter_window(df, start, end).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("input"), "rows")
        out = one if out is None else out.unionByName(one)
    return out.withColumn("has_rows", F.col("rows") > 0)


# ---------------------------------------------------------------- jobs

class Monthly:
    """The three monthly tables that the reports read.

    They are built once from the landed tables of a folder, or are those
    given to ``of_stored``. The folder's fund list and index candidates are
    read in both cases.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.dir = spark, tables_dir
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of_stored(cls, spark: SparkSession, tables_dir: str, prices: DataFrame, rate: DataFrame,
                  sectors: DataFrame) -> Monthly:
        """Stored tables as they are; a stored return that is NaN counts as missing."""
        tables = cls(spark, tables_dir)
        known = F.when(~F.isnan("monthly_return"), F.col("monthly_return"))
        tables._tables = {"prices": prices.withColumn("monthly_return", known), "rate": rate, "sectors": sectors}
        return tables

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def prices(self) -> DataFrame:
        return self._once("prices", lambda: inputs.materialize(self.spark, inputs.prices(self.spark, self.dir)))

    @property
    def _statistics(self) -> DataFrame:
        """All series' newest values, parsed once for both the rate and the sectors."""
        return self._once("statistics", lambda: inputs.materialize(self.spark, inputs.statistics(self.spark, self.dir)))

    @property
    def rate(self) -> DataFrame:
        return self._once("rate", lambda: inputs.rate_of(self._statistics))

    @property
    def sectors(self) -> DataFrame:
        return self._once("sectors", lambda: inputs.sectors_of(self.spark, self.dir, self._statistics))

    @property
    def index_ticker(self) -> str:
        return inputs.resolve_index_ticker(self.spark, self.dir, self.prices)

    def window(self, start=None, end=None, bounds: str = "stored"):
        """The given bounds, or the tables' common months resolved to two dates.

        ``bounds='stored'`` compares them with the stored dates as given;
        ``bounds='month'`` widens them to whole months so a window ending on
        a first day keeps that month's month-end price.
        """
        if bounds not in ("stored", "month"):
            raise ValueError("bounds is 'stored' or 'month'")
        if start is None or end is None:
            common = default_window_of(self.prices, self.rate, self.sectors).first()
            if common.start_month is None:
                # A table is empty or the ranges are disjoint: no month is selected.
                start, end = EMPTY_WINDOW
            else:
                start, end = start or common.start_month, end or common.end_month
        return whole_month_bounds(start, end) if bounds == "month" else (start, end)


def table_month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of each stored monthly table; always three rows."""
    return inputs.landed_month_bounds(spark, tables_dir)


def default_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default analysis window: latest first month, earliest last month."""
    return common_overlap(inputs.landed_month_bounds(spark, tables_dir))


def rate_kpi(spark: SparkSession, tables_dir: str, start=None, end=None, bounds: str = "stored",
             tables: Monthly | None = None) -> DataFrame:
    """Latest rate in the window with month-on-month and year-on-year changes."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return rate_kpi_of(m.rate, s, e)


def momentum_kpi(spark: SparkSession, tables_dir: str, start=None, end=None, bounds: str = "stored",
                 tables: Monthly | None = None) -> DataFrame:
    """1-, 3- and 12-month compounded return of every ticker in the window."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return momentum_of(m.prices, s, e)


def sector_jobs_correlation(spark: SparkSession, tables_dir: str, start=None, end=None,
                            default_sector: str = DEFAULT_SECTOR, bounds: str = "stored",
                            tables: Monthly | None = None) -> DataFrame:
    """Per fund: correlation of its return with its sector's employment growth."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return sector_jobs_correlation_of(m.prices, m.sectors, landing.funds(spark, tables_dir), s, e,
                                      default_sector)


def rate_vs_index(spark: SparkSession, tables_dir: str, start=None, end=None, bounds: str = "stored",
                  tables: Monthly | None = None) -> DataFrame:
    """Monthly rate beside the market index rebased to 100 in the window."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return rate_vs_index_of(m.prices, m.rate, m.index_ticker, s, e)


def sector_vs_ticker(spark: SparkSession, tables_dir: str, start=None, end=None,
                     default_sector: str = DEFAULT_SECTOR, bounds: str = "stored",
                     tables: Monthly | None = None) -> DataFrame:
    """Each fund rebased to 100 beside its sector's monthly employment."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return sector_vs_ticker_of(m.prices, m.sectors, landing.funds(spark, tables_dir), s, e, default_sector)


def correlation_snapshot(spark: SparkSession, tables_dir: str, start=None, end=None, bounds: str = "stored",
                         tables: Monthly | None = None) -> DataFrame:
    """Per fund: index and fund return correlations with the rate level."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return correlation_snapshot_of(m.prices, m.rate, m.index_ticker, s, e)


def nonempty_check(spark: SparkSession, tables_dir: str, start=None, end=None, bounds: str = "stored",
                   tables: Monthly | None = None) -> DataFrame:
    """Row count of each monthly input in the window and whether it has rows."""
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    return nonempty_of(m.prices, m.rate, m.sectors, s, e)


def dashboard_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market index and, per universe, the known funds with prices in display order."""
    index_ticker = inputs.resolve_index_ticker(spark, tables_dir)
    priced = usable_quotes(landing.quotes(spark, tables_dir)).select("ticker").distinct()
    known = landing.funds(spark, tables_dir).join(priced, "ticker", "left_semi")
    w = Window.partitionBy("universe_id").orderBy("position", "ticker")
    return known.select("universe_id", "ticker", "position",
                        F.row_number().over(w).alias("display_rank"),
                        F.lit(index_ticker).alias("index_ticker"))


def fund_scorecard_of(m: Monthly, index_ticker: str | None, start, end, default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Every known fund's figures in the window; without an index no rate correlations."""
    funds = landing.funds(m.spark, m.dir)
    mom = momentum_of(m.prices, start, end)
    jobs = sector_jobs_correlation_of(m.prices, m.sectors, funds, start, end, default_sector)
    snap = correlation_snapshot_of(m.prices, m.rate, index_ticker, start, end)
    return (funds.select("ticker", "universe_id")
            .join(mom, "ticker", "left")
            .join(jobs, "ticker", "left")
            .join(snap, "ticker", "left")
            .select("ticker", "universe_id", "r1", "r3", "r12", "sector_name", "n", "corr",
                    "corr_spx_unemp", "corr_etf_unemp"))


def fund_scorecard(spark: SparkSession, tables_dir: str, start=None, end=None,
                   default_sector: str = DEFAULT_SECTOR, bounds: str = "stored",
                   tables: Monthly | None = None) -> DataFrame:
    """One row per known fund: momentum, sector-jobs correlation and rate correlations."""
    m = tables or Monthly(spark, tables_dir)
    return fund_scorecard_of(m, m.index_ticker, *m.window(start, end, bounds), default_sector)


def stored_dashboard_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                            root: str | None = None) -> DataFrame:
    """Refresh the three stored tables, then take every fund's figures from those alone."""
    tables = Monthly.of_stored(spark, tables_dir, *storage.refresh_stores(spark, tables_dir, root))
    return fund_scorecard(spark, tables_dir, start, end, tables=tables)


# ---------------------------------------------------------------- labels

def _signed_pct(c):
    """x * 100, signed, one decimal, then '%': '+1.2%'."""
    return F.concat(rounded_text(c * F.lit(100.0), 1, signed=True), F.lit("%"))


DASH = "—"
DOT = " · "


def kpi_labels(spark: SparkSession, tables_dir: str, start=None, end=None,
               default_sector: str = DEFAULT_SECTOR, bounds: str = "stored",
               tables: Monthly | None = None) -> DataFrame:
    """Display labels for the rate card and every ticker's momentum card.

    Follows the dashboard's hiding rules: the 3- and 12-month figures, and a
    fund's correlation, show only when both 3- and 12-month figures exist.
    """
    m = tables or Monthly(spark, tables_dir)
    s, e = m.window(start, end, bounds)
    funds = landing.funds(spark, tables_dir)
    kpi = rate_kpi_of(m.rate, s, e)
    mom = momentum_of(m.prices, s, e)
    jobs = sector_jobs_correlation_of(m.prices, m.sectors, funds, s, e, default_sector).select(
        "ticker", "corr", F.lit(True).alias("_fund"))
    # The rate card is one row; its two labels are resolved once and carried
    # as literals instead of joining a one-row table to every ticker.
    rate_row = kpi.select(
        F.concat(rounded_text("latest", 1), F.lit("%")).alias("rate_label"),
        F.concat(
            F.when(F.col("mom_pp").isNull(), F.lit(DASH))
             .otherwise(F.concat(rounded_text("mom_pp", 1, signed=True), F.lit(" pp MoM"))),
            F.when(F.col("yoy_pp").isNotNull(),
                   F.concat(F.lit(DOT), rounded_text("yoy_pp", 1, signed=True), F.lit(" pp YoY")))
             .otherwise(F.lit(""))).alias("rate_detail")).first()
    rate_label = None if rate_row is None else rate_row.rate_label
    rate_detail = DASH if rate_row is None else rate_row.rate_detail
    both = F.col("r3").isNotNull() & F.col("r12").isNotNull()
    corr_part = (F.when(~F.coalesce(F.col("_fund"), F.lit(False)), F.lit(""))
                 .when(F.col("corr").isNull(), F.lit(DOT + "corr " + DASH))
                 .otherwise(F.concat(F.lit(DOT + "corr "), rounded_text("corr", 2, signed=True))))
    detail = F.when(both, F.concat(F.lit("3m "), _signed_pct(F.col("r3")), F.lit(DOT + "12m "),
                                   _signed_pct(F.col("r12")), corr_part)).otherwise(F.lit(DASH))
    cards = (mom.join(jobs, "ticker", "left")
             .select("ticker",
                     F.when(F.col("r1").isNull(), F.lit(DASH)).otherwise(_signed_pct(F.col("r1"))).alias("momentum_label"),
                     detail.alias("momentum_detail")))
    return cards.select("ticker", F.lit(rate_label).cast("string").alias("rate_label"),
                        F.lit(rate_detail).alias("rate_detail"), "momentum_label", "momentum_detail")
