"""What published unemployment and employment figures say about the funds.

The release calendar has one row per month, as have the rate and the index, so
these are broadcast to the funds' rows at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.functions.columns import growth, month_start, pearson, utc_date, utc_month_start
from monthline.operators.prices import usable_quotes
from monthline.operators.rollups import monthly_sector_mean
from monthline.operators.timeseries import calendar_offset_delta
from monthline.plans import inputs
from monthline.plans.analytics import rate_changes
from monthline.plans.dashboard import DEFAULT_SECTOR
from monthline.sources import landing


def newest_fetches(quotes: DataFrame) -> DataFrame:
    """The newest fetch of every ticker: ``ticker``, ``fetched_at``, ``fetch_id``."""
    fetches = quotes.select("ticker", "fetched_at", "fetch_id").distinct()
    return fetches.groupBy("ticker").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest")).select("ticker", "newest.*")


def close_moves(closes: DataFrame) -> DataFrame:
    """Per ticker and neighbouring closes: the earlier day ``since``, ``trade_date`` and the return between them."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return closes.select("ticker", "trade_date", F.lag("trade_date").over(w).alias("since"),
                         growth("close", F.lag("close").over(w)).alias("move")).where("move is not null")


def release_reaction_report(spark: SparkSession, tables_dir: str, min_events: int = 3) -> DataFrame:
    """How every ticker moves when unemployment figures come out, beside its usual daily move.

    The reaction spans the last close before the release's day and the first one
    from that day on, both from the ticker's newest fetch. ``corr`` compares it
    with the rate's change in the released month.
    """
    quotes = landing.quotes(spark, tables_dir)
    newest = newest_fetches(quotes)
    closes = (usable_quotes(quotes).join(newest, ["ticker", "fetched_at", "fetch_id"], "left_semi")
              .groupBy("ticker", "trade_date").agg(F.max("close").alias("close")))
    # Usual moves and reactions both come from these: reduce the landing once.
    moves = inputs.materialize(spark, close_moves(closes))
    changes = rate_changes(spark, tables_dir).where("delta_1m is not null").select("ym", "delta_1m")
    released = (landing.releases(spark, tables_dir).where("released_at is not null")
                .groupBy("released_at").agg(month_start(F.max("reference_month")).alias("ym"))
                .join(changes, "ym").select(utc_date("released_at").alias("day"), "delta_1m"))
    # A release falls between exactly two neighbouring closes, so their days find it by equality.
    reactions = (moves.select("ticker", "move", F.explode(F.sequence(F.date_add("since", 1), "trade_date")).alias("day"))
                 .join(F.broadcast(released), "day").groupBy("ticker")
                 .agg(F.count(F.lit(1)).alias("n_events"), pearson("move", "delta_1m", min_events).alias("corr"),
                      F.avg(F.abs("move")).alias("release_move")))
    usual = moves.groupBy("ticker").agg(F.avg(F.abs("move")).alias("usual_move"))
    return (newest.select("ticker").join(usual, "ticker", "left").join(reactions, "ticker", "left")
            .select("ticker", F.coalesce("n_events", F.lit(0)).alias("n_events"), "corr", "release_move", "usual_move"))


def newest_released(releases: DataFrame, months: DataFrame) -> DataFrame:
    """For every ``ym`` of ``months`` the latest reference month released before it began, if any: ``signal_month``."""
    # A figure is known from the month after its release on.
    known = (releases.where("released_at is not null")
             .select(F.add_months(utc_month_start("released_at"), 1).alias("ym"), month_start("reference_month").alias("signal_month")))
    by_month = (months.select("ym", F.lit(None).cast("date").alias("signal_month")).unionByName(known)
                .groupBy("ym").agg(F.max("signal_month").alias("signal_month")))
    # One row per calendar month, so one task holds them all.
    return by_month.select("ym", F.max("signal_month").over(Window.orderBy("ym")).alias("signal_month"))


def jobs_rotation_backtest(spark: SparkSession, tables_dir: str, default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Monthly returns of holding, per universe, the fund whose sector had the strongest published job growth.

    The fund is picked from what was known before the month began: the latest
    released employment figures (in today's revision) and the funds with a price
    in the month before. Its return stands beside those of its universe and the
    index. Fails when no index candidate has prices.
    """
    prices = inputs.materialize(spark, inputs.prices(spark, tables_dir))
    index_ticker = inputs.resolve_index_ticker(spark, tables_dir, prices)
    returns = prices.select("ticker", month_start("period_date").alias("ym"), "monthly_return")
    held = returns.join(landing.funds(spark, tables_dir).fillna(default_sector, ["sector_name"]), "ticker")
    universes = held.groupBy("universe_id", "ym").agg(F.avg("monthly_return").alias("universe_return"))
    signals = newest_released(landing.releases(spark, tables_dir), returns.select("ym").distinct())
    jobs = calendar_offset_delta(monthly_sector_mean(inputs.sectors(spark, tables_dir)), ["sector_name"], "ym",
                                 "employment_thousands", {12: "growth"}, kind="growth")
    jobs = jobs.where("growth is not null").select("sector_name", F.col("ym").alias("signal_month"), "growth")
    best = F.min_by(F.struct("ticker", "growth"), F.struct(-F.col("growth"), "position", "ticker"))
    picks = (held.select("universe_id", "ticker", "position", "sector_name", F.add_months("ym", 1).alias("ym"))
             .join(F.broadcast(signals), "ym").join(jobs, ["sector_name", "signal_month"])
             .groupBy("universe_id", "ym").agg(best.alias("best")).select("universe_id", "ym", "best.*"))
    index = returns.where(F.col("ticker") == index_ticker).select("ym", F.col("monthly_return").alias("index_return"))
    return (universes.join(F.broadcast(signals), "ym", "left").join(picks, ["universe_id", "ym"], "left")
            .join(returns.withColumnRenamed("monthly_return", "fund_return"), ["ticker", "ym"], "left")
            .join(F.broadcast(index), "ym", "left")
            .select("universe_id", "ym", "signal_month", "ticker", "growth", "fund_return", "universe_return", "index_return"))
