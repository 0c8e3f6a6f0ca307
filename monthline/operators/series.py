"""Statistics observations to clean monthly rate and sector tables.

Per (series, month) the value comes from the accepted response with the
greatest fetched_at, then response_id, that has a usable value; a response
holding two values for one month gives the larger. This is one partial+final
aggregate keyed by (series_id, period_date), so repeated observations and
responses landed twice cost nothing extra and never meet in one task beyond
their own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.columns import HEADLINE_SERIES, struct_max_by
from monthline.sources.responses import usable_observations

SERIES_VALUE_COLUMNS = ["series_id", "period_date", "value", "fetched_at", "response_id"]


def winning_values(observations: DataFrame) -> DataFrame:
    """Newest usable value per (series_id, period_date), with its response."""
    picked = struct_max_by(["value", "fetched_at", "response_id"], ["fetched_at", "response_id"])
    return (observations.groupBy("series_id", "period_date").agg(picked.alias("_p"))
            .select("series_id", "period_date", "_p.value", "_p.fetched_at", "_p.response_id"))


def series_values(responses: DataFrame, series_ids: list[str] | None = None) -> DataFrame:
    """Winning value of every (or the listed) series and month over all responses."""
    obs = usable_observations(responses)
    if series_ids is not None:
        obs = obs.where(F.col("series_id").isin(list(series_ids)))
    return winning_values(obs)


def rate_table(responses: DataFrame, series_id: str = HEADLINE_SERIES) -> DataFrame:
    """The headline rate table: period_date, unemployment_rate, fetched_at."""
    return rate_from_values(series_values(responses, [series_id]), series_id)


def rate_from_values(values: DataFrame, series_id: str = HEADLINE_SERIES) -> DataFrame:
    """The headline rate table cut from the winning values of all series."""
    return (values.where(F.col("series_id") == F.lit(series_id))
            .select("period_date", F.col("value").alias("unemployment_rate"), "fetched_at"))


def sectors_from_values(values: DataFrame, catalog: DataFrame, headline: str = HEADLINE_SERIES) -> DataFrame:
    """The sector table cut from the winning values of all series."""
    sector_values = (values.where(F.col("series_id") != F.lit(headline))
                     .withColumnRenamed("series_id", "sector_code"))
    return (label_sectors(sector_values, catalog)
            .select("period_date", "sector_code", "sector_name",
                    F.col("value").alias("employment_thousands"), "fetched_at"))


def label_sectors(values: DataFrame, catalog: DataFrame, code_col: str = "sector_code") -> DataFrame:
    """Attach the catalogue name; a code missing from the catalogue is its own name."""
    named = values.join(catalog.select(F.col("sector_code").alias(code_col), "sector_name"), code_col, "left")
    return named.withColumn("sector_name", F.coalesce("sector_name", code_col))


def sector_table(responses: DataFrame, catalog: DataFrame,
                 headline: str = HEADLINE_SERIES) -> DataFrame:
    """Employment per sector series and month, labelled from the catalogue."""
    obs = usable_observations(responses).where(F.col("series_id") != F.lit(headline))
    values = winning_values(obs).withColumnRenamed("series_id", "sector_code")
    return (label_sectors(values, catalog)
            .select("period_date", "sector_code", "sector_name",
                    F.col("value").alias("employment_thousands"), "fetched_at"))
