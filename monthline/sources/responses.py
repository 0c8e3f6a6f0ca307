"""Statistics-API responses: status gate, nested scan and flattening.

Each landed row holds one raw JSON body. Whether it is one complete JSON
object is judged apart from its content, which is parsed with a declared
nested schema: a part of another shape just yields no series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.columns import FOUR_DIGIT_YEAR, MONTH_PERIOD, PLAIN_NUMBER, period_to_date

# Only what the JSON standard allows; a repeated key is allowed.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Status text of a successful request; compared exactly.
SUCCESS_STATUS = "REQUEST_SUCCEEDED"

OBSERVATION = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Code P in a footnote marks a preliminary value.
FOOTNOTES = T.StructField("footnotes", T.ArrayType(T.StructType([T.StructField("code", T.StringType())])))
NOTED_OBSERVATION = T.StructType([*OBSERVATION.fields, FOOTNOTES])


def body_schema(observation: T.StructType) -> T.StructType:
    entry = T.StructType([T.StructField("seriesID", T.StringType()), T.StructField("data", T.ArrayType(observation))])
    return T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("Results", T.StructType([T.StructField("series", T.ArrayType(entry))])),
    ])


def parse_bodies(responses: DataFrame, observation: T.StructType = OBSERVATION) -> DataFrame:
    """Add ``parsed`` (the body as a struct) and ``malformed`` (boolean)."""
    # One whole object and a mark after it make two items. No body can hold its own
    # digest, so whatever follows the object moves the mark or breaks the array.
    mark = F.md5(F.col("body").cast("binary"))
    items = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"status":"'), mark, F.lit('"}]')),
                        T.ArrayType(body_schema(observation)), STRICT_JSON)
    # The items come out of a one-row generator, so they are a new column:
    # filters on them stay above the parse instead of being pushed below it with
    # the parse copied into every condition, and each body is parsed once.
    once = responses.select("*", F.inline(F.array(F.struct(items.alias("items"), mark.alias("mark")))))
    whole = F.col("body").rlike(r"^\s*\{") & (F.size("items") == 2) & (F.get("items", F.lit(1))["status"] == F.col("mark"))
    return (once.withColumn("parsed", F.get("items", F.lit(0))).withColumn("malformed", ~F.coalesce(whole, F.lit(False)))
            .drop("items", "mark"))


def gate(responses: DataFrame, observation: T.StructType = OBSERVATION) -> DataFrame:
    """Classify every response: ``reason`` is 'malformed', 'status' or NULL.

    Keeps the input columns and ``parsed`` so accepted rows can be used
    without parsing the body again.
    """
    df = parse_bodies(responses, observation)
    status = F.when(~F.col("malformed"), F.col("parsed.status"))
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(status.isNull() | (status != F.lit(SUCCESS_STATUS)), F.lit("status")))
    return (df.withColumn("status", status)
              .withColumn("reason", reason)
              .withColumn("accepted", F.col("reason").isNull())
              .drop("malformed"))


def status_report(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, accepted, reason, status."""
    return gate(responses).select("response_id", "accepted", "reason", "status")


def accepted(responses: DataFrame, observation: T.StructType = OBSERVATION) -> DataFrame:
    return gate(responses, observation).where("accepted")


def rejected(responses: DataFrame) -> DataFrame:
    """Rejected responses with their reason, as written to quarantine."""
    return (gate(responses).where(~F.col("accepted"))
            .select("response_id", "fetched_at", "start_year", "end_year",
                    "series_requested", "reason", "status", "body"))


def series_entries(gated: DataFrame) -> DataFrame:
    """One row per series entry: response columns, series_index, series_id, data."""
    return (gated
            .select("response_id", "fetched_at", "start_year", "end_year", "status",
                    F.posexplode("parsed.Results.series").alias("series_index", "entry"))
            .select("response_id", "fetched_at", "start_year", "end_year", "status",
                    F.col("series_index").cast("int").alias("series_index"),
                    F.col("entry.seriesID").alias("series_id"),
                    F.col("entry.data").alias("data")))


def scan(responses: DataFrame, series_ids: list[str] | None, start_year: int | None = None,
         end_year: int | None = None) -> DataFrame:
    """Requested series of every parseable response, observations in a year range.

    No status check is made. ``data`` keeps the observations whose year is
    four digits and within [start_year, end_year], in body order; None leaves a bound open.
    ``series_ids=None`` keeps every series.
    """
    parsed = parse_bodies(responses).where(~F.col("malformed"))
    parsed = parsed.withColumn("status", F.col("parsed.status"))
    entries = series_entries(parsed)
    if series_ids is not None:
        entries = entries.where(F.col("series_id").isin(list(series_ids)))

    def in_range(o):
        year_ok = o["year"].rlike(FOUR_DIGIT_YEAR)
        y = o["year"].try_cast("int")
        lower = F.lit(True) if start_year is None else (y >= F.lit(start_year))
        upper = F.lit(True) if end_year is None else (y <= F.lit(end_year))
        return year_ok & lower & upper

    data = F.coalesce(F.filter("data", in_range), F.array().cast(T.ArrayType(OBSERVATION)))
    return entries.select("response_id", "fetched_at", "status", "series_index", "series_id",
                          data.alias("data"))


def flatten(gated_accepted: DataFrame, fields: tuple[str, ...] = ("year", "period", "value")) -> DataFrame:
    """One row per observation of every series entry, with its ``fields`` untouched."""
    entries = series_entries(gated_accepted)
    return (entries
            .select("response_id", "fetched_at", "series_index", "series_id",
                    F.posexplode("data").alias("obs_index", "obs"))
            .select("response_id", "fetched_at", "series_index",
                    F.col("obs_index").cast("int").alias("obs_index"), "series_id",
                    *[F.col(f"obs.{f}").alias(f) for f in fields]))


def classify_observations(flat: DataFrame) -> DataFrame:
    """Tag each flattened observation: ``invalid`` period/year, ``missing`` value.

    Adds period_date and the parsed ``number`` for usable rows.
    """
    valid = F.col("year").rlike(FOUR_DIGIT_YEAR) & F.col("period").rlike(MONTH_PERIOD)
    number = F.when(F.col("value").rlike(PLAIN_NUMBER), F.col("value").try_cast("double"))
    return (flat
            .withColumn("invalid", ~F.coalesce(valid, F.lit(False)))
            .withColumn("number", F.when(~F.col("invalid"), number))
            .withColumn("missing", ~F.col("invalid") & F.col("number").isNull())
            .withColumn("period_date", F.when(~F.col("invalid"), period_to_date("year", "period"))))


def usable_observations(responses: DataFrame, with_footnotes: bool = False) -> DataFrame:
    """Usable monthly observations of accepted responses.

    Columns: response_id, fetched_at, series_id, period_date, value (and footnotes). Repeated
    observations inside a body stay repeated; every consumer aggregates in a
    way that counts them once, which saves a shuffle here.
    """
    return usable_of(accepted(responses, NOTED_OBSERVATION if with_footnotes else OBSERVATION), with_footnotes)


def usable_of(accepted_responses: DataFrame, with_footnotes: bool = True) -> DataFrame:
    """``usable_observations`` of responses that the gate has parsed and accepted."""
    observation = NOTED_OBSERVATION if with_footnotes else OBSERVATION
    flat = classify_observations(flatten(accepted_responses, tuple(observation.names)))
    return (flat.where(~F.col("invalid") & ~F.col("missing") & F.col("series_id").isNotNull())
                .select("response_id", "fetched_at", "series_id", "period_date",
                        F.col("number").alias("value"), *observation.names[3:]))
