"""Daily succeeded charge volume per currency, forecast four weeks ahead.

The series is built by one aggregation of current succeeded charges per
currency and UTC day (map-side combined, so its cost is a scan of the charge
table); days without charges are filled with zero from a calendar generated
per currency.  The series has one row per currency and day whatever the size of
the table, so the model works on small data after the first aggregation.

Model: a level times a day-of-week profile.  The level is the mean daily
volume over the last ``LEVEL_DAYS`` days; the profile is each weekday's mean
over the last ``SEASON_DAYS`` days divided by the overall mean of that span.
The same model fitted on the series cut ``horizon`` days earlier forecasts the
last ``horizon`` observed days; its weighted absolute percentage error
(``backtest_wape``) is reported beside every forecast so its accuracy is on
record.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinlens.checkpoints import checkpointed
from joinlens.functions.text import normalized_code
from joinlens.functions.time import utc_date
from joinlens.plans.reports.queries import current

HORIZON_DAYS = 28
# Days after which a day counts half as much for the level, and for the shape of a week.
LEVEL_HALF_LIFE = 14
SEASON_HALF_LIFE = 56


def daily_succeeded_volume(charges: DataFrame) -> DataFrame:
    """Per currency and UTC day with at least one succeeded charge: amount and charge count."""
    ok = charges.where(F.col("status") == "succeeded")
    return ok.groupBy(normalized_code("currency").alias("currency"), utc_date("created").alias("day")).agg(
        F.sum("amount").cast("double").alias("amount"),
        F.count(F.lit(1)).cast("double").alias("charges"),
    )


def filled_series(daily: DataFrame, last_day: date) -> DataFrame:
    """``daily`` with every day from each currency's first day to ``last_day``, zero where nothing happened."""
    spans = daily.groupBy("currency").agg(F.min("day").alias("first_day"))
    calendar = spans.select(
        "currency", F.explode(F.sequence(F.col("first_day"), F.lit(last_day))).alias("day")
    )
    joined = calendar.join(daily, ["currency", "day"], "left")
    return joined.select(
        "currency",
        "day",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("charges"), F.lit(0.0)).alias("charges"),
    )


def _faded_means(name: str, cut: date, half_life: int) -> list[Column]:
    """Means of amount and charges over all days, in which whole weeks before ``cut`` count less and less."""
    weight = F.pow(F.lit(0.5), F.floor(F.datediff(F.lit(cut), "day") / 7) * 7 / half_life)
    return [(F.sum(weight * F.col(c)) / F.sum(weight)).alias(f"{name}_{c}") for c in ("amount", "charges")]


def seasonal_forecast(series: DataFrame, cut: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast days ``cut + 1 .. cut + horizon`` per currency from the days up to ``cut``."""
    known = series.where(F.col("day") <= F.lit(cut))
    level = known.groupBy("currency").agg(*_faded_means("level", cut, LEVEL_HALF_LIFE))
    overall = known.groupBy("currency").agg(*_faded_means("mean", cut, SEASON_HALF_LIFE))
    by_weekday = known.groupBy("currency", F.dayofweek("day").alias("weekday")).agg(*_faded_means("wd", cut, SEASON_HALF_LIFE))
    profile = by_weekday.join(overall, "currency").select(
        "currency",
        "weekday",
        F.when(F.col("mean_amount") > 0, F.col("wd_amount") / F.col("mean_amount"))
        .otherwise(F.lit(1.0))
        .alias("f_amount"),
        F.when(F.col("mean_charges") > 0, F.col("wd_charges") / F.col("mean_charges"))
        .otherwise(F.lit(1.0))
        .alias("f_charges"),
    )
    days = level.select(
        "currency",
        "level_amount",
        "level_charges",
        F.explode(F.sequence(F.lit(cut + timedelta(days=1)), F.lit(cut + timedelta(days=horizon)))).alias(
            "forecast_date"
        ),
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    joined = days.join(profile, ["currency", "weekday"], "left")
    return joined.select(
        "currency",
        "forecast_date",
        F.datediff(F.col("forecast_date"), F.lit(cut)).alias("horizon_day"),
        (F.col("level_amount") * F.coalesce(F.col("f_amount"), F.lit(1.0))).alias("forecast_amount"),
        (F.col("level_charges") * F.coalesce(F.col("f_charges"), F.lit(1.0))).alias("forecast_charges"),
    )


def backtest_wape(series: DataFrame, last_day: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per currency: weighted absolute percentage error of the model cut ``horizon`` days before ``last_day``."""
    cut = last_day - timedelta(days=horizon)
    predicted = seasonal_forecast(series, cut, horizon).withColumnRenamed("forecast_date", "day")
    actual = series.where((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(last_day)))
    paired = actual.join(predicted, ["currency", "day"], "left")
    return paired.groupBy("currency").agg(
        F.when(
            F.sum("amount") > 0,
            F.sum(F.abs(F.coalesce(F.col("forecast_amount"), F.lit(0.0)) - F.col("amount"))) / F.sum("amount"),
        ).alias("backtest_wape")
    )


def last_observed_day(daily: DataFrame) -> date | None:
    """The latest day of the series (one value)."""
    return daily.agg(F.max("day").alias("d")).first()["d"]


def daily_volume_forecast(spark: SparkSession, source: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast succeeded charge amount and count per currency for each of the next ``horizon`` days."""
    charges = current(spark, source, "charge", ["currency", "status", "amount", "created"])
    daily = checkpointed(daily_succeeded_volume(charges))
    last_day = last_observed_day(daily)
    if last_day is None:
        return spark.createDataFrame(
            [],
            "currency string, forecast_date date, horizon_day int, forecast_amount double, "
            "forecast_charges double, backtest_wape double",
        )
    series = filled_series(daily, last_day)
    forecast = seasonal_forecast(series, last_day, horizon)
    accuracy = backtest_wape(series, last_day, horizon)
    return forecast.join(accuracy, "currency", "left").select(
        "currency",
        "forecast_date",
        F.col("horizon_day").cast("int").alias("horizon_day"),
        F.round("forecast_amount", 2).alias("forecast_amount"),
        F.round("forecast_charges", 2).alias("forecast_charges"),
        F.round("backtest_wape", 4).alias("backtest_wape"),
    )
