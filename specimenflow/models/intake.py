"""Forecast each centre's monthly intake a year ahead, for freezer capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    median,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    year,
)

_BACKTEST_YEARS = 5
_TREND_DAMPING = 0.5


def forecast_intake(
    specimens: DataFrame, first_year: int, forecast_year: int
) -> DataFrame:
    """Return the forecast and actual counts for each centre and month of ``forecast_year``.

    Training data runs from ``first_year`` through the year before ``forecast_year``. Several simple
    methods are backtested on past months, using only data available a year earlier, and each centre
    uses the one with the lowest recent absolute error. Window functions run on one row per centre
    and month, never on individual specimens.
    """
    month_window = Window.partitionBy("center_id").orderBy("month_start")
    center_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    year_window = Window.partitionBy("center_id", "year")

    def lag_years(column: str, years: int) -> Column:
        return coalesce(lag(column, 12 * years).over(month_window), col(column))

    features_df = (
        _monthly_counts(specimens, first_year, forecast_year)
        .withColumn("repeat", lag("actual_count", 12).over(month_window).cast("double"))
        .withColumn("level", avg("repeat").over(year_window))
        .withColumn("typical", median("repeat").over(year_window))
        .withColumn("swing", col("repeat") - col("level"))
        .withColumn(
            "season", (col("swing") + lag_years("swing", 1) + lag_years("swing", 2)) / 3
        )
        .withColumn(
            "trend", (col("level") - lag_years("level", 2)) / 2 * _TREND_DAMPING
        )
    )
    forecasts = [
        expr(f"greatest(0, {formula})")
        for formula in (
            "typical",
            "level + trend",
            "level + trend + season / 2",
            "level + trend + season",
            "repeat",
        )
    ]
    backtest_start_year = max(first_year + 1, forecast_year - _BACKTEST_YEARS)
    in_backtest = col("year").between(backtest_start_year, forecast_year - 1)
    scored_forecasts = [
        struct(
            F.sum(when(in_backtest, F.abs(forecast - col("actual_count"))))
            .over(center_window)
            .alias("error"),
            lit(preference).alias("preference"),
            forecast.alias("forecast"),
        )
        for preference, forecast in enumerate(forecasts)
    ]
    return (
        features_df.withColumn("forecast_count", least(*scored_forecasts)["forecast"])
        .filter(col("year") == forecast_year)
        .select("center_id", "month_start", "actual_count", "forecast_count")
    )


def _monthly_counts(specimens: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return zero-filled monthly counts for each centre with intake before ``last_year``."""
    counts = (
        specimens.filter(year("created_at").between(first_year, last_year))
        .filter("current_center_id IS NOT NULL")
        .groupBy(
            col("current_center_id").alias("center_id"),
            trunc(to_date("created_at"), "month").alias("month_start"),
        )
        .agg(count("*").alias("actual_count"))
    )
    date_spine = sequence(
        lit(date(first_year, 1, 1)),
        lit(date(last_year, 12, 1)),
        expr("INTERVAL 1 MONTH"),
    )
    return (
        counts.filter(year("month_start") < last_year)
        .select("center_id")
        .distinct()
        .withColumn("month_start", explode(date_spine))
        .join(counts, ["center_id", "month_start"], "left")
        .fillna({"actual_count": 0})
        .withColumn("year", year("month_start"))
    )
