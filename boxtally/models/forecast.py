"""Daily forecasts of every period metric for a month, as an early indicator of whether targets will be met."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boxtally.folders import resolve_output_folder
from boxtally.functions.clock import on_date
from boxtally.functions.periods import DateRange, get_month_range
from boxtally.metrics.series import SERIES_COLUMNS, SERIES_KEY, series
from boxtally.metrics.values import compute_daily_values
from boxtally.operators.frames import create_literal_df, stack
from boxtally.operators.sequences import fill_gaps
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sinks.tables import publish
from boxtally.sources.shop import Shop

# Half-life of the exponentially decaying weights used to estimate the level.
HALF_LIFE_DAYS = 14
# Pseudo-count that shrinks weekday seasonality factors towards 1.
WEEKDAY_PRIOR_EVENTS = 100


def forecast_month(daily_values: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``forecast`` per series and day in the month of ``as_of``, with ``actual`` values through ``as_of``.

    A forecast is an exponentially weighted level times a weekday factor, both estimated from the series' full
    history before the month. Outliers such as campaign days are first capped using a centred 15-day moving average.
    """
    month = get_month_range(as_of.date())
    day = F.col("business_day")
    start_date = on_date(month.first)
    # Add a placeholder row a week before the month so that even an empty series has history to fit on.
    placeholders = create_literal_df(
        daily_values.sparkSession, SERIES_COLUMNS, series()
    ).withColumn("business_day", start_date - 7)
    grouped = stack(
        [daily_values.filter(day <= on_date(month.last)), placeholders]
    ).groupBy(*SERIES_KEY, day)
    daily_totals = grouped.agg(F.expr("coalesce(sum(value), 0) AS value"))

    series_window = Window.partitionBy(*SERIES_KEY)
    moving_avg = F.avg("past").over(series_window.orderBy(day).rowsBetween(-7, 7))
    decay_weight = F.when(
        day < start_date, F.pow(0.5, F.datediff(start_date, day) / HALF_LIFE_DAYS)
    )
    weekday_window = Window.partitionBy(*SERIES_KEY, F.weekday(day))
    weekday_total = F.sum("calm").over(weekday_window)
    return (
        fill_gaps(
            daily_totals,
            SERIES_KEY,
            "business_day",
            through=on_date(month.last),
            zero=["value"],
        )
        .withColumn("past", F.when(day < start_date, F.col("value")))
        .withColumn(
            "calm",
            F.when(
                day < start_date,
                F.least("past", 1.25 * moving_avg + 3 * F.sqrt(moving_avg) + 1),
            ),
        )
        .withColumn(
            "level",
            F.sum(F.col("calm") * decay_weight).over(series_window)
            / F.sum(decay_weight).over(series_window),
        )
        .withColumn(
            "even_share",
            F.avg("calm").over(series_window) * F.count("calm").over(weekday_window),
        )
        .withColumn(
            "factor",
            (weekday_total + WEEKDAY_PRIOR_EVENTS)
            / (F.col("even_share") + WEEKDAY_PRIOR_EVENTS),
        )
        .filter(day >= start_date)
        .select(
            *SERIES_KEY,
            day,
            F.expr("level * factor AS forecast"),
            F.when(day <= on_date(as_of.date()), F.col("value")).alias("actual"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute forecast error metrics per series over the days that have an actual value."""
    return forecasts.groupBy(*SERIES_KEY).agg(
        F.count("actual").alias("days"),
        F.avg("actual").alias("mean_actual"),
        F.expr("avg(abs(forecast - actual)) AS mean_absolute_error"),
        F.expr("avg(forecast - actual) AS bias"),
    )


def kpi_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the ``forecasts`` and ``forecast_errors`` tables for the month of ``as_of``, and return the forecasts."""
    folder = resolve_output_folder(spark, output_dir)
    daily_values = compute_daily_values(
        Shop(spark, source_dir), DateRange(last=as_of.date())
    )
    forecasts = publish(forecast_month(daily_values, as_of), f"{folder}/forecasts")
    publish(forecast_errors(forecasts), f"{folder}/forecast_errors")
    return forecasts
