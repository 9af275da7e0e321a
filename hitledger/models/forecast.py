"""Hourly traffic forecasting based on daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitledger.functions.times import HOUR_MS, SECOND_MS, period_number
from hitledger.operators.derived import filter_valid_event_time

_HOURS_PER_WEEK = 168


def hourly_forecast(
    logs: DataFrame, start: datetime, history_weeks: int = 3, hours: int = 168
) -> DataFrame:
    """Return `forecast_views` and `actual_views` for `hours` hours from `start`, which must be a whole UTC hour.

    The forecast is an hour-of-day level multiplied by a day-of-week factor. Both are historical
    medians, which makes them robust to outages and spikes, and each level is smoothed with the
    adjacent hours. Only data before `start` is used to fit the forecast.
    """
    start_hour = int(start.timestamp()) * SECOND_MS // HOUR_MS
    calendar = logs.sparkSession.range(
        start_hour - history_weeks * _HOURS_PER_WEEK,
        start_hour + hours,
        numPartitions=1,
    )
    hourly_counts = (
        filter_valid_event_time(logs)
        .groupBy(period_number("event_time", HOUR_MS).alias("id"))
        .count()
    )
    # From here on there is one row per calendar hour, regardless of input size.
    series = calendar.join(hourly_counts, "id", "left").selectExpr(
        "id",
        "zeroifnull(count) AS actual_views",
        f"IF(id < {start_hour}, actual_views, NULL) AS known",
        "pmod(id, 24) AS hour_of_day",
        f"pmod(id, {_HOURS_PER_WEEK}) div 24 AS day_of_week",
    )
    hour_window = Window.orderBy("id")
    prev_median, next_median = (
        F.coalesce(F.lag("typical", offset).over(hour_window), "typical")
        for offset in (1, -1)
    )
    day_factor = F.median(F.try_divide("known", "level")).over(
        Window.partitionBy("day_of_week")
    )
    return (
        series.withColumn(
            "typical", F.median("known").over(Window.partitionBy("hour_of_day"))
        )
        .withColumn("level", (prev_median + 2 * F.col("typical") + next_median) / 4)
        .withColumn(
            "forecast_views", F.col("level") * F.coalesce(day_factor, F.lit(1.0))
        )
        .filter("known IS NULL")
        .selectExpr(
            f"timestamp_millis(id * {HOUR_MS}) AS hour_start",
            "actual_views",
            "forecast_views",
        )
    )
