"""Forecasting and anomaly detection based on daily and weekly seasonality.

An hour's expected value is the baseline total for its weekday times that hour's usual share of a day. Baselines
are medians, so they are robust to promotions and outages. After the first aggregation, a series has one row
per calendar hour regardless of log volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    countDistinct,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    median,
    signum,
    sqrt,
    struct,
    try_divide,
)

from tillflow.functions.clock import HOURS_OF_DAY
from tillflow.operators.keyed import skew_aware_join
from tillflow.session import materialize

_SERIES_KEYS = ["metric", "dimension", "segment"]
# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745


def forecast_week(launches: DataFrame, start: date) -> DataFrame:
    """Forecast hourly active devices for the seven days from ``start`` using earlier data, alongside the actuals."""
    hourly_counts = materialize(
        launches.groupBy("log_date", "log_hour").agg(
            countDistinct("mid").alias("devices")
        )
    )
    history = hourly_counts.filter(col("log_date") < start)
    weekday = F.weekday("log_date").alias("weekday")
    weeks_ago = ceil(datediff(lit(start), "log_date") / 7)

    daily_totals = history.groupBy("log_date").agg(F.sum("devices").alias("total"))
    weekly_median = median("total").over(Window.partitionBy(weeks_ago))
    daily_ratios = daily_totals.select(
        "*", weekday, (col("total") / weekly_median).alias("ratio")
    )
    weekday_factors = daily_ratios.groupBy("weekday").agg(
        median("ratio").alias("factor")
    )
    last_week = (
        daily_ratios.join(weekday_factors, "weekday").orderBy(desc("log_date")).limit(7)
    )
    level = last_week.agg(median(col("total") / col("factor"))).scalar()
    hour_totals = history.groupBy("log_hour").agg(F.sum("devices").alias("hour_total"))
    hour_share = col("hour_total") / history.agg(F.sum("devices")).scalar()

    forecast_hours = launches.sparkSession.range(7).select(
        date_add(lit(start), col("id").cast("int")).alias("log_date"),
        explode(lit(HOURS_OF_DAY)).alias("log_hour"),
    )
    join_keys = ["log_date", "log_hour"]
    week_before = hourly_counts.select(
        date_add("log_date", 7), "log_hour", "devices"
    ).toDF(*join_keys, "week_before")
    forecast = coalesce(level * coalesce("factor", lit(1.0)) * hour_share, lit(0.0))
    return (
        forecast_hours.select("*", weekday)
        .join(weekday_factors, "weekday", "left")
        .join(hour_totals, "log_hour", "left")
        .join(hourly_counts.toDF(*join_keys, "actual"), join_keys, "left")
        .join(week_before, join_keys, "left")
        .select(*join_keys, "actual", "week_before", forecast.alias("forecast"))
        .fillna(0)
    )


def _expand_segments(
    df: DataFrame, metric: str, dimension: str, segment_col: str
) -> DataFrame:
    """Explode each row into one for the metric's overall series and one for its own segment."""
    segment_map = create_map(lit("all"), lit("all"), lit(dimension), col(segment_col))
    return df.select(
        "*",
        lit(metric).alias("metric"),
        explode(segment_map).alias("dimension", "segment"),
    )


def build_hourly_series(launches: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate hourly active devices by channel and order amount by province; ``parts`` is the device or order count."""
    active_devices = (
        _expand_segments(launches, "active_devices", "channel", "ch")
        .groupBy(
            *_SERIES_KEYS,
            col("log_date").alias("dt"),
            col("log_hour").alias("hour_of_day")
        )
        .agg(countDistinct("mid").alias("parts"))
        .withColumn("value", col("parts").cast("double"))
    )
    order_amounts = (
        _expand_segments(orders, "order_amount", "province", "province_id")
        .groupBy(
            *_SERIES_KEYS,
            col("create_date").alias("dt"),
            col("create_hour").alias("hour_of_day")
        )
        .agg(
            count("*").alias("parts"),
            F.sum("total_amount").cast("double").alias("value"),
        )
    )
    return active_devices.unionByName(order_amounts)


def _fill_missing_hours(series: DataFrame) -> DataFrame:
    """Zero-fill missing hours from each series' first date onward, on every date for which its metric has data."""
    date_hour = struct("dt", "hour_of_day")
    calendars = series.groupBy("metric").agg(
        collect_set("dt").alias("days"), F.max(date_hour).alias("end")
    )
    hour_spine = (
        skew_aware_join(
            series.groupBy(*_SERIES_KEYS).agg(F.min("dt").alias("first_day")),
            calendars,
            ["metric"],
        )
        .withColumn(
            "dt", explode(F.filter("days", lambda day: day >= col("first_day")))
        )
        .withColumn("hour_of_day", explode(lit(HOURS_OF_DAY)))
        .filter(date_hour <= col("end"))
        .select(
            *_SERIES_KEYS,
            "dt",
            "hour_of_day",
            lit(0).alias("parts"),
            lit(0.0).alias("value")
        )
    )
    return (
        series.unionByName(hour_spine)
        .groupBy(*_SERIES_KEYS, "dt", "hour_of_day")
        .agg(F.sum("parts").alias("parts"), F.sum("value").alias("value"))
    )


def flag_anomalies(series: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return every hour of every series with its ``expected`` value, ``deviation`` and ``is_anomaly`` flag.

    Residuals use a square-root transform to stabilize the variance of counts. Deviations are measured in robust
    standard deviations of the series, floored at the expected sampling noise. The standard deviation is estimated
    from the median absolute residual, so even an incident lasting weeks is not mistaken for noise.
    """

    def series_window(*keys: Column | str):
        return Window.partitionBy(*_SERIES_KEYS, *keys)

    def signed_sqrt(value: Column) -> Column:
        return signum(value) * sqrt(F.abs(value))

    volume = F.sum(F.abs("value"))
    hour_share = coalesce(
        try_divide(
            volume.over(series_window("hour_of_day")), volume.over(series_window())
        ),
        lit(0.0),
    )
    sampling_stddev = 0.5 * sqrt(
        volume.over(series_window()) / F.sum("parts").over(series_window())
    )
    robust_stddev = median(F.abs("residual")).over(series_window()) / _NORMAL_MAD
    deviation = coalesce(
        try_divide("residual", greatest(sampling_stddev, robust_stddev)), lit(0.0)
    )
    return (
        _fill_missing_hours(materialize(series))
        .repartition(*_SERIES_KEYS)
        .withColumn("day_total", F.sum("value").over(series_window("dt")))
        .withColumn(
            "expected",
            median("day_total").over(series_window(F.weekday("dt"))) * hour_share,
        )
        .withColumn(
            "residual", signed_sqrt(col("value")) - signed_sqrt(col("expected"))
        )
        .select(
            *_SERIES_KEYS,
            "dt",
            "hour_of_day",
            "value",
            "expected",
            deviation.alias("deviation")
        )
        .withColumn("is_anomaly", F.abs("deviation") >= threshold)
    )
