"""Active devices. A device counts once a day, in the hour of its first launch; accounts play no part."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    when,
)

from tillflow.functions.clock import HOURS_OF_DAY, epoch_ms_to_date, epoch_ms_to_hour
from tillflow.operators.keyed import first_per_key

LAUNCH_ORDER = ("ts", "seq")
SEGMENT_FIELDS = ("area", "os", "ch", "vs")


def first_launches(launches: DataFrame) -> DataFrame:
    """Each device's whole first launch of each day."""
    return first_per_key(launches, ["mid", "log_date"], LAUNCH_ORDER)


def get_device_active_days(launches: DataFrame) -> DataFrame:
    """The days on which each device was active. Even the busiest device has only one row a day."""
    return launches.select("mid", "log_date").distinct()


def _days_until_next_active() -> Column:
    return datediff(
        lead("log_date").over(Window.partitionBy("mid").orderBy("log_date")), "log_date"
    )


def daily_actives(firsts: DataFrame) -> DataFrame:
    """The number of devices per day, from rows that hold each device once a day."""
    return firsts.groupBy("log_date").agg(count("*").alias("devices"))


def count_hourly_active_devices(firsts: DataFrame) -> DataFrame:
    """Devices by hour of first launch, beside the day's total, to which the hours add up."""
    by_hour = firsts.groupBy("log_date", "log_hour").agg(count("*").alias("devices"))
    return by_hour.withColumn(
        "day_devices", F.sum("devices").over(Window.partitionBy("log_date"))
    )


def count_new_devices(firsts: DataFrame) -> DataFrame:
    """Per day, the devices that had never launched before."""
    debuts = firsts.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return daily_actives(debuts)


def count_hourly_active_devices_by_timezone(
    launches: DataFrame, zones: Sequence[str]
) -> DataFrame:
    """Devices by local hour of their first launch of each local day, for each time zone."""
    zone = col("time_zone")
    return (
        launches.select("mid", "ts", explode(lit(list(zones))).alias("time_zone"))
        .groupBy(zone, epoch_ms_to_date(col("ts"), zone).alias("log_date"), "mid")
        .agg(F.min("ts").alias("ts"))
        .groupBy(zone, "log_date", epoch_ms_to_hour(col("ts"), zone).alias("log_hour"))
        .agg(count("*").alias("devices"))
    )


def compute_hourly_traffic(launches: DataFrame) -> DataFrame:
    """For all 24 hours of each active day: launches, devices launching, and devices seen so far that day."""
    first_hour = F.min("log_hour").over(Window.partitionBy("log_date", "mid"))
    busy_hours = (
        launches.groupBy("log_date", "mid", "log_hour")
        .count()
        .withColumn("is_first", col("log_hour") == first_hour)
        .groupBy("log_date", "log_hour")
        .agg(
            F.sum("count").alias("launches"),
            count("*").alias("devices"),
            count_if("is_first").alias("firsts"),
        )
    )
    this_hour = col("log_hour") == col("hour")
    so_far = col("log_hour") <= col("hour")
    return (
        busy_hours.withColumn("hour", explode(lit(HOURS_OF_DAY)))
        .groupBy("log_date", "hour")
        .agg(
            F.sum(when(this_hour, col("launches")).otherwise(0)).alias("launches"),
            F.sum(when(this_hour, col("devices")).otherwise(0)).alias("active_devices"),
            F.sum(when(so_far, col("firsts")).otherwise(0)).alias("cumulative_devices"),
        )
        .withColumnRenamed("hour", "log_hour")
    )


def build_segment_cube(
    firsts: DataFrame, fields: Sequence[str] = SEGMENT_FIELDS
) -> DataFrame:
    """Daily actives by every subset of ``fields``. ``rolled_up`` has a bit set for each field left out."""
    subsets = [
        [name for bit, name in enumerate(fields) if mask >> bit & 1]
        for mask in range(2 ** len(fields))
    ]
    finest = firsts.groupBy("log_date", *fields).count()
    return (
        finest.groupingSets(
            [["log_date", *subset] for subset in subsets], "log_date", *fields
        )
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("devices"),
        )
        .select("log_date", "rolled_up", *fields, "devices")
    )


def compute_acquisition_by_channel(firsts: DataFrame) -> DataFrame:
    """New devices per day and channel of their first launch ever, and how many launched the next day."""
    is_debut = row_number().over(Window.partitionBy("mid").orderBy("log_date")) == 1
    return (
        firsts.withColumns({"is_debut": is_debut, "away": _days_until_next_active()})
        .filter("is_debut")
        .groupBy(col("log_date").alias("first_date"), "ch")
        .agg(
            count("*").alias("new_devices"),
            count_if(col("away") == 1).alias("returned_next_day"),
        )
    )


def compute_cohort_retention(launches: DataFrame, horizon_days: int = 30) -> DataFrame:
    """For the devices first seen on each day, the share active on each later day that the data covers."""
    active = (
        get_device_active_days(launches)
        .withColumn("cohort_date", F.min("log_date").over(Window.partitionBy("mid")))
        .groupBy("cohort_date", datediff("log_date", "cohort_date").alias("day_offset"))
        .count()
        .filter(col("day_offset") <= horizon_days)
    )
    cohorts = active.groupBy("cohort_date").agg(
        map_from_entries(collect_list(struct("day_offset", "count"))).alias("active")
    )
    last_day = launches.agg(F.max("log_date")).scalar()
    observed_days = least(lit(horizon_days), datediff(last_day, "cohort_date"))
    return (
        cohorts.withColumn("observed_days", observed_days)
        .withColumn("day_offset", explode(sequence(lit(0), "observed_days")))
        .select(
            "cohort_date",
            "day_offset",
            col("active")[0].alias("cohort_size"),
            coalesce(col("active")[col("day_offset")], lit(0)).alias("retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def count_rolling_active_devices(
    launches: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Exact distinct devices over the day, week and month ending on each active day.

    A device is represented on any date by its latest active day so far, so it is counted once per span.
    That lets devices be tallied before the days are spread out, instead of copying each into every span.
    """
    spells = (
        get_device_active_days(launches)
        .withColumn("stands_for", least(_days_until_next_active(), lit(month_days)))
        .groupBy("log_date", "stands_for")
        .count()
    )

    def within(days: int) -> Column:
        return F.sum(when(col("days_ago") < days, col("count")))

    return (
        spells.withColumn("days_ago", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("log_date", "days_ago").alias("log_date"))
        .agg(
            within(1).alias("dau"),
            within(week_days).alias("wau"),
            within(month_days).alias("mau"),
        )
        .filter(col("dau").isNotNull())
        .withColumn("stickiness", col("dau") / col("mau"))
    )
