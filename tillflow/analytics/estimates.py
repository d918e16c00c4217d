"""Approximate metrics using sketches and Bloom filters, which trade a small, known error for bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    trunc,
    weekday,
    when,
    xxhash64,
)

from tillflow.operators.keyed import skew_aware_join
from tillflow.records.app_logs import COUPON_CLAIM

# 2^15 registers take 16 KB and give a standard error of 0.6%.
DAILY_SKETCH_BITS = 15

# Each device sets six bits in one 64-bit word. At three devices per word, the false positive rate is about 1 in 600.
_BITS_PER_DEVICE = 6
_DEVICES_PER_WORD = 3


def device_hll_sketch(precision_bits: int) -> Column:
    """Aggregate ``mid`` into a mergeable HyperLogLog sketch, hashing it first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64("mid"), precision_bits)


def build_daily_sketches(launches: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active devices per day and operating system."""
    return launches.groupBy("log_date", "os").agg(
        device_hll_sketch(DAILY_SKETCH_BITS).alias("sketch")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate active devices per day, week and month, overall and by operating system."""
    day = col("log_date")
    period_starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "month": trunc(day, "month"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select(
            "os", "sketch", explode(periods).alias("period", "period_start")
        )
        .withColumn("all_os", explode(lit([True, False])))
        .groupBy(
            "period",
            "period_start",
            "all_os",
            when(~col("all_os"), col("os")).alias("os"),
        )
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"))
    )


def estimate_amount_quantiles(
    orders: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the named quantiles of each day's non-null order amounts, with a rank error of at most ``rank_error``.

    The sketch stores doubles, which can lose precision, so each estimate is mapped back to an actual order amount.
    """
    amounts = orders.select("create_date", "total_amount").dropna(subset="total_amount")
    amount_as_double = col("total_amount").cast("double")
    estimates = percentile_approx(
        amount_as_double, list(quantiles.values()), int(1 / rank_error)
    ).alias("estimates")
    quantile_aggs = (
        F.min(
            when(amount_as_double == col("estimates")[index], col("total_amount"))
        ).alias(name)
        for index, name in enumerate(quantiles)
    )
    with_estimates = skew_aware_join(
        amounts, amounts.groupBy("create_date").agg(estimates), ["create_date"]
    )
    return with_estimates.groupBy("create_date").agg(
        count("*").alias("order_count"), *quantile_aggs
    )


def find_claim_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all devices with at least ``min_share`` of a day's coupon claims, excluding any below half that share.

    Each day's frequent-items sketch tracks enough devices to keep its error below ``min_share / 4``,
    and the threshold is set midway between the two bounds.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(16 / min_share)
    top_devices = call_function(
        "approx_top_k", col("mid"), lit(top_k), lit(max_items_tracked)
    )
    return (
        events.filter(col("evid") == COUPON_CLAIM)
        .groupBy("log_date")
        .agg(top_devices.alias("frequent"), count("*").alias("day_claims"))
        .select("log_date", inline("frequent").alias("mid", "claims"), "day_claims")
        .filter(col("claims") >= threshold * col("day_claims"))
    )


def _bloom_word_index() -> Column:
    return pmod(xxhash64("mid"), col("word_count"))


def _bloom_bit_mask() -> Column:
    device_hash = xxhash64("mid", lit("bits"))
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_DEVICE):
        position = shiftright(device_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return mask


def seen_filters(device_days: DataFrame) -> DataFrame:
    """Build a Bloom filter of each day's devices, sized by device count and stored as one row per 64-bit word.

    Storing it as rows lets ordinary joins build and probe a filter of any size without loading it into one task.
    """
    sizes = device_days.groupBy("log_date").agg(
        (ceil(count("*") / _DEVICES_PER_WORD)).alias("word_count")
    )
    return (
        skew_aware_join(device_days, sizes, ["log_date"])
        .groupBy("log_date", "word_count", _bloom_word_index().alias("word"))
        .agg(bit_or(_bloom_bit_mask()).alias("bits"))
    )


def flag_seen_yesterday(device_days: DataFrame, bloom_filters: DataFrame) -> DataFrame:
    """Flag devices found in the previous day's Bloom filter, with no false negatives and rare false positives."""
    previous_filters = bloom_filters.withColumn("log_date", date_add("log_date", 1))
    sizes = previous_filters.select("log_date", "word_count").distinct()
    probes = skew_aware_join(device_days, sizes, ["log_date"], "left").withColumn(
        "word", _bloom_word_index()
    )
    might_contain = (
        col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    )
    joined = skew_aware_join(
        probes, previous_filters.drop("word_count"), ["log_date", "word"], "left"
    )
    return joined.select("log_date", "mid", might_contain.alias("seen_yesterday"))
