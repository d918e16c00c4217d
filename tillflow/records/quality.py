"""Input data quality reports: rejected messages, entries dropped by CDC, and late-arriving data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillflow.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    arrival_date,
    arrival_ms,
    epoch_ms_to_date,
    period_index,
    real_date,
)
from tillflow.functions.numbers import money, whole_number
from tillflow.operators.keyed import skew_aware_join, union_by_name
from tillflow.operators.ordered import max_before, with_running_aggregates
from tillflow.records.messages import (
    BAD_TIME,
    LOG_SOURCES,
    MALFORMED,
    NO_KEY,
    ErrorChecks,
    fatal_error_checks,
    error_names,
)

_BATCHES_PER_SLICE = 10_000

# Fields of each stream that become null when parsing fails, as (error name, column, parser).
_TYPED_FIELDS = {
    "order_info": [("bad_amount", "total_amount", money)],
    "order_detail": [
        ("bad_amount", "order_price", money),
        ("bad_quantity", "sku_num", whole_number),
    ],
    "user_info": [("bad_birthday", "birthday", real_date)],
}


def _all_error_checks(source: str) -> ErrorChecks:
    parse_checks = {
        error: parser(col(column)).isNull()
        for error, column, parser in _TYPED_FIELDS.get(source, [])
    }
    return fatal_error_checks(source) | parse_checks


def count_errors(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Count affected messages per stream, arrival date and error, alongside the stream's daily message total."""

    def flag_errors(source: str, messages: DataFrame) -> DataFrame:
        errors = error_names(_all_error_checks(source)).alias("problems")
        flagged = messages.select(
            lit(source).alias("source"),
            "seq",
            arrival_date().alias("arrival_date"),
            errors,
        )
        # Only the database streams redeliver messages, so the large logs can skip the deduplication shuffle.
        return flagged if source in LOG_SOURCES else flagged.distinct()

    counts = (
        union_by_name(*map(flag_errors, streams, streams.values()))
        .groupBy("source", "arrival_date", "problems")
        .count()
    )
    return (
        counts.withColumn(
            "day_messages",
            F.sum("count").over(Window.partitionBy("source", "arrival_date")),
        )
        .withColumn("problem", explode("problems"))
        .groupBy("source", "arrival_date", "problem")
        .agg(
            F.sum("count").alias("messages"),
            F.max("day_messages").alias("day_messages"),
        )
        .withColumn("rejected", col("problem").isin(NO_KEY, BAD_TIME))
    )


def audit_entries(entries: DataFrame) -> DataFrame:
    """Count distinct change feed entries and their rows by origin and outcome (forwarded, dropped or malformed)."""
    outcome = (
        when(col("malformed"), MALFORMED)
        .when(col("topic").isNotNull(), "forwarded")
        .otherwise("dropped")
    )
    origin_columns = ["database_name", "table_name", "entry_type", "change_type"]
    row_count = coalesce(array_size("data"), lit(0))
    return (
        entries.select(
            "seq",
            outcome.alias("outcome"),
            *origin_columns,
            row_count.alias("row_count"),
        )
        .distinct()
        .groupBy("outcome", *origin_columns)
        .agg(count("*").alias("entries"), F.sum("row_count").alias("changed_rows"))
    )


def _union_log_timestamps(logs: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(
            df.select(lit(source).alias("source"), "arrival_ts", "ts")
            for source, df in logs.items()
        )
    )


def measure_lateness(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay between event time (``ts``) and arrival time per log source and date."""
    delay_ms = arrival_ms() - col("ts")
    return (
        _union_log_timestamps(logs)
        .withColumn("log_date", epoch_ms_to_date(col("ts")))
        .groupBy("source", "log_date")
        .agg(
            count("*").alias("messages"),
            count_if(delay_ms > 5 * SECOND_MS).alias("over_5s"),
            count_if(delay_ms > 600 * SECOND_MS).alias("over_600s"),
            count_if(delay_ms > HOUR_MS).alias("over_1h"),
            count_if(arrival_date() > col("log_date")).alias("after_midnight"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def estimate_watermark_drops(
    logs: Mapping[str, DataFrame], delays: Sequence[int], batch_seconds: int = 5
) -> DataFrame:
    """Estimate how many rows a streaming job could drop, per log source and watermark delay in seconds.

    Rows are grouped into micro-batches by arrival time. A row is late if its ``ts`` trails the maximum ``ts`` of
    all earlier batches by at least the delay. Spark never drops any other row, so this is an upper bound.
    """
    batched = _union_log_timestamps(logs).withColumn(
        "batch", period_index(arrival_ms(), batch_seconds * SECOND_MS)
    )
    batch_max_ts = batched.groupBy("source", "batch").agg(F.max("ts").alias("newest"))
    slice_index = period_index(col("batch"), _BATCHES_PER_SLICE)
    prior_max_ts = with_running_aggregates(
        batch_max_ts,
        ["source"],
        ["batch"],
        slice_index,
        reached=max_before(col("newest")),
    )

    def count_late_rows(delay_seconds: int) -> Column:
        late_count = count_if(col("ts") <= col("reached") - delay_seconds * SECOND_MS)
        return struct(
            lit(delay_seconds).alias("wait_seconds"), late_count.alias("too_late")
        )

    return (
        skew_aware_join(batched, prior_max_ts, ["source", "batch"])
        .groupBy("source")
        .agg(
            array(*map(count_late_rows, delays)).alias("outcomes"),
            count("*").alias("messages"),
        )
        .select("source", inline("outcomes"), "messages")
        .withColumn("lost_share", col("too_late") / col("messages"))
    )
