"""Coupon abuse rule: flag devices that claim coupons with several accounts in a short window with no item views."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    lit,
    sort_array,
    struct,
    when,
)

from tillflow.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    epoch_ms_to_date,
    period_index,
)
from tillflow.operators.keyed import skew_aware_join
from tillflow.operators.sliding import SlidingWindows
from tillflow.records.app_logs import COUPON_CLAIM, ITEM_VIEW
from tillflow.session import materialize

# The only event columns the rule reads.
RULE_COLUMNS = ("seq", "mid", "uid", "evid", "itemid", "ts")


@dataclass(frozen=True)
class CouponRule:
    """Rule that alerts on windows with claims from at least ``min_accounts`` distinct accounts and no item views."""

    window_seconds: int = 300
    slide_seconds: int = 10
    min_accounts: int = 3

    @property
    def windows(self) -> SlidingWindows:
        return SlidingWindows(
            self.window_seconds * SECOND_MS, self.slide_seconds * SECOND_MS
        )

    @property
    def label(self) -> str:
        """Identifier used in the rule's table and checkpoint names, so that several rules can share a warehouse."""
        return f"{self.window_seconds}s_every_{self.slide_seconds}s_{self.min_accounts}_accounts"


STANDARD_RULE = CouponRule()
BURST_RULE = CouponRule(window_seconds=5, slide_seconds=5)


def is_claim() -> Column:
    """Return whether an event is a coupon claim."""
    return col("evid") == COUPON_CLAIM


def _when_claim(column: str) -> Column:
    return when(is_claim(), col(column))


def _collect_sorted_events() -> Column:
    """Return an aggregate expression that collects a group's events in event-time order."""
    event = struct(
        "ts",
        "seq",
        "evid",
        _when_claim("uid").alias("uid"),
        _when_claim("itemid").alias("itemid"),
    )
    return sort_array(collect_list(event))


def _build_evidence_columns(events: Column) -> dict[str, Column]:
    """Derive claiming accounts, claimed items, event types and a view flag from ``_collect_sorted_events`` output."""
    claims = F.filter(events, lambda event: event["evid"] == COUPON_CLAIM)
    return {
        "uids": sort_array(array_distinct(array_compact(claims["uid"]))),
        "item_ids": sort_array(array_distinct(array_compact(claims["itemid"]))),
        "events": events["evid"],
        "viewed": exists(events, lambda event: event["evid"].eqNullSafe(ITEM_VIEW)),
    }


def _aggregate_profiles(windowed_events: DataFrame) -> DataFrame:
    event_lists = windowed_events.groupBy("mid", "window_end").agg(
        _collect_sorted_events().alias("held")
    )
    return event_lists.withColumns(_build_evidence_columns(col("held"))).drop("held")


def build_window_profiles(events: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Summarize each device's activity per tumbling window, whether or not it violates the rule."""
    window_ms = window_seconds * SECOND_MS
    window_end = (period_index(col("ts"), window_ms) + 1) * window_ms
    return _aggregate_profiles(events.withColumn("window_end", window_end))


def filter_candidate_events(events: DataFrame, min_accounts: int) -> DataFrame:
    """Keep events from devices with at least ``min_accounts`` claiming accounts overall, as only these can alert."""
    claimants = (
        events.filter(is_claim() & col("uid").isNotNull())
        .select("mid", "uid")
        .distinct()
    )
    candidate_devices = (
        claimants.groupBy("mid").count().filter(col("count") >= min_accounts)
    )
    return skew_aware_join(
        events, materialize(candidate_devices.select("mid")), ["mid"], "left_semi"
    )


def _violates_rule(rule: CouponRule) -> Column:
    return (col("accounts") >= rule.min_accounts) & (col("viewed") == 0)


def _rule_input_columns() -> dict[str, Column]:
    return {
        "accounts": _when_claim("uid"),
        "viewed": when(col("evid") == ITEM_VIEW, ITEM_VIEW),
    }


def find_alert_runs(events: DataFrame, rule: CouponRule) -> DataFrame:
    """Find each device's runs of consecutive alerting windows, with their distinct account count in ``accounts``."""
    relevant_events = events.filter(col("evid").isin(COUPON_CLAIM, ITEM_VIEW))
    return (
        rule.windows.count_runs(relevant_events, "mid", _rule_input_columns())
        .filter(_violates_rule(rule))
        .drop("viewed")
    )


def find_alert_windows(
    events: DataFrame, rule: CouponRule = STANDARD_RULE
) -> DataFrame:
    """Find every window that violates the rule, with its account, item, claim and event counts."""
    runs = rule.windows.count_runs(
        filter_candidate_events(events, rule.min_accounts),
        "mid",
        distinct=_rule_input_columns() | {"item_count": _when_claim("itemid")},
        counts={"claims": is_claim(), "event_count": lit(True)},
    )
    windows = rule.windows.each_window(runs.filter(_violates_rule(rule)))
    return windows.select(
        "mid", "window_end", "accounts", "item_count", "claims", "event_count"
    )


def _to_alerts(profiles: DataFrame, *evidence_columns: str) -> DataFrame:
    """Convert profiles of alerting windows to alerts, deriving the ID, timestamp and date from the window end."""
    end = col("window_end")
    alert_id = concat("mid", lit("_"), period_index(end, MINUTE_MS)).alias("alert_id")
    return profiles.select(
        alert_id,
        "mid",
        *evidence_columns,
        end.alias("ts"),
        epoch_ms_to_date(end).alias("dt"),
    )


def _get_reported_window_events(
    events: DataFrame, rule: CouponRule, ending: range | None
) -> DataFrame:
    """Return the events in the latest alerting window per device and minute, tagged with ``window_end``."""
    events = filter_candidate_events(events, rule.min_accounts)
    windows = rule.windows.each_window(find_alert_runs(events, rule))
    if ending is not None:
        windows = windows.filter(
            (col("window_end") >= ending.start) & (col("window_end") < ending.stop)
        )
    by_minute = windows.groupBy("mid", period_index(col("window_end"), MINUTE_MS))
    latest_windows = materialize(
        by_minute.agg(F.max("window_end").alias("window_end")).select(
            "mid", "window_end"
        )
    )
    return rule.windows.rows_within(events, "mid", latest_windows)


def alerts(
    events: DataFrame, rule: CouponRule = STANDARD_RULE, ending: range | None = None
) -> DataFrame:
    """Return one alert per device and minute, for the latest alerting window that ends in that minute.

    If ``ending`` is given, only windows that end within that range are considered.
    The rule is evaluated on counts alone; evidence arrays are collected only for the reported windows.
    """
    return _to_alerts(
        _aggregate_profiles(_get_reported_window_events(events, rule, ending)),
        "uids",
        "item_ids",
        "events",
    )


def brief_alerts(events: DataFrame, rule: CouponRule = STANDARD_RULE) -> DataFrame:
    """Return ``alerts`` with only accounts and ``event_count`` as evidence, to avoid collecting events into one row."""
    accounts = sort_array(collect_set(_when_claim("uid"))).alias("uids")
    windows = _get_reported_window_events(events, rule, None).groupBy(
        "mid", "window_end"
    )
    return _to_alerts(
        windows.agg(accounts, count("*").alias("event_count")), "uids", "event_count"
    )
