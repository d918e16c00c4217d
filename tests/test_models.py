"""Evaluate models on holdout data and check for data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.awkward_inputs import generate_edge_case_inputs
from tests.comparison import assert_rows_equal, run_reference_sql, run_reference_query
from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_launch,
    make_order_line,
    epoch_ms_at,
    make_order,
    collect_tuples,
    write_inputs,
)
from tillflow.plans.learning import queries
from tillflow.plans.search.queries import search_word_discovery


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 30
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_abuse_scores_predict_holdout_labels(spark, data_dir):
    scores_pdf = queries.abuse_device_scores(spark, data_dir).toPandas()
    labels = dict(run_reference_sql("FROM verdicts", data_dir))
    holdout_pdf = scores_pdf[~scores_pdf.trained & scores_pdf.mid.isin(labels)]
    assert scores_pdf.mid.is_unique and scores_pdf.score.between(0, 1).all()
    assert _roc_auc(holdout_pdf.score, holdout_pdf.mid.map(labels)) >= 0.85


def test_return_scores_predict_next_week_retention(spark, data_dir):
    scores_pdf = queries.device_return_scores(spark, data_dir).toPandas()
    last_dates = run_reference_sql(
        "SELECT mid, max(log_date) FROM launches WHERE log_date < '2024-03-04' GROUP BY mid",
        data_dir,
    )
    returning_devices = run_reference_sql(
        "SELECT mid FROM launches WHERE log_date BETWEEN '2024-03-04' AND '2024-03-10'",
        data_dir,
    )
    assert sorted(zip(scores_pdf.mid, scores_pdf.last_date)) == sorted(last_dates)
    assert (
        _roc_auc(
            scores_pdf.score, scores_pdf.mid.isin([mid for (mid,) in returning_devices])
        )
        >= 0.72
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data, size):
    data_dir = str(sample_data / size)
    forecast_pdf = queries.hourly_actives_forecast(spark, data_dir).toPandas()
    counts = run_reference_sql(
        "SELECT log_date, log_hour, count(DISTINCT mid) FROM launches GROUP BY ALL",
        data_dir,
    )
    exact = {
        (day.toordinal(), hour): device_count for day, hour, device_count in counts
    }
    assert len(forecast_pdf) == 168
    for row in forecast_pdf.itertuples():
        day = row.log_date.toordinal()
        assert [row.actual, row.week_before] == [
            exact.get((day - lag_days, row.log_hour), 0) for lag_days in (0, 7)
        ]
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < (
        forecast_pdf.week_before - forecast_pdf.actual
    ).abs().sum()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_buyer_segments_form_compact_clusters(spark, sample_data, size):
    data_dir = str(sample_data / size)
    feature_cols = ["recency_days", "order_count", "amount"]
    segments_df = queries.buyer_segments(spark, data_dir)
    profiles = run_reference_query("buyer_value_profiles", data_dir)
    assert_rows_equal(
        segments_df.drop("segment"), profiles.select(["user_id", *feature_cols])
    )
    buyers_pdf = segments_df.toPandas()
    features = np.log1p(buyers_pdf[feature_cols].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


def _get_items_by_buyer(data_dir: str, comparison_op: str) -> dict[str, set[str]]:
    sql = f"""
        SELECT user_id, list(sku_id) FROM current_sales
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND dt {comparison_op} '2024-03-04' GROUP BY user_id
    """
    return {buyer: set(items) for buyer, items in run_reference_sql(sql, data_dir)}


def _collect_and_validate_recommendations(spark, data_dir: str) -> dict[str, set[str]]:
    past_purchases = _get_items_by_buyer(data_dir, "<")
    recommendations = {}
    candidate_items = set().union(*past_purchases.values())
    for buyer, *entry in collect_tuples(queries.item_recommendations(spark, data_dir)):
        recommendations.setdefault(buyer, []).append(entry)
    assert set(recommendations) == {
        buyer for buyer, items in past_purchases.items() if items != candidate_items
    }
    for buyer, entries in recommendations.items():
        ranks, items, scores = map(list, zip(*entries))
        assert ranks == list(
            range(1, min(10, len(candidate_items) - len(past_purchases[buyer])) + 1)
        )
        assert len(set(items) & candidate_items - past_purchases[buyer]) == len(items)
        assert scores == sorted(scores, reverse=True)
    return {
        buyer: {item for _, item, _ in entries}
        for buyer, entries in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    recommendations = _collect_and_validate_recommendations(spark, data_dir)
    past_purchases = _get_items_by_buyer(data_dir, "<")
    buyer_counts = Counter(item for items in past_purchases.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    holdout_purchases = {
        buyer: items
        for buyer, items in _get_items_by_buyer(data_dir, ">=").items()
        if buyer in past_purchases
    }
    hits = sum(
        bool(items & recommendations[buyer])
        for buyer, items in holdout_purchases.items()
    )
    baseline_hits = sum(
        bool(items & set([i for i in best_sellers if i not in past_purchases[b]][:10]))
        for b, items in holdout_purchases.items()
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark, awkward_data):
    assert (
        min(
            map(
                len, _collect_and_validate_recommendations(spark, awkward_data).values()
            )
        )
        < 10
    )


def test_post_cutoff_data_does_not_leak_into_training(spark, awkward_data, tmp_path):
    inputs = generate_edge_case_inputs()
    logs = {
        name: [row for row in inputs[name] if row["ts"] < epoch_ms_at(3 * DAY)]
        for name in ("startup_logs", "event_logs")
    }
    reviews = [
        row
        for row in inputs["device_reviews"]
        if row["reviewed_ts"] < timestamp_at(3 * DAY)
    ]
    truncated_logs_dir = write_inputs(tmp_path / "logs", **inputs | logs)
    truncated_reviews_dir = write_inputs(
        tmp_path / "reviews", **inputs | {"device_reviews": reviews}
    )
    for query, truncated_dir in (
        (queries.device_return_scores, truncated_logs_dir),
        (queries.hourly_actives_forecast, truncated_logs_dir),
        (queries.abuse_device_scores, truncated_reviews_dir),
    ):
        assert_rows_equal(
            query(spark, truncated_dir).drop("actual"),
            query(spark, awkward_data).drop("actual"),
        )


def test_only_spikes_and_outages_are_flagged_as_anomalies(spark, tmp_path):
    def get_device_count(channel: str, hour: int) -> int:
        injected_anomalies = {("a", 9 * 24 + 3): 60, ("b", 15 * 24 + 20): 0}
        return injected_anomalies.get(
            (channel, hour), (25 if hour % 24 >= 18 else 5) + hour % 5 // 3
        )

    device_hours = [
        (ch, hour, n)
        for ch in "ab"
        for hour in range(21 * 24)
        for n in range(get_device_count(ch, hour))
    ]
    launches = [
        make_launch(seq, f"{ch}{n}", hour * HOUR, ch=ch)
        for seq, (ch, hour, n) in enumerate(device_hours)
    ]
    amounts = ("900" if hour == 100 else "10" for hour in range(21 * 24))
    orders = [
        make_order(hour, str(hour), hour * HOUR, amount, province_id="7")
        for hour, amount in enumerate(amounts)
    ]
    metrics_df = queries.metric_anomalies(
        spark, write_inputs(tmp_path, startup_logs=launches, order_info=orders)
    )
    anomalies_df = metrics_df.where("is_anomaly AND dimension != 'all'").withColumn(
        "up", col("deviation") > 0
    )
    assert collect_tuples(anomalies_df, "segment", "dt", "hour_of_day", "up") == [
        ("7", date(2024, 3, 5), "04", True),
        ("a", date(2024, 3, 10), "03", True),
        ("b", date(2024, 3, 16), "20", False),
    ]


def test_discovers_words_missing_from_dictionary(spark, tmp_path):
    modifiers = ["无线", "防水", "便携", "折叠"]
    products = ["耳机", "台灯", "书架", "收纳包", "雨伞"]
    sku_names = [
        f"V{model} {modifier}{product}"
        for modifier in modifiers
        for product in products
        for model in range(3)
    ]
    sold_sku_names = [*sku_names, *sku_names[:1] * 50, "", None]
    data_dir = write_inputs(
        tmp_path,
        order_detail=[
            make_order_line(seq, "1", "1", sku_name=name)
            for seq, name in enumerate(sold_sku_names)
        ],
        search_requests=[{"request_id": 1, "keyword": "书架"}, {"request_id": 2}],
        search_words=[
            {"word": word} for word in ["无线", "防水", "耳机", " 台灯", "雨伞", None]
        ],
    )
    discovered_words = dict(
        collect_tuples(search_word_discovery(spark, data_dir), "word", "in_keywords")
    )
    assert discovered_words == {"便携": 0, "折叠": 0, "台灯": 0, "书架": 1, "收纳包": 0}


def test_discovers_words_of_any_length(spark, tmp_path):
    modifiers = ["无线", "防水", "便携", "折叠"]
    products = ["蒸汽挂烫机", "超声波眼镜清洗仪器盒", "台灯"]
    sku_names = [
        f"V{model} {modifier}{product}"
        for modifier in modifiers
        for product in products
        for model in range(2)
    ]
    lines = [
        make_order_line(seq, "1", "1", sku_name=name)
        for seq, name in enumerate(sku_names)
    ]
    data_dir = write_inputs(
        tmp_path,
        order_detail=lines,
        search_words=[{"word": word} for word in modifiers],
    )
    assert collect_tuples(
        search_word_discovery(spark, data_dir), "word", "cohesion"
    ) == sorted((product, 1) for product in products)


def test_every_hour_of_a_two_week_outage_is_flagged(spark, tmp_path):
    device_hours = [
        (ch, hour, n) for ch in "ab" for hour in range(56 * 24) for n in range(20)
    ]
    active_device_hours = [
        (ch, hour, n)
        for ch, hour, n in device_hours
        if ch == "a" or not 20 * 24 <= hour < 34 * 24
    ]
    launches = [
        make_launch(seq, f"{ch}{n}", hour * HOUR, ch=ch)
        for seq, (ch, hour, n) in enumerate(active_device_hours)
    ]
    metrics_df = queries.metric_anomalies(
        spark, write_inputs(tmp_path, startup_logs=launches)
    ).where("segment = 'b'")
    assert collect_tuples(metrics_df.groupBy("value", "is_anomaly").count()) == [
        (0, True, 336),
        (20, False, 1008),
    ]
