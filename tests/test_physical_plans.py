"""Test the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, when

from tillflow.analytics.sales import join_lines_to_orders
from tillflow.plans.catalog import QUERIES
from tillflow.plans.inputs import Inputs


def _get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_hot_order_triggers_aqe_skew_join(spark, sample_data, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    inputs = Inputs(spark, str(sample_data / "sf0.1"))
    lines = inputs.lines.withColumn(
        "order_id", when(col("seq") % 3 == 0, "1000").otherwise(col("order_id"))
    )
    assert "skew=true" in _get_executed_plan(
        join_lines_to_orders(inputs.orders, lines), capsys
    )


def test_versions_are_deduplicated_before_shuffle_and_scans_are_pruned(
    spark, sample_data, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = _get_executed_plan(
        QUERIES["approx_order_quantiles"](spark, str(sample_data / "sf0.001")), capsys
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "PushedFilters: [IsNotNull(id)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,id:string,total_amount:string,create_time:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_hour_series",
        "channel_revenue_attribution",
        "search_facets",
        "coupon_abuse_episodes",
    ],
)
def test_plan_uses_equi_joins_without_python_udfs_or_single_partition(
    spark, sample_data, capsys, name
):
    plan = _get_executed_plan(
        QUERIES[name](spark, str(sample_data / "sf0.001")), capsys
    )
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)
