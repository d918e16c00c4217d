"""Navigation analytics: page transitions and the launch-to-order funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit, when

from tillflow.functions.clock import epoch_ms_to_date
from tillflow.operators.graph import page_rank
from tillflow.operators.keyed import skew_aware_join
from tillflow.operators.ordered import with_row_number
from tillflow.records.app_logs import ADD_TO_CART, ITEM_VIEW
from tillflow.session import materialize


def count_page_transitions(event_logs: DataFrame) -> DataFrame:
    """Count transitions and distinct devices for each (page, next page) pair."""
    return (
        event_logs.dropna(subset=["pgid", "npgid"])
        .groupBy("pgid", "npgid")
        .agg(count("*").alias("moves"), countDistinct("mid").alias("devices"))
    )


def rank_page_transitions(event_logs: DataFrame) -> DataFrame:
    """Return page transitions with their share and rank among all transitions from the same source page."""
    transitions = materialize(count_page_transitions(event_logs))
    outbound_totals = transitions.groupBy("pgid").agg(
        F.sum("moves").alias("departures")
    )
    ranked = with_row_number(
        transitions.withColumn("rarity", -col("moves")), ["pgid"], ["rarity", "npgid"]
    )
    return skew_aware_join(ranked, outbound_totals, ["pgid"]).select(
        *transitions.columns,
        (col("moves") / col("departures")).alias("share"),
        col("place").cast("int")
    )


def compute_page_rank(event_logs: DataFrame) -> DataFrame:
    """Compute each page's PageRank, weighted by transition counts, and its number of inbound transitions."""
    edges = materialize(
        count_page_transitions(event_logs)
        .drop("devices")
        .toDF("source", "target", "weight")
    )
    inbound_totals = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(edges)
        .join(inbound_totals, "node", "left")
        .fillna(0)
        .withColumnRenamed("node", "page_id")
    )


def compute_daily_funnel(
    startup_logs: DataFrame, event_logs: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the accounts per day that reach each funnel stage in sequence: launch, item view, add to cart, order."""
    keys = ["dt", "uid"]

    def get_event_times(df: DataFrame) -> DataFrame:
        return df.filter(col("uid").isNotNull()).select(
            epoch_ms_to_date(col("ts")).alias("dt"), "uid", "ts"
        )

    def get_earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.min("ts").alias("since"))

    later_stages = {
        "viewed": event_logs.filter(col("evid") == ITEM_VIEW),
        "carted": event_logs.filter(col("evid") == ADD_TO_CART),
        "ordered": orders.select(
            col("user_id").alias("uid"), col("create_ms").alias("ts")
        ),
    }
    reached = get_earliest(get_event_times(startup_logs))
    funnel = reached.withColumn("stage", lit("launched"))
    for stage, events in later_stages.items():
        reached = get_earliest(
            skew_aware_join(get_event_times(events), reached, keys).filter(
                col("ts") >= col("since")
            )
        )
        funnel = funnel.unionByName(reached.withColumn("stage", lit(stage)))

    # Counting ``since`` keeps the query plans for both uses of a stage identical, so Spark computes it once.
    stages = ["launched", *later_stages]
    stage_counts = (
        count(when(col("stage") == stage, col("since"))).alias(stage)
        for stage in stages
    )
    return funnel.groupBy("dt").agg(*stage_counts)
