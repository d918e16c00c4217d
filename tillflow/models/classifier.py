"""Regularized logistic regression on named feature columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from tillflow.session import materialize

DEFAULT_SCORE = 0.5


def fit(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel | None:
    """Fit a classifier for the boolean ``label_col``. Return None unless both classes are present."""
    training_df = materialize(
        df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    if training_df.select("label").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training_df)


def with_score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the positive-class probability, or ``DEFAULT_SCORE`` if there is no model.

    The model is applied as a column expression, so scoring stays within whole-stage codegen.
    """
    if model is None:
        return df.withColumn("score", lit(DEFAULT_SCORE))
    assembler, regression = model.stages
    weights = regression.coefficients.toArray().tolist()
    terms = (
        col(name) * weight for name, weight in zip(assembler.getInputCols(), weights)
    )
    return df.withColumn("score", 1 / (1 + exp(-sum(terms, lit(regression.intercept)))))
