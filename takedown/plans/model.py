"""Win-probability model over the point-in-time feature table.

Logistic regression (Spark MLlib) on the 19 features only: no IDs, names,
schools, dates or scores.  Trained on the seasons before the scored one, so
no result of the scored season leaks into the fit.  The fitted pipeline is
saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.schema import FEATURE_COLUMNS


def labelled(features: DataFrame) -> DataFrame:
    """Rows with a decided result; label 1.0 for a win."""
    return features.where(F.col("result").isin("W", "L")).withColumn(
        "label", (F.col("result") == "W").cast("double")
    )


def fit_outcome_model(train: DataFrame, model_path: str | None = None) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(seq, p_win) for every row."""
    scored = model.transform(rows)
    return scored.select("seq", vector_to_array("probability").getItem(1).alias("p_win"))


def match_outcome_model(features: DataFrame, scored_season: int, model_path: str | None = None) -> DataFrame:
    """Fit on seasons before ``scored_season`` and score that season."""
    data = labelled(features)
    train = data.where(F.col("season") < scored_season)
    model = fit_outcome_model(train, model_path)
    return score(model, data.where(F.col("season") == scored_season))
