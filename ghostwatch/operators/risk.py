"""Ghost risk: how likely a run is to end early, from what is known when it starts.

A run is a ``(trip_id, service_date)`` group of observations whose trip has
a positive scheduled stop count. It is labelled 1 when it got below
``threshold`` of its stops after being seen near its origin (the ghost
rule, applied to the whole run). Features are only those known at the
run's first sighting: route, operator, spine, direction and the local hour
and weekday of that sighting. A Spark ML pipeline (one-hot encoding and a
regularised logistic regression) is fitted on earlier days and scores a
later day, all distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghostwatch.functions.columns import DUBLIN, local_hour, local_weekday

CATEGORICAL = ["route_id", "operator", "spine", "direction", "hour", "weekday"]


def run_features(obs: DataFrame, totals: DataFrame, threshold: float = 0.8,
                 max_first_stop: int = 5, tz: str = DUBLIN) -> DataFrame:
    """One row per run with its label and first-sight features."""
    first = F.struct("route_id", "operator", "spine", "direction_id", "first_seen_at")
    runs = obs.groupBy("trip_id", "service_date").agg(
        F.min_by(first, F.struct("first_seen_at", "route_id", "stop_sequence")).alias("f"),
        F.max("stop_sequence").alias("max_seq"),
        F.min("stop_sequence").alias("min_seq"),
    )
    usable = totals.filter(F.col("total_stops") > 0).select("trip_id", "total_stops")
    label = (
        (F.col("max_seq").cast("double") / F.col("total_stops") < threshold)
        & (F.col("min_seq") <= max_first_stop)
    ).cast("double")
    return runs.join(usable, "trip_id").select(
        "trip_id",
        "service_date",
        label.alias("label"),
        F.col("f.route_id").alias("route_id"),
        F.col("f.operator").alias("operator"),
        F.col("f.spine").alias("spine"),
        F.coalesce(F.col("f.direction_id").cast("string"), F.lit("none")).alias("direction"),
        local_hour("f.first_seen_at", tz).cast("string").alias("hour"),
        local_weekday("f.first_seen_at", tz).cast("string").alias("weekday"),
    )


def risk_pipeline(reg_param: float = 0.02) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def score_runs(runs: DataFrame, train_from: dt.date, train_to: dt.date, score_on: dt.date,
               reg_param: float = 0.02) -> DataFrame:
    """Fit on runs of [train_from, train_to], score the runs of ``score_on``."""
    train = runs.filter(F.col("service_date").between(F.lit(train_from), F.lit(train_to)))
    model = risk_pipeline(reg_param).fit(train)
    scored = model.transform(runs.filter(F.col("service_date") == F.lit(score_on)))
    return scored.select(
        "trip_id", "service_date", vector_to_array("probability")[1].alias("ghost_score")
    )


def auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``ghost_score`` against ``label`` (ties count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(labels.select("trip_id", "service_date", "label"),
                         ["trip_id", "service_date"])
    ev = BinaryClassificationEvaluator(rawPredictionCol="ghost_score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(joined)
