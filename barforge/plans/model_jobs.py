"""Retraining a next-day direction model on Gold features as weeks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.features import FEATURES, gold_features
from barforge.plans.gold_jobs import gold_rows
from barforge.plans.storage import stage
from barforge.sources.tables import read_input


def retrain_by_week(features: DataFrame, reg: float = 0.01) -> list[tuple]:
    """For each week with labelled days: fit a logistic regression on all rows whose
    label was known before the week, score the week's rows, and report held-out
    accuracy and area under ROC. Missing features count as 0; a week before which
    fewer than two classes were seen has no figures."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    filled = features.na.fill(0.0, subset=FEATURES).filter(F.col("up_next").isNotNull())
    filled = filled.withColumn("week", F.date_trunc("week", "trade_dt").cast("date"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(labelCol="up_next", regParam=reg, maxIter=50),
        ]
    )
    results = []
    for week, n_test, classes in filled.groupBy("week").agg(F.count("*"), F.count_distinct("up_next")).orderBy("week").collect():
        train = filled.filter(F.col("next_dt") < F.lit(week))
        n_train, seen = train.agg(F.count("*"), F.count_distinct("up_next")).first()
        accuracy = auc = None
        if seen == 2:
            scored = pipeline.fit(train).transform(filled.filter(F.col("week") == F.lit(week)))
            accuracy = scored.agg(F.avg((F.col("prediction") == F.col("up_next")).cast("double"))).first()[0]
            if classes == 2:
                auc = BinaryClassificationEvaluator(labelCol="up_next").evaluate(scored)
        results.append((week, n_train, n_test, accuracy, auc))
    return results


def gold_feature_model_retrain(spark: SparkSession, root: str) -> DataFrame:
    """Walk forward over all weeks with labelled days, retraining before each on
    everything known by then; one row of held-out metrics per week."""
    features = stage(gold_features(gold_rows(spark, root), read_input(spark, root, "earnings_reports")))
    schema = "week date, n_train bigint, n_test bigint, accuracy double, auc double"
    return spark.createDataFrame(retrain_by_week(features), schema)
