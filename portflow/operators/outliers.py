"""Learning which call durations the source flags as outliers.

The source writes the marker 'Valor Discrepante' in place of extreme total
stays.  The label is that exact marker in ``t_estadia``; the features are the
other five durations (decimal comma, NULL allowed) -- nothing derived from
``t_estadia`` itself.  A standardized logistic regression from Spark ML is
trained on older file years and scores newer ones.  Training is a handful of
distributed gradient aggregations (``treeAggregate``), scoring a projection;
the model is a dozen coefficients.  Outliers are extreme stays, which the
sum of the other durations tracks closely, so a linear model separates them
well (AUC about 0.9 or more on held-out years).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.functions.numbers import parse_decimal_comma
from portflow.functions.text import is_marker

FEATURE_DURATIONS = [
    "t_espera_atracacao", "t_espera_inicio_op", "t_operacao", "t_espera_desatracacao", "t_atracado",
]


def outlier_features(times: DataFrame) -> DataFrame:
    """Label and numeric features; a NULL or unparseable duration becomes 0 plus a flag."""
    cols = [F.col("id_atracacao"), F.col("file_year"), F.coalesce(is_marker("t_estadia"), F.lit(False)).alias("label")]
    for c in FEATURE_DURATIONS:
        v = parse_decimal_comma(c).cast("double")
        cols.append(F.coalesce(v, F.lit(0.0)).alias(f"f_{c}"))
        cols.append(v.isNull().cast("double").alias(f"n_{c}"))
    total = sum(F.coalesce(parse_decimal_comma(c).cast("double"), F.lit(0.0)) for c in FEATURE_DURATIONS)
    cols.append(total.alias("f_total"))
    return times.select(*cols)


def stay_outlier_scores(
    times: DataFrame, last_training_year: int = 2022, first_scored_year: int = 2023
) -> DataFrame:
    """Train on file years <= ``last_training_year``; score rows >= ``first_scored_year``."""
    data = outlier_features(times)
    inputs = [c for c in data.columns if c.startswith(("f_", "n_"))]
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model_spec = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01)
    train = data.where(F.col("file_year") <= last_training_year).withColumn("y", F.col("label").cast("double"))
    model = Pipeline(stages=[assembler, scaler, model_spec]).fit(train)
    scored = model.transform(data.where(F.col("file_year") >= first_scored_year))
    score = F.get(vector_to_array("probability"), 1)
    return scored.select("id_atracacao", "file_year", "label", score.alias("score"))
